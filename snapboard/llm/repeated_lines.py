"""Removal of lines that many documents share, with an index that grows by batches.

The index is a set of runs. A run holds the distinct line keys of some documents
and in how many of them each occurs, sorted by key. A new batch adds one run to
level 0; once a level has ``fanout`` runs, they are merged into one run of the next
level. So a batch costs work in proportion to itself, and there are only a few
runs to look a line up in.

A line's key is its text without white space at either end and with A-Z as a-z.
Blank lines have no key and always stay. Keys are compared by a 64-bit hash.
Documents are told apart by ``doc_id``; rows that share an id count as one document,
and rows without an id count as one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.llm.frames import free_name
from snapboard.llm.words import NOT_SPACE, find_words, hash_words, text_blocks
from snapboard.session import stored

NEWLINE = ord("\n")


def line_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number within its row (from 0) and key hash of every line that isn't blank."""
    starts, ends, rows = find_words(data, bounds, NOT_SPACE)
    if not len(starts):
        return rows, rows, np.zeros(0, np.int64)
    breaks = np.flatnonzero(data == NEWLINE)
    line = np.searchsorted(breaks, starts)  # counted over the whole block
    new = np.flatnonzero((line[1:] != line[:-1]) | (rows[1:] != rows[:-1])) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new, [len(starts)]]) - 1
    rows = rows[first]
    return rows, line[first] - np.searchsorted(breaks, bounds[rows]), hash_words(data, starts[first], ends[last]).view(np.int64)


def keys_of(documents: DataFrame) -> DataFrame:
    """(doc_id, key) of every distinct line of every document."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                rows, _, keys = line_keys(data, bounds)
                order = np.lexsort((keys, rows))
                rows, keys = rows[order], keys[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
                ids = batch.column("doc_id").take(pa.array(rows[new] + first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys[new])], ["doc_id", "key"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(found, f"doc_id {kind}, key long")


class LineRuns:
    """The runs, by level. Each is a table in the session's shared folder."""

    def __init__(self, fanout: int = 4) -> None:
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Add the (doc_id, key) rows of one batch; its documents must not be in an earlier one."""
        self._put(0, keys.distinct().groupBy("key").agg(F.count(F.lit(1)).alias("documents")))

    def _put(self, level: int, counts: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(counts.sortWithinPartitions("key"), "line-run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._summed(full))

    @staticmethod
    def _summed(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("documents").alias("documents"))

    def frequent(self, min_documents: int) -> DataFrame:
        """The keys found in at least so many documents of all batches."""
        runs = [run for level in self.levels for run in level]
        return self._summed(runs).where(F.col("documents") >= min_documents).select("key")


def drop_lines(documents: DataFrame, keys: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``documents`` without the lines whose key is in ``unwanted``, and two more columns:
    ``n_lines`` (before) and ``n_dropped``. A null or empty text is one blank line and stays
    as it is. ``keys`` has the documents' (doc_id, key)."""
    drops, own_id = free_name("drops", documents), free_name("own_id", documents)
    # the hot keys' rows meet one row of ``unwanted`` each, so a join can split them
    found = (
        keys.join(unwanted, "key").groupBy(F.col("doc_id").alias(own_id)).agg(F.collect_set("key").alias(drops))
    )
    joined = documents.join(found, F.col("doc_id").eqNullSafe(F.col(own_id)), "left").drop(own_id)
    schema = documents.drop("n_lines", "n_dropped").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = batch.column("text").to_pylist(), [], []
            dropped: dict[int, list[int]] = {}
            gone = batch.column(drops)
            some = np.flatnonzero(gone.is_valid())
            for first, data, bounds in text_blocks(batch.column("text").take(pa.array(some))):
                rows, numbers, keys_here = line_keys(data, bounds)
                cuts = np.searchsorted(rows, np.arange(len(bounds)))
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    at = int(some[first + i])
                    dropped[at] = numbers[a:b][np.isin(keys_here[a:b], gone[at].values.to_numpy())].tolist()
            for i, text in enumerate(texts):
                n_lines.append(text.count("\n") + 1 if text else 1)
                n_dropped.append(len(dropped.get(i, ())))
                if dropped.get(i):
                    out = set(dropped[i])
                    texts[i] = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in out)
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)

    return joined.mapInArrow(rewritten, schema)


def drop_repeated_lines(documents: DataFrame, min_documents: int = 10, batches: int = 5, fanout: int = 4) -> DataFrame:
    """Drop from every document the lines found in at least ``min_documents`` documents.

    The documents enter the index in ``batches`` parts; then all are compared with it.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    keys = stored(keys_of(documents), "line-keys")
    runs = LineRuns(fanout)
    for number in range(batches):
        runs.add(keys.where(batch == number))
    return drop_lines(documents, keys, stored(runs.frequent(min_documents), "frequent-lines"))
