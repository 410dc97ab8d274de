"""Removal of passages that already stand in an earlier document, the first copy staying.

A byte goes if it lies in a string of ``length`` bytes that also occurs in a document with a smaller
doc_id. Suffix arrays with longest-previous-factor values tell which strings those are, but
one array can't hold a corpus. So strings are first brought together by content:

1. Of every document that is no exact copy, each string of ``length`` bytes is named by the least hash of the short grams in it.
   Equal strings have equal names, and neighbouring strings mostly share one, so a name stands for a
   stretch of text. Names found in one document only are dropped.
2. The stretches that are left are cut out. Of equal ones that a task meets, only the first document's go on; the others are
   known to be repeated in full.
3. They are dealt out by name. Each task sorts the suffixes that start a string, to the depth of
   ``length`` bytes and equal ones by document. The suffix before one in this order is then its previous factor: where
   both agree to the full depth, the string occurred earlier.
   At the border of a passage that a third of all documents share, each document has a stretch of its own with the same name. So the
   stretches of names with many bytes are first cut again, and named by grams almost as long as a string. What such a name brings
   together differs in the two bytes before and after the gram only, however many documents there are.
4. The spans found are gathered by document and cut out.

Texts are bytes of UTF-8. Rows with a null doc_id keep their text, and so do texts shorter than ``length``. Rows
that share a doc_id must have the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapboard.llm.frames import join_side
from snapboard.llm.words import GOLDEN, hash_bytes, hash_words, mixed, ranges, text_blocks
from snapboard.session import stored

LENGTH, GRAM = 50, 16
#: Bytes whose suffixes are sorted at a time.
SORTED_BYTES = 4 << 20
#: Bytes of stretches among which a task looks for equal ones.
COMPARED_BYTES = 32 << 20
#: Names with more bytes of stretches are cut again.
NAME_BYTES = 1 << 18
#: Enough for few stretches to share a name by chance, in a corpus of 100 TB too. Less to shuffle than 64.
NAME_BITS = 48
#: Stretches of text: where they begin in their document and, if they are known to be repeated, where they end, or else their bytes.
PIECES = pa.schema([("doc_id", pa.int64()), ("name", pa.int64()), ("at", pa.int64()), ("until", pa.int64()), ("piece", pa.binary())])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, name, first start and number of starts of each stretch of equally named strings."""
    if len(data) < length:
        return (*[np.zeros(0, np.int64)] * 4,)
    least = hash_bytes(data, gram)
    grams, size = length - gram + 1, 1
    while 2 * size <= grams:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < grams:
        least = np.minimum(least[:len(least) - grams + size], least[grams - size:])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    whole = bounds[row + 1] - np.arange(len(least)) >= length
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(least))
    first, count = first[whole[first]], count[whole[first]]
    return row[first], (least[first] >> np.uint64(64 - NAME_BITS)).view(np.int64), first - bounds[row[first]], count


def repeated_starts(data: np.ndarray, starts: np.ndarray, document: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes from each start is also that of a start in a smaller document."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(data)]
    # the last word overlaps the one before it, which doesn't change the order
    keys = [words[starts + at] for at in [*range(0, length - 7, 8), length - 8]]
    order = np.lexsort((document, *reversed(keys)))
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    found = np.zeros(len(order), bool)
    found[order] = document[order] > document[order[first]]
    return found


def _bytes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces, and where each begins and ends in them."""
    pieces = pieces.cast(pa.large_binary())
    bounds = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1, 8 * pieces.offset)
    return np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cut_out(documents: pa.Array, offsets: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, name: np.ndarray) -> pa.RecordBatch:
    """Stretches as rows. ``offsets`` are their places in the documents, ``starts`` those in ``data``."""
    digest = hash_words(data, starts, starts + sizes, exact=True).view(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data[ranges(starts, sizes)])])
    return pa.RecordBatch.from_arrays([documents, *map(pa.array, (name, offsets, digest)), pieces.cast(pa.binary())], ["doc_id", "name", "at", "digest", "piece"])


def _compared(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The stretches of ``batches``; those that a smaller document has as well lose their bytes and have their end in ``until``.

    These need no comparison any more, so they are named by their document, which spreads them.
    """
    table = pa.Table.from_batches(batches).combine_chunks()
    document, name, at, digest = (table[column].to_numpy() for column in ("doc_id", "name", "at", "digest"))
    order = np.lexsort((document, digest, name))
    new = np.ones(len(order), bool)
    new[1:] = (name[order[1:]] != name[order[:-1]]) | (digest[order[1:]] != digest[order[:-1]])
    later = np.zeros(len(order), bool)
    later[order] = document[order] > document[order[np.flatnonzero(new)[np.cumsum(new) - 1]]]
    until = at + pc.binary_length(table["piece"]).to_numpy()
    pieces = pc.if_else(pa.array(later), pa.scalar(None, pa.binary()), table["piece"]).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [pa.array(document), pa.array(np.where(later, document, name)), pa.array(at), pa.array(until, mask=~later), pieces], PIECES.names
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_compared`` for so many stretches at a time as ``COMPARED_BYTES`` allows. Batches without a digest pass."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if "digest" not in batch.schema.names:
            yield batch
            continue
        waiting.append(batch)
        size += batch.nbytes
        if size >= COMPARED_BYTES:
            yield _compared(waiting)
            waiting, size = [], 0
    if waiting:
        yield _compared(waiting)


def _cut_again(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches, those of ``large`` names cut into shorter ones with names of their own."""
    for batch in batches:
        large = batch.column("large").is_valid()
        yield batch.filter(pc.invert(large)).select(PIECES.names)
        batch = batch.filter(large)
        if batch.num_rows:
            data, bounds = _bytes(batch.column("piece"))
            row, name, at, count = stretches(data, bounds, length, max(GRAM, length - 2))
            yield _cut_out(batch.column("doc_id").take(pa.array(row)), batch.column("at").to_numpy()[row] + at, data, bounds[row] + at, count + length - 1, name)


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans (doc_id, start, end) that occurred earlier, from stretches sorted by name."""

    def sort(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        document, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
        data, bounds = _bytes(table["piece"].combine_chunks())
        # equal stretches are sorted once, for the first document that has them
        digest = hash_words(data, bounds[:-1], bounds[1:], exact=True)
        order = np.lexsort((document, digest))
        new = np.ones(len(order), bool)
        new[1:] = digest[order[1:]] != digest[order[:-1]]
        own = np.empty(len(order), np.int64)
        own[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        once = np.sort(order[new])
        # a name with one stretch only, however often, leaves nothing to compare
        name = table["name"].to_numpy()[once]
        changes = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1], [True]]))
        once = once[np.repeat(np.diff(changes) > 1, np.diff(changes))]
        counts = np.diff(bounds) - length + 1
        starts = ranges(bounds[once], counts[once])
        found = np.zeros(len(data) + 1, bool)
        found[starts] = repeated_starts(data, starts, np.repeat(document[once], counts[once]), length)
        # whatever a later document shares with the first of its stretch is repeated in full
        later = document > document[own]
        full = np.flatnonzero(later)
        part = np.flatnonzero(~later)
        places = ranges(bounds[own[part]], counts[part])
        owner = np.repeat(part, counts[part])
        hit = found[places]
        edge = np.ones(len(places), bool)
        edge[1:] = ~hit[:-1] | (owner[1:] != owner[:-1])
        last = np.ones(len(places), bool)
        last[:-1] = ~hit[1:] | (owner[1:] != owner[:-1])
        a, b = np.flatnonzero(hit & edge), np.flatnonzero(hit & last)
        offset = lambda i: at[owner[i]] + places[i] - bounds[own[owner[i]]]
        start = np.concatenate([at[full], offset(a)])
        end = np.concatenate([at[full] + counts[full], offset(b) + 1]) + length - 1
        return pa.RecordBatch.from_arrays([pa.array(document[np.concatenate([full, owner[a]])]), pa.array(start), pa.array(end)], ["doc_id", "start", "end"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        known = batch.column("until").is_valid()
        yield batch.filter(known).select(["doc_id", "at", "until"]).rename_columns(["doc_id", "start", "end"])
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.column("piece").nbytes
        if size >= SORTED_BYTES:
            table = pa.Table.from_batches(waiting)
            name = table["name"].to_numpy()
            cut = int(np.searchsorted(name, name[-1]))  # the last name may go on in the next batch
            if cut:
                yield sort(table.slice(0, cut))
                waiting = table.slice(cut).combine_chunks().to_batches()
                size = sum(x.column("piece").nbytes for x in waiting)
    if waiting:
        yield sort(pa.Table.from_batches(waiting))


def repeated_spans(documents: DataFrame, texts: DataFrame, length: int, name_bytes: int = NAME_BYTES) -> DataFrame:
    """(doc_id, start, end): the bytes of ``texts`` (doc_id, text) found in an earlier one; spans may overlap.

    ``documents`` has at least the same rows. The passages are cut from it and not from ``texts``, so that a
    later join of ``documents`` by doc_id can use the same shuffle.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                row, name, _, _ = stretches(data, bounds, length)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(first + row)), pa.array(name)], ["doc_id", "name"])

    same = Window.partitionBy("name")
    shared = (
        texts.mapInArrow(named, "doc_id long, name long")
        .select("doc_id", "name", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most")).where("least < most")
        .groupBy("doc_id").agg(F.collect_list("name").alias("shared"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shared")
            borders, names = lists.offsets.to_numpy(), lists.values.to_numpy()
            for first, data, bounds in text_blocks(batch.column("text")):
                row, name, at, count = stretches(data, bounds, length)
                wanted = borders[first:first + len(bounds)]
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(wanted))
                # a name and its row as one number
                both = lambda row, name: mixed(name.view(np.uint64) + row.astype(np.uint64) * GOLDEN)
                found = np.isin(both(row, name), both(owner, names[wanted[0]:wanted[-1]]))
                row, name, at, sizes = row[found], name[found], at[found], count[found] + length - 1
                yield _cut_out(batch.column("doc_id").take(pa.array(first + row)), at, data, bounds[row] + at, sizes, name)

    schema = "doc_id long, name long, at long, until long, piece binary"
    pieces = documents.join(shared, "doc_id").select("doc_id", "text", "shared").mapInArrow(lambda batches: _compare(cut(batches)), schema)
    pieces = stored(pieces, "shared-stretches")
    known, unknown = pieces.where("until is not null"), pieces.where("until is null")
    sizes = unknown.groupBy("name").agg(F.sum(F.octet_length("piece")).alias("bytes"))
    large = stored(sizes.where(F.col("bytes") > name_bytes).select("name", F.lit(True).alias("large")), "large-names")
    dealt = (
        unknown.join(join_side(large), "name", "left").mapInArrow(lambda batches: _compare(_cut_again(batches, length)), schema)
        .repartition("name").sortWithinPartitions("name")
    )
    spans = dealt.mapInArrow(lambda batches: _repeats(batches, length), "doc_id long, start long, end long")
    return spans.union(known.select("doc_id", "at", "until"))


def drop_repeated_passages(documents: DataFrame, length: int = LENGTH, name_bytes: int = NAME_BYTES) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for each row of ``documents`` (doc_id long, text).

    ``removed`` has the maximal runs of removed bytes, as ``start`` and ``end``; ``kept`` is what is left, as bytes,
    since a run may begin or end inside a character.
    """
    documents = documents.select("doc_id", "text")
    texts = documents.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    digest = texts.select("doc_id", F.xxhash64("text").alias("a"), F.md5(F.col("text").cast("binary")).alias("b"))
    first = stored(digest.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-copies")
    copies = stored(digest.join(first, ["a", "b"]).where("doc_id > first_id").select("doc_id").distinct(), "text-copies")
    named = documents.where(F.col("doc_id").isNotNull())
    spans = repeated_spans(named, texts.join(join_side(copies), "doc_id", "left_anti"), length, name_bytes)
    # a copy is repeated from its first byte to its last
    every = spans.union(copies.select("doc_id", F.lit(0).cast("long"), F.lit((1 << 31) - 1).cast("long")))
    found = every.groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    joined = named.join(found, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "spans").union(
        documents.where(F.col("doc_id").isNull()).withColumn("spans", F.lit(None))
    )

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                own: list[dict[str, int]] = []
                if spans.is_valid:
                    starts, ends = (np.minimum(spans.values.field(i).to_numpy(), len(data)) for i in (0, 1))
                    reach = np.maximum.accumulate(ends)
                    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
                    own = [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), reach[np.append(new[1:], len(starts)) - 1].tolist())]
                sizes.append(len(data))
                runs.append(own)
                borders = [0, *(x for run in own for x in (run["start"], run["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
            )

    return joined.mapInArrow(removed, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
