"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: each feature has its own learning rate,
and the L1 term keeps every weight at exactly zero until the evidence for it
outgrows the penalty. Few weights remain, so the model is a small table that
every task can hold, and scoring reads the texts once without a shuffle.

Fitting uses at most ``max_examples`` labelled texts, those of the lowest hash of
their id, so that the one task that learns reads a bounded number of rows. It reads them once for each
pass and never holds more than a batch, however long the texts are. All texts are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.llm.words import ALPHANUMERIC, find_words, hash_grams, hash_words, text_blocks

FEATURE_BITS = 22
MAX_EXAMPLES = 40_000


@dataclass(frozen=True)
class Rates:
    """alpha and beta set the learning rates, l1 the sparsity, l2 the shrinkage."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 2


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every word, pair of neighbours and pair with one word between."""
    starts, ends, rows = find_words(data, bounds, ALPHANUMERIC)
    words = hash_words(data, starts, ends)
    pairs, at = hash_grams(words, rows, 0, 1)
    skips, over = hash_grams(words, rows, 0, 2)
    hashes = np.concatenate([words, pairs, skips])
    return np.concatenate([rows, rows[at], rows[over]]), (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _packed(index: np.ndarray) -> bytes:
    """Ascending features as their differences, all first bytes before all second ones, which the shuffle compresses well."""
    return np.diff(index, prepend=np.int32(0)).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4")[:, 0])


def _example_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, data, bounds in text_blocks(batch.column("text")):
            rows, index = features(data, bounds)
            constant = np.arange(len(bounds), dtype=np.int64) << FEATURE_BITS
            key = np.union1d(rows.astype(np.int64) << FEATURE_BITS | index, constant[:-1])
            cuts = np.searchsorted(key, constant)
            index = (key & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            found += [_packed(index[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("label"), pa.array(found, pa.binary())], ["place", "label", "features"]
        )


def fit(examples: Iterable[tuple[int, np.ndarray]], rates: Rates) -> tuple[np.ndarray, np.ndarray]:
    """Features with a weight, and the weights. Feature 0 is in every example, as the constant.

    ``examples`` are read once, so they hold those of all passes.
    """
    gradient, squares = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        moved = np.sign(z) * np.maximum(np.abs(z) - rates.l1, 0)
        return -moved / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)

    for label, index in examples:
        z, n = gradient[index], squares[index]
        w = weights(z, n)
        step = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        grown = n + step * step
        gradient[index] = z + step - (np.sqrt(grown) - np.sqrt(n)) / rates.alpha * w
        squares[index] = grown
    w = weights(gradient, squares)
    kept = np.flatnonzero(w)
    return kept.astype(np.int32), w[kept]


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", rates: Rates = Rates(),
          max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """The model from ``documents`` (doc_id, text) and ``labels`` (doc_id, ``label`` 0 or 1).

    Rows without an id or a label teach nothing; an id labelled twice counts as 1 if
    either label is, and of the texts that share an id one counts. Without examples the model is empty and every score is 0.5.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label"))
        .withColumn("place", F.xxhash64("doc_id"))
        .orderBy("place", "doc_id").limit(max_examples)
    )
    # at most max_examples rows of three numbers, so every task can hold them
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("place", "label", "text").mapInArrow(_example_batches, "place long, label int, features binary")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def examples() -> Iterator[tuple[int, np.ndarray]]:
            last = None
            for batch in batches:
                for *example, label, index in zip(*(batch.column(name) for name in ("pass", "place", "label", "features"))):
                    if example != last:
                        yield label.as_py(), _unpacked(index.as_py())
                    last = example

        kept, weights = fit(examples(), rates)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights)], ["feature", "weight"])

    model = (
        rows.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(rates.passes)))).repartition(1)
        .sortWithinPartitions("pass", "place", "features").mapInArrow(learn, "feature int, weight double").toArrow()
    )
    return model["feature"].to_numpy(), model["weight"].to_numpy()


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray], name: str = "score") -> DataFrame:
    """``documents`` with a double ``name`` from 0 to 1: how likely the text is labelled 1.

    The text itself is the only input. A null or empty text has no features but the
    constant, and so gets the score of the label's overall frequency. A column that already has the name is replaced.
    """
    kept, values = model
    documents = documents.drop(name)
    schema = documents.withColumn(name, F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[kept] = values
        for batch in batches:
            total = np.full(batch.num_rows, float(table[0]))
            for first, data, bounds in text_blocks(batch.column("text")):
                rows, index = features(data, bounds)
                hit = np.flatnonzero((table[index] != 0) & (index != 0))
                key = np.unique(rows[hit].astype(np.int64) << FEATURE_BITS | index[hit])
                found = np.bincount(key >> FEATURE_BITS, table[key & ((1 << FEATURE_BITS) - 1)], len(bounds) - 1)
                total[first:first + len(bounds) - 1] += found
            out = pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, name])

    return documents.mapInArrow(scored, schema)
