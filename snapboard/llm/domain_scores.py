"""How much more a text resembles a target corpus than the corpus at large.

Two n-gram models are counted, one over the target texts and one over all texts. They
are matched: the same vocabulary, the same orders and the same smoothing. A word's loss is the weighted mean of its
negative log-probabilities by itself and after the word before it. A text's score is the mean, over its words, of the
target model's loss less the background model's. The lower, the more like the target.

A text is read as a ring: a boundary stands before its first word and after its last, and is predicted like a
word. So every word of the ring comes once before another and once after one, and a text's loss is a sum with one term for each
word and one for each pair. A term depends on nothing but the count of its own word or pair, so that counts never have to meet.

Every word and every pair counts. The most frequent ones, of a fixed number, go to every task, which adds up
their terms in place; a text's other words and pairs are joined with the rest of the counts. So no join has
a frequent key, and no task holds what grows with the corpus. Pairs found once, and not in the target, are most of
all pairs. They are what a pair without a row means, so they aren't kept.

Words and pairs are told apart by 63-bit hashes; one more bit tells words from pairs. Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapboard.llm.frames import free_name, shuffles_freed
from snapboard.llm.words import ALPHANUMERIC, GOLDEN, find_words, hash_words, mixed, text_blocks
from snapboard.session import stored

#: Words and pairs whose terms every task holds.
HELD = 1 << 20
#: Weight of a word's loss after the word before it, against that of the word by itself.
PAIR_WEIGHT = 0.6
#: Each pair of words counts so much more often than it occurs.
PAIR_PRIOR = 0.01
#: Stands before a text's first word and after its last.
BOUNDARY = np.uint64(0x5851F42D4C957F2C)


@dataclass
class Models:
    """``held``: sorted keys of the most frequent words and pairs, with their terms in the target's and the background's loss in
    ``held_terms``. ``others``: (key, n, n_target) of all others. ``words``: the size of the vocabulary. ``sizes``: words in the target's texts and in all."""

    words: int
    sizes: tuple[int, int]
    held: np.ndarray
    held_terms: np.ndarray
    others: DataFrame

    def terms(self) -> list[Column]:
        """The terms of a row's word or pair in the loss of the target and of the background.

        A row without counts is a new word, or a pair as if found once in the background.
        """
        return _terms(self.words, self.sizes)


def _terms(words: int, sizes: tuple[int, int]) -> list[Column]:
    is_pair = F.col("key").bitwiseAND(1) == 1
    terms = []
    for name, size, once in (("n_target", sizes[0], 0), ("n", sizes[1], 1)):
        pair = -PAIR_WEIGHT * F.log(F.coalesce(name, F.lit(once)) + PAIR_PRIOR)
        n = F.coalesce(name, F.lit(0))
        alone = -(1 - PAIR_WEIGHT) * F.log((n + 1) / F.lit(float(size + words + 1)))
        terms.append(F.when(is_pair, pair).otherwise(alone + PAIR_WEIGHT * F.log(n + PAIR_PRIOR * (words + 1))))
    return terms


def _keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every word and pair of the rings."""
    starts, ends, rows = find_words(data, bounds, ALPHANUMERIC)
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    words = np.insert(hash_words(data, starts, ends) & ~np.uint64(1), first, BOUNDARY)
    rows = np.insert(rows, first, rows[first])
    after = np.append(words[1:], BOUNDARY)  # a text's last word stands before the next one's boundary
    pairs = mixed(words * GOLDEN + after) | np.uint64(1)
    return np.concatenate([rows, rows]), np.concatenate([words, pairs]).view(np.int64)


def _frequent(counts: DataFrame, most: int) -> int:
    """The least ``n`` from which on there are at most ``most`` rows."""
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows"))
    running = sizes.withColumn("above", F.sum("rows").over(Window.orderBy(F.desc("n"))))
    lowest = running.where(F.col("above") <= most).agg(F.min("n")).first()[0]
    return lowest if lowest is not None else (1 << 63) - 1


def count_keys(texts: DataFrame, target: str) -> DataFrame:
    """(key, n, n_target): the occurrences of each word and pair in all texts and in the target's."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            belongs = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for first, data, bounds in text_blocks(batch.column(0)):
                rows, keys = _keys(data, bounds)
                keys, which = np.unique(keys, return_inverse=True)
                n, n_target = np.bincount(which), np.bincount(which, belongs[first + rows]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, n, n_target)], ["key", "n", "n_target"])

    counts = texts.select("text", target).mapInArrow(counted, "key long, n long, n_target long")
    return counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def fit(texts: DataFrame, target: str, held: int = HELD) -> Models:
    """Both models from ``texts`` (text, and a boolean ``target``: whether it also belongs to the target corpus)."""
    is_word = F.col("key").bitwiseAND(1) == 0
    with shuffles_freed(texts.sparkSession):
        counts = stored(count_keys(texts, target).where(is_word | (F.col("n") > 1) | (F.col("n_target") > 0)), "word-counts")
    words, *sizes = counts.where(is_word).agg(F.count(F.lit(1)), *[F.coalesce(F.sum(name), F.lit(0)) for name in ("n_target", "n")]).first()

    least = _frequent(counts, held)
    target_term, background_term = _terms(words, sizes)
    frequent = counts.where(F.col("n") >= least).select("key", target_term.alias("target"), background_term.alias("background")).toArrow().sort_by("key")
    terms = np.stack([frequent["target"].to_numpy(), frequent["background"].to_numpy()], axis=1).reshape(-1, 2)
    return Models(words, tuple(sizes), frequent["key"].to_numpy(), terms, counts.where(F.col("n") < least))


def score(documents: DataFrame, models: Models) -> DataFrame:
    """``documents`` without their text, with ``n_words``, ``target_loss``, ``background_loss`` (means per word, the last boundary included) and their ``difference``.

    A text without words, or a null one, has no losses: the three columns are null.
    """
    own = documents.drop("n_words", "target_loss", "background_loss", "difference")
    names = [name for name in own.columns if name != "text"]
    text_id, others, target, background, more = (free_name(name, own) for name in ("text_id", "others", "target", "background", "more"))
    own = own.withColumn(text_id, F.xxhash64("text"))
    added = {"n_words": F.lit(0).cast("long"), target: F.lit(0.0), background: F.lit(0.0), others: F.lit(0).cast("long")}
    schema = own.select(*names, text_id).withColumns(added).schema

    held, held_terms = models.held, models.held_terms

    def found(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are held, and where."""
        if not len(held):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
        return held[at] == keys, at

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, left, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, 2))
            for first, data, bounds in text_blocks(batch.column("text")):
                rows, keys = _keys(data, bounds)
                known, at = found(keys)
                size, part = len(bounds) - 1, slice(first, first + len(bounds) - 1)
                n[part] = np.maximum(np.bincount(rows, minlength=size) // 2 - 1, 0)
                left[part] = np.bincount(rows[~known], minlength=size)
                for i in (0, 1):
                    total[part, i] = np.bincount(rows[known], held_terms[at[known], i], size)
            # texts that need no other terms, such as all empty ones, are spread over the join's tasks
            spread = mixed(np.arange(batch.num_rows, dtype=np.uint64)).view(np.int64)
            ids = np.where(left > 0, batch.column(text_id).to_numpy(), spread)
            columns = [pa.array(x) for x in (ids, n, total[:, 0], total[:, 1], left)]
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names], *columns], schema.names)

    def unheld(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, bounds in text_blocks(batch.column(1)):
                rows, keys = _keys(data, bounds)
                known, _ = found(keys)
                order = np.argsort(rows[~known], kind="stable")
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + rows[~known][order]]), pa.array(keys[~known][order])], ["of", "key"])

    # means, so that a text found several times has the same terms as one found once
    means = [F.avg(term).alias(name) for term, name in zip(models.terms(), ("rest_target", "rest_background"))]
    rest = own.select(text_id, "text").mapInArrow(unheld, "of long, key long").join(models.others, "key", "left").groupBy("of").agg(*means)
    joined = own.mapInArrow(summed, schema).join(rest.select(F.struct("*").alias(more)), F.col(text_id) == F.col(f"{more}.of"), "left")
    mean = lambda name: F.coalesce(F.col(f"{more}.{name}"), F.lit(0.0))
    loss = lambda held, rest: F.when(F.col("n_words") > 0, (F.col(held) + F.col(others) * mean(rest)) / (F.col("n_words") + 1))
    return joined.select(
        *names, "n_words", loss(target, "rest_target").alias("target_loss"), loss(background, "rest_background").alias("background_loss")
    ).withColumn("difference", F.col("target_loss") - F.col("background_loss"))
