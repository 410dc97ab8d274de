"""Phrases that occur more often than their parts would meet by chance, from a weighted graph of word sequences.

The graph is a de Bruijn graph: a node is a sequence of words, and an edge is one word more, which leads
to the overlapping node. Each word of a text adds one to the longest edge that starts with it, of up to
``most_words`` words or to the end of its piece. Shorter sequences aren't counted in the texts. Their
counts are the flow out of their nodes: the edges that go on from there, and those that end there with a piece.

Most edges are rare and could never be part of a frequent phrase. So pairs and triples of words are counted first, by hash, and a
bitmap of fixed size tells every task which of them are frequent. At any other pair or triple an edge
ends as if its piece did. The bitmap may keep a rare one, but it never misses a frequent one, so no count of a frequent phrase changes.

A phrase whose whole flow goes on to one longer phrase, or comes from one, lies on an unbranched path. Such
paths are compacted: the longer phrase stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapboard.llm.words import GOLDEN, find_words, hash_grams, hash_words, mixed, ranges, text_blocks
from snapboard.session import stored

PIECE_ENDS = ".,;:!?\n\v\f\r"
_ends = np.zeros(256, bool)
_ends[list(PIECE_ENDS.encode())] = True
_inside = ~_ends
_inside[list(b" \t")] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32

#: Bits of the hashes that pairs and triples are counted by.
KEY_BITS = 48
#: Bits of the bitmap of frequent pairs and triples (16 MB), and of the parts that Spark makes of it.
MAP_BITS, PART_BITS = 27, 15


def _words(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, row, piece and hash of every word. Words of different groups have different hashes."""
    starts, ends, rows = find_words(data, bounds, _inside)
    pieces = np.cumsum(_ends[data])[starts] + rows
    return starts, ends, rows, pieces, mixed(hash_words(data, starts, ends) ^ groups[rows])


def _key(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - KEY_BITS)).view(np.int64)


def frequent_grams(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap in which each pair and triple with ``least`` occurrences or more has its bit set. ``texts`` is (group, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("group").to_numpy().view(np.uint64)
            for first, data, bounds in text_blocks(batch.column("text")):
                *_, pieces, words = _words(data, bounds, groups[first:])
                keys, n = np.unique(_key(np.concatenate([hash_grams(words, pieces, 0, 1)[0], hash_grams(words, pieces, 0, 1, 2)[0]])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    # most keys are rare, so summing them up before the shuffle as well would only take memory
    counts = texts.mapInArrow(counted, "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("key").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    parts = counts.groupBy(F.shiftright(place, PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << PART_BITS) - 1))).alias("bits")
    )
    bitmap = np.zeros((1 << MAP_BITS - PART_BITS, 1 << PART_BITS - 3), np.uint8)
    for part, bits in parts.collect():  # at most 4,096 rows of 4 KB
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def longest_edges(texts: DataFrame, bitmap: np.ndarray, most_words: int) -> DataFrame:
    """(lang, phrase, size, n): how many words start each longest edge. ``texts`` is (lang, group, text)."""

    def known(hashes: np.ndarray) -> np.ndarray:
        place = _key(hashes) & ((1 << MAP_BITS) - 1)
        return bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("group").to_numpy().view(np.uint64)
            found, hashes, counts = [], [], []
            for first, data, bounds in text_blocks(batch.column("text")):
                starts, ends, rows, pieces, words = _words(data, bounds, groups[first:])
                pair, triple = np.zeros((2, len(words)), bool)
                for goes_on, steps in ((pair, (0, 1)), (triple, (0, 1, 2))):
                    grams, at = hash_grams(words, pieces, *steps)
                    goes_on[at] = known(grams)
                size, edge, alive = np.ones(len(words), np.int64), words.copy(), np.ones(len(words), bool)
                for step in range(1, most_words):
                    alive[-step:] = False
                    alive[:-step] &= pair[:-1] if step == 1 else triple[step - 2:-2]
                    size += alive
                    edge[:-step] = np.where(alive[:-step], mixed(edge[:-step] * GOLDEN + words[step:]), edge[:-step])
                edge, one, n = np.unique(edge, return_index=True, return_counts=True)
                spelled = ranges(one, size[one])
                lengths = ends[spelled] - starts[spelled]
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                letters = _lower[data[ranges(starts[spelled], lengths)]]
                strings = pa.StringArray.from_buffers(len(spelled), pa.py_buffer(offsets), pa.py_buffer(letters))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size[one])]).astype(np.int32)), strings)
                found.append(pa.table({
                    "lang": batch.column("lang").take(pa.array(first + rows[one])), "phrase": pc.binary_join(lists, " "), "size": size[one].astype(np.int32),
                }))
                hashes.append(edge)
                counts.append(n)
            if found:
                _, one, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
                n = np.bincount(which, np.concatenate(counts), len(one)).astype(np.int64)
                yield from pa.concat_tables(found).take(pa.array(one)).append_column("n", pa.array(n)).combine_chunks().to_batches()

    return texts.mapInArrow(edges, "lang string, phrase string, size int, n long").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int = 100, most_words: int = 5) -> DataFrame:
    """(lang, phrase, size, n): every phrase of up to ``most_words`` words with ``least`` occurrences or more.

    The empty phrase, of size 0, has the number of all words of its ``lang``. ``documents`` has the columns text and lang. See ``collocations``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("group"), "text")
    edges = longest_edges(texts, frequent_grams(texts.select("group", "text"), least), most_words)
    nodes = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), "size")).alias("words"))
    flow = nodes.groupBy("lang", F.expr("substring_index(phrase, ' ', words)").alias("phrase"), F.col("words").alias("size")).agg(F.sum("n").alias("n"))
    return flow.where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(documents: DataFrame, top: int = 2000, least: int = 100, most_words: int = 5) -> DataFrame:
    """The ``top`` phrases of every language, by how much more often they occur than their parts would meet by chance.

    Pieces of a text end at one of ``PIECE_ENDS``, and words at spaces and tabs; A-Z count as a-z. A phrase is 2 to
    ``most_words`` words in a row within a piece, found ``least`` times or more. It may be cut in two after any word. With ``a``
    occurrences of the phrase, ``l`` and ``r`` of its parts and ``n`` words in all, a cut scores floor(1000 a n / (l r)), and the
    lowest-scoring cut counts, the first of equal ones. Phrases that only occur inside one longer phrase are left out.

    Columns: lang, rank (from 1), phrase, a, l, r, n, score. Equal scores go by ``a``, then by phrase. A null text has no words, and a
    null lang is ``und``. Rows that repeat count each time.
    """
    counts = stored(phrase_counts(documents, least, most_words), "phrase-counts")
    phrases = counts.where("size > 1")
    # on an unbranched path the flow of a phrase equals that of one with a word more at either end
    longer = phrases.where("size > 2").select(
        "lang", "n", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")
    )
    cuts = phrases.join(longer, ["lang", "phrase", "n"], "left_anti").select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"),
        F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - size)").alias("right"),
    )
    part = lambda side, name: counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    words = counts.where("size = 0").select("lang", "n")
    measured = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(words, "lang")
    # products of three counts outgrow 64 bits
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    score = measured.withColumns({"over": exact["a"] * 1000 * exact["n"], "under": exact["l"] * exact["r"]}).withColumn("score", F.expr("over div under"))
    lowest = score.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
