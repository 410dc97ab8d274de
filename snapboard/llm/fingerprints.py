"""Document fingerprints by SimHash, and the search for all that differ in few bits.

Every word, pair and triple of words in a text has a hash, whose bits vote for or against the bits of the
fingerprint with the weight of the term. Texts that share most of their terms so get fingerprints that agree in most bits,
and the share of differing bits gives the angle between the texts' term vectors.

The search keeps one table for each block of the fingerprint, keyed by the bits of this block. Two
fingerprints that differ in fewer bits than there are blocks agree in a whole block, so they meet in a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapboard.llm.words import GOLDEN, NOT_SPACE, find_words, hash_grams, hash_words, mixed, text_blocks

#: 64-bit numbers in a fingerprint.
PARTS = 4
#: Weights of single words, pairs and triples. Single words say little about a text, but short texts have nothing else.
WEIGHTS = (0.25, 1.0, 1.0)
#: The votes of a byte's eight bits, the lowest first, for each value.
_votes = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") * 2.0 - 1


def simhash(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The fingerprint of each text, as a row of ``PARTS`` numbers."""
    starts, ends, rows = find_words(data, bounds, NOT_SPACE)
    words = hash_words(data, starts, ends)
    grams = [(words, np.arange(len(words))), *[hash_grams(words, rows, *range(size)) for size in range(2, len(WEIGHTS) + 1)]]
    hashes = np.concatenate([found for found, _ in grams])
    weights = np.repeat(WEIGHTS, [len(at) for _, at in grams])
    slots = np.concatenate([rows[at] for _, at in grams]) << 8
    n = len(bounds) - 1
    out = np.zeros((n, PARTS * 8), np.uint8)
    for part, salt in enumerate(np.arange(PARTS, dtype=np.uint64) * GOLDEN):
        own = mixed(hashes + salt)
        for byte in range(8):
            values = (own >> np.uint64(8 * byte) & np.uint64(255)).astype(np.int64)
            sums = np.bincount(slots | values, weights, n << 8).reshape(n, 256) @ _votes
            out[:, part * 8 + byte] = np.packbits(sums > 0, axis=1, bitorder="little")[:, 0]
    return out.view(np.int64)


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of a text column as an array ``name`` of ``PARTS`` numbers.

    A-Z count as a-z, and words end at white space. Equal texts have equal fingerprints. Null, empty and blank texts have
    the fingerprint without any bit. A column that already has the name is replaced.
    """
    documents = documents.drop(name)
    schema = documents.withColumn(name, F.array().cast("array<long>")).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(data, bounds) for _, data, bounds in text_blocks(batch.column(text))]
            numbers = np.concatenate([np.zeros((0, PARTS), np.int64), *found]).reshape(-1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * PARTS), pa.array(numbers))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], schema.names)

    return documents.mapInArrow(hashed, schema)


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as a string of 64 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""))


def distance(a: Column | str, b: Column | str) -> Column:
    """The number of differing bits."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return reduce(Column.__add__, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(PARTS)])


def likeness(a: Column | str, b: Column | str) -> Column:
    """The cosine of the angle between two texts' terms, as their fingerprints tell it: 1 for equal ones, and about 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / (64 * PARTS))))


def near_fingerprints(fingerprints: DataFrame, queries: DataFrame, radius: int = 7) -> DataFrame:
    """(query, found, distance): every distinct fingerprint within ``radius`` bits of each distinct query, itself included.

    Both tables have a column ``fingerprint``; nulls are left out. There are 8 tables of 32-bit blocks for a radius of up to 7, 16 of 16
    bits up to 15, and 32 of 8 bits up to 31; the smaller the blocks, the more candidates.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31")
    width = 32 if radius < 8 else 16 if radius < 16 else 8
    per_part = 64 // width

    def blocks(fingerprint: Column) -> list[Column]:
        mask = F.lit((1 << width) - 1)
        return [F.shiftrightunsigned(fingerprint[i // per_part], width * (i % per_part)).bitwiseAND(mask) for i in range(PARTS * per_part)]

    def filed(rows: DataFrame, name: str) -> DataFrame:
        once = rows.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return once.select(name, F.posexplode(F.array(*blocks(F.col(name)))).alias("table", "key"))

    met = filed(queries, "query").join(filed(fingerprints, "found"), ["table", "key"])
    # a pair that agrees in several blocks counts in the first
    agree = F.array(*[a == b for a, b in zip(blocks(F.col("query")), blocks(F.col("found")))])
    first = F.array_position(agree, F.lit(True)) - 1 == F.col("table")
    return met.where(first).select("query", "found", distance("query", "found").alias("distance")).where(F.col("distance") <= radius)
