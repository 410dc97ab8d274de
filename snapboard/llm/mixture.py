"""Mixing sources to target weights, with exact quotas for every output shard.

Each source's documents are dealt by hash into blocks of about ``BLOCK_WORDS`` words.
The mix takes a source's blocks in a random order up to its target, and a second time,
in another order, where the target is above the source's size. The last block is taken
in part, and so is its last document, so that a source's words meet its target exactly.

The blocks are then split among the shards by a binary tree. Each node sends a random half
of its blocks to either side, so the numbers per source on one side follow a multivariate
hypergeometric law, every shard gets the same number of blocks, and no block is in two
shards. Within a shard the documents are in random order. All random orders are hashes
of ids and ``seed``, so another run gives the same mix.

Each row is a document of its own, also if its doc_id is null or that of other rows: rows are told apart by
a number, ``ROW``. Rows without a doc_id are put in order by this number instead.

Only rows of a few numbers per document are shuffled. The trees and targets work on one
row for each block and source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapboard.session import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1 << 18
SHARD_BLOCKS = 8
#: The column with the rows' numbers.
ROW = "mixture_row"


def number_rows(documents: DataFrame) -> DataFrame:
    """``documents`` with a number for each row, stored so that it stays the same."""
    return stored(documents.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def with_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size, ``ROW``): the number of words of each document; a null text has none.

    Documents that ``number_rows`` hasn't numbered are numbered here; the result should then be stored.
    """
    number = F.col(ROW) if ROW in documents.columns else F.monotonically_increasing_id()
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", size.alias("size"), number.alias(ROW))


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for each source, one of them null if documents lack one.

    ``weights`` go to the sources in order of their names' code points, null last, again and
    again. The targets add up to ``share`` times all words; none is above ``most`` times its
    source's size, and what it can't take goes to the others by weight.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # the sources that fill up first come first; the rest share by weight what those leave
    limit = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    fits = F.when(level * F.col("weight") <= limit, F.struct(F.row_number().over(filling).alias("n"), level.alias("level")))
    common = F.min("fits").over(every)["level"]
    return sources.withColumn("fits", fits).select(
        "source", "source_size", F.coalesce(F.least(limit, common * F.col("weight")), limit).alias("target")
    )


def _random(seed: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _random_row(seed: int, *columns: Column | str) -> Column:
    return F.when(F.col("doc_id").isNotNull(), _random(seed, "doc_id", *columns)).otherwise(_random(seed, ROW, *columns))


def _before(amount: str, window: Window) -> Column:
    return F.coalesce(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def draw(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, round, taken, shard, place, ``ROW``) for each document in the mix.

    ``round`` is 0, or 1 for the second time, and so on. ``taken`` is the document's size, or
    less for the one where its source's target is met: then its first words are taken.
    """
    counts = F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS)).cast("long")
    goals = targets.select(F.col("source").alias("of"), "source_size", "target", counts.alias("blocks"))
    documents = sized.join(goals, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", ROW, "source", "size", "source_size", "target",
        F.pmod(_random_row(seed), F.col("blocks")).alias("block"),
    ).where("size > 0")

    rounds = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1))
    blocks = documents.groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    ).withColumn("round", F.explode(rounds))
    quota = F.least(F.col("source_size"), F.round("target").cast("long") - F.col("round") * F.col("source_size"))
    order = Window.partitionBy("source", "round").orderBy(_random(seed + 1, "source", "block", "round"), "block")
    blocks = blocks.withColumn("quota", F.least("words", quota - _before("words", order))).where("quota > 0")
    blocks = stored(shard_blocks(blocks.select("source", "block", "round", "quota"), seed + 2), "mixture-blocks")

    # blocks have a bounded number of words, so no window here holds a whole source
    within = Window.partitionBy("source", "block", "round").orderBy(_random_row(seed + 3, "round"), "doc_id", ROW)
    picked = documents.select("doc_id", ROW, "source", "size", "block").alias("d").join(
        blocks.alias("b"), F.expr("d.source <=> b.source and d.block = b.block")
    ).select("doc_id", ROW, "d.source", "d.block", "size", "round", "quota", "shard")
    return picked.withColumn("taken", F.least("size", F.col("quota") - _before("size", within))).where("taken > 0").select(
        "doc_id", "round", "taken", "shard", _random_row(seed + 4, "round").alias("place"), ROW
    )


def shard_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """``blocks`` with the ``shard`` of each: the leaves of the splitting tree."""
    levels = math.ceil(math.log2(max(1, blocks.count() / SHARD_BLOCKS)))
    tree = blocks.withColumn("shard", F.lit(0).cast("long"))
    for level in range(levels):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(_random(seed, F.lit(level), "source", "block", "round"), "source", "block", "round"))
        right = place > F.ceil(F.count(F.lit(1)).over(node) / 2)
        tree = tree.withColumn("right", right).withColumn("shard", F.col("shard") * 2 + F.col("right").cast("long")).drop("right")
    return tree


def mixed_texts(documents: DataFrame, picks: DataFrame) -> DataFrame:
    """``documents``, numbered by ``number_rows``, in the mix: once for each round that takes them, with ``shard`` and ``place``.

    A text taken in part keeps its first words, with single spaces between them.
    """
    taken = picks.select(ROW, "taken", "shard", "place")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("taken").cast("int")), " ")
    own = documents.drop("taken", "shard", "place")
    text = F.when(F.regexp_count("text", F.lit(WORD)) > F.col("taken"), cut).otherwise(F.col("text"))
    return own.join(taken, ROW).withColumn("text", text).drop(ROW)
