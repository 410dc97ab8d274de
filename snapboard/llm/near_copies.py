"""Groups of documents with nearly the same word shingles, found exactly.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is 0.75 or
more, and a group is what links connect. No link between different sets is missed:

1. Each set's shingles with the lowest hashes are counted over all documents. A set linked to another
   must share a certain number of those with it, so sets of mostly unique shingles drop out.
   Equal sets are one from here on.
2. A size-aware join finds which sets can be linked. Of those rarest shingles of a set, any
   partner has at least two. Small sets are therefore filed under every two of them, large ones under
   every single one (an inverted list), since the number of twos grows with the square of the size. The
   boundary is where the total cost, counted from the data, is least.
3. Sets filed together form a group with the smallest of their ids, the pivot. A group's pairs are compared on all
   their shingles by one matrix product. Large groups are split: each part is compared within
   itself and with the pivot first, and only what isn't tied to the pivot by then is compared with the other parts.
   So a huge group of copies costs time in proportion to its size.

Shingles are compared by 64-bit hashes. Rows without a doc_id are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapboard.llm.components import components
from snapboard.llm.frames import join_side
from snapboard.llm.words import GOLDEN, NOT_SPACE, find_words, hash_grams, hash_words, mixed, text_blocks
from snapboard.session import stored

SHINGLE = 5
#: Members of a group that one task compares, and the shingles they may have together.
PART_MEMBERS, PART_SHINGLES = 256, 1 << 21


def least_overlap(n):
    """Shingles that a set of ``n`` shares with any set linked to it: three quarters, rounded up."""
    return -(-3 * n // 4)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words has one, of all its words."""
    for _, data, bounds in text_blocks(column):
        starts, ends, rows = find_words(data, bounds, NOT_SPACE)
        words = hash_words(data, starts, ends)
        grams, at = hash_grams(words, rows, *range(SHINGLE))
        cuts = np.searchsorted(rows[at], np.arange(len(bounds)))
        firsts = np.searchsorted(rows, np.arange(len(bounds)))
        for a, b, first, after in zip(cuts[:-1], cuts[1:], firsts[:-1], firsts[1:]):
            if a == b and first < after:
                yield hash_grams(words[first:after], rows[first:after], *range(after - first))[0]
            else:
                yield np.unique(grams[a:b])


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def summaries(documents: DataFrame) -> DataFrame:
    """(doc_id, n, digest, digest2, lowest): the size and digests of each set, and its lowest hashes.

    There are so many of those that linked sets share at least an eighth of the smaller one's size, and two, among them.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            n = np.array([len(x) for x in sets], np.int64)
            digests = [np.array([mixed(x * f).sum() if len(x) else 0 for x in sets], np.uint64).view(np.int64) for f in (GOLDEN, np.uint64(3))]
            shared = np.maximum(2, -(-n // 8))
            # sets of one or two shingles are linked to equal ones only
            lowest = [x[:size] for x, size in zip(sets, np.where(n > 2, n - least_overlap(n) + shared, 0))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *map(pa.array, digests), _lists(lowest)], ["doc_id", "n", "digest", "digest2", "lowest"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(summed, f"doc_id {kind}, n long, digest long, digest2 long, lowest array<long>")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(doc_id, n, rare) of the sets that may be linked to another: ``rare`` has the shingles, and their numbers
    of documents, of which any partner has two, rarest first."""
    shingles = sets.where(F.col("doc_id").isNotNull()).select("doc_id", "n", F.explode("lowest").alias("shingle"))
    known = shingles.withColumn("documents", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("documents > 1")
    shared = F.greatest(F.lit(2), F.ceil(F.ceil(F.col("n") * 3 / 4) / 8)).cast("int")
    return (
        known.groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("rare"))
        .where(F.size("rare") >= shared)
        .withColumn("rare", F.slice("rare", F.lit(1), F.size("rare") - shared + 2))
    )


def size_boundary(rare: DataFrame) -> int:
    """The size from which sets are large: where filing the smaller ones under twos, and scanning
    the lists of the others, costs least in all."""
    step = F.floor(F.log2("n") * 4).cast("int")
    twos = F.size("rare") * (F.size("rare") - 1) / 2
    # one row to file each shingle, and at most one more to compare with the list's pivot
    lists = 2 * (F.size("rare") - 1)
    # at most 4 rows for each doubling of the size
    costs = sorted(map(tuple, rare.groupBy(step).agg(F.min("n"), F.sum(twos), F.sum(lists)).collect()))
    totals = [sum(x[2] for x in costs[:i]) + sum(x[3] for x in costs[i:]) for i in range(len(costs) + 1)]
    best = int(np.argmin(totals))
    return costs[best][1] if best < len(costs) else 1 << 62


def filed_together(rare: DataFrame) -> DataFrame:
    """(pivot, doc_id, n): each set with the least id of the sets that it is filed with."""
    boundary = size_boundary(rare)
    after = F.transform("rare", lambda x, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda y: F.xxhash64(x["shingle"], y["shingle"])))
    twos = rare.where(F.col("n") < boundary).select("doc_id", "n", F.explode(F.flatten(after)).alias("file"))
    # a small set close to the boundary can be linked to a large one
    one = F.transform(F.slice("rare", F.lit(1), F.size("rare") - 1), lambda x: x["shingle"])
    ones = rare.where(F.col("n") >= least_overlap(boundary)).select("doc_id", "n", F.explode(one).alias("file"))
    file = Window.partitionBy("file")
    return (
        twos.union(ones).select("doc_id", "n", F.min("doc_id").over(file).alias("pivot"), F.count(F.lit(1)).over(file).alias("members"))
        .where("members > 1").select("pivot", "doc_id", "n").distinct()
    )


def link(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The members' ids, and for each the least id that links within the group connect it with."""
    ids = group["doc_id"].to_numpy()
    lists = group["shingles"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, shingle, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    kept = np.flatnonzero(counts > 1)
    place = np.full(len(counts), -1)
    place[kept] = np.arange(len(kept))
    owner, shingle = owner[counts[shingle] > 1], place[shingle[counts[shingle] > 1]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    width = max(1, (1 << 22) // len(ids))
    for first in range(0, len(kept), width):
        a, b = np.searchsorted(shingle, [first, first + width])
        has = np.zeros((len(ids), min(width, len(kept) - first)), np.float32)
        has[owner[a:b], shingle[a:b] - first] = 1
        overlap += has @ has.T
    linked = 100 * overlap.astype(np.int64) >= 75 * (sizes[:, None] + sizes[None, :] - overlap.astype(np.int64))
    root = np.full(len(ids), -1)
    for first in np.argsort(ids, kind="stable"):
        if root[first] < 0:
            reached = np.zeros(len(ids), bool)
            reached[first] = True
            waiting = reached
            while waiting.any():
                waiting = linked[waiting].any(axis=0) & ~reached
                reached = reached | waiting
            root[reached] = first
    return ids, ids[root]


def _linked(parts: DataFrame, sets: DataFrame) -> DataFrame:
    """(pivot, doc_id, root) from (pivot, part, other, doc_id): the links within each (pivot, part, other)."""

    def one(group: pa.Table) -> pa.Table:
        ids, roots = link(group)
        return pa.table({"pivot": group["pivot"], "doc_id": ids, "root": roots})

    return parts.join(sets, "doc_id").groupBy("pivot", "part", "other").applyInArrow(one, "pivot long, doc_id long, root long")


def _number(total: str, size: Column | int) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.col(total) / size)).cast("int")


def find_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all linked sets of each group (pivot, doc_id, n)."""
    part = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    sizes = stored(groups.groupBy("pivot").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles")), "copy-group-sizes")
    sizes = sizes.select("pivot", F.greatest(_number("members", PART_MEMBERS), _number("shingles", PART_SHINGLES)).alias("parts"))
    own = groups.join(sizes, "pivot").select("pivot", "doc_id", "parts", part("parts").alias("part"))
    pivots = sizes.select("pivot", F.col("pivot").alias("doc_id"), "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    within = own.union(pivots).distinct().withColumn("other", F.lit(0))
    first = stored(_linked(within.drop("parts"), sets), "copy-links")

    # in split groups, what isn't connected with the pivot yet may be linked to other parts
    known = stored(components(_edges(first)), "copy-components")
    of = lambda name: known.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    split = first.select("pivot", "doc_id").distinct().join(sizes.where("parts > 1"), "pivot")
    apart = F.coalesce("doc_id_component", "doc_id") != F.coalesce("pivot_component", "pivot")
    loose = stored(split.join(of("pivot"), "pivot", "left").join(of("doc_id"), "doc_id", "left").where(apart).select("pivot", "doc_id", "parts"), "copy-loose")
    counts = stored(loose.groupBy("pivot").agg(F.count(F.lit(1)).alias("members")), "copy-loose-sizes").select("pivot", _number("members", 2 * PART_MEMBERS).alias("others"))
    every = lambda last: F.explode(F.sequence(F.lit(0), last))
    # two parts at a time, so that each set is sent to half as many tasks
    across = loose.join(counts, "pivot").select("pivot", every(F.shiftright(F.col("parts") - 1, 1)).alias("part"), part("others").alias("other"), "doc_id").union(
        own.join(counts, "pivot").select("pivot", F.shiftright("part", 1).alias("part"), every(F.col("others") - 1).alias("other"), "doc_id")
    ).distinct()
    return _edges(first.union(_linked(across, sets)))


def _edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id long, text).

    ``component_id`` is the least doc_id that links connect a document with, its own included. A text without
    words has no shingles and is linked with nothing.
    """
    documents = documents.select("doc_id", "text")
    sets = stored(summaries(documents), "shingle-sets")
    digest = ["n", "digest", "digest2"]
    classes = stored(sets.where("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    rare = stored(_rare_shingles(sets).join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "rare-shingles")
    groups = stored(filed_together(rare), "copy-groups")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(list(shingle_sets(batch.column("text"))))], ["doc_id", "shingles"])

    wanted = stored(groups.select("doc_id").distinct(), "copy-candidates")
    whole_sets = stored(documents.join(join_side(wanted), "doc_id", "left_semi").mapInArrow(whole, "doc_id long, shingles array<long>"), "candidate-sets")
    found = components(find_links(groups, whole_sets))

    own = classes.join(found, F.col("first_id") == F.col("node"), "left").select(
        *[F.col(name).alias(f"own_{name}") for name in digest], F.coalesce("component", "first_id").alias("component")
    )
    same = [F.col(name) == F.col(f"own_{name}") for name in digest]
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sets.join(stored(own, "set-components"), same, "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
