"""Exact search for the vectors with the largest inner products, by a vector-approximation file.

Vectors are dealt into blocks. A block holds, besides its vectors, a file of approximations:
for each component the number of the cell, of ``CELLS`` equal ones between the block's least and
largest value, that it falls in. A search scans the cells, which bound each inner product from both sides,
drops what can't be among the best, and reads the exact vectors in the order of
their bounds until no bound is above the kth best product found. The blocks' answers are merged.

Queries are dealt into blocks as well, and each pair of blocks is one piece of work of
bounded size, so neither side is ever held whole. Since every block is sent a copy of the queries, blocks of
many vectors are larger, up to a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
#: From so many blocks on, blocks get larger, up to so many components.
BLOCKS = 64
COMPONENTS = 1 << 22
#: So many bounds of products are held at once.
BOUNDS = 1 << 24
CELLS = 32


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x).

    Rows whose vector is null or has a null, NaN or infinite component are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")
    )


def _blocks(vectors: DataFrame, prefix: str, parts: int) -> DataFrame:
    """Vectors of one length packed into ``parts`` blocks, each one row."""
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        matrix = np.array(group["vector"].tolist(), np.int64)
        return pd.DataFrame({
            "size": [int(group["size"].iloc[0])], "block": [int(group["block"].iloc[0])], f"{prefix}_ids": [group["vec_id"].to_numpy(np.int64).tobytes()], f"{prefix}_rows": [matrix.tobytes()],
        })

    return vectors.withColumns({"size": F.size("vector"), "block": block}).groupBy("size", "block").applyInPandas(
        packed, f"size int, block long, {prefix}_ids binary, {prefix}_rows binary"
    )


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, product) of each query's k largest products in a block, ties to the smaller id."""
    low = rows.min(axis=0)
    width = (rows.max(axis=0) - low) // CELLS + 1
    cells = ((rows - low) // width).T.astype(np.float64)
    at_once = max(1, BOUNDS // len(rows))
    for first in range(0, len(queries), at_once):
        some = slice(first, first + at_once)
        yield from _search_cells(queries[some], query_ids[some], rows, ids, k, low, width, cells)


def _search_cells(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, low: np.ndarray, width: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    # a product lies between that with the cells' lower corner and ``spread`` more
    corner = (queries @ low)[:, None] + (queries * width).astype(np.float64) @ cells
    rise, fall = np.maximum(queries * (width - 1), 0).sum(axis=1), np.minimum(queries * (width - 1), 0).sum(axis=1)
    for query, query_id, bounds, up, down in zip(queries, query_ids, corner, rise, fall):
        own = ids != query_id
        if k <= np.count_nonzero(own):
            least = np.partition(bounds[own], -k)[-k] + down
            own &= bounds + up >= least
        left = np.flatnonzero(own)
        left = left[np.argsort(-bounds[left], kind="stable")]
        best: list[tuple[int, int]] = []
        for first in range(0, len(left), 4 * k):
            if len(best) == k and bounds[left[first]] + up < -best[-1][0]:
                break
            read = left[first:first + 4 * k]
            best = sorted(best + list(zip((-(rows[read] @ query)).tolist(), ids[read].tolist())))[:k]
        for product, found in best:
            yield int(query_id), found, -product


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner products for each query.

    Both tables are (vec_id, vector of whole numbers). A query's own vec_id is no answer to it, nor are
    vectors of another length. Fewer than k answers come where there are fewer. Products
    are exact while below 2**53.

    Equal rows count once. Rows of one vec_id with different vectors are each a candidate, so this vec_id can have
    several ranks; as a query, the vec_id has the least of its vectors.
    """
    vectors = vectors.select("vec_id", "vector").distinct()
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    parts = lambda rows, size=BLOCK: max(1, -(-rows // size))
    rows, components = vectors.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    blocks = max(min(parts(rows), BLOCKS), parts(components, COMPONENTS))
    # most vectors have one length, so queries are sent to each block by its number rather than by the length alone
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = _blocks(queries, "q", parts(queries.count())).withColumn("block", number)
    # Spark takes the copies of the queries for a single one, and would gather them all in the driver to broadcast them
    pairs = asked.hint("merge").join(_blocks(vectors, "v", blocks), ["size", "block"])

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                unpack = lambda ids, rows: (np.frombuffer(rows, np.int64).reshape(-1, pair.size_), np.frombuffer(ids, np.int64))
                found = search_block(*unpack(pair.q_ids, pair.q_rows), *unpack(pair.v_ids, pair.v_rows), k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = pairs.withColumnRenamed("size", "size_").where("size_ > 0").mapInPandas(searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
