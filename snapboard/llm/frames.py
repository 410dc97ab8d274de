"""Small helpers for DataFrames whose column names are not known beforehand."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: So many ids (16 MB) may go to every task.
BROADCAST_IDS = 1 << 21


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores added until no frame has such a column."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_aside(documents: DataFrame, *made: str) -> tuple[DataFrame, list[Column]]:
    """``documents`` for an operator that makes the columns ``made``, and the documents' own columns to select afterwards.

    Own columns with such names have free names in between.
    """
    names = {name: free_name(name + "_", documents) for name in documents.columns if name.lower() in made}
    return documents.withColumnsRenamed(names), [F.col(names.get(name, name)).alias(name) for name in documents.columns]


def join_side(ids: DataFrame) -> DataFrame:
    """``ids`` as one side of a join with texts: sent to every task if they are few, so that the texts stay
    where they are, and shuffled otherwise. They are counted, so they should be a stored table."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query in the block as soon as it ends, not when the session gets to it.

    For large steps whose results are written and read back.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
