"""Joins of many rows with a table of one row per key, where a few keys are very frequent."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 32


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], spread_by: Sequence[str],
                 spread: int = SPREAD) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, with each key's rows dealt to ``spread`` groups.

    ``per_key`` holds one row per key, which is repeated for every group;
    ``spread_by`` are the columns that tell the rows of a key apart. A key
    with a third of all rows so puts at most about a hundredth of them in a task.
    """
    group = F.pmod(F.xxhash64(*spread_by), F.lit(spread)).cast("int")
    copies = per_key.withColumn("__group", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return rows.withColumn("__group", group).join(copies, [*keys, "__group"]).drop("__group")
