"""Positions, ranks, running sums and quantiles equal plain windows over skewed input.

The input has a hot value holding a third of the rows, nulls, and repeated
keys. Sort partitions are kept apart, so that groups and ties cross their borders.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapboard.operators.ordering import asc, desc, quantiles, sorted_rows, with_position, with_rank


@pytest.fixture(scope="module", autouse=True)
def many_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(3000):
        group = None if i % 11 == 0 else "hot" if i % 3 == 0 else f"g{i % 7}"
        value = None if i % 50 == 0 else float((i * 7919) % 400) if i % 3 else 5.0
        rows.append((i, group, value))
    return spark.createDataFrame(rows, "id long, grp string, v double")


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_position_equals_row_number(skewed, by):
    got = with_position(skewed, [desc("v"), asc("id")], by=by, name="pos")
    w = Window.partitionBy(*by).orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    want = skewed.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_running_sum_equals_window(skewed, by):
    data = skewed.withColumn("x", F.coalesce("v", F.lit(0.0)))
    got = with_position(data, [asc("x"), asc("id")], by=by, running_sum=("x", "cum"))
    w = Window.partitionBy(*by).orderBy("x", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = data.withColumn("cum", F.sum("x").over(w)).withColumn("pos", F.count("x").over(w))
    columns = ["id", "pos", "cum"]  # whole numbers, so the sums are exact
    assert sorted(got.select(columns).collect()) == sorted(want.select(columns).collect())


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_rank_equals_sql_rank(skewed, by):
    got = with_rank(skewed, [desc("v")], by=by, name="r")
    w = Window.partitionBy(*by).orderBy(F.col("v").desc_nulls_last())
    want = skewed.withColumn("r", F.rank().over(w))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_quantiles_equal_numpy(skewed):
    got = quantiles(skewed.where("grp is not null"), "v", [0.25, 0.5, 0.75], by=["grp"]).collect()
    pdf = skewed.toPandas().dropna()
    assert len(got) == 3 * pdf["grp"].nunique()
    for r in got:
        vals = pdf.loc[pdf["grp"] == r.grp, "v"].to_numpy()
        assert r.n == len(vals)
        assert abs(r.q - np.percentile(vals, r.p * 100)) <= 1e-9 * max(1.0, abs(r.q))


def test_one_value_in_all_rows_is_spread(skewed):
    same = skewed.withColumn("v", F.lit(1.0))
    sizes = [r["count"] for r in sorted_rows(same, ["v"]).groupBy("__part").count().collect()]
    assert sum(sizes) == 3000
    assert max(sizes) < 1000  # eight sort partitions
    assert {r.r for r in with_rank(same, ["v"], name="r").select("r").distinct().collect()} == {1}


def test_places_are_joined_without_moving_the_rows(skewed, capsys):
    # a limit between the size of the few places and that of the rows
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark, before = skewed.sparkSession, skewed.sparkSession.conf.get(setting)
    spark.conf.set(setting, "24k")
    try:
        with_position(skewed.withColumn("text", F.sha2(F.col("id").cast("string"), 512)), [desc("v"), asc("id")], by=["grp"]).explain()
    finally:
        spark.conf.set(setting, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_rows(skewed):
    assert with_position(skewed.where("id < 0"), ["v"]).count() == 0
    assert with_rank(skewed.where("id < 0"), ["v"]).count() == 0
