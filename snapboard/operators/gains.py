"""Window gains: first against last poll per account in closed hour windows.

A window ``[h - hours, h]`` includes both ends, so neighbouring windows share
their boundary poll. ``window_gains`` computes one window; ``hourly_gains``
computes every window at once by assigning each row to each window that
contains it and aggregating per (window_end, account) with ``min_by`` /
``max_by`` (a partial aggregation; no per-account sort is needed).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapboard.functions.numeric import round_even
from snapboard.operators.ordering import asc, desc
from snapboard.settings import DEFAULT_SETTINGS, Settings

KEY = ["discord_id", "ei_name"]
GAINS_COLUMNS = [
    "discord_id", "ei_name", "discord_name", "se_gain", "rank_start", "rank_end",
    "mer_start", "mer_end", "se_start", "se_end",
]


def _first_last(rows: DataFrame, group: list[str]) -> DataFrame:
    snap = F.struct("discord_name", "soul_eggs", "rank", "mer")
    agg = rows.groupBy(*group).agg(
        F.min_by(snap, F.col("timestamp")).alias("f"),
        F.max_by(snap, F.col("timestamp")).alias("l"),
    )
    return agg.select(
        *group,
        F.col("l.discord_name").alias("discord_name"),
        (F.col("l.soul_eggs") - F.col("f.soul_eggs")).alias("se_gain"),
        F.col("f.rank").alias("rank_start"),
        F.col("l.rank").alias("rank_end"),
        F.col("f.mer").alias("mer_start"),
        F.col("l.mer").alias("mer_end"),
        F.col("f.soul_eggs").alias("se_start"),
        F.col("l.soul_eggs").alias("se_end"),
    )


def window_bounds(as_of: datetime, hours: int) -> tuple[datetime, datetime]:
    end = as_of.replace(minute=0, second=0, microsecond=0)
    return end - timedelta(hours=hours), end


def window_gains(history: DataFrame, as_of: datetime, hours: int = 1) -> DataFrame:
    """Per account, first against last poll in ``[end - hours, end]``, end = top of the hour."""
    start, end = window_bounds(as_of, hours)
    rows = history.where(
        F.col("timestamp").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    )
    return _first_last(rows, KEY).select(*GAINS_COLUMNS)


def hourly_gains(history: DataFrame, hours: int = 1) -> DataFrame:
    """``window_gains`` for every whole hour h with ``[h - hours, h]`` inside the history.

    h runs from the first poll's hour plus ``hours`` to the last poll's hour.
    """
    hour = F.date_trunc("hour", F.col("timestamp"))
    # windows ending at the first whole hour at or after the poll, and the next ones
    first_end = F.when(hour == F.col("timestamp"), hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))
    ends = F.sequence(first_end, first_end + F.make_dt_interval(F.lit(0), F.lit(hours)),
                      F.expr("INTERVAL 1 HOUR"))
    expanded = history.withColumn("window_end", F.explode(ends)).where(
        F.col("timestamp") >= F.col("window_end") - F.make_dt_interval(F.lit(0), F.lit(hours))
    )
    bounds = history.agg(
        (F.date_trunc("hour", F.min("timestamp")) + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("lo"),
        F.date_trunc("hour", F.max("timestamp")).alias("hi"),
    )
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    expanded = expanded.where(F.col("window_end").between(lo, hi))
    return _first_last(expanded, ["window_end", *KEY]).select("window_end", *GAINS_COLUMNS)


def top_gainers(gains: DataFrame, min_gain: float = DEFAULT_SETTINGS.min_report_gain,
                limit: int = DEFAULT_SETTINGS.report_rows) -> DataFrame:
    """Gains at or above ``min_gain``, largest first, numbered 1..limit."""
    return top_k(gains.where(F.col("se_gain") >= min_gain),
                 [desc("se_gain"), asc("discord_id"), asc("ei_name")], limit).select(
        "pos", *GAINS_COLUMNS
    )


def top_k(df: DataFrame, order, limit: int, name: str = "pos") -> DataFrame:
    """The first ``limit`` rows in ``order`` with their place 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``limit`` rows); numbering the at most ``limit`` survivors is cheap.
    """
    from pyspark.sql import Window

    sort_cols = [k.sort(k.column) for k in order]
    best = df.orderBy(*sort_cols).limit(limit)
    # the window sees at most `limit` rows
    return best.withColumn(name, F.row_number().over(Window.orderBy(*sort_cols)).cast("int"))


def _short_se(v: Column) -> Column:
    """Short SE form: from 1e21 up, v / 1e21 to 2 places plus 's'; else whole v / 1e18 plus 'Q'."""
    big = F.concat(F.regexp_replace(F.format_number(round_even(v / F.lit(1e21), 2), 2), ",", ""), F.lit("s"))
    small = F.concat((v / F.lit(1e18)).cast("bigint").cast("string"), F.lit("Q"))
    return F.when(v >= F.lit(1e21), big).otherwise(small)


def _move(start: Column, end: Column, up: Column, down: Column, fmt=None) -> Column:
    s = fmt(start) if fmt else start.cast("string")
    e = fmt(end) if fmt else end.cast("string")
    arrow = F.when(up, F.lit("↗")).when(down, F.lit("↘")).otherwise(F.lit("→"))
    return F.concat_ws(" ", s, arrow, e)


def _fixed3(v: Column) -> Column:
    return F.regexp_replace(F.format_number(round_even(v, 3), 3), ",", "")


def display_gains(top: DataFrame) -> DataFrame:
    """Movement report of the top gainers: short SE values and arrows for rank and MER."""
    rs, re_ = F.col("rank_start"), F.col("rank_end")
    ms, me = F.col("mer_start"), F.col("mer_end")
    return top.select(
        "pos", "discord_name", "ei_name",
        _short_se(F.col("se_start")).alias("se_start"),
        _short_se(F.col("se_end")).alias("se_end"),
        _short_se(F.col("se_gain")).alias("se_gain"),
        _move(rs, re_, re_ < rs, re_ > rs).alias("rank_move"),
        _move(ms, me, me > ms, me < ms, _fixed3).alias("mer_move"),
    )
