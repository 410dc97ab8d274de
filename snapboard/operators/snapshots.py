"""Time-slicing of the snapshot history: ranges, latest poll, as-of state, baseline.

History is a panel of account x poll rows keyed by (discord_id, ei_name,
timestamp). Instants are literal arguments, so every time filter is pushed to
the Parquet scan (and prunes partitions of a store partitioned by poll).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapboard.operators.ordering import asc, desc, with_position
from snapboard.settings import DEFAULT_SETTINGS, Settings

KEY = ["discord_id", "ei_name"]


def _ts(instant: datetime):
    return F.lit(instant).cast("timestamp")


def history_range(history: DataFrame, lo: datetime, hi: datetime, with_pos: bool = False) -> DataFrame:
    """Rows with ``lo <= timestamp <= hi``; optionally ``pos`` in time order.

    ``pos`` is the place by timestamp, then discord_id, then ei_name.
    """
    rows = history.where(F.col("timestamp").between(_ts(lo), _ts(hi)))
    if not with_pos:
        return rows
    out = with_position(rows, [asc("timestamp"), asc("discord_id"), asc("ei_name")], name="pos")
    return out.withColumn("pos", F.col("pos").cast("bigint"))


def event_range(history: DataFrame, as_of: datetime, settings: Settings = DEFAULT_SETTINGS,
                with_pos: bool = False) -> DataFrame:
    """History of the event so far: ``[start, min(as_of, end)]``, empty before the start."""
    hi = min(as_of, settings.event_end)
    if as_of < settings.event_start:
        return history.where(F.lit(False))
    return history_range(history, settings.event_start, hi, with_pos)


def last_poll_time(history: DataFrame, as_of: datetime) -> DataFrame:
    """One row: ``last_poll`` = newest timestamp at or before ``as_of`` (null if none)."""
    return history.where(F.col("timestamp") <= _ts(as_of)).agg(
        F.max("timestamp").alias("last_poll")
    )


def latest_snapshot(history: DataFrame, as_of: datetime, with_pos: bool = False) -> DataFrame:
    """Rows of the newest poll at or before ``as_of``.

    The poll time is a one-row aggregate broadcast into a semi join, so only
    that poll's rows survive; accounts missing from it are absent.
    """
    newest = F.broadcast(last_poll_time(history, as_of))
    rows = history.where(F.col("timestamp") <= _ts(as_of)).join(
        newest, F.col("timestamp") == F.col("last_poll"), "left_semi"
    )
    if not with_pos:
        return rows
    out = with_position(rows, [desc("soul_eggs"), asc("discord_id"), asc("ei_name")], name="pos")
    return out.withColumn("pos", F.col("pos").cast("bigint"))


def snapshot_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Latest row per account at or before ``instant``, however old.

    One aggregate per account keeps the row with the greatest timestamp
    (``max_by``), combined map-side, so at most one row per account and map
    task crosses the network. Whole rows are kept, so each task sorts its own.
    """
    cols = [c for c in history.columns if c not in KEY]
    latest = (
        history.where(F.col("timestamp") <= _ts(instant))
        .groupBy(*KEY)
        .agg(F.max_by(F.struct(*cols), F.col("timestamp")).alias("__row"))
    )
    return latest.select(*[F.col(c) if c in KEY else F.col(f"__row.{c}").alias(c) for c in history.columns])


def baseline_selection(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of the first poll inside the event window (both ends included)."""
    window = history.where(
        F.col("timestamp").between(_ts(settings.event_start), _ts(settings.event_end))
    )
    first = F.broadcast(window.agg(F.min("timestamp").alias("__first")))
    return window.join(first, F.col("timestamp") == F.col("__first"), "left_semi")


def end_state(history: DataFrame, as_of: datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The snapshot to score at ``as_of``.

    While the event runs (``as_of <= end``) it is the newest poll; afterwards
    every account's last row at or before the end, however old.
    """
    if as_of <= settings.event_end:
        return latest_snapshot(history, as_of)
    return snapshot_as_of(history, settings.event_end)


def phase_expr(ts, settings: Settings = DEFAULT_SETTINGS):
    """'pre' / 'live' / 'post' for a timestamp column."""
    return (
        F.when(ts < _ts(settings.event_start), F.lit("pre"))
        .when(ts <= _ts(settings.event_end), F.lit("live"))
        .otherwise(F.lit("post"))
    )


def phase_tag(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per poll time: its phase and how many accounts it holds."""
    polls = history.groupBy("timestamp").agg(F.count(F.lit(1)).alias("accounts"))
    return polls.select("timestamp", phase_expr(F.col("timestamp"), settings).alias("phase"), "accounts")


def data_freshness(history: DataFrame, as_of: datetime, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Phase of the clock and the newest poll time at or before it."""
    return last_poll_time(history, as_of).select(
        F.lit(settings.phase(as_of)).alias("phase"), "last_poll"
    )
