"""Typed access to the stored tables.

Every reader takes the folder that holds the tables as an argument. Parquet
scans are lazy, so filters and column selections of later steps reach the
scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_COLUMNS = [
    "discord_id", "discord_name", "ei_name", "earnings_bonus", "soul_eggs",
    "prophecy_eggs", "mer", "truth_eggs", "num_prestiges", "rank", "timestamp",
]

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("discord_id", T.LongType()),
    T.StructField("discord_name", T.StringType()),
    T.StructField("ei_name", T.StringType()),
    T.StructField("earnings_bonus", T.DoubleType()),
    T.StructField("soul_eggs", T.DoubleType()),
    T.StructField("prophecy_eggs", T.IntegerType()),
    T.StructField("mer", T.DoubleType()),
    T.StructField("truth_eggs", T.IntegerType()),
    T.StructField("num_prestiges", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
])

REGISTRATION_COLUMNS = ["discord_id", "discord_name", "ei_name", "guild", "registered_at"]

REGISTRATION_SCHEMA = T.StructType([
    T.StructField("discord_id", T.LongType()),
    T.StructField("discord_name", T.StringType()),
    T.StructField("ei_name", T.StringType()),
    T.StructField("guild", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

FEED_RECORD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def poll_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshots, one row per account per poll."""
    return read_table(spark, folder, "poll_history").select(*SNAPSHOT_COLUMNS)


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored registrations, one row per account key as typed."""
    return read_table(spark, folder, "registrations").select(*REGISTRATION_COLUMNS)


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw board payload records as landed."""
    return read_table(spark, folder, "feed_records").select(*FEED_RECORD_SCHEMA.fieldNames())


def form_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export of the registration form."""
    return read_table(spark, folder, "form_responses")
