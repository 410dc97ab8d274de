"""Streaming window gains over stored polls, one closed hour window at a time.

Polls arrive in time order, each as whole files. A window ``[h - hours, h]``
is complete once a poll at or after ``h`` has been seen; each micro-batch
emits exactly the windows it completed, computed from the poll store, and
replaces them in the output (partitioned by ``window_end``), so a replayed
batch rewrites identical windows. The last window of the history is emitted
by the batch that brings the poll at its end hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapboard.operators.gains import GAINS_COLUMNS, _first_last
from snapboard.sources import store
from snapboard.sources.tables import SNAPSHOT_SCHEMA


def windows_between(polls: DataFrame, first_end: datetime, last_end: datetime, hours: int) -> DataFrame:
    """Gains of every window whose end hour h is in ``[first_end, last_end]``."""
    lo = first_end - timedelta(hours=hours)
    rows = polls.where(F.col("timestamp").between(F.lit(lo).cast("timestamp"), F.lit(last_end).cast("timestamp")))
    hour = F.date_trunc("hour", F.col("timestamp"))
    first = F.when(hour == F.col("timestamp"), hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))
    ends = F.sequence(first, first + F.make_dt_interval(F.lit(0), F.lit(hours)), F.expr("INTERVAL 1 HOUR"))
    expanded = rows.withColumn("window_end", F.explode(ends)).where(
        (F.col("timestamp") >= F.col("window_end") - F.make_dt_interval(F.lit(0), F.lit(hours)))
        & F.col("window_end").between(F.lit(first_end).cast("timestamp"), F.lit(last_end).cast("timestamp"))
    )
    return _first_last(expanded, ["window_end", "discord_id", "ei_name"]).select("window_end", *GAINS_COLUMNS)


def gains_batch(batch: DataFrame, root: str, hours: int = 1) -> int:
    """Store the batch's polls and emit the windows they complete; returns how many."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return 0
    store.write_history(batch, f"{root}/polls")
    first_poll, newest = store.stored_span(spark, f"{root}/polls")
    start = first_poll.replace(minute=0) + timedelta(hours=hours)
    done = newest.replace(minute=0)
    # written after the windows, so that windows lost in a failed write are made again
    progress = f"{root}/progress"
    emitted = None
    if store.exists(spark, f"{progress}/_SUCCESS"):
        emitted = spark.read.parquet(progress).agg(F.max("last_window")).collect()[0][0]
    begin = start if emitted is None else datetime.fromtimestamp(emitted, timezone.utc) + timedelta(hours=1)
    if begin > done:
        return 0
    polls = store.read_history(spark, f"{root}/polls", since=begin - timedelta(hours=hours), until=done)
    windows = windows_between(polls, begin, done, hours)
    (windows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_end").parquet(f"{root}/windows"))
    spark.range(1).select(F.lit(int(done.timestamp())).cast("long").alias("last_window")).write.mode("append").parquet(progress)
    return int((done - begin) / timedelta(hours=1)) + 1


def start_window_gains(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    hours: int = 1,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet files of polls landing in time order."""
    polls = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = polls.writeStream.foreachBatch(lambda df, _epoch: gains_batch(df, root, hours)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted window, with the output columns in order."""
    return spark.read.parquet(f"{root}/windows").select("window_end", *GAINS_COLUMNS)
