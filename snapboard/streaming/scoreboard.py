"""Streaming scoreboard: on each arriving poll, rescore and republish the board.

Per micro-batch of landed feed files: ingest them into the history store,
sync registrations from the form export (a failed read keeps the stored
ones), freeze the baseline once from the first live poll, and republish the
competitor board as a whole. The clock is the newest poll in the store, so
late files never move the board back in time. After the event each account's last row
counts; these rows are kept, and a batch adds only the polls it brought.
"""

from __future__ import annotations

import logging
from datetime import timezone
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapboard.operators import snapshots
from snapboard.plans.competition import Competition
from snapboard.session import temporary_tables
from snapboard.settings import DEFAULT_SETTINGS, Settings
from snapboard.sources import forms, store
from snapboard.sources.tables import FEED_RECORD_SCHEMA
from snapboard.streaming.ingest import ingest_batch

log = logging.getLogger(__name__)


def publish_batch(
    batch: DataFrame,
    root: str,
    read_form: Callable[[], DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
    batch_id: int = 0,
) -> str:
    """Apply one batch and republish; returns what happened ('pre', 'no_baseline', 'published')."""
    spark = batch.sparkSession
    ingest_batch(batch, root, batch_id)
    # polls that the stream brought go before those stored at first
    stored = (f"{root}/first", f"{root}/history")
    span = store.stored_span(spark, *stored)
    if span is None:
        return "empty"
    newest = store.read_history(spark, *stored, since=span[1]).agg(F.max("timestamp")).collect()[0][0]
    # collected timestamps are in this machine's time zone, without naming it
    clock = newest.astimezone(timezone.utc)
    regs_root = f"{root}/registrations"
    try:
        form = read_form()
    except AnalysisException as error:
        log.warning("form export not readable, stored registrations kept: %s", error)
    else:
        synced = forms.sync_registrations(form, store.read_registrations(spark, regs_root), clock)
        store.write_registration_version(synced, regs_root)
    if settings.phase(clock) == "pre":
        return "pre"
    base_path = f"{root}/baseline"
    if not store.has_baseline(spark, base_path):
        event = store.read_history(spark, *stored, since=settings.event_start, until=settings.event_end)
        store.freeze_baseline(snapshots.baseline_selection(event, settings), base_path)
    if not store.has_baseline(spark, base_path):
        return "no_baseline"
    # while the event is live its state is the newest poll; afterwards, each account's last row counts
    if settings.phase(clock) == "live":
        history = store.read_history(spark, *stored, since=span[1])
    else:
        history = store.latest_rows(spark, f"{root}/latest", *stored, until=settings.event_end)
    comp = Competition(history, store.read_registrations(spark, regs_root), clock, settings,
                       baseline=store.read_baseline(spark, base_path))
    with temporary_tables(spark):
        comp.competitor_board.write.mode("overwrite").parquet(f"{root}/board")
    return "published"


def start_scoreboard(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    read_form: Callable[[], DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoreboard stream; stores (history, registrations) must be initialised."""
    records = (
        spark.readStream.schema(FEED_RECORD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = records.writeStream.foreachBatch(
        lambda df, epoch: publish_batch(df, root, read_form, settings, epoch)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def init_stores(history: DataFrame, registrations: DataFrame, root: str) -> None:
    """Seed the stores with the stored history and registrations."""
    store.write_history(history, f"{root}/first")
    store.write_registration_version(registrations, f"{root}/registrations")
