"""Published ingest, sync, freeze and export jobs.

Like ``snapboard.plans.queries``, each job takes a session and the folder of
the stored tables. Jobs that write put their tables in a new run folder
under the session's shared checkpoint root and return what they stored,
read back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapboard.operators import guilds, review, series, snapshots, stats
from snapboard.plans import queries
from snapboard.plans.competition import Competition
from snapboard.session import remove_folder, run_folder, stored, temporary_tables, use_utc
from snapboard.settings import DEFAULT_SETTINGS, utc
from snapboard.sources import feed, forms, store, tables

S = DEFAULT_SETTINGS


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.feed_records(spark, folder)


# feed ----------------------------------------------------------------------

def ingest_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payload records parsed into typed rows, invalid ones flagged with a reason."""
    return feed.parse_feed(_records(spark, folder))


def poll_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rank of every valid record within its fetch, before dedupe."""
    return feed.poll_rank(stored(feed.parse_feed(_records(spark, folder)), "poll_rank"))


def snapshot_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid record with ``kept``: the lowest-ranked row per (fetch, account)."""
    valid = stored(feed.parse_feed(_records(spark, folder)).where(F.col("valid")), "snapshot_dedupe")
    ranked = feed.feed_rank(valid)
    return feed.snapshot_dedupe(ranked).select(
        "fetch_id", "position", "discord_id", "ei_name", "rank", "soul_eggs", "kept"
    )


def ingest_feed(records: DataFrame, root: str) -> DataFrame:
    """Parse, quarantine, rank, dedupe and store landed records under ``root``.

    Writes ``quarantine`` (invalid records with a reason), ``duplicates``
    (dropped key duplicates) and ``history`` (replacing each ingested minute).
    Returns the stored history.
    """
    spark = records.sparkSession
    # parse once: the quarantine, the ranking and both writes read these rows
    parsed = stored(feed.parse_feed(records), "feed_parsed")
    (parsed.where(~F.col("valid")).select("fetch_id", "fetched_at", "position", "reason")
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    # a later fetch replaces an earlier one even if none of its records is valid
    valid = feed.latest_fetch_per_minute(parsed).where(F.col("valid"))
    ranked = feed.feed_rank(feed.snapshot_dedupe(valid))
    ranked.where(~F.col("kept")).drop("kept").write.mode("overwrite").parquet(f"{root}/duplicates")
    # ranking has sorted the rows by fetch, of which each minute has one
    store.write_history(ranked.where(F.col("kept")), f"{root}/history", gathered=True)
    return store.read_history(spark, f"{root}/history")


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshot rows made from the landed feed, in a new store."""
    with temporary_tables(spark):
        return ingest_feed(_records(spark, folder), run_folder(spark, "feed_ingest"))


def snapshot_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history after appending the ingested feed polls, minute by minute."""
    with temporary_tables(spark):
        ingested = ingest_feed(_records(spark, folder), run_folder(spark, "snapshot_append"))
    # only the ingested minutes are written; the others are read where they are
    return store.replace_minutes(tables.poll_history(spark, folder), ingested)


def poll_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missed and incomplete polls in the history, the landed ones included."""
    parsed = stored(feed.parse_feed(_records(spark, folder)), "poll_audit")
    # ranks don't matter here, so the valid records of each minute's last fetch can stand for the ingested rows
    latest = feed.latest_fetch_per_minute(parsed).where("valid").select("timestamp", "discord_id", "ei_name")
    history = tables.poll_history(spark, folder).select(*latest.columns)
    earlier = history.join(F.broadcast(latest.select("timestamp").distinct()), F.date_trunc("minute", history["timestamp"]) == latest["timestamp"], "left_anti")
    return review.poll_audit(stored(earlier.union(latest), "poll_audit"), parsed)


# registrations -------------------------------------------------------------

def _form(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.form_responses(spark, folder)


def ingest_registration_form(spark: SparkSession, folder: str) -> DataFrame:
    """The form export mapped to the registration columns, as raw text."""
    return forms.ingest_registration_form(_form(spark, folder))


def registration_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped form rows stripped, with an exactly parsed owner id."""
    cleaned = forms.registration_clean(forms.ingest_registration_form(_form(spark, folder)))
    return cleaned.select("response_no", "discord_id", "discord_name", "ei_name", "guild", "accepted")


def registration_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The latest accepted submission per typed account key."""
    return forms.registration_dedupe(forms.registration_clean(forms.ingest_registration_form(_form(spark, folder))))


def registration_sync(spark: SparkSession, folder: str, sync_time: datetime = utc(2026, 7, 16, 18, 0)) -> DataFrame:
    """Stored registrations after upserting the form export, as a new version."""
    root = run_folder(spark, "registration_sync")
    store.write_registration_version(tables.registrations(spark, folder), root)
    form = _form(spark, folder)
    synced = forms.sync_registrations(form, store.read_registrations(spark, root), sync_time)
    store.write_registration_version(synced, root)
    rejected = forms.registration_clean(forms.ingest_registration_form(form)).where(~F.col("accepted"))
    rejected.select("response_no", "raw_id").write.mode("overwrite").parquet(f"{root}/rejected")
    return store.read_registrations(spark, root)


def registration_upsert(spark: SparkSession, folder: str, sync_time: datetime = utc(2026, 7, 16, 18, 0)) -> DataFrame:
    """Stored registrations after an upsert of clean sign-ups, the last one of each account, as a new version."""
    use_utc(spark)
    signups = tables.read_table(spark, folder, "signups")
    last = signups.groupBy("discord_id", "ei_name").agg(
        F.max_by(F.struct("discord_name", "guild"), F.col("signup_no")).alias("last")
    ).select("discord_id", "ei_name", "last.discord_name", "last.guild")
    root = run_folder(spark, "registration_upsert")
    store.write_registration_version(forms.registration_upsert(tables.registrations(spark, folder), last, sync_time), root)
    return store.read_registrations(spark, root)


# baseline --------------------------------------------------------------------

def baseline_freeze(spark: SparkSession, folder: str) -> DataFrame:
    """The frozen baseline: the first poll in the event window, written once."""
    use_utc(spark)
    path = f"{run_folder(spark, 'baseline_freeze')}/baseline"
    history = tables.poll_history(spark, folder)
    store.freeze_baseline(snapshots.baseline_selection(history), path)
    if not store.has_baseline(spark, path):
        return spark.createDataFrame([], tables.SNAPSHOT_SCHEMA)
    return store.read_baseline(spark, path)


# recap export ----------------------------------------------------------------

def recap_reports(comp: Competition) -> dict[str, DataFrame]:
    """Every final and recap report over one competition, by name."""
    open_board = comp.open_board
    gem = stats.hidden_gem(comp.active)
    limit = comp.settings.category_rows
    act, allc = comp.active, comp.competitors
    blank = F.regexp_replace("guild", r"(?U)[\s\x1c-\x1f]", "") == ""
    return {
        "final_leaderboard": open_board.where(F.col("rank") <= comp.settings.report_rows).select(
            "rank", "discord_id", "ei_name", "discord_name", "guild", "se_start", "se_end", "se_gain", "score"
        ),
        "competition_summary": stats.competition_summary(allc, comp.competitor_standings),
        "final_score_race": comp.final_score_race,
        "mer_vs_score": open_board.select(
            "discord_id", "ei_name", F.col("mer_end").alias("mer"), "score",
            F.when(blank, F.lit("Unregistered")).otherwise(F.col("guild")).alias("guild"),
        ),
        "score_histogram": stats.score_histogram(allc),
        "community_stats": stats.community_stats(allc, comp.medians, comp.gini),
        "executive_summary": stats.executive_summary(allc, comp.medians, comp.gini, stats.top_share(act)),
        "top_total_gain": stats.category_board(act, F.col("se_gain"), limit),
        "top_prestiges": stats.category_board(act, F.col("prestiges_gain"), limit),
        "top_efficiency": stats.category_board(act, stats.efficiency(), limit),
        "top_te_gain": stats.category_board(allc.where(F.col("te_gain") > 0), F.col("te_gain"), limit),
        "top_growth_pct": stats.category_board(act.where(F.col("se_start") > 0), F.col("se_gain_pct"), limit),
        "awards": stats.awards(allc, gem),
        "correlation_matrix": stats.correlation_matrix(allc),
        "prestige_gain_regression": stats.prestige_gain_regression(act),
        "lorenz_curve": stats.lorenz_curve(act),
        "tier_gain_boxplot": stats.tier_gain_boxplot(act),
        "start_vs_end": stats.start_vs_end(allc),
    }


def export_reports(comp: Competition, root: str, parallel: int = 4) -> list[tuple[str, int]]:
    """Write each non-empty report as its own dataset; returns (report, rows).

    The reports are independent small jobs over the same stored scores, so
    up to ``parallel`` of them are submitted at once from driver threads;
    Spark runs their tasks side by side.
    """

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        # counted from the written files, not computed again
        rows = df.sparkSession.read.schema(df.schema).parquet(path).count()
        if not rows:
            remove_folder(df.sparkSession, path)
        return name, rows

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        waiting = [pool.submit(copy_context().run, write, item) for item in recap_reports(comp).items()]
        results = [w.result() for w in waiting]
    return [(name, rows) for name, rows in results if rows]


def final_recap_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every recap report at the event's end; one row per written, non-empty report."""
    with temporary_tables(spark):
        written = export_reports(Competition.from_folder(spark, folder), run_folder(spark, "final_recap_export"))
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    # one summary row per report: at most eighteen rows
    return spark.createDataFrame(written, schema)


def scoreboard_export(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """The competitor board as a labelled CSV file in rank order, with the time of its clock."""
    with temporary_tables(spark):
        board = Competition.from_folder(spark, folder, as_of).competitor_board
        return store.export_scoreboard(board, f"{run_folder(spark, 'scoreboard_export')}/scoreboard", as_of)


# website ---------------------------------------------------------------------

def site_publish(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Bring in landed polls and form submissions, write every table of the website, and return the standings.

    The feed's invalid records and the form's rejected submissions are kept
    apart, in the run folders of the two jobs that bring them in.
    """
    root = run_folder(spark, "site_publish")
    with temporary_tables(spark):
        # the appended history is read where it is, since writing it once more would cost more than leaving out the replaced minutes
        history = snapshot_append(spark, folder)
        baseline = stored(snapshots.baseline_selection(history), "site-baseline")
        comp = Competition(history, registration_sync(spark, folder), as_of, baseline=baseline)
        board = stored(comp.phase_board(), "site-board")
        standings = stored(guilds.guild_standings(board, comp.settings), "site-standings")
        site = {
            "guild_standings": standings,
            "leaderboard": board,
            "guild_members": guilds.guild_roster(board, standings, comp.settings),
            "guild_score_race": series.race(comp.guild_series, "score", comp.poll_scores, standings),
            "guild_prestige_race": series.race(comp.guild_series, "prestiges", comp.poll_scores, standings),
            "player_series": series.player_series(history, comp.score_history, as_of, comp.settings),
            "guild_series": comp.guild_series,
            "data_freshness": snapshots.data_freshness(history, as_of),
        }
        for name, table in site.items():
            table.write.mode("errorifexists").parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/guild_standings")
