"""Published files, display values and stores, over the smallest tables and rows made up for the tests."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from snapboard.operators.snapshots import snapshot_as_of
from snapboard.plans import jobs, queries
from snapboard.plans.competition import Competition
from snapboard.session import run_folder, stored, temporary_tables
from snapboard.settings import utc
from snapboard.sources import store
from snapboard.sources.tables import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from snapboard.streaming.window_gains import gains_batch, read_windows


def snapshot(account: int, at, eggs: float = 1.0) -> tuple:
    return (account, f"owner{account}", f"name{account}", 1.0, eggs, 1, 1.0, 1, 1, 1, at)


def test_scoreboard_file_equals_the_board(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.scoreboard_export(spark, folder).collect()
    board = queries.competitor_board(spark, folder).orderBy("rank").collect()
    assert {r["Last Updated"] for r in got} == {"17 Jul 2026, 00:00"}
    fields = [(label, column) for column, label in store.SCOREBOARD_HEADER]
    assert [[r[label] for label, _ in fields] for r in got] == [[r[column] for _, column in fields] for r in board]


def test_upsert_adds_new_accounts_and_keeps_times(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = {(r.discord_id, r.ei_name): r for r in spark.read.parquet(f"{folder}/registrations.parquet").collect()}
    last = {}
    for r in spark.read.parquet(f"{folder}/signups.parquet").orderBy("signup_no").collect():
        last[r.discord_id, r.ei_name] = r
    got = {(r.discord_id, r.ei_name): r for r in jobs.registration_upsert(spark, folder).collect()}
    assert got.keys() == before.keys() | last.keys()
    added = {got[k].registered_at for k in last.keys() - before.keys()}
    assert len(added) <= 1
    for key, row in got.items():
        source = last.get(key) or before[key]
        assert (row.discord_name, row.guild) == (source.discord_name, source.guild)
        assert key not in before or row.registered_at == before[key].registered_at


def test_history_is_read_by_minute(spark):
    path = f"{run_folder(spark, 'history')}/history"
    times = [utc(2026, 7, 15, h, 30) for h in range(5)]
    store.write_history(spark.createDataFrame([snapshot(1, t) for t in times], SNAPSHOT_SCHEMA), path)
    assert store.stored_span(spark, path) == (times[0], times[-1])
    part = store.read_history(spark, path, since=times[1], until=times[2])
    assert part.count() == 2
    assert {file.rsplit("/", 2)[1] for file in part.inputFiles()} == {f"poll_minute={t:%Y%m%d%H%M}" for t in times[1:3]}


def test_a_write_that_stops_leaves_the_history_whole(spark, monkeypatch):
    path = f"{run_folder(spark, 'history')}/history"
    times = [utc(2026, 7, 15, hour) for hour in (1, 2, 3)]
    frame = lambda eggs, some: spark.createDataFrame([snapshot(i, t, eggs) for t in some for i in (1, 2)], SNAPSHOT_SCHEMA)
    read = lambda: sorted((row.timestamp.hour, row.discord_id, row.soul_eggs) for row in store.read_history(spark, path).collect())
    store.write_history(frame(1.0, times[:2]), path)
    before = read()
    broken = frame(2.0, times).withColumn("mer", F.when(F.col("timestamp") == times[2], F.raise_error(F.lit("stopped")).cast("double")).otherwise(1.0))
    with pytest.raises(Exception, match="stopped"):
        store.write_history(broken, path)
    assert read() == before
    with monkeypatch.context() as patched:
        patched.setattr(store, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.write_history(frame(2.0, times), path)
    assert read() == before
    # a commit that was cut short doesn't count
    with open(f"{path}/commits/000000001.json", "w") as cut:
        cut.write('{"2026071')
    assert read() == before
    store.write_history(frame(2.0, times[1:2]), path, replaced=[202607150100])
    assert [eggs for *_, eggs in read()] == [2.0, 2.0]


def test_latest_rows_equal_the_whole_history(spark):
    root = run_folder(spark, "latest")
    times = [utc(2026, 7, 15, hour) for hour in range(1, 7)]
    put = lambda eggs, t, owners: store.write_history(spark.createDataFrame([snapshot(i, t, eggs) for i in owners], SNAPSHOT_SCHEMA), f"{root}/history")
    steps = [(1.0, times[0], [1, 2, 3]), (2.0, times[2], [1, 2]), (3.0, times[1], [3, 4]), (4.0, times[2], [2, 5]), (5.0, times[5], [1]), (6.0, times[3], [5])]
    for step in steps:
        put(*step)
        for until in (times[3], times[4]):
            want = snapshot_as_of(store.read_history(spark, f"{root}/history"), until)
            for _ in range(2):
                got = store.latest_rows(spark, f"{root}/latest-{until.hour}", f"{root}/history", until=until)
                assert sorted(got.collect()) == sorted(want.collect())


def test_an_unfinished_baseline_is_written_again(spark):
    path = f"{run_folder(spark, 'baseline')}/baseline"
    os.makedirs(f"{path}/0-cut-short")
    rows = spark.createDataFrame([snapshot(1, utc(2026, 7, 15, 20))], SNAPSHOT_SCHEMA)
    assert store.freeze_baseline(rows, path)
    assert not store.freeze_baseline(rows.union(rows), path)
    assert store.read_baseline(spark, path).count() == 1


def test_windows_of_an_unrecorded_batch_are_made_again(spark):
    """Windows count as written only once the batch has recorded them."""
    root = run_folder(spark, "windows")
    start = utc(2026, 7, 15, 0)
    polls = [snapshot(1, start + timedelta(minutes=30 * i), float(i)) for i in range(9)]
    first, rest = [spark.createDataFrame(part, SNAPSHOT_SCHEMA) for part in (polls[:5], polls[5:])]
    assert gains_batch(first, root) == 2
    assert gains_batch(first, root) == 0
    assert gains_batch(rest, root) == 2
    assert sorted(r.se_gain for r in read_windows(spark, root).collect()) == [2.0] * 4


def test_temporary_tables_are_deleted(spark):
    kept = stored(spark.range(3), "kept")
    with temporary_tables(spark):
        gone = stored(spark.range(3), "gone").inputFiles()[0].removeprefix("file://")
        assert os.path.exists(gone)
    assert not os.path.exists(gone)
    assert kept.count() == 3


def test_recap_counts_equal_the_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.report: r.rows for r in jobs.final_recap_export(spark, folder).collect()}
    for report in ("lorenz_curve", "final_leaderboard", "awards"):
        assert rows[report] == getattr(queries, report)(spark, folder).count()
    assert 0 not in rows.values()


def test_every_table_of_the_website_is_published(spark, data_root):
    folder = f"{data_root}/sf0.001"
    standings = jobs.site_publish(spark, folder)
    comp = Competition(stored(jobs.snapshot_append(spark, folder), "history"), jobs.registration_sync(spark, folder))
    assert sorted(standings.collect()) == sorted(comp.standings.collect())
    root = standings.inputFiles()[0].split("/guild_standings/")[0]
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    assert sorted(read("guild_series").select("guild_key", "timestamp", "members", "n", "score").collect()) == sorted(
        comp.guild_series.select("guild_key", "timestamp", "members", "n", "score").collect()
    )
    polls = comp.poll_scores.select("timestamp").distinct().count()
    assert read("guild_score_race").count() == polls * read("guild_series").select("guild_key").distinct().count()
    assert read("leaderboard").count() == comp.scores.count() and read("data_freshness").count() == 1


def test_the_website_does_not_write_the_history_again(spark, data_root, monkeypatch):
    written = []

    def keep(df, job):
        kept = stored(df, job)
        if df.columns == SNAPSHOT_COLUMNS:
            written.append(kept.select("timestamp").distinct().count())
        return kept

    monkeypatch.setattr(jobs, "stored", keep)
    jobs.site_publish(spark, f"{data_root}/sf0.001")
    assert written == [1]  # the baseline's poll
