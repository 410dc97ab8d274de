"""The organiser's checks against plain Python over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from snapboard.operators.review import registration_repairs
from snapboard.plans import jobs, queries

SCALES = ["sf0.01", "odd"]


def by_account(rows):
    accounts = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.timestamp):
        accounts[row.discord_id, row.ei_name].append(row)
    return accounts


@pytest.mark.parametrize("scale", SCALES)
def test_activity_sessions(spark, data_root, scale):
    folder, want = f"{data_root}/{scale}", []
    for key, rows in by_account(spark.read.parquet(f"{folder}/poll_history.parquet").collect()).items():
        start = None
        for before, row, after in zip(rows, rows[1:], rows[2:] + [None]):
            grew = lambda a, b: b is not None and (b.soul_eggs > a.soul_eggs or b.num_prestiges > a.num_prestiges)
            if grew(before, row):
                start, polls = (before, 1) if start is None else (start, polls + 1)
                if not grew(row, after):
                    want.append((*key, start.timestamp, row.timestamp, polls, row.soul_eggs - start.soul_eggs, row.num_prestiges - start.num_prestiges))
                    start = None
    assert sorted(map(tuple, queries.activity_sessions(spark, folder).collect())) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_poll_audit(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    slot = lambda at: at.replace(minute=at.minute // 30 * 30, second=0, microsecond=0)
    polls, accounts, invalid = defaultdict(set), defaultdict(set), defaultdict(int)
    for row in jobs.snapshot_append(spark, folder).collect():
        polls[slot(row.timestamp)].add(row.timestamp)
        accounts[slot(row.timestamp)].add((row.discord_id, row.ei_name))
    for row in jobs.ingest_feed_json(spark, folder).collect():
        invalid[slot(row.fetched_at)] += not row.valid
    want, at, before = [], min([*polls, *invalid]), None
    while at <= max([*polls, *invalid]):
        here = accounts.get(at)
        compared = (len(before - here), len(here - before)) if here and before else (None, None)
        want.append((at, len(polls.get(at, ())), len(here or ()), *compared, invalid.get(at, 0)))
        before, at = here or before, at + timedelta(minutes=30)
    assert sorted(map(tuple, jobs.poll_audit(spark, folder).collect())) == want


def test_handicap_fit(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {row.parameter: row for row in queries.handicap_fit(spark, folder).collect()}
    accounts = [(math.log((row.eb_start + row.eb_end) / 2 if row.eb_end else row.eb_start), math.log(row.se_gain))
                for row in queries.player_scores(spark, folder).collect() if row.se_gain > 0 and (row.eb_end or row.eb_start)]
    guilds = [(math.log(row.active_members), math.log(row.sum_score)) for row in queries.guild_standings(spark, folder).collect() if row.sum_score > 0]
    for name, current, points in (("account_strength", 0.235, accounts), ("guild_size", 0.5, guilds)):
        row, mean = got[name], [sum(axis) / len(points) for axis in zip(*points)]
        x, y = ([point[i] - mean[i] for point in points] for i in (0, 1))
        xy, xx, yy = (sum(a * b for a, b in zip(*pair)) for pair in ((x, y), (x, x), (y, y)))
        assert (row.n, row.current) == (len(points), current)
        assert math.isclose(row.fitted, xy / xx, rel_tol=1e-8) and math.isclose(row.r, xy / math.sqrt(xx * yy), rel_tol=1e-8)
    none = queries.handicap_fit(spark, folder).limit(0)
    assert [name for name, _ in none.dtypes] == ["parameter", "n", "current", "fitted", "r"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def repairs(matches, scores, most):
    want = []
    for match in matches:
        if match.match_status not in ("ambiguous_owner", "not_found"):
            continue
        found = []
        for account in scores:
            apart = edits(str(match.reg_discord_id), str(account.discord_id))
            if apart <= most:
                claims = sum((m.discord_id, m.ei_name) == (account.discord_id, account.ei_name) for m in matches)
                found.append((apart, edits(match.reg_ei_name.lower(), account.ei_name.lower()), account.discord_id, account.ei_name, account.discord_name, claims))
        own = (match.reg_discord_id, match.reg_ei_name, match.guild, match.match_status)
        want += [(*own, pos, *f[2:5], *f[:2], f[5]) for pos, f in enumerate(sorted(found), 1)] or [(*own, 0, *[None] * 6)]
    return sorted(want)


def test_registration_repairs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = repairs(queries.registration_match(spark, folder).collect(), queries.player_scores(spark, folder).collect(), 2)
    assert want
    assert sorted(map(tuple, queries.registration_repairs(spark, folder).collect())) == want


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_ids_of_any_length_within_some_edits_are_found(spark, most):
    ids = [7, 12, 123, 1234, 12345, 13245, 123456, 999999, 1234567, 112345, 52341, 2345, 34512]
    scores = spark.createDataFrame([(i, f"n{i}", "o") for i in ids], "discord_id long, ei_name string, discord_name string")
    lost = [(i, "n1", "g", "not_found", None, None) for i in (1, 12345, 54321, 99, 88888888888)] + [(7, "x", "g", "exact", 7, "n7")]
    matches = spark.createDataFrame(lost, "reg_discord_id long, reg_ei_name string, guild string, match_status string, discord_id long, ei_name string")
    got = registration_repairs(matches, scores, most).collect()
    key = lambda row: tuple((value is None, value) for value in row)
    assert sorted(map(tuple, got), key=key) == sorted(repairs(matches.collect(), scores.collect(), most), key=key)
