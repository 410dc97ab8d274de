"""Feed and form ingestion against plain-Python parsing of the same rows."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
import pyarrow.parquet as pq
import pytest

from snapboard.plans import jobs
from snapboard.sources.forms import MissingFormColumn, map_headers

SCALES = ["sf0.01", "odd"]
FIELDS = [
    ("discordId", "discord_id", "bigint"), ("discordName", "discord_name", "string"),
    ("eggIncName", "ei_name", "string"), ("earningsBonus", "earnings_bonus", "double"),
    ("soulEggs", "soul_eggs", "double"), ("eggsOfProphecy", "prophecy_eggs", "int"),
    ("mer", "mer", "double"), ("eggsOfTruth", "truth_eggs", "int"),
    ("numPrestiges", "num_prestiges", "int"),
]
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def number(v, kind):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    text = v if isinstance(v, str) else json.dumps(v)
    if not NUMBER.match(text):
        return None
    d = Decimal(text.strip())
    if kind == "double":
        return float(d)
    lo, hi = (-(2 ** 63), 2 ** 63 - 1) if kind == "bigint" else (-(2 ** 31), 2 ** 31 - 1)
    return int(d) if d == d.to_integral_value() and lo <= d <= hi else None


def parse(body):
    """(reason, typed fields) of one landed record, as the feed rules state."""
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "unparseable", None
    if any(f not in obj for f, _, _ in FIELDS):
        return "missing_field", None
    if any(obj[f] is None for f, _, _ in FIELDS):
        return "null_field", None
    out = {}
    for f, c, kind in FIELDS:
        v = obj[f]
        out[c] = (v if isinstance(v, str) else json.dumps(v)) if kind == "string" else number(v, kind)
        if out[c] is None:
            return "bad_number", None
    return None, out


@pytest.fixture(scope="module", params=SCALES)
def feed(request, data_root):
    folder = f"{data_root}/{request.param}"
    raw = pq.read_table(f"{folder}/feed_records.parquet").to_pandas()
    raw = raw.drop_duplicates(["fetch_id", "position"])
    parsed = [parse(b) for b in raw["body"]]
    raw["reason"] = [p[0] for p in parsed]
    raw["fields"] = [p[1] for p in parsed]
    return folder, raw


def test_ingest_feed_json_reasons(spark, feed):
    folder, raw = feed
    got = jobs.ingest_feed_json(spark, folder).toPandas()
    assert len(got) == len(raw)
    merged = got.merge(raw[["fetch_id", "position", "reason", "fields"]], on=["fetch_id", "position"],
                       suffixes=("", "_want"))
    assert len(merged) == len(raw)
    reasons = merged["reason"].where(merged["reason"].notna(), None)
    wants = merged["reason_want"].where(merged["reason_want"].notna(), None)
    assert (reasons.fillna("-") == wants.fillna("-")).all()
    # typed fields of valid rows, read without the nulls of invalid rows
    valid = jobs.ingest_feed_json(spark, folder).where("valid").toPandas()
    merged = valid.merge(raw[["fetch_id", "position", "fields"]], on=["fetch_id", "position"])
    for row in merged.itertuples():
        for _, c, kind in FIELDS:
            g, w = getattr(row, c), row.fields[c]
            assert (g == w) if kind != "double" else abs(g - w) <= 1e-12 * abs(w), (c, g, w)


def expected_history(raw: pd.DataFrame) -> pd.DataFrame:
    valid = raw[raw["reason"].isna()].copy()
    for _, c, _ in FIELDS:
        valid[c] = [f[c] for f in valid["fields"]]
    valid["timestamp"] = valid["fetched_at"].dt.floor("min")
    last = valid.groupby(["timestamp", "fetch_id"])["fetched_at"].max().reset_index()
    last = last.sort_values(["timestamp", "fetched_at", "fetch_id"]).groupby("timestamp").tail(1)
    valid = valid[valid["fetch_id"].isin(last["fetch_id"])]
    valid = valid.sort_values(["fetch_id", "soul_eggs", "position"], ascending=[True, False, True])
    valid["rank"] = valid.groupby("fetch_id").cumcount() + 1
    kept = valid.sort_values("rank").drop_duplicates(["fetch_id", "discord_id", "ei_name"])
    return kept


def test_feed_ingest_equals_plain_python(spark, feed):
    folder, raw = feed
    want = expected_history(raw)
    got = jobs.feed_ingest(spark, folder).toPandas()
    assert len(got) == len(want)
    assert not got.duplicated(["discord_id", "ei_name", "timestamp"]).any()
    key = ["discord_id", "ei_name", "timestamp"]
    want["timestamp"] = want["timestamp"].dt.tz_localize(None) if want["timestamp"].dt.tz else want["timestamp"]
    m = got.merge(want[key + ["rank", "soul_eggs", "discord_name"]], on=key, suffixes=("", "_w"))
    assert len(m) == len(want)
    assert (m["rank"] == m["rank_w"]).all()
    assert (m["soul_eggs"] == m["soul_eggs_w"]).all()
    assert (m["discord_name"] == m["discord_name_w"]).all()


def test_snapshot_append_replaces_whole_minutes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    history = pq.read_table(f"{folder}/poll_history.parquet").to_pandas()
    ingested = jobs.feed_ingest(spark, folder).toPandas()
    got = jobs.snapshot_append(spark, folder).toPandas()
    minutes = set(ingested["timestamp"])
    ts = history["timestamp"].dt.tz_localize(None) if history["timestamp"].dt.tz else history["timestamp"]
    kept = history[~ts.isin(minutes)]
    assert len(got) == len(kept) + len(ingested)
    assert not got.duplicated(["discord_id", "ei_name", "timestamp"]).any()


def test_history_is_not_shuffled_to_replace_minutes(spark, data_root, capsys):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10k")  # the tables count as large
    try:
        jobs.snapshot_append(spark, f"{data_root}/sf0.001").explain()
    finally:
        spark.conf.set(setting, before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def strip(v):
    return "" if v is None else v.strip()


def exact_id(text):
    t = strip(text)
    if not NUMBER.match(t) or t != t.strip():
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return int(d) if d == d.to_integral_value() and -(2 ** 63) <= d < 2 ** 63 else None


@pytest.mark.parametrize("scale", SCALES)
def test_registration_clean_and_dedupe(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    form = pq.read_table(f"{folder}/form_responses.parquet").to_pandas()
    cols = map_headers([c for c in form.columns if c != "response_no"])
    want = pd.DataFrame({
        "response_no": form["response_no"],
        "discord_id": [exact_id(v) for v in form[cols["discord_id"]]],
        "discord_name": [strip(v) for v in form[cols["discord_name"]]],
        "ei_name": [strip(v) for v in form[cols["ei_name"]]],
        "guild": [strip(v) for v in form[cols["guild"]]],
    })
    got = jobs.registration_clean(spark, folder).toPandas().set_index("response_no").sort_index()
    want = want.set_index("response_no").sort_index()
    assert got["accepted"].tolist() == want["discord_id"].notna().tolist()
    ok = want["discord_id"].notna()
    assert got.loc[ok, "discord_id"].astype("int64").tolist() == want.loc[ok, "discord_id"].astype("int64").tolist()
    for c in ["discord_name", "ei_name", "guild"]:
        assert got[c].tolist() == want[c].tolist(), c
    dedup = jobs.registration_dedupe(spark, folder).toPandas()
    last = want[ok].reset_index().sort_values("response_no").drop_duplicates(["discord_id", "ei_name"], keep="last")
    assert sorted(dedup["response_no"]) == sorted(last["response_no"])


def test_registration_sync_upserts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stored = pq.read_table(f"{folder}/registrations.parquet").to_pandas()
    deduped = jobs.registration_dedupe(spark, folder).toPandas()
    got = jobs.registration_sync(spark, folder).toPandas()
    keys = set(zip(stored["discord_id"], stored["ei_name"])) | set(zip(deduped["discord_id"], deduped["ei_name"]))
    assert len(got) == len(keys)
    at = dict(zip(zip(stored["discord_id"], stored["ei_name"]), stored["registered_at"].dt.tz_localize(None)))
    for row in got.itertuples():
        if (row.discord_id, row.ei_name) in at:
            assert row.registered_at == at[(row.discord_id, row.ei_name)]
        else:
            assert row.registered_at == pd.Timestamp("2026-07-16 18:00:00")


def test_form_mapping_fails_without_a_required_question():
    with pytest.raises(MissingFormColumn):
        map_headers(["your_discord_id", "egg_inc_name", "discord_name"])
    assert map_headers(["Your Discord ID", "Egg Inc name", "Guild?", "Discord name"]) == {
        "discord_id": "Your Discord ID", "ei_name": "Egg Inc name", "guild": "Guild?",
        "discord_name": "Discord name",
    }


def test_poll_rank_and_snapshot_dedupe(spark, feed):
    folder, raw = feed
    valid = raw[raw["reason"].isna()].copy()
    for _, c, _ in FIELDS:
        valid[c] = [f[c] for f in valid["fields"]]
    valid = valid.sort_values(["fetch_id", "soul_eggs", "position"], ascending=[True, False, True])
    valid["rank"] = valid.groupby("fetch_id").cumcount() + 1
    ranks = jobs.poll_rank(spark, folder).toPandas()
    m = ranks.merge(valid[["fetch_id", "position", "rank"]], on=["fetch_id", "position"], suffixes=("", "_w"))
    assert len(m) == len(valid) == len(ranks)
    assert (m["rank"] == m["rank_w"]).all()
    first = valid.groupby(["fetch_id", "discord_id", "ei_name"])["rank"].transform("min")
    valid["kept"] = valid["rank"] == first
    dedup = jobs.snapshot_dedupe(spark, folder).toPandas()
    m = dedup.merge(valid[["fetch_id", "position", "kept"]], on=["fetch_id", "position"], suffixes=("", "_w"))
    assert len(m) == len(valid)
    assert (m["kept"] == m["kept_w"]).all()


def test_baseline_is_written_once(spark, data_root, tmp_path):
    from snapboard.operators.snapshots import baseline_selection
    from snapboard.sources import store, tables

    history = tables.poll_history(spark, f"{data_root}/sf0.01")
    path = str(tmp_path / "baseline")
    first = baseline_selection(history)
    store.freeze_baseline(first, path)
    stored = store.read_baseline(spark, path).count()
    assert stored == first.count() > 0
    # a later run with a different selection leaves the stored baseline alone
    store.freeze_baseline(history.limit(3), path)
    assert store.read_baseline(spark, path).count() == stored
    # an empty selection never writes
    empty = str(tmp_path / "empty")
    store.freeze_baseline(first.where("false"), empty)
    assert not store.exists(spark, f"{empty}/_SUCCESS")
