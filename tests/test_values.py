"""Exact reading of ids and folding of names, on made-up values."""

from __future__ import annotations

from snapboard.functions.numeric import exact_long
from snapboard.functions.text import guild_key
from snapboard.operators.stats import lorenz_curve
from snapboard.sources.forms import ingest_registration_form


def test_only_exact_integers_are_read(spark):
    wanted = {
        "1.0": 1, "3e17": 3 * 10**17, "-12": -12, "+7": 7, "0": 0, "0.000": 0, "1.5e1": 15, ".5e1": 5, "1200e-2": 12,
        "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "5.00000000001": None, "1e-11": None,
        "1e400": None, "12345678901234567890123": None, "": None, ".": None, "n/a": None, "1 2": None, "0.9999999999999999999": None,
        "5.0000000000000000001": None, "1e-400": None, "0e5": 0, "9223372036854775807.000": 2**63 - 1, "0.0000000000000000005e19": 5, "1e": None, "1.2.3": None,
        "-9223372036854775808": -2**63, "000000000000000000000012": 12, "12" + 30 * "0" + "e-30": 12, None: None,
    }
    rows = spark.createDataFrame([(text,) for text in wanted], "text string").select("text", exact_long("text").alias("n")).collect()
    assert {row.text: row.n for row in rows} == wanted


def test_guild_keys_are_case_folded_in_full(spark):
    names = ["Işık", "işik", "IŞIK", "Straße", "STRASSE", "ΟΔΟΣ", "οδος", " Team ", "\uab70\u13a0\u13f8", None]
    rows = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "i int, name string").select("i", guild_key("name").alias("k")).orderBy("i").collect()
    assert [row.k for row in rows] == [(name or "").strip().casefold() for name in names]


def test_lorenz_curve_counts_an_account_claimed_twice_as_two(spark):
    rows = [(1, "a", "G", 3.0), (1, "a", "G", 3.0), (2, "b", "G", 1.0), (3, "c", "H", 1.0), (4, "d", "H", -5.0)]
    got = lorenz_curve(spark.createDataFrame(rows, "discord_id long, ei_name string, guild string, se_gain double")).orderBy("i").collect()
    assert [row.i for row in got] == [1, 2, 3, 4, 5]
    assert [round(row.y, 6) for row in got] == [0.0, 12.5, 25.0, 62.5, 100.0]


def test_form_questions_may_hold_dots(spark):
    form = spark.createDataFrame([(1, "2", "n", "e", "g")], ["response_no", "Your Discord ID?", "Discord name", "Egg Inc. `name`", "Guild no. 1"])
    assert tuple(ingest_registration_form(form).first()) == (1, "2", "n", "e", "g")
