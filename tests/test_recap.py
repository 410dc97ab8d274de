"""Recap statistics against brute-force pandas/NumPy over the competitor board.

The competitor board itself is checked against reference SQL elsewhere; here
each statistic is recomputed directly from its rows and compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from snapboard.plans import queries

SCALES = ["sf0.01", "odd"]
MAJORS = ["Farmer", "Kilo", "Mega", "Giga", "Tera", "Peta", "Exa", "Zetta", "Yotta", "Xenna", "Wecca", "Venda"]


def idx(eb):
    return 0 if eb is None or not eb > 0 else max(0, math.floor(math.log10(eb)))


@pytest.fixture(scope="module", params=SCALES)
def recap(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    comp = queries.competitor_board(spark, folder).toPandas()
    comp["idx_start"] = comp["eb_start"].map(idx)
    comp["idx_end"] = comp["eb_end"].map(idx)
    comp["role_advance"] = comp["idx_end"] - comp["idx_start"]
    comp["start_major"] = comp["idx_start"].map(lambda i: MAJORS[min(i // 3, 11)])
    active = comp[comp["prestiges_gain"] > 0]
    return folder, comp, active


def near(a, b, rel=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def gini(x):
    x = np.sort(np.maximum(np.asarray(x, dtype=float), 0))
    n, t = len(x), x.sum()
    if n == 0 or t == 0:
        return 0.0
    i = np.arange(1, n + 1)
    return (2 * (i * x).sum() - (n + 1) * t) / (n * t)


def leader(frame, col, lowest=False):
    f = frame.sort_values([col, "discord_id", "ei_name"], ascending=[lowest, True, True])
    return f.iloc[0]["ei_name"]


def test_community_stats(spark, recap):
    folder, comp, act = recap
    got = one(queries.community_stats(spark, folder))
    assert got["active"] == len(act)
    assert near(got["se_gained"], act["se_gain"].sum())
    assert got["prestiges"] == act["prestiges_gain"].sum()
    assert got["promotions"] == (comp["role_advance"] > 0).sum()
    assert near(got["median_growth"], act["se_gain_pct"].median())
    assert got["median_prestiges"] == int(act["prestiges_gain"].median())
    assert got["te_gained"] == act["te_gain"].sum()
    assert near(got["gini"], gini(act["se_gain"]))


def test_executive_summary(spark, recap):
    folder, comp, act = recap
    got = one(queries.executive_summary(spark, folder))
    assert near(got["turnout_pct"], 100 * len(act) / len(comp))
    assert near(got["pool_multiple"], act["se_end"].sum() / act["se_start"].sum())
    assert got["top_gainer"] == leader(act, "se_gain")
    assert got["most_prestiges"] == leader(act, "prestiges_gain")
    assert got["top_climber"] == leader(comp, "role_advance")
    assert got["te_earners"] == (act["te_gain"] > 0).sum()
    x = np.sort(np.maximum(act["se_gain"].to_numpy(), 0))[::-1]
    for pct, col in [(0.05, "top5_share"), (0.10, "top10_share")]:
        k = max(1, math.floor(len(x) * pct))
        assert near(got[col], x[:k].sum() / x.sum() * 100)


def test_competition_summary(spark, recap):
    folder, comp, _ = recap
    got = one(queries.competition_summary(spark, folder))
    assert got["competitors"] == len(comp)
    assert near(got["se_gain"], comp["se_gain"].sum())
    assert got["prestiges_gain"] == comp["prestiges_gain"].sum()
    assert near(got["mean_score"], comp["score"].dropna().mean())
    assert got["top_account"] == comp.loc[comp["rank"] == 1, "ei_name"].iloc[0]


def test_correlation_matrix(spark, recap):
    folder, comp, _ = recap
    m = pd.DataFrame({
        "log_se_start": np.log10(np.maximum(comp["se_start"], 1)),
        "log_se_gain": np.log10(np.maximum(comp["se_gain"], 1)),
        "se_gain_pct": comp["se_gain_pct"],
        "prestiges_gain": comp["prestiges_gain"].astype(float),
        "eb_gain_pct": comp["eb_gain_pct"],
        "te_gain": comp["te_gain"].astype(float),
        "mer_gain": comp["mer_gain"],
        "role_advance": comp["role_advance"].astype(float),
    })
    want = m.corr()
    got = queries.correlation_matrix(spark, folder).toPandas()
    assert len(got) == 64
    for row in got.itertuples():
        expected = want.loc[row.x, row.y]
        if m[row.x].std() == 0 or m[row.y].std() == 0:
            assert row.r is None or math.isnan(row.r)
        else:
            assert near(row.r, expected, 1e-6), (row.x, row.y)


def test_prestige_gain_regression(spark, recap):
    folder, _, act = recap
    got = queries.prestige_gain_regression(spark, folder).toPandas().sort_values("point")
    x = act["prestiges_gain"].to_numpy(dtype=float)
    y = np.log10(np.maximum(act["se_gain"].to_numpy(), 1))
    assert len(got) == 100
    slope, intercept = np.polyfit(x, y, 1)
    assert near(got["slope"].iloc[0], slope, 1e-6)
    assert near(got["intercept"].iloc[0], intercept, 1e-6)
    assert near(got["r"].iloc[0], np.corrcoef(x, y)[0, 1], 1e-6)
    xs = x.min() + np.arange(100) * (x.max() - x.min()) / 99
    assert np.allclose(got["x"].to_numpy(), xs)
    assert np.allclose(got["fitted"].to_numpy(), intercept + slope * xs, rtol=1e-6)


def test_score_histogram(spark, recap):
    folder, comp, _ = recap
    s = comp["score"].dropna().to_numpy(dtype=float)
    bins = min(20, max(5, len(s) // 2))
    counts, edges = np.histogram(s, bins=bins)
    got = queries.score_histogram(spark, folder).toPandas().sort_values("bin")
    assert got["bin"].tolist() == list(range(1, bins + 1))
    assert got["count"].tolist() == counts.tolist()
    assert np.allclose(got["lo"].to_numpy(), edges[:-1])
    assert np.allclose(got["hi"].to_numpy(), edges[1:])
    assert near(got["mean_score"].iloc[0], s.mean())


def box(v):
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = v[(v >= lo) & (v <= hi)]
    return q1, med, q3, inside.min(), inside.max(), int(((v < lo) | (v > hi)).sum())


def test_tier_gain_boxplot(spark, recap):
    folder, _, act = recap
    got = queries.tier_gain_boxplot(spark, folder).toPandas().set_index("start_major")
    groups = act.assign(v=np.maximum(act["se_gain"], 1)).groupby("start_major")["v"]
    assert set(got.index) == set(groups.groups)
    for major, v in groups:
        row = got.loc[major]
        assert row["order"] == MAJORS.index(major)
        assert row["n"] == len(v)
        want = box(v.to_numpy())
        for col, w in zip(["q1", "median", "q3", "whisker_lo", "whisker_hi"], want[:5]):
            assert near(row[col], w), (major, col)
        assert row["outliers"] == want[5]


def test_tier_gain_boxplot_approx_within_rank_error(spark, recap):
    folder, _, act = recap
    got = queries.tier_gain_boxplot_approx(spark, folder).toPandas().set_index("start_major")
    for major, v in act.assign(v=np.maximum(act["se_gain"], 1)).groupby("start_major")["v"]:
        s = np.sort(v.to_numpy())
        n = len(s)
        row = got.loc[major]
        assert row["n"] == n
        for col, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            ranks = np.nonzero(s == row[col])[0]
            assert len(ranks), (major, col)
            assert np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n + 1


def test_start_vs_end(spark, recap):
    folder, comp, _ = recap
    got = queries.start_vs_end(spark, folder).toPandas()
    x, y = np.maximum(comp["se_start"], 1), np.maximum(comp["se_end"], 1)
    assert len(got) == len(comp)
    assert near(got["lo"].iloc[0], min(x.min(), y.min()))
    assert near(got["hi"].iloc[0], max(x.max(), y.max()))


def test_awards(spark, recap):
    folder, comp, act = recap
    got = {r["award"]: r for r in queries.awards(spark, folder).collect()}

    def top(frame, metric, lowest=False):
        f = frame.assign(m=metric).sort_values(["m", "discord_id", "ei_name", "guild"],
                                               ascending=[lowest, True, True, True])
        return f.iloc[0]

    checks = {
        "Soul Egg Titan": top(act, act["se_gain"]),
        "Prestige Machine": top(act, act["prestiges_gain"]),
        "Biggest Leap": top(act, act["se_gain_pct"]),
        "Efficiency King": top(act, act["se_gain"] / act["prestiges_gain"]),
        "Role Climber": top(comp, comp["role_advance"]),
        "Most Truth Eggs": top(comp, comp["te_gain"]),
    }
    neg = comp[comp["se_gain"] < 0]
    if len(neg):
        checks["Biggest Surprise"] = top(neg, neg["se_gain"], lowest=True)
    else:
        assert "Biggest Surprise" not in got
    for award, row in checks.items():
        assert (got[award]["discord_id"], got[award]["ei_name"]) == (row["discord_id"], row["ei_name"]), award
        assert near(got[award]["value"], row["m"]), award
    q = max(1.0, float(np.percentile(act["prestiges_gain"], 25)))
    gem = act[act["prestiges_gain"] <= q]
    gem_row = top(gem, gem["se_gain"] / gem["prestiges_gain"])
    assert got["Hidden Gem"]["ei_name"] == gem_row["ei_name"]


def test_role_tiers(spark, recap):
    folder, comp, _ = recap
    got = queries.role_tiers(spark, folder).toPandas()
    assert sorted(got["idx_start"].tolist()) == sorted(comp["idx_start"].tolist())
    assert sorted(got["role_advance"].tolist()) == sorted(comp["role_advance"].tolist())
    sub = ["I", "II", "III"]
    for r in got.itertuples():
        assert r.label_start == f"{MAJORS[min(r.idx_start // 3, 11)]} {sub[r.idx_start % 3]}"
        assert r.start_major == MAJORS[min(r.idx_start // 3, 11)]
