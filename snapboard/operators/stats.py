"""Recap statistics over competitors: concentration, correlation, distributions, leaders.

The population is the competitor board with strength tiers; "active" means
``prestiges_gain > 0``. Every statistic is an aggregate or an ordered pass
that Spark distributes: global orderings go through a distributed sort, never a
single-task window over all rows, and exact quantiles through ``order_statistics``, without a sort.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapboard.functions.tiers import MAJOR_TIERS
from snapboard.operators.gains import top_k
from snapboard.operators.ordering import asc, desc, order_statistics, quantiles, with_position

TIE = [asc("discord_id"), asc("ei_name"), asc("guild")]


def clipped_gain() -> Column:
    return F.greatest(F.col("se_gain"), F.lit(0.0))


def gain_gini(active: DataFrame) -> DataFrame:
    """Gini of clipped SE gains: (2 sum(i x) - (n + 1) T) / (n T), 0 when n or T is 0.

    Each sort partition sums up its own rows by their place in it; the rows before it are added afterwards.
    """
    x = active.select("discord_id", "ei_name", "guild", clipped_gain().alias("x"))
    # the upper bits of the id are the partition, the lower 33 the place in it
    placed = x.orderBy("x", F.xxhash64("discord_id", "ei_name", "guild")).select("x", F.monotonically_increasing_id().alias("id"))
    place = F.col("id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    parts = placed.groupBy(F.shiftright("id", 33).alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("x").alias("sum"), F.sum(place * F.col("x")).alias("weighted")
    )
    earlier = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    agg = parts.withColumn("earlier", earlier).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n"), F.sum("sum").alias("t"), F.sum(F.col("weighted") + F.col("earlier") * F.col("sum")).alias("ix"),
    )
    n, t = F.col("n"), F.col("t")
    gini = F.when((n == 0) | F.coalesce(t, F.lit(0.0)).eqNullSafe(0.0), F.lit(0.0)).otherwise(
        (F.lit(2.0) * F.col("ix") - (n + 1) * t) / (n * t)
    )
    return agg.select(n.cast("bigint").alias("n"), gini.alias("gini"))


def top_share(active: DataFrame, pcts=(0.05, 0.10)) -> DataFrame:
    """Share (in %) of clipped gains held by the largest k = max(1, floor(n * pct)).

    The kth largest value is selected; the values above it are summed, and it stands for the rest of the k.
    """
    x = active.select(clipped_gain().alias("x"))
    size = lambda n, pct: F.greatest(F.lit(1), F.floor(n * F.lit(float(pct)))).cast("bigint")
    least = order_statistics(x, "x", [(1 - pct, lambda n, pct=pct: [n - size(n, pct) + 1]) for pct in pcts])
    borders = least.agg(F.max("n").alias("n"), *[F.max(F.when(F.col("i") == i, F.col("found")[0])).alias(f"least{i}") for i in range(len(pcts))])
    border = lambda i: borders.select(f"least{i}").scalar()
    above = [F.col("x") > border(i) for i in range(len(pcts))]
    sums = x.agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("t"),
        *[F.count_if(over).alias(f"over{i}") for i, over in enumerate(above)],
        *[F.sum(F.when(over, F.col("x")).otherwise(0.0)).alias(f"sum{i}") for i, over in enumerate(above)],
    ).where(F.col("n") > 0)
    cells = []
    for i, pct in enumerate(pcts):
        k = size(F.col("n"), pct)
        top = F.col(f"sum{i}") + (k - F.col(f"over{i}")) * border(i)
        share = F.when(F.col("t") == 0, F.lit(0.0)).otherwise(top / F.col("t") * F.lit(100.0))
        cells.append(F.struct(F.lit(float(pct)).alias("pct"), k.alias("k"), share.alias("share")))
    return sums.select(F.inline(F.array(*cells)))


def lorenz_curve(active: DataFrame) -> DataFrame:
    """Cumulative share of clipped gains, smallest first; no rows when the total is 0."""
    x = active.select("discord_id", "ei_name", "guild", clipped_gain().alias("x"))
    both = with_position(x, [asc("x")] + TIE, name="i", running_sum=("x", "cum"))
    totals = x.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("t"))
    j = both.select("*", totals.select("n").scalar().alias("n"), totals.select("t").scalar().alias("t"))
    j = j.where(F.col("t") > 0)
    n, i = F.col("n"), F.col("i")
    return j.select(
        i.cast("bigint").alias("i"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.lit(100.0) * (i - 1) / (n - 1)).alias("x_pct"),
        (F.lit(100.0) * i / n).alias("x_pct_conv"),
        (F.col("cum") / F.col("t") * F.lit(100.0)).alias("y"),
    )


def correlation_measures() -> list[tuple[str, Column]]:
    """The eight growth measures correlated with each other, in matrix order."""
    return [
        ("log_se_start", F.log10(F.greatest(F.col("se_start"), F.lit(1.0)))),
        ("log_se_gain", F.log10(F.greatest(F.col("se_gain"), F.lit(1.0)))),
        ("se_gain_pct", F.col("se_gain_pct")),
        ("prestiges_gain", F.col("prestiges_gain").cast("double")),
        ("eb_gain_pct", F.col("eb_gain_pct")),
        ("te_gain", F.col("te_gain").cast("double")),
        ("mer_gain", F.col("mer_gain")),
        ("role_advance", F.col("role_advance").cast("double")),
    ]


def correlation_matrix(competitors: DataFrame) -> DataFrame:
    """8 x 8 Pearson matrix in one aggregate: covariance over the two deviations."""
    measures = correlation_measures()
    names = [n for n, _ in measures]
    m = competitors.select(*[e.alias(n) for n, e in measures])
    aggs = [F.stddev_samp(n).alias(f"sd_{n}") for n in names]
    aggs += [F.covar_samp(a, b).alias(f"cv_{a}__{b}") for a, b in combinations(names, 2)]
    stats = m.agg(*aggs)
    cells = []
    for a in names:
        for b in names:
            sa, sb = F.col(f"sd_{a}"), F.col(f"sd_{b}")
            if a == b:
                r = F.when(sa.isNotNull() & (sa != 0), F.lit(1.0))
            else:
                cv = F.col(f"cv_{a}__{b}") if f"cv_{a}__{b}" in stats.columns else F.col(f"cv_{b}__{a}")
                r = F.when((sa != 0) & (sb != 0), F.try_divide(cv, sa * sb))
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r")))
    return stats.select(F.inline(F.array(*cells)))


def prestige_gain_regression(active: DataFrame, points: int = 100) -> DataFrame:
    """OLS line and Pearson r of log10(max(se_gain, 1)) on prestiges gained, with a curve."""
    d = active.select(
        F.col("prestiges_gain").cast("double").alias("x"),
        F.log10(F.greatest(F.col("se_gain"), F.lit(1.0))).alias("y"),
    )
    s = d.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.covar_samp("x", "y").alias("cv"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"),
    ).where(F.col("n") > 0)
    flat = (F.col("n") < 2) | (F.col("sx") == 0)
    fit = ~flat
    r = F.when(flat, F.lit(0.0)).otherwise(F.try_divide(F.col("cv"), F.col("sx") * F.col("sy")))
    curve = s.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn(
        "x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    )
    return curve.select(
        F.col("point").cast("int").alias("point"),
        "x",
        F.when(fit, F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
        F.when(fit, F.col("slope")).alias("slope"),
        F.when(fit, F.col("intercept")).alias("intercept"),
        r.alias("r"),
    )


def _edge(i: Column, w: Column, lo: Column) -> Column:
    """Bin edge i, computed as i * w + lo like an evenly spaced range."""
    return i * w + lo


def score_histogram(competitors: DataFrame) -> DataFrame:
    """Scores in min(20, max(5, n div 2)) equal-width bins, with counts and the mean.

    Bins are closed on the left; the last bin also holds the maximum. A
    constant column spans its value +- 0.5. Empty bins are listed with 0.
    """
    sc = competitors.where(F.col("score").isNotNull()).select(F.col("score").cast("double").alias("v"))
    s = sc.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"),
               F.avg("v").alias("mean_score")).where(F.col("n") > 0)
    s = s.select(
        "n", "mean_score",
        F.least(F.lit(20), F.greatest(F.lit(5), F.floor(F.col("n") / 2))).cast("int").alias("bins"),
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins"))
    lo, w, bins = (s.select(c).scalar() for c in ("lo", "w", "bins"))
    # bin b holds [lo + (b-1)w, lo + bw); the first guess from the width is
    # corrected against those exact edges, and the maximum joins the last bin
    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / w).cast("int"), F.lit(0)), bins - 1)
    binned = sc.select(
        (
            F.when(F.col("v") < _edge(guess, w, lo), guess - 1)
            .when((F.col("v") >= _edge(guess + 1, w, lo)) & (guess < bins - 1), guess + 1)
            .otherwise(guess)
            + 1
        ).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = s.select("lo", "w", "mean_score", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        ((F.col("bin") - 1) * F.col("w") + F.col("lo")).alias("lo"),
        (F.col("bin") * F.col("w") + F.col("lo")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean_score",
    )


def _box_from_quartiles(values: DataFrame, qs: DataFrame) -> DataFrame:
    """Whiskers and outlier counts per tier given q1, median, q3 per tier."""
    fences = qs.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "flo", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("fhi", F.col("q3") + 1.5 * F.col("iqr"))
    # one row per ladder tier: at most twelve rows
    j = values.join(F.broadcast(fences.select("start_major", "flo", "fhi")), "start_major")
    inside = F.col("v").between(F.col("flo"), F.col("fhi"))
    agg = j.groupBy("start_major").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.count_if(~inside).alias("outliers"),
    )
    return qs.join(agg, "start_major").select(
        "start_major", "order", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def _tier_values(active: DataFrame) -> DataFrame:
    return active.select("start_major", F.greatest(F.col("se_gain"), F.lit(1.0)).alias("v"))


def _ladder_order() -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in MAJOR_TIERS]), F.col("start_major")).cast("int") - 1


def tier_gain_boxplot(active: DataFrame) -> DataFrame:
    """Exact quartiles, whiskers and outliers of max(se_gain, 1) per starting major tier."""
    v = _tier_values(active)
    q = quantiles(v, "v", [0.25, 0.5, 0.75], by=["start_major"])
    qs = q.groupBy("start_major").agg(
        F.first("n").cast("bigint").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    ).withColumn("order", _ladder_order())
    return _box_from_quartiles(v, qs)


def tier_gain_boxplot_approx(active: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The tier box plot with sketch quartiles (``percentile_approx``) for huge tiers."""
    v = _tier_values(active)
    qs = v.groupBy("start_major").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("qq"),
    ).select(
        "start_major", "n",
        F.col("qq")[0].alias("q1"), F.col("qq")[1].alias("median"), F.col("qq")[2].alias("q3"),
    ).withColumn("order", _ladder_order())
    return _box_from_quartiles(v, qs)


def start_vs_end(competitors: DataFrame) -> DataFrame:
    """Start and end SE floored at 1 per competitor, with the overall bounds."""
    d = competitors.select(
        "discord_id", "ei_name",
        F.greatest(F.col("se_start"), F.lit(1.0)).alias("x"),
        F.greatest(F.col("se_end"), F.lit(1.0)).alias("y"),
        "prestiges_gain",
    )
    b = d.agg(F.min(F.least("x", "y")).alias("lo"), F.max(F.greatest("x", "y")).alias("hi"))
    return d.select("*", b.select("lo").scalar().alias("lo"), b.select("hi").scalar().alias("hi"))


def category_board(population: DataFrame, value: Column, limit: int) -> DataFrame:
    """Top ``limit`` rows by ``value`` descending, ties by discord_id, ei_name, guild."""
    d = population.select("discord_id", "ei_name", "guild", value.cast("double").alias("value"))
    return top_k(d, [desc("value")] + TIE, limit).select("pos", "discord_id", "ei_name", "guild", "value")


def efficiency() -> Column:
    return F.col("se_gain") / F.col("prestiges_gain")


def hidden_gem(active: DataFrame) -> DataFrame:
    """Most efficient active competitor among those with few prestiges gained.

    The threshold is max(1, first quartile of prestiges gained), exact.
    """
    q = quantiles(active, "prestiges_gain", [0.25]).select(
        F.greatest(F.lit(1.0), F.col("q")).alias("threshold")
    )
    j = active.withColumn("threshold", q.scalar()).where(F.col("prestiges_gain") <= F.col("threshold"))
    best = j.agg(
        F.min_by(
            F.struct("discord_id", "ei_name", "guild", "threshold", efficiency().alias("value")),
            F.struct((-efficiency()).alias("k"), "discord_id", "ei_name", "guild"),
        ).alias("b")
    ).where(F.col("b").isNotNull())
    return best.select("b.discord_id", "b.ei_name", "b.guild", "b.threshold", "b.value")


def _winner(metric: Column, label: str, population: Column | None, lowest: bool = False) -> Column:
    keep = F.lit(True) if population is None else population
    rank_key = metric if lowest else -metric
    return F.min_by(
        F.when(keep, F.struct(F.lit(label).alias("award"), "discord_id", "ei_name", "guild",
                              metric.cast("double").alias("value"))),
        F.when(keep, F.struct(rank_key.alias("k"), "discord_id", "ei_name", "guild")),
    ).alias(label)


def awards(competitors: DataFrame, gem: DataFrame) -> DataFrame:
    """Named winners; no rows when nobody is active. Ties go to the smallest key."""
    act = F.col("prestiges_gain") > 0
    labels = ["Soul Egg Titan", "Prestige Machine", "Biggest Leap", "Efficiency King",
              "Role Climber", "Most Truth Eggs", "Biggest Surprise"]
    winners = competitors.agg(
        F.count_if(act).alias("__active"),
        _winner(F.col("se_gain"), labels[0], act),
        _winner(F.col("prestiges_gain"), labels[1], act),
        _winner(F.col("se_gain_pct"), labels[2], act),
        _winner(F.when(act, efficiency()), labels[3], act),
        _winner(F.col("role_advance"), labels[4], None),
        _winner(F.col("te_gain"), labels[5], None),
        _winner(F.col("se_gain"), labels[6], F.col("se_gain") < 0, lowest=True),
    ).where(F.col("__active") > 0)
    rows = winners.select(F.explode(F.array(*[F.col(f"`{n}`") for n in labels])).alias("w")).where(
        F.col("w").isNotNull()
    ).select("w.*")
    gem_row = gem.select(F.lit("Hidden Gem").alias("award"), "discord_id", "ei_name", "guild", "value")
    return rows.unionByName(gem_row)


def summary_over_active(competitors: DataFrame) -> DataFrame:
    """Shared one-row aggregates of the recap tiles."""
    act = F.col("prestiges_gain") > 0
    return competitors.agg(
        F.count(F.lit(1)).alias("competitors"),
        F.count_if(act).alias("active"),
        F.sum(F.when(act, F.col("se_gain"))).alias("se_gained"),
        F.sum(F.when(act, F.col("prestiges_gain").cast("bigint"))).alias("prestiges"),
        F.count_if(F.col("role_advance") > 0).alias("promotions"),
        F.sum(F.when(act, F.col("te_gain").cast("bigint"))).alias("te_gained"),
        F.count_if(act & (F.col("te_gain") > 0)).alias("te_earners"),
        F.sum(F.when(act, F.col("se_end"))).alias("sum_se_end"),
        F.sum(F.when(act, F.col("se_start"))).alias("sum_se_start"),
        F.min_by(F.when(act, F.col("ei_name")),
                 F.when(act, F.struct((-F.col("se_gain")).alias("k"), "discord_id", "ei_name"))).alias("top_gainer"),
        F.min_by(F.when(act, F.col("ei_name")),
                 F.when(act, F.struct((-F.col("prestiges_gain")).alias("k"), "discord_id", "ei_name"))).alias("most_prestiges"),
        F.min_by(F.col("ei_name"), F.struct((-F.col("role_advance")).alias("k"), "discord_id", "ei_name")).alias("top_climber"),
    )


def active_medians(active: DataFrame) -> DataFrame:
    """One row: median growth % and truncated median prestiges over active rows (null if none)."""
    measures = {"growth": F.col("se_gain_pct"), "prestiges": F.col("prestiges_gain").cast("double")}
    values = active.select(F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("v")) for name, value in measures.items()])).alias("m")).select("m.*")
    middle = quantiles(values, "v", [0.5], by=["measure"])
    of = lambda name: F.max(F.when(F.col("measure") == name, F.col("q")))
    return middle.agg(of("growth").alias("median_growth"), of("prestiges").cast("bigint").alias("median_prestiges"))


def community_stats(competitors: DataFrame, med: DataFrame, gini: DataFrame) -> DataFrame:
    """Recap tiles; one row, or none without competitors. ``med`` and ``gini`` are those of the active ones."""
    s = summary_over_active(competitors).where(F.col("competitors") > 0)
    return s.select(
        F.col("active").cast("bigint").alias("active"),
        F.coalesce(F.col("se_gained"), F.lit(0.0)).alias("se_gained"),
        F.coalesce(F.col("prestiges"), F.lit(0)).cast("bigint").alias("prestiges"),
        F.col("promotions").cast("bigint").alias("promotions"),
        med.select("median_growth").scalar().alias("median_growth"),
        med.select("median_prestiges").scalar().alias("median_prestiges"),
        F.coalesce(F.col("te_gained"), F.lit(0)).cast("bigint").alias("te_gained"),
        gini.select("gini").scalar().alias("gini"),
    )


def executive_summary(competitors: DataFrame, med: DataFrame, gini: DataFrame, shares: DataFrame) -> DataFrame:
    """Recap headline; no row when nobody is active. ``med``, ``gini`` and ``shares`` (``top_share``) are those of the active ones."""
    s = summary_over_active(competitors).where(F.col("active") > 0)

    def share(p: float) -> Column:
        return shares.where(F.col("pct") == p).select("share").scalar()

    return s.select(
        (F.lit(100.0) * F.col("active") / F.col("competitors")).alias("turnout_pct"),
        "se_gained",
        F.try_divide(F.col("sum_se_end"), F.when(F.col("sum_se_start") != 0, F.col("sum_se_start"))).alias("pool_multiple"),
        med.select("median_growth").scalar().alias("median_growth"),
        med.select("median_prestiges").scalar().alias("median_prestiges"),
        "top_gainer", "most_prestiges", "top_climber",
        F.col("te_gained").cast("bigint").alias("te_total"),
        F.col("te_earners").cast("bigint").alias("te_earners"),
        gini.select("gini").scalar().alias("gini"),
        share(0.05).alias("top5_share"),
        share(0.10).alias("top10_share"),
    )


def competition_summary(competitors: DataFrame, standings: DataFrame) -> DataFrame:
    """Headline numbers over competitors, with the top account and top guild."""
    from snapboard.functions.text import guild_key

    top_guild = standings.where(F.col("rank") == 1).select("guild")
    return competitors.agg(
        F.count(F.lit(1)).cast("bigint").alias("competitors"),
        F.count_distinct(F.when(guild_key("guild") != "", guild_key("guild"))).cast("bigint").alias("guilds"),
        F.sum("se_gain").alias("se_gain"),
        F.sum("eb_gain").alias("eb_gain"),
        F.sum(F.col("prestiges_gain").cast("bigint")).alias("prestiges_gain"),
        F.avg("score").alias("mean_score"),
        F.min_by("ei_name", "rank").alias("top_account"),
    ).select("*", top_guild.scalar().alias("top_guild"))
