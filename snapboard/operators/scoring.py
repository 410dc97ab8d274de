"""Scoring: metric deltas, growth percentages, the strength handicap and the board.

score = rint(se_gain * fair_factor / 1e18), where
fair_factor = rint((max_eb / avg_eb) ^ p, 3 places), max_eb is the strongest
starting EB among scored accounts and avg_eb the account's mean of start and
end EB (or the start EB when the end EB is 0). Scoring uses every joined
account, registered or not, so an unregistered account can set max_eb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapboard.functions.numeric import round_even, round_long
from snapboard.operators.ordering import asc, desc, with_position
from snapboard.settings import DEFAULT_SETTINGS, Settings

KEY = ["discord_id", "ei_name"]

# metric prefix -> snapshot column, in board order
METRICS = [
    ("se", "soul_eggs"),
    ("eb", "earnings_bonus"),
    ("pe", "prophecy_eggs"),
    ("te", "truth_eggs"),
    ("mer", "mer"),
    ("prestiges", "num_prestiges"),
]

DELTA_COLUMNS = ["discord_id", "ei_name", "discord_name"] + [
    f"{m}_{s}" for m, _ in METRICS for s in ("start", "end", "gain")
]
SCORE_COLUMNS = ["rank"] + DELTA_COLUMNS + ["se_gain_pct", "eb_gain_pct", "fair_factor", "score"]
BOARD_COLUMNS = SCORE_COLUMNS + ["guild"]


def baseline_end_join(baseline: DataFrame, end: DataFrame) -> DataFrame:
    """Baseline and end rows paired on the exact account key (inner)."""
    b = baseline.select(
        *KEY,
        F.col("timestamp").alias("start_ts"),
        F.col("soul_eggs").alias("se_start"),
        F.col("earnings_bonus").alias("eb_start"),
    )
    e = end.select(
        *KEY,
        "discord_name",
        F.col("timestamp").alias("end_ts"),
        F.col("soul_eggs").alias("se_end"),
        F.col("earnings_bonus").alias("eb_end"),
    )
    return b.join(e, KEY, "inner").select(
        "discord_id", "ei_name", "discord_name", "start_ts", "end_ts",
        "se_start", "se_end", "eb_start", "eb_end",
    )


def metric_deltas(baseline: DataFrame, end: DataFrame) -> DataFrame:
    """Start, end and gain of the six metrics for accounts in both snapshots."""
    b = baseline.select(*KEY, *[F.col(c).alias(f"{m}_start") for m, c in METRICS])
    e = end.select(*KEY, "discord_name", *[F.col(c).alias(f"{m}_end") for m, c in METRICS])
    j = b.join(e, KEY, "inner")
    cols = [F.col("discord_id"), F.col("ei_name"), F.col("discord_name")]
    for m, _ in METRICS:
        cols += [
            F.col(f"{m}_start"),
            F.col(f"{m}_end"),
            (F.col(f"{m}_end") - F.col(f"{m}_start")).alias(f"{m}_gain"),
        ]
    return j.select(*cols)


def gain_pct(gain: Column, start: Column) -> Column:
    """Gain as a percentage of the start, 2 places half-even; 0 when start is 0."""
    return F.when(start == 0, F.lit(0.0)).otherwise(
        round_even(F.try_divide(gain, start) * F.lit(100.0), 2)
    )


def with_growth_pct(deltas: DataFrame) -> DataFrame:
    return deltas.withColumn("se_gain_pct", gain_pct(F.col("se_gain"), F.col("se_start"))).withColumn(
        "eb_gain_pct", gain_pct(F.col("eb_gain"), F.col("eb_start"))
    )


def avg_eb(eb_start: Column, eb_end: Column) -> Column:
    return F.when(eb_end == 0, eb_start).otherwise((eb_start + eb_end) / F.lit(2.0))


def handicap(max_eb: Column, avg: Column, power: float, rounded: bool = True) -> Column:
    """(max_eb / avg_eb) ^ p, optionally rounded to 3 places; null when avg_eb is 0."""
    ratio = F.when(avg != 0, F.pow(F.try_divide(max_eb, avg), F.lit(power)))
    return round_even(ratio, 3) if rounded else ratio


def max_start_eb(deltas: DataFrame) -> Column:
    """Strongest starting EB among the joined accounts, as a scalar subquery."""
    return deltas.agg(F.max("eb_start")).scalar()


def fair_factor(deltas: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per account: max_eb, avg_eb and the rounded handicap."""
    return deltas.select(
        *KEY,
        max_start_eb(deltas).alias("max_eb"),
        avg_eb(F.col("eb_start"), F.col("eb_end")).alias("avg_eb"),
    ).withColumn("fair_factor", handicap(F.col("max_eb"), F.col("avg_eb"), settings.handicap_power))


def score_expr(se_gain: Column, factor: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """rint(se_gain * factor / unit) as bigint; null when the factor is null or out of range."""
    return round_long(se_gain * factor / F.lit(settings.score_unit))


def player_scores(deltas: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The core board: every joined account scored and ranked 1..n.

    rank is by score descending, nulls last, ties by discord_id then ei_name.
    """
    factor = handicap(
        max_start_eb(deltas), avg_eb(F.col("eb_start"), F.col("eb_end")), settings.handicap_power
    )
    scored = (
        with_growth_pct(deltas)
        .withColumn("fair_factor", factor)
        .withColumn("score", score_expr(F.col("se_gain"), F.col("fair_factor"), settings))
    )
    ranked = with_position(
        scored, [desc("score"), asc("discord_id"), asc("ei_name")], name="rank"
    ).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select(*SCORE_COLUMNS)


def pre_event_board(latest: DataFrame) -> DataFrame:
    """Score-shaped board of current values before the event.

    Ends hold the current values; starts, gains, percentages, factor and score
    are typed nulls. Ranked by SE descending, ties by discord_id, ei_name.
    """
    types = {"soul_eggs": "double", "earnings_bonus": "double", "prophecy_eggs": "int",
             "truth_eggs": "int", "mer": "double", "num_prestiges": "int"}
    cols = [F.col("discord_id"), F.col("ei_name"), F.col("discord_name")]
    for m, c in METRICS:
        t = types[c]
        cols += [
            F.lit(None).cast(t).alias(f"{m}_start"),
            F.col(c).alias(f"{m}_end"),
            F.lit(None).cast(t).alias(f"{m}_gain"),
        ]
    cols += [
        F.lit(None).cast("double").alias("se_gain_pct"),
        F.lit(None).cast("double").alias("eb_gain_pct"),
        F.lit(None).cast("double").alias("fair_factor"),
        F.lit(None).cast("bigint").alias("score"),
    ]
    board = latest.select(*cols)
    ranked = with_position(board, [desc("se_end"), asc("discord_id"), asc("ei_name")], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(*SCORE_COLUMNS)
