"""Score history and guild time series.

Score history scores every baseline account at every event poll. Guild
series sum the members' latest values at each poll, from the changes of
each member alone. Where the members themselves are wanted at every poll of
their guild, each row is expanded over the run of polls up to the member's
next sighting (``sequence`` + ``explode`` over poll numbers), so no
join ever pairs all members with all polls. Race series place each guild on
a shared axis the same way, with a zero run before the guild appears.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapboard.functions.numeric import round_long
from snapboard.functions.text import guild_key
from snapboard.operators.ordering import desc, with_rank
from snapboard.operators.scoring import avg_eb, handicap, score_expr
from snapboard.operators.skew import join_per_key
from snapboard.operators.snapshots import event_range
from snapboard.settings import DEFAULT_SETTINGS, Settings

KEY = ["discord_id", "ei_name"]
HISTORY_COLUMNS = ["timestamp", "discord_id", "ei_name", "se_gain", "eb_gain", "prestiges", "score", "rank"]


def poll_scores(
    history: DataFrame,
    baseline: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    round_factor: bool = True,
) -> DataFrame:
    """Gains and score of each baseline account at each event poll.

    max_eb is taken over the whole baseline. With ``round_factor=False`` the
    handicap is used unrounded (the recap's form).
    """
    polls = event_range(history, as_of, settings)
    base = baseline.select(
        *KEY,
        F.col("soul_eggs").alias("b_se"),
        F.col("earnings_bonus").alias("b_eb"),
        F.col("num_prestiges").alias("b_pr"),
    )
    max_eb = baseline.agg(F.max("earnings_bonus")).scalar()
    j = polls.join(base, KEY, "inner")
    factor = handicap(max_eb, avg_eb(F.col("b_eb"), F.col("earnings_bonus")), settings.handicap_power, round_factor)
    return j.select(
        "timestamp", *KEY,
        (F.col("soul_eggs") - F.col("b_se")).alias("se_gain"),
        (F.col("earnings_bonus") - F.col("b_eb")).alias("eb_gain"),
        (F.col("num_prestiges") - F.col("b_pr")).cast("int").alias("prestiges"),
        factor.alias("__f"),
    ).withColumn("score", score_expr(F.col("se_gain"), F.col("__f"), settings)).drop("__f")


def score_history(scores: DataFrame) -> DataFrame:
    """``poll_scores`` with SQL RANK within each poll by score descending, nulls last."""
    ranked = with_rank(scores, [desc("score")], by=["timestamp"], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(*HISTORY_COLUMNS)


def rank_history(score_hist: DataFrame) -> DataFrame:
    return score_hist.select("timestamp", *KEY, "score", "rank")


def history_with_guild(score_hist: DataFrame, board: DataFrame) -> DataFrame:
    """Each history row with the account's current guild on ``board`` ('' if none)."""
    g = board.select(*KEY, F.col("guild").alias("__g"))
    return score_hist.join(g, KEY, "left").select(
        "timestamp", *KEY, F.coalesce(F.col("__g"), F.lit("")).alias("guild"),
        "se_gain", "eb_gain", "prestiges", "score", "rank",
    )


def player_series(history: DataFrame, score_hist: DataFrame, as_of: datetime,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per account and event poll: SE, EB, MER and the score rank (no gap filling)."""
    polls = event_range(history, as_of, settings)
    r = score_hist.select("timestamp", *KEY, F.col("rank").alias("__score_rank"))
    return polls.drop("rank").join(r, ["timestamp", *KEY], "left").select(
        *KEY, "timestamp",
        F.date_format("timestamp", "dd/MM HH:mm").alias("label"),
        "soul_eggs", "earnings_bonus", "mer", F.col("__score_rank").alias("rank"),
    )


def _guild_polls(members: DataFrame) -> DataFrame:
    """(guild_key, timestamp, idx, last): each guild's distinct poll times numbered 0..last."""
    polls = members.select("guild_key", "timestamp").distinct()
    w = Window.partitionBy("guild_key").orderBy("timestamp")
    return polls.withColumn("idx", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "last", (F.count(F.lit(1)).over(Window.partitionBy("guild_key")) - 1).cast("int")
    )


def member_forward_fill(scores: DataFrame, board: DataFrame) -> DataFrame:
    """Each member's latest values at every guild poll from its first sighting on.

    ``scores`` are ``poll_scores``, and guilds are the accounts' current ones on ``board``.

    Rows: (guild_key, timestamp, member) for every poll of the guild at or
    after the member's first row; ``observed`` marks polls where the member
    itself was seen. No expiry after the member's last row.
    """
    guilds = board.select(*KEY, guild_key("guild").alias("guild_key")).where(F.col("guild_key") != "")
    members = scores.join(guilds, KEY)
    polls = _guild_polls(members)
    numbered = join_per_key(members, polls, ["guild_key", "timestamp"], KEY)
    w = Window.partitionBy("guild_key", *KEY).orderBy("idx")
    upto = F.coalesce(F.lead("idx").over(w) - 1, F.col("last"))
    runs = numbered.withColumn("__upto", upto).select(
        "guild_key", *KEY, "se_gain", "eb_gain", "prestiges", "score",
        F.col("idx").alias("__seen"),
        F.explode(F.sequence(F.col("idx"), F.col("__upto"))).alias("idx"),
    )
    return join_per_key(runs, polls.drop("last"), ["guild_key", "idx"], KEY).select(
        "guild_key", "timestamp", *KEY, "se_gain", "eb_gain", "prestiges", "score",
        (F.col("idx") == F.col("__seen")).alias("observed"),
    )


def guild_series(scores: DataFrame, board: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per guild and poll: summed gains and the size-adjusted score, every member counting with its latest values.

    ``scores`` are ``poll_scores``, and guilds are the accounts' current ones on ``board``. n = members scoring above 0, or all
    members so far when none does (at least 1); score = rint(sum(score) / n ^ g).

    No member is carried over polls at which it wasn't seen. Each of its rows becomes the change from its row before;
    the changes are summed per guild and poll, and then added up along the guild's polls. Doubles are summed
    as decimals, since their running totals would gather rounding errors.
    """
    guilds = board.select(*KEY, guild_key("guild").alias("guild_key")).where(F.col("guild_key") != "")
    decimal = lambda name: F.coalesce(F.col(name).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    score = F.coalesce(F.col("score"), F.lit(0)).cast("bigint")
    values = {
        "se_gain": decimal("se_gain"), "eb_gain": decimal("eb_gain"), "members": F.lit(1).cast("bigint"),
        "__pos": (score > 0).cast("bigint"), "__sum": score, "prestiges": F.coalesce(F.col("prestiges"), F.lit(0)).cast("bigint"),
    }
    now = scores.join(guilds, KEY).select("guild_key", "timestamp", *KEY, *[value.alias(name) for name, value in values.items()])
    before = Window.partitionBy("guild_key", *KEY).orderBy("timestamp")
    change = lambda name: F.col(name) - F.coalesce(F.lag(name).over(before), F.lit(0).cast(now.schema[name].dataType))
    changes = now.select("guild_key", "timestamp", *[change(name).alias(name) for name in values])
    polls = changes.groupBy("guild_key", "timestamp").agg(*[F.sum(name).cast(now.schema[name].dataType).alias(name) for name in values])
    # a guild has one row for each poll of the event at most
    so_far = Window.partitionBy("guild_key").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    total = polls.select("guild_key", "timestamp", *[F.sum(name).over(so_far).alias(name) for name in values])
    n = F.greatest(F.when(F.col("__pos") == 0, F.col("members")).otherwise(F.col("__pos")), F.lit(1))
    return total.withColumn("n", n.cast("bigint")).select(
        "guild_key", "timestamp", F.col("se_gain").cast("double").alias("se_gain"), F.col("eb_gain").cast("double").alias("eb_gain"), "members", "prestiges",
        "n", round_long(F.col("__sum") / F.pow(F.col("n"), F.lit(settings.guild_power))).alias("score"),
    )


def race(series: DataFrame, value: str, axis: DataFrame, standings: DataFrame,
         top: int | None = None) -> DataFrame:
    """A guild value on the shared poll axis: carried forward, 0 before the guild appears.

    ``axis`` holds the distinct poll times. Each guild point fills the axis
    run up to the guild's next point; a zero run covers the axis before the
    guild's first point. Guilds are those with series rows, in standings
    order; ``top`` keeps the first ``top`` of them.
    """
    ax = axis.select("timestamp").distinct().withColumn(
        "aidx", (F.row_number().over(Window.orderBy("timestamp")) - 1).cast("int")
    )
    # the poll axis has one row per poll of the event: a fixed, small size
    ax = F.broadcast(ax)
    n_axis = ax.agg(F.max("aidx")).scalar()
    st = standings.select("guild_key", F.col("rank").alias("guild_rank"))
    if top is not None:
        st = st.where(F.col("guild_rank") <= top)
    pts = series.select("guild_key", "timestamp", F.col(value).alias("__v")).join(st, "guild_key")
    pts = pts.join(ax, "timestamp")
    w = Window.partitionBy("guild_key").orderBy("aidx")
    upto = F.coalesce(F.lead("aidx").over(w) - 1, n_axis)
    first = F.min("aidx").over(Window.partitionBy("guild_key"))
    pts = pts.withColumn("__upto", upto).withColumn("__first", first)
    filled = pts.select(
        "guild_key", "guild_rank", "__v",
        F.explode(F.sequence(F.col("aidx"), F.col("__upto"))).alias("aidx"),
    )
    zeros = (
        pts.select("guild_key", "guild_rank", "__first")
        .distinct()
        .where(F.col("__first") > 0)
        .select(
            "guild_key", "guild_rank", F.lit(0).cast("bigint").alias("__v"),
            F.explode(F.sequence(F.lit(0), F.col("__first") - 1)).alias("aidx"),
        )
    )
    out = filled.unionByName(zeros).join(ax, "aidx")
    return out.select("guild_key", "guild_rank", "timestamp", F.col("__v").cast("bigint").alias(value))
