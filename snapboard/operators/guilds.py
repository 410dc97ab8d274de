"""Team (guild) normalisation, display names, activity and standings.

Standings rank guilds by a size-adjusted score:
guild_score = rint(sum(score) / active_members ^ g), where active_members
counts members scoring strictly above 5% of the guild's mean score (all
members when none does). Blank keys are dropped before any shuffle on the
guild key. Per-guild sums are partial (map-side) aggregations, and joins of
members with their guild deal each guild's members to several tasks, so a
guild may hold a third of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.functions.numeric import round_long
from snapboard.functions.text import guild_key, strip
from snapboard.operators.ordering import asc, desc, with_position
from snapboard.operators.skew import join_per_key
from snapboard.settings import DEFAULT_SETTINGS, Settings

MEMBER = ["discord_id", "ei_name"]
STANDINGS_COLUMNS = [
    "rank", "guild_key", "guild", "member_count", "active_members",
    "se_start", "eb_start", "se_gain", "eb_gain", "sum_score", "guild_score",
]


def guild_normalize(registrations: DataFrame) -> DataFrame:
    """Registrations with a normalised ``guild_key``; blank keys dropped."""
    return (
        registrations.select("discord_id", "ei_name", "guild", guild_key("guild").alias("guild_key"))
        .where(F.col("guild_key") != "")
    )


def keyed_members(board: DataFrame) -> DataFrame:
    """Board rows with a non-blank guild key."""
    return board.withColumn("guild_key", guild_key("guild")).where(F.col("guild_key") != "")


def guild_display_name(members: DataFrame) -> DataFrame:
    """Most frequent stripped spelling per key; ties go to the smallest spelling."""
    spellings = members.groupBy("guild_key", strip("guild").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return spellings.groupBy("guild_key").agg(
        F.min_by("spelling", F.struct((-F.col("n")).alias("neg"), F.col("spelling"))).alias("guild")
    )


def guild_active_members(members: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """member_count, mean score (nulls as 0) and active_members per key."""
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    means = members.groupBy("guild_key").agg(
        F.count(F.lit(1)).alias("member_count"), F.avg(score).alias("mean_score")
    )
    above = (
        join_per_key(members, means.select("guild_key", "mean_score"), ["guild_key"], MEMBER)
        .groupBy("guild_key")
        .agg(F.count_if(score > F.lit(settings.active_share) * F.col("mean_score")).alias("above"))
    )
    return means.join(above, "guild_key").select(
        "guild_key",
        "member_count",
        "mean_score",
        F.when(F.col("above") == 0, F.col("member_count")).otherwise(F.col("above")).alias("active_members"),
    )


def _zero(c: str):
    """A column with nulls counted as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def guild_standings(board: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ranked guild standings over a scored board with a ``guild`` column.

    rank is by guild_score descending, ties by guild_key. Empty input gives
    an empty result with the same columns.
    """
    members = keyed_members(board)
    sums = members.groupBy("guild_key").agg(
        F.sum(_zero("se_start").cast("double")).alias("se_start"),
        F.sum(_zero("eb_start").cast("double")).alias("eb_start"),
        F.sum(_zero("se_gain").cast("double")).alias("se_gain"),
        F.sum(_zero("eb_gain").cast("double")).alias("eb_gain"),
        F.sum(_zero("score").cast("bigint")).alias("sum_score"),
    )
    active = guild_active_members(members, settings)
    names = guild_display_name(members)
    table = (
        sums.join(active.drop("mean_score"), "guild_key")
        .join(names, "guild_key")
        .withColumn(
            "guild_score",
            round_long(F.col("sum_score") / F.pow(F.col("active_members"), F.lit(settings.guild_power))),
        )
    )
    ranked = with_position(table, [desc("guild_score"), asc("guild_key")], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).select(*STANDINGS_COLUMNS)


def guild_roster(board: DataFrame, standings: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Members of every guild with the guild's standing and their contribution.

    contribution = rint(score / active_members ^ g); pos is the place within
    the guild by score descending, nulls last, ties by discord_id, ei_name.
    """
    members = keyed_members(board).select("guild_key", "discord_id", "ei_name", "score")
    st = standings.select(
        "guild_key", F.col("rank").alias("guild_rank"), "guild_score", "active_members"
    )
    joined = join_per_key(members, st, ["guild_key"], MEMBER).withColumn(
        "contribution",
        round_long(F.col("score") / F.pow(F.col("active_members"), F.lit(settings.guild_power))),
    )
    ranked = with_position(
        joined, [desc("score"), asc("discord_id"), asc("ei_name")], by=["guild_key"], name="pos"
    )
    return ranked.select(
        "guild_key", "guild_rank", "guild_score", "active_members",
        F.col("pos").cast("int").alias("pos"),
        "discord_id", "ei_name", "score", "contribution",
    )
