"""Matching hand-typed registrations to scored accounts.

Each registration resolves through the first rule that applies:

=================  ===============================================  ==================
status             condition                                        result
=================  ===============================================  ==================
exact              same id and same lower-cased name                best-ranked such
sole_account       the id owns exactly one scored account           that account
ambiguous_owner    the id owns several scored accounts              no match
name_only          unknown id, exactly one account has the name     that account
not_found          otherwise                                        no match
=================  ===============================================  ==================

The candidates are pre-aggregated three ways (by id and name, by id, by
name) before joining, so a common name or a prolific owner never multiplies
rows: each registration meets at most one row per tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.operators.ordering import asc, desc, with_position
from snapboard.operators.scoring import BOARD_COLUMNS, SCORE_COLUMNS

KEY = ["discord_id", "ei_name"]

MATCH_COLUMNS = [
    "reg_discord_id", "reg_ei_name", "guild", "registered_at", "match_status",
    "discord_id", "ei_name", "rank", "claims",
]


def registration_match(scores: DataFrame, registrations: DataFrame) -> DataFrame:
    """One row per registration with its status, matched account, rank and claim count."""
    cand = scores.select("discord_id", "ei_name", "rank", F.lower("ei_name").alias("lname"))
    account = F.struct(F.col("discord_id").alias("id"), F.col("ei_name").alias("name"), "rank")

    exact = cand.groupBy(F.col("discord_id").alias("x_id"), F.col("lname").alias("x_name")).agg(
        F.min_by(account, F.col("rank")).alias("x_acc")
    )
    owners = cand.groupBy(F.col("discord_id").alias("o_id")).agg(
        F.count(F.lit(1)).alias("o_n"), F.min_by(account, F.col("rank")).alias("o_acc")
    )
    names = cand.groupBy(F.col("lname").alias("n_name")).agg(
        F.count(F.lit(1)).alias("n_n"), F.min_by(account, F.col("rank")).alias("n_acc")
    )

    regs = registrations.select(
        F.col("discord_id").alias("reg_discord_id"),
        F.col("ei_name").alias("reg_ei_name"),
        "guild",
        "registered_at",
        F.lower("ei_name").alias("reg_lname"),
    )
    j = (
        regs.join(exact, (F.col("reg_discord_id") == F.col("x_id")) & (F.col("reg_lname") == F.col("x_name")), "left")
        .join(owners, F.col("reg_discord_id") == F.col("o_id"), "left")
        .join(names, F.col("reg_lname") == F.col("n_name"), "left")
    )
    status = (
        F.when(F.col("x_acc").isNotNull(), F.lit("exact"))
        .when(F.col("o_n") == 1, F.lit("sole_account"))
        .when(F.col("o_n") > 1, F.lit("ambiguous_owner"))
        .when(F.col("n_n") == 1, F.lit("name_only"))
        .otherwise(F.lit("not_found"))
    )
    acc = (
        F.when(status == "exact", F.col("x_acc"))
        .when(status == "sole_account", F.col("o_acc"))
        .when(status == "name_only", F.col("n_acc"))
    )
    matched = j.select(
        "reg_discord_id", "reg_ei_name", "guild", "registered_at",
        status.alias("match_status"), acc.alias("acc"),
    ).select(
        "reg_discord_id", "reg_ei_name", "guild", "registered_at", "match_status",
        F.col("acc.id").alias("discord_id"), F.col("acc.name").alias("ei_name"),
        F.col("acc.rank").alias("rank"),
    )
    claims = (
        matched.where(F.col("discord_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("claims"))
        .withColumn("__spread", F.lit(0).cast("bigint"))
    )
    # registrations without an account join nothing; the extra key keeps them out of one task
    spread = F.when(F.col("discord_id").isNull(), F.xxhash64("reg_discord_id", "reg_ei_name")).otherwise(F.lit(0))
    return matched.withColumn("__spread", spread).join(claims, [*KEY, "__spread"], "left").select(*MATCH_COLUMNS)


def open_board(scores: DataFrame, matches: DataFrame) -> DataFrame:
    """Every scored account with its guild or '', ranks unchanged.

    When several registrations claim one account, the latest registration
    wins (greatest registered_at, then reg_discord_id, then reg_ei_name).
    """
    chosen = (
        matches.where(F.col("discord_id").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.max_by(
                F.col("guild"),
                F.struct("registered_at", "reg_discord_id", "reg_ei_name"),
            ).alias("__guild")
        )
    )
    return (
        scores.join(chosen, KEY, "left")
        .withColumn("guild", F.coalesce(F.col("__guild"), F.lit("")))
        .select(*BOARD_COLUMNS)
    )


def competitor_board(scores: DataFrame, matches: DataFrame, registrations: DataFrame) -> DataFrame:
    """Matched accounts only, with the registration's guild, re-ranked by score.

    An account claimed by two registrations appears twice. With no
    registrations at all, every scored account appears once with guild ''.
    The emptiness test is a scalar subquery, so no action runs here.
    """
    claimed = matches.where(F.col("discord_id").isNotNull()).select(*KEY, "guild")
    joined = scores.drop("rank").join(claimed, KEY, "inner")
    no_regs = registrations.agg(F.count(F.lit(1))).scalar() == 0
    everyone = scores.drop("rank").where(no_regs).withColumn("guild", F.lit(""))
    board = joined.unionByName(everyone)
    ranked = with_position(
        board,
        [desc("score"), asc("discord_id"), asc("ei_name"), asc("guild")],
        name="rank",
    ).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select(*BOARD_COLUMNS)


__all__ = ["registration_match", "open_board", "competitor_board", "SCORE_COLUMNS"]
