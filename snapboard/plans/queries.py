"""Published jobs: each takes a session and the folder holding the tables.

Every function here reads the stored tables from ``folder`` and returns the
DataFrame of one report or table. Intermediate tables are written on the way. They are
the entry points a scheduler or notebook calls; the operators they compose
live in ``snapboard.operators``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapboard.operators import gains, guilds, review, scoring, series, snapshots, stats
from snapboard.plans.competition import Competition
from snapboard.session import use_utc
from snapboard.settings import DEFAULT_SETTINGS, utc
from snapboard.sources import tables

S = DEFAULT_SETTINGS


def _history(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.poll_history(spark, folder)


# snapshots ---------------------------------------------------------------

def history_range(spark: SparkSession, folder: str, lo: datetime = S.event_start,
                  hi: datetime = utc(2026, 7, 16, 6, 0)) -> DataFrame:
    """History rows between two instants, both included, with their place in time order."""
    return snapshots.history_range(_history(spark, folder), lo, hi, with_pos=True)


def latest_snapshot(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Rows of the newest poll at or before the clock, with their place by SE."""
    return snapshots.latest_snapshot(_history(spark, folder), as_of, with_pos=True)


def snapshot_as_of(spark: SparkSession, folder: str, ts: datetime = S.event_end) -> DataFrame:
    """Latest row per account at or before an instant."""
    return snapshots.snapshot_as_of(_history(spark, folder), ts)


def end_state(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """The snapshot scored at the clock."""
    return snapshots.end_state(_history(spark, folder), as_of)


def baseline_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first poll inside the event window."""
    return snapshots.baseline_selection(_history(spark, folder))


def phase_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every poll time labelled pre, live or post, with its account count."""
    return snapshots.phase_tag(_history(spark, folder))


def data_freshness(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Phase of the clock and the newest poll time."""
    return snapshots.data_freshness(_history(spark, folder), as_of)


# scoring -----------------------------------------------------------------

def baseline_end_join(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Baseline and end rows paired per account."""
    comp = Competition.from_folder(spark, folder, as_of)
    return scoring.baseline_end_join(comp.baseline, comp.end_state)


def metric_deltas(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Start, end and gain of six metrics per scored account."""
    return Competition.from_folder(spark, folder, as_of).deltas


def growth_pct(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """SE and EB growth percentages per scored account."""
    d = Competition.from_folder(spark, folder, as_of).deltas
    return scoring.with_growth_pct(d).select("discord_id", "ei_name", "se_gain_pct", "eb_gain_pct")


def fair_factor(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """The strength handicap per scored account."""
    return scoring.fair_factor(Competition.from_folder(spark, folder, as_of).deltas)


def player_scores(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """The core board: handicapped scores ranked 1..n."""
    return Competition.from_folder(spark, folder, as_of).scores


def pre_event_board(spark: SparkSession, folder: str, as_of: datetime = utc(2026, 7, 15, 12, 0)) -> DataFrame:
    """Score-shaped board of current values before the event."""
    return scoring.pre_event_board(snapshots.latest_snapshot(_history(spark, folder), as_of))


# registrations and boards ------------------------------------------------

def registration_match(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Each registration resolved to at most one scored account."""
    return Competition.from_folder(spark, folder, as_of).matches


def open_board(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Every scored account with its guild or ''."""
    return Competition.from_folder(spark, folder, as_of).open_board


def competitor_board(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Matched accounts only, re-ranked by score."""
    return Competition.from_folder(spark, folder, as_of).competitor_board


def phase_board(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """The board at any clock, with guilds."""
    return Competition.from_folder(spark, folder, as_of).phase_board()


def guild_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with a normalised guild key."""
    use_utc(spark)
    return guilds.guild_normalize(tables.registrations(spark, folder))


def guild_display_name(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent spelling of each guild among board members."""
    comp = Competition.from_folder(spark, folder)
    return guilds.guild_display_name(guilds.keyed_members(comp.open_board))


def guild_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member counts, mean score and active members per guild."""
    comp = Competition.from_folder(spark, folder)
    return guilds.guild_active_members(guilds.keyed_members(comp.open_board))


def guild_standings(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Which guild won: ranked size-adjusted guild scores."""
    return Competition.from_folder(spark, folder, as_of).standings


def guild_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every guild with standings and contributions."""
    comp = Competition.from_folder(spark, folder)
    return guilds.guild_roster(comp.open_board, comp.standings)


def role_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Strength tiers of every competitor."""
    return Competition.from_folder(spark, folder).role_tiers()


def mer_vs_score(spark: SparkSession, folder: str) -> DataFrame:
    """Final MER, score and guild of every scored account."""
    board = Competition.from_folder(spark, folder).open_board
    blank = F.regexp_replace("guild", r"(?U)[\s\x1c-\x1f]", "") == ""
    return board.select(
        "discord_id", "ei_name", F.col("mer_end").alias("mer"), "score",
        F.when(blank, F.lit("Unregistered")).otherwise(F.col("guild")).alias("guild"),
    )


def final_leaderboard(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Top of the open board at the event's end, unregistered accounts included."""
    board = Competition.from_folder(spark, folder).open_board
    return board.where(F.col("rank") <= limit).select(
        "rank", "discord_id", "ei_name", "discord_name", "guild",
        "se_start", "se_end", "se_gain", "score",
    )


# series --------------------------------------------------------------------

def score_history(spark: SparkSession, folder: str, as_of: datetime = S.final_as_of) -> DataFrame:
    """Gains, score and score rank of every baseline account at every event poll."""
    return Competition.from_folder(spark, folder, as_of).score_history


def rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score rank of each baseline account within each event poll."""
    return series.rank_history(Competition.from_folder(spark, folder).score_history)


def history_with_guild(spark: SparkSession, folder: str) -> DataFrame:
    """Score history with each account's current guild."""
    comp = Competition.from_folder(spark, folder)
    return series.history_with_guild(comp.score_history, comp.open_board)


def player_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and event poll: SE, EB, MER and score rank."""
    comp = Competition.from_folder(spark, folder)
    return series.player_series(comp.history, comp.score_history, comp.as_of, comp.settings)


def member_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Guild members' latest values carried across the guild's polls."""
    comp = Competition.from_folder(spark, folder)
    return series.member_forward_fill(comp.poll_scores, comp.open_board)


def guild_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per guild and poll: summed gains and size-adjusted score."""
    return Competition.from_folder(spark, folder).guild_series.select(
        "guild_key", "timestamp", "se_gain", "eb_gain", "members", "n", "score"
    )


def guild_score_race(spark: SparkSession, folder: str, top: int | None = None) -> DataFrame:
    """Each guild's series score on the axis of all event polls."""
    comp = Competition.from_folder(spark, folder)
    return series.race(comp.guild_series, "score", comp.poll_scores, comp.standings, top)


def guild_prestige_race(spark: SparkSession, folder: str, top: int | None = None) -> DataFrame:
    """Each guild's total prestiges gained on the axis of all event polls."""
    comp = Competition.from_folder(spark, folder)
    return series.race(comp.guild_series, "prestiges", comp.poll_scores, comp.standings, top)


def final_score_race(spark: SparkSession, folder: str) -> DataFrame:
    """Recap race: unrounded-handicap guild scores on each guild's own polls."""
    return Competition.from_folder(spark, folder).final_score_race


# window gains --------------------------------------------------------------

def window_gains(spark: SparkSession, folder: str, as_of: datetime = utc(2026, 7, 16, 10, 0),
                 hours: int = 1) -> DataFrame:
    """Per account, first against last poll in the closed window ending at the top of the hour."""
    return gains.window_gains(_history(spark, folder), as_of, hours)


def top_gainers(spark: SparkSession, folder: str, as_of: datetime = utc(2026, 7, 16, 10, 0),
                hours: int = 1, min_gain: float = S.min_report_gain, limit: int = S.report_rows) -> DataFrame:
    """Window gains at or above a minimum, largest first."""
    return gains.top_gainers(gains.window_gains(_history(spark, folder), as_of, hours), min_gain, limit)


def display_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Movement report of the top gainers."""
    return gains.display_gains(top_gainers(spark, folder))


# recap statistics ----------------------------------------------------------

def _recap(spark: SparkSession, folder: str) -> Competition:
    return Competition.from_folder(spark, folder)


def gain_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient of active competitors' clipped SE gains."""
    return stats.gain_gini(_recap(spark, folder).active)


def top_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clipped SE gains held by the top 5% and 10% of active competitors."""
    return stats.top_share(_recap(spark, folder).active)


def lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative share of clipped active SE gains, smallest first."""
    return stats.lorenz_curve(_recap(spark, folder).active)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between competitor growth measures."""
    return stats.correlation_matrix(_recap(spark, folder).competitors)


def prestige_gain_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of log SE gain on prestiges gained, with a fitted curve."""
    return stats.prestige_gain_regression(_recap(spark, folder).active)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor scores in equal-width bins."""
    return stats.score_histogram(_recap(spark, folder).competitors)


def tier_gain_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box plot of active SE gains per starting strength tier."""
    return stats.tier_gain_boxplot(_recap(spark, folder).active)


def tier_gain_boxplot_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based box plot of active SE gains per starting strength tier."""
    return stats.tier_gain_boxplot_approx(_recap(spark, folder).active)


def start_vs_end(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end SE per competitor with the overall bounds."""
    return stats.start_vs_end(_recap(spark, folder).competitors)


def _category(spark: SparkSession, folder: str, value, active_only: bool = True, where=None,
              limit: int = S.category_rows) -> DataFrame:
    comp = _recap(spark, folder)
    pop = comp.active if active_only else comp.competitors
    if where is not None:
        pop = pop.where(where)
    return stats.category_board(pop, value, limit)


def top_total_gain(spark: SparkSession, folder: str, limit: int = S.category_rows) -> DataFrame:
    """Category board: active competitors by SE gain."""
    return _category(spark, folder, F.col("se_gain"), limit=limit)


def top_prestiges(spark: SparkSession, folder: str, limit: int = S.category_rows) -> DataFrame:
    """Category board: active competitors by prestiges gained."""
    return _category(spark, folder, F.col("prestiges_gain"), limit=limit)


def top_efficiency(spark: SparkSession, folder: str, limit: int = S.category_rows) -> DataFrame:
    """Category board: active competitors by SE gained per prestige."""
    return _category(spark, folder, stats.efficiency(), limit=limit)


def top_te_gain(spark: SparkSession, folder: str, limit: int = S.category_rows) -> DataFrame:
    """Category board: competitors with truth eggs gained."""
    return _category(spark, folder, F.col("te_gain"), active_only=False, where=F.col("te_gain") > 0, limit=limit)


def top_growth_pct(spark: SparkSession, folder: str, limit: int = S.category_rows) -> DataFrame:
    """Category board: active competitors with a positive start, by SE growth %."""
    return _category(spark, folder, F.col("se_gain_pct"), where=F.col("se_start") > 0, limit=limit)


def hidden_gem(spark: SparkSession, folder: str) -> DataFrame:
    """Most efficient active competitor among those with few prestiges gained."""
    return stats.hidden_gem(_recap(spark, folder).active)


def awards(spark: SparkSession, folder: str) -> DataFrame:
    """Named winners of the recap awards."""
    comp = _recap(spark, folder)
    return stats.awards(comp.competitors, stats.hidden_gem(comp.active))


def community_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Recap tiles over active competitors."""
    comp = _recap(spark, folder)
    return stats.community_stats(comp.competitors, comp.medians, comp.gini)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recap headline over active competitors."""
    comp = _recap(spark, folder)
    return stats.executive_summary(comp.competitors, comp.medians, comp.gini, stats.top_share(comp.active))


def competition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers over competitors."""
    comp = _recap(spark, folder)
    return stats.competition_summary(comp.competitors, comp.competitor_standings)


# board views ---------------------------------------------------------------


# review --------------------------------------------------------------------

def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each account was growing, for how long and by how much."""
    return review.activity_sessions(_history(spark, folder))


def handicap_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The handicap exponents at which results would not depend on strength or guild size."""
    comp = Competition.from_folder(spark, folder)
    return review.handicap_fit(comp.scores, comp.standings, comp.settings)


def registration_repairs(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """The accounts that registrations without a match probably meant."""
    comp = Competition.from_folder(spark, folder)
    return review.registration_repairs(comp.matches, comp.scores, max_edits)
