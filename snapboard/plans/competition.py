"""One competition's shared plan: baseline, end state, scores, matches, boards.

``Competition`` binds the general operators to the stored tables and a clock.
Each derived DataFrame is built once per object. The shared intermediates
(scores, matches, boards, standings, score history, guild series) are
written as tables into a run folder under the session's shared checkpoint
folder: every report that
reads them starts from the stored rows instead of re-reading the history,
the plans of later steps stay small, and a lost executor recomputes nothing
upstream of a checkpoint.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapboard.functions.tiers import major_name, major_order, tier_index, tier_label
from snapboard.operators import guilds, matching, scoring, series, snapshots, stats
from snapboard.session import stored, use_utc
from snapboard.settings import DEFAULT_SETTINGS, Settings
from snapboard.sources import tables


class Competition:
    """Plans over ``history`` (snapshots) and ``registrations`` at clock ``as_of``."""

    def __init__(
        self,
        history: DataFrame,
        registrations: DataFrame,
        as_of: datetime | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        baseline: DataFrame | None = None,
    ) -> None:
        if baseline is not None:
            self.__dict__["baseline"] = baseline
        self.history = history
        self.registrations = registrations
        self.settings = settings
        self.as_of = as_of or settings.final_as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: datetime | None = None,
                    settings: Settings = DEFAULT_SETTINGS) -> "Competition":
        use_utc(spark)
        return cls(tables.poll_history(spark, folder), tables.registrations(spark, folder), as_of, settings)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table in a run folder and read it back.

        The table lives under the session's shared checkpoint folder, so the
        lineage is cut (a lost executor re-reads it instead of recomputing
        the history joins) and later plans see its real size.
        """
        return stored(df, "competition")

    # snapshots -------------------------------------------------------------
    @cached_property
    def baseline(self) -> DataFrame:
        return snapshots.baseline_selection(self.history, self.settings)

    @cached_property
    def end_state(self) -> DataFrame:
        return snapshots.end_state(self.history, self.as_of, self.settings)

    # scoring ---------------------------------------------------------------
    @cached_property
    def deltas(self) -> DataFrame:
        return scoring.metric_deltas(self.baseline, self.end_state)

    @cached_property
    def scores(self) -> DataFrame:
        return self._keep(scoring.player_scores(self.deltas, self.settings))

    # registrations ---------------------------------------------------------
    @cached_property
    def matches(self) -> DataFrame:
        return self._keep(matching.registration_match(self.scores, self.registrations))

    @cached_property
    def open_board(self) -> DataFrame:
        return self._keep(matching.open_board(self.scores, self.matches))

    @cached_property
    def competitor_board(self) -> DataFrame:
        return self._keep(matching.competitor_board(self.scores, self.matches, self.registrations))

    @cached_property
    def standings(self) -> DataFrame:
        """Guild standings over the open board (every scored account)."""
        return self._keep(guilds.guild_standings(self.open_board, self.settings))

    # series ------------------------------------------------------------------
    @cached_property
    def poll_scores(self) -> DataFrame:
        """Scores of baseline accounts at every event poll."""
        return self._keep(series.poll_scores(self.history, self.baseline, self.as_of, self.settings))

    @cached_property
    def score_history(self) -> DataFrame:
        """``poll_scores`` with ranks."""
        return self._keep(series.score_history(self.poll_scores))

    @cached_property
    def guild_series(self) -> DataFrame:
        return self._keep(series.guild_series(self.poll_scores, self.open_board, self.settings))

    @cached_property
    def final_score_race(self) -> DataFrame:
        """Guild scores with the unrounded handicap on each guild's own polls, with the standings' rank."""
        scores = series.poll_scores(self.history, self.baseline, self.as_of, self.settings, round_factor=False)
        ranks = self.standings.select("guild_key", F.col("rank").alias("guild_rank"))
        return series.guild_series(scores, self.open_board, self.settings).join(ranks, "guild_key").select("guild_key", "guild_rank", "timestamp", "score")

    @cached_property
    def competitor_standings(self) -> DataFrame:
        """Guild standings over competitors (repeated claims count twice)."""
        return guilds.guild_standings(self.competitor_board, self.settings)

    # recap population --------------------------------------------------------
    @cached_property
    def competitors(self) -> DataFrame:
        """Competitor rows with strength tiers (``role_tiers`` columns added)."""
        board = self.competitor_board
        i0, i1 = tier_index("eb_start"), tier_index("eb_end")
        return (
            board.withColumn("idx_start", i0)
            .withColumn("idx_end", i1)
            .withColumn("label_start", tier_label(F.col("idx_start")))
            .withColumn("label_end", tier_label(F.col("idx_end")))
            .withColumn("role_advance", (F.col("idx_end") - F.col("idx_start")).cast("int"))
            .withColumn("start_major", major_name(F.col("idx_start")))
            .withColumn("start_order", major_order(F.col("idx_start")))
        )

    @cached_property
    def active(self) -> DataFrame:
        """Competitors who gained at least one prestige."""
        return self.competitors.where(F.col("prestiges_gain") > 0)

    @cached_property
    def medians(self) -> DataFrame:
        """One row: medians over active competitors."""
        return self._keep(stats.active_medians(self.active))

    @cached_property
    def gini(self) -> DataFrame:
        """One row: the Gini coefficient of active competitors' gains."""
        return self._keep(stats.gain_gini(self.active))

    def role_tiers(self) -> DataFrame:
        return self.competitors.select(
            "discord_id", "ei_name", "idx_start", "idx_end", "label_start", "label_end",
            "role_advance", "start_major",
        )

    # boards at a clock -----------------------------------------------------
    def has_baseline_by_clock(self):
        """Scalar: a baseline poll exists at or before the clock."""
        first = self.history.where(
            F.col("timestamp").between(
                F.lit(self.settings.event_start).cast("timestamp"),
                F.lit(min(self.as_of, self.settings.event_end)).cast("timestamp"),
            )
        ).agg(F.count(F.lit(1)))
        return first.scalar() > 0

    def phase_board(self) -> DataFrame:
        """Pre-event board before the start or without a baseline, else the scores; with guilds."""
        pre = scoring.pre_event_board(snapshots.latest_snapshot(self.history, self.as_of))
        if self.as_of < self.settings.event_start:
            board = pre
        else:
            has = self.has_baseline_by_clock()
            board = pre.where(~has).unionByName(self.scores.where(has))
        matches = matching.registration_match(board, self.registrations)
        return matching.open_board(board, matches)
