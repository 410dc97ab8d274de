"""What an organiser checks between competitions: play sessions, missed polls, fairness and mistyped registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapboard.operators.scoring import avg_eb
from snapboard.settings import DEFAULT_SETTINGS, Settings

KEY = ["discord_id", "ei_name"]
SLOT_SECONDS = 1800


def activity_sessions(history: DataFrame) -> DataFrame:
    """When each account was growing, for how long and by how much.

    A row is active if soul eggs or prestiges grew since the account's row before. A session is an unbroken run of
    active rows, and starts at the row before it. Accounts that never grow have none.
    """
    # an account has one row for each poll at most
    order = Window.partitionBy(*KEY).orderBy("timestamp")
    grew = lambda name: F.coalesce(F.col(name) > F.lag(name).over(order), F.lit(False))
    rows = history.select(*KEY, "timestamp", "soul_eggs", "num_prestiges", (grew("soul_eggs") | grew("num_prestiges")).alias("active"))
    # each row without growth opens a run, of itself and the active rows after it
    runs = rows.withColumn("run", F.count_if(~F.col("active")).over(order))
    gain = lambda name: F.max_by(name, "timestamp") - F.min_by(name, "timestamp")
    return runs.groupBy(*KEY, "run").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), (F.count(F.lit(1)) - 1).alias("polls"),
        gain("soul_eggs").alias("se_gain"), gain("num_prestiges").cast("int").alias("prestiges_gain"),
    ).where("polls > 0").drop("run")


def _slot(instant: str) -> Column:
    """The half hour that an instant lies in."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / SLOT_SECONDS) * SLOT_SECONDS)


def poll_audit(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row for each half hour from the first poll or fetch to the last: what was polled, and who came or went.

    ``parsed`` holds the fetched records with ``valid``. ``gone`` and ``joined`` compare a slot's accounts with those of the last
    slot before it that has a poll.
    """
    polled = history.select(_slot("timestamp").alias("slot"), "timestamp").distinct().groupBy("slot").agg(F.count(F.lit(1)).alias("polls"))
    # one row for each slot with a poll: a few dozen in a competition
    polled = F.broadcast(polled.withColumn("place", F.row_number().over(Window.orderBy("slot"))))
    last = polled.agg(F.max("place")).scalar()
    seen = history.select(_slot("timestamp").alias("slot"), *KEY).distinct().join(polled.select("slot", "place"), "slot")
    own = Window.partitionBy(*KEY).orderBy("place")
    steps = seen.select(
        "place", (F.coalesce(F.lag("place").over(own), F.lit(0)) != F.col("place") - 1).alias("new"),
        ((F.coalesce(F.lead("place").over(own), F.lit(0)) != F.col("place") + 1) & (F.col("place") < last)).alias("left"),
    )
    # who left after a slot is missing from the next
    counted = steps.select(F.explode(F.array(
        F.struct("place", F.lit(1).alias("here"), F.col("new").cast("int").alias("new"), F.lit(0).alias("left")),
        F.struct((F.col("place") + 1).alias("place"), F.lit(0).alias("here"), F.lit(0).alias("new"), F.col("left").cast("int").alias("left")),
    )).alias("step")).groupBy("step.place").agg(F.sum("step.here").alias("accounts"), F.sum("step.new").alias("joined"), F.sum("step.left").alias("gone"))
    fetched = parsed.groupBy(_slot("fetched_at").alias("slot")).agg(F.count_if(~F.col("valid")).alias("invalid"))
    span = polled.select("slot").union(fetched.select("slot")).agg(F.min("slot").alias("first"), F.max("slot").alias("last")).where("first is not null")
    slots = span.select(F.explode(F.sequence("first", "last", F.make_dt_interval(secs=F.lit(SLOT_SECONDS)))).alias("slot"))
    compared = lambda name: F.when(F.col("place") > 1, F.col(name)).alias(name)
    return slots.join(polled, "slot", "left").join(counted, "place", "left").join(fetched, "slot", "left").select(
        "slot", F.coalesce("polls", F.lit(0)).alias("polls"), F.coalesce("accounts", F.lit(0)).alias("accounts"),
        compared("gone"), compared("joined"), F.coalesce("invalid", F.lit(0)).alias("invalid"),
    )


def handicap_fit(scores: DataFrame, standings: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The exponents at which gains no longer depend on an account's strength, nor scores on a guild's size.

    They are the slopes of the log gain on the log strength, and of the log score on the log number of active
    members. ``fitted`` is null if all have one strength or size, and so is the correlation ``r``.
    """
    strength = avg_eb(F.col("eb_start"), F.col("eb_end"))
    accounts = scores.where((F.col("se_gain") > 0) & (strength > 0)).select(F.log(strength).alias("x"), F.log("se_gain").alias("y"))
    guilds = standings.where("sum_score > 0").select(F.log("active_members").alias("x"), F.log("sum_score").alias("y"))

    def fit(points: DataFrame, name: str, current: float) -> DataFrame:
        varies = lambda axis: F.min(axis) < F.max(axis)
        return points.agg(
            F.lit(name).alias("parameter"), F.count(F.lit(1)).alias("n"), F.lit(current).alias("current"),
            F.when(varies("x"), F.regr_slope("y", "x")).alias("fitted"), F.when(varies("x") & varies("y"), F.corr("x", "y")).alias("r"),
        )

    return fit(accounts, "account_strength", settings.handicap_power).union(fit(guilds, "guild_size", settings.guild_power))


def registration_repairs(matches: DataFrame, scores: DataFrame, max_edits: int = 2) -> DataFrame:
    """The accounts that each registration without a match probably meant: those whose owner id is at most ``max_edits`` edits away.

    Of an id cut into one piece more than the allowed edits, one piece stays whole. So accounts are filed under their ids' pieces, and a registered
    id looks up the same pieces of itself, at the places to which edits may have moved them. Candidates are ordered by the edits of the
    id, then of the name, and registrations without any have one row with ``pos`` 0.
    """
    pieces = max_edits + 1
    length = F.length("id")
    begin = lambda size, piece: F.floor(size * piece / pieces).cast("int")
    accounts = scores.select(
        *KEY, "discord_name", F.col("discord_id").cast("string").alias("id"), F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece")
    )
    cut = F.substring("id", begin(length, F.col("piece")) + 1, begin(length, F.col("piece") + 1) - begin(length, F.col("piece")))
    filed = accounts.select(*KEY, "discord_name", "id", "piece", length.alias("size"), cut.alias("text"))

    lost = matches.where(F.col("match_status").isin("ambiguous_owner", "not_found")).select("reg_discord_id", "reg_ei_name", "guild", "match_status")
    asked = lost.select("reg_discord_id", F.col("reg_discord_id").cast("string").alias("reg_id")).distinct()
    reach = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    # ids of each length that edits can reach, cut as an id of that length would be
    looks = asked.withColumn("size", F.explode(F.transform(reach, lambda more: F.length("reg_id") + more))).where("size > 0")
    looks = looks.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))).withColumn("moved", F.explode(reach))
    start = begin(F.col("size"), F.col("piece")) + F.col("moved")
    looks = looks.where(start >= 0).select(
        "reg_discord_id", "reg_id", "size", "piece", F.substring("reg_id", start + 1, begin(F.col("size"), F.col("piece") + 1) - begin(F.col("size"), F.col("piece"))).alias("text")
    ).distinct()
    near = looks.join(filed, ["size", "piece", "text"]).select(
        "reg_discord_id", *KEY, "discord_name", F.levenshtein("reg_id", "id", max_edits).alias("id_edits")
    ).where("id_edits >= 0").distinct()

    claims = matches.where("discord_id is not null").groupBy(*KEY).agg(F.count(F.lit(1)).alias("claims"))
    found = near.join(claims, KEY, "left").withColumn("claims", F.coalesce("claims", F.lit(0)))
    name_edits = F.levenshtein(F.lower("reg_ei_name"), F.lower("ei_name"))
    order = Window.partitionBy("reg_discord_id", "reg_ei_name").orderBy("id_edits", "name_edits", *KEY)
    listed = lost.join(found, "reg_discord_id", "left").withColumn("name_edits", name_edits)
    return listed.select(
        "reg_discord_id", "reg_ei_name", "guild", "match_status", F.when(F.col("discord_id").isNull(), 0).otherwise(F.row_number().over(order)).alias("pos"),
        *KEY, "discord_name", "id_edits", "name_edits", "claims",
    )
