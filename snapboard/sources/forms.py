"""Registration form exports: map question columns, clean, dedupe, upsert.

Form columns are named after the questions. Each column, read left to right
with its name lower-cased and underscores read as spaces, takes the first
rule whose text it contains and whose target is still free.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapboard.functions.numeric import exact_long
from snapboard.functions.text import strip
from snapboard.sources.tables import REGISTRATION_COLUMNS

# (text the question contains, target column), tried in this order
HEADER_RULES = [
    ("discord id", "discord_id"),
    ("egg inc", "ei_name"),
    ("guild", "guild"),
    ("discord", "discord_name"),
]
FORM_TARGETS = ["discord_id", "discord_name", "ei_name", "guild"]


class MissingFormColumn(ValueError):
    """A required question is missing from the form export."""


def map_headers(columns: list[str]) -> dict[str, str]:
    """Target column -> source column, by the header rules."""
    taken: dict[str, str] = {}
    for col in columns:
        name = col.strip().lower().replace("_", " ")
        for text, target in HEADER_RULES:
            if text in name and target not in taken:
                taken[target] = col
                break
    missing = [t for t in FORM_TARGETS if t not in taken]
    if missing:
        raise MissingFormColumn(f"form export has no column for {missing}")
    return taken


def ingest_registration_form(form: DataFrame) -> DataFrame:
    """response_no plus the four mapped columns as raw text (nulls kept)."""
    mapping = map_headers([c for c in form.columns if c != "response_no"])
    # a question may hold dots, which would otherwise name a field
    column = lambda name: F.col("`" + name.replace("`", "``") + "`")
    return form.select(
        F.col("response_no").cast("bigint").alias("response_no"),
        *[column(mapping[t]).cast("string").alias(t) for t in FORM_TARGETS],
    ).select("response_no", "discord_id", "discord_name", "ei_name", "guild")


def registration_clean(mapped: DataFrame) -> DataFrame:
    """Stripped texts ('' for null), an exact integer id, and ``accepted``.

    ``raw_id`` keeps the id text so rejected rows can be reviewed.
    """
    sid = strip(F.col("discord_id"))
    parsed = exact_long(sid)
    return mapped.select(
        "response_no",
        parsed.alias("discord_id"),
        F.coalesce(strip("discord_name"), F.lit("")).alias("discord_name"),
        F.coalesce(strip("ei_name"), F.lit("")).alias("ei_name"),
        F.coalesce(strip("guild"), F.lit("")).alias("guild"),
        parsed.isNotNull().alias("accepted"),
        F.col("discord_id").alias("raw_id"),
    )


def registration_dedupe(cleaned: DataFrame) -> DataFrame:
    """The latest submission (highest response_no) per exact (discord_id, ei_name)."""
    ok = cleaned.where(F.col("accepted"))
    last = ok.groupBy("discord_id", "ei_name").agg(
        F.max_by(F.struct("response_no", "discord_name", "guild"), F.col("response_no")).alias("s")
    )
    return last.select("s.response_no", "discord_id", "s.discord_name", "ei_name", "s.guild")


def registration_upsert(stored: DataFrame, submitted: DataFrame, sync_time: datetime) -> DataFrame:
    """Stored registrations after an upsert of the latest submissions.

    New keys get ``registered_at = sync_time``; known keys take the new owner
    name and guild and keep their ``registered_at``; keys never submitted
    stay. One full outer join on the exact key.
    """
    s = stored.select(
        "discord_id", "ei_name",
        F.col("discord_name").alias("s_name"), F.col("guild").alias("s_guild"),
        F.col("registered_at").alias("s_at"),
    )
    n = submitted.select(
        "discord_id", "ei_name", F.col("discord_name").alias("n_name"), F.col("guild").alias("n_guild")
    )
    j = s.join(n, ["discord_id", "ei_name"], "full_outer")
    return j.select(
        "discord_id",
        F.coalesce("n_name", "s_name").alias("discord_name"),
        "ei_name",
        F.coalesce("n_guild", "s_guild").alias("guild"),
        F.coalesce("s_at", F.lit(sync_time).cast("timestamp")).alias("registered_at"),
    ).select(*REGISTRATION_COLUMNS)


def sync_registrations(form: DataFrame, stored: DataFrame, sync_time: datetime) -> DataFrame:
    """Form export -> mapped -> cleaned -> deduped -> upserted registrations."""
    latest = registration_dedupe(registration_clean(ingest_registration_form(form)))
    return registration_upsert(stored, latest, sync_time)
