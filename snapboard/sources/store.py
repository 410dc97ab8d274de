"""Stored tables on shared storage: snapshot history, baseline, registrations, exports.

History is kept by poll minute (yyyyMMddHHmm), in folders that never change once written::

    <path>/writes/<name>/poll_minute=<minute>/   the rows of one write
    <path>/commits/<number>.json                 which write holds each minute from then on

A write replaces whole minutes, and all of them at once: readers follow the last commit, so a
job that stops midway leaves the history as it was, and re-applying the same input changes nothing. Folders that
no commit names any more can be deleted when no reader is left. Registrations are written as numbered versions as well.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapboard.operators.snapshots import snapshot_as_of
from snapboard.session import stored
from snapboard.sources.tables import REGISTRATION_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

POLL_MINUTE = "poll_minute"


def poll_minute(ts: str = "timestamp"):
    return F.date_format(ts, "yyyyMMddHHmm").cast("bigint")


def _minute_of(instant: datetime) -> int:
    return int(instant.astimezone(timezone.utc).strftime("%Y%m%d%H%M"))


def _instant_of(minute: int) -> datetime:
    return datetime.strptime(str(minute), "%Y%m%d%H%M").replace(tzinfo=timezone.utc)


def _commit(spark: SparkSession, path: str, number: int, content: dict) -> None:
    """Write commit ``number``; fails if another writer has taken the number."""
    fs, target = _located(spark, f"{path}/commits/{number:09d}.json")
    out = fs.create(target, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()


def _last_commit(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The number to commit next, and the content of the last whole commit. One that was cut short doesn't count."""
    numbers = sorted(int(name.removesuffix(".json")) for name in list_children(spark, f"{path}/commits") if name.endswith(".json"))
    for number in reversed(numbers):
        fs, file = _located(spark, f"{path}/commits/{number:09d}.json")
        stream = fs.open(file)
        try:
            return numbers[-1] + 1, json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            continue
        finally:
            stream.close()
    return (numbers[-1] + 1 if numbers else 0), {}


def write_minutes(rows: DataFrame, path: str, replaced: Collection[int] = (), gathered: bool = False) -> None:
    """Replace every poll minute of ``rows`` (with the column ``poll_minute``) and those ``replaced``, which may end up without rows.

    Rows are range-partitioned on (minute, owner): each task holds a
    contiguous run of few minutes, so it writes few files, and a poll too
    big for one task is split across several by owner. Rows that are ``gathered`` already lie like this, and stay where they are.
    """
    spark = rows.sparkSession
    folder = f"{path}/writes/{uuid.uuid4().hex}"
    dealt = rows if gathered else rows.repartitionByRange(POLL_MINUTE, "discord_id")
    dealt.sortWithinPartitions(POLL_MINUTE).write.partitionBy(POLL_MINUTE).parquet(folder, compression="zstd")
    prefix = f"{POLL_MINUTE}="
    written = {name.removeprefix(prefix): f"{folder}/{name}" for name in list_children(spark, folder) if name.startswith(prefix)}
    number, held = _last_commit(spark, path)
    gone = {str(minute) for minute in replaced}
    _commit(spark, path, number, {minute: at for minute, at in held.items() if minute not in gone} | written)


def held_minutes(spark: SparkSession, *paths: str, since: int = 0, until: int = 1 << 62) -> dict[int, str]:
    """The folder of each stored poll minute; a later path goes before an earlier one."""
    held: dict[int, str] = {}
    for path in paths:
        held |= {int(minute): folder for minute, folder in _last_commit(spark, path)[1].items()}
    return {minute: folder for minute, folder in held.items() if since <= minute <= until}


def read_folders(spark: SparkSession, folders: Collection[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_history(rows: DataFrame, path: str, replaced: Collection[int] = (), gathered: bool = False) -> None:
    """Replace every poll minute present in ``rows``, and those ``replaced``, with those rows."""
    write_minutes(rows.select(*SNAPSHOT_COLUMNS).withColumn(POLL_MINUTE, poll_minute()), path, replaced, gathered)


def read_history(spark: SparkSession, *paths: str, since: datetime | None = None, until: datetime | None = None) -> DataFrame:
    """The stored history (empty with the snapshot schema when nothing is stored).

    With several stores, a minute is read from the last that has it. ``since`` and ``until`` are whole minutes, both included; the
    files of other poll minutes are not opened.
    """
    span = {"since": since and _minute_of(since), "until": until and _minute_of(until)}
    held = held_minutes(spark, *paths, **{name: minute for name, minute in span.items() if minute})
    return read_folders(spark, list(held.values()), SNAPSHOT_SCHEMA)


def stored_span(spark: SparkSession, *paths: str) -> tuple[datetime, datetime] | None:
    """The first and the last stored poll minute, read from the commits alone."""
    minutes = held_minutes(spark, *paths)
    return (_instant_of(min(minutes)), _instant_of(max(minutes))) if minutes else None


def latest_rows(spark: SparkSession, state: str, *paths: str, until: datetime) -> DataFrame:
    """Each account's last row at or before the minute ``until``, as ``snapshot_as_of`` gives it over the whole history.

    The rows are kept in ``state`` together with the minutes they came from, and the next call reads only the minutes stored since
    then. If one of the minutes it came from was replaced, the whole history is read again.
    """
    held = held_minutes(spark, *paths, until=_minute_of(until))
    number, known = _last_commit(spark, state)
    seen = {int(minute): folder for minute, folder in known.get("minutes", {}).items()}
    if not seen.items() <= held.items():
        seen = {}
    new = [folder for minute, folder in held.items() if minute not in seen]
    rows = read_folders(spark, [known["rows"]] if seen else [], SNAPSHOT_SCHEMA)
    if not new:
        return rows
    folder = f"{state}/writes/{uuid.uuid4().hex}"
    snapshot_as_of(rows.union(read_folders(spark, new, SNAPSHOT_SCHEMA)), until).write.parquet(folder)
    _commit(spark, state, number, {"rows": folder, "minutes": held})
    return read_folders(spark, [folder], SNAPSHOT_SCHEMA)


def _located(spark: SparkSession, path: str):
    """The file system of a path, and the path as an object of it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    fs, located = _located(spark, path)
    return fs.exists(located)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, located = _located(spark, path)
    return [child.getPath().getName() for child in fs.listStatus(located)] if fs.exists(located) else []


def replace_minutes(history: DataFrame, newer: DataFrame) -> DataFrame:
    """``history`` with every poll minute of ``newer`` replaced by the rows of ``newer``.

    The replaced minutes are few, and sent to every task, so that the history is only read.
    """
    minute = F.date_trunc("minute", "timestamp").alias("__minute")
    minutes = stored(newer.select(minute).distinct(), "replaced-minutes")
    others = history.select("*", minute).join(F.broadcast(minutes), "__minute", "left_anti")
    return others.select(*SNAPSHOT_COLUMNS).unionByName(newer.select(*SNAPSHOT_COLUMNS))


def _finished_baseline(spark: SparkSession, path: str) -> str | None:
    attempts = [f"{path}/{name}" for name in sorted(list_children(spark, path))]
    return next((a for a in attempts if exists(spark, f"{a}/_SUCCESS")), None)


def has_baseline(spark: SparkSession, path: str) -> bool:
    return _finished_baseline(spark, path) is not None


def freeze_baseline(selection: DataFrame, path: str) -> bool:
    """Write the baseline once: only when nothing is stored and the selection has rows.

    Returns True when this call wrote it. Every attempt has its own folder,
    so that one that was cut short doesn't stand in the way of the next.
    """
    spark = selection.sparkSession
    if has_baseline(spark, path):
        return False
    if selection.isEmpty():
        return False
    selection.select(*SNAPSHOT_COLUMNS).write.mode("errorifexists").parquet(f"{path}/{uuid.uuid4().hex}")
    return True


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    finished = _finished_baseline(spark, path)
    if finished is None:
        raise FileNotFoundError(f"no baseline under {path}")
    return spark.read.parquet(finished).select(*SNAPSHOT_COLUMNS)


_VERSION = re.compile(r"^v(\d{6})$")


def latest_registration_version(spark: SparkSession, root: str) -> str | None:
    versions = sorted(n for n in list_children(spark, root) if _VERSION.match(n))
    for name in reversed(versions):
        if exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_registrations(spark: SparkSession, root: str) -> DataFrame:
    path = latest_registration_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no registration version under {root}")
    return spark.read.parquet(path).select(*REGISTRATION_COLUMNS)


def write_registration_version(rows: DataFrame, root: str) -> str:
    """Write ``rows`` as the next version; the version being read is never touched."""
    spark = rows.sparkSession
    current = latest_registration_version(spark, root)
    number = 0 if current is None else int(current.rsplit("v", 1)[1]) + 1
    path = f"{root}/v{number:06d}"
    rows.select(*REGISTRATION_COLUMNS).write.mode("overwrite").parquet(path)
    return path


# Export header of the published scoreboard, column for column.
SCOREBOARD_HEADER = [
    ("rank", "Rank"), ("discord_id", "Discord ID"), ("discord_name", "Discord Name"),
    ("ei_name", "EI Name"), ("guild", "Guild"),
    ("se_start", "SE Start"), ("se_end", "SE End"), ("se_gain", "SE Gain"), ("se_gain_pct", "SE Gain %"),
    ("eb_start", "EB Start"), ("eb_end", "EB End"), ("eb_gain", "EB Gain"), ("eb_gain_pct", "EB Gain %"),
    ("pe_start", "PE Start"), ("pe_end", "PE End"), ("pe_gain", "PE Gain"),
    ("te_start", "TE Start"), ("te_end", "TE End"), ("te_gain", "TE Gain"),
    ("mer_start", "MER Start"), ("mer_end", "MER End"), ("mer_gain", "MER Gain"),
    ("prestiges_start", "Prestiges Start"), ("prestiges_end", "Prestiges End"),
    ("prestiges_gain", "Prestiges Gain"),
    ("fair_factor", "Fair Factor"), ("score", "Score"),
]


def export_scoreboard(board: DataFrame, path: str, updated: datetime) -> DataFrame:
    """Overwrite a labelled CSV scoreboard, ordered by rank, and read it back.

    The last column says when the scoreboard was updated.
    """
    stamp = updated.astimezone(timezone.utc).strftime("%d %b %Y, %H:%M")
    labelled = board.select(*[F.col(c).alias(label) for c, label in SCOREBOARD_HEADER], F.lit(stamp).alias("Last Updated"))
    # a quoted empty text is a blank guild; nothing at all is a missing value
    labelled.orderBy("Rank").write.mode("overwrite").options(header=True, emptyValue='""', nullValue="", escape='"').csv(path)
    reader = board.sparkSession.read.schema(labelled.schema)
    return reader.options(header=True, emptyValue="", nullValue=None, escape='"', multiLine=True).csv(path)
