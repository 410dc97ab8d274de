"""Session helpers: time zone and the shared working folder.

Jobs that write tables (stores, exports, streaming checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That setting
is read from the session; only a local session without it gets a fresh
folder of its own, since a machine-local folder is meaningless on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Iterator

from pyspark.sql import SparkSession


# Plans that reuse persisted boards embed the cached plan in their text form;
# a bound keeps the driver's plan strings (logs, explain) small.
PLAN_STRING_LIMIT = "1000000"


def use_utc(spark: SparkSession) -> None:
    """All stored instants are UTC; make formatting and truncation agree.

    Also bounds the length of plan strings when the session leaves it open.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    limit = spark.conf.get("spark.sql.maxPlanStringLength", None)
    if limit is None or int(limit.rstrip("bBkKmMgG") or 0) > int(PLAN_STRING_LIMIT):
        spark.conf.set("spark.sql.maxPlanStringLength", PLAN_STRING_LIMIT)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new folder; a cluster session without
    one is an error, because a driver-local folder is not shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="snapboard-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    path = f"{root}/snapboard-runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_temporary: ContextVar[list[str] | None] = ContextVar("temporary tables", default=None)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that ``stored`` wrote in it.

    For jobs that write their results: what they return must not read these tables.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            remove_folder(spark, path)


def stored(df, job: str):
    """Write ``df`` as Parquet in a new run folder for ``job`` and read it back.

    Cuts the lineage of a step that several later passes read (each pass
    starts from the written rows instead of recomputing them), and gives
    the optimizer the real size of the result. Zstandard makes these files about a third smaller than Spark's default.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    made = _temporary.get()
    if made is not None:
        made.append(folder)
    path = f"{folder}/rows"
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)
