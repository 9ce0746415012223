"""Spark session helpers and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Session settings every job relies on: UTC for timestamps, ANSI-safe parsing
# through try_* functions, adaptive execution for runtime re-planning and skew.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


LOCAL_DRIVER_MEMORY = "16g"


def build_session(master: str | None = None, app_name: str = "mentiongraph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM runs every task.
            settings["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session may
    have none, and gets a fresh local folder; on a cluster that is an error, as
    executors would not see each other's files.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random sub-folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="mentiongraph-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique output folder for one run, under the shared folder."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


#: Parquet settings for rows that hold long arrays.  Readers take the rows of a row group up to
#: thousands at a time, so a group is closed once it is this large, however few rows it has.
#: A page holds whole rows, and zstd packs it as a stream, where snappy copies it whole outside the heap.
LONG_ROWS = {"compression": "zstd", "parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1",
             "parquet.page.size.row.check.min": "1"}


def has_arrays(df: DataFrame) -> bool:
    """Whether a column of ``df`` is an array."""
    return any(isinstance(f.dataType, T.ArrayType) for f in df.schema.fields)


def replace_files(df: DataFrame, path: str) -> None:
    """Replace the Parquet files under ``path`` with ``df``; tables with arrays get small row groups."""
    df.write.mode("overwrite").options(**(LONG_ROWS if has_arrays(df) else {})).parquet(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back, cutting its lineage."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_bytes(df: DataFrame) -> int:
    """The planner's size of ``df``; for a table read from files, the size of these."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under an output root."""
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"
