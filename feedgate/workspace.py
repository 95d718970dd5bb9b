"""Where jobs read their inputs and keep the tables they write.

Inputs are Parquet tables named ``<name>.parquet`` inside a folder given by
the caller. Outputs (final, error, staging, raw and report tables, stream
checkpoints) live under a workspace folder on shared storage: the session
setting ``feedgate.workspace`` when present, else a ``feedgate`` folder inside
the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
either setting gets a fresh private folder, so tests can run anywhere.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "feedgate.workspace"
AS_OF_CONF = "feedgate.asOf"

_FIXED_CLOCK: list[str] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of one input table, new files arriving as micro-batches.

    Works whether the table is a single Parquet file or a folder of part files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    files = static.inputFiles()
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, set up if a local session lacks it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder before running feedgate jobs"
            )
        root = tempfile.mkdtemp(prefix="feedgate-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the job workspace, e.g. ``workspace(spark, 'validation', 'final')``."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "/feedgate"
    return "/".join([root.rstrip("/"), *parts])


def job_folder(spark: SparkSession, inputs: str, *parts: str) -> str:
    """Lasting folder of a job over the input folder ``inputs``, for streams that go on where they stopped."""
    digest = hashlib.sha1(inputs.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return workspace(spark, *parts, digest)


def run_folder(spark: SparkSession, inputs: str, *parts: str) -> str:
    """A new folder for one run of a job, so that no later run changes what this one returned."""
    return f"{job_folder(spark, inputs, *parts)}/{uuid.uuid4().hex}"


def fix_clock(as_of: str) -> None:
    """Let all jobs of this process that are given no as-of time take ``as_of``, for repeatable reports."""
    _FIXED_CLOCK[:] = [as_of]


def as_of_of(spark: SparkSession, as_of: str | None = None) -> str:
    """The run's as-of time: the argument, else the session setting, else the fixed clock, else now (UTC)."""
    now = _FIXED_CLOCK[0] if _FIXED_CLOCK else datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return as_of or spark.conf.get(AS_OF_CONF, None) or now


__all__ = [
    "AS_OF_CONF",
    "WORKSPACE_CONF",
    "as_of_of",
    "checkpoint_root",
    "fix_clock",
    "job_folder",
    "read_table",
    "run_folder",
    "stream_table",
    "workspace",
]
