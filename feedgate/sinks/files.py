"""Writers: tables replaced as a whole or by partition, and delimited report files.

A table that is replaced as a whole is a folder of versions. A new version is written beside
the current one and then published by adding one row to the table's log, which any storage does in
one step. Readers (:func:`current_table`) take the version published last, so a run that stops
while it writes leaves the old table in place, and a DataFrame read before stays valid.
"""

from __future__ import annotations

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "published_ns bigint, version string"


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path``, which readers don't see yet; returns its name."""
    version = uuid4().hex
    df.write.parquet(f"{path}/versions/{version}")
    return version


def publish(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Make ``version`` the current one of the table at ``path``; returns its rows."""
    spark.createDataFrame([(time.time_ns(), version)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return spark.read.parquet(f"{path}/versions/{version}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df``; returns the new rows. Older versions stay until they are removed."""
    return publish(df.sparkSession, path, write_version(df, path))


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the version published last of the table at ``path``."""
    last = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").orderBy(F.desc("published_ns"), "version").first()
    return spark.read.parquet(f"{path}/versions/{last.version}")


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for; all other partitions stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def write_delimited(spark: SparkSession, rows: DataFrame, path: str, count_rows: bool = True) -> tuple[int, int]:
    """Write rows as comma-separated part files under ``path``, each with a header.

    Values are written as they are: no trimming, NULL and '' as an empty field,
    a value holding a comma, quote or line break quoted with inner quotes
    doubled. Returns (rows written, or -1 when not counted; files written).
    """
    rows.write.mode("overwrite") \
        .option("header", True).option("quote", '"').option("escape", '"') \
        .option("nullValue", "").option("emptyValue", "") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(path)
    n_files = spark.read.format("binaryFile").load(path).select("path").count()
    if not count_rows:
        return -1, n_files
    n_rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
    return n_rows, n_files
