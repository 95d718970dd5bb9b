"""Helpers shared by the training-data operators: table access, written stages, bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.session import ship_package
from feedgate.workspace import workspace

SLICE_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, with this package ready on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = workspace(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text"):
    """The UTF-8 bytes of a text column, NULL read as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias("text")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, or one row.

    ``column`` may also hold the numbers of bytes themselves, such as those of texts that are compressed.
    What Arrow has freed meanwhile goes back to the system after each, since Python workers live on for later stages.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column)
        sizes = sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes)
        lengths = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
            pool.release_unused()


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit integers (two xor-shift-multiply steps)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))
