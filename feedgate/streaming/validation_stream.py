"""Validate staging rows as they stream in, keeping the final and error tables right.

Tables under the job folder:

* ``validated``, partitioned by ``bucket`` (a hash of the invoice key): one
  row per key with the winner's texts, typed values, row count, message and
  error flag. The final table is its rows without an error, the error table
  its rows with one (``final_table``, ``error_table``), so a key moving from
  one to the other is its flag changing in place;
* ``sums/batch_id=N``: each batch's partial sums and counts for the means.

A micro-batch can change a key's winner only for keys it carries, and can
change a warning only where a value lies between the old and the new mean.
Each batch therefore recomputes just the buckets holding such keys and rows,
merging their previous winners with the batch's rows, and replaces those
buckets (dynamic partition overwrite). A bucket never empties, as keys only
accumulate. The recomputed buckets are first written to
``stage/batch_id=N``; a batch replayed after a failure re-applies that stage
instead of merging again, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators import split
from feedgate.operators.dedup import ranking, with_rank_inputs
from feedgate.operators.rules import STAGING_COLUMNS, mean_literals, mean_parts, means_of_parts, with_messages
from feedgate.sinks.files import replace_partitions
from feedgate.workspace import as_of_of, job_folder, read_table, stream_table

BUCKETS = 256
WRITERS = 16


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # a folder without any file is what a stop leaves before the table in it is complete
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _flips(value: str, old, new):
    """The value is above exactly one of the two means, so its warning may change."""
    above_old = F.coalesce(F.col(value) > old, F.lit(False))
    above_new = F.coalesce(F.col(value) > new, F.lit(False))
    return above_old != above_new


def _winners(rows: DataFrame) -> DataFrame:
    best = with_rank_inputs(rows).groupBy("key").agg(
        F.min(ranking()).alias("w"), F.sum("n_rows").alias("n_rows"))
    return best.select("key", *[F.col(f"w.{c}").alias(c) for c in STAGING_COLUMNS], "n_rows")


def _stage_batch(spark: SparkSession, batch: DataFrame, batch_id: int, partners: DataFrame,
                 locations: DataFrame, as_of: str, out: str, buckets: int, stage: str) -> None:
    batch.agg(*mean_parts()).write.mode("overwrite").parquet(f"{out}/sums/batch_id={batch_id}")
    sums = spark.read.parquet(f"{out}/sums")
    means_now = means_of_parts(sums.where(F.col("batch_id") <= batch_id))

    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
    _winners(batch.select(*STAGING_COLUMNS, F.lit(1).cast("long").alias("n_rows"))) \
        .withColumn("bucket", bucket).write.mode("overwrite").parquet(f"{stage}/fresh")
    fresh = spark.read.parquet(f"{stage}/fresh")

    affected = fresh.select("bucket")
    validated = _read_or_none(spark, f"{out}/validated")
    if validated is not None:
        before = mean_literals(means_of_parts(sums.where(F.col("batch_id") < batch_id)))
        now = mean_literals(means_now)
        flips = validated.where(F.col("has_error")) \
            .where(_flips("qty_c", before["avg_qty"], now["avg_qty"])
                   | _flips("price_amt_c", before["avg_price"], now["avg_price"]))
        affected = affected.unionByName(flips.select("bucket"))
    ids = sorted(r.bucket for r in affected.distinct().collect())

    winners = fresh.drop("bucket")  # one for each key already
    if validated is not None and ids:
        kept = validated.where(F.col("bucket").isin(ids))
        winners = _winners(winners.drop("key").unionByName(kept.select(*STAGING_COLUMNS, "n_rows")))
    with_messages(winners, means_now, partners, locations, as_of) \
        .drop("name_known", "pair_known", "avg_qty", "avg_price", "findings") \
        .withColumn("bucket", bucket) \
        .write.mode("overwrite").parquet(f"{stage}/validated")
    # written last and as one file, which is there as a whole or not at all
    spark.createDataFrame([(i,) for i in ids], "bucket int").coalesce(1) \
        .write.mode("overwrite").parquet(f"{stage}/buckets")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, partners: DataFrame,
                locations: DataFrame, as_of: str, out: str, buckets: int = BUCKETS) -> None:
    """Fold one micro-batch of staging rows into the validated table."""
    stage = f"{out}/stage/batch_id={batch_id}"
    if _read_or_none(spark, f"{stage}/buckets") is None:
        _stage_batch(spark, batch, batch_id, partners, locations, as_of, out, buckets, stage)
    if spark.read.parquet(f"{stage}/buckets").isEmpty():
        return
    # each bucket is spread over several writers, so their number doesn't limit the tasks
    rows = spark.read.parquet(f"{stage}/validated").repartition("bucket", F.pmod(F.hash("key"), F.lit(WRITERS)))
    replace_partitions(rows, f"{out}/validated", "bucket")


def final_table(spark: SparkSession, out: str) -> DataFrame:
    """The current final table of a streaming validation: winners without an error, typed."""
    return split.accepted(spark.read.parquet(f"{out}/validated"))


def error_table(spark: SparkSession, out: str) -> DataFrame:
    """The current error table of a streaming validation: winners with an error, as text."""
    return split.rejected(spark.read.parquet(f"{out}/validated"))


def validate_stream(spark: SparkSession, stream: DataFrame, partners: DataFrame, locations: DataFrame,
                    as_of: str, out: str, buckets: int = BUCKETS) -> DataFrame:
    """Consume all available staging rows, keeping the validated table under ``out`` current.

    Returns the run counts over everything consumed so far.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, partners, locations, as_of, out, buckets)

    query = stream.writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return split.run_counts(spark.read.parquet(f"{out}/validated"))


def validate_staging_stream(spark: SparkSession, folder: str, as_of: str | None = None,
                            out: str | None = None, max_files_per_trigger: int | None = None,
                            buckets: int = BUCKETS) -> DataFrame:
    """Streaming validation of the ``staged_invoices`` table of ``folder`` against fixed masters.

    ``buckets`` sets how finely the validated table is split for replacement;
    it is fixed for the life of a job folder.
    """
    stream = stream_table(spark, folder, "staged_invoices", max_files_per_trigger)
    return validate_stream(spark, stream, read_table(spark, folder, "partners"),
                           read_table(spark, folder, "locations"), as_of_of(spark, as_of),
                           out or job_folder(spark, folder, "streams", "validation"), buckets)
