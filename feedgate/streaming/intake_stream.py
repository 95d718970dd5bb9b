"""Continuous intake of the landing folder and the mailbox with Structured Streaming.

New table rows (files or stored messages) arrive as micro-batches. Each batch
is decoded, recorded in the manifest and merged into the raw tables inside
``foreachBatch``; the stream checkpoint records which input files were
consumed, so a restart neither skips nor repeats one.

Every write of batch ``N`` goes to a location owned by ``N`` (its manifest,
parsed and winner partitions) or is decided only from batches before ``N``
(which raw tables it replaces), so replaying a batch after a failure
rewrites exactly the same data.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.plans.intake import MANIFEST_COLUMNS, decode
from feedgate.sources import intake as I
from feedgate.workspace import as_of_of, job_folder, stream_table


def _order() -> F.Column:
    rank = F.when(F.col("channel") == "EMAIL", F.lit(I.CHANNEL_ORDER["EMAIL"])) \
        .otherwise(F.lit(I.CHANNEL_ORDER["SFTP"]))
    return F.struct(rank.alias("rank"), F.col("ts"), F.col("uid"), F.col("position"), F.col("path"),
                    F.col("source"), F.col("table_name"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_batch(spark: SparkSession, cands: DataFrame, batch_id: int, out: str) -> None:
    """Decode one batch of candidates, record it and replace raw tables it makes newer."""
    headers, cleaned = decode(spark, cands, f"{out}/decoded/batch_id={batch_id}")

    manifest_path = f"{out}/manifest/batch_id={batch_id}"
    I.manifest(cands, headers, cleaned).write.mode("overwrite").parquet(manifest_path)
    files = spark.read.parquet(manifest_path)

    winners_path = f"{out}/winners/batch_id={batch_id}"
    files.where(F.col("status") == "loaded") \
        .groupBy(F.lower("table_name").alias("table_key")).agg(F.max(_order()).alias("w")) \
        .write.mode("overwrite").parquet(winners_path)
    batch_best = spark.read.parquet(winners_path)

    history = _read_or_none(spark, f"{out}/winners")
    if history is not None:
        prior = history.where(F.col("batch_id") < batch_id) \
            .groupBy("table_key").agg(F.max("w").alias("prior"))
        newer = batch_best.join(prior, on="table_key", how="left") \
            .where(F.col("prior").isNull() | (F.col("w") > F.col("prior")))
    else:
        newer = batch_best
    replace = newer.select("table_key", F.col("w.source").alias("source"), F.col("w.table_name").alias("table_name"))
    I.write_raw(I.raw_rows(cleaned, replace), f"{out}/raw")


def run_stream(spark: SparkSession, stream: DataFrame, to_candidates: Callable[[DataFrame, int], DataFrame],
               out: str) -> DataFrame:
    """Consume everything available now (resuming from the checkpoint) and return the manifest."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, to_candidates(batch, batch_id), batch_id, out)

    query = stream.writeStream.foreachBatch(each_batch) \
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(f"{out}/manifest").select(*MANIFEST_COLUMNS)


def landing_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Run continuous landing-folder intake over a stream of ``landing_files`` rows."""
    return run_stream(spark, stream, lambda batch, _: I.landing_candidates(batch), out)


def mail_stream(spark: SparkSession, stream: DataFrame, out: str, as_of: str) -> DataFrame:
    """Run continuous mailbox intake over a stream of ``mail_messages`` rows."""
    def to_candidates(batch: DataFrame, batch_id: int) -> DataFrame:
        box_path = f"{out}/mailbox/batch_id={batch_id}"
        I.read_mailbox(batch.sparkSession, batch).write.mode("overwrite").parquet(box_path)
        return I.mail_candidates(batch.sparkSession.read.parquet(box_path), as_of)
    return run_stream(spark, stream, to_candidates, out)


def landing_stream_ingest(spark: SparkSession, folder: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous landing-folder intake over the ``landing_files`` table of ``folder``."""
    stream = stream_table(spark, folder, "landing_files", max_files_per_trigger)
    return landing_stream(spark, stream, out or job_folder(spark, folder, "streams", "landing"))


def mail_stream_ingest(spark: SparkSession, folder: str, as_of: str | None = None, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous mailbox intake over the ``mail_messages`` table of ``folder``."""
    stream = stream_table(spark, folder, "mail_messages", max_files_per_trigger)
    return mail_stream(spark, stream, out or job_folder(spark, folder, "streams", "mail"), as_of_of(spark, as_of))
