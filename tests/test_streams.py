"""Streaming intake and validation equal the batch jobs, whatever the batches and restarts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from feedgate.plans import intake, validation
from feedgate.streaming import intake_stream, validation_stream


def _split_table(spark, src_folder, name, dst_folder, parts, order_col=None, descending=False):
    """Copy a table as ``parts`` files under ``dst_folder/<name>.parquet``, rows dealt out by a stable order."""
    df = spark.read.parquet(f"{src_folder}/{name}.parquet")
    if order_col:
        df = df.orderBy(F.col(order_col).desc() if descending else F.col(order_col))
    df.repartitionByRange(parts, F.monotonically_increasing_id()) \
        .write.mode("overwrite").parquet(f"{dst_folder}/{name}.parquet")


def _copy(spark, src_folder, dst_folder, *names):
    for n in names:
        spark.read.parquet(f"{src_folder}/{n}.parquet").write.mode("overwrite").parquet(f"{dst_folder}/{n}.parquet")


def _manifest(df):
    return Counter(tuple(r) for r in df.collect())


def test_landing_stream_equals_batch_intake(spark, small_dir, scratch):
    # newest files first, so later batches bring older files that must not replace newer ones
    _split_table(spark, small_dir, "landing_files", scratch, 3, "modified_at", descending=True)
    _copy(spark, small_dir, scratch, "mail_messages")
    out = f"{scratch}/stream"
    streamed = intake_stream.landing_stream_ingest(spark, scratch, out=out, max_files_per_trigger=1)
    batch_manifest = intake.ingest_manifest(spark, small_dir).where(F.col("channel") == "SFTP")
    assert _manifest(streamed) == _manifest(batch_manifest)
    raw = sorted(tuple(r) for r in spark.read.parquet(f"{out}/raw").select(*intake.I.RAW_COLUMNS).collect())
    expected = sorted(tuple(r) for r in intake.ingest_landing_invoices(spark, small_dir).collect())
    assert raw == expected
    again = intake_stream.landing_stream_ingest(spark, scratch, out=out, max_files_per_trigger=1)
    assert _manifest(again) == _manifest(streamed)


def test_mail_stream_equals_batch_intake(spark, small_dir, scratch):
    _split_table(spark, small_dir, "mail_messages", scratch, 2, "uid", descending=True)
    _copy(spark, small_dir, scratch, "landing_files")
    out = f"{scratch}/stream"
    streamed = intake_stream.mail_stream_ingest(spark, scratch, out=out, max_files_per_trigger=1)
    batch_manifest = intake.ingest_manifest(spark, small_dir).where(F.col("channel") == "EMAIL")
    assert _manifest(streamed) == _manifest(batch_manifest)
    raw = sorted(tuple(r) for r in spark.read.parquet(f"{out}/raw").select(*intake.I.RAW_COLUMNS).collect())
    expected = sorted(tuple(r) for r in intake.ingest_mail_invoices(spark, small_dir).collect())
    assert raw == expected


def test_validation_stream_with_restart(spark, small_dir, scratch):
    _copy(spark, small_dir, scratch, "partners", "locations")
    staged = spark.read.parquet(f"{small_dir}/staged_invoices.parquet")
    first, second = staged.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{scratch}/staged_invoices.parquet/batch=a")
    out = f"{scratch}/stream"
    validation_stream.validate_staging_stream(spark, scratch, out=out, buckets=16)
    # a later delivery arrives after a stop; the restart consumes only the new rows
    second.write.parquet(f"{scratch}/staged_invoices.parquet/batch=b")
    counts = validation_stream.validate_staging_stream(spark, scratch, out=out, buckets=16).first()
    expected = validation.reconcile_counts(spark, small_dir).first()
    assert tuple(counts) == tuple(expected)
    final = Counter(tuple(r) for r in validation_stream.final_table(spark, out).collect())
    assert final == Counter(tuple(r) for r in validation.accepted_rows(spark, small_dir).collect())
    error = Counter(tuple(r) for r in validation_stream.error_table(spark, out).collect())
    assert error == Counter(tuple(r) for r in validation.rejected_rows(spark, small_dir).collect())


def test_validation_stream_goes_on_after_a_stop_while_a_batch_was_staged(spark, small_dir, scratch):
    _copy(spark, small_dir, scratch, "partners", "locations", "staged_invoices")
    out = f"{scratch}/stream"
    Path(f"{out}/stage/batch_id=0/buckets/_temporary").mkdir(parents=True)
    counts = validation_stream.validate_staging_stream(spark, scratch, out=out, buckets=16).first()
    assert tuple(counts) == tuple(validation.reconcile_counts(spark, small_dir).first())


def test_validation_stream_small_batches_and_replay(spark, small_dir, scratch):
    _copy(spark, small_dir, scratch, "partners", "locations")
    _split_table(spark, small_dir, "staged_invoices", scratch, 4, "invoice_dt", descending=True)
    out = f"{scratch}/stream"
    counts = validation_stream.validate_staging_stream(spark, scratch, out=out, max_files_per_trigger=1,
                                                       buckets=16).first()
    expected = validation.reconcile_counts(spark, small_dir).first()
    assert tuple(counts) == tuple(expected)
    # replaying the last batch from its stage changes nothing
    staged = spark.read.parquet(f"{scratch}/staged_invoices.parquet")
    last = max(int(p.name.split("=")[1]) for p in __import__("pathlib").Path(f"{out}/stage").iterdir())
    validation_stream.merge_batch(spark, staged.limit(0), last, spark.read.parquet(f"{small_dir}/partners.parquet"),
                                  spark.read.parquet(f"{small_dir}/locations.parquet"),
                                  "2024-07-01 00:00:00", out, buckets=16)
    final = Counter(tuple(r) for r in validation_stream.final_table(spark, out).collect())
    assert final == Counter(tuple(r) for r in validation.accepted_rows(spark, small_dir).collect())
    error = Counter(tuple(r) for r in validation_stream.error_table(spark, out).collect())
    assert error == Counter(tuple(r) for r in validation.rejected_rows(spark, small_dir).collect())


def test_winners_of_the_first_batch_are_ranked_once(spark, small_dir, scratch, monkeypatch):
    ranked, winners = [], validation_stream._winners
    monkeypatch.setattr(validation_stream, "_winners", lambda rows: ranked.append(1) or winners(rows))
    counts = validation_stream.validate_staging_stream(spark, small_dir, out=scratch).first()
    assert counts == validation.reconcile_counts(spark, small_dir).first()
    assert len(ranked) == 1
