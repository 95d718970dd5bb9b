"""Intake jobs: landing folder and mailbox to raw tables, with a manifest per file.

Query functions take ``(spark, folder)`` where ``folder`` holds
``landing_files`` and ``mail_messages``. Jobs that write keep their tables
in a new workspace folder for each run, unless they are given one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sources import intake as I
from feedgate.workspace import as_of_of, run_folder, read_table

BOTH = ("EMAIL", "SFTP")


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")


def _mailbox(spark: SparkSession, folder: str, parts: str = "content") -> DataFrame:
    return I.read_mailbox(spark, read_table(spark, folder, "mail_messages"), parts=parts)


def _landing_headers(spark: SparkSession, folder: str) -> DataFrame:
    parsed = I.parse(spark, I.landing_candidates(_landing(spark, folder)), headers_only=True)
    return I.header_positions(I.file_headers(parsed))


def _landing_parsed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    cands = I.landing_candidates(_landing(spark, folder)).where(F.col("kind") == kind)
    out = run_folder(spark, folder, "intake", "decoded", kind)
    I.parse(spark, cands).write.mode("overwrite").parquet(f"{out}/parsed")
    return spark.read.parquet(f"{out}/parsed")


# ------------------------------------------------------------ landing folder --

def scan_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing folder entries the intake considers, tagged SFTP."""
    return I.scan_landing(_landing(spark, folder))


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    """The reader chosen for each scanned landing file."""
    return scan_landing_files(spark, folder).select("path", "file_name", I.classify("file_name").alias("kind"))


def derive_table_names(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table each scanned landing file loads into."""
    from feedgate.functions.text import table_name_from_file
    return scan_landing_files(spark, folder).select(
        "path", "file_name", table_name_from_file("file_name").alias("table_name"))


def read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Header and data records of every delimited landing file, all text."""
    p = _landing_parsed(spark, folder, "delimited")
    return I.records_with_header(p, I.file_headers(p)).withColumnRenamed("source", "path")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Header and data rows of the first sheet of every workbook landing file."""
    p = _landing_parsed(spark, folder, "workbook")
    return I.records_with_header(p, I.file_headers(p)).withColumnRenamed("source", "path")


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean header names of each parsed landing file."""
    return _landing_headers(spark, folder).select(F.col("source").alias("path"), "position", "raw_name", "clean_name")


def drop_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which header positions are kept (first of each clean name) in each parsed landing file."""
    return _landing_headers(spark, folder).select(F.col("source").alias("path"), "position", "clean_name", "kept")


# ------------------------------------------------------------------ mailbox --

def filter_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages of the invoice folder whose decoded subject mentions invoices."""
    return I.selected_messages(_mailbox(spark, folder, "subjects"))


def extract_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Attachment parts of the selected messages, with decoded bytes."""
    return I.attachments(_mailbox(spark, folder))


def resolve_file_names(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """A usable file name for every extracted attachment."""
    return I.resolve_names(_mailbox(spark, folder, "names"), as_of_of(spark, as_of))


# ------------------------------------------------------------------- intake --

def candidates(spark: SparkSession, folder: str, channels=BOTH, as_of: str | None = None,
               out: str | None = None) -> DataFrame:
    """Intake candidates of the chosen channels; the decoded mailbox is written once under ``out``."""
    parts = []
    if "EMAIL" in channels:
        box = _mailbox(spark, folder)
        if out:
            box.write.mode("overwrite").parquet(f"{out}/mailbox")
            box = spark.read.parquet(f"{out}/mailbox")
        parts.append(I.mail_candidates(box, as_of_of(spark, as_of)))
    if "SFTP" in channels:
        parts.append(I.landing_candidates(_landing(spark, folder)))
    return reduce(DataFrame.unionByName, parts)


def decode(spark: SparkSession, cands: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse candidates and clean their records once, writing both under ``out``.

    Returns (file headers, cleaned records).
    """
    I.parse(spark, cands).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    headers = I.file_headers(parsed)
    I.cleaned_records(parsed, headers).write.mode("overwrite").parquet(f"{out}/cleaned")
    return headers, spark.read.parquet(f"{out}/cleaned")


def load_raw(spark: SparkSession, cands: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Decode candidates once, write the manifest and replace the delivered raw tables.

    Returns (manifest, rows of the tables just delivered). The rows come from the decoded records, which
    lie in a few large files; the store has a file or more for each table.
    """
    headers, cleaned = decode(spark, cands, out)
    I.manifest(cands, headers, cleaned).write.mode("overwrite").parquet(f"{out}/manifest")
    files = spark.read.parquet(f"{out}/manifest")
    raw = I.raw_rows(cleaned, I.latest_files(files))
    I.write_raw(raw, f"{out}/raw")
    return files, raw


def run_intake(spark: SparkSession, cands: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """:func:`load_raw`, but returns (manifest, raw rows of every table in the store)."""
    files, raw = load_raw(spark, cands, out)
    return files, spark.read.schema(raw.schema).parquet(f"{out}/raw")


def _intake_job(spark: SparkSession, folder: str, channels, job: str, as_of: str | None,
                out: str | None) -> tuple[DataFrame, DataFrame]:
    out = out or run_folder(spark, folder, "intake", job)
    return run_intake(spark, candidates(spark, folder, channels, as_of, out), out)


MANIFEST_COLUMNS = ("channel", "source", "file_name", "table_name", "status", "n_rows", "reason")


def ingest_manifest(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """One status row per inbound file from both channels."""
    out = run_folder(spark, folder, "intake", "manifest")
    cands = candidates(spark, folder, BOTH, as_of, out)
    return I.manifest(cands, *decode(spark, cands, out)).select(*MANIFEST_COLUMNS)


def latest_files(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The loaded file that finally fills each raw table, with its number of rows."""
    out = run_folder(spark, folder, "intake", "latest")
    cands = candidates(spark, folder, BOTH, as_of, out)
    return I.latest_files(I.manifest(cands, *decode(spark, cands, out)))


def latest_file_per_table(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The loaded file that finally fills each raw table."""
    return latest_files(spark, folder, as_of).drop("n_rows")


def write_raw_tables(spark: SparkSession, folder: str, as_of: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Intake from both channels; returns the rows of every raw table."""
    _, raw = _intake_job(spark, folder, BOTH, "all", as_of, out)
    return raw.select(*I.RAW_COLUMNS)


def ingest_landing_invoices(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The landing-folder intake job; returns the rows of every raw table."""
    _, raw = _intake_job(spark, folder, ("SFTP",), "landing", None, out)
    return raw.select(*I.RAW_COLUMNS)


def ingest_mail_invoices(spark: SparkSession, folder: str, as_of: str | None = None,
                         out: str | None = None) -> DataFrame:
    """The mailbox intake job; returns the rows of every raw table."""
    _, raw = _intake_job(spark, folder, ("EMAIL",), "mail", as_of, out)
    return raw.select(*I.RAW_COLUMNS)


def header_layout_groups(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Loaded files grouped by their kept clean column layout."""
    out = run_folder(spark, folder, "intake", "layouts")
    cands = candidates(spark, folder, BOTH, as_of, out)
    files = I.manifest(cands, *decode(spark, cands, out)).where(F.col("status") == "loaded")
    return files.groupBy(F.col("kept_names").alias("columns")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows"),
        F.array_sort(F.collect_set("table_name")).alias("tables"))
