"""File intake as Spark jobs: landing folder and mailbox to raw tables.

Flow::

    landing_files --scan--+                                   +--> manifest (one row per file)
                          +--> candidates --parse (Python)--> parsed --+
    mail_messages --mail--+        (one file per row)        (written)  +--> raw rows of the latest
                                                                              loaded file per table

Only the decoding of bytes (CSV text, workbook XML, MIME) runs in Python,
one file or message at a time inside ``mapInArrow``. Header clean-up,
missing-value markers, trimming, width checks, file status and the choice of
the file that fills each table are built-in column expressions and grouped
aggregates. Records meet their file's column positions in a join by source.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from feedgate.functions.text import (
    clean_cell,
    clean_header,
    file_name_of,
    header_names,
    table_name_from_file,
)
from feedgate.session import ship_package
from feedgate.sinks.files import replace_partitions
from feedgate.sources.parsers import ParseError, decode_file_name, parse_file, read_message, read_sender, read_subject

RAW_CELL_WIDTH = 500
MAIL_FOLDER = "Sent Mail"
MAIL_TERM = "invoice"
CHANNEL_ORDER = {"EMAIL": 0, "SFTP": 1}
# Each row handed to the Python decoders is a whole file or message. Spark bounds the bytes of a batch of
# them (spark.sql.execution.arrow.maxBytesPerBatch); decoded rows leave in batches of these bounds.
_OUT_ROWS = 5_000
_OUT_BYTES = 4 << 20

PARSED_SCHEMA = "source string, row_no bigint, header array<string>, cells array<string>, error string"
MAIL_SCHEMA = ("uid bigint, received_us bigint, subject string, kept boolean, position int, "
               "raw_name string, decoded_name string, content binary")

_TEXTS = pa.list_(pa.string())
_PARSED_ARROW = pa.schema({"source": pa.string(), "row_no": pa.int64(), "header": _TEXTS, "cells": _TEXTS,
                           "error": pa.string()})
_MAIL_ARROW = pa.schema({"uid": pa.int64(), "received_us": pa.int64(), "subject": pa.string(), "kept": pa.bool_(),
                         "position": pa.int32(), "raw_name": pa.string(), "decoded_name": pa.string(),
                         "content": pa.binary()})
_SENDER_ARROW = pa.schema({"uid": pa.int64(), "reply_to": pa.string()})

CANDIDATE_COLUMNS = ("channel", "source", "file_name", "table_name", "kind", "length", "ts", "uid",
                     "position", "path", "content")


def _python_batches(spark: SparkSession) -> None:
    ship_package(spark)


def _values(batches, *columns: str):
    """The rows of Arrow batches as tuples of these columns, each turned into Python values when it is asked for."""
    for batch in batches:
        for row in zip(*(batch[c] for c in columns)):
            yield tuple(v.as_py() for v in row)


def _record_batches(rows, schema: pa.Schema, size):
    """Arrow batches of rows, each ended by a number of rows or by their bytes, as ``size`` gives them for a row."""
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += size(row)
        if len(held) >= _OUT_ROWS or held_bytes >= _OUT_BYTES:
            yield _record_batch(held, schema)
            held, held_bytes = [], 0
    if held:
        yield _record_batch(held, schema)


def _record_batch(rows, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def classify(file_name: Column | str) -> Column:
    """Reader for a file name: 'delimited' (.csv, .txt), 'workbook' (.xlsx) or 'unsupported'."""
    name = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (F.when(name.endswith(".csv") | name.endswith(".txt"), F.lit("delimited"))
            .when(name.endswith(".xlsx"), F.lit("workbook"))
            .otherwise(F.lit("unsupported")))


# ------------------------------------------------------------------ landing --

def scan_landing(landing: DataFrame) -> DataFrame:
    """Entries of the landing folder the intake considers: not hidden ('_' or '.'), not empty."""
    name = file_name_of("path")
    return landing.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith(".")) \
        .select("path", name.alias("file_name"), F.lit("SFTP").alias("channel"), "modified_at", "length")


def landing_candidates(landing: DataFrame) -> DataFrame:
    """Scanned landing files as intake candidates (source = path)."""
    name = file_name_of("path")
    scanned = landing.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
    return scanned.select(
        F.lit("SFTP").alias("channel"), F.col("path").alias("source"), name.alias("file_name"),
        table_name_from_file(name).alias("table_name"), classify(name).alias("kind"),
        F.col("length").cast("long").alias("length"), F.col("modified_at").alias("ts"),
        F.lit(None).cast("long").alias("uid"), F.lit(None).cast("int").alias("position"),
        F.col("path"), F.col("content"))


# --------------------------------------------------------------------- mail --

def _read_messages(batches, term: str, parts: str):
    def rows():
        for uid, received_us, raw in _values(batches, "uid", "received_us", "raw"):
            subject, kept = read_subject(raw or b"", term)
            attachments = []
            if kept and parts != "subjects":
                try:
                    attachments = read_message(raw, term)[2]
                except Exception:  # an attachment of no content, so that the manifest reports the message
                    attachments = [(None, b"")]
            yield uid, received_us, subject, kept, 0, None, None, None
            for pos, (name, payload) in enumerate(attachments, start=1):
                yield (uid, received_us, subject, kept, pos, name, decode_file_name(name),
                       None if parts == "names" else payload)

    return _record_batches(rows(), _MAIL_ARROW, lambda row: len(row[7] or b""))


def read_mailbox(spark: SparkSession, mail: DataFrame, folder: str = MAIL_FOLDER,
                 term: str = MAIL_TERM, parts: str = "content") -> DataFrame:
    """One row per message of ``folder`` (position 0: subject, kept) and one per attachment of kept messages.

    ``parts`` limits the work to what is needed: 'subjects' (headers only), 'names' or 'content'.
    """
    _python_batches(spark)
    ntz = isinstance(mail.schema["received_at"].dataType, TimestampNTZType)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("received_at")) if ntz else F.unix_micros("received_at")
    msgs = mail.where(F.col("folder") == folder).select("uid", micros.alias("received_us"), "raw")
    parsed = msgs.mapInArrow(lambda it: _read_messages(it, term, parts), MAIL_SCHEMA)
    back = F.timestamp_add("MICROSECOND", F.col("received_us"), epoch) if ntz \
        else F.timestamp_micros("received_us")
    return parsed.withColumn("received_at", back).drop("received_us")


def senders(spark: SparkSession, mail: DataFrame) -> DataFrame:
    """The address that each message came from, without display name: uid, reply_to (NULL where it has none)."""
    _python_batches(spark)

    def read(batches):
        rows = ((uid, read_sender(raw or b"")) for uid, raw in _values(batches, "uid", "raw"))
        return _record_batches(rows, _SENDER_ARROW, lambda row: len(row[1] or ""))

    return mail.select("uid", "raw").mapInArrow(read, "uid bigint, reply_to string")


def selected_messages(mailbox: DataFrame) -> DataFrame:
    """Messages whose decoded subject mentions the term: uid, subject, received_at."""
    return mailbox.where((F.col("position") == 0) & F.col("kept")).select("uid", "subject", "received_at")


def attachments(mailbox: DataFrame) -> DataFrame:
    """Attachment parts of selected messages: uid, position, raw_name, content, length."""
    return mailbox.where(F.col("position") > 0).select(
        "uid", "position", "raw_name", "content", F.length("content").cast("long").alias("length"))


def resolved_name(decoded: Column, as_of: str) -> Column:
    """Decoded attachment name, or 'unknown_<as_of yyyyMMddHHmmss>.csv' when it is missing or empty."""
    unknown = F.concat(F.lit("unknown_"),
                       F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyyMMddHHmmss"), F.lit(".csv"))
    return F.when(decoded.isNull() | (decoded == ""), unknown).otherwise(decoded)


def resolve_names(mailbox: DataFrame, as_of: str) -> DataFrame:
    """Every attachment with a usable file name: uid, position, file_name, named."""
    att = mailbox.where(F.col("position") > 0)
    named = F.col("decoded_name").isNotNull() & (F.col("decoded_name") != "")
    return att.select("uid", "position", resolved_name(F.col("decoded_name"), as_of).alias("file_name"),
                      named.alias("named"))


def mail_candidates(mailbox: DataFrame, as_of: str) -> DataFrame:
    """Attachments of selected messages as intake candidates (source = '<uid>/<position>')."""
    att = mailbox.where(F.col("position") > 0)
    name = resolved_name(F.col("decoded_name"), as_of)
    return att.select(
        F.lit("EMAIL").alias("channel"),
        F.concat(F.col("uid").cast("string"), F.lit("/"), F.col("position").cast("string")).alias("source"),
        name.alias("file_name"), table_name_from_file(name).alias("table_name"), classify(name).alias("kind"),
        F.length("content").cast("long").alias("length"), F.col("received_at").alias("ts"),
        F.col("uid"), F.col("position"), F.lit(None).cast("string").alias("path"), F.col("content"))


# ------------------------------------------------------------------ parsing --

def _parse_files(batches, headers_only: bool = False):
    def rows():
        for source, kind, content in _values(batches, "source", "kind", "content"):
            if kind == "unsupported" or not content:
                yield source, 0, None, None, None
                continue
            try:
                header, data = parse_file(kind, content)
            except ParseError as e:
                yield source, 0, None, None, str(e)
                continue
            except Exception as e:  # whatever is wrong with a file, it fails alone
                yield source, 0, None, None, f"cannot be read: {type(e).__name__}: {e}"
                continue
            yield source, 0, header, None, None
            for n, cells in enumerate(() if headers_only else data, start=1):
                yield source, n, None, cells, None

    return _record_batches(rows(), _PARSED_ARROW, lambda row: sum(len(c) for c in row[3] or () if c))


def parse(spark: SparkSession, candidates: DataFrame, headers_only: bool = False) -> DataFrame:
    """Decode every candidate: a row_no 0 row per file (header or error), then its data records, if asked."""
    _python_batches(spark)
    return candidates.select("source", "kind", "content").mapInArrow(
        lambda it: _parse_files(it, headers_only), PARSED_SCHEMA)


def file_headers(parsed: DataFrame) -> DataFrame:
    """One row per decoded file: source, header, error and its column clean-up.

    ``clean_names`` follow the reader's naming (blank headers become
    'Unnamed: <i>', repeats get '.1', '.2', ...), stripped with spaces turned
    into '_'; ``kept`` marks the first position of each clean name;
    ``kept_idx`` (1-based) and ``kept_names`` list the kept columns.
    """
    files = parsed.where(F.col("row_no") == 0).select("source", "header", "error")
    clean = F.transform(header_names("header"), lambda x: clean_header(x))
    kept = F.transform("clean_names", lambda x, i: F.array_position(F.col("clean_names"), x) == i + 1)
    kept_idx = F.filter(F.transform("clean_names", lambda x, i: F.when(F.col("kept")[i], i + 1)),
                        lambda x: x.isNotNull())
    return files.withColumn("clean_names", clean).withColumn("kept", kept).withColumns({
        "kept_idx": kept_idx,
        "kept_names": F.filter("clean_names", lambda x, i: F.col("kept")[i]),
    })


def header_positions(headers: DataFrame) -> DataFrame:
    """One row per decoded file and header position: source, position, raw_name, clean_name, kept."""
    z = F.arrays_zip(F.col("header").alias("raw_name"), F.col("clean_names").alias("clean_name"),
                     F.col("kept").alias("kept"))
    return headers.where(F.col("header").isNotNull()).select("source", F.posexplode(z).alias("p", "h")).select(
        "source", (F.col("p") + 1).cast("int").alias("position"),
        F.col("h.raw_name").alias("raw_name"), F.col("h.clean_name").alias("clean_name"),
        F.col("h.kept").alias("kept"))


def records_with_header(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Data records with their file's header as written: source, row_no, header, cells."""
    h = headers.select("source", "header")
    return parsed.where(F.col("row_no") > 0).select("source", "row_no", "cells") \
        .join(h, on="source").select("source", "row_no", "header", "cells")


def cleaned_records(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Data records reduced to kept columns, cells cleaned (markers to NULL, then stripped).

    Adds ``too_wide`` when a kept cleaned cell is longer than the raw width.
    The per-file column positions are joined by source (broadcast while the
    file list is small enough), so no record re-derives its file's header.
    """
    h = headers.select("source", "kept_idx", "kept_names")
    recs = parsed.where(F.col("row_no") > 0).select("source", "row_no", "cells").join(h, on="source")
    cells = F.transform("kept_idx", lambda i: clean_cell(F.element_at("cells", i)))
    out = recs.select("source", "row_no", F.col("kept_names").alias("columns"), cells.alias("cells"))
    return out.withColumn("too_wide", F.exists("cells", lambda x: F.char_length(x) > RAW_CELL_WIDTH))


def manifest(candidates: DataFrame, headers: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One status row per candidate: loaded, skipped or error, with row count and reason."""
    files = headers.select("source", "header", "error", "kept_names")
    per_file = cleaned.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_records"), F.max("too_wide").alias("too_wide"))
    meta = candidates.drop("content")
    joined = meta.join(files, on="source", how="left").join(per_file, on="source", how="left")
    n_records = F.coalesce(F.col("n_records"), F.lit(0))
    kept = F.col("kept_names")
    case_clash = F.size(F.array_distinct(F.transform(kept, lambda x: F.lower(x)))) < F.size(kept)

    def outcome(status: str, reason) -> Column:
        reason = F.lit(reason) if isinstance(reason, str) or reason is None else reason
        return F.struct(F.lit(status).alias("s"), reason.cast("string").alias("r"))

    status_reason = (
        F.when(F.col("kind") == "unsupported", outcome("skipped", "unsupported file type"))
        .when((F.col("channel") == "EMAIL") & (F.col("length") == 0), outcome("error", "zero-byte attachment"))
        .when(F.col("error").isNotNull(), outcome("error", F.col("error")))
        .when(n_records == 0, outcome("skipped", "no data rows"))
        .when(case_clash, outcome("error", "column names differ only in case"))
        .when(F.coalesce(F.col("too_wide"), F.lit(False)),
              outcome("error", f"value longer than {RAW_CELL_WIDTH} characters"))
        .otherwise(outcome("loaded", None))
    )
    out = joined.withColumn("_sr", status_reason)
    return out.select(
        *[c for c in CANDIDATE_COLUMNS if c != "content"],
        F.col("_sr.s").alias("status"),
        F.when(F.col("_sr.s") == "loaded", n_records).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        F.col("_sr.r").alias("reason"),
        F.col("kept_names"))


def delivery_order(*carried: str) -> Column:
    """What files of one table are ordered by: mail before landing folder, then time, then uid and position or path."""
    rank = F.when(F.col("channel") == "EMAIL", F.lit(CHANNEL_ORDER["EMAIL"])).otherwise(F.lit(CHANNEL_ORDER["SFTP"]))
    return F.struct(rank.alias("rank"), "ts", "uid", "position", "path", *carried)


def latest_files(files: DataFrame, *carried: str) -> DataFrame:
    """The loaded file that finally fills each table (compared by lower-cased name): the last in delivery order.

    The columns named in ``carried`` are returned, too.
    """
    loaded = files.where(F.col("status") == "loaded")
    order = delivery_order("source", "table_name", "channel", "n_rows", *carried)
    best = loaded.groupBy(F.lower("table_name").alias("table_key")).agg(
        F.max(order).alias("_w"), F.count(F.lit(1)).alias("n_candidates"))
    return best.select("table_key", F.col("_w.table_name").alias("table_name"), F.col("_w.channel").alias("channel"),
                       F.col("_w.source").alias("source"), "n_candidates", F.col("_w.n_rows").alias("n_rows"),
                       *[F.col(f"_w.{c}").alias(c) for c in carried])


def raw_rows(cleaned: DataFrame, winners: DataFrame) -> DataFrame:
    """Cleaned records of each table's winning file: table_name, source, row_no, columns, cells."""
    w = winners.select("source", "table_name", "table_key")
    return cleaned.join(w, on="source").select(
        "table_key", "table_name", "source", "row_no", "columns", "cells")


RAW_COLUMNS = ("table_name", "source", "row_no", "columns", "cells")


def write_raw(raw: DataFrame, path: str) -> None:
    """Replace the delivered raw tables (partitions by lower-cased table name), keeping all others."""
    replace_partitions(raw, path, "table_key")
