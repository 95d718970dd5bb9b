"""Rejected invoices back to whoever sent them, with the file and record they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.rules import STAGING_COLUMNS
from feedgate.operators.split import ERROR_COLUMNS, rejected, validated_winners
from feedgate.plans.intake import BOTH, candidates, load_raw
from feedgate.plans.staging import map_raw
from feedgate.sources import intake as I
from feedgate.workspace import as_of_of, read_table, run_folder

PART_ROWS = 1_000_000


def return_rejects_to_senders(spark: SparkSession, folder: str, as_of: str | None = None,
                              out: str | None = None) -> DataFrame:
    """Every delivered record whose invoice is rejected, with its file, its place there and the address to reply to.

    Exact repeats of a rejected record are each reported. Also writes one delimited report per delivered file,
    ``<out>/reports/source=<source>``, with that file's records alone, so no sender sees another's invoices.
    """
    as_of, out = as_of_of(spark, as_of), out or run_folder(spark, folder, "returns")
    files, raw = load_raw(spark, candidates(spark, folder, BOTH, as_of, f"{out}/intake"), f"{out}/intake")
    map_raw(raw, read_table(spark, folder, "feed_mappings")).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    errors = rejected(validated_winners(records.select(*STAGING_COLUMNS), read_table(spark, folder, "partners"),
                                        read_table(spark, folder, "locations"), as_of)).alias("e")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in STAGING_COLUMNS]
    faulty = records.alias("r").join(errors, same).select("source", "row_no", *[f"r.{c}" for c in STAGING_COLUMNS],
                                                          "error_message")
    mail = read_table(spark, folder, "mail_messages").join(files.select("uid").distinct(), "uid", "left_semi")
    origin = files.join(I.senders(spark, mail), "uid", "left").select("channel", "source", "file_name", "reply_to")
    faulty.join(origin, "source").select("channel", "source", "file_name", "row_no", "reply_to", *ERROR_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/returned")
    returned = spark.read.parquet(f"{out}/returned")
    returned.select("source", "file_name", "row_no", *ERROR_COLUMNS) \
        .repartition("source", F.floor(F.col("row_no") / PART_ROWS)) \
        .write.mode("overwrite").partitionBy("source").option("header", True).option("escape", '"') \
        .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(f"{out}/reports")
    return returned
