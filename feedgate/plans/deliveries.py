"""What each delivery of a feed changed against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.functions.casts import canonical_key
from feedgate.operators.rules import STAGING_COLUMNS
from feedgate.plans.intake import BOTH, candidates, decode
from feedgate.plans.staging import matched
from feedgate.sources import intake as I
from feedgate.workspace import read_table, run_folder


def record_sets(records: DataFrame) -> DataFrame:
    """One row per file and invoice key, with a digest of the set of its different records.

    Each record has two 64-bit hashes of its texts and of which of them are NULL. Combined by
    exclusive or, they don't depend on the order of the records, and repeats are taken out before.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in STAGING_COLUMNS])
    texts = [F.coalesce(c, F.lit("")) for c in STAGING_COLUMNS]
    different = records.select("source", canonical_key("invoice_no").alias("key"),
                               F.xxhash64(nulls, *texts).alias("h1"), F.xxhash64(F.lit(1), nulls, *texts).alias("h2")) \
        .where("key is not null").distinct()
    return different.groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))


def compare_loaded(files: DataFrame, cleaned: DataFrame, mappings: DataFrame) -> DataFrame:
    """Every loaded file of a mapped feed that has a predecessor, with its added, removed, changed and unchanged keys.

    Each file's keys are sent to the file itself and to its successor, where one grouped
    aggregate puts old and new side by side; no two files are joined with each other.
    """
    by_delivery = Window.partitionBy("table_key").orderBy(I.delivery_order("source"))
    loaded = files.where("status = 'loaded'").withColumn("table_key", F.lower("table_name")) \
        .join(mappings.select(F.lower("table_name").alias("table_key")).distinct(), "table_key")
    chain = loaded.select("table_key", "table_name", "channel", "source",
                          F.lag("source").over(by_delivery).alias("previous_source"),
                          F.lead("source").over(by_delivery).alias("next_source"))
    sets = record_sets(matched(I.raw_rows(cleaned, chain), mappings))
    sides = F.array(F.struct(F.col("source").alias("file"), F.lit(True).alias("new")),
                    F.struct(F.col("next_source").alias("file"), F.lit(False).alias("new")))
    sent = sets.join(chain.select("source", "next_source"), "source").select("key", "n", "h1", "h2", F.inline(sides)) \
        .where("file is not null")
    equal = [F.min(c) == F.max(c) for c in ("n", "h1", "h2")]
    keys = sent.groupBy("file", "key").agg(F.bool_or("new").alias("now"), F.bool_or(~F.col("new")).alias("before"),
                                           (equal[0] & equal[1] & equal[2]).alias("same"))
    now, before, same = map(F.col, ("now", "before", "same"))
    counts = keys.groupBy("file").agg(
        F.count_if(now & ~before).alias("n_added"), F.count_if(before & ~now).alias("n_removed"),
        F.count_if(now & before & ~same).alias("n_changed"), F.count_if(now & before & same).alias("n_unchanged"))
    return chain.where("previous_source is not null").join(counts, F.col("source") == F.col("file"), "left").select(
        "table_key", "channel", "source", "previous_source",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_added", "n_removed", "n_changed", "n_unchanged")])


def compare_deliveries(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """What each new delivery of a mapped feed added, changed or dropped, over all loaded files of both channels."""
    out = run_folder(spark, folder, "intake", "deliveries")
    files = candidates(spark, folder, BOTH, as_of, out)
    headers, cleaned = decode(spark, files, out)
    I.manifest(files, headers, cleaned).write.parquet(f"{out}/manifest")
    return compare_loaded(spark.read.parquet(f"{out}/manifest"), cleaned, read_table(spark, folder, "feed_mappings"))
