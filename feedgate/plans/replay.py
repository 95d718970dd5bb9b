"""What the monthly runs of the past accepted and rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.operators.dedup import ranking, with_rank_inputs
from feedgate.operators.rules import STAGING_COLUMNS, mean_parts, means_of_parts, with_messages
from feedgate.plans.intake import BOTH, candidates, decode
from feedgate.plans.staging import matched
from feedgate.sources import intake as I
from feedgate.workspace import read_table, run_folder

COUNTS = ("total_staging", "total_final", "total_error", "total_superseded", "n_corrected", "n_broken", "n_lost")


def with_runs(files: DataFrame) -> DataFrame:
    """Each loaded file once for every monthly run that sees it: those at the start of a month after its delivery."""
    loaded = files.where("status = 'loaded'").withColumn("first", F.add_months(F.trunc(F.col("ts").cast("date"), "MM"), 1))
    last = loaded.agg(F.max("first")).first()[0]
    return loaded.withColumn("run_at", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month")))) \
        .withColumn("run_at", F.col("run_at").cast("timestamp_ntz")).drop("first")


def replay(files: DataFrame, cleaned: DataFrame, mappings: DataFrame, partners: DataFrame, locations: DataFrame,
           out: str) -> DataFrame:
    """One row per monthly run: its counts, and the invoice keys corrected, broken or lost since the run before.

    A file takes part in every run from its delivery until another replaces it. Its rows are reduced to the
    best of each key, and its means to their parts, before they are repeated for these runs.
    """
    spark = files.sparkSession
    seen = with_runs(files)
    chosen = seen.groupBy("run_at", F.lower("table_name").alias("table_key")).agg(
        F.max(I.delivery_order("source", "table_name")).alias("w"))
    chosen.select("run_at", "table_key", "w.source", "w.table_name").write.parquet(f"{out}/chosen")
    chosen = spark.read.parquet(f"{out}/chosen")
    used = chosen.select("source", "table_name", "table_key").distinct()
    matched(I.raw_rows(cleaned, used), mappings).select("source", *STAGING_COLUMNS).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")

    runs = chosen.select("run_at", "source")
    means = means_of_parts(records.groupBy("source").agg(*mean_parts()).join(runs, "source"), "run_at")
    per_file = with_rank_inputs(records).groupBy("source", "key").agg(F.min(ranking()).alias("w"), F.count("*").alias("n"))
    winners = per_file.join(runs, "source").groupBy("run_at", "key").agg(F.min("w").alias("w"), F.sum("n").alias("n_rows"))
    judged = with_messages(winners.select("run_at", "key", "n_rows", *[f"w.{c}" for c in STAGING_COLUMNS])
                           .join(means, "run_at"), None, partners, locations, F.col("run_at"))

    # each key is sent to its own run and to the next one, where old and new state meet
    def side(run, now, before, n):
        return F.struct(run.alias("run"), now.cast("boolean").alias("now"), before.cast("boolean").alias("before"),
                        n.cast("long").alias("n"))

    following = F.add_months(F.col("run_at").cast("date"), 1).cast("timestamp_ntz")
    sides = F.array(side(F.col("run_at"), F.col("has_error"), F.lit(None), F.col("n_rows")),
                    side(following, F.lit(None), F.col("has_error"), F.lit(0)))
    keys = judged.select("key", F.inline(sides)).groupBy("run", "key").agg(
        F.max("now").alias("now"), F.max("before").alias("before"), F.sum("n").alias("n"))
    now, before = F.col("now"), F.col("before")
    counts = keys.groupBy(F.col("run").alias("run_at")).agg(
        F.sum("n").alias("total_staging"), F.count_if(~now).alias("total_final"), F.count_if(now).alias("total_error"),
        (F.sum("n") - F.count("now")).alias("total_superseded"), F.count_if(before & ~now).alias("n_corrected"),
        F.count_if(~before & now).alias("n_broken"), F.count_if(before.isNotNull() & now.isNull()).alias("n_lost"))
    return chosen.select("run_at").distinct().join(counts, "run_at", "left").select(
        "run_at", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS])


def replay_monthly_runs(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """What a run at the start of each past month would have accepted and rejected, from the files delivered by then.

    No current table is touched. ``as_of`` only names attachments that came without a name.
    """
    out = run_folder(spark, folder, "replay")
    cands = candidates(spark, folder, BOTH, as_of, out)
    headers, cleaned = decode(spark, cands, out)
    I.manifest(cands, headers, cleaned).write.parquet(f"{out}/manifest")
    return replay(spark.read.parquet(f"{out}/manifest"), cleaned, read_table(spark, folder, "feed_mappings"),
                  read_table(spark, folder, "partners"), read_table(spark, folder, "locations"), out)
