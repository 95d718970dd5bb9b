"""Reports that help to get rejected or hidden invoices right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.casts import fold, to_double, to_long
from feedgate.operators.dedup import ranking, with_rank_inputs
from feedgate.operators.medians import exact_medians
from feedgate.operators.rules import STAGING_COLUMNS, column_means, with_messages, with_typed
from feedgate.operators.similar import nearest_texts
from feedgate.operators.split import FINAL_SOURCES
from feedgate.plans.profiles import unknown_locations_by_partner
from feedgate.plans.validation import check_in_master
from feedgate.workspace import as_of_of, checkpoint_root, read_table


def hidden_valid_invoices(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Invoices of which a newer faulty row hides an older valid one: that row, typed, and what hides it.

    The best row and the best faultless row of each key come out of one grouped aggregate, which
    combines before the shuffle. ``hidden_by`` is the whole message of the row that wins, and
    ``hidden_by_partner`` its partner code as staged.
    """
    staging = read_table(spark, folder, "staged_invoices")
    rows = with_messages(with_rank_inputs(staging), column_means(staging), read_table(spark, folder, "partners"),
                         read_table(spark, folder, "locations"), as_of_of(spark, as_of))
    best = rows.groupBy("key").agg(
        F.min(ranking("has_error", "error_message")).alias("first"),
        F.min(F.when(~F.col("has_error"), ranking())).alias("valid"))
    hidden = best.where("first.has_error and valid is not null").select(
        *[F.col(f"valid.{c}").alias(c) for c in STAGING_COLUMNS], F.col("first.error_message").alias("hidden_by"),
        F.col("first.partner_code").alias("hidden_by_partner"))
    return with_typed(hidden).select(*[F.col(source).alias(name) for source, name in FINAL_SOURCES],
                                     "hidden_by", "hidden_by_partner")


def rejected_value_outliers(spark: SparkSession, folder: str, factor: float = 10, as_of: str | None = None) -> DataFrame:
    """Prices and quantities more than ``factor`` times the median of their partner, and whether their row is rejected.

    Unlike the global means behind the range warnings, a partner's median depends on its own rows alone.
    """
    checkpoint_root(spark)
    staging = read_table(spark, folder, "staged_invoices")
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.when(F.col(c) != "", to(c)).cast("double").alias("value"))
                       for c, to in (("price_amt", to_double), ("qty", to_long))])
    judged = staging.where("partner_code != ''").select(*STAGING_COLUMNS, to_long("partner_code").alias("code"),
                                                        F.inline(values)).where("code is not null and value is not null")
    medians = exact_medians(judged.select("code", "field", "value"), ["code", "field"], "value")
    high = judged.join(medians.where("typical > 0"), ["code", "field"]).where(F.col("value") > factor * F.col("typical"))
    rows = with_messages(high, column_means(staging), read_table(spark, folder, "partners"),
                         read_table(spark, folder, "locations"), as_of_of(spark, as_of))
    return rows.select("partner_code_c", "invoice_no", "field", "value", "typical", F.col("has_error").alias("rejected"))


def suggest_master_matches(spark: SparkSession, folder: str, max_distance: int = 3) -> DataFrame:
    """The most similar master entries for names and locations that the masters don't know.

    Tells misspellings from missing entries. Texts are compared ignoring case and trailing spaces; locations
    only with those that the master allows the partner. ``distance`` is NULL where nothing is near.
    """
    checkpoint_root(spark)
    no_code = F.lit(None).cast("long").alias("partner_code_c")
    names = check_in_master(spark, folder).where("not in_master").select(
        F.lit("cust_name").alias("field"), no_code, fold("cust_name").alias("text"), "n_rows")
    places = unknown_locations_by_partner(spark, folder).select(
        F.lit("warehouse_loc").alias("field"), "partner_code_c", F.col("location_key").alias("text"), "n_rows")
    by = ["field", "partner_code_c"]
    unknown = names.unionByName(places).where("text != ''").groupBy(*by, "text").agg(F.sum("n_rows").alias("n_rows"))
    known = read_table(spark, folder, "partners").select(
        F.lit("cust_name").alias("field"), no_code, fold("distributor_name").alias("text")).unionByName(
        read_table(spark, folder, "locations").select(
            F.lit("warehouse_loc").alias("field"), F.col("partner_code").cast("long").alias("partner_code_c"),
            fold("location").alias("text"))).where("text != ''")
    return nearest_texts(unknown, known, by, max_distance).select(
        *by, F.col("text").alias("value_key"), "n_rows", "distance", "suggestions")
