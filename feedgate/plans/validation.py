"""Validation jobs over the staging table: casts, rules, ranking and the split.

Every public function takes ``(spark, folder)`` where ``folder`` holds the
input tables (``staged_invoices``, ``partners``, ``locations``) and returns a
DataFrame; ``transform_and_load`` also replaces the final and error tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.casts import canonical_key as key_of
from feedgate.functions.casts import fold, to_double, to_long, to_timestamp_ntz
from feedgate.functions.text import null_marker, strip_text
from feedgate.operators import dedup, split
from feedgate.operators.joins import mark_known
from feedgate.operators.rules import (
    STAGING_COLUMNS,
    Rule,
    known_names,
    known_pairs,
    mean_literals,
    required_messages,
    sign_rules,
    type_messages,
    with_messages,
    with_typed,
)
from feedgate.operators.rules import column_means as means_of
from feedgate.sinks.files import replace_table
from feedgate.workspace import as_of_of, read_table, run_folder

# Widest text each staging column may hold, in code points.
STAGING_WIDTHS = {
    "invoice_no": 100, "invoice_dt": 100, "cust_name": 1000, "warehouse_loc": 1000,
    "qty": 100, "price_amt": 100, "partner_code": 100,
}


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, folder, "staged_invoices"),
            read_table(spark, folder, "partners"),
            read_table(spark, folder, "locations"))


def column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean quantity and mean price over all staging rows."""
    return means_of(read_table(spark, folder, "staged_invoices"))


def safe_cast_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice number, quantity and partner code with their 64-bit integer values."""
    s = read_table(spark, folder, "staged_invoices")
    return s.select("invoice_no", "qty", "partner_code",
                    to_long("invoice_no").alias("invoice_no_c"),
                    to_long("qty").alias("qty_c"),
                    to_long("partner_code").alias("partner_code_c"))


def safe_cast_floats(spark: SparkSession, folder: str) -> DataFrame:
    """Price text with its double value."""
    s = read_table(spark, folder, "staged_invoices")
    return s.select("price_amt", to_double("price_amt").alias("price_amt_c"))


def safe_cast_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice date text with its timestamp value."""
    s = read_table(spark, folder, "staged_invoices")
    return s.select("invoice_dt", to_timestamp_ntz("invoice_dt").alias("invoice_dt_c"))


def canonical_key(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplication key of each distinct invoice number text."""
    s = read_table(spark, folder, "staged_invoices")
    return s.select("invoice_no").distinct().select("invoice_no", key_of("invoice_no").alias("key"))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Each staging row with the messages of its NULL or empty fields."""
    s = read_table(spark, folder, "staged_invoices")
    return s.select(*STAGING_COLUMNS, required_messages(s).alias("null_errors"))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each staging row with the datatype-mismatch messages of its present fields."""
    s = with_typed(read_table(spark, folder, "staged_invoices"))
    return s.select(*STAGING_COLUMNS, type_messages(s).alias("type_errors"))


def check_future_date(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Staging rows whose converted date lies strictly after the as-of time."""
    as_of = as_of_of(spark, as_of)
    s = read_table(spark, folder, "staged_invoices")
    out = s.select(*STAGING_COLUMNS, to_timestamp_ntz("invoice_dt").alias("invoice_dt_c"))
    return out.where(F.col("invoice_dt_c") > F.lit(as_of).cast("timestamp_ntz"))


def check_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose price or quantity is strictly above its global mean."""
    s = read_table(spark, folder, "staged_invoices")
    price, qty = (F.when(F.col(c) != "", to(c)) for c, to in (("price_amt", to_double), ("qty", to_long)))
    flagged = s.withColumns(mean_literals(means_of(s))).select(
        *STAGING_COLUMNS,
        F.coalesce(price > F.col("avg_price"), F.lit(False)).alias("price_high"),
        F.coalesce(qty > F.col("avg_qty"), F.lit(False)).alias("qty_high"),
    )
    return flagged.where(F.col("price_high") | F.col("qty_high"))


def compose_messages(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Every staging row with its full validation message."""
    as_of = as_of_of(spark, as_of)
    s, partners, locations = _inputs(spark, folder)
    out = with_messages(s, means_of(s), partners, locations, as_of)
    return out.select(*STAGING_COLUMNS, "error_message")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest staging row of every invoice key, with the key's row count."""
    return dedup.latest_per_key(read_table(spark, folder, "staged_invoices"))


def superseded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows that lose the ranking of their key."""
    return dedup.superseded_rows(read_table(spark, folder, "staged_invoices"))


def _validated(spark: SparkSession, folder: str, as_of: str | None) -> DataFrame:
    s, partners, locations = _inputs(spark, folder)
    return split.validated_winners(s, partners, locations, as_of_of(spark, as_of))


def accepted_rows(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The final invoice table: error-free winners as typed values."""
    return split.accepted(_validated(spark, folder, as_of))


def rejected_rows(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """The error table: winners with an error, their text and full message."""
    return split.rejected(_validated(spark, folder, as_of))


def reconcile_counts(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Staging, final, error and superseded row counts of one validation run."""
    return split.run_counts(_validated(spark, folder, as_of))


def transform_and_load(spark: SparkSession, folder: str, as_of: str | None = None,
                       out: str | None = None) -> DataFrame:
    """The validation job: replace the final and error tables and return the run counts.

    The validated winners are written once (cutting the lineage), and both
    tables and the counts are read from that snapshot, so they always agree.
    """
    s, partners, locations = _inputs(spark, folder)
    return split.run_counts(run_validation(spark, s, partners, locations, as_of_of(spark, as_of),
                                           out or run_folder(spark, folder, "validation")))


def run_validation(spark: SparkSession, staging: DataFrame, partners: DataFrame,
                   locations: DataFrame, as_of: str, out: str, rules: Sequence[Rule] = ()) -> DataFrame:
    """Validate ``staging`` and fully replace the tables ``final``, ``error`` and ``validated`` under ``out``.

    ``validated`` holds the winner of every key with its findings; it is returned.
    """
    winners = split.validated_winners(staging, partners, locations, as_of, rules)
    validated = replace_table(winners.drop("name_known", "pair_known", "avg_qty", "avg_price"), f"{out}/validated")
    replace_table(split.accepted(validated), f"{out}/final")
    replace_table(split.rejected(validated), f"{out}/error")
    return validated


def validate_with_added_rules(spark: SparkSession, folder: str, rules: Sequence[Rule] | None = None,
                              as_of: str | None = None, out: str | None = None) -> DataFrame:
    """The validation job with further rules; every winner with its structured findings.

    ``rules`` are judged after the 17 of the preset (default: :func:`sign_rules`). They can reject
    winners, but neither accept a rejected one nor change which row of a key wins. Returns the
    staged texts, ``accepted``, and ``findings``: field, severity and message of each.
    """
    s, partners, locations = _inputs(spark, folder)
    validated = run_validation(spark, s, partners, locations, as_of_of(spark, as_of),
                               out or run_folder(spark, folder, "validation"), sign_rules() if rules is None else rules)
    return validated.select(*STAGING_COLUMNS, (~F.col("has_error")).alias("accepted"), "findings")


def check_in_master(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct distributor names on invoices and whether the partner master knows them."""
    s = read_table(spark, folder, "staged_invoices")
    partners = read_table(spark, folder, "partners")
    names = s.where(F.col("cust_name").isNotNull()).groupBy("cust_name").agg(F.count(F.lit(1)).alias("n_rows"))
    names = names.withColumn("_name_key", fold("cust_name"))
    known = known_names(partners)
    return mark_known(names, known, ["_name_key"], "in_master").select("cust_name", "n_rows", "in_master")


def _pairs(s: DataFrame) -> DataFrame:
    usable = s.withColumn("partner_code_c", to_long("partner_code")) \
        .where(F.col("partner_code_c").isNotNull() & F.col("warehouse_loc").isNotNull())
    return usable.groupBy("partner_code", "warehouse_loc", "partner_code_c").agg(
        F.count(F.lit(1)).alias("n_rows"))


def _pair_flags(s: DataFrame, locations: DataFrame) -> DataFrame:
    pairs = _pairs(s).withColumns({"_pair_code": F.col("partner_code_c"), "_pair_loc": fold("warehouse_loc")})
    known = known_pairs(locations)
    return mark_known(pairs, known, ["_pair_code", "_pair_loc"], "in_master").drop("_pair_code", "_pair_loc")


def check_pair_in_master(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (partner code, location) pairs on invoices and whether the location master allows them."""
    s = read_table(spark, folder, "staged_invoices")
    locations = read_table(spark, folder, "locations")
    return _pair_flags(s, locations).select("partner_code", "warehouse_loc", "partner_code_c", "n_rows", "in_master")


def enforce_string_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows holding a value wider than the staging schema allows."""
    s = read_table(spark, folder, "staged_invoices")
    over = F.array_compact(F.array(*[
        F.when(F.char_length(c) > w, F.lit(c)) for c, w in STAGING_WIDTHS.items()]))
    return s.select(*STAGING_COLUMNS, over.alias("over_width")).where(F.size("over_width") > 0)


def null_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with empty cells and missing-value tokens turned into NULL."""
    s = read_table(spark, folder, "staged_invoices")
    return s.select(*[null_marker(c).alias(c) for c in STAGING_COLUMNS])


def trim_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with surrounding white space stripped from every cell."""
    s = read_table(spark, folder, "staged_invoices")
    return s.select(*[strip_text(c).alias(c) for c in STAGING_COLUMNS])
