"""Data-quality reports over staging and the masters, for feed and master upkeep.

All reports are single-pass grouped aggregates (partial aggregation before the
shuffle), so a partner or key holding a large share of rows costs one partial
row per task rather than one overloaded task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.casts import canonical_key, date_shape, fold, to_long, to_timestamp_ntz
from feedgate.operators import split
from feedgate.operators.dedup import ranking, with_rank_inputs
from feedgate.operators.rules import MESSAGE_SLOTS, SEPARATOR, STAGING_COLUMNS, with_typed
from feedgate.plans.validation import STAGING_WIDTHS, _pair_flags, accepted_rows
from feedgate.workspace import as_of_of, read_table


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging column: NULL, empty, unconvertible, usable and over-wide value counts."""
    s = with_typed(read_table(spark, folder, "staged_invoices"))
    converted = {"invoice_no": "invoice_no_c", "invoice_dt": "invoice_dt_c", "qty": "qty_c",
                 "price_amt": "price_amt_c", "partner_code": "partner_code_c"}
    aggs = []
    for c in STAGING_COLUMNS:
        v = F.col(c)
        mismatch = (v != "") & F.col(converted[c]).isNull() if c in converted else F.lit(False)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v == "").alias(f"{c}__empty"),
            F.count_if(mismatch).alias(f"{c}__mismatch"),
            F.count(F.lit(1)).alias(f"{c}__total"),
            F.count_if(F.char_length(v) > STAGING_WIDTHS[c]).alias(f"{c}__wide"),
        ]
    wide = s.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"{c}__null").alias("n_null"),
        F.col(f"{c}__empty").alias("n_empty"),
        F.col(f"{c}__mismatch").alias("n_mismatch"),
        (F.col(f"{c}__total") - F.col(f"{c}__null") - F.col(f"{c}__empty") - F.col(f"{c}__mismatch"))
        .alias("n_valid"),
        F.col(f"{c}__wide").alias("n_over_width"),
    ) for c in STAGING_COLUMNS])
    return wide.select(F.inline(rows))


def duplicate_invoice_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice keys held by more than one staging row, with their spread of dates and partners.

    Most keys have one row. Their rows are left out first, as each distinct count sends a copy of every row
    through the shuffle.
    """
    s = read_table(spark, folder, "staged_invoices").withColumn("key", canonical_key("invoice_no"))
    repeated = s.groupBy(F.col("key").alias("repeated")).agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    dt = to_timestamp_ntz("invoice_dt")
    grouped = s.join(repeated, F.col("key").eqNullSafe(F.col("repeated")), "left_semi").groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*STAGING_COLUMNS)).alias("_n_distinct"),
        F.count_distinct(dt).alias("n_dates"),
        F.min(dt).alias("first_dt"),
        F.max(dt).alias("last_dt"),
        F.count_distinct("partner_code").alias("n_partner_texts"),
    )
    return grouped.select(
        "key", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_exact_repeats"),
        "n_dates", "first_dt", "last_dt", "n_partner_texts")


def cross_partner_invoice_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice keys claimed by more than one partner code, and the code of the winning row.

    Winner and claimants come out of one grouped aggregate, so staging is
    shuffled once.
    """
    s = with_rank_inputs(read_table(spark, folder, "staged_invoices"))
    grouped = s.groupBy("key").agg(
        F.array_sort(F.collect_set(to_long("partner_code"))).alias("partner_codes"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(ranking()).alias("_w"),
    )
    return grouped.where(F.col("key").isNotNull() & (F.size("partner_codes") >= 2)).select(
        "key", "partner_codes", "n_rows", to_long(F.col("_w.partner_code")).alias("winner_code"))


def date_formats_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Date spellings each partner sends, how many convert, and how many look day-first."""
    s = read_table(spark, folder, "staged_invoices")
    shape = date_shape("invoice_dt")
    first = F.regexp_extract("invoice_dt", r"^([0-9]{1,2})[-/]", 1)
    day_first = shape.isin("dash", "slash") & (first.cast("int") > 12)
    return s.groupBy("partner_code", shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(to_timestamp_ntz("invoice_dt").isNotNull()).alias("n_converted"),
        F.count_if(day_first).alias("n_first_over_12"),
    )


def feed_quality_by_partner(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Per converted partner code: staged lines and how many were accepted, rejected or superseded.

    A winner is counted under its own code; everything else a code staged was
    superseded, so no per-row join back to the winners is needed.
    """
    s = read_table(spark, folder, "staged_invoices")
    partners = read_table(spark, folder, "partners")
    locations = read_table(spark, folder, "locations")
    staged = s.groupBy(to_long("partner_code").alias("partner_code_c")).agg(
        F.count(F.lit(1)).alias("n_staged"))
    validated = split.validated_winners(s, partners, locations, as_of_of(spark, as_of))
    outcome = validated.groupBy("partner_code_c").agg(
        F.count_if(~F.col("has_error")).alias("n_final"),
        F.count_if(F.col("has_error")).alias("n_error"),
    )
    joined = staged.join(outcome, staged["partner_code_c"].eqNullSafe(outcome["partner_code_c"]), "left")
    n_final = F.coalesce(F.col("n_final"), F.lit(0))
    n_error = F.coalesce(F.col("n_error"), F.lit(0))
    return joined.select(
        staged["partner_code_c"], "n_staged", n_final.alias("n_final"), n_error.alias("n_error"),
        (F.col("n_staged") - n_final - n_error).alias("n_superseded"))


def error_counts_by_rule(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """How many per-key winners carry each validation message."""
    s = read_table(spark, folder, "staged_invoices")
    partners = read_table(spark, folder, "partners")
    locations = read_table(spark, folder, "locations")
    validated = split.validated_winners(s, partners, locations, as_of_of(spark, as_of))
    found = validated.select(F.inline("findings"))
    slots = F.create_map(*[x for m, n in MESSAGE_SLOTS.items() for x in (F.lit(m), F.lit(n))])
    return found.groupBy("message", "severity").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "message",
        "severity",
        F.element_at(slots, F.col("message")).cast("int").alias("slot"),
        "n_rows",
    )


def unknown_locations_by_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner code and folded location: invoice locations the location master does not allow."""
    s = read_table(spark, folder, "staged_invoices")
    locations = read_table(spark, folder, "locations")
    unknown = _pair_flags(s, locations).where(~F.col("in_master"))
    return unknown.groupBy("partner_code_c", fold("warehouse_loc").alias("location_key")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.array_sort(F.collect_set("warehouse_loc")).alias("spellings"),
    )


def partner_master_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Partner codes on more than one partner master row."""
    p = read_table(spark, folder, "partners")
    grouped = p.where(F.col("partner_code").isNotNull()).groupBy("partner_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("distributor_name")).alias("names"),
        F.array_sort(F.collect_set("mode_of_communication")).alias("modes"),
    )
    return grouped.where(F.col("n_rows") >= 2)


def location_master_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed pairs the location master lists more than once, ignoring case and trailing spaces."""
    loc = read_table(spark, folder, "locations")
    grouped = loc.where(F.col("partner_code").isNotNull() & F.col("location").isNotNull()) \
        .groupBy("partner_code", fold("location").alias("location_key")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("location")).alias("spellings"),
        )
    return grouped.where(F.col("n_rows") >= 2)


def rejects_by_partner(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Per converted partner code and delivery channel: rejected report rows and their most common error.

    ``top_error`` is the error message carried by most of the group's rows
    (ties to the alphabetically first), ``n_top`` how many rows carry it. A
    partner code listed twice in the master counts its report rows twice, as
    both copies are sent.
    """
    from feedgate.plans.reports import route_rejects

    routed = route_rejects(spark, folder, as_of).select(
        to_long("partner_code").alias("partner_code_c"), "channel", "error_message")
    totals = routed.groupBy("partner_code_c", "channel").agg(F.count(F.lit(1)).alias("n_rows"))
    errors = routed.select("partner_code_c", "channel",
                           F.explode(F.split("error_message", re.escape(SEPARATOR), -1)).alias("message")) \
        .where(F.col("message").startswith("error:"))
    per_message = errors.groupBy("partner_code_c", "channel", "message").agg(F.count(F.lit(1)).alias("n"))
    top = per_message.groupBy("partner_code_c", "channel").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("message"))).alias("t"))
    on = totals["partner_code_c"].eqNullSafe(top["partner_code_c"]) & (totals["channel"] == top["channel"])
    return totals.join(top, on, "left").select(
        totals["partner_code_c"], totals["channel"], "n_rows",
        F.col("t.message").alias("top_error"), (-F.col("t.neg")).alias("n_top"))


def monthly_invoice_totals(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Accepted invoices per partner, warehouse location and calendar month: count, quantity and amount.

    Locations that differ only in case or trailing spaces are one. Quantities are summed exactly.
    """
    invoices = accepted_rows(spark, folder, as_of)
    return invoices.groupBy(
        "partner_code", fold("warehouse_loc").alias("location_key"),
        F.trunc(F.col("invoice_dt").cast("date"), "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_invoices"),
          F.sum(F.col("qty").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total_qty"),
          F.sum("price_amt").alias("total_price"))
