"""Validate per-key winners and split them into the final and error tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.dedup import latest_per_key
from feedgate.operators.rules import STAGING_COLUMNS, Rule, column_means, with_messages

# Final table columns: typed value (or unchanged text) under the staging name.
FINAL_SOURCES = (
    ("invoice_no_c", "invoice_no"), ("invoice_dt_c", "invoice_dt"), ("cust_name", "cust_name"),
    ("warehouse_loc", "warehouse_loc"), ("qty_c", "qty"), ("price_amt_c", "price_amt"),
    ("partner_code_c", "partner_code"),
)

ERROR_COLUMNS = (*STAGING_COLUMNS, "error_message")


def validated_winners(staging: DataFrame, partners: DataFrame, locations: DataFrame,
                      as_of: str, rules: Sequence[Rule] = ()) -> DataFrame:
    """Per-key winners with typed values, ``error_message``, ``has_error``, ``findings`` and ``n_rows``.

    The means are taken over every staging row (invalid and superseded rows
    included) before ranking; only the winners are checked against the masters.
    """
    means = column_means(staging)
    winners = latest_per_key(staging)
    return with_messages(winners, means, partners, locations, as_of, rules)


def accepted(validated: DataFrame, *carried: str) -> DataFrame:
    """Final table rows: winners without an error, as typed values, and the columns ``carried``."""
    return validated.where(~F.col("has_error")).select(*[F.col(src).alias(dst) for src, dst in FINAL_SOURCES], *carried)


def rejected(validated: DataFrame) -> DataFrame:
    """Error table rows: winners with an error, original text and full message."""
    return validated.where(F.col("has_error")).select(*ERROR_COLUMNS)


def run_counts(validated: DataFrame) -> DataFrame:
    """One row: staging, final, error and superseded counts of a validated run."""
    return validated.agg(
        F.sum("n_rows").alias("total_staging"),
        F.count_if(~F.col("has_error")).alias("total_final"),
        F.count_if(F.col("has_error")).alias("total_error"),
        (F.sum("n_rows") - F.count(F.lit(1))).alias("total_superseded"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "total_staging", "total_final", "total_error", "total_superseded")])
