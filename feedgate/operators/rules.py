"""The invoice validation rules: nine message slots over typed staging rows.

Each slot yields at most one message (first matching condition wins) and the
slots are joined with ``' | '`` in slot order. Errors block a row from the final
table; warnings only travel with rejected rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.casts import fold, month_first, to_double, to_long, to_timestamp_ntz
from feedgate.operators.joins import mark_known

STAGING_COLUMNS = (
    "invoice_no", "invoice_dt", "cust_name", "warehouse_loc", "qty", "price_amt", "partner_code",
)

# Optional staging column: whether the row's feed writes the day before the month.
DAY_FIRST = "day_first"

SEPARATOR = " | "

# Message texts of the invoice preset, by slot, in the order a slot tests them.
MSG_NULL_INVOICE = "error: null invoice number"
MSG_BAD_INVOICE = "error: datatype mismatch - invoice number"
MSG_NULL_DATE = "error: null invoice date"
MSG_BAD_DATE = "error: datatype mismatch - invoice date"
MSG_FUTURE_DATE = "warning: future invoice date"
MSG_NULL_NAME = "error: null customer name"
MSG_NULL_LOCATION = "error: null warehouse location"
MSG_NULL_PARTNER = "error: null partner code"
MSG_BAD_PARTNER = "error: datatype mismatch - partner code"
MSG_NULL_PRICE = "error: null price"
MSG_BAD_PRICE = "error: datatype mismatch - price"
MSG_HIGH_PRICE = "warning: price out of range"
MSG_NULL_QTY = "error: null quantity"
MSG_BAD_QTY = "error: datatype mismatch - quantity"
MSG_HIGH_QTY = "warning: quantity out of range"
MSG_UNKNOWN_DISTRIBUTOR = "error: distributor not in master"
MSG_UNKNOWN_PAIR = "error: partner-location mismatch"

MESSAGE_SLOTS = {
    MSG_NULL_INVOICE: 1, MSG_BAD_INVOICE: 1,
    MSG_NULL_DATE: 2, MSG_BAD_DATE: 2, MSG_FUTURE_DATE: 2,
    MSG_NULL_NAME: 3,
    MSG_NULL_LOCATION: 4,
    MSG_NULL_PARTNER: 5, MSG_BAD_PARTNER: 5,
    MSG_NULL_PRICE: 6, MSG_BAD_PRICE: 6, MSG_HIGH_PRICE: 6,
    MSG_NULL_QTY: 7, MSG_BAD_QTY: 7, MSG_HIGH_QTY: 7,
    MSG_UNKNOWN_DISTRIBUTOR: 8,
    MSG_UNKNOWN_PAIR: 9,
}

# The field that each slot judges.
SLOT_FIELDS = ("invoice_no", "invoice_dt", "cust_name", "warehouse_loc", "partner_code", "price_amt", "qty",
               "cust_name", "warehouse_loc")

# Fields whose NULL-or-empty check comes first in their slot, in slot order.
REQUIRED_FIELDS = (
    ("invoice_no", MSG_NULL_INVOICE),
    ("invoice_dt", MSG_NULL_DATE),
    ("cust_name", MSG_NULL_NAME),
    ("warehouse_loc", MSG_NULL_LOCATION),
    ("partner_code", MSG_NULL_PARTNER),
    ("price_amt", MSG_NULL_PRICE),
    ("qty", MSG_NULL_QTY),
)

# Typed fields, their converted column and mismatch message, in slot order.
TYPED_FIELDS = (
    ("invoice_no", "invoice_no_c", MSG_BAD_INVOICE),
    ("invoice_dt", "invoice_dt_c", MSG_BAD_DATE),
    ("partner_code", "partner_code_c", MSG_BAD_PARTNER),
    ("price_amt", "price_amt_c", MSG_BAD_PRICE),
    ("qty", "qty_c", MSG_BAD_QTY),
)


@dataclass(frozen=True)
class Rule:
    """A further rule: where ``condition`` holds for a row, ``field`` gets ``message``.

    ``message`` starts with 'error:' or 'warning:'; an error rejects the row. ``condition`` may use the
    staging texts, their converted values (``qty_c``, ``price_amt_c``, ...) and the means
    (``avg_qty``, ``avg_price``); NULL counts as not fulfilled.
    """

    field: str
    message: str
    condition: Column

    def __post_init__(self):
        if self.severity not in ("error", "warning"):
            raise ValueError(f"a rule's message must start with 'error:' or 'warning:', not {self.message!r}")

    @property
    def severity(self) -> str:
        return self.message.split(":")[0]


def sign_rules() -> tuple[Rule, ...]:
    """Quantities must be positive; a negative price may be a credit and only warns."""
    return (Rule("qty", "error: quantity not positive", (F.col("qty") != "") & (F.col("qty_c") <= 0)),
            Rule("price_amt", "warning: negative price", (F.col("price_amt") != "") & (F.col("price_amt_c") < 0)))


def missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def invoice_date(df: DataFrame) -> Column:
    """The converted invoice date, read in the order of the row's feed where ``df`` tells it (``day_first``)."""
    text = F.col("invoice_dt")
    return to_timestamp_ntz(F.when(F.col(DAY_FIRST), month_first(text)).otherwise(text) if DAY_FIRST in df.columns
                            else text)


def with_typed(df: DataFrame) -> DataFrame:
    """Add the five converted columns (``*_c``) next to the staging text."""
    return df.withColumns({
        "invoice_no_c": to_long("invoice_no"),
        "invoice_dt_c": invoice_date(df),
        "qty_c": to_long("qty"),
        "price_amt_c": to_double("price_amt"),
        "partner_code_c": to_long("partner_code"),
    })


def mean_parts() -> list[Column]:
    """Aggregates of staging text from which :func:`means_of_parts` derives the means.

    Integers, and prices below 10^15, are summed as decimals, which is exact, so the
    means do not depend on the order or partitioning of the rows.
    """
    qty, price = to_long("qty"), to_double("price_amt")
    small = F.abs(price) < 1e15
    return [F.sum(qty.cast("decimal(38,0)")).alias("sum_qty"), F.count(qty).alias("n_qty"),
            F.sum(F.when(small, price.cast("decimal(28,12)"))).alias("sum_price"),
            F.sum(F.when(~small, price)).alias("sum_large"), F.count(price).alias("n_price"),
            F.min(price).alias("min_price"), F.max(price).alias("max_price")]


def means_of_parts(parts: DataFrame, *by: str) -> DataFrame:
    """Truncated mean quantity and mean price, from any number of rows of parts: one row, or one for each group."""
    total = parts.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("sum_qty", "n_qty", "sum_price", "sum_large", "n_price")],
                      F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))
    price = F.coalesce(F.col("sum_price").cast("double"), F.lit(0.0)) + F.coalesce("sum_large", F.lit(0.0))
    return total.select(
        *by, F.when(F.col("n_qty") > 0, F.expr("sum_qty div n_qty").cast("long")).alias("avg_qty"),
        F.when(F.col("n_price") > 0, F.greatest("min_price", F.least("max_price", price / F.col("n_price"))))
        .alias("avg_price"))


def column_means(staging: DataFrame) -> DataFrame:
    """One row: truncated mean quantity and mean price over every staging row."""
    return means_of_parts(staging.agg(*mean_parts()))


def required_messages(df: DataFrame) -> Column:
    """Array of null-field messages, in slot order (empty array when none)."""
    return F.array_compact(F.array(*[F.when(missing(c), F.lit(m)) for c, m in REQUIRED_FIELDS]))


def type_messages(df: DataFrame) -> Column:
    """Array of datatype-mismatch messages for present fields that do not convert."""
    return F.array_compact(F.array(*[
        F.when(~missing(c) & F.col(t).isNull(), F.lit(m)) for c, t, m in TYPED_FIELDS
    ]))


def rule_slots(as_of: str | Column) -> list[Column]:
    """The nine slot expressions over a row carrying typed columns, means and master flags.

    Expects ``*_c`` columns (``with_typed``), ``avg_qty``/``avg_price`` and the
    booleans ``name_known`` / ``pair_known``.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    slot1 = F.when(missing("invoice_no"), F.lit(MSG_NULL_INVOICE)) \
        .when(F.col("invoice_no_c").isNull(), F.lit(MSG_BAD_INVOICE))
    slot2 = F.when(missing("invoice_dt"), F.lit(MSG_NULL_DATE)) \
        .when(F.col("invoice_dt_c").isNull(), F.lit(MSG_BAD_DATE)) \
        .when(F.col("invoice_dt_c") > as_of_ts, F.lit(MSG_FUTURE_DATE))
    slot3 = F.when(missing("cust_name"), F.lit(MSG_NULL_NAME))
    slot4 = F.when(missing("warehouse_loc"), F.lit(MSG_NULL_LOCATION))
    slot5 = F.when(missing("partner_code"), F.lit(MSG_NULL_PARTNER)) \
        .when(F.col("partner_code_c").isNull(), F.lit(MSG_BAD_PARTNER))
    slot6 = F.when(missing("price_amt"), F.lit(MSG_NULL_PRICE)) \
        .when(F.col("price_amt_c").isNull(), F.lit(MSG_BAD_PRICE)) \
        .when(F.col("price_amt_c") > F.col("avg_price"), F.lit(MSG_HIGH_PRICE))
    slot7 = F.when(missing("qty"), F.lit(MSG_NULL_QTY)) \
        .when(F.col("qty_c").isNull(), F.lit(MSG_BAD_QTY)) \
        .when(F.col("qty_c") > F.col("avg_qty"), F.lit(MSG_HIGH_QTY))
    slot8 = F.when(F.col("cust_name").isNotNull() & ~F.col("name_known"), F.lit(MSG_UNKNOWN_DISTRIBUTOR))
    slot9 = F.when(
        F.col("partner_code_c").isNotNull() & F.col("warehouse_loc").isNotNull() & ~F.col("pair_known"),
        F.lit(MSG_UNKNOWN_PAIR),
    )
    return [slot1, slot2, slot3, slot4, slot5, slot6, slot7, slot8, slot9]


def known_names(partners: DataFrame) -> DataFrame:
    """Distinct folded distributor names of the partner master (NULL names left out)."""
    return partners.select(fold("distributor_name").alias("_name_key")) \
        .where(F.col("_name_key").isNotNull()).distinct()


def known_pairs(locations: DataFrame) -> DataFrame:
    """Distinct (code, folded location) pairs of the location master (NULLs left out)."""
    return locations.select(
        F.col("partner_code").cast("long").alias("_pair_code"),
        fold("location").alias("_pair_loc"),
    ).where(F.col("_pair_code").isNotNull() & F.col("_pair_loc").isNotNull()).distinct()


def with_master_flags(rows: DataFrame, partners: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``name_known`` and ``pair_known`` from the two masters.

    Each master is reduced to distinct folded keys (so repeated master rows
    cannot multiply invoice rows) and broadcast only when its size allows.
    Expects ``partner_code_c`` on ``rows``.
    """
    names = known_names(partners)
    pairs = known_pairs(locations)
    out = rows.withColumns({
        "_name_key": fold("cust_name"),
        "_pair_code": F.col("partner_code_c"),
        "_pair_loc": fold("warehouse_loc"),
    })
    out = mark_known(out, names, ["_name_key"], "name_known")
    out = mark_known(out, pairs, ["_pair_code", "_pair_loc"], "pair_known")
    return out.drop("_name_key", "_pair_code", "_pair_loc")


def mean_literals(means: DataFrame) -> dict[str, Column]:
    """The two means of a one-row ``column_means`` result, as typed literals."""
    row = means.first()
    return {"avg_qty": F.lit(row.avg_qty if row else None).cast("long"),
            "avg_price": F.lit(row.avg_price if row else None).cast("double")}


def with_messages(rows: DataFrame, means: DataFrame | None, partners: DataFrame, locations: DataFrame,
                  as_of: str | Column, rules: Sequence[Rule] = ()) -> DataFrame:
    """Typed rows plus ``error_message``, ``has_error`` and ``findings``.

    The message joins those of the nine slots and of ``rules``, in this order; ``findings`` has the
    field, severity and text of each. ``means`` is the one-row result of ``column_means``; its
    two values are read once and enter the plan as literals. Without it, ``rows`` carries its own
    ``avg_qty`` and ``avg_price``.
    """
    typed = rows if "invoice_no_c" in rows.columns else with_typed(rows)
    flagged = with_master_flags(typed, partners, locations)
    if means is not None:
        flagged = flagged.withColumns(mean_literals(means))
    slots = rule_slots(as_of)
    added = [F.when(r.condition, F.lit(r.message)) for r in rules]
    findings = [F.when(m.isNotNull(), F.struct(F.lit(field).alias("field"),
                                               F.substring_index(m, ":", 1).alias("severity"), m.alias("message")))
                for field, m in zip([*SLOT_FIELDS, *[r.field for r in rules]], slots + added)]
    rejected = [F.coalesce(r.condition, F.lit(False)) for r in rules if r.severity == "error"]
    return flagged.withColumns({
        "error_message": F.concat_ws(SEPARATOR, *slots, *added),
        "has_error": reduce(Column.__or__, rejected, F.concat_ws(SEPARATOR, *slots).contains("error:")),
        "findings": F.array_compact(F.array(*findings))})
