"""Validation after values that fail only for their spelling are repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.casts import to_double, to_long, to_timestamp_ntz
from feedgate.functions.text import strip_text
from feedgate.operators.dedup import DELIVERED, text_order
from feedgate.operators.rules import STAGING_COLUMNS
from feedgate.operators.split import accepted, validated_winners
from feedgate.sinks.files import replace_table
from feedgate.workspace import as_of_of, read_table, run_folder

# A number whose whole part is split into groups of three digits, such as 1,234.50.
GROUPED_DIGITS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.eE][^,]*)?\z"

# The typed staging columns, each with its conversion.
CONVERSIONS = {"invoice_no": to_long, "invoice_dt": to_timestamp_ntz, "qty": to_long, "price_amt": to_double,
               "partner_code": to_long}


def respelled(c: str) -> Column:
    """The text of a typed staging column without surrounding space, 'INV-', commas between thousands and '.0'."""
    text = strip_text(c)
    if c == "invoice_no":
        text = F.regexp_replace(text, r"^(?i:INV-)", "")
    if c in ("qty", "price_amt"):
        text = F.when(text.rlike(GROUPED_DIGITS), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)
    if c in ("invoice_no", "qty", "partner_code"):
        text = F.regexp_replace(text, r"\.0+\z", "")
    return text


def repair(staging: DataFrame) -> DataFrame:
    """``staging`` with values that don't convert replaced by their respelled text, where that does.

    ``delivered`` holds the seven texts as they were.
    """
    spelled = staging.select(*STAGING_COLUMNS, F.struct(*text_order()).alias(DELIVERED),
                             *[F.when(to(c).isNull(), respelled(c)).alias(f"_{c}") for c, to in CONVERSIONS.items()])
    return spelled.withColumns({
        c: F.when((F.col(f"_{c}") != "") & to(f"_{c}").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c))
        for c, to in CONVERSIONS.items()}).drop(*[f"_{c}" for c in CONVERSIONS])


def with_changeable_texts(repaired: DataFrame) -> DataFrame:
    """Repaired rows whose ``delivered`` holds only the texts that a repair can change, as ranking sorts whole rows.

    A text is NULL where its repaired one is, and only there. So rows that agree in all repaired texts keep
    their order without the other texts and the marks of NULL.
    """
    return repaired.withColumn(DELIVERED, F.struct(*[F.col(f"{DELIVERED}.{c}").alias(c) for c in CONVERSIONS]))


def repair_and_load(spark: SparkSession, folder: str, as_of: str | None = None, out: str | None = None) -> DataFrame:
    """The validation job over repaired staging rows; the new final table and the columns ``repaired`` in each row.

    Fewer good invoices are sent back for a stray space, a prefix or a thousands separator. Keys and means
    are those of the repaired values. The error table has the texts as delivered; staging isn't changed.
    """
    out = out or run_folder(spark, folder, "repair")
    winners = validated_winners(with_changeable_texts(repair(read_table(spark, folder, "staged_invoices"))),
                                read_table(spark, folder, "partners"), read_table(spark, folder, "locations"),
                                as_of_of(spark, as_of))
    changed = F.array(*[F.when(F.col(c) != F.col(f"{DELIVERED}.{c}"), F.lit(c)) for c in CONVERSIONS])
    validated = replace_table(winners.select(*STAGING_COLUMNS, *[f"{c}_c" for c in CONVERSIONS], DELIVERED, "has_error",
                                             "error_message", F.array_compact(changed).alias("repaired")),
                              f"{out}/validated")
    texts = [F.col(f"{DELIVERED}.{c}" if c in CONVERSIONS else c) for c in STAGING_COLUMNS]
    replace_table(validated.where("has_error").select(*texts, "error_message"), f"{out}/error")
    return replace_table(accepted(validated, "repaired"), f"{out}/final")
