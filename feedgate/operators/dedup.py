"""Latest row per invoice key.

Rows share a key when their invoice numbers convert to the same integer, or
fold to the same text; all NULL invoice numbers share the NULL key. Within a
key the newest converted date wins, unconvertible dates last, ties broken by
the seven staging texts ascending (NULL last), so the winner does not depend
on input order or partitioning.

The winner is found with ``min`` over an ordering struct in a grouped
aggregate instead of ``row_number`` over a window: the aggregate combines
map-side, so a key that holds a large share of all rows (the NULL key, or a
resent invoice) sends one partial row per task to the shuffle instead of all
of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.casts import canonical_key
from feedgate.operators.rules import DAY_FIRST, STAGING_COLUMNS, invoice_date

ROW_ID = "_row_id"

# Optional staging column: the texts as delivered, where the staging columns hold repaired ones.
DELIVERED = "delivered"


def with_row_id(staging: DataFrame) -> DataFrame:
    """Tag rows with an id that is unique within one scan of the input.

    Identical rows are otherwise indistinguishable; the id lets exactly one
    copy of a winner win while its repeats are superseded.
    """
    return staging.withColumn(ROW_ID, F.monotonically_increasing_id())


DT = "_dt"
KEY = "key"


def with_rank_inputs(staging: DataFrame) -> DataFrame:
    """Add the key and the converted date once, so the ranking reuses them."""
    return staging.withColumns({KEY: canonical_key("invoice_no"), DT: invoice_date(staging)})


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session time zone."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    second = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * 86_400_000_000 + F.hour(ts).cast("long") * 3_600_000_000 \
        + F.minute(ts).cast("long") * 60_000_000 + second


def text_order() -> list[Column]:
    """Struct fields that order rows by the seven staging texts, ascending, NULL last."""
    return [f for i, c in enumerate(STAGING_COLUMNS) for f in (F.col(c).isNull().alias(f"o{i}_null"), F.col(c))]


def ranking(*carried: str) -> Column:
    """Ordering struct whose minimum is the winner of a key (expects ``with_rank_inputs``).

    It carries the staging texts and the columns named in ``carried``.
    """
    dt = F.col(DT)
    return F.struct(dt.isNull().alias("o_dt_null"), (-epoch_micros(dt)).alias("o_dt"), *text_order(), *carried)


def latest_per_key(staging: DataFrame, with_id: bool = False) -> DataFrame:
    """One row per key: ``key``, the winner's seven staging texts and ``n_rows``.

    With ``with_id`` the input must carry ``_row_id`` (``with_row_id``) and the
    winner's id is returned too, as are its ``day_first`` and ``delivered`` where the input
    has them. Rows equal but for ``delivered`` are ranked by it.
    """
    carried = [c for c in (DELIVERED, DAY_FIRST, ROW_ID) if c in staging.columns and (with_id or c != ROW_ID)]
    best = with_rank_inputs(staging).groupBy(KEY).agg(
        F.min(ranking(*carried)).alias("_w"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return best.select(KEY, *[F.col(f"_w.{c}").alias(c) for c in STAGING_COLUMNS], "n_rows",
                       *[F.col(f"_w.{c}").alias(c) for c in carried])


def superseded_rows(staging: DataFrame) -> DataFrame:
    """Every staging row except its key's winner, repeats kept, with its ``key``.

    The winners' row ids are anti-joined on the unique row id, so the shuffle
    is even however the rows spread over keys.
    """
    tagged = with_row_id(staging)
    winners = latest_per_key(tagged, with_id=True).select(ROW_ID)
    losers = tagged.join(winners, on=ROW_ID, how="left_anti")
    return losers.select(canonical_key("invoice_no").alias(KEY), *STAGING_COLUMNS)
