"""Join helpers for lookups; Spark picks broadcast or shuffled joins by the size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_known(rows: DataFrame, keys: DataFrame, on: list[str], flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the row's ``on`` values occur in ``keys``.

    ``keys`` must already be distinct on ``on`` so the join cannot multiply rows.
    Rows with a NULL in any ``on`` column are never known.
    """
    marked = keys.select(*on).withColumn(flag, F.lit(True))
    return rows.join(marked, on=on, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
