"""Exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRID = 64
MOST_SORTED = 1_000_000


def exact_medians(values: DataFrame, by: list[str], value: str, most: int = MOST_SORTED) -> DataFrame:
    """The exact median ``typical`` of ``value`` in each group: the middle one, or the mean of the two middle ones.

    No group is brought into one task. While the range that holds a group's middle has more than
    ``most`` values, approximate quantiles suggest a range about a fifteenth as full, and exact
    counts show that the middle is inside. Only the different values of the last range are
    sorted. Needs a checkpoint folder; NULL values don't count, and neither group column may be NULL.
    """
    values = values.where(F.col(value).isNotNull())
    ranges = values.groupBy(*by).agg(
        F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")) \
        .withColumns({"below": F.lit(0).cast("long"), "inside": F.col("n"), "narrower": F.lit(True)}).checkpoint()
    middles = (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    held = F.col(value).between(F.col("low"), F.col("high"))
    while True:
        wide = ranges.where((F.col("inside") > most) & (F.col("low") < F.col("high")) & F.col("narrower"))
        if wide.isEmpty():
            break
        near = values.join(wide, by).where(held)
        quantiles = near.groupBy(*by).agg(
            F.percentile_approx(value, [i / GRID for i in range(GRID + 1)], F.lit(10_000)).alias("q"))
        first, last = [(m - F.col("below")) / F.col("inside") * GRID for m in middles]
        guess = wide.join(quantiles, by).select(
            *by, F.get("q", F.greatest(F.floor(first) - 1, F.lit(0)).cast("int")).alias("from"),
            F.get("q", F.least(F.ceil(last) + 1, F.lit(GRID)).cast("int")).alias("to"))
        counted = near.join(guess, by).groupBy(*by, "from", "to").agg(
            F.count_if(F.col(value) < F.col("from")).alias("less"),
            F.count_if(F.col(value).between(F.col("from"), F.col("to"))).alias("within"))
        less = F.col("below") + F.col("less")
        found = F.coalesce((less < middles[0]) & (middles[1] <= less + F.col("within")), F.lit(False))
        ranges = ranges.join(counted, by, "left").select(
            *by, "n", F.when(found, F.col("from")).otherwise(F.col("low")).alias("low"),
            F.when(found, F.col("to")).otherwise(F.col("high")).alias("high"),
            F.when(found, less).otherwise(F.col("below")).alias("below"),
            F.when(found, F.col("within")).otherwise(F.col("inside")).alias("inside"),
            (found & (F.col("within") < F.col("inside"))).alias("narrower")).checkpoint()
    different = values.join(ranges, by).where(held).groupBy(*by, "n", "below", value).agg(F.count(F.lit(1)).alias("c"))
    upto = F.col("below") + F.sum("c").over(Window.partitionBy(*by).orderBy(value))
    lower, upper = [F.min(F.when(F.col("upto") >= m, F.col(value))) for m in middles]
    return different.withColumn("upto", upto).groupBy(*by).agg(lower.alias("a"), upper.alias("b")).select(
        *by, F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((F.col("a") + F.col("b")) / 2).alias("typical"))
