"""The most similar known texts for unknown ones, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pieces(texts: DataFrame, text: str, distance: int, shifts: int) -> DataFrame:
    """``texts`` with the pieces by which two texts within ``distance`` edits meet.

    A known text of ``size`` code points is cut into ``distance + 1`` pieces. Each edit spoils at most one,
    so one of them stands in the other text, too, moved by at most ``distance`` places.
    """
    size = F.char_length(text)
    sizes = F.sequence(F.greatest(size - shifts, F.lit(1)), size + shifts)
    start = F.floor(F.col("part") * F.col("size") / (distance + 1))
    length = F.floor((F.col("part") + 1) * F.col("size") / (distance + 1)) - start
    at = start + F.col("shift")
    return texts.withColumn("size", F.explode(sizes)) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(distance)))) \
        .withColumn("shift", F.explode(F.sequence(F.lit(-shifts), F.lit(shifts)))) \
        .where((at >= 0) & (at + length <= size)) \
        .withColumn("piece", F.substring(F.col(text), (at + 1).cast("int"), length.cast("int"))).drop("shift")


def nearest_texts(unknown: DataFrame, known: DataFrame, by: list[str], max_distance: int = 3) -> DataFrame:
    """``unknown`` with the texts of ``known`` that are fewest edits away: ``distance`` and sorted ``suggestions``.

    Both have a column ``text`` (neither NULL nor empty) and the columns ``by``, which must agree (NULL with
    NULL) and with ``text`` tell the rows of ``unknown`` apart. Distance is the number of code points to insert,
    delete or replace, from 1 to ``max_distance``. Without a text that near it is NULL, and ``suggestions`` empty.

    Near texts are looked for first: the smaller the distance, the longer the pieces that must agree, and
    only texts without a result take part in the wider search. Needs a checkpoint folder.
    """
    known = known.select(*by, F.col("text").alias("candidate")).distinct()
    result = unknown.withColumns({"distance": F.lit(None).cast("int"), "suggestions": F.array().cast("array<string>")})
    result = result.checkpoint()
    for distance in range(1, max_distance + 1):
        a = _pieces(result.where("distance is null").select(*by, "text"), "text", distance, distance).alias("a")
        b = _pieces(known, "candidate", distance, 0).alias("b")
        meets = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*by, "size", "part", "piece")]
        near = a.join(b, meets).where(F.levenshtein("text", "candidate", distance) == distance) \
            .groupBy(*[f"a.{c}" for c in by], "text").agg(F.array_sort(F.collect_set("candidate")).alias("found")).alias("n")
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in (*by, "text")]
        result = result.alias("r").join(near, same, "left").select(
            *[f"r.{c}" for c in unknown.columns],
            F.coalesce("distance", F.when(F.col("found").isNotNull(), distance)).alias("distance"),
            F.coalesce("found", "suggestions").alias("suggestions")).checkpoint()
    return result
