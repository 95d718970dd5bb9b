"""Interleave the documents of many sources so that every stretch holds each source's target share."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.common import saved, table

GROUP_ROWS = 1000


def schedule(blocks: dict[str, int], weights: dict[str, float] | None = None) -> Iterator[tuple[str, int, int]]:
    """The whole mix in order: (source, block of the source, slot), for ``blocks`` blocks of each source.

    All sources are thought to flow at once, each at its exact weight (by default its number
    of blocks) among those that still have text. A block is released in the slot in which its
    share of the flow starts and is due by the end of the slot in which it ends. Each slot goes
    to the released block that is due first, which meets all due times, so after any number of
    slots each source is less than one block away from the flow, however long the mix.
    Memory depends on the number of sources alone.
    """
    exact = {s: Fraction(w) for s, w in (weights or blocks).items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    # Sources in the order in which they run out.
    names = sorted(blocks, key=lambda s: (blocks[s] / exact[s], s))
    count, weight = [blocks[s] for s in names], [int(exact[s] * scale) for s in names]
    ended = list(accumulate(count, initial=0))
    flowing = [sum(weight) - w for w in accumulate(weight, initial=0)]
    phase = [0] * len(names)

    def flow(i: int, j: int) -> int:
        """Slots filled, times the weight of source ``i``, when ``j`` of its blocks have flowed."""
        k = phase[i]
        while k < len(names) and count[k] * weight[i] <= j * weight[k]:
            k += 1
        phase[i] = k
        return ended[k] * weight[i] + flowing[k] * j

    # Per source its next block: (slot of release, slot it is due by, source, block).
    waiting = [(0, -(-flow(i, 1) // weight[i]), i, 0) for i in range(len(names))]
    ready: list[tuple[int, int, int]] = []
    heapq.heapify(waiting)
    for slot in range(ended[-1]):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        _, i, j = heapq.heappop(ready)
        yield names[i], j, slot
        if j + 1 < count[i]:
            released = flow(i, j + 1) // weight[i]
            heapq.heappush(waiting, (released, -(-flow(i, j + 2) // weight[i]), i, j + 1))


def mix(documents: DataFrame, weights: dict[str, float] | None = None, block_chars: int = 20_000,
        slots: int = 10_000, flatten: float = 0.7) -> DataFrame:
    """Give every document its place in the mix: columns ``row`` (the whole input row), ``block`` and ``position``.

    Sources are cut into blocks of ``block_chars`` characters, and blocks take turns by
    :func:`schedule`. All rows stay, once each; when a source runs out, the others go on
    in their proportions. Read in order of ``position`` (documents of one block share it).

    ``weights`` maps each source to its target share of characters; by default the share
    is the source's size to the power ``flatten``, which lifts small sources. Sources
    without a weight follow after all others. A NULL source counts as the source ''.
    One task writes the schedule, ``slots`` rows at a time; it has one row per block, no texts.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("source", F.lit("")).alias("source"),
                            F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"),
                            F.xxhash64("doc_id", "text").alias("draw"))
    sizes = {r.source: r for r in rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"),
                                                            F.sum("chars").alias("chars")).collect()}
    targets = {s: max(1, r.chars) ** flatten if weights is None else weights.get(s, 0) for s, r in sizes.items()}
    positive = {s: w for s, w in targets.items() if w > 0}
    counts = {s: sizes[s].chars // block_chars + 1 for s in positive}

    def write(batches):
        for _ in batches:
            turns = schedule(counts, positive)
            while stretch := list(islice(turns, slots)):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*stretch)], ["source", "block", "position"])

    plan = saved(spark.range(0, 1, 1, 1).mapInArrow(write, "source string, block bigint, position bigint"), "mix")
    facts = spark.createDataFrame([(s, r.n // GROUP_ROWS + 1) for s, r in sizes.items()],
                                  "source string, groups bigint")

    grouped = rows.join(F.broadcast(facts), "source").withColumn("part", F.expr("pmod(draw, groups)"))
    before = (grouped.groupBy("source", "part").agg(F.sum("chars").alias("total"))
              .select("source", "part", (F.sum("total").over(Window.partitionBy("source").orderBy("part"))
                                         - F.col("total")).alias("before")))
    order = Window.partitionBy("source", "part").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (grouped.withColumn("inside", F.sum("chars").over(order) - F.col("chars")).join(before, ["source", "part"])
              .withColumn("block", F.floor((F.col("before") + F.col("inside")) / block_chars)))
    last = F.lit((1 << 62) - 1)
    return blocks.join(plan, ["source", "block"], "left").select(
        "row", "block", F.coalesce("position", last).alias("position"), "draw")


def mixed_documents(documents: DataFrame, place: str | None = None, **settings) -> DataFrame:
    """``documents`` with the same rows and columns, stored in the order of the mix (see :func:`mix`).

    Spark may read the files of a table in another order than they were written in. ``place``
    names a column to add that sorts the rows into the order of the mix again; it replaces one
    of that name.
    """
    documents = documents.drop(place) if place else documents
    added = [F.struct("position", "draw").alias(place)] if place else []
    return (mix(documents, **settings).repartitionByRange("position", "draw").sortWithinPartitions("position", "draw")
            .select("row.*", *added))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each of ``documents`` in a mix of all its sources: ``doc_id``, ``source``, ``block``, ``position``."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(documents).select("row.doc_id", "row.source", "block", "position")
