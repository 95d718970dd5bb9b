"""Exact nearest neighbours by inner product: a k-nearest-neighbour join over Voronoi cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.common import saved, table

BLOCK_ROWS = 8192
QUERY_ROWS = 65_536


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def tiles(routes: DataFrame, cells: DataFrame, block_rows: int = BLOCK_ROWS,
          query_rows: int = QUERY_ROWS) -> tuple[DataFrame, DataFrame]:
    """Queries and data by ``cell``, ``block`` of its data and ``part`` of its queries, each of bounded size.

    ``routes`` has the ``cells`` that each query is sent to. Every query of a cell meets every
    row of it in exactly one tile. Cells without queries are left out.
    """
    sent = routes.select(F.explode("cells").alias("cell"), "vec_id", "vector")

    def counts(rows, size, name):
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    shape = F.broadcast(counts(cells, block_rows, "blocks").join(counts(sent, query_rows, "parts"), "cell"))

    def share(of):
        return F.expr(f"cast(pmod(xxhash64(vec_id, vector), {of}) as int)")

    def each(of):
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    return (sent.join(shape, "cell").select("cell", each("blocks").alias("block"), share("parts").alias("part"),
                                            "vec_id", "vector"),
            cells.join(shape, "cell").select("cell", share("blocks").alias("block"), each("parts").alias("part"),
                                             "vec_id", "vector"))


def top_inner_products(vectors: DataFrame, is_query, k: int, pivots: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``values`` (arrays of whole numbers). Each vector joins
    the cell of its nearest pivot; pivots are a bounded, repeatable choice of rows. A summary
    of each cell (its radius, and how close its ``k`` + 1 innermost rows lie to the pivot)
    bounds every score between a query and the cell from both sides. A query is copied only
    to cells whose upper bound reaches its k-th best lower bound, is answered there, and the
    answers are merged. The rows of a cell and the queries sent to it are both cut into blocks
    of bounded size (:func:`tiles`), so one cell may hold any share of either.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the
    smaller ``vec_id``. NULL ids or vectors take no part, nor do rows with the query's own id.
    Vectors of different lengths are compared as if filled up with zeros.
    """
    usable = vectors.where("vec_id is not null and values is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("values").cast("array<double>").alias("values"),
        is_query.alias("asks"))
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id", "values").limit(pivots).collect()
    size = max(1, usable.agg(F.max(F.size("values"))).first()[0] or 0)
    centres = np.array([list(r["values"]) + [0.0] * (size - len(r["values"]))
                        for r in chosen] or [[0.0] * size])

    def assign(batches):
        squares = (centres * centres).sum(axis=1)
        for batch in batches:
            rows = np.zeros((batch.num_rows, size))
            for row, values in zip(rows, batch.column("values")):
                row[:len(values)] = values.values.to_numpy()
            cell = np.argmin(squares - 2 * rows @ centres.T, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("asks"), pa.array(cell.astype(np.int32)),
                 pa.array(_lengths(rows - centres[cell])), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["vec_id", "asks", "cell", "gap", "vector"])

    cells = saved(usable.mapInArrow(assign, "vec_id bigint, asks boolean, cell int, gap double, vector binary"), "cells")
    inner = cells.select("cell", "gap", F.row_number().over(Window.partitionBy("cell").orderBy("gap")).alias("n"))
    gaps = {}
    for r in inner.where(F.col("n") <= k + 1).collect():
        gaps.setdefault(r.cell, []).append(r.gap)
    radii = {r.cell: r.radius for r in cells.groupBy("cell").agg(F.max("gap").alias("radius")).collect()}
    used = sorted(radii)
    near = [(used.index(c), g) for c in used for g in gaps[c]]

    def route(batches):
        at, radius = centres[used], np.array([radii[c] for c in used])
        where, gap = np.array([c for c, _ in near]), np.array([g for _, g in near])
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column("vector"), size)
            middle, length = rows @ at.T, _lengths(rows)[:, None]
            slack = 1e-6 * (1 + np.abs(middle).max() + (length * radius).max())
            low = middle[:, where] - length * gap
            floor = np.sort(low, axis=1)[:, -(k + 1)] if low.shape[1] > k else np.full(len(rows), -np.inf)
            reached = middle + length * radius + slack >= floor[:, None]
            cell = np.array(used, np.int32)[np.nonzero(reached)[1]]
            ends = np.append(0, np.cumsum(reached.sum(axis=1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(ends, cell)],
                ["vec_id", "vector", "cells"])

    def answer(queries: pa.Table, data: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if queries.num_rows and data.num_rows:
            order = np.argsort(data["vec_id"].to_numpy(), kind="stable")
            ids, rows = data["vec_id"].to_numpy()[order], _matrix(data["vector"], size)[order]
            found = []
            for part in queries.to_batches(max_chunksize=256):
                asked = part.column("vec_id").to_numpy()
                scores = _matrix(part.column("vector"), size) @ rows.T
                scores[asked[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(scores, best, axis=1)
                keep = np.isfinite(top)
                found.append((np.broadcast_to(asked[:, None], top.shape)[keep], ids[best][keep],
                              top[keep].astype(np.int64)))
            out = [np.concatenate(x) for x in zip(*found)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))

    routes = saved(cells.where("asks").dropDuplicates(["vec_id", "vector"]).select("vec_id", "vector").mapInArrow(
        route, "vec_id bigint, vector binary, cells array<int>"), "routes")
    asked, data = tiles(routes, cells)
    tile = ["cell", "block", "part"]
    answers = asked.groupBy(*tile).cogroup(data.groupBy(*tile)).applyInArrow(
        answer, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners, by inner product of 1/256 steps, of each ``embeddings`` row whose id 50 divides."""
    vectors = table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(vectors.where(finite).select("vec_id", steps.alias("values")),
                              is_query=F.col("vec_id") % 50 == 0, k=5)
