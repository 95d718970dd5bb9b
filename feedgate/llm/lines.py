"""Remove lines that many documents share, keeping one copy, by an index of sorted runs.

All of it is built from Spark's own functions. The index holds a few runs at each level: a run is a table
sorted by line hash, with one row for each line. Documents come in batches. Each batch is merged
against the runs, adds a run of its own for what it doesn't find settled there, and whenever a level
is full, its runs are merged into one of the next level. So a line is rewritten only as often as
there are levels, and a batch never rewrites the whole index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.common import saved, table

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BATCHES = 8
FANOUT = 4
# Lines that make up more than one in so many of all: there can't be more of them than this.
HOT_SHARE = 1000
HASH = ("h1", "h2")

# What line_dedup_digest returns, in DuckDB's dialect.
LINE_DEDUP_DIGEST_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(l) AS line, unnest(range(len(l))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, place, line, coalesce(doc_id <> keeper, false) AS gone FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count_if(gone)::BIGINT AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """Levels of sorted runs of line hashes.

    Batches must come in falling order of document id. The first document that a line is seen in
    is then the one that keeps it, and once ``min_documents`` hold a line it is settled: later
    batches leave it out of their runs.
    """

    def __init__(self, min_documents: int, fanout: int = FANOUT):
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*HASH).agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _write(self, run: DataFrame) -> DataFrame:
        return saved(run.sortWithinPartitions(*HASH), "line-run")

    def common(self) -> DataFrame | None:
        """Lines that ``min_documents`` or more documents hold: their hash and ``keeper``."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).where(F.col("documents") >= self.min_documents).select(*HASH, "keeper") \
            if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (hash and ``doc``) that the runs don't yet hold as settled."""
        own = lines.select(*HASH, "doc").distinct().groupBy(*HASH).agg(
            F.count(F.lit(1)).alias("documents"), F.max("doc").alias("keeper"))
        settled = self.common()
        if settled is not None:
            own = own.join(settled, list(HASH), "left_anti")
        self.levels[0].append(self._write(own))
        for k, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(self._write(self._merged(level)))
            self.levels[k] = []


def drop_common_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3,
                      batches: int = BATCHES) -> DataFrame:
    """``documents`` without the lines that ``min_documents`` or more of them share.

    Lines are equal when they are so without white space at their ends and with A to Z in lower
    case; those shorter than ``min_chars`` always stay. A shared line stays, with all its copies,
    in the document with the largest ``doc_id``. Adds ``n_lines`` (before) and ``n_dropped``;
    all other columns stay as they are, whatever their names.

    A NULL text is one empty line and comes back as ''. Rows of equal ``doc_id`` are parts of one
    document; rows without one are together the smallest document. Repeated rows all stay.
    """
    spark = documents.sparkSession
    lines = F.transform(lines_of(F.col("text")), line_key)
    hashed = F.transform(lines, lambda x: F.when(
        F.char_length(x) >= min_chars, F.struct(F.xxhash64(x).alias("h1"), F.xxhash64(F.lit(1), x).alias("h2"))))
    # One row for each long enough line; ids and hashes are all that is dealt out, by falling document id.
    found = saved(documents.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("row"),
                                   F.posexplode(hashed).alias("at", "h"))
                  .where("h is not null").select("doc", "row", "at", "h.h1", "h.h2"), "lines")
    parts = max(batches, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = found.repartitionByRange(parts, F.desc("doc"), "h1", "h2")
    batch = F.least(F.floor(F.spark_partition_id() * batches / parts), F.lit(batches - 1))
    found = saved(ranged.withColumn("batch", batch), "line-batches")

    index = LineRuns(min_documents)
    for k in range(batches):
        index.add(found.where(F.col("batch") == k))
    common = saved(index.common(), "common-lines")

    # A line may make up a large part of all. At most HOT_SHARE lines can hold one in HOT_SHARE each,
    # so those few go to every task, and only the others are shuffled to their match.
    per_line = found.groupBy(*HASH).agg(F.count(F.lit(1)).alias("copies"))
    most = found.count() / HOT_SHARE
    hot = F.broadcast(saved(common.join(per_line.where(F.col("copies") > most), list(HASH), "left_semi"), "hot-lines"))
    rare = common.join(hot, list(HASH), "left_anti")
    dropped = (found.join(hot, list(HASH)).select("doc", "row", "at", "keeper")
               .union(found.join(hot, list(HASH), "left_anti").join(rare, list(HASH))
                      .select("doc", "row", "at", "keeper"))
               .where("not doc <=> keeper"))
    places = dropped.groupBy("doc", "row").agg(F.sort_array(F.collect_set("at")).alias("places"))

    # Which lines go, as one flag for each up to the last of them, so that each is looked up in one step.
    stays_between = F.transform("places", lambda p, i: p - F.when(i > 0, F.get("places", i - 1)).otherwise(-1) - 1)
    flags = F.flatten(F.transform(stays_between, lambda n: F.concat(
        F.array_repeat(F.lit(False), n), F.array(F.lit(True)))))
    places = places.select("doc", "row", flags.alias("gone"))

    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("d"),
                              F.xxhash64("text").alias("hash"))
    joined = packed.join(places, F.col("d.doc_id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("row")), "left")
    split = lines_of(F.col("d.text"))
    kept = F.when(F.col("gone").isNull(), split).otherwise(
        F.filter(split, lambda x, i: ~F.coalesce(F.get("gone", i), F.lit(False))))
    n_lines = F.size(split).cast("long")
    return joined.select(
        *[(F.array_join(kept, "\n") if c == "text" else F.col(f"d.`{c}`")).alias(c)
          for c in documents.columns if c not in ("n_lines", "n_dropped")],
        n_lines.alias("n_lines"), (n_lines - F.size(kept)).cast("long").alias("n_dropped"))


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without lines of 20 characters or more that three of them share, as digests."""
    kept = drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
