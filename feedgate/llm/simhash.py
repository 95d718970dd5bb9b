"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.common import saved, slices, table, text_bytes
from feedgate.llm.components import connected_components

SEED = 42
STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text (see :func:`near_duplicates`)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    firsts, lasts = starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        hashes = [digest(joined[i:j], SEED) for i, j in zip(firsts[at:at + STEP], lasts[at:at + STEP])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fp`` (64-bit SimHash) of every row, NULL text read as empty."""
    source = documents.select("doc_id", text_bytes())
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for part in slices(batches):
            fps = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return source.mapInArrow(run, f"doc_id {kind}, fp bigint")


# Anchors are the words of the [63, 57] Hamming code with one free bit added: bit
# position p (0 to 63) has the check value p, and a fingerprint is an anchor when the
# check values of its set bits cancel out. Flipping the one bit that the remaining
# check value names leads to the nearest anchor, so the covering radius is 1.
CHECK_MASKS = [sum(1 << p for p in range(64) if p >> k & 1) for k in range(6)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def with_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """Replicate each fingerprint ``fp`` to every anchor at which a partner can meet it.

    Two fingerprints at most ``max_bits`` apart share a midpoint within half of
    that of both, and the midpoint lies within the covering radius of its anchor.
    So each fingerprint goes to the anchors of all points within half the
    threshold: 33 copies for a threshold of 1 or 2. All members of an anchor lie
    within the covering radius plus half the threshold of it, which bounds their
    number (2,081 for a threshold of 2) whatever the size of the table.
    """
    masks = [sum(1 << p for p in at) for size in range((max_bits + 1) // 2 + 1)
             for at in combinations(range(64), size)]
    checks = [sum(((m & c).bit_count() & 1) << k for k, c in enumerate(CHECK_MASKS)) for m in masks]
    points = ", ".join(f"struct(cast('{_signed(m)}' as bigint) as bits, {c} as checks)"
                       for m, c in zip(masks, checks))
    own = " + ".join(f"shiftleft(bit_count(fp & cast('{_signed(c)}' as bigint)) & 1, {k})"
                     for k, c in enumerate(CHECK_MASKS))
    anchors = F.expr(f"array_distinct(transform(array({points}), "
                     "p -> fp ^ p.bits ^ (shiftleft(1L, checks ^ p.checks) & -2L)))")
    return prints.select("fp", F.expr(own).alias("checks")).select("fp", F.explode(anchors).alias("anchor"))


def spanning_links(members: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that join the members of one anchor just as all their links within ``max_bits`` would."""
    if len(members) == 2:
        a, b = members
        return [(a, b)] if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits else []
    left, found = np.array(members, np.int64).view(np.uint64), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            queue.extend(left[near])
            found += [(int(at.view(np.int64)), int(x)) for x in left[near].view(np.int64)]
            left = left[~near]
    return found


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``max_bits`` of each other."""
    groups = (with_anchors(prints, max_bits).groupBy("anchor").agg(F.collect_list("fp").alias("members"))
              .where(F.size("members") > 1).select("members"))

    def compare(batches):
        for batch in batches:
            found = {tuple(sorted(x)) for m in batch.column("members").to_pylist()
                     for x in spanning_links(m, max_bits)}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)],
                                             ["a", "b"])

    return groups.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked at ``max_bits`` or fewer differing bits.

    Texts have A-Z lower-cased and are cut into words at ASCII white space. A
    fingerprint bit is set when more than half of the XXH64 values (seed 42) of
    the text's shingles of ``shingle_words`` words set it, repeated shingles
    counting each time. A shorter text is one shingle; an empty or NULL text has
    the fingerprint zero and is linked like any other.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links. Rows with a NULL
    ``doc_id`` take part but never name a component. Other columns are ignored.

    Copies meet in a count per fingerprint before any comparison, and only
    different fingerprints are compared, so large groups of copies cost nothing.
    """
    docs = saved(fingerprints(documents, shingle_words), "fingerprints")
    prints = saved(docs.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "prints")
    stars = connected_components(links(prints, max_bits), "a", "b")
    joined = prints.join(stars, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    heads = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.join(heads, "root").select("fp", "component_id")
    return docs.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates: that of the smallest ``doc_id``.

    Of rows that share an id one stays. Rows without an id can't be told apart and all stay.
    """
    heads = (near_duplicates(documents, shingle_words, max_bits).where("doc_id = component_id")
             .select("doc_id").distinct())
    kept = documents.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all of ``documents`` by fingerprints of 3-word shingles at 2 or fewer differing bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
