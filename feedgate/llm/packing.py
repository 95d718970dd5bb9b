"""Pack documents into training sequences of several permitted lengths with little padding."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.common import saved, slices, table
from feedgate.llm.tokens import BYTE_BPE, TEXT_BYTES, encoder, ship_vocabulary, vocabulary_path

CAPACITIES = (512, 1024, 2048, 4096, 8192)
GROUP_DOCUMENTS = 20_000
PACKED = ("doc_id", "piece", "piece_start", "n_tokens", "bin_id", "bin_start", "capacity")


def sequence_cost(length: int) -> float:
    """Relative cost of training on a sequence: a fixed part, its tokens, and attention over them."""
    return 64 + length + length * length / 32768


def best_fit(sizes: Sequence[int], capacities: Sequence[int],
             cost: Callable[[int], float] = sequence_cost) -> tuple[list[tuple[int, int]], list[int]]:
    """Place items of 1 to max(``capacities``) tokens; returns (bin, start) of each and the length of each bin.

    Largest items go first, each into the open bin with the least room that still takes
    it. Where none does, a bin opens with the length that costs least for each token it
    can expect to hold, given what is still to be placed. At the end every bin shrinks to
    the smallest permitted length that holds its contents.
    """
    capacities = sorted(capacities)
    places, used, lengths = [(0, 0)] * len(sizes), [], []
    rooms: list[int] = []
    by_room: dict[int, list[int]] = {}
    left = sum(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            bin_ = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: cost(c) / min(c, left))
            bin_ = len(used)
            used.append(0)
        places[item] = (bin_, used[bin_])
        used[bin_] += size
        left -= size
        room -= size
        if room:
            if room not in by_room:
                insort(rooms, room)
            by_room.setdefault(room, []).append(bin_)
    lengths = [capacities[bisect_left(capacities, n)] for n in used]
    return places, lengths


def pack_documents(documents: DataFrame, vocabulary: str, capacities: Sequence[int] = CAPACITIES,
                   group_documents: int = GROUP_DOCUMENTS, place: str | None = None) -> DataFrame:
    """Assign every token of every document, and one end token each, to a training sequence.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``piece_start`` and
    ``n_tokens`` (its tokens within the document), ``bin_id`` (the sequence), ``bin_start``
    (its place there) and ``capacity`` (the length of the sequence). Documents longer than
    the largest of ``capacities`` are cut into pieces of that size and a rest; others stay
    whole. NULL and empty texts are their end token alone.

    Neighbouring documents, about ``group_documents`` at a time, are packed together, so
    memory does not depend on the size of the table. Sequences of a group are numbered by the
    earliest document they hold. Spark reads the files of a table in any order, so documents
    whose order matters need a column ``place`` to sort by: ``bin_id`` then follows it over
    the whole table. Only token counts are sorted, not texts. Without ``place``, documents are
    packed where they are read. ``vocabulary`` is a byte-level tokenizer file.
    """
    source = documents.select("doc_id", "text", *([F.col(place).alias("place")] if place else []))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema if f.name != "text"}
    name = ship_vocabulary(documents.sparkSession, vocabulary)
    largest = max(capacities)

    def count(batches):
        for part in slices(batches, limit=TEXT_BYTES):
            sizes = pa.array([len(x) // 4 + 1 for x in encoder(name).encode(part.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays([*map(part.column, kinds), sizes], [*kinds, "size"])

    def run(batches):
        first_bin = TaskContext.get().partitionId() << 33
        ids, sizes = [], []

        def packed():
            nonlocal first_bin
            pieces = [(i, k, start, min(largest, n - start)) for i, n in zip(ids, sizes)
                      for k, start in enumerate(range(0, n, largest))]
            places, lengths = best_fit([p[3] for p in pieces], capacities)
            number = {b: first_bin + n for n, b in enumerate(dict.fromkeys(b for b, _ in places))}
            rows = [(*p, number[b], at, lengths[b]) for p, (b, at) in zip(pieces, places)]
            first_bin += len(lengths)
            types = [id_type, *[pa.int64()] * 6]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], PACKED)

        for part in batches:
            id_type = part.column("doc_id").type
            ids += part.column("doc_id").to_pylist()
            sizes += part.column("size").to_pylist()
            while len(ids) >= group_documents:
                rest = ids[group_documents:], sizes[group_documents:]
                del ids[group_documents:], sizes[group_documents:]
                yield packed()
                ids, sizes = rest
        if ids:
            yield packed()

    counted = source.mapInArrow(count, ", ".join(f"{c} {t}" for c, t in kinds.items()) + ", size bigint")
    if place:
        counted = saved(counted, "token-counts")
        groups = counted.count() // group_documents + 1
        counted = counted.repartitionByRange(groups, "place", "doc_id").sortWithinPartitions("place", "doc_id")
    return counted.select("doc_id", "size").mapInArrow(
        run, f"doc_id {kinds['doc_id']}, " + ", ".join(f"{c} bigint" for c in PACKED[1:]))


def packed_sequences(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Pack all of ``documents`` into sequences of 512 to 8,192 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary_path(BYTE_BPE, vocabularies))
