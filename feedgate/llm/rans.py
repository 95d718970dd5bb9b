"""Token ids of a corpus in compact binary blocks: interleaved range asymmetric numeral coding.

A corpus is a folder of two Parquet tables. ``frequencies`` holds the shared static
table: each token id and its share of 2^20 slots. ``blocks`` holds the ids of successive
documents, in ascending ``doc_id`` order: ``part`` and ``block`` (their order),
``doc_ids`` and ``doc_tokens`` (the documents in the block and their lengths),
``payload`` (the coded ids) and ``checkpoints``. Token i of a block belongs to lane
i mod ``lanes``. Each checkpoint gives the lane states, the place in the payload and
the CRC-32 of the ids from there to the next, so blocks, and stretches of one block,
can be decoded on their own and in parallel.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.common import saved, slices, table
from feedgate.llm.tokens import BYTE_BPE, TEXT_BYTES, encoder, ship_vocabulary, vocabulary_path
from feedgate.workspace import workspace

SLOT_BITS = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MOST_LANES = 1024
STRETCH_STEPS = 256
BLOCK_TOKENS = 1 << 19
CHECKPOINT = pa.struct([("word", pa.int64()), ("crc32", pa.int64()), ("states", pa.binary())])
BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("doc_tokens", pa.list_(pa.int64())), ("lanes", pa.int32()), ("payload", pa.binary()),
                    ("checkpoints", pa.list_(CHECKPOINT))])
BLOCKS_SQL = ("part int, block int, doc_ids array<bigint>, doc_tokens array<bigint>, lanes int, payload binary, "
              "checkpoints array<struct<word: bigint, crc32: bigint, states: binary>>")


class Code:
    """The static table as arrays: slots per token, first slot per token, token per slot."""

    def __init__(self, tokens: np.ndarray, slots: np.ndarray):
        size = int(tokens.max()) + 1 if len(tokens) else 1
        self.width = np.zeros(size, np.uint64)
        self.width[tokens] = slots
        self.first = np.cumsum(self.width) - self.width
        self.token = np.repeat(np.arange(size, dtype=np.uint32), self.width.astype(np.int64))


def shares(counts: np.ndarray) -> np.ndarray:
    """Deal the 2^20 slots out in proportion to ``counts``, at least one to each token."""
    total = 1 << SLOT_BITS
    if not len(counts):
        return counts.astype(np.int64)
    spare = total - len(counts)
    exact = counts / counts.sum() * spare
    slots = np.floor(exact).astype(np.int64)
    slots[np.argsort(slots - exact, kind="stable")[:spare - slots.sum()]] += 1
    return slots + 1


def encode(ids: np.ndarray, code: Code) -> tuple[int, bytes, list[dict]]:
    """Lanes, payload and checkpoints of one block of token ids."""
    lanes = min(MOST_LANES, max(1, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    states, words, count = np.full(lanes, LOW), [], 0
    width, first, bits = code.width[ids], code.first[ids], np.uint64(SLOT_BITS)
    limit, marks = width << np.uint64(63 - SLOT_BITS), []
    for step in range(steps - 1, -1, -1):
        a, b = step * lanes, min(len(ids), (step + 1) * lanes)
        x, w = states[:b - a], width[a:b]
        full = x >= limit[a:b]
        words.append(x[full].astype("<u4"))
        count += len(words[-1])
        x = np.where(full, x >> WORD, x)
        quotient = x // w
        states[:b - a] = (quotient << bits) + (x - quotient * w) + first[a:b]
        if step % STRETCH_STEPS == 0:
            marks.append((count, step, states.astype("<u8").tobytes()))
    checkpoints = [{"word": count - at, "crc32": zlib.crc32(
        ids[step * lanes:(step + STRETCH_STEPS) * lanes].astype("<u4").tobytes()), "states": state}
        for at, step, state in reversed(marks)]
    return lanes, b"".join(w.tobytes() for w in reversed(words)), checkpoints


def decode(n: int, lanes: int, payload: bytes, checkpoints: list[dict], code: Code) -> np.ndarray:
    """The ``n`` token ids of a block, each stretch from its own checkpoint; ValueError on damage."""
    words, out = np.frombuffer(payload, "<u4").astype(np.uint64), np.zeros(n, "<u4")
    mask, bits = np.uint64((1 << SLOT_BITS) - 1), np.uint64(SLOT_BITS)
    for k, mark in enumerate(checkpoints):
        states, at = np.frombuffer(mark["states"], "<u8").astype(np.uint64), mark["word"]
        start, end = k * STRETCH_STEPS * lanes, min(n, (k + 1) * STRETCH_STEPS * lanes)
        for a in range(start, end, lanes):
            x = states[:min(lanes, end - a)]
            slot = x & mask
            token = code.token[slot]
            out[a:a + len(x)] = token
            x = code.width[token] * (x >> bits) + slot - code.first[token]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << WORD) | words[at:at + len(low)]
            at += len(low)
            states[:len(x)] = x
        if zlib.crc32(out[start:end].tobytes()) != mark["crc32"]:
            raise ValueError("damaged block: checksum differs")
    return out


def _blocks_of_ids(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """The ids of successive documents in blocks, as two tables of halves: the high one is mostly zeros."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        part, block, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close():
            halves = np.frombuffer(b"".join(texts), "<u2").reshape(-1, 2)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                *(pa.array([halves[:, k].tobytes()], pa.binary()) for k in (0, 1))],
                ["part", "block", "doc_ids", "doc_tokens", "low", "high"])

        for rows in slices(batches, limit=TEXT_BYTES):
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder(vocabulary).encode(rows.column("text"))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= BLOCK_TOKENS:
                    yield close()
                    doc_ids, texts, size, block = [], [], 0, block + 1
        if texts:
            yield close()

    ordered = (documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    return ordered.select("doc_id", "text").mapInArrow(
        run, "part int, block int, doc_ids array<bigint>, doc_tokens array<bigint>, low binary, high binary")


def _joined(row: dict) -> np.ndarray:
    low, high = (np.frombuffer(row[k], "<u2").astype(np.uint32) for k in ("low", "high"))
    return low | high << np.uint32(16)


def _rows(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def write_corpus(documents: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text and write the corpus folder ``path`` (see the module's description).

    ``vocabulary`` is the path of a byte-level tokenizer file on the driver. ``end_id``
    closes each document. NULL texts count as empty. Rows with equal ids all stay, next
    to each other. Frequencies are counted over all documents before any is coded.
    """
    spark = documents.sparkSession
    plain = saved(_blocks_of_ids(documents, ship_vocabulary(spark, vocabulary), end_id), "ids")

    def count(batches):
        totals = np.zeros(0, np.int64)
        for row in _rows(batches):
            found = np.bincount(_joined(row), minlength=len(totals))
            found[:len(totals)] += totals
            totals = found
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["token", "times"])

    counts = (plain.select("low", "high").mapInArrow(count, "token bigint, times bigint")
              .groupBy("token").agg(F.sum("times").alias("times")).orderBy("token").toPandas())
    counts["slots"] = shares(counts["times"].to_numpy())
    spark.createDataFrame(counts, "token bigint, times bigint, slots bigint").coalesce(1).write.parquet(
        f"{path}/frequencies")
    code = spark.sparkContext.broadcast((counts["token"].to_numpy(), counts["slots"].to_numpy()))

    def pack(batches):
        table_ = Code(*code.value)
        for row in _rows(batches):
            lanes, payload, checkpoints = encode(_joined(row), table_)
            kept = {k: row[k] for k in ("part", "block", "doc_ids", "doc_tokens")}
            yield pa.RecordBatch.from_pylist(
                [kept | {"lanes": lanes, "payload": payload, "checkpoints": checkpoints}], BLOCKS)

    plain.mapInArrow(pack, BLOCKS_SQL).write.option("compression", "none").parquet(f"{path}/blocks")


def read_corpus(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode a corpus folder: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked, ``ids``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken over the ids
    as little-endian unsigned 32-bit integers.
    """
    table_ = spark.read.parquet(f"{path}/frequencies").orderBy("token").toPandas()
    code = spark.sparkContext.broadcast((table_["token"].to_numpy(), table_["slots"].to_numpy()))
    blocks = spark.read.schema(BLOCKS_SQL).parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.expr("aggregate(doc_tokens, 0L, (a, x) -> a + x)").alias("n"))
    before = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = sizes.select("part", "block", (F.sum("n").over(
        Window.partitionBy("part").orderBy("block")) - F.col("n")).alias("block_start"))
    starts = inside.join(before, "part").select("part", "block", (
        F.col("part_start") + F.col("block_start")).alias("start"))

    def unpack(batches):
        table_ = Code(*code.value)
        for row in _rows(batches):
            ends = np.cumsum(row["doc_tokens"])
            ids = decode(int(ends[-1]), row["lanes"], row["payload"], row["checkpoints"], table_)
            texts = np.split(ids, ends[:-1])
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["doc_tokens"]),
                       pa.array(row["doc_tokens"], pa.int64()),
                       pa.array([zlib.crc32(t.tobytes()) for t in texts], pa.int64())]
            names = ["doc_id", "start", "n_tokens", "ids_crc32"]
            if with_ids:
                columns.append(pa.array([t.astype(np.int64) for t in texts], pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids)


def token_corpus(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` (end id 2) to a new corpus folder on shared storage and read it back."""
    path = workspace(spark, "llm", f"corpus-{uuid.uuid4().hex}")
    write_corpus(table(spark, folder, "documents"), path, vocabulary_path(BYTE_BPE, vocabularies), end_id=2)
    return read_corpus(spark, path)
