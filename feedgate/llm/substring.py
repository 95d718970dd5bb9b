"""Passages that occur more than once in a corpus, found by factoring each text against all others."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedgate.llm.common import mix64, saved, slices, table, text_bytes
from feedgate.llm.words import Words

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE = 1 << 20
WORD = re.compile(rb"[^ \t-\r]+")


def _sliding(extreme, values: np.ndarray, span: int) -> np.ndarray:
    """The ``extreme`` (np.minimum or np.maximum) of each ``span`` neighbouring values."""
    if len(values) < span:
        return values[:0]
    width = 1
    while width * 2 <= span:
        values = extreme(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return extreme(values[:len(values) - rest], values[rest:]) if rest else values


def window_seeds(words: Words, window: int, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest code of ``seed_words`` successive words in each window.

    Returns the codes of all such runs, the seed of each window start, and which of
    those windows lie within one text. Equal windows have equal seeds.
    """
    codes, owner = words.grams(seed_words), words.owners()
    smallest = _sliding(np.minimum, codes, window - seed_words + 1)
    count = len(smallest)
    return codes, smallest, owner[:count] == owner[len(owner) - count:]


def text_seeds(words: Words, window: int, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different seeds of each text: text number, code, and whether it stands at two places."""
    codes, smallest, inside = window_seeds(words, window, seed_words)
    span = window - seed_words
    padded = np.zeros(len(smallest) + 2 * span, np.uint64)
    padded[span:span + len(smallest)] = np.where(inside, smallest, np.uint64(0))
    at = np.flatnonzero(codes == _sliding(np.maximum, padded, span + 1)) if len(smallest) else np.zeros(0, int)
    owner, code = words.owners()[at], codes[at]
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(code)))
    return owner[new], code[new], times > 1


def factors(starts: np.ndarray, shifts: np.ndarray, window: int) -> list[dict]:
    """Greedy factors of a text, from the starts of its repeated windows and how far on each is found in the reference.

    A factor grows word by word while the next window is found at the next place of the
    reference, so its source holds it as one passage. A new one begins where that ends; windows
    across the boundary are looked up like all others, so factors overlap there and miss nothing.
    """
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts, shifts = starts[order], shifts[order]
    cut = np.flatnonzero((np.diff(starts) != 1) | (np.diff(shifts) != 0)) + 1
    return [{"start": int(starts[a]), "length": int(starts[b - 1] - starts[a]) + window, "source": int(starts[a] + shifts[a])}
            for a, b in zip([0, *cut], [*cut, len(starts)])]


def without(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The text without the words of ``spans``, its number of words, and how many were removed."""
    starts = [m.start() for m in WORD.finditer(text)]
    change = np.zeros(len(starts) + 1, np.int64)
    for s in spans:
        change[s["start"]] += 1
        change[s["start"] + s["length"]] -= 1
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    places = [*starts, len(text)]
    kept, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(text[at:places[a]])
        at = places[b]
    return b"".join([*kept, text[at:]]), len(starts), int(gone.sum())


def _zipped(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text`` compressed, for texts that are about to be shuffled."""
    def run(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        for part in slices(batches):
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array(map(pack, part.column(at).to_pylist()), pa.binary()))

    return rows.mapInArrow(run, rows.schema)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text_id``: where each text begins in the reference, each partition being a block of it.

    Texts take up as many places as they have bytes (``size``), and one more, so the words of no two share a place.
    """
    def run(batches):
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column("size").to_numpy().astype(np.int64) + 1
                ends = at + np.cumsum(sizes)
                at = int(ends[-1])
                yield batch.append_column("text_id", pa.array(ends - sizes))

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("text_id", LongType())]))


def _unzipped(column: pa.Array) -> pa.Array:
    return pa.array(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()), pa.binary())


def repeated_passages(documents: DataFrame, window: int = 35, seed_words: int = 8) -> DataFrame:
    """Factor every text against all texts and cut out what occurs more than once.

    Words are runs of characters other than ASCII white space. A window is
    ``window`` successive words of one text; every word covered by a window that
    also starts anywhere else, in the same text or another, is removed, the first
    occurrence included. NULL counts as an empty text.

    Returns one row per different text (again for rows that repeat id and text): ``key1``, ``key2`` (its hashes, as made by
    :func:`text_keys`), ``text_id``, ``n_words``, ``n_removed``, ``kept`` (the text
    left) and ``spans``: the factors, each with its first word, length in words and
    ``source``, the place where it was found (NULL for a text that has copies and goes whole):
    word ``i`` of a text is at ``text_id + i``, and each text's places lie before the next ``text_id``.

    The reference that texts are factored against is spread over the cluster as an
    index of windows. To keep it small, only windows whose seed (their smallest run
    of ``seed_words`` words) occurs twice are entered: all others are unique. A window is found at
    the first place that holds it, or at the last one if it is the first itself.
    """
    docs = documents.select("doc_id", *text_keys(), text_bytes()).withColumn("size", F.length("text"))
    copies = docs.groupBy("key1", "key2").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))

    def find_seeds(batches):
        for part in slices(batches, limit=SLICE):
            owner, code, twice = text_seeds(Words(part.column("text")), window, seed_words)
            keys = part.column("key1").take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), keys, pa.array(twice)],
                                             ["seed", "key1", "twice"])

    seeds = saved(docs.select("key1", "text").mapInArrow(find_seeds, "seed bigint, key1 bigint, twice boolean"),
                  "seeds")
    shared = (seeds.groupBy("seed").agg(F.min("key1").alias("low"), F.max("key1").alias("high"),
                                        F.max("twice").alias("twice"))
              .where("low != high or twice").select("seed"))
    hits = seeds.join(shared, "seed", "left_semi").groupBy("key1").agg(F.collect_set("seed").alias("seeds"))
    wanted = copies.join(hits, "key1", "left")

    one_each = _zipped(docs).alias("d").join(
        wanted.alias("w"), (F.col("d.key1") == F.col("w.key1")) & (F.col("d.key2") == F.col("w.key2"))
        & F.col("d.doc_id").eqNullSafe(F.col("first_id")))
    texts = saved(_placed(one_each.select("d.key1", "d.key2", "copies", "seeds", "size", "text")), "texts")

    def find_windows(batches):
        for part in slices(batches, "size", SLICE):
            words = Words(_unzipped(part.column("text")))
            _, smallest, inside = window_seeds(words, window, seed_words)
            known = part.column("seeds").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            at = np.flatnonzero(inside & np.isin(smallest, known))
            owner = words.owners()[at]
            code = words.grams(window)[at]
            check = mix64(code ^ smallest[at]).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), pa.array(check), part.column("text_id").take(pa.array(owner)),
                 pa.array((at - words.bounds[owner]).astype(np.int32))], ["code", "check", "text_id", "start"])

    windows = saved(texts.where("seeds is not null").select("text_id", "seeds", "size", "text").mapInArrow(
        find_windows, "code bigint, check int, text_id bigint, start int"), "windows")
    place = F.col("text_id") + F.col("start")
    index = (windows.groupBy("code", "check")
             .agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high"))
    # the shift is the same all along a factor, so the lists compress well on their way
    found = (windows.join(index, ["code", "check"])
             .withColumn("shift", F.when(place == F.col("low"), F.col("high")).otherwise(F.col("low")) - F.col("start"))
             .groupBy("text_id").agg(F.collect_list(F.struct("start", "shift")).alias("places")))

    schema = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("text_id", pa.int64()), ("n_words", pa.int64()),
                        ("n_removed", pa.int64()), ("kept", pa.string()), ("spans", pa.list_(pa.struct(
                            [("start", pa.int32()), ("length", pa.int32()), ("source", pa.int64())])))])

    def cut(batches):
        for part in slices(batches, "size", 2 * SLICE):
            rows = part.drop_columns(["places", "size", "text"]).to_pylist()
            for row, text, places in zip(rows, _unzipped(part.column("text")).to_pylist(), part.column("places")):
                spans = []
                if row.pop("copies") > 1:
                    n = len(text.split())
                    spans = [{"start": 0, "length": n, "source": None}] if n >= window else []
                elif places.is_valid:
                    spans = factors(*(places.values.field(i).to_numpy() for i in (0, 1)), window)
                row["kept"], row["n_words"], row["n_removed"] = without(text, spans)
                row["kept"], row["spans"] = row["kept"].decode("utf-8", "replace"), spans
            yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.drop("seeds").join(found, "text_id", "left").mapInArrow(
        cut, "key1 bigint, key2 bigint, text_id bigint, n_words bigint, n_removed bigint, kept string, "
             "spans array<struct<start: int, length: int, source: bigint>>")


def text_keys() -> list:
    """Two independent 64-bit hashes of ``text``, together the identity of a text."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit("second"), text).alias("key2")]


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """``documents`` with every repeated passage cut out of ``text``; all rows and columns stay.

    ``n_chars`` is counted anew where the table has it; a NULL text comes back empty.
    """
    kept = repeated_passages(documents, window).select("key1", "key2", "kept").dropDuplicates(["key1", "key2"])
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    columns = [changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in documents.columns]
    others = F.struct(F.lit(0).alias("text"), *[F.col(f"`{c}`") for c in documents.columns if c not in changed])
    # joined by the two columns that the texts left are already dealt out by, so they move only once
    return documents.select(others.alias("d"), *text_keys()).join(kept, ["key1", "key2"]).select(*columns)


def repeated_passage_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: words, words removed at 35-word windows, and a hash of the words kept."""
    documents = table(spark, folder, "documents")
    words = F.trim(F.regexp_replace("kept", "[ \\t-\\r]+", " "))
    digest = repeated_passages(documents, window=35).select(
        "key1", "key2", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
    return (documents.select("doc_id", *text_keys()).join(digest.dropDuplicates(["key1", "key2"]), ["key1", "key2"])
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))
