"""Quality rules from how a public tokenizer breaks a text up, judged against texts of its language."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.common import saved, slices, table, text_bytes
from feedgate.llm.tokens import ship_vocabulary, shipped, vocabulary_path
from feedgate.llm.words import IS_SPACE, Words

PIECES = "piece_bpe_32k.model"
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("chars_per_token", "byte_share", "entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
SLICE = 1 << 20
# Tokens whose entropy is taken at a time for comparison; a text that passes the base rules has as many.
STRETCH = 50
# A language with fewer texts is judged with all texts of its script.
FEW_TEXTS = 30
# Bytes that start letters of a script in UTF-8: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic, CJK, Hangul.
SCRIPTS = np.zeros(256, np.int64)
for _i, _spans in enumerate([[(0x41, 0x5b), (0x61, 0x7b), (0xc3, 0xca)], [(0xcd, 0xd0)], [(0xd0, 0xd4)], [(0xd6, 0xd8)],
                             [(0xd8, 0xdc)], [(0xe0, 0xe1)], [(0xe3, 0xea)], [(0xea, 0xee)]], 1):
    for _a, _b in _spans:
        SCRIPTS[_a:_b] = _i


class Pieces:
    """Pieces of a text by a SentencePiece vocabulary, each different word broken up once."""

    def __init__(self, path: str, most_words: int = 600_000):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.IsByte(i) for i in range(self.model.GetPieceSize())])
        self.most_words, self.known = most_words, {}

    def of(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > self.most_words:
            self.known, new = {}, list(set(words))
        if new:
            pieces = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            self.known.update(zip(new, (np.array(p, np.int32).tobytes() for p in pieces)))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)


@lru_cache(maxsize=1)
def pieces_of(name: str) -> Pieces:
    """The pieces of a shipped vocabulary; one Python worker keeps its memory over all its tasks."""
    return Pieces(shipped(name))


def measure(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of tokens that are single fallback bytes, bits of entropy per token."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    times = np.unique(ids, return_counts=True)[1] / len(ids)
    return chars / len(ids), float(is_byte[ids].mean()), float(-(times * np.log2(times)).sum())


def local_entropy(ids: np.ndarray) -> float:
    """Bits of entropy per token within stretches of ``STRETCH`` tokens, on average: free of the text's length."""
    rows = np.sort(ids[:len(ids) // STRETCH * STRETCH].reshape(-1, STRETCH), axis=1)
    if not len(rows):
        return 0.0
    starts = np.ones(rows.shape, bool)
    starts[:, 1:] = rows[:, 1:] != rows[:, :-1]
    times = np.diff(np.append(np.flatnonzero(starts), rows.size))
    return float(np.log2(STRETCH) - (times * np.log2(times)).sum() / rows.size)


def text_measures(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Counts and tokenizer measures of every text: ``doc_id``, ``lang``, ``COUNTS``, ``MEASURES`` and what they are compared by."""
    name = ship_vocabulary(documents.sparkSession, vocabulary)
    source = documents.select("doc_id", F.col("lang").cast("string").alias("lang"), text_bytes())
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches):
        pieces = pieces_of(name)
        for part in slices(batches, limit=SLICE):
            words = Words(part.column("text"))
            starts_char = (words.data & 0xC0) != 0x80
            repeats = words.counts(words.repeated(3)) if len(words.codes) else np.zeros(part.num_rows, int)
            counts = [np.diff(words.bounds), words.counts(starts_char & ~IS_SPACE[words.data]),
                      words.counts(SYMBOLS[words.data]), None, repeats, None]
            lines, tokens, measures, local, scripts = [], [], [], [], []
            for text, chars in zip(part.column("text").to_pylist(), counts[1].tolist()):
                used = [x for x in text.split(b"\n") if x.strip()]
                lines.append(len(used) - len(set(used)))
                ids = pieces.of(text.split())
                tokens.append(len(ids))
                measures.append(measure(ids, chars, pieces.is_byte))
                local.append(local_entropy(ids))
                scripts.append(int(np.bincount(SCRIPTS[np.frombuffer(text, np.uint8)], minlength=9)[1:].argmax()))
            counts[3], counts[5] = lines, tokens
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), *(pa.array(c, pa.int64()) for c in counts),
                 *(pa.array(m, pa.float64()) for m in zip(*measures)),
                 pa.array(local, pa.float64()), pa.array(scripts, pa.int32())],
                ["doc_id", "lang", *COUNTS, *MEASURES, "local_entropy", "script"])

    return source.mapInArrow(run, f"doc_id {kind}, lang string, " + ", ".join(
        [f"{c} bigint" for c in COUNTS] + [f"{m} double" for m in MEASURES] + ["local_entropy double, script int"]))


def judge_fertility(documents: DataFrame, vocabulary: str, reach: float = 5.0) -> DataFrame:
    """Keep texts that the tokenizer breaks up like others of their language.

    A text fails outright (``base_failed``) with fewer than 50 words, or when over half of its
    words lie in 3-word runs that it repeats. Of the others, each measure must lie in the band
    of its language (NULL is one): the middle half of the language's values, widened on both sides
    by ``reach`` times its own width. Entropy grows with length, so it is compared within stretches
    of 50 tokens. A language with fewer than 30 texts can't show what is usual, so its texts are
    judged by all texts of their script. Bands are formed over all documents that pass the base
    rules, copies once. A band reaches at least ``reach`` fiftieths of its middle (for the byte share,
    of 1) beyond that middle half, so a group of much the same texts doesn't reject the rest.

    Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and the three measures, one row per
    input row. NULL text counts as empty, and empty texts fail the base rules.
    """
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    texts = saved(text_measures(documents, vocabulary).withColumn("base_failed", failed), "measures")
    compared = ("chars_per_token", "byte_share", "local_entropy")
    quarters = [F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias(m) for m in compared]
    usual = texts.where("not base_failed").select("lang", "script", *MEASURES, "local_entropy").distinct()

    def bands(by: str) -> DataFrame:
        found = usual.groupBy(F.col(by).alias(f"of_{by}")).agg(F.count(F.lit(1)).alias("n"), *quarters)
        return F.broadcast(found.select(f"of_{by}", "n", F.struct(*compared).alias(f"{by}_band")))

    judged = (texts.join(bands("lang").where(F.col("n") >= FEW_TEXTS), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
              .join(bands("script").drop("n"), F.col("script") == F.col("of_script"), "left")
              .withColumn("band", F.coalesce("lang_band", "script_band")))
    inside = F.lit(True)
    for m in compared:
        low, middle, high = (F.col("band")[m][i] for i in range(3))
        width = reach * F.greatest(high - low, 0.02 * (F.lit(1.0) if m == "byte_share" else middle))
        inside &= F.col(m).between(low - width, high + width)
    return judged.select("doc_id", *COUNTS[:5], "base_failed",
                         (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), *MEASURES)


def fertility_rules(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Judge all of ``documents`` with a vocabulary of 32,000 pieces and byte fallback."""
    return judge_fertility(table(spark, folder, "documents"), vocabulary_path(PIECES, vocabularies))
