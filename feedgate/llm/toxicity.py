"""Toxicity of whole documents: a recurrent network reads every overlapping window of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.common import saved, slices, table, text_bytes
from feedgate.llm.recurrent import LOWER, STOPS, Network, Vocabulary
from feedgate.llm.words import Words

WINDOW, STRIDE = 64, 32
BATCH = 1024
SLICE = 1 << 20


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of the overlapping windows of each text, and the text of each window."""
    counts = np.diff(words.bounds)
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), n)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    return words.bounds[owner] + within * STRIDE, owner


def window_words(words: Words, vocabulary: Vocabulary, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Word numbers of each window; places after the end of its text get the number of no word."""
    places = starts[:, None] + np.arange(WINDOW)
    numbers = np.append(vocabulary.of_word, len(vocabulary.rows))
    return np.where(places < words.bounds[owner + 1][:, None],
                    numbers[np.minimum(places, len(numbers) - 1)], len(vocabulary.rows))


def highest(network: Network, texts: pa.Array) -> np.ndarray:
    """For each text, the log-odds of its most toxic window; minus infinity for a text without words."""
    best = np.full(len(texts), -np.inf)
    words = Words(texts, STOPS, LOWER)
    if len(words.codes):
        vocabulary = Vocabulary(words)
        _, gates = network.inputs(vocabulary)
        starts, owner = windows_of(words)
        for at in range(0, len(starts), BATCH):
            part = slice(at, at + BATCH)
            odds = network.run(gates, window_words(words, vocabulary, starts[part], owner[part]))
            np.maximum.at(best, owner[part], odds)
    return best


def train(texts: list[bytes], labels: np.ndarray, reads: int = 50_000, batch: int = 128,
          rate: float = 0.02) -> Network:
    """Fit the network to windows of text that carry the label of their document.

    A toxic document has clean windows too. So after a third of the rounds over all windows,
    those of toxic documents count as toxic only where the network finds them likely to be, and
    of the clean ones mainly those that it isn't sure of are read again. About ``reads`` windows
    are read in all, in 5 to 30 rounds; the rarer label weighs as much as the other.
    """
    network, rng = Network(), np.random.default_rng(11)
    rounds = min(30, max(5, reads // len(texts)))
    batch = min(batch, max(16, len(texts) // 40))
    use = np.ones(len(texts), bool)
    for k in range(rounds):
        if k >= rounds / 3:
            odds = np.concatenate([highest(network, pa.array(texts[i:i + 2000], pa.binary()))
                                   for i in range(0, len(texts), 2000)])
            use = np.where(labels == 1, odds > 0, (odds > -5) | (rng.random(len(odds)) < 0.2))
        chosen = rng.permutation(np.flatnonzero(use))
        toxic = min(0.9, max(0.1, labels[chosen].mean())) if len(chosen) else 0.5
        for at in range(0, len(chosen), batch):
            part = chosen[at:at + batch]
            words = Words(pa.array([texts[i] for i in part], pa.binary()), STOPS, LOWER)
            if not len(words.codes):
                continue
            vocabulary = Vocabulary(words)
            starts, owner = windows_of(words)
            given = labels[part][owner]
            network.learn(vocabulary, window_words(words, vocabulary, starts, owner), given,
                          np.where(given == 1, 0.5 / toxic, 0.5 / (1 - toxic)), rate * 0.1 ** (k / rounds))
    return network


def calibrate(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the highest log-odds of a document into its probability."""
    slope, offset = 1.0, 0.0
    x = np.clip(odds, -20, 20)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([((p - labels) * x).sum() + (slope - 1), (p - labels).sum() + 0.1 * offset])
        curve = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.linalg.solve(curve, gradient)
        slope, offset = slope - np.clip(step[0], -1, 1), offset - np.clip(step[1], -2, 2)
    return max(slope, 0.05), offset


def fit(documents: DataFrame, labels: DataFrame, most_documents: int = 8_000,
        most_windows: int = 6_000) -> tuple[Network, float, float] | None:
    """Learn from the labelled rows of ``documents``; None where the labels are not of both kinds.

    At most ``most_documents`` documents of either label are drawn by hashed id, and only their
    texts are fetched. The network sees at most ``most_windows`` windows of either label, from
    four fifths of these documents; the rest serve for the calibration.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    ids = known.join(documents.select("doc_id"), "doc_id", "left_semi").withColumn("draw", F.xxhash64("doc_id"))
    chosen = [ids.where(F.col("toxic") == k).orderBy("draw").limit(most_documents) for k in (0, 1)]
    rows = saved(documents.select("doc_id", text_bytes()).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
                 .select("toxic", "text", "draw"), "labelled-texts")

    def cut(batches):
        for part in slices(batches, limit=SLICE):
            words = Words(part.column("text"), STOPS, LOWER)
            starts, owner = windows_of(words)
            ends = np.minimum(starts + WINDOW, words.bounds[owner + 1]) - 1
            data = words.data.tobytes()
            texts = [data[a:b] for a, b in zip(words.starts[starts].tolist(), words.ends[ends].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("toxic").take(pa.array(owner)), pa.array(texts, pa.binary())],
                                             ["toxic", "text"])

    def drawn(of: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
        parts = [of.where(F.col("toxic") == k).orderBy(F.xxhash64("text"), "text").limit(most).toArrow()
                 for k in (0, 1)]
        return ([t for x in parts for t in x["text"].to_pylist()],
                np.concatenate([x["toxic"].to_numpy() for x in parts]).astype(np.float32))

    windows = rows.where("pmod(draw, 5) != 0").select("toxic", "text").mapInArrow(cut, "toxic int, text binary")
    texts, given = drawn(windows, most_windows)
    if len(set(given.tolist())) < 2:
        return None
    network = train(texts, given)

    def rate(batches):
        for part in slices(batches, limit=SLICE):
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(highest(network, part.column("text"))),
                                              part.column("draw")], ["toxic", "odds", "draw"])

    rated = rows.where("pmod(draw, 5) = 0").mapInArrow(rate, "toxic int, odds double, draw bigint").toArrow()
    odds, marks = rated["odds"].to_numpy(), rated["toxic"].to_numpy()
    some = np.isfinite(odds)
    return network, *calibrate(odds[some], marks[some])


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (probability that the document is toxic) and ``predicted`` of every row.

    The model learns from the labelled documents for which the column ``learn_from`` holds, and
    from their text alone. Every overlapping window of every text is read, and the most toxic one
    decides. Texts without words score 0, NULL texts too, and so do all when labels of both kinds
    are lacking. Windows overlap by half, so every passage of up to 32 words is read whole.
    """
    model = fit(documents.where(learn_from), labels)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.select("doc_id", text_bytes())
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for part in slices(batches, limit=SLICE):
            score = np.zeros(part.num_rows)
            if sent.value:
                network, slope, offset = sent.value
                odds = slope * np.clip(highest(network, part.column("text")), -20, 20) + offset
                some = np.array([bool(n) for n in np.diff(Words(part.column("text"), STOPS, LOWER).bounds)])
                score[some] = 1 / (1 + np.exp(-odds[some]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return source.mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` but for a quarter of the ids, which is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
