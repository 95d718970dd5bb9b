"""Document quality by co-training: a view of the content and a view of the metadata teach each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.common import saved, slices, table
from feedgate.llm.words import Words

PAIRS = 512
NAMES = 64
SLICE = 1 << 20
UPPER = np.isin(np.arange(256), np.arange(65, 91))
DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def held_out():
    """A quarter of all documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def content_view(words: Words) -> np.ndarray:
    """Per text: shares of pairs of neighbouring bytes (hashed), and how much it repeats itself."""
    n, size = len(words.edges) - 1, np.maximum(1, np.diff(words.edges))
    owner = np.repeat(np.arange(n), np.diff(words.edges))
    pairs = (words.data[:-1].astype(np.int64) * 131 + words.data[1:] * 7) % PAIRS
    within = owner[:-1] == owner[1:]
    shares = np.bincount((owner[:-1] * PAIRS + pairs)[within], minlength=n * PAIRS)[:n * PAIRS].reshape(n, PAIRS)
    total = np.maximum(1, np.diff(words.bounds))
    again = words.counts(words.repeated(3)) if len(words.codes) else np.zeros(n)
    same = np.zeros(len(words.codes), bool)
    same[1:] = words.codes[1:] == words.codes[:-1]
    doubled = words.counts(same) if len(words.codes) else np.zeros(n)
    return np.column_stack([np.sqrt(shares / size[:, None]), again / total, doubled / total]).astype(np.float32)


def metadata_view(words: Words, lang: pa.Array, source: pa.Array) -> np.ndarray:
    """Per text: language and source (hashed), length, and its layout in lines, words and letter case."""
    n, size = len(words.edges) - 1, np.maximum(1, np.diff(words.edges))
    total, lines = np.maximum(1, np.diff(words.bounds)), words.counts(words.data == 10) + 1
    names = np.zeros((n, NAMES))
    for salt, column in ((1, lang), (2, source)):
        at = [sum(b * (i + salt) for i, b in enumerate((x or "").encode())) % NAMES for x in column.to_pylist()]
        names[np.arange(n), at] += 1
    layout = [np.log(size), np.log(lines), np.log(total / lines), size / total,
              words.counts(UPPER[words.data]) / size, words.counts(DIGIT[words.data]) / size]
    return np.column_stack([names, *layout]).astype(np.float32)


class Linear:
    """Logistic regression on standardised inputs, fitted by Newton steps with a ridge penalty."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.penalty = np.full(x.shape[1] + 1, ridge)
        self.penalty[-1] = 1e-3
        self.weights = np.zeros(x.shape[1] + 1)
        self.learn(x, y)

    def learn(self, x: np.ndarray, y: np.ndarray, pull: np.ndarray | float = 0.0, share: float = 0.0,
              steps: int = 12) -> None:
        """Fit to ``x`` and ``y``, and to further rows known only by ``pull``, their gradient at the present weights.

        ``share`` is the weight of those rows against all of ``x``. Their curve is taken from
        ``x`` at its steepest, so the weights never go further than the gradient supports.
        """
        a, start = self.inputs(x), self.weights.copy()
        bound = share / 4 * (a.T @ a)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(a @ self.weights, -30, 30)))
            slope = a.T @ (p - y) + self.penalty * self.weights + pull + bound @ (self.weights - start)
            curve = (a * (p * (1 - p) + 1e-6)[:, None]).T @ a + np.diag(self.penalty) + bound
            self.weights -= np.linalg.solve(curve, slope)

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.inputs(x) @ self.weights, -30, 30)


def least_odds(odds: np.ndarray, labels: np.ndarray, sure: float) -> tuple[float, float]:
    """How strongly a view must speak for bad and for good until its label can be trusted.

    From there on, at most ``1 - sure`` of its labels for these texts are wrong, and no more texts
    than that share of the rarer kind. Infinity where it can't be trusted at all.
    """
    rare, found = np.bincount(labels, minlength=2).min(), []
    for label, sign in ((0, -1), (1, 1)):
        order = np.argsort(-sign * odds)
        wrong = np.cumsum(labels[order] != label)
        good = np.flatnonzero(wrong <= (1 - sure) * np.minimum(np.arange(1, len(odds) + 1), rare))
        found.append(max(0.0, sign * odds[order[good[-1]]]) if len(good) else np.inf)
    return tuple(found)


def exchange(documents: DataFrame, models: list[Linear],
             least: list[tuple[float, float]]) -> list[list[tuple[np.ndarray, int]]]:
    """Let each view label the ``documents`` it is sure of (see :func:`least_odds`) for the other view.

    Where both are sure of opposite labels, neither teaches. Returns for each view and label (bad,
    good) the gradient over the documents given this label, and their number. These are summed up
    on the executors, so no document leaves them.
    """
    def run(batches):
        sums = [[np.zeros(len(m.weights) + 1) for _ in (0, 1)] for m in models]
        for part in slices(batches, limit=SLICE):
            inputs = [m.inputs(v) for m, v in zip(models, _views(part))]
            odds = [np.clip(a @ m.weights, -30, 30) for m, a in zip(models, inputs)]
            for teacher, pupil in ((0, 1), (1, 0)):
                for label, sign in ((0, -1), (1, 1)):
                    at = (sign * odds[teacher] >= least[teacher][label]) & (
                        -sign * odds[pupil] < least[pupil][1 - label])
                    error = 1 / (1 + np.exp(-odds[pupil][at])) - label
                    sums[pupil][label] += np.append(error @ inputs[pupil][at], at.sum())
        for view, labels in enumerate(sums):
            for label, found in enumerate(labels):
                yield pa.RecordBatch.from_pydict({
                    "view": pa.array([view] * len(found), pa.int32()), "label": pa.array([label] * len(found), pa.int32()),
                    "place": pa.array(range(len(found)), pa.int32()), "value": found})

    totals = [[np.zeros(len(m.weights) + 1) for _ in (0, 1)] for m in models]
    for r in (documents.mapInArrow(run, "view int, label int, place int, value double")
              .groupBy("view", "label", "place").agg(F.sum("value").alias("value")).collect()):
        totals[r.view][r.label][r.place] = r.value
    return [[(t[:-1], int(t[-1])) for t in labels] for labels in totals]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, others: DataFrame,
             sure: tuple[float, ...] = (0.99, 0.97, 0.95)) -> tuple[list[Linear], Linear]:
    """Fit both views and the model that joins them. ``labels``: 1 good, 0 bad.

    A third of the labelled texts is set aside. There is a round for each value of ``sure``: each
    view labels for the other view those of ``others`` on which it is as reliable as that, by the
    texts set aside, and both are fitted again. All good and all bad labels given so count as much as the known ones
    of their kind, or less where they are fewer. The texts set aside then calibrate the joined log-odds.
    """
    aside = np.arange(len(labels)) % 3 == 0
    if len(labels) < 30 or len(set(labels[aside])) < 2 or len(set(labels[~aside])) < 2:
        aside[:] = True
    learn = ~aside if not aside.all() else aside
    models = [Linear(x[learn], labels[learn]) for x in views]
    known = np.bincount(labels[learn], minlength=2)
    for least in sure:
        trusted = [least_odds(m.log_odds(x[aside]), labels[aside], least) for m, x in zip(models, views)]
        for model, x, given in zip(models, views, exchange(others, models, trusted)):
            pull = sum(gradient * min(1, k / max(1, n)) for k, (gradient, n) in zip(known, given))
            share = sum(min(k, n) for k, (_, n) in zip(known, given)) / known.sum()
            model.learn(x[learn], labels[learn], pull, share)
    joined = np.column_stack([m.log_odds(x[aside]) for m, x in zip(models, views)])
    return models, Linear(joined, labels[aside])


def _views(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.fill_null(part.column("text").cast(pa.binary()), b""))
    return content_view(words), metadata_view(words, part.column("lang"), part.column("source"))


class Quality:
    """The two fitted views and their join; without ``models``, everything counts as good."""

    def __init__(self, models: list[Linear] | None = None, join: Linear | None = None):
        self.models, self.join = models, join

    def chance(self, part: pa.RecordBatch) -> np.ndarray:
        """The probability that each row of a batch with text, lang and source is of good quality."""
        if not self.models:
            return np.ones(part.num_rows)
        odds = np.column_stack([m.log_odds(v) for m, v in zip(self.models, _views(part))])
        return 1 / (1 + np.exp(-self.join.log_odds(odds)))


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = 8000) -> Quality:
    """Co-train on ``labels`` (``doc_id`` and ``quality``: 1 good, 0 bad) and all other documents.

    At most ``sample`` labelled documents are drawn by hashed id; no label of a held-out document
    is used (see :func:`held_out`). All documents but those drawn take part in every exchange
    between the views, by their contents alone. With labels of one kind only, or none, the model
    counts everything as good.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("quality"))
    drawn = saved(known.join(documents.select("doc_id"), "doc_id", "left_semi")
                  .orderBy(F.xxhash64("doc_id")).limit(sample), "labelled-ids")

    def view(batches):
        for part in slices(batches, limit=SLICE):
            columns = [pa.array([r.tobytes() for r in v], pa.binary()) for v in _views(part)]
            yield pa.RecordBatch.from_arrays([part.column("quality"), *columns], ["quality", "content", "metadata"])

    texts = documents.select("doc_id", "text", "lang", "source")
    found = texts.join(F.broadcast(drawn), "doc_id").mapInArrow(
        view, "quality int, content binary, metadata binary").toArrow()
    given = found["quality"].to_numpy()
    if set(given.tolist()) != {0, 1}:
        return Quality()
    views = [np.frombuffer(b"".join(found[c].to_pylist()), np.float32).reshape(len(given), -1)
             for c in ("content", "metadata")]
    # In order of label, so that every third one is a fair choice of both kinds.
    order = np.lexsort((views[0][:, :8].sum(axis=1), given))
    others = texts.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_anti")
    return Quality(*co_train((views[0][order], views[1][order]), given[order], others))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``kept`` of every document.

    Every document is scored whole; NULL and empty texts are scored like others.
    """
    model = learn_quality(documents, labels)
    source = documents.select("doc_id", "text", "lang", "source")
    kind = source.schema["doc_id"].dataType.simpleString()

    def score(batches):
        for part in slices(batches, limit=SLICE):
            chance = model.chance(part)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance), pa.array(chance >= threshold)],
                                             ["doc_id", "score", "kept"])

    return source.mapInArrow(score, f"doc_id {kind}, score double, kept boolean")


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that :func:`score_quality` keeps, with all their columns."""
    model = learn_quality(documents, labels)

    def keep(batches):
        for part in slices(batches, limit=SLICE):
            yield part.filter(pa.array(model.chance(part) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learnt from ``labels``."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
