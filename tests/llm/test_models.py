"""Learnt scores on held-out texts, the source mix, page texts and nearest neighbours."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgate.llm.knn import tiles, top_inner_products
from feedgate.llm.mixing import mix, mixed_documents, schedule
from feedgate.llm.pages import extract_pages, main_text
from feedgate.llm.quality import Linear, _views, exchange, good_documents, least_odds, score_quality
from feedgate.llm.recurrent import LOWER, STOPS, Network, Vocabulary
from feedgate.llm.simhash import one_of_each_group
from feedgate.llm.substring import remove_repeated_passages
from feedgate.llm.toxicity import WINDOW, score_toxicity, window_words, windows_of
from feedgate.llm.words import Words


@pytest.fixture(scope="module")
def prose():
    """Invented words in sentences; made up for these tests."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(300)]
    return lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."


def test_toxicity_on_held_out_texts(spark, documents, prose):
    rng, marks, texts = random.Random(9), [], []
    for i in range(400):
        words = prose(rng.randint(20, 150)).split()
        marks.append(i % 3 == 0)
        if marks[-1]:  # made-up insults: one stem, many endings
            for _ in range(1 + len(words) // 30):
                words.insert(rng.randrange(len(words)), "Grobzak" + rng.choice(["", "ish", "les,", "um", "oid."]))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i + 1, int(m)) for i, m in enumerate(marks)] + [(None, 1), (1, None)],
                                   "doc_id bigint, toxic int")
    scored = score_toxicity(documents([*texts, None, "", "..."]), labels, learn_from=F.col("doc_id") % 4 != 2)
    rows = {r.doc_id: r for r in scored.collect()}
    right = [rows[i + 1].predicted == m for i, m in enumerate(marks) if (i + 1) % 4 == 2]
    assert np.mean(right) > 0.85
    assert [rows[i].score for i in (401, 402, 403)] == [0, 0, 0]


def test_toxicity_without_labels_of_both_kinds(spark, documents):
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    assert [r.score for r in score_toxicity(documents(["some text"]), labels, F.lit(True)).collect()] == [0]


def test_network_gradients_match_differences():
    import pyarrow as pa
    network, found = Network(), {}
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    words = Words(pa.array([b"one two three four", b"Five, six"], pa.binary()), STOPS, LOWER)
    vocabulary, labels = Vocabulary(words), np.array([1, 0])
    windows = window_words(words, vocabulary, *windows_of(words))

    def note(name, rows, grad, rate):
        found[name] = np.zeros_like(network.p[name])
        found[name][rows] = grad

    network._step = note
    network.learn(vocabulary, windows, labels, np.ones(2), 0)

    def loss():
        odds = network.run(network.inputs(vocabulary)[1], windows)
        return np.mean(np.logaddexp(0, odds) - labels * odds)

    for name, values in network.p.items():
        at = np.unravel_index(np.argmax(np.abs(found[name])), values.shape)
        old = values[at]
        values[at] = old + 1e-2
        up = loss()
        values[at] = old - 1e-2
        assert (up - loss()) / 2e-2 == pytest.approx(found[name][at], rel=0.02, abs=1e-4)
        values[at] = old


def test_quality_learns_from_both_views(spark, documents, prose):
    good = [prose(60) for _ in range(150)]
    bad = [" ".join(w + "@@" for w in prose(60).upper().split()) for _ in range(50)]
    texts = [x for k in range(50) for x in (*good[3 * k:3 * k + 3], bad[k])]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(1, 161)], "doc_id bigint, quality int")
    table = documents([*texts, None, ""])
    scored = {r.doc_id: r.kept for r in score_quality(table, labels).collect()}
    assert np.mean([scored[i] == (i % 4 != 0) for i in range(161, 201)]) > 0.9
    kept = good_documents(table, labels)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, k in scored.items() if k}
    assert all(r.kept for r in score_quality(documents(texts[:3]), labels.where("quality = 1")).collect())


def test_labels_are_trusted_only_where_few_are_wrong():
    odds, labels = np.array([5.0, 4, 3, 2, 1, -1, -2, -3, -4, -5]), np.array([1, 1, 1, 0, 1, 1, 0, 0, 0, 0])
    assert least_odds(odds, labels, 0.99) == (2, 3)
    assert least_odds(odds, labels, 0.75)[1] <= 1
    assert least_odds(-odds, labels, 0.99) == (np.inf, np.inf)


def test_views_exchange_labels_over_all_documents(spark, documents, prose):
    texts = [prose(40) if i % 3 else prose(40).upper() for i in range(60)]
    table = documents([*texts, None, ""]).repartition(3)
    batch = table.select("text", "lang", "source").toArrow().combine_chunks().to_batches()[0]
    views = _views(batch)
    y = np.array([t is None or not t.isupper() for t in batch.column("text").to_pylist()]).astype(int)
    models = [Linear(v[:30], y[:30]) for v in views]
    cuts = [(1.0, 0.5), (0.5, 1.0)]
    found = exchange(table, models, cuts)
    odds = [m.log_odds(v) for m, v in zip(models, views)]
    for pupil, teacher in ((0, 1), (1, 0)):
        for label, sign in ((0, -1), (1, 1)):
            want, n = 0, 0
            for i in range(62):
                if sign * odds[teacher][i] >= cuts[teacher][label] and -sign * odds[pupil][i] < cuts[pupil][1 - label]:
                    chance = 1 / (1 + np.exp(-odds[pupil][i]))
                    want, n = want + (chance - label) * models[pupil].inputs(views[pupil][i:i + 1])[0], n + 1
            assert found[pupil][label][1] == n
            np.testing.assert_allclose(found[pupil][label][0], want, atol=1e-6)


@pytest.mark.parametrize("n", [1, 32, 63, 64, 65, 96, 97, 500])
def test_every_passage_of_half_a_window_is_read_whole(n):
    import pyarrow as pa
    starts, _ = windows_of(Words(pa.array([b"word " * n], pa.binary()), STOPS, LOWER))
    assert all(any(s <= a and min(a + WINDOW // 2, n) <= s + WINDOW for s in starts) for a in range(n))


def test_stages_take_any_column_names(spark, documents):
    texts = documents(["one two three four", "one two three four", None, "", "five six"])
    for name in ("head", "kept", "mix_place", "key1", "root"):
        texts = texts.withColumn(name, F.lit(7))
    single = one_of_each_group(texts, shingle_words=3, max_bits=2)
    assert sorted(r.doc_id for r in single.collect()) == [1, 3, 5]
    assert {(r.head, r.kept, r.key1) for r in remove_repeated_passages(texts, window=35).collect()} == {(7, 7, 7)}
    mixed = mixed_documents(texts, place="mix_place")
    assert sorted(mixed.columns) == sorted(texts.columns) and mixed.count() == 5


def test_schedule_stays_within_one_block():
    quota = {"a": 304, "b": 150, "c": 45, "d": 1}
    given = Counter()
    for slot, (source, turn, at) in enumerate(schedule(quota), 1):
        assert (turn, at) == (given[source], slot - 1)
        given[source] += 1
        assert all(abs(given[s] - slot * n / 500) < 1 for s, n in quota.items())
    assert given == quota


def test_schedule_holds_exact_weights_until_a_source_runs_out():
    weights = {"hot": 5.0077, "rare": 0.0005} | {f"s{i}": 1.0 for i in range(20)}
    blocks = {"hot": 9000, "rare": 3} | {f"s{i}": 1500 for i in range(20)}
    given, total = Counter(), sum(weights.values())
    for slot, (source, turn, _) in enumerate(schedule(blocks, weights), 1):
        assert turn == given[source]
        given[source] += 1
        if slot <= 1500 * total:
            assert all(abs(given[s] - slot * w / total) < 1 + 1e-9 for s, w in weights.items())
    assert given == blocks


def test_mix_does_not_drift_from_its_weights(documents):
    texts = documents(["x" * 100] * 600, source="a").union(documents(["y" * 100] * 600, 601, source="b"))
    places = mix(texts, {"a": 0.537, "b": 0.463}, block_chars=100, slots=10)
    order = [r.s for r in places.orderBy("position").select(F.col("row.source").alias("s")).collect()]
    assert all(abs(order[:n].count("a") - 0.537 * n) < 1 + 1e-9 for n in range(1, 1100))


def test_mix_keeps_all_rows_and_holds_the_weights(documents):
    texts = documents(["x" * 100] * 900, source="a").union(documents(["y" * 100] * 300, 901, source="b")).union(
        documents([None, ""], 1201, source=None))
    places = mix(texts, {"a": 0.5, "b": 0.5}, block_chars=1000, slots=10)
    early = Counter(r.s for r in places.select("position", F.col("row.source").alias("s")).collect() if r.position < 40)
    assert early == {"a": 200, "b": 200}
    mixed = mixed_documents(texts, weights={"a": 0.5, "b": 0.5}, block_chars=1000, slots=10)
    assert mixed.columns == texts.columns
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(1, 1203))
    assert mix(documents([])).collect() == []


# A page made up for these tests.
PAGE = """<html><head><title>No</title><script>if (a < b) { "</p>" }</script></head><body><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site and you agree to all of them.</div>
<article><h1>A &amp; B</h1><p>It was the first of the days, and all of   the people were there <b>to</b><br>see it.<p>Short one.
<aside>Read this as well, it is the best of all the stories that we have.</aside><p>&lt;End&gt;</p>
<section id="comments"><p>I was there and it was not like that at all, to be honest with you.</p></section></article>
<form><p>Sign up to the letter for the news of the day and for all of our offers.</p></form><footer>(c)</footer></body>"""


def test_page_text(spark):
    want = "A & B\nIt was the first of the days, and all of the people were there to see it.\nShort one.\n<End>"
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "just text"), (5, "x", "<p <a")],
                                  "page_id bigint, url string, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extract_pages(pages).collect()}
    assert rows[1] == (want, len(want))
    assert [rows[i] for i in (2, 3, 4)] == [("", 0), ("", 0), ("just text", 9)]


@pytest.mark.parametrize("inside, want", [
    ('<p>It was <math><mi>x</mi><mo>=</mo><mn>2</mn></math> then.</p>', "It was x=2 then."),
    ('<svg width="3"/><p>After the drawing.</p><svg><text>no</text></svg>', "After the drawing."),
    ('<h2>Sources</h2><ul><li><a href="/1">First</a></li><li><a href="/2">Second</a></li></ul>', "Sources\nFirst\nSecond"),
    ("<p>The end</p><a" + "<a" * 500_000, "The end"),
])
def test_page_text_of_unusual_markup(inside, want):
    assert main_text("<article>" + inside) == want


@pytest.mark.parametrize("around", ['<div class="content has-sidebar">{}</div>', '<div id="no-comments">{}</div>',
                                    '<div class="with-sidebar"><div class="ad-free">{}</div></div>'])
def test_page_text_inside_a_wrapper_named_after_its_surroundings(around):
    want = main_text(PAGE)
    start, end = PAGE.index("<header>"), PAGE.index("</body>")
    assert main_text(PAGE[:start] + around.format(PAGE[start:end]) + PAGE[end:]) == want
    assert main_text(PAGE.replace("<article>", '<article class="post comments-open">')) == want


def test_neighbour_tiles_bound_queries_and_data(spark):
    cells = spark.range(2000).selectExpr("id % 2 as cell", "id as vec_id", "cast(string(id) as binary) as vector")
    routes = cells.where("vec_id < 900").select("vec_id", "vector", F.array(F.lit(0)).alias("cells"))
    asked, data = tiles(routes, cells, block_rows=250, query_rows=100)
    tile = ["cell", "block", "part"]
    assert max(r["count"] for r in asked.groupBy(*tile).count().collect()) < 200
    assert max(r["count"] for r in data.groupBy(*tile).count().collect()) < 400
    pairs = asked.withColumnRenamed("vec_id", "q").drop("vector").join(data, tile).select("q", "vec_id")
    assert pairs.count() == pairs.distinct().count() == 900 * 1000


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = rng.integers(-50, 50, (8, 6))[rng.integers(0, 8, 500)] + rng.integers(-3, 4, (500, 6))
    rows[100:250] = rows[100]  # one vector held by many rows: ties
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(None, [1] * 6), (900, None)],
                                  "vec_id bigint, values array<bigint>")
    got = {tuple(r) for r in top_inner_products(table, F.col("vec_id") % 10 == 0, k=5, pivots=8).collect()}
    want = set()
    for q in range(0, 500, 10):
        best = sorted((-int(s), i) for i, s in enumerate(rows @ rows[q]) if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want
    assert top_inner_products(table.limit(0), F.lit(True), k=5).collect() == []
