"""Near duplicates and repeated passages against brute force over small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from feedgate.llm.components import connected_components
from feedgate.llm.simhash import fingerprint, near_duplicates, one_of_each_group, spanning_links, with_anchors
from feedgate.llm.substring import remove_repeated_passages, repeated_passages, text_keys
from feedgate.llm.words import Words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(30)]
    near = [t + " End" for t in base[:8]] + [t.upper() for t in base[8:12]]
    passage = " ".join(words[:35])
    shared = [f"{' '.join(rng.choices(words, k=20))}\n{passage}\t{' '.join(rng.choices(words, k=20))}" for _ in range(3)]
    return [*base, *near, *shared, *base[:3], None, "", "  \n", "one", "a b", "loop " * 50, "é" * 5000,
            f"{passage} x {passage}", " ".join(words[:34])]


def plain_fingerprint(text: str) -> int:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, texts):
    prints = {i + 1: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    want = {(i, f"{p:016x}", group[i]) for i, p in prints.items()}
    assert {tuple(r) for r in near_duplicates(documents(texts), 3, 2).collect()} == want
    kept = one_of_each_group(documents(texts), 3, 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == documents(texts).columns


def test_fingerprints_two_bits_apart_meet_at_an_anchor(spark):
    rng = random.Random(5)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    base = [rng.getrandbits(64) for _ in range(20)] + [0, (1 << 64) - 1]
    pairs = [(x, x ^ 1 << a ^ (1 << b if a != b else 0)) for x in base for a, b in [rng.sample(range(64), 2), (0, 63), (5, 5)]]
    points = sorted({signed(p) for pair in pairs for p in pair})
    met = {}
    for r in with_anchors(spark.createDataFrame([(p,) for p in points], "fp bigint"), 2).collect():
        met.setdefault(r.fp, set()).add(r.anchor)
    assert all(met[signed(a)] & met[signed(b)] for a, b in pairs)
    assert max(map(len, met.values())) == 33


def test_spanning_links_keep_members_connected():
    assert spanning_links([0, 7], 2) == []
    chain = [0, 3, 15, 63, (1 << 40) - 1]
    assert sorted(map(sorted, spanning_links(chain, 2))) == [[0, 3], [3, 15], [15, 63]]


def test_fingerprint_of_texts_without_words_is_zero():
    assert fingerprint(b"", 3) == fingerprint(b" \n\t", 3) == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (200, 201)] * 2
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert found == ({i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200})


def test_repeated_passages_match_all_windows(documents, texts):
    split = [WORDS.findall(t or "") for t in texts]
    times = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for w in split:
        gone = {i + k for i in range(len(w) - 34) if times[tuple(w[i:i + 35])] > 1 for k in range(35)}
        want.append([x for i, x in enumerate(w) if i not in gone])
    got = remove_repeated_passages(documents(texts), window=35)
    rows = {r.doc_id: r for r in got.collect()}
    assert got.columns == documents(texts).columns
    assert [WORDS.findall(rows[i + 1].text) for i in range(len(texts))] == want
    assert all(r.n_chars == len(r.text) for r in rows.values())
    assert rows[1].score == "x"


def test_sources_hold_their_passages_as_a_whole(documents, texts):
    passage = " ".join(f"p{i}" for i in range(120))
    half = " ".join(passage.split()[30:90])
    docs = documents([*texts, f"a {passage} b", f"c d {half} e", f"{passage} f", f"g {half} {half}"])
    words = {r.key1: WORDS.findall(r.text or "") for r in docs.select("text", *text_keys()).collect()}
    rows = repeated_passages(docs, window=35).collect()
    begins = sorted((r.text_id, words[r.key1]) for r in rows)
    checked = 0
    for r in rows:
        for s in r.spans:
            if s.source is not None:
                begin, source = max(b for b in begins if b[0] <= s.source)
                at = s.source - begin
                assert (begin, at) != (r.text_id, s.start)
                assert source[at:at + s.length] == words[r.key1][s.start:s.start + s.length]
                checked += s.length >= 60
    assert checked > 3


def test_a_long_text_leaves_no_memory_behind():
    text = pa.array([b"again " * 600_000], pa.binary())
    tracemalloc.start()
    try:
        codes = set(Words(text).codes.tolist())
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert codes == set(Words(pa.array([b"again"], pa.binary())).codes.tolist())
    assert held < 4 << 20


def test_empty_tables(documents):
    assert near_duplicates(documents([]), 3, 2).collect() == []
    assert repeated_passages(documents([])).collect() == []
