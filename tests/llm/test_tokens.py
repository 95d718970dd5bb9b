"""Token coding, packing and tokenizer measures: exact round trips and bounds."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate.llm.fertility import PIECES, judge_fertility
from feedgate.llm.packing import best_fit, pack_documents
from feedgate.llm.rans import Code, decode, encode, read_corpus, shares, write_corpus
from feedgate.llm.tokens import BYTE_BPE, Encoder, vocabulary_path

ODD = [None, "", " ", "a", " a  b", "x\n \ny", "tab\tand space", "it's we'll 12 3", "end ", "\n\nstart", "a\x1c b",
       "<|endoftext|> special", "  three   spaces", "日本語 text", "word " * 3000, "word"]


def test_encoder_agrees_with_whole_texts():
    whole = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab ' \n\t.é1 ", k=30)) for _ in range(500)]
    got = [np.frombuffer(x, "<u4").tolist() for x in Encoder(vocabulary_path(BYTE_BPE), 50).encode(pa.array(texts))]
    assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_agrees_on_white_space_letters_and_apostrophes():
    whole = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    rng = random.Random(2)
    texts = ["a\0b c", "one.\n\nTwo \n three"] + [
        "".join(rng.choices(letters, k=rng.randint(1, 30)))
        for letters in ("ab ' \n\t.é1\xa0\x85\u3000\x1c ", "abS  'stre\n. É1ж日\u0301ɏɐªµ²½_-ll") for _ in range(3000)]
    encoder = Encoder(vocabulary_path(BYTE_BPE), 500)
    got = [np.frombuffer(x, "<u4").tolist() for i in range(0, len(texts), 900)
           for x in encoder.encode(pa.array(texts[i:i + 900]))]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_only_the_model_sees_runs_of_letters():
    class Counted:
        def __init__(self, tokenizer):
            self.model, self.all, self.characters = tokenizer.model, tokenizer.encode_batch_fast, 0

        def encode_batch_fast(self, texts, **options):
            self.characters += sum(map(len, texts))
            return self.all(texts, **options)

    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=8)) for _ in range(5000)]
    text = ".\n\n".join(" ".join(words[i:i + 50]) for i in range(0, len(words), 50))
    encoder = Encoder(vocabulary_path(BYTE_BPE))
    whole = encoder.tokenizer
    encoder.tokenizer = counted = Counted(whole)
    assert np.frombuffer(*encoder.encode(pa.array([text])), "<u4").tolist() == whole.encode(text).ids
    assert counted.characters < len(text) / 10


@pytest.mark.parametrize("n", [1, 63, 64, 5000, 700_000])
def test_block_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 60_000).astype(np.uint32)
    tokens, counts = np.unique(ids, return_counts=True)
    code = Code(tokens, shares(counts))
    lanes, payload, checkpoints = encode(ids, code)
    assert (decode(n, lanes, payload, checkpoints, code) == ids).all()
    if n > 5000:
        broken = bytearray(payload)
        broken[len(broken) // 2] ^= 1
        with pytest.raises(ValueError):
            decode(n, lanes, bytes(broken), checkpoints, code)


def test_corpus_round_trip(spark, documents, scratch):
    write_corpus(documents(ODD), scratch + "/corpus", vocabulary_path(BYTE_BPE), end_id=2)
    whole, start = Tokenizer.from_file(vocabulary_path(BYTE_BPE)), 0
    rows = sorted(read_corpus(spark, scratch + "/corpus", with_ids=True).collect())
    assert len(rows) == len(ODD)
    for row, text in zip(rows, ODD):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_corpus(spark, documents, scratch):
    write_corpus(documents([]), scratch + "/corpus", vocabulary_path(BYTE_BPE), end_id=2)
    assert read_corpus(spark, scratch + "/corpus").collect() == []


def test_best_fit_fills_bins_and_shrinks_them():
    sizes = np.random.default_rng(2).integers(1, 1000, 3000).tolist()
    places, lengths = best_fit(sizes, (256, 512, 1024))
    taken = [set() for _ in lengths]
    for size, (bin_, start) in zip(sizes, places):
        own = set(range(start, start + size))
        assert not own & taken[bin_] and start + size <= lengths[bin_]
        taken[bin_] |= own
    assert sum(sizes) > 0.97 * sum(lengths)
    assert best_fit([3], (256, 512))[1] == [256]
    assert best_fit([], (256,)) == ([], [])


def test_pack_covers_every_token_once(documents):
    rows = pack_documents(documents(ODD), vocabulary_path(BYTE_BPE), capacities=(64, 512)).collect()
    whole = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    for i, text in enumerate(ODD):
        pieces = sorted(r for r in rows if r.doc_id == i + 1)
        assert [p.piece_start for p in pieces] == list(range(0, len(pieces) * 512, 512))
        assert sum(p.n_tokens for p in pieces) == len(whole.encode(text or "", add_special_tokens=False).ids) + 1


def test_sequences_follow_the_given_order(spark, documents, scratch):
    # Files of unequal size: Spark reads the largest first, whatever their names.
    texts = ["word " * (5 if i < 300 else 40) for i in range(600)]
    placed = documents(texts).withColumn("at", F.col("doc_id"))
    for i, part in enumerate((placed.where("at <= 300"), placed.where("at > 300"))):
        part.coalesce(1).write.parquet(f"{scratch}/docs/part={i}")
    rows = pack_documents(spark.read.parquet(scratch + "/docs"), vocabulary_path(BYTE_BPE), capacities=(64, 512),
                          group_documents=100, place="at").collect()
    first = {}
    for r in rows:
        first[r.bin_id] = min(r.doc_id, first.get(r.bin_id, r.doc_id))
    assert len(rows) == 600
    assert [first[b] for b in sorted(first)] == sorted(first.values())


def test_fertility_rejects_what_a_tokenizer_breaks_up_oddly(documents):
    rng = random.Random(4)
    common = "the of and to in is that for it was on are with as at be this have from or".split()
    prose = [" ".join(rng.choices(common, k=200)) for _ in range(60)]
    junk = "".join(chr(rng.randint(0x10000, 0x100ff)) + " " * (i % 3 == 0) for i in range(300))
    found = {r.doc_id: r for r in judge_fertility(documents([*prose, junk, None, "few words"]),
                                                  vocabulary_path(PIECES)).collect()}
    assert sum(found[i].kept for i in range(1, 61)) == 60
    assert found[61].byte_share > 0.5
    assert [(found[i].base_failed, found[i].kept) for i in (62, 63)] == [(True, False)] * 2


def test_fertility_judges_long_texts_and_rare_languages_too(documents):
    rng = random.Random(5)
    common = ("the of and to in is that for it was on are with as at be this have from or "
              "time people way day man world life hand part child eye woman place work week case point home water room "
              "good new first last long great little own other old right big high small large next early young").split()
    prose = [" ".join(rng.choices(common, k=200)) for _ in range(60)]
    junk = [" ".join(f"{rng.getrandbits(60):x}" for _ in range(n)) for n in (5000, 100)]  # made-up hexadecimal text
    texts = documents([*prose, " ".join(rng.choices(common, k=5000)), junk[0]]).union(documents([junk[1]], 63, lang="xx"))
    kept = {r.doc_id: r.kept for r in judge_fertility(texts, vocabulary_path(PIECES)).collect()}
    assert {i for i, k in kept.items() if not k} == {62, 63}


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary_path("x", "/some") == os.path.join("/some", "x")
