"""Token ids of whole texts by a public byte-level tokenizer, each different word encoded once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BYTE_BPE = "byte_bpe_50k.json"
# Bytes of texts that are worth encoding at once: larger slices repeat more words, and take more memory.
TEXT_BYTES = 8 << 20
# White space, in any sense the tokenizer may give the word.
WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CUT = "\0"
# A space after white space that no word follows, where words can't be told apart by spaces; or the mark for cuts itself.
IN_ONE = rf"{WHITE} (?:{WHITE}|\z)|\x00"
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
# What is left uncut: words with other letters, or with white space whose tokens depend on what follows.
UNCUT = rf"[^\x00-ɏ]|{WHITE}{{2}}"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; the name returned is for :func:`shipped`."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped(name: str) -> str:
    from pyspark import SparkFiles
    return SparkFiles.get(name)


def _edges(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins and ends in the flattened values."""
    return lists.offsets.to_numpy() - lists.offsets[0].as_py()


def _joined(values: pa.Array, places: pa.Array, edges: np.ndarray) -> pa.Array:
    """The ``values`` at ``places`` in a row, with those between two ``edges`` joined to one."""
    found = values.take(places)
    ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset:]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                 [None, pa.py_buffer(ends[edges]), found.buffers()[2]])


class Encoder:
    """Encodes texts by their different words, with a memory of the last ``most_pieces`` pieces of words.

    A byte-level tokenizer never joins a character to a space that follows it, so a
    text is the sum of its words, each with the space before it. Texts with a space inside
    or at the end of longer white space, where that can differ, are encoded in one piece.
    Nor does it join letters to punctuation or digits, so a word is the sum of its
    runs of letters and the rest, most of which are known from other words.
    """

    def __init__(self, path: str, most_pieces: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([UNCUT, *special])
        self.most, self.known, self.ids = most_pieces, pa.array([], pa.string()), pa.array([], pa.large_binary())
        # Most of the tokenizer's time goes into finding words. Its model alone takes a run of letters as it is,
        # with each byte spelled as a character.
        plain = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        self.letters = f"^ ?[{LATIN}]+$" if plain else r"[^\x00-\x{10ffff}]"
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in (ord(" "), *range(ord("A"), ord("ɏ") + 1))}

    def _encode(self, texts: pa.Array) -> pa.Array:
        return pa.array([array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False)], pa.large_binary())

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        spelled = "\n".join(words.to_pylist()).translate(self.spelling).split("\n") if len(words) else []
        tokenize = self.tokenizer.model.tokenize
        return pa.array([array("I", [t.id for t in tokenize(w)]).tobytes() for w in spelled], pa.large_binary())

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """The ids of each of the pieces, which are all different."""
        at = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().copy()
        older = np.ones(len(self.known), bool)
        older[at[at >= 0]] = False
        new = np.flatnonzero(at < 0)
        letters = pc.match_substring_regex(pieces.take(new), self.letters).to_numpy(zero_copy_only=False)
        runs, rest = new[letters], new[~letters]
        at[runs], at[rest] = np.split(len(self.known) + np.arange(len(new)), [len(runs)])
        found = pa.concat_arrays([self.ids, self._encode_letters(pieces.take(runs)),
                                  self._encode(pieces.take(rest))]).take(pa.array(at))
        kept = np.flatnonzero(older)[:max(0, self.most - len(pieces))]
        self.known = pa.concat_arrays([pieces, self.known.take(kept)])
        self.ids = pa.concat_arrays([found, self.ids.take(kept)])
        return found

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of each of the words, with a space before it."""
        words = pc.binary_join_element_wise("", words, " ")
        cut = pc.replace_substring_regex(words, f"([{LATIN}])([^{LATIN}])", rf"\1{CUT}\2")
        # A space or apostrophe stays with the letters after it.
        cut = pc.replace_substring_regex(cut, f"([^{LATIN} '])([{LATIN}])", rf"\1{CUT}\2")
        parts = pc.split_pattern(pc.if_else(pc.match_substring_regex(words, self.uncut), words, cut), CUT)
        found = parts.flatten().dictionary_encode()
        return _joined(self._learn(found.dictionary), found.indices, _edges(parts))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for NULL.

        Words are looked up once for each slice of texts. Arrow then lays their ids out in order of the
        texts, so those of one text are a single stretch of bytes.
        """
        texts = pc.fill_null(texts, "")
        in_one = pc.match_substring_regex(texts, IN_ONE)
        parts = pc.split_pattern(pc.if_else(in_one, "", texts), " ")
        found = parts.flatten().dictionary_encode()
        edges = _edges(parts)
        # The first word has no space before it.
        firsts = self._encode(pc.if_else(in_one, texts, pc.list_element(parts, 0)))
        ids = self._words(found.dictionary).take(found.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
        data = memoryview(ids.buffers()[2] or b"")
        for first, a, b in zip(firsts, ends[edges[:-1] + 1].tolist(), ends[edges[1:]].tolist()):
            yield first.as_py() + data[a:b]


@lru_cache(maxsize=1)
def encoder(name: str) -> Encoder:
    """The encoder of a shipped vocabulary; one Python worker keeps its memory over all its tasks."""
    return Encoder(shipped(name))
