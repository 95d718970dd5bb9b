"""Conversation repair against a search over all edits, with conversations cut into very short segments."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from feedgate.llm.dialogue import repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, state string, at string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost, audit and repaired rows of (role, text) pairs, by trying all edits."""
    seen, must_go = set(), []
    for role, text in rows:
        must_go.append(not (text or "").strip(" \t\n\x0b\x0c\r") or (role, text) in seen)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted=0):
        done = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def take(cost, letter, row, rest):
            if rest:
                done.append((cost + rest[0], letter + rest[1], row + rest[2]))

        if i < len(rows):
            role, text = rows[i]
            take(3, "D", (), best(i + 1, last))
            if not must_go[i]:
                cut = text.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?"
                if role and role[0] in NEXT[last]:
                    take(cut, "K", ((role, text),), best(i + 1, role[0]))
                for new in ("user", "assistant"):
                    if new[0] in NEXT[last]:
                        take(2 + cut, "R", ((new, text),), best(i + 1, new[0]))
        if inserted < 3:
            for new in ("user", "assistant"):
                if new[0] in NEXT[last]:
                    take(2, "I", ((new, ""),), best(i, new[0], inserted + 1))
        return min(done) if done else None

    return best(0, "")


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns: random roles and faults, and long runs of one kind."""
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "no", "Why?", "", " \n", None, "so. ", "a b c!"]
    chats = {i: [(rng.choice(roles), rng.choice(texts) or rng.choice(["", f"{n}.", None]))
                 for n in range(rng.randint(1, 14))] for i in range(60)}
    chats[100] = [("user", "Same.")] * 20 + [("assistant", "Done.")]
    chats[101] = [("tool", f"{n}.") for n in range(17)]
    chats[102] = [(("user", "assistant")[n % 2], f"{n}.") for n in range(31)]
    chats[103] = [("system", "Be kind."), *chats[102]]
    return chats


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_edits_are_the_cheapest(spark, conversations, size):
    rows = [(c, t, role, text, "x", "y") for c, chat in conversations.items() for t, (role, text) in enumerate(chat)]
    report = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), size=size).collect()}
    assert set(report) == set(conversations)
    for c, chat in conversations.items():
        cost, audit, kept = cheapest([(role or "", text or "") for role, text in chat])
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert (report[c].cost, report[c].audit, report[c].repaired_sha256) == (cost, audit, digest), (c, chat)


def test_odd_conversations(spark):
    rows = [(None, None, None, None, None, None)] * 2 + [(1, 5, "user", "Hi.", "", ""), (1, 9, "assistant", "Yes.", "", "")]
    found = repair_report(spark.createDataFrame(rows, SCHEMA), ids=spark.createDataFrame([(1,), (2,), (None,)], "conv_id bigint"))
    none = hashlib.sha256().hexdigest()
    digest = hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert {tuple(r) for r in found.collect()} == {
        (1, 3, 0, 0, 0, 0, 0, "KK", digest), (2, 0, 0, 0, 0, 0, 0, "", none), (None, 0, 2, 0, 0, 1, 6, "DD", none)}
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
