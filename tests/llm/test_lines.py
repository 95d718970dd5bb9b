"""Shared lines against DuckDB over the tables, and against plain Python over small made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from compare import diff, duck_rows
from feedgate.llm import lines

SPACE = " \t\n\x0b\x0c\r"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = lines.line_dedup_digest(spark, folder)
    columns, want = duck_rows(folder, lines.LINE_DEDUP_DIGEST_SQL)
    assert found.columns == columns
    assert not diff(found.collect(), want)


def test_small_texts_match_plain_python(spark):
    rng = random.Random(2)
    stock = [" One shared line here", "one SHARED line here\t", "short", "", "Ünïcode line, shared", "ünïcode line, shared",
             "x" * 50, *[f"line number {i} is rare" for i in range(40)]]
    rows = [(rng.choice([None, *range(30)]), "\n".join(rng.choices(stock, k=rng.randint(1, 9))), f"k{i}") for i in range(90)]
    rows += [(50, None, "null"), (51, "", "empty"), (52, "\n\n", "lines"), (53, "the only one of its kind", "x")] * 2
    rows += [(60 + i, "hot line of every document\n" * 40 + str(i), "hot") for i in range(40)]

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    want = []
    for doc, text, other in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == (-1 if doc is None else doc)]
        want.append((doc, "\n".join(kept), other, len(split), len(split) - len(kept)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, keeper string").repartition(4)
    found = lines.drop_common_lines(table)
    assert found.columns == ["doc_id", "text", "keeper", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert lines.drop_common_lines(table.limit(0)).collect() == []


def test_runs_are_compacted_and_settled_lines_left_out(spark):
    index = lines.LineRuns(min_documents=2, fanout=2)
    for doc in range(9, 2, -1):
        index.add(spark.createDataFrame([(1, 1, doc), (doc, 2, doc)], "h1 bigint, h2 bigint, doc bigint"))
        assert all(len(level) < 2 for level in index.levels)
    assert [tuple(r) for r in index.common().collect()] == [(1, 1, 9)]
    assert [len(level) for level in index.levels] == [1, 1, 1]
    assert index.levels[0][0].count() == 1
