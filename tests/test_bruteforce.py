"""Delimited intake checked against an independent reader (pandas) over the real landing files."""

from __future__ import annotations

import io

import pandas as pd
import pyarrow.parquet as pq
import pytest

from feedgate.functions.text import MISSING_VALUE_TOKENS
from feedgate.plans import intake


def _landing(folder):
    for r in pq.read_table(f"{folder}/landing_files.parquet").to_pylist():
        name = r["path"].rsplit("/", 1)[1]
        if name.startswith(("_", ".")) or not r["content"]:
            continue
        if name.lower().endswith((".csv", ".txt")):
            yield r, name


def _pandas(content):
    try:
        return pd.read_csv(io.BytesIO(content), dtype=str, keep_default_na=False, encoding="utf-8")
    except Exception:
        return None


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_read_delimited_matches_pandas(spark, folder):
    mine = {}
    for r in intake.read_delimited(spark, folder).collect():
        mine.setdefault(r.path, {})[r.row_no] = tuple("" if v is None else v for v in r.cells)
    checked = 0
    for r, _ in _landing(folder):
        df = _pandas(r["content"])
        got = mine.get(r["path"], {})
        if df is None:
            assert not got, r["path"]
            continue
        expected = [tuple(row) for row in df.itertuples(index=False)]
        assert [got[k] for k in sorted(got)] == expected, r["path"]
        checked += 1
    assert checked > 0


def test_manifest_matches_independent_rules(spark, folder):
    status = {r.source: (r.status, r.n_rows) for r in intake.ingest_manifest(spark, folder).collect()
              if r.channel == "SFTP"}
    tokens = set(MISSING_VALUE_TOKENS)
    for r, _ in _landing(folder):
        df = _pandas(r["content"])
        if df is None:
            expected = ("error", 0)
        elif len(df) == 0:
            expected = ("skipped", 0)
        else:
            names = [str(c).strip().replace(" ", "_") for c in df.columns]
            keep = [i for i, n in enumerate(names) if names.index(n) == i]
            kept = [names[i] for i in keep]
            cells = [(None if v in tokens else v.strip()) for row in df.itertuples(index=False)
                     for i, v in enumerate(row) if i in keep]
            if len({n.lower() for n in kept}) < len(kept):
                expected = ("error", 0)
            elif any(v is not None and len(v) > 500 for v in cells):
                expected = ("error", 0)
            else:
                expected = ("loaded", len(df))
        assert status[r["path"]] == expected, r["path"]
