"""Past runs, returned records and proposed mappings against one step at a time."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from email import message_from_bytes
from email.utils import parseaddr

import pytest

from feedgate.functions.casts import canonical_key
from feedgate.operators import split
from feedgate.operators.rules import STAGING_COLUMNS
from feedgate.plans import intake
from feedgate.sources import intake as I
from feedgate.sources.parsers import read_sender
from feedgate.workspace import read_table

AS_OF = "2024-07-01 00:00:00"


@pytest.fixture(scope="module")
def decoded(spark, odd_dir, tmp_path_factory):
    """Manifest and cleaned records of all delivered files."""
    out = str(tmp_path_factory.mktemp("decoded"))
    cands = intake.candidates(spark, odd_dir, as_of=AS_OF, out=out)
    headers, cleaned = intake.decode(spark, cands, out)
    I.manifest(cands, headers, cleaned).write.parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest"), cleaned


def months(first, last):
    """The starts of months after ``first``, up to the first after ``last``."""
    at = first
    while at <= last:
        at = datetime(at.year + at.month // 12, at.month % 12 + 1, 1)
        yield at


def test_delivered_rows_are_read_without_the_many_files_of_the_store(spark, odd_dir, scratch):
    files, rows = intake.load_raw(spark, intake.candidates(spark, odd_dir, as_of=AS_OF, out=scratch), scratch)
    stored = spark.read.schema(rows.schema).parquet(f"{scratch}/raw").select(*rows.columns)
    assert Counter(map(str, rows.collect())) == Counter(map(str, stored.collect()))
    assert rows.count() and not any("/raw/" in f for f in rows.inputFiles())


@pytest.mark.parametrize("header, want", [
    (b"From: \"Sales, North\" <a@b.invalid>\nSubject: x\n\nFrom: c@d.invalid", "a@b.invalid"),
    (b"from: a@b.invalid\r\n\r\n", "a@b.invalid"), (b"From: =?utf-8?q?M=C3=A4rz?=\n <a@b.invalid>\n\n", "a@b.invalid"),
    (b"Subject: x\n\nFrom: c@d.invalid", None), (b"", None)])
def test_sender(header, want):  # made-up messages
    assert read_sender(header) == want
