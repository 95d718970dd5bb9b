"""Repaired values against the same repairs made in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from feedgate.operators.rules import STAGING_COLUMNS
from feedgate.plans import validation
from feedgate.plans.repair import repair, repair_and_load
from feedgate.sinks.files import current_table
from feedgate.workspace import read_table

AS_OF = "2024-07-01 00:00:00"
SCHEMA = ", ".join(f"{c} string" for c in STAGING_COLUMNS)
GOOD = {"invoice_no": "1", "invoice_dt": "2023-01-02", "cust_name": "A", "warehouse_loc": "B", "qty": "3",
        "price_amt": "4.5", "partner_code": "6"}


@pytest.mark.parametrize("field, text, want", [
    ("invoice_no", "INV-7.0", "7"), ("invoice_no", " inv-12 ", "12"), ("invoice_no", "INV-", "INV-"),
    ("invoice_no", "INV-INV-7", "INV-INV-7"), ("invoice_no", "1,234", "1,234"), ("invoice_no", "7.", "7."),
    ("invoice_no", "\xa07.000", "7"), ("invoice_dt", " 2023-01-02\t", "2023-01-02"), ("invoice_dt", " ", " "),
    ("invoice_dt", "2023-01-02.0", "2023-01-02.0"), ("qty", "1,234", "1234"), ("qty", "1,234.00", "1234"),
    ("qty", "12,34", "12,34"), ("qty", "1234,567", "1234,567"), ("qty", "-1,234,567", "-1234567"), ("qty", "1.5", "1.5"),
    ("qty", "", ""), ("price_amt", "1,234.50", "1234.50"), ("price_amt", "1,234.5,6", "1,234.5,6"),
    ("price_amt", "1,234e2", "1234e2"), ("price_amt", "$5", "$5"), ("partner_code", "10.0", "10"),
    ("partner_code", "1,000", "1,000"), ("partner_code", None, None), ("cust_name", " A ", " A ")])
def test_one_value(spark, field, text, want):
    row = repair(spark.createDataFrame([{**GOOD, field: text}], SCHEMA)).first()
    assert row[field] == want
    assert row.delivered[field] == text
    assert all(row[c] == GOOD[c] for c in STAGING_COLUMNS if c != field)


def respelled(field, text):
    text = text.strip()
    if field == "invoice_no" and text[:4].upper() == "INV-":
        text = text[4:]
    if field in ("qty", "price_amt"):
        whole = re.match(r"[+-]?([0-9,]*)", text)
        parts = whole[1].split(",")
        if len(parts) > 1 and 1 <= len(parts[0]) <= 3 and all(len(p) == 3 for p in parts[1:]):
            text = whole[0].replace(",", "") + text[whole.end():]
    if field in ("invoice_no", "qty", "partner_code") and "." in text and not text.rsplit(".", 1)[1].strip("0"):
        text = text.rsplit(".", 1)[0] if not text.endswith(".") else text
    return text


def test_the_load_equals_one_of_repaired_rows(spark, odd_dir, scratch):
    # the odd rows, some of them spelled worse for the test
    rows = [list(r) for r in read_table(spark, odd_dir, "staged_invoices").collect()]
    at = {c: i for i, c in enumerate(STAGING_COLUMNS)}
    for n, r in enumerate(rows):
        for c, change in (("invoice_no", "INV-{}.0"), ("qty", " {}"), ("partner_code", "{}.00"), ("invoice_dt", "{} ")):
            if r[at[c]] and (n + at[c]) % 5 == 0:
                r[at[c]] = change.format(r[at[c]])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/in/staged_invoices.parquet")
    for t in ("partners", "locations"):
        read_table(spark, odd_dir, t).write.parquet(f"{scratch}/in/{t}.parquet")
    typed = {"invoice_no": "invoice_no_c", "qty": "qty_c", "partner_code": "partner_code_c"}
    ints = validation.safe_cast_integers(spark, f"{scratch}/in")
    converts = {c: {r[0] for r in ints.where(f"{t} is not null").select(c).distinct().collect()} for c, t in typed.items()}
    for c, job in (("invoice_dt", validation.safe_cast_timestamps), ("price_amt", validation.safe_cast_floats)):
        converts[c] = {r[0] for r in job(spark, f"{scratch}/in").where(f"{c}_c is not null").select(c).distinct().collect()}

    plain_dates = {r[0] for r in validation.safe_cast_timestamps(spark, odd_dir).where("invoice_dt_c is not null").collect()}

    def number(c, text):
        if c == "invoice_dt":
            return text in plain_dates
        return re.fullmatch(r"[+-]?\d+(\.\d+)?" if c == "price_amt" else r"[+-]?\d{1,18}", text, re.ASCII)

    for r in rows:
        for c in converts:
            if r[at[c]] is not None and r[at[c]] not in converts[c] and number(c, respelled(c, r[at[c]])):
                r[at[c]] = respelled(c, r[at[c]])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/want/staged_invoices.parquet")
    for t in ("partners", "locations"):
        read_table(spark, odd_dir, t).write.parquet(f"{scratch}/want/{t}.parquet")

    found = repair_and_load(spark, f"{scratch}/in", AS_OF, out=f"{scratch}/out")
    want = validation.accepted_rows(spark, f"{scratch}/want", AS_OF)
    assert Counter(map(tuple, found.drop("repaired").collect())) == Counter(map(tuple, want.collect()))
    assert found.where("size(repaired) > 1").count() > 0
    errors = current_table(spark, f"{scratch}/out/error")
    assert errors.count() == validation.rejected_rows(spark, f"{scratch}/want", AS_OF).count()
    staged = read_table(spark, f"{scratch}/in", "staged_invoices")
    assert errors.select(*STAGING_COLUMNS).subtract(staged).isEmpty()


def test_rows_equal_after_repair_are_ranked_as_delivered(spark, scratch, odd_dir):
    for t in ("partners", "locations"):
        read_table(spark, odd_dir, t).write.parquet(f"{scratch}/{t}.parquet")
    name = read_table(spark, odd_dir, "partners").where("distributor_name != ''").first().distributor_name
    place = read_table(spark, odd_dir, "locations").where("partner_code is not null and location != ''").first()
    row = {**GOOD, "cust_name": name, "warehouse_loc": place.location, "partner_code": str(place.partner_code)}
    rows = [{**row, "qty": q} for q in ("3", "3.0", " 3")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/staged_invoices.parquet")
    assert [r.repaired for r in repair_and_load(spark, scratch, AS_OF, out=f"{scratch}/out").collect()] == [["qty"]]
    kept = current_table(spark, f"{scratch}/out/validated").first().delivered.asDict()
    assert kept == {c: row[c] for c in ("invoice_no", "invoice_dt", "price_amt", "partner_code")} | {"qty": " 3"}
