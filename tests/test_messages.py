"""The 17 validation messages, row by row, checked by plain Python rules."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from feedgate.plans import validation

FIELDS = {"invoice_no": "invoice number", "invoice_dt": "invoice date", "cust_name": "customer name",
          "warehouse_loc": "warehouse location", "partner_code": "partner code", "price_amt": "price",
          "qty": "quantity"}


def whole(text):
    if text == "":
        return 0
    if text is not None and re.fullmatch("[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63:
        return int(text)


def decimal(text):
    if text == "":
        return 0.0
    if text is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if abs(float(text)) != float("inf") else None


def day(text):
    if text == "":
        return datetime(1900, 1, 1)
    text = text and re.sub(r"(:\d\d)\.\d{1,6}\Z", r"\1", text)
    for shape, layout in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d{8}", "%Y%m%d"), (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
                          (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"), (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
                          (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S")):
        if text is not None and re.fullmatch(shape, text, re.A):
            try:
                found = datetime.strptime(text, layout)
            except ValueError:
                return None
            return found if found.year >= 1753 else None


def folded(text):
    return None if text is None else text.rstrip(" ").lower()


READ = {"invoice_no": whole, "partner_code": whole, "qty": whole, "price_amt": decimal, "invoice_dt": day}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_messages(spark, folder, request):
    folder = request.getfixturevalue(folder)
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    rows = read("staged_invoices")
    names = {folded(p["distributor_name"]) for p in read("partners")}
    pairs = {(x["partner_code"], folded(x["location"])) for x in read("locations")}
    limit = {}
    for field in ("price_amt", "qty"):
        known = [v for v in (READ[field](r[field]) for r in rows) if v is not None]
        limit[field] = sum(known) / len(known) if field == "price_amt" else int(sum(known) / len(known))
    limit["invoice_dt"] = datetime(2024, 7, 1)
    high = {"price_amt": "price out of range", "qty": "quantity out of range", "invoice_dt": "future invoice date"}

    def message(row):
        found = []
        for field, label in FIELDS.items():
            value = READ.get(field, str)(row[field]) if row[field] is not None else None
            if not row[field]:
                found.append(f"error: null {label}")
            elif value is None:
                found.append(f"error: datatype mismatch - {label}")
            elif field in limit and value > limit[field]:
                found.append(f"warning: {high[field]}")
        if row["cust_name"] is not None and folded(row["cust_name"]) not in names - {None}:
            found.append("error: distributor not in master")
        code, place = whole(row["partner_code"]), row["warehouse_loc"]
        if code is not None and place is not None and (code, folded(place)) not in pairs:
            found.append("error: partner-location mismatch")
        return " | ".join(found)

    want = sorted((*(str(r[c]) for c in validation.STAGING_COLUMNS), message(r)) for r in rows)
    got = sorted((*(str(r[c]) for c in validation.STAGING_COLUMNS), r.error_message)
                 for r in validation.compose_messages(spark, folder).collect())
    assert got == want
    errors = validation.rejected_rows(spark, folder).collect()
    known = set(want)
    assert errors and all((*(str(r[c]) for c in validation.STAGING_COLUMNS), r.error_message) in known for r in errors)
    assert all("error:" in r.error_message for r in errors)
