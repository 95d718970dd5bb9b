"""Monthly totals add up to the accepted invoices they are made of."""

from __future__ import annotations

from collections import defaultdict

import pytest

from feedgate.plans import profiles, validation


def test_monthly_totals_match_accepted_rows(spark, small_dir):
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in validation.accepted_rows(spark, small_dir).collect():
        total = want[r.partner_code, r.warehouse_loc.rstrip(" ").lower(), r.invoice_dt.date().replace(day=1)]
        total[0] += 1
        total[1] += r.qty
        total[2] += r.price_amt
    got = {(r.partner_code, r.location_key, r.month): [r.n_invoices, int(r.total_qty), r.total_price]
           for r in profiles.monthly_invoice_totals(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())
