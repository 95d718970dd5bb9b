"""Outliers, medians and hidden invoices against plain Python over the odd tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from feedgate.functions.casts import canonical_key
from feedgate.operators.medians import exact_medians
from feedgate.operators.rules import STAGING_COLUMNS, Rule, column_means, with_messages
from feedgate.plans import recovery, validation
from feedgate.sinks.files import current_table
from feedgate.workspace import read_table

AS_OF = "2024-07-01 00:00:00"


@pytest.fixture(scope="module")
def judged(spark, odd_dir):
    """All staging rows with their key, converted values and messages."""
    staging = read_table(spark, odd_dir, "staged_invoices")
    rows = with_messages(staging, column_means(staging), read_table(spark, odd_dir, "partners"),
                         read_table(spark, odd_dir, "locations"), AS_OF)
    return rows.withColumn("key", canonical_key("invoice_no")).collect()


@pytest.mark.parametrize("most", [3, 100, 1_000_000])
def test_medians_are_exact(spark, most):
    rng = random.Random(1)
    groups = {1: [rng.lognormvariate(3, 4) for _ in range(3001)], 2: [5.0] * 900 + [1.0] * 100, 3: [7.5], 4: [1.0, 2.0],
              5: [float(rng.randint(-9, 9)) for _ in range(1000)], 6: [-1e300, 1e300, 0.0, 3.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(1, None), (7, None)]
    found = exact_medians(spark.createDataFrame(rows, "g int, v double").repartition(5), ["g"], "v", most).collect()
    assert {r.g: r.typical for r in found} == {g: median(v) for g, v in groups.items()}


def test_outliers_match_plain_medians(spark, odd_dir, judged):
    values = defaultdict(list)
    for r in judged:
        if r.partner_code not in (None, "") and r.partner_code_c is not None:
            for field, value in (("price_amt", r.price_amt_c), ("qty", r.qty_c)):
                if r[field] not in (None, "") and value is not None:
                    values[r.partner_code_c, field].append((r.invoice_no, float(value), r.has_error))
    want = Counter()
    for (code, field), rows in values.items():
        typical = median(v for _, v, _ in rows)
        want.update((code, no, field, v, typical, bad) for no, v, bad in rows if typical > 0 and v > 10 * typical)
    assert Counter(map(tuple, recovery.rejected_value_outliers(spark, odd_dir, as_of=AS_OF).collect())) == want
    assert want


def test_hidden_invoices_match_a_plain_ranking(spark, odd_dir, judged):
    by_key = defaultdict(list)
    for r in judged:
        by_key[r.key].append(r)
    want = Counter()
    for rows in by_key.values():
        for c in reversed(STAGING_COLUMNS):
            rows.sort(key=lambda r: (r[c] is None, (r[c] or "").encode()))
        rows.sort(key=lambda r: (r.invoice_dt_c is None, -r.invoice_dt_c.timestamp() if r.invoice_dt_c else 0))
        good = [r for r in rows if not r.has_error]
        if rows[0].has_error and good:
            g = good[0]
            want[g.invoice_no_c, g.invoice_dt_c, g.cust_name, g.warehouse_loc, g.qty_c, g.price_amt_c, g.partner_code_c,
                 rows[0].error_message, rows[0].partner_code] += 1
    found = recovery.hidden_valid_invoices(spark, odd_dir, AS_OF)
    assert Counter(map(tuple, found.collect())) == want
    assert want
    accepted = validation.accepted_rows(spark, odd_dir, AS_OF)
    assert found.join(accepted, "invoice_no", "left_semi").isEmpty()


def test_added_rules_only_reject(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    plain = validation.validate_with_added_rules(spark, odd_dir, rules=[], as_of=AS_OF)
    accepted = validation.accepted_rows(spark, odd_dir, AS_OF).count()
    assert plain.where("accepted").count() == accepted
    rules = [Rule("qty", "error: odd quantity", F.col("qty_c") % 2 == 1),
             Rule("cust_name", "warning: long name", F.length("cust_name") > 10)]
    found = validation.validate_with_added_rules(spark, odd_dir, rules, AS_OF, out=f"{scratch}/v").collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter(tuple(r)[:7] for r in plain.collect())
    messages = {tuple(r)[:7]: r.error_message for r in validation.compose_messages(spark, odd_dir, AS_OF).collect()}
    for r in found:
        want = [m for m in messages[tuple(r)[:7]].split(" | ") if m]
        if r.qty and r.qty.strip("+-").isascii() and r.qty.strip("+-").isdigit() and int(r.qty) % 2 and int(r.qty) > 0:
            want.append("error: odd quantity")
        if r.cust_name and len(r.cust_name) > 10:
            want.append("warning: long name")
        assert [f.message for f in r.findings] == want
        assert all(f.severity == f.message.split(":")[0] for f in r.findings)
        assert r.accepted == (not any(m.startswith("error:") for m in want))
    tables = [current_table(spark, f"{scratch}/v/{t}") for t in ("final", "error")]
    assert tables[0].count() == sum(r.accepted for r in found)
    assert tables[1].where("error_message like '%error: odd quantity%'").count() > 0
    with pytest.raises(ValueError, match="must start with"):
        Rule("qty", "odd quantity", F.col("qty_c") > 0)
