"""Validation rules, ranking and the split on small hand-built tables."""

from __future__ import annotations

from collections import Counter

import pytest

from feedgate.operators.rules import MESSAGE_SLOTS
from feedgate.plans import profiles, validation
from feedgate.sinks.files import current_table

STAGING = "invoice_no string, invoice_dt string, cust_name string, warehouse_loc string, qty string, " \
          "price_amt string, partner_code string"
PARTNERS = "partner_code bigint, distributor_name string, mode_of_communication string"
LOCATIONS = "partner_code bigint, location string"

# A valid row; each case changes one thing in it.
BASE = ("1001", "2023-05-01", "Acme Depot", "Pune", "10", "100.0", "10000001")


def row(**changes):
    cols = ["invoice_no", "invoice_dt", "cust_name", "warehouse_loc", "qty", "price_amt", "partner_code"]
    r = dict(zip(cols, BASE))
    r.update(changes)
    return tuple(r[c] for c in cols)


def write_tables(spark, folder, staging, partners=None, locations=None):
    partners = partners if partners is not None else [(10000001, "Acme Depot", "EMAIL")]
    locations = locations if locations is not None else [(10000001, "Pune")]
    spark.createDataFrame(staging, STAGING).write.mode("overwrite").parquet(f"{folder}/staged_invoices.parquet")
    spark.createDataFrame(partners, PARTNERS).write.mode("overwrite").parquet(f"{folder}/partners.parquet")
    spark.createDataFrame(locations, LOCATIONS).write.mode("overwrite").parquet(f"{folder}/locations.parquet")
    return folder


def messages(spark, folder):
    return {tuple(r[:7]): r.error_message for r in validation.compose_messages(spark, folder).collect()}


def test_every_message_occurs(spark, scratch):
    rows = [
        row(invoice_no=None),
        row(invoice_no="X-1"),
        row(invoice_no="2003", invoice_dt=None),
        row(invoice_no="2004", invoice_dt="31-31-2023"),
        row(invoice_no="2005", invoice_dt="2030-01-01"),
        row(invoice_no="2006", cust_name=None),
        row(invoice_no="2007", warehouse_loc=""),
        row(invoice_no="2008", partner_code=""),
        row(invoice_no="2009", partner_code="P1"),
        row(invoice_no="2010", price_amt=None),
        row(invoice_no="2011", price_amt="1f"),
        row(invoice_no="2012", price_amt="99999"),
        row(invoice_no="2013", qty=None),
        row(invoice_no="2014", qty="7.0"),
        row(invoice_no="2015", qty="99999"),
        row(invoice_no="2016", cust_name="Nobody Ltd"),
        row(invoice_no="2017", warehouse_loc="Mars"),
    ] + [row(invoice_no=str(3000 + i)) for i in range(10)]
    folder = write_tables(spark, scratch, rows)
    seen = Counter()
    for msg in messages(spark, folder).values():
        for part in filter(None, msg.split(" | ")):
            seen[part] += 1
    assert set(seen) == set(MESSAGE_SLOTS)


def test_slot_order_and_warnings_pass(spark, scratch):
    rows = [row(invoice_no="1", price_amt="ERROR", qty="ERROR"),
            row(invoice_no="2", invoice_dt="bad", price_amt="5000"),
            row(invoice_no="3", price_amt="5000", invoice_dt="2030-01-01")] + \
        [row(invoice_no=str(10 + i)) for i in range(5)]
    folder = write_tables(spark, scratch, rows)
    msgs = messages(spark, folder)
    assert msgs[rows[0]] == "error: datatype mismatch - price | error: datatype mismatch - quantity"
    assert msgs[rows[1]] == "error: datatype mismatch - invoice date | warning: price out of range"
    accepted = {r.invoice_no for r in validation.accepted_rows(spark, folder).collect()}
    rejected = {r.invoice_no: r.error_message for r in validation.rejected_rows(spark, folder).collect()}
    assert 3 in accepted
    assert "warning: price out of range" in rejected["2"]


def test_means_truncate_and_count_empty_as_zero(spark, scratch):
    rows = [row(invoice_no="1", qty="10"), row(invoice_no="2", qty="11"), row(invoice_no="3", qty="   "),
            row(invoice_no="4", qty=""), row(invoice_no="5", price_amt="")]
    folder = write_tables(spark, scratch, rows)
    means = validation.column_means(spark, folder).first()
    # '   ' does not convert; '' counts as 0
    assert means.avg_qty == (10 + 11 + 0 + 10) // 4
    assert means.avg_price == pytest.approx(400.0 / 5)


def test_equal_to_mean_or_negative_is_not_high(spark, scratch):
    rows = [row(invoice_no=str(i)) for i in range(3)]
    folder = write_tables(spark, scratch, rows)
    assert validation.check_above_mean(spark, folder).count() == 0
    folder = write_tables(spark, scratch, [row(invoice_no="1", qty="20"), row(invoice_no="2", qty="-4")])
    high = {r.qty: r.qty_high for r in validation.check_above_mean(spark, folder).collect()}
    assert high == {"20": True}
    folder = write_tables(spark, scratch, [row(invoice_no="1", qty="", price_amt=""), row(qty="-4", price_amt="-4")])
    assert validation.check_above_mean(spark, folder).count() == 0


def test_empty_versus_null_name_in_master_check(spark, scratch):
    rows = [row(invoice_no="1", cust_name=""), row(invoice_no="2", cust_name=None),
            row(invoice_no="3", cust_name="ACME DEPOT  ")]
    folder = write_tables(spark, scratch, rows)
    msgs = messages(spark, folder)
    assert msgs[rows[0]] == "error: null customer name | error: distributor not in master"
    assert msgs[rows[1]] == "error: null customer name"
    assert msgs[rows[2]] == ""


def test_repeated_master_pairs_do_not_multiply(spark, scratch):
    folder = write_tables(spark, scratch, [row()], locations=[(10000001, "Pune"), (10000001, "Pune"),
                                                              (10000001, "PUNE ")])
    assert validation.accepted_rows(spark, folder).count() == 1
    assert validation.compose_messages(spark, folder).count() == 1


def test_newer_invalid_row_hides_older_valid_row(spark, scratch):
    rows = [row(invoice_no="7", invoice_dt="2023-01-01"), row(invoice_no="007", invoice_dt="2023-06-01", qty="x")]
    folder = write_tables(spark, scratch, rows)
    assert validation.accepted_rows(spark, folder).count() == 0
    rejected = validation.rejected_rows(spark, folder).collect()
    assert [r.invoice_no for r in rejected] == ["007"]
    assert validation.superseded_rows(spark, folder).count() == 1


def test_null_invoice_numbers_share_one_key(spark, scratch):
    rows = [row(invoice_no=None, qty=str(q)) for q in (1, 2, 3)]
    folder = write_tables(spark, scratch, rows)
    assert validation.rejected_rows(spark, folder).count() == 1
    assert validation.superseded_rows(spark, folder).count() == 2
    counts = validation.reconcile_counts(spark, folder).first()
    assert (counts.total_staging, counts.total_final, counts.total_error, counts.total_superseded) == (3, 0, 1, 2)


def test_exact_repeat_of_winner_is_superseded(spark, scratch):
    folder = write_tables(spark, scratch, [row(), row(), row()])
    assert validation.accepted_rows(spark, folder).count() == 1
    assert validation.superseded_rows(spark, folder).count() == 2


def test_ties_do_not_depend_on_partitioning(spark, scratch):
    rows = [row(invoice_no="5", cust_name=n) for n in ("Zed", "Acme Depot", None, "Beta")]
    folder = write_tables(spark, scratch, rows * 3)
    winners = set()
    for n in (1, 3, 7):
        df = spark.read.parquet(f"{folder}/staged_invoices.parquet").repartition(n)
        df.write.mode("overwrite").parquet(f"{folder}/shuffled/staged_invoices.parquet")
        for t in ("partners", "locations"):
            spark.read.parquet(f"{folder}/{t}.parquet").write.mode("overwrite").parquet(f"{folder}/shuffled/{t}.parquet")
        winners.add(tuple(validation.latest_per_key(spark, f"{folder}/shuffled").first()))
    assert len(winners) == 1
    assert next(iter(winners))[3] == "Acme Depot"


def test_unconvertible_dates_rank_last(spark, scratch):
    rows = [row(invoice_no="9", invoice_dt="bad"), row(invoice_no="9", invoice_dt="2020-01-01"),
            row(invoice_no="9", invoice_dt=None), row(invoice_no="9", invoice_dt="")]
    folder = write_tables(spark, scratch, rows)
    assert validation.latest_per_key(spark, folder).first().invoice_dt == "2020-01-01"


def test_reconcile_law_and_rerun(spark, scratch):
    rows = [row(invoice_no=str(i % 4), qty=str(i)) for i in range(12)] + [row(invoice_no=None)]
    folder = write_tables(spark, scratch, rows)
    first = validation.transform_and_load(spark, folder, out=f"{scratch}/out").first()
    final_1 = sorted(current_table(spark, f"{scratch}/out/final").collect())
    again = validation.transform_and_load(spark, folder, out=f"{scratch}/out").first()
    assert first == again
    assert sorted(current_table(spark, f"{scratch}/out/final").collect()) == final_1
    assert first.total_staging == first.total_final + first.total_error + first.total_superseded == 13


def test_feed_quality_counts_add_up(spark, scratch):
    rows = [row(invoice_no="1", partner_code="10000001"), row(invoice_no="1", partner_code="20000002",
                                                                invoice_dt="2024-01-01"),
            row(invoice_no="2", partner_code="x")]
    folder = write_tables(spark, scratch, rows)
    out = {r.partner_code_c: r for r in profiles.feed_quality_by_partner(spark, folder).collect()}
    assert out[10000001].n_superseded == 1
    assert out[20000002].n_error == 1
    assert out[None].n_error == 1
    assert all(r.n_staged == r.n_final + r.n_error + r.n_superseded for r in out.values())


def test_hot_keys_combine_before_the_shuffle(spark, scratch):
    # a third of the rows share the NULL key, another third one resent invoice number
    rows = [row(invoice_no=None, qty=str(i % 7 + 1)) for i in range(300)]
    rows += [row(invoice_no="4242", invoice_dt=f"2023-01-{i % 28 + 1:02d}") for i in range(300)]
    rows += [row(invoice_no=str(10_000 + i)) for i in range(300)]
    folder = write_tables(spark, scratch, rows)
    winners = validation.latest_per_key(spark, folder)
    plan = winners._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_count" in plan
    by_key = {r.key: r for r in winners.collect()}
    assert by_key[None].n_rows == 300 and by_key["4242"].n_rows == 300
    assert by_key["4242"].invoice_dt == "2023-01-28"
    counts = validation.reconcile_counts(spark, folder).first()
    assert counts.total_staging == 900 and counts.total_superseded == 598
    assert validation.superseded_rows(spark, folder).count() == 598
