"""One bad file or message fails alone, and results outlive later runs."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from email.message import EmailMessage

import pytest
from pyspark.sql import functions as F

from feedgate.functions.casts import to_double, to_long, to_timestamp_ntz
from feedgate.operators.rules import column_means, mean_parts, means_of_parts
from feedgate.plans import intake
from feedgate.sources.parsers import ParseError, parse_delimited, read_message
from feedgate.sources.xlsx import read_sheet, write_sheet

HEADER = b"invoice_no,invoice_dt,cust_name,warehouse_loc,qty,price_amt,partner_code\n"
LINE = b"7,2024-01-02,Shop,Here,1,2.5,10\n"
NOW = datetime(2024, 6, 1)


def damaged_workbook() -> bytes:
    """A workbook with a flipped byte in the compressed sheet; made up for the test."""
    content = bytearray(write_sheet(["a", "b"], [["x" * 500, str(i)] for i in range(200)], [10, 10]))
    with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
        sheet = max(z.infolist(), key=lambda i: i.file_size)
    for i in range(sheet.header_offset + 60, sheet.header_offset + 90):
        content[i] ^= 0xFF
    return bytes(content)


def landing(spark, folder, files):
    rows = [(f"/landing/inbound/20240601/{n}", NOW, len(c), bytearray(c)) for n, c in files.items()]
    spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length bigint, content binary").write.parquet(
        f"{folder}/landing_files.parquet")


def mailbox(spark, folder, messages=()):
    rows = [(i, "Sent Mail", NOW, bytearray(m)) for i, m in enumerate(messages, 1)]
    spark.createDataFrame(rows, "uid bigint, folder string, received_at timestamp_ntz, raw binary").write.parquet(
        f"{folder}/mail_messages.parquet")


def test_bad_files_fail_alone(spark, scratch):
    open_quote = HEADER + LINE * 6000 + b'8,"open' + LINE * 6000
    landing(spark, scratch, {"customer1.csv": HEADER + LINE, "customer2.csv": HEADER + b"x" * 200_000 + b",,,,,,\n" + LINE,
                             "customer3.csv": open_quote, "customer4.xlsx": damaged_workbook(),
                             "customer5.csv": HEADER + LINE * 3})
    odd = EmailMessage()
    odd["Subject"] = "Invoice placeholder"
    odd.set_content("see the attached file")
    odd.add_attachment(HEADER + LINE, maintype="text", subtype="csv", filename="customer8.csv")
    # Encoded words that can't be decoded, in the subject and in the name of the attachment.
    raw = odd.as_bytes().replace(b"Invoice placeholder", b"Invoice =?utf-8?b?abcde?=").replace(
        b'customer8.csv', b'=?utf-8?b?abcde?= customer8.csv')
    mailbox(spark, scratch, [raw])
    found = {r.source.rsplit("/", 1)[-1]: r for r in intake.ingest_manifest(spark, scratch).collect()}
    assert {k: v.status for k, v in found.items()} == {
        "customer1.csv": "loaded", "customer2.csv": "error", "customer3.csv": "error", "customer4.xlsx": "error",
        "customer5.csv": "loaded", "1": "loaded"}
    assert "longer than" in found["customer2.csv"].reason


@pytest.mark.parametrize("first,second", [
    (intake.standardize_columns, intake.drop_duplicate_columns)
    ])
def test_results_outlive_later_runs(spark, small_dir, first, second):
    held = first(spark, small_dir)
    second(spark, small_dir).count()
    assert held.count() > 0


def test_casts_reject_line_feeds(spark):
    row = spark.createDataFrame([("7\n", "12.5\n", "2023-01-02\n", "20230102\n")], "a string, b string, c string, d string")
    assert list(row.select(to_long("a"), to_double("b"), to_timestamp_ntz("c"), to_timestamp_ntz("d")).first()) == [None] * 4


@pytest.mark.parametrize("parts", [1, 4, 7])
def test_mean_of_equal_prices_is_that_price(spark, parts):
    rows = spark.range(700, numPartitions=parts).select(F.lit("1").alias("qty"), F.lit("19.99").alias("price_amt"))
    assert column_means(rows).first().avg_price == 19.99
    halves = [rows.where(f"id % 2 = {k}") if "id" in rows.columns else rows for k in (0, 1)]
    sums = halves[0].agg(*mean_parts()).union(halves[1].agg(*mean_parts()))
    assert means_of_parts(sums).first().avg_price == 19.99


def test_delimited_quotes_and_carriage_returns():
    assert parse_delimited(b"a,b\r\n1\r2,3\r\n") == (["a", "b"], [["1\r2", "3"]])
    assert parse_delimited(b'a,b\n"x"y,"2\r\n3"\n')[1] == [["xy", "2\r\n3"]]
    with pytest.raises(ParseError):
        parse_delimited(b'a,b\n"x"y,1\n2,"open\n3,4\n')


def test_workbook_keeps_carriage_returns_and_reads_dates():
    assert read_sheet(write_sheet(["a"], [["x\r\ny"]], [5]))[1] == ["x\r\ny"]
    content = io.BytesIO(write_sheet(["day"], [["@"]], [5]))
    out = io.BytesIO()
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(content) as old, zipfile.ZipFile(out, "w") as new:
        for item in old.namelist():
            text = old.read(item)
            if item.startswith("xl/worksheets/"):
                text = (f'<worksheet xmlns="{main}"><sheetData><row><c s="1"><v>45180</v></c><c><v>45180</v></c>'
                        '<c s="1"><v>45180.5</v></c></row></sheetData></worksheet>').encode()
            if item != "xl/styles.xml":
                new.writestr(item, text)
        new.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                      "</cellXfs></styleSheet>")
    assert read_sheet(out.getvalue()) == [["2023-09-11 00:00:00", "45180", "2023-09-11 12:00:00"]]


def test_attached_message_keeps_its_bytes():
    inner, outer = EmailMessage(), EmailMessage()
    inner["Subject"] = "Old"
    inner.set_content("body of the old one")
    outer["Subject"] = "invoice"
    outer.set_content("see below")
    outer.add_attachment(inner)
    attached = read_message(outer.as_bytes(), "invoice")[2]
    assert b"body of the old one" in attached[0][1]
