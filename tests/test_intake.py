"""Landing-folder and mailbox intake over small hand-built inputs.

All files, messages and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from email.message import EmailMessage
from email.mime.application import MIMEApplication
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText

import pyarrow as pa
import pytest

from feedgate.plans import intake
from feedgate.sources import intake as I
from feedgate.sources.parsers import decode_file_name, decode_subject
from feedgate.sources.xlsx import write_sheet

LANDING = "path string, modified_at timestamp_ntz, length bigint, content binary"
MAIL = "uid bigint, folder string, received_at timestamp_ntz, raw binary"
MAPPINGS = ("table_name string, invoice_no string, invoice_dt string, cust_name string, warehouse_loc string, "
            "qty string, price_amt string, partner_code string")

T0 = dt.datetime(2024, 1, 1)


def landing_row(name, content: bytes, day: int = 1):
    return (f"/landing/inbound/202401{day:02d}/{name}", T0 + dt.timedelta(days=day), len(content), content)


GOOD = ("\ufeff invoice no ,date,cust\r\n"
        '1,2024-01-02,"Acme, Inc."\r\n'
        '2,,"multi\nline ""quoted"""\r\n'
        "\r\n"
        "3,NA, NA\r\n"
        "4,\t2024-01-03\t\r\n").encode("utf-8")


def write_landing(spark, folder, rows):
    spark.createDataFrame(rows, LANDING).write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")


def write_mail(spark, folder, rows):
    spark.createDataFrame(rows, MAIL).write.mode("overwrite").parquet(f"{folder}/mail_messages.parquet")


@pytest.fixture()
def landing_folder(spark, scratch):
    workbook = write_sheet(["inv", "qty"], [["10", "5"], [None, "6"], ["12", None, "extra"]])
    rows = [
        landing_row("customer1.csv", GOOD, 1),
        landing_row("customer1.CSV", b"invoice no,date,cust\n9,2024-02-02,Late Corp\n", 2),
        landing_row("dups.txt", b"a b,a_b,c\n1,2,3\n"),
        landing_row("case.csv", b"Qty,qty\n1,2\n"),
        landing_row("long.csv", b"a,b\n1,2,3\n"),
        landing_row("header_only.csv", b"a,b\r\n"),
        landing_row("scan.pdf", b"%PDF-1.4 made up"),
        landing_row("empty.csv", b""),
        landing_row("_tmp_customer4.csv", b"partial"),
        landing_row(".hidden.csv", b"a\n1\n"),
        landing_row("book.xlsx", workbook),
        landing_row("broken.xlsx", workbook[:40]),
        landing_row("My feed.v2.CSV", b"x,y\n1,2\n"),
        landing_row("latin.csv", "a,b\nCaf\xe9,1\n".encode("latin-1")),
        landing_row("wide.csv", b"a,b\n" + b"x" * 501 + b",1\n"),
        landing_row("unterminated.csv", b'a,b\n1,"open\n'),
    ]
    write_landing(spark, scratch, rows)
    write_mail(spark, scratch, [])
    return scratch


def by_file(df, key="file_name"):
    return {getattr(r, key): r for r in df.collect()}


def test_scan_skips_hidden_and_empty(spark, landing_folder):
    names = {r.file_name for r in intake.scan_landing_files(spark, landing_folder).collect()}
    assert "empty.csv" not in names and "_tmp_customer4.csv" not in names and ".hidden.csv" not in names
    assert "scan.pdf" in names and "My feed.v2.CSV" in names


def test_classify_and_table_names(spark, landing_folder):
    kinds = {r.file_name: r.kind for r in intake.classify_files(spark, landing_folder).collect()}
    assert kinds["customer1.CSV"] == "delimited" and kinds["book.xlsx"] == "workbook"
    assert kinds["scan.pdf"] == "unsupported"
    tables = {r.file_name: r.table_name for r in intake.derive_table_names(spark, landing_folder).collect()}
    assert tables["My feed.v2.CSV"] == "raw_My_feed"


def test_read_delimited_keeps_cells_as_written(spark, landing_folder):
    rows = [r for r in intake.read_delimited(spark, landing_folder).collect() if r.path.endswith("/customer1.csv")]
    rows.sort(key=lambda r: r.row_no)
    assert rows[0].header == [" invoice no ", "date", "cust"]
    assert [r.cells for r in rows] == [
        ["1", "2024-01-02", "Acme, Inc."],
        ["2", "", 'multi\nline "quoted"'],
        ["3", "NA", " NA"],
        ["4", "\t2024-01-03\t", None],
    ]
    failed = {r.path.rsplit("/", 1)[1] for r in intake.read_delimited(spark, landing_folder).collect()}
    assert not failed & {"long.csv", "latin.csv", "unterminated.csv", "header_only.csv"}


def test_read_workbooks(spark, landing_folder):
    rows = sorted(intake.read_workbooks(spark, landing_folder).collect(), key=lambda r: r.row_no)
    assert [r.cells for r in rows] == [["10", "5", None], [None, "6", None], ["12", None, "extra"]]
    assert rows[0].header == ["inv", "qty", None]


def test_header_cleanup(spark, landing_folder):
    cols = [r for r in intake.drop_duplicate_columns(spark, landing_folder).collect() if r.path.endswith("dups.txt")]
    assert [(r.clean_name, r.kept) for r in sorted(cols, key=lambda r: r.position)] == [
        ("a_b", True), ("a_b", False), ("c", True)]
    std = [r for r in intake.standardize_columns(spark, landing_folder).collect() if r.path.endswith("book.xlsx")]
    assert [r.clean_name for r in sorted(std, key=lambda r: r.position)] == ["inv", "qty", "Unnamed:_2"]


def test_manifest_statuses(spark, landing_folder):
    m = by_file(intake.ingest_manifest(spark, landing_folder))
    expected = {
        "customer1.csv": ("loaded", 4), "customer1.CSV": ("loaded", 1), "dups.txt": ("loaded", 1),
        "case.csv": ("error", 0), "long.csv": ("error", 0), "header_only.csv": ("skipped", 0),
        "scan.pdf": ("skipped", 0), "book.xlsx": ("loaded", 3), "broken.xlsx": ("error", 0),
        "My feed.v2.CSV": ("loaded", 1), "latin.csv": ("error", 0), "wide.csv": ("error", 0),
        "unterminated.csv": ("error", 0),
    }
    assert {k: (v.status, v.n_rows) for k, v in m.items()} == expected
    assert all((v.reason is None) == (v.status == "loaded") for v in m.values())


def test_raw_tables_hold_latest_cleaned_file(spark, landing_folder, scratch):
    raw = intake.ingest_landing_invoices(spark, landing_folder, out=f"{scratch}/intake").collect()
    tables = {}
    for r in raw:
        tables.setdefault(r.table_name, []).append(r)
    assert set(tables) == {"raw_customer1", "raw_dups", "raw_book", "raw_My_feed"}
    latest = tables["raw_customer1"]
    assert [r.cells for r in latest] == [["9", "2024-02-02", "Late Corp"]]
    assert latest[0].columns == ["invoice_no", "date", "cust"]
    again = intake.ingest_landing_invoices(spark, landing_folder, out=f"{scratch}/intake")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, raw))


def test_cells_are_marked_then_trimmed(spark, scratch):
    write_landing(spark, scratch, [landing_row("customer1.csv", GOOD, 1)])
    write_mail(spark, scratch, [])
    raw = sorted(intake.ingest_landing_invoices(spark, scratch, out=f"{scratch}/intake").collect(),
                 key=lambda r: r.row_no)
    assert [r.cells for r in raw] == [
        ["1", "2024-01-02", "Acme, Inc."],
        ["2", None, 'multi\nline "quoted"'],
        ["3", None, "NA"],
        ["4", "2024-01-03", None],
    ]


def _message(subject, parts, *, nested=None):
    msg = MIMEMultipart()
    msg["From"] = "feeds@partner.example.invalid"
    msg["To"] = "intake@example.invalid"
    if subject is not None:
        msg["Subject"] = subject
    msg.attach(MIMEText("Please find the files attached."))
    for name, payload, disposition in parts:
        part = MIMEApplication(payload)
        if disposition == "inline":
            part.add_header("Content-Disposition", "inline", filename=name)
        elif name is None:
            part.add_header("Content-Disposition", "attachment")
        else:
            part.add_header("Content-Disposition", "attachment", filename=name)
        msg.attach(part)
    if nested:
        inner = MIMEMultipart()
        for name, payload in nested:
            p = MIMEApplication(payload)
            p.add_header("Content-Disposition", "attachment", filename=name)
            inner.attach(p)
        msg.attach(inner)
    return msg.as_bytes()


@pytest.fixture()
def mail_folder(spark, scratch):
    feed = b"invoice_no,qty\n1,2\n"
    encoded = "=?utf-8?b?" + __import__("base64").b64encode("customer7_révisé.csv".encode()).decode() + "?="
    rows = [
        (1, "Sent Mail", T0, _message("Invoice batch 1", [("customer2.csv", feed, "attachment"),
                                                          ("notes.csv", feed, "inline"),
                                                          (None, feed, "attachment"),
                                                          ("zero.csv", b"", "attachment"),
                                                          (encoded, feed, "attachment")],
                                      nested=[("customer3.txt", feed)])),
        (2, "INBOX", T0, _message("Invoice batch 2", [("customer4.csv", feed, "attachment")])),
        (3, "Sent Mail", T0, _message("=?utf-8?q?Re:_INVOICES_for_you?=", [("customer5.csv", feed, "attachment")])),
        (4, "Sent Mail", T0, _message(None, [("customer6.csv", feed, "attachment")])),
        (5, "Sent Mail", T0, _message("Out of office", [("customer8.csv", feed, "attachment")])),
        (6, "Sent Mail", T0 + dt.timedelta(days=1), _message("invoice", [("customer2.csv", b"invoice_no,qty\n5,6\n",
                                                                         "attachment"),
                                                                        ("scan.pdf", b"", "attachment")])),
    ]
    write_mail(spark, scratch, rows)
    write_landing(spark, scratch, [landing_row("customer2.csv", b"invoice_no,qty\n7,8\n", 1)])
    return scratch


def test_filter_messages(spark, mail_folder):
    kept = {r.uid: r.subject for r in intake.filter_messages(spark, mail_folder).collect()}
    assert kept == {1: "Invoice batch 1", 3: "Re: INVOICES for you", 6: "invoice"}


def test_extract_and_name_attachments(spark, mail_folder):
    att = {(r.uid, r.position): r for r in intake.extract_attachments(spark, mail_folder).collect()}
    assert [att[(1, p)].raw_name for p in range(1, 6)][:2] == ["customer2.csv", None]
    assert att[(1, 3)].length == 0
    assert att[(1, 5)].raw_name == "customer3.txt"
    names = {(r.uid, r.position): (r.file_name, r.named) for r in intake.resolve_file_names(spark, mail_folder).collect()}
    assert names[(1, 2)] == ("unknown_20240701000000.csv", False)
    assert names[(1, 4)] == ("customer7_révisé.csv", True)


def test_mail_manifest_and_channel_precedence(spark, mail_folder, scratch):
    m = {r.source: r for r in intake.ingest_manifest(spark, mail_folder).collect()}
    assert m["1/3"].status == "error" and m["1/3"].reason
    assert m["6/2"].status == "skipped" and m["6/2"].file_name == "scan.pdf"
    assert m["1/1"].status == "loaded" and m["1/1"].channel == "EMAIL"
    latest = {r.table_key: r for r in intake.latest_file_per_table(spark, mail_folder).collect()}
    assert latest["raw_customer2"].channel == "SFTP"
    assert latest["raw_customer2"].n_candidates == 3
    mail_only = intake.ingest_mail_invoices(spark, mail_folder, out=f"{scratch}/mail")
    rows = [r for r in mail_only.collect() if r.table_name == "raw_customer2"]
    assert [r.source for r in rows] == ["6/1"] and rows[0].cells == ["5", "6"]


@pytest.mark.parametrize("raw,name", [
    ("Feed =?utf-8?q?M=C3=A4rz?=.csv", "Feed "), ("=?utf-8?q?M=C3=A4?= =?UTF-8?q?rz.csv?=", "März.csv"),
    ("  =?utf-8?q?a.csv?= x", "a.csv"), ("plain =? name.csv", "plain =? name.csv"), (None, None),
    ("März =?utf-8?q?a?=", "März "), ("=?utf-8?q?a?= =?iso-8859-1?q?=E4?=", "a"),
])
def test_a_name_is_its_first_chunk(raw, name):
    assert decode_file_name(raw) == name


def test_subjects_keep_plain_text_as_it_is():
    assert decode_subject("Invoice-=?utf-8?q?M=C3=A4rz?= 3") == "Invoice-März 3"
    assert decode_subject("=?utf-8?q?a?=\r\n =?iso-8859-1?q?=E4?=") == "aä"


def test_decoded_attachments_leave_in_small_batches():
    # Messages made up for this test.
    message = EmailMessage()
    message["Subject"] = "Invoice"
    message.add_attachment(b"a,b\n" * 750_000, maintype="text", subtype="csv", filename="a.csv")
    raw = message.as_bytes()
    batch = pa.record_batch({"uid": [1, 2, 3, 4], "received_us": [0] * 4, "raw": [raw] * 4})
    decoded = list(I._read_messages(iter([batch]), "invoice", "content"))
    assert sum(b.num_rows for b in decoded) == 8 and max(b.nbytes for b in decoded) < 8_000_000
