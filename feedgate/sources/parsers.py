"""Per-file and per-message decoders used inside Spark tasks.

These are small pure-Python helpers: each call handles one delivered file or
one stored message. The Spark jobs in ``feedgate.sources.intake`` distribute
them over partitions and do all cleaning, checking and ranking with built-in
column expressions.
"""

from __future__ import annotations

import csv
import email
import email.utils
import io
import re
import sys
from email.errors import MessageError
from email.header import decode_header

from feedgate.sources.xlsx import read_sheet


class ParseError(ValueError):
    """A delivered file cannot be read as its kind."""


def _records(text: str, strict: bool) -> list[list[str]]:
    """CSV records of ``text``, whose fields may have any length and hold lone carriage returns."""
    csv.field_size_limit(sys.maxsize)
    unused = (chr(c) for c in range(0xE000, 0xF8FF) if chr(c) not in text)
    lone_cr, end = next(unused), next(unused)
    lines = io.StringIO(re.sub("\r(?!\n)", lone_cr, text) + "\n" + end, newline="")
    records = list(csv.reader(lines, strict=strict))
    if records.pop() != [end]:
        raise ParseError("unterminated quoted field")
    return [[cell.replace(lone_cr, "\r") for cell in r] for r in records if r]


def parse_delimited(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and data records of comma-separated UTF-8 text.

    A leading byte-order mark is dropped; records end at LF or CRLF; quoted
    fields may hold commas, line breaks and doubled quotes; empty lines are
    skipped. Short records are padded with None; a record longer than the
    header, undecodable bytes or an unterminated quote fail the file.
    """
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as e:
        raise ParseError(f"not UTF-8 at byte {e.start}") from e
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        records = _records(text, strict=True)
    except csv.Error as e:
        if "unexpected end of data" in str(e):
            raise ParseError("unterminated quoted field") from e
        records = _records(text, strict=False)
    if not records:
        raise ParseError("no header line")
    header, data = records[0], records[1:]
    width = len(header)
    rows: list[list[str | None]] = []
    for n, r in enumerate(data, start=1):
        if len(r) > width:
            raise ParseError(f"data record {n} has {len(r)} fields, header has {width}")
        rows.append(r + [None] * (width - len(r)))
    return header, rows


def parse_workbook(content: bytes) -> tuple[list[str | None], list[list[str | None]]]:
    """Header and data rows of a workbook's first sheet, padded to the widest row."""
    try:
        rows = read_sheet(content)
    except Exception as e:  # damaged archives and sheets fail in many ways
        raise ParseError(f"not a readable workbook: {e}") from e
    if not rows:
        return [], []
    width = max(len(r) for r in rows)
    padded = [r + [None] * (width - len(r)) for r in rows]
    return padded[0], padded[1:]


def parse_file(kind: str, content: bytes):
    """Dispatch on kind; returns (header, rows)."""
    if kind == "delimited":
        return parse_delimited(content)
    if kind == "workbook":
        return parse_workbook(content)
    raise ParseError(f"unsupported kind {kind}")


_FOLD = re.compile(r"\r?\n(?=[ \t])")


def _chunks(value: str) -> list[str]:
    """A header value as its chunks of plain text and of RFC 2047 encoded words, decoded.

    Neighbouring encoded words of one charset are one chunk. A value that can't be decoded is one chunk.
    """
    try:
        return [data if isinstance(data, str) else data.decode(charset or "raw-unicode-escape", errors="replace")
                for data, charset in decode_header(value)]
    except (LookupError, UnicodeError, ValueError, MessageError):
        return [value]


def decode_subject(value: str) -> str:
    """Unfold a header value and decode its encoded words; plain text stays as it is."""
    return "".join(_chunks(_FOLD.sub("", value)))


def decode_file_name(raw_name: str | None) -> str | None:
    """The first chunk of a name that holds encoded words, be it plain or encoded; else the name."""
    return raw_name if raw_name is None or "=?" not in raw_name else _chunks(raw_name)[0]


def _payload(part) -> bytes:
    """The bytes of an attachment: its decoded content, or an attached message as it stands."""
    if part.get_content_type() == "message/rfc822" and part.is_multipart():
        return part.get_payload(0).as_bytes()
    return b"" if part.is_multipart() else (part.get_payload(decode=True) or b"")


def _headers(raw: bytes):
    return email.message_from_bytes(re.split(rb"\r?\n\r?\n", raw, maxsplit=1)[0])


def read_sender(raw: bytes) -> str | None:
    """The address in the From header of a message, without display name."""
    return email.utils.parseaddr(_FOLD.sub("", str(_headers(raw).get("From", ""))))[1] or None


def read_subject(raw: bytes, term: str) -> tuple[str | None, bool]:
    """The decoded subject of a message and whether it mentions ``term``; reads its headers only."""
    subject = _headers(raw).get("Subject")
    if subject is None:
        return None, False
    subject = decode_subject(str(subject))
    return subject, term.lower() in subject.lower()


def read_message(raw: bytes, term: str) -> tuple[str | None, bool, list[tuple[str | None, bytes]]]:
    """(decoded subject, whether it mentions ``term``, attachments of a kept message).

    Attachments are the parts whose Content-Disposition type is 'attachment',
    depth first in document order (nested multiparts included), each with its
    raw filename parameter (encoded words kept) and its decoded payload.
    """
    subject, kept = read_subject(raw, term)
    if not kept:
        return subject, False, []
    attachments = []
    for part in email.message_from_bytes(raw).walk():
        if part.get_content_disposition() != "attachment":
            continue
        name = part.get_param("filename", header="content-disposition")
        if isinstance(name, tuple):
            name = email.utils.collapse_rfc2231_value(name)
        attachments.append((name, _payload(part)))
    return subject, True, attachments
