"""Metadata and plain-text records derived from archived web responses.

Every WARC ``response`` record gives two records that refer to it: ``metadata``
with its status, HTTP headers and digests, and ``conversion`` with the text
that the page shows. Both keep the source's address and date, and their
identifiers follow from the source's, so a run that is repeated after a failure
makes the same records.

Null, malformed and other records give none. A response without a body gives
an empty conversion, and one whose encoding can't be undone gives metadata only.
A repeated record gives repeated derivatives. Responses that aren't text, such as
images, give metadata only, and plain text stays as it is.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.llm.batches import add_columns, column_values, free_name
from segmint.llm.html_text import html_to_text

DERIVED = T.ArrayType(T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "record_type", "record_id", "refers_to", "target_uri", "date", "source_digest", "block_digest")]
    + [T.StructField("digest_verified", T.BooleanType()), T.StructField("text", T.StringType()),
       T.StructField("warc_record", T.BinaryType())]))

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
#: Encodings of text on the web, by the start of their names in Python. Others, such as ``undefined``, are ignored.
_TEXT_ENCODING = re.compile(r"utf-(?:8|16|32)|iso|latin|ascii|cp\d|koi8|mac-|gb|big5|euc|shift|hz|tis-620|johab")
_PLAIN_TYPE = re.compile(r"text/(?!html|xml|css|javascript)|application/(?:json|x-ndjson|yaml)")
_PAGE_TYPE = re.compile(r"text/(?:html|xml)|application/(?:[\w.-]+\+)?xml|\Z")
_CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")
#: Bytes of a page in which it may name its encoding.
CHARSET_BYTES = 1024


@dataclass
class Message:
    """First line, header fields in their order, and body of a WARC record or HTTP response."""

    first: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        end = _HEAD_END.search(data)
        head, body = (data[: end.start()], data[end.end() :]) if end else (data, b"")
        first, *lines = head.decode("utf-8", "replace").splitlines() or [""]
        fields: list[tuple[str, str]] = []
        for line in lines:
            if line[:1] in (" ", "\t") and fields:
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            elif ":" in line:
                name, value = line.split(":", 1)
                fields.append((name.strip(), value.strip()))
        return cls(first, fields, body)

    def get(self, name: str) -> str | None:
        return next((value for found, value in self.fields if found.lower() == name.lower()), None)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(stated: str | None, data: bytes) -> bool | None:
    """Whether ``data`` has the stated digest, or null where that can't be told."""
    name, _, value = (stated or "").partition(":")
    if name.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return None
    found = hashlib.new(name.lower(), data).digest()
    return value.lower() in (found.hex(), base64.b32encode(found).decode().lower())


def _inflated(body: bytes, window_bits: int) -> bytes:
    """All members of a compressed body; what follows the last one is left out."""
    parts = []
    while body:
        member = zlib.decompressobj(window_bits)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break
        body = member.unused_data
    return b"".join(parts)


def _without_encoding(body: bytes, encoding: str) -> bytes | None:
    """``body`` before a content encoding, or null where that can't be told."""
    if encoding in ("", "identity") or not body:
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        for window_bits in (47, -15):
            try:
                return _inflated(body, window_bits)
            except zlib.error:
                pass
    # some archives keep the header of an encoding that they have undone
    return body if body.lstrip()[:1] == b"<" and not _CONTROL.search(body[:CHARSET_BYTES]) else None


def decoded(body: bytes, charset: str | None) -> str:
    """``body`` in the stated encoding if that is one of text, else in UTF-8, with marks for what it can't hold."""
    try:
        name = codecs.lookup(charset or "utf-8").name.replace("_", "-")
        return body.decode(name if _TEXT_ENCODING.match(name) else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def shown_text(response: Message) -> str | None:
    """The text that an HTTP response shows, or null if it isn't text or its encoding can't be undone."""
    content_type = (response.get("Content-Type") or "").strip().lower()
    is_plain = _PLAIN_TYPE.match(content_type)
    if not is_plain and not _PAGE_TYPE.match(content_type):
        return None
    body = response.body
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        body = _unchunked(body)
    for encoding in reversed((response.get("Content-Encoding") or "").lower().split(",")):
        body = _without_encoding(body, encoding.strip())
        if body is None:
            return None
    stated = _CHARSET.search(content_type.encode()) or (None if is_plain else _CHARSET.search(body[:CHARSET_BYTES]))
    text = decoded(body, stated[1].decode("ascii", "replace") if stated else None)
    if not content_type and "\0" in text[:CHARSET_BYTES]:
        return None
    return "\n".join(text.removeprefix("\ufeff").splitlines()) if is_plain else html_to_text(text)


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (size := re.compile(rb"([0-9a-fA-F]{1,15})[^\n]*\n").match(body, at)) and int(size[1], 16):
        parts.append(body[size.end() : size.end() + int(size[1], 16)])
        at = size.end() + int(size[1], 16) + 2
    return b"".join(parts)


def write_record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC record with those of ``fields`` that have a value."""
    fields = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[dict]:
    """The metadata record of one response record, and its conversion record if the page can be read."""
    source = Message.parse(record or b"")
    source_id = source.get("WARC-Record-ID")
    if not source.first.startswith("WARC/") or (source.get("WARC-Type") or "").lower() != "response" or not source_id:
        return []
    length = source.get("Content-Length") or ""
    block = source.body[: int(length)] if length.isascii() and length.isdigit() else source.body
    response = Message.parse(block)
    stated = source.get("WARC-Payload-Digest")
    verified = digest_matches(stated, response.body)
    text = shown_text(response)
    about = [
        ("status", response.first), ("source-block-digest", source.get("WARC-Block-Digest")),
        ("source-payload-digest", stated), ("source-payload-verified", None if verified is None else str(verified).lower()),
        *((f"http-{name.lower()}", value) for name, value in response.fields)]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about if v is not None).encode()),
        "conversion": ("text/plain; charset=utf-8", (text or "").encode("utf-8", "replace")),
    }
    if text is None:
        del blocks["conversion"]
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>" for kind in blocks}
    address, date = source.get("WARC-Target-URI"), source.get("WARC-Date")
    return [{
        "record_type": kind, "record_id": ids[kind], "refers_to": source_id, "target_uri": address, "date": date,
        "source_digest": stated, "block_digest": digest(content), "digest_verified": verified,
        "text": text if kind == "conversion" else None,
        "warc_record": write_record([
            ("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", source_id),
            ("WARC-Concurrent-To", ids.get("conversion") if kind == "metadata" else None),
            ("WARC-Target-URI", address), ("WARC-Date", date), ("Content-Type", content_type)], content),
    } for kind, (content_type, content) in blocks.items()]


def _derived() -> Callable[[pa.Array], list[list]]:
    return lambda column: [[derive(record) for record in column_values(column)]]


def derive_records(df: DataFrame, record: str = "record") -> DataFrame:
    """The rows of ``derive`` for every response in the binary column ``record``, with the other columns of ``df``.

    ``warc_record`` is the new record as it stands in a WARC file. Columns of
    ``df`` with the name of a new one are left out.
    """
    name = free_name(df, "derived")
    carried = [c for c in df.columns if c != record and c.lower() not in DERIVED.elementType.names]
    return add_columns(df, record, [T.StructField(name, DERIVED)], _derived).select(*carried, F.inline(name))
