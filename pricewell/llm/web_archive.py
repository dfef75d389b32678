"""Derived web-archive records: metadata and plain text for each archived response.

Each response leads to a ``metadata`` record, and to a ``conversion`` record
with the page's text if it is a text page. Both name the response in
WARC-Refers-To, with its address, date and payload digest, so text can
always be traced to the exact capture it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "warc-derivatives")
RECORDS = ["warc_type", "record_id", "refers_to", "target_uri", "warc_date", "content_type", "block_digest",
           "source_digest", "n_chars", "record"]
RECORDS_DDL = ("warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
               "content_type string, block_digest string, source_digest string, n_chars long, record binary")

_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|title)\b", re.I)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")} | {"": re.compile("-->")}
_HTML = re.compile(r"<html\b[^<>]*>", re.I)
_LANGUAGE = re.compile(r"\blang=[\"']?([\w-]+)", re.I)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre"
    r"|section|table|td|th|tr|ul)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def split_page(page: str) -> tuple[str | None, str]:
    """The title of an HTML page, and its visible text, one line per block, white space collapsed.

    One scan forward finds comments, scripts and the like. What never ends
    hides nothing, and its end is looked for once only, so the time stays in
    proportion to the page.
    """
    title, shown, at, search_from, endless = None, [], 0, 0, set()
    while start := _HIDDEN.search(page, search_from):
        name, search_from = (start[1] or "").lower(), start.end()
        if name in endless:
            continue
        inside = page.find(">", start.end()) + 1 if name else start.end()
        end = _ENDS[name].search(page, inside) if inside else None
        if not end:
            endless.add(name)
            continue
        if name == "title" and title is None:
            title = html.unescape(page[inside:end.start()])
        shown += [page[at:start.start()], " "]
        at = search_from = end.end()
    shown.append(page[at:])
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", "".join(shown))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return title, "\n".join(line for line in lines if line)


def join_chunks(body: bytes) -> bytes:
    """A body sent in chunks, as one; a body without chunk sizes stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end():at])
        at = min(at + 2, len(body))
    return b"".join(parts) if parts else body


def inflate(body: bytes, raw: bool) -> bytes:
    """A gzip or zlib body unpacked up to its first damage; other bytes stay as they are.

    ``raw`` also tries a stream without a header, which some servers send as "deflate".
    """
    for bits in (47, -15) if raw else (47,):
        stream, parts = zlib.decompressobj(bits), []
        try:
            for at in range(0, len(body), 4096):
                block = body[at:at + 4096]
                while block:
                    if stream.eof:
                        stream = zlib.decompressobj(bits)
                    parts.append(stream.decompress(block))
                    block = stream.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def plain_body(http: list[tuple[str, str]], body: bytes) -> bytes | None:
    """The body without its transfer and content codings; None if one of them is unknown."""
    listed = lambda header: [c.strip().lower() for name, value in http if name.lower() == header for c in value.split(",")]
    for coding in reversed(listed("content-encoding") + listed("transfer-encoding")):
        if coding == "chunked":
            body = join_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = inflate(body, coding == "deflate")
        elif coding not in ("", "identity"):
            return None
    return body


def digest(data: bytes) -> str:
    """A digest in the form that archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP message; without a blank line all is head."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = [line.partition(":") for line in lines if ":" in line]
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def _clean(value: str) -> str:
    return " ".join(value.split())


def _record(warc_type: str, source: dict[str, str], refers_to: str, content_type: str, block: bytes) -> tuple:
    record_id = f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{warc_type} {refers_to}')}>"
    uri, date, payload = (source.get(k) for k in ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest"))
    fields = [
        ("WARC-Type", warc_type), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to),
        ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Refers-To-Target-URI", uri), ("WARC-Refers-To-Date", date),
        ("WARC-Source-Payload-Digest", payload), ("WARC-Block-Digest", digest(block)),
        ("Content-Type", content_type), ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {_clean(value)}\r\n" for name, value in fields if value)
    return warc_type, record_id, refers_to, uri, date, content_type, digest(block), payload, head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record_id: str | None, headers: dict[str, str], block: bytes) -> list[tuple]:
    """The metadata record of one response, and its conversion record if it is text."""
    refers_to = record_id or f"<urn:uuid:{uuid.uuid5(NAMESPACE, digest(block))}>"
    status, http, body = split_http(block)
    source = {**headers, "WARC-Payload-Digest": headers.get("WARC-Payload-Digest") or digest(body)}
    kind = next((value for name, value in http if name.lower() == "content-type"), "")
    about = [("http-status", status), *[(f"http-{name.lower()}", value) for name, value in http]]
    about += [(f"source-{name.lower()}", value) for name, value in sorted(source.items()) if value]
    text = None
    readable = re.match(r"text/|application/xhtml", kind, re.I)
    if readable and (body := plain_body(http, body)) is not None:
        charset = _CHARSET.search(kind)
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        plain = kind.lower().startswith("text/plain")
        title, text = (None, page) if plain else split_page(page)
        tag = None if plain else _HTML.search(page)
        language = _LANGUAGE.search(tag[0]) if tag else None
        about += [("title", title or ""), ("language", language[1] if language else "")]
        about += [("text-characters", str(len(text))), ("text-digest", digest(text.encode("utf-8", "replace")))]
    fields = "".join(f"{name}: {_clean(value)}\r\n" for name, value in about if name and value)
    made = [(*_record("metadata", source, refers_to, "application/warc-fields", fields.encode("utf-8", "replace")), len(fields))]
    if text is not None:
        made.append((*_record("conversion", source, refers_to, "text/plain; charset=utf-8", text.encode("utf-8", "replace")), len(text)))
    return [(*row[:8], row[9], row[8]) for row in made]


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses, as columns and as the bytes of an archive record.

    ``responses`` has ``record_id``, ``headers`` (a map of its archive
    headers) and ``block`` (the HTTP message); other columns are ignored.
    Joined end to end, the ``record`` bytes are a valid archive file. Null
    headers or blocks count as empty and give a metadata record alone; a
    null id is replaced by one made from the block. Records depend on their
    response only, so a repeated response repeats them. Chunked, gzip and
    deflate bodies are read; with another coding the metadata record stands alone.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 8 + [pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, headers, blocks = (column.to_pylist() for column in part.columns)
                rows = [r for i, h, b in zip(ids, headers, blocks) for r in derive(i, dict(h or ()), b or b"")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], RECORDS)

    return responses.select(
        F.col("record_id").cast("string"), F.col("headers").cast("map<string,string>"), F.col("block").cast("binary")
    ).mapInArrow(build, RECORDS_DDL)
