"""Derived WARC records: metadata and plain text for each captured response.

Every response gives a ``metadata`` record (the capture's headers and digests,
the page's title and links), and one with a text type a ``conversion`` record,
its plain text. Both name the response in WARC-Refers-To and carry its target
and date. Bodies are read as a browser does: chunks are joined, compressed
content is unpacked, and pages are scanned once from start to end.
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
import zstandard
from pyspark.sql import DataFrame

from stayscope.llm.shared import map_batches, small_batches

CHUNK_BYTES = 8_000_000
#: Elements whose content isn't markup, and whether a reader sees it.
RAW = {"script": False, "style": False, "noscript": False, "template": False, "title": True, "textarea": True}
RAW_END = {name: re.compile(f"</{name}(?![a-z0-9])", re.IGNORECASE) for name in RAW}
#: Elements that start a line of their own.
BLOCKS = frozenset("""address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main
nav ol option p pre section table textarea title tr ul""".split())
TAG_NAME = re.compile("/?[a-zA-Z][a-zA-Z0-9:-]*+")
#: What ends a tag, or starts a quoted value in which that doesn't count.
TAG_STOP = re.compile(r""">|=\s*+(["'])""")
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]++)))?""")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)


def _tag_end(page: str, start: int, missing: set[str]) -> int:
    """Where a tag's ``>`` is, or -1. ``missing``: the quotes that the rest of the page is known to lack."""
    while stop := TAG_STOP.search(page, start):
        quote = stop[1]
        if not quote:
            return stop.start()
        start = stop.end()
        if quote not in missing:
            closing = page.find(quote, start)
            if closing < 0:
                missing.add(quote)
            else:
                start = closing + 1
    return -1


def read_page(page: str) -> tuple[str, str, list[str]]:
    """The text that a reader of an HTML page sees, its title and its links' targets.

    One line for each block, no markup, scripts or comments. Every search either
    moves on or ends the scan, so the time grows with the page's length only.
    """
    shown: list[str] = []
    title, links, at, missing = "", [], 0, set()
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            break
        shown.append(page[at:start])
        name = TAG_NAME.match(page, start + 1)
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        if not name and page[start + 1:start + 2] not in ("!", "?", "/"):
            shown.append("<")  # a lone one is text
            at = start + 1
            continue
        end = _tag_end(page, name.end() if name else start + 1, missing)
        if end < 0:
            at = len(page)  # an unfinished tag
            break
        kind, at = name[0].lower() if name else "", end + 1
        if kind.lstrip("/") in BLOCKS:
            shown.append("\n")
        if kind == "a":
            for key, *values in ATTRIBUTE.findall(page, name.end(), end):
                if key.lower() == "href":
                    links.append(" ".join(html.unescape("".join(values)).split()))
                    break
        elif kind in RAW:
            closing = RAW_END[kind].search(page, at)
            end = closing.start() if closing else len(page)
            if RAW[kind]:
                shown.append(page[at:end])
            if kind == "title" and not title:
                title = " ".join(html.unescape(page[at:end]).split())
            at = end
    shown.append(page[at:])
    return plain_lines(html.unescape("".join(shown))), title, links


def plain_lines(text: str) -> str:
    """The lines that have any text, without white space around them."""
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))


def _joined_chunks(body: bytes) -> bytes:
    """A body without its chunk sizes; as it is if it has none, since some archives store it joined."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at, at + 1000)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]{1,16}", size):
            return b"".join(parts) if parts else body
        length = int(size, 16)
        if not length:
            break
        parts.append(body[end + 2:end + 2 + length])
        at = end + 4 + length
    return b"".join(parts)


def _unpacked(body: bytes, coding: str) -> bytes | None:
    """A body without one compression; cut short where it is damaged, None if the coding isn't known."""
    if coding in ("", "identity"):
        return body
    if coding == "zstd":
        try:
            return zstandard.ZstdDecompressor().decompressobj().decompress(body)
        except zstandard.ZstdError:
            return body
    if coding not in ("gzip", "x-gzip", "deflate"):
        return None
    zipped = body[:2] == b"\x1f\x8b" or len(body) > 1 and body[0] & 15 == 8 and int.from_bytes(body[:2], "big") % 31 == 0
    if not zipped and coding != "deflate":
        return body  # stored unpacked, with the header left as it was
    parts, left = [], body
    while left:
        reader = zlib.decompressobj(47 if zipped else -15)
        try:
            parts.append(reader.decompress(left))
        except zlib.error:
            break
        left = reader.unused_data
    return b"".join(parts)


def content_of(fields: dict[str, str], body: bytes) -> bytes | None:
    """The content that an HTTP body stands for; None if it can't be unpacked."""
    content: bytes | None = body
    if "chunked" in fields.get("transfer-encoding", "").lower():
        content = _joined_chunks(body)
    for coding in reversed(fields.get("content-encoding", "").lower().split(",")):
        content = content if content is None else _unpacked(content, coding.strip())
    return content


def _decoded(content: bytes, kind: str) -> str:
    """Text in the charset that the header or the start of the page names, else in UTF-8."""
    named = CHARSET.search(kind) or CHARSET.search(content[:1024].decode("latin-1"))
    try:
        return content.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, ValueError):
        return content.decode("utf-8", "replace")


def digest(content: bytes) -> str:
    """A labelled digest as WARC headers have it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def headers_of(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and header fields of a block that ends with its last field."""
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def _record(kind: str, source: dict[str, str], content_type: str, content: bytes) -> tuple[str, str, bytes]:
    """Id, type and bytes of a record derived from ``source``; the same source gives the same id."""
    origin = source.get("warc-record-id", "")
    own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}').urn}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", origin),
              ("WARC-Target-URI", source.get("warc-target-uri", "")), ("WARC-Date", source.get("warc-date", "")),
              ("WARC-Block-Digest", digest(content)), ("Content-Type", content_type), ("Content-Length", str(len(content)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return own, kind, b"WARC/1.0\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n"


def derivatives(record: bytes) -> list[tuple[str, str, bytes]]:
    """The metadata record of a response record and, if it is text, its conversion record; nothing for other types."""
    head, _, block = record.partition(b"\r\n\r\n")
    version, fields = headers_of(head)
    source = {name.lower(): value for name, value in fields}
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    block = block[:int(length)] if length.isdecimal() else block.removesuffix(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    status, http_fields = headers_of(http)
    http_source = {name.lower(): value for name, value in http_fields}
    kind = http_source.get("content-type", "")
    media = kind.partition(";")[0].strip().lower()
    is_page = media in ("text/html", "application/xhtml+xml") or not media and payload[:1000].lstrip()[:1] == b"<"
    content = content_of(http_source, payload) if is_page or media.startswith("text/") else None
    text, title, links = None, "", []
    if content is not None:
        text = _decoded(content, kind)
        text, title, links = read_page(text) if is_page else (text, "", [])
    about = [("source-status", status), *((f"source-{name.lower()}", value) for name, value in http_fields),
             ("source-block-digest", source.get("warc-block-digest") or digest(block)),
             ("source-payload-digest", source.get("warc-payload-digest") or digest(payload)),
             ("title", title), *(("outlink", link) for link in links)]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in about if value).encode()
    records = [_record("metadata", source, "application/warc-fields", metadata)]
    if text is not None:
        records.append(_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    return records


def derive_records(responses: DataFrame) -> DataFrame:
    """(source_id, record_id, record_type, record): the records derived from each response.

    ``responses``: (source_id, record), the record as the bytes of a WARC file.
    Null records and those that aren't responses give none. Images and other
    content that isn't text, or whose compression isn't known, give a metadata
    record only; a page without a payload gives an empty text. Repeated rows
    give repeated records, and other columns are not read.
    """
    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "record", CHUNK_BYTES):
            found = [(row, *made) for row, record in enumerate(batch["record"].to_pylist()) if record
                     for made in derivatives(record)]
            owner, ids, kinds, records = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["source_id"].take(pa.array(owner, pa.int64())), pa.array(ids, pa.string()),
                 pa.array(kinds, pa.string()), pa.array(records, pa.binary())],
                ["source_id", "record_id", "record_type", "record"])

    kind = responses.schema["source_id"].dataType.simpleString()
    return map_batches(responses.select("source_id", "record"), derived,
                       f"source_id {kind}, record_id string, record_type string, record binary")


def write_records(records: DataFrame, path: str) -> None:
    """Writes the records as gzipped WARC files, one for each partition, in a new folder."""
    # The writer ends each value with a line break, which is the record's own last one.
    text = records.selectExpr("substring(CAST(record AS STRING), 1, length(CAST(record AS STRING)) - 2) AS value")
    text.write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
