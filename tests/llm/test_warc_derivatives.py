"""Derived records of captures as servers send them: chunked, compressed, not text, or damaged."""

from __future__ import annotations

import gzip
import time
import zlib

import pytest
import zstandard

from stayscope.llm.warc_derivatives import derivatives, read_page

PAGE = "<html><head><title>A &lt;b&gt;\n c</title></head><body><p>One<br>Two <a class=x href='/é?a=1&amp;b'>li>nk</a></p></body></html>".encode()


def _derived(body, *fields):
    http = "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode() + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {len(http)}\r\n\r\n"
    records = {kind: record.partition(b"\r\n\r\n")[2][:-4].decode() for _, kind, record in derivatives(head.encode() + http + b"\r\n\r\n")}
    return records.get("metadata"), records.get("conversion")


def _chunked(body, size=7):
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize("body,fields", [
    (PAGE, []),
    (gzip.compress(PAGE), ["Content-Encoding: gzip"]),
    (gzip.compress(PAGE[:40]) + gzip.compress(PAGE[40:]), ["Content-Encoding: x-gzip"]),
    (zlib.compress(PAGE), ["Content-Encoding: deflate"]),
    (zlib.compress(PAGE, wbits=-15), ["Content-Encoding: deflate"]),
    (zstandard.compress(PAGE), ["Content-Encoding: zstd"]),
    (_chunked(PAGE), ["Transfer-Encoding: chunked"]),
    (_chunked(gzip.compress(PAGE)), ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
    (PAGE, ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),  # stored joined and unpacked
])
def test_pages_however_they_are_sent(body, fields):
    metadata, text = _derived(body, "Content-Type: text/html; charset=utf-8", *fields)
    assert text == "A <b>\nc\nOne\nTwo li>nk"
    assert "title: A <b> c\r\n" in metadata and "outlink: /é?a=1&b\r\n" in metadata


def test_only_text_is_converted():
    assert _derived(b"\x89PNG\r\n\x1a\n<p>", "Content-Type: image/png")[1] is None
    assert _derived(b"anything", "Content-Type: text/html", "Content-Encoding: unknown")[1] is None
    assert _derived(b"if a<b and c>d:\n  x", "Content-Type: text/plain")[1] == "if a<b and c>d:\n  x"
    assert _derived("café".encode("latin-1"), "Content-Type: text/plain; charset=latin-1")[1] == "café"
    assert _derived(b"<p>caf\xe9<meta charset='latin-1'>")[1] == "café"
    assert _derived(b"", "Content-Type: text/html")[1] == ""


def test_scripts_comments_and_stray_signs():
    page = "a <!-- <p>no --> b<script>if (x<y) '</p>'</script>c 1 < 2 <p title='>'>d</p><style>no</style><a href=/u>e</a><a name=q>f"
    assert read_page(page) == ("a  bc 1 < 2\nd\nef", "", ["/u"])
    assert read_page("<p>a<!-- no")[0] == read_page("<p>a<script>no")[0] == read_page("<p>a<b no")[0] == "a"


@pytest.mark.parametrize("piece", ["<title>", "<a href=\"", "<a href='x' b=\"", "<!--", "<", "<p ", "</", "<script>", " ", "= ", "\n", "&", "<a b>",
                                   "<textarea>", "<a =", "&#"])
def test_damaged_pages_take_linear_time(piece):
    began = time.process_time()
    read_page(piece * (10_000_000 // len(piece)))
    assert time.process_time() - began < 30
