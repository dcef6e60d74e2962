"""Metadata and plain-text records derived from archived web responses.

For every response, a ``metadata`` record (title, links, HTTP headers as JSON)
and a ``conversion`` record (the page's text) are built in WARC 1.0 form.  Both
refer to the response they come from, and repeat its address and the digest of
its payload, byte for byte as it was archived.
Record ids follow from the response's, so a run that is repeated gives the
same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.chunks import text_chunks

UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
ANCHOR = re.compile(r"<a\b([^>]*)>", re.I)
TARGET = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HEAD_END, LINE_END = re.compile(r"\r?\n\r?\n"), re.compile(r"\r?\n")
SPACES = re.compile(r"[ \t\r\f\v\xa0]+")
FIELDS = "id {id}, warc_type string, record_id string, refers_to string, target_uri string, source_digest string, content_type string, content string, record string"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: str) -> tuple[str, dict[str, str | list[str]], str]:
    """Status line, headers and unchanged body; a block that doesn't begin like an HTTP response is all body.

    A header that occurs several times has a list of its values.
    """
    if not block.startswith("HTTP/"):
        return "", {}, block
    end = HEAD_END.search(block)
    head, body = (block[: end.start()], block[end.end() :]) if end else (block, "")
    status, *lines = LINE_END.split(head)
    values: dict[str, list[str]] = {}
    name = ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:  # goes on with the header before
            values[name][-1] += f" {line.strip()}"
        elif line:
            name, _, value = line.partition(":")
            name = name.strip()
            values.setdefault(name, []).append(value.strip())
    return status, {name: found[0] if len(found) == 1 else found for name, found in values.items()}, body


def _visible(body: str) -> tuple[str, str]:
    """``body`` without scripts and the like up to its last ``>``, where every tag that begins also ends, and the rest."""
    page = UNSEEN.sub(" ", body)
    cut = page.rfind(">") + 1
    return page[:cut], page[cut:]


def _text(tagged: str, rest: str) -> str:
    """The text a reader sees, one line per block element."""
    text = TAG.sub("", BREAK.sub("\n", tagged)) + rest
    lines = (SPACES.sub(" ", line).strip() for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _title(page: str) -> str:
    begin = TITLE.search(page)
    end = begin and TITLE_END.search(page, begin.end())
    return SPACES.sub(" ", html.unescape(TAG.sub("", page[begin.end() : end.start()]))).strip() if end else ""


def _links(page: str, url: str) -> list[str]:
    links = []
    for anchor in ANCHOR.finditer(page):
        if match := TARGET.search(anchor[1]):
            target = html.unescape(match[1] or match[2] or match[3] or "").strip()
            try:
                links.append(urljoin(url, target))
            except ValueError:  # such as an unfinished IPv6 address
                links.append(target)
    return links


def _record(kind: str, content_type: str, content: str, source: dict[str, str]) -> dict[str, str]:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['record_id'] + kind)}>"
    data = content.encode()
    header = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Date": source["date"],
        "WARC-Refers-To": source["record_id"],
        "WARC-Refers-To-Payload-Digest": source["digest"],
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", "", source["url"]),
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return {
        "warc_type": kind, "record_id": record_id, "refers_to": source["record_id"], "target_uri": header["WARC-Target-URI"],
        "source_digest": source["digest"], "content_type": content_type, "content": content, "record": f"WARC/1.0\r\n{lines}\r\n{content}",
    }


def derive(url: str, block: str, record_id: str | None, date: str, payload_digest: str | None = None) -> list[dict[str, str]]:
    """The metadata and the conversion record of one response."""
    status, headers, body = split_response(block)
    source = {"url": url, "digest": payload_digest or digest(body.encode()), "date": date}
    source["record_id"] = record_id or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, url + source['digest'])}>"
    page, rest = _visible(body)
    about = {"status": status, "headers": headers, "payload_digest": source["digest"], "title": _title(page), "links": _links(page, url)}
    return [
        _record("metadata", "application/json", json.dumps(about, ensure_ascii=False), source),
        _record("conversion", "text/plain", _text(page, rest), source),
    ]


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_chunks(batches):
        pages = zip(*(part.column(name).to_pylist() for name in ("url", "block", "record_id", "date", "digest")), strict=True)
        records = [record for page in pages for record in derive(*page)]
        ids = part.column("id").take(pa.array([i for i in range(part.num_rows) for _ in range(2)], pa.int64()))
        names = ("warc_type", "record_id", "refers_to", "target_uri", "source_digest", "content_type", "content", "record")
        yield pa.RecordBatch.from_arrays([ids, *(pa.array([r[name] for r in records], pa.string()) for name in names)], ["id", *names])


def derive_records(
    responses: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    block_column: str = "html",
    record_id_column: str | None = None,
    date_column: str | None = None,
    digest_column: str | None = None,
) -> DataFrame:
    """Two rows per response, its ``metadata`` and its ``conversion`` record.

    ``block_column`` holds the HTTP response, or just the page.  Responses
    without a record id get one from address and digest; without a date, the
    epoch's; without a payload digest, that of the payload.  A null address or page counts as empty and gives records, too.
    ``record`` is the whole record, header included.
    """
    def optional(name: str | None, default: str | None):
        return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(default)) if name else F.lit(default).cast("string")

    rows = responses.select(
        F.col(f"`{id_column}`").alias("id"),
        optional(url_column, "").alias("url"),
        optional(block_column, "").alias("block"),
        optional(record_id_column, None).alias("record_id"),
        optional(date_column, "1970-01-01T00:00:00Z").alias("date"),
        optional(digest_column, None).alias("digest"),
    )
    return rows.mapInArrow(_derive_all, FIELDS.format(id=rows.schema["id"].dataType.simpleString()))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip file of its own, without the last byte, which is always 0."""
    for part in text_chunks(batches):
        members = [gzip.compress(f"{record}\r\n\r\n".encode(), mtime=0) for record in part.column("record").to_pylist()]
        # The last byte is that of the length from 16 MB on; an empty member behind such a record ends in 0 again.
        members = [member if member[-1] == 0 else member + gzip.compress(b"", mtime=0) for member in members]
        yield pa.RecordBatch.from_arrays([pa.array([member[:-1] for member in members], pa.binary())], ["member"])


def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``records`` as WARC files, one per task, with every record compressed by itself.

    So readers can jump to a record.  Spark's text writer ends each row with the
    byte that completes its compressed record.
    """
    members = records.select("record").mapInArrow(_members, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)
