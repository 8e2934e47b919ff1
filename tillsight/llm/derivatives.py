"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record whose block is JSON containing all WARC and HTTP
headers, the digests, and the page's title, meta tags and links. Responses containing text also
produce a ``conversion`` record whose block is that text in UTF-8. Both reference the response via
``WARC-Refers-To`` and copy its target URI, date and digests. The metadata links to the conversion.

Record IDs are derived from the source ID, so reruns and task retries produce identical bytes.
Records are converted within their input partition, with no shuffle, so a host that accounts for
most of the pages does not cause data skew.

Empty pages produce empty text, and long pages are not truncated. Extra columns are ignored, and
empty input produces no rows.
"""

from __future__ import annotations

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.html_text import parse_page
from tillsight.llm.tasks import prepare_session, slice_batch
from tillsight.llm.warc import Message, build_record, digest, digest_matches

# Guard against decompression bombs: a small payload can expand beyond executor memory.
MAX_DECOMPRESSED_BYTES = 2**28

_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("warc_type", "record_id", "refers_to", "target_uri")
        ),
        *((name, pa.string()) for name in ("source_digest", "block_digest", "problem")),
        ("content_length", pa.int64()),
        ("record", pa.binary()),
    ]
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def derive_records(records_df: DataFrame) -> DataFrame:
    """Derive WARC records from a binary ``record`` column, ready for `warc.write_archives`.

    Each row holds a ``record`` with its type, ID, ``refers_to``, target URI, digests and length.
    Nulls and non-response records are skipped. Duplicate responses produce duplicate records.

    ``problem`` is null for a valid response. It is ``truncated`` or ``digest_mismatch`` for a
    corrupt response, which is converted on a best-effort basis, and ``undecodable`` if the payload
    cannot be unpacked, in which case only metadata is emitted. Input that is not a WARC record
    produces a ``malformed`` row with a null ``record``.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_records = batch["record"].drop_null()
            for batch_slice in slice_batch(raw_records):
                rows = [
                    row
                    for raw_record in raw_records[batch_slice].to_pylist()
                    for row in _derive_from_record(raw_record)
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    prepare_session(records_df.sparkSession)
    return records_df.select("record").mapInArrow(
        convert_batches, from_arrow_schema(_SCHEMA)
    )


def _derive_from_record(raw_record: bytes) -> Iterator[dict[str, object]]:
    source = Message.parse(raw_record)
    headers = source.fields()
    if not source.first_line.startswith("WARC/") or "warc-record-id" not in headers:
        yield {"problem": "malformed"}
        return
    if headers.get("warc-type", "").lower() != "response":
        return

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    digest_checks = {
        "block": digest_matches(headers.get("warc-block-digest"), source.body),
        "payload": digest_matches(headers.get("warc-payload-digest"), response.body),
    }
    problem = "digest_mismatch" if False in digest_checks.values() else None
    if headers.get("content-length", "").lstrip("0") != str(len(source.body)).lstrip(
        "0"
    ):
        problem = "truncated"
    try:
        text, page_metadata = _extract_text_and_metadata(response)
    except (zlib.error, ValueError):
        text, page_metadata, problem = None, None, "undecodable"

    source_digest = headers.get("warc-payload-digest") or digest(response.body)
    metadata = {
        "warc_version": source.first_line,
        "warc_headers": source.headers,
        "http_status_line": response.first_line,
        "http_headers": response.headers,
        "payload_length": len(response.body),
        "payload_digest": source_digest,
        "digests_match": digest_checks,
        "html": page_metadata,
    }
    common_fields = {"source_digest": source_digest, "problem": problem}
    if text is not None:
        conversion = _build_derived_record(
            headers, source_digest, "conversion", "text/plain; charset=utf-8", text
        )
        metadata["conversion"] = {
            name: conversion[name] for name in ("record_id", "block_digest")
        }
        yield conversion | common_fields
    metadata_json = json.dumps(metadata)
    yield _build_derived_record(
        headers, source_digest, "metadata", "application/json", metadata_json
    ) | common_fields


def _build_derived_record(
    source_headers: dict[str, str],
    source_digest: str,
    warc_type: str,
    content_type: str,
    content: str,
) -> dict[str, object]:
    block = content.encode(errors="replace")
    source_id = source_headers["warc-record-id"]
    row = {
        "warc_type": warc_type,
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>",
        "refers_to": source_id,
        "target_uri": source_headers.get("warc-target-uri"),
        "block_digest": digest(block),
        "content_length": len(block),
    }
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Refers-To", source_id),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Date", source_headers.get("warc-date")),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Source-Block-Digest", source_headers.get("warc-block-digest")),
        ("Source-Payload-Digest", source_digest),
        ("Content-Type", content_type),
    ]
    return row | {"record": build_record(headers, block)}


def _extract_text_and_metadata(
    response: Message,
) -> tuple[str | None, dict[str, object] | None]:
    """Return a response's text and HTML metadata, using None for either if not applicable."""
    headers = response.fields()
    content_type = headers.get("content-type", "").lower()
    if content_type and not (
        content_type.startswith("text/") or "html" in content_type
    ):
        return None, None
    content = _decode_payload(_unpack_payload(response.body, headers), content_type)
    if "html" in content_type or not content_type and content.lstrip().startswith("<"):
        page = dict(vars(parse_page(content)))
        return page.pop("text"), page
    return content if content_type else None, None


def _unpack_payload(payload: bytes, headers: dict[str, str]) -> bytes:
    """Dechunk and decompress a payload. Crawlers often dechunk it but keep the chunked header."""
    if "chunked" in headers.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        payload
    ):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(size_match[1], 16)
        ):
            offset = min(size_match.end() + size, len(payload))
            chunks.append(payload[size_match.end() : offset])
        payload = b"".join(chunks)

    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"Unknown content encoding {encoding}.")
    has_header = encoding != "deflate" or payload.startswith(b"x")
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if len(decompressed) == MAX_DECOMPRESSED_BYTES:
        raise ValueError("The payload unpacks to too much.")
    return decompressed


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode using the charset from the BOM, header or meta tag, in that order. Default to UTF-8."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if payload.startswith(bom):
            return payload.decode(charset, "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    try:
        return payload.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", "replace")
