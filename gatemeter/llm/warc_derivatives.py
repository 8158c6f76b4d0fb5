"""Metadata (WAT) and plain-text (WET) records derived from WARC response records."""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gatemeter.llm.markup import (
    BLOCK_TAGS,
    RAW,
    START,
    TEXT,
    parse_attributes,
    decode,
    tokenise_html,
    collapse_whitespace,
)
from gatemeter.llm.tasks import map_partitions
from gatemeter.llm.warc import (
    Headers,
    headers_to_dict,
    has_digest_mismatch,
    parse_content_length,
    digest,
    format_record,
    split_message,
)

MAX_DECOMPRESSED_BYTES = 128 * 2**20

_DERIVED_COLUMN_TYPES = {
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "source_digest": "string",
    "block_digest": "string",
    "problem": "string",
    "record": "binary",
}
# The attribute that holds the link URL for each HTML tag.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "img": "src",
}
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")


def derive_records(records: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` record from each response in ``record``, plus a ``conversion`` for text.

    Both reference the response in ``WARC-Refers-To``, and the metadata record also references the
    conversion. It contains the response's original WARC and HTTP headers, including digests, and an
    HTML page's title, meta tags and links. IDs and dates are derived deterministically from the
    response, so reruns and duplicate rows produce identical bytes. No shuffle is required.

    Each output row has the ``record``, its main headers, the ``carried`` passthrough columns and
    any ``problem``: ``digest mismatch``, or ``undecodable``, in which case only the metadata record
    is emitted. A null or malformed input produces one row with the problem ``malformed`` and a null
    record. Other record types are skipped, and an empty page produces empty text. Other input
    columns are ignored.
    """
    carried = [name for name in carried if name not in _DERIVED_COLUMN_TYPES]
    source_df = records.select(col("record").cast("binary"), *carried)

    def derive_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            row[1:] + derived
            for row in rows
            for derived in _derive_from_record(row[0] or b"")
        )

    columns = [*source_df.dtypes[1:], *_DERIVED_COLUMN_TYPES.items()]
    return map_partitions(
        source_df,
        derive_partition,
        ", ".join(f"`{name}` {dtype}" for name, dtype in columns),
    )


def _derive_from_record(record: bytes) -> Iterator[tuple]:
    version, warc_headers, block = split_message(record)
    warc_fields = headers_to_dict(warc_headers)
    length = parse_content_length(warc_fields)
    refers_to = warc_fields.get("warc-record-id")
    if (
        not version.startswith("WARC/")
        or not refers_to
        or length is None
        or length > len(block)
    ):
        yield None, None, refers_to, warc_fields.get(
            "warc-target-uri"
        ), None, None, "malformed", None
        return
    if warc_fields.get("warc-type") != "response":
        return

    block = block[:length]
    is_http = block.startswith(b"HTTP/")
    status_line, http_headers, body = (
        split_message(block) if is_http else ("", [], block)
    )
    http_fields = headers_to_dict(http_headers)
    declared_digest = warc_fields.get("warc-payload-digest")
    payload = (
        _decode_chunked(body)
        if "chunked" in http_fields.get("transfer-encoding", "").lower()
        else body
    )
    content = _decompress(payload, http_fields.get("content-encoding", "").lower())
    problem = "undecodable" if content is None else None
    # Crawlers differ on whether the payload digest is computed before or after chunked decoding.
    if has_digest_mismatch(warc_fields.get("warc-block-digest"), block) or (
        has_digest_mismatch(declared_digest, payload)
        and has_digest_mismatch(declared_digest, body)
    ):
        problem = "digest mismatch"

    media_type = http_fields.get("content-type", "text/html") if is_http else ""
    text, html_metadata = (
        (None, None)
        if content is None
        else _extract_text_and_metadata(content, media_type)
    )
    source_digest = declared_digest or digest(payload)
    response_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), status_line.split(None, 2))
        ),
        "Headers": _headers_to_multidict(http_headers),
        "Entity-Length": len(payload),
        "Entity-Digest": source_digest,
        "HTML-Metadata": html_metadata,
    }
    envelope = {
        "Format": version,
        "WARC-Header-Metadata": _headers_to_multidict(warc_headers),
        "Payload-Metadata": {"HTTP-Response-Metadata": response_metadata},
    }

    def build_row(
        record_type: str,
        content_type: str,
        derived_block: bytes,
        concurrent_to: str | None,
    ) -> tuple:
        record_id = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{record_type}').urn}>"
        )
        uri = warc_fields.get("warc-target-uri")
        block_digest = digest(derived_block)
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_fields.get("warc-date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": refers_to,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": warc_fields.get("warc-truncated"),
            "WARC-Block-Digest": block_digest,
            "Content-Type": content_type,
        }
        derived_record = format_record(headers.items(), derived_block)
        return (
            record_type,
            record_id,
            refers_to,
            uri,
            source_digest,
            block_digest,
            problem,
            derived_record,
        )

    conversion_id = None
    if text is not None:
        conversion = build_row(
            "conversion", "text/plain; charset=utf-8", text.encode(), None
        )
        conversion_id = conversion[1]
        yield conversion
    metadata = json.dumps({"Envelope": envelope}).encode()
    yield build_row("metadata", "application/json", metadata, conversion_id)


def _headers_to_multidict(headers: Headers) -> dict[str, str | list[str]]:
    """Map each header name, case preserved, to its value, or to a list of values if repeated."""
    values_by_name = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not chunked.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, content_encoding: str) -> bytes | None:
    """Decompress the payload. Return None if it is corrupt, unsupported or a decompression bomb."""
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                content = zlib.decompressobj(wbits).decompress(
                    payload, MAX_DECOMPRESSED_BYTES + 1
                )
            except zlib.error:
                continue
            return content if len(content) <= MAX_DECOMPRESSED_BYTES else None
    return None


def _decode_text(content: bytes, media_type: str) -> str:
    """Decode using the BOM, header charset, in-page charset or UTF-8, in that order of precedence."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        media_type.encode()
    ) or _CHARSET_PATTERN.search(content, 0, 1024)
    if charset_match and not content.startswith(codecs.BOM_UTF8):
        try:
            return (
                content.decode(charset_match[1].decode(), "replace").encode().decode()
            )
        except (LookupError, ValueError):
            pass
    return content.decode("utf-8-sig", "replace")


def _extract_text_and_metadata(
    content: bytes, media_type: str
) -> tuple[str | None, dict | None]:
    """Extract the visible text, one block per line, and an HTML page's title, meta tags and links."""
    if "html" not in media_type.lower():
        is_text = media_type.lower().startswith("text/")
        return _decode_text(content, media_type) if is_text else None, None
    blocks = [[]]
    head = {"Title": None, "Metas": []}
    links = []
    for token_type, tag, value in tokenise_html(_decode_text(content, media_type)):
        if token_type == TEXT:
            blocks[-1].append(decode(value))
        elif tag in BLOCK_TAGS:
            blocks.append([])
        elif token_type == START and tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(value).get(_LINK_ATTRIBUTES[tag]):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif token_type == START and tag == "meta":
            head["Metas"].append(parse_attributes(value))
        elif token_type == RAW and tag == "title" and head["Title"] is None:
            head["Title"] = collapse_whitespace(decode(value))
    lines = [
        head["Title"],
        *(collapse_whitespace("".join(fragments)) for fragments in blocks if fragments),
    ]
    return "\n".join(filter(None, lines)), {"Head": head, "Links": links}
