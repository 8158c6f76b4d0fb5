"""Parse, format, read and write WARC (ISO 28500) records, one record per row."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gatemeter.llm.tasks import map_partitions

RECORD_END = "\r\n\r\n"

Headers = list[tuple[str, str]]

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MEMBER_END = "\0"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, ``number`` and ``record`` bytes.

    Each file is loaded whole by one task, so files should stay within the customary 1 GB. A
    truncated or corrupt file yields its readable records, followed by one row with a null record.
    """

    def split_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, content in files:
            yield from (
                (file_path, *indexed_record)
                for indexed_record in enumerate(_iter_records(content))
            )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(files, split_files, "file string, number long, record binary")


def write_archives(records: DataFrame, path: str, seekable: bool = False) -> None:
    """Write the non-null values of ``record`` to a new ``path``, one gzipped file per task.

    With ``seekable``, each record is a separate gzip member, as the standard recommends, which
    allows random access by offset. Spark names such files ``.txt``; readers detect the format from
    the content.
    """
    output_df = records.filter(isnotnull("record")).select(col("record").cast("binary"))
    write_options = {"compression": "gzip", "lineSep": RECORD_END}
    if seekable:
        output_df = map_partitions(
            output_df,
            lambda rows: ((_to_gzip_member(*row),) for row in rows),
            "record binary",
        )
        write_options = {"compression": "none", "lineSep": _GZIP_MEMBER_END}
    output_df.select(col("record").cast("string")).write.text(path, **write_options)


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or an HTTP message into its start line, headers and body."""
    head, *body_parts = _BLANK_LINE_PATTERN.split(message, maxsplit=1)
    start_line, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return start_line.strip(), headers, b"".join(body_parts)


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def parse_content_length(fields: dict[str, str]) -> int | None:
    """A record's ``Content-Length``, if it has one that makes sense."""
    length = fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 19 else None


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty headers and the trailing record separator."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def digest(content: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def has_digest_mismatch(declared_digest: str | None, content: bytes) -> bool:
    """Return whether a declared Base32 or hex digest differs from the content's digest.

    A missing digest or an unsupported algorithm does not count as a mismatch.
    """
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def _to_gzip_member(record: bytes) -> bytes:
    """Gzip a record and strip the last byte, which the writer adds back as the line separator.

    That byte is the most significant byte of the uncompressed size, so it is zero below 16 MB. For
    larger records, an empty member is appended so that the output still ends in a zero byte.
    """
    member = gzip.compress(record + RECORD_END.encode(), 6, mtime=0)
    separator = _GZIP_MEMBER_END.encode()
    if not member.endswith(separator):
        member += gzip.compress(b"", mtime=0)
    return member.removesuffix(separator)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while head := stream.readline():
            if not head.strip():
                continue
            while (line := stream.readline()).strip():
                head += line
            length = parse_content_length(headers_to_dict(split_message(head)[1]))
            is_valid = (
                head.startswith(b"WARC/") and length is not None and length < 2**31
            )
            if not is_valid or len(block := stream.read(length)) < length:
                raise EOFError
            yield head + line + block
    except (EOFError, OSError, zlib.error):
        yield None
