"""Parse and build WARC records (ISO 28500), and read and write WARC archives.

DataFrames store each record in the binary column ``record``: the version line, headers, a blank
line and the content block, without the two line terminators that follow it in a file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.llm.tasks import prepare_session

_SEPARATOR = "\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
_READ_BYTES = 2**20
_EMPTY_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,10})[ \t]*\r?\n", re.IGNORECASE
)


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> Message:
        """Parse a message. Headers are decoded as UTF-8, falling back to Latin-1, and unfolded."""
        header_bytes, *body = _EMPTY_LINE.split(content, 1)
        try:
            text = header_bytes.decode()
        except UnicodeDecodeError:
            text = header_bytes.decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def build_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, skipping headers whose value is None and adding Content-Length."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}{_SEPARATOR}".encode() + block
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected_digest: str | None, content: bytes) -> bool | None:
    """Verify a hex or Base32 digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value in (actual.hex(), actual_base32, actual_base32.rstrip("="))


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a stream into records by Content-Length, so blocks can contain arbitrary bytes.

    Bytes between records are skipped. A record without Content-Length yields only its headers, and
    a truncated record yields the available bytes. A decompression error yields an empty record and
    ends the iteration.
    """
    try:
        for line in stream:
            if not _VERSION_LINE.fullmatch(line):
                continue
            lines = [line]
            for line in stream:
                lines.append(line)
                if line in (b"\r\n", b"\n"):
                    break
            header_bytes = b"".join(lines)
            length_match = _CONTENT_LENGTH.search(header_bytes)
            yield (
                header_bytes + stream.read(int(length_match[1]))
                if length_match
                else header_bytes
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def _open_files(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.NativeFile]]:
    """Open each file from the ``content`` column if present, otherwise from its filesystem."""
    for row_index, path in enumerate(batch["path"].to_pylist()):
        if "content" in batch.column_names:
            yield path, pa.BufferReader(batch["content"][row_index].as_buffer())
        else:
            fs, fs_path = FileSystem.from_uri(
                quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
            )
            with fs.open_input_stream(fs_path, compression=None) as file:
                yield path, file


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(path: str, records: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "path": pa.repeat(path, len(records)),
                "record": pa.array(records, pa.binary()),
            }
        )

    for batch in batches:
        for path, file in _open_files(batch):
            stream = io.BufferedReader(file, _READ_BYTES)
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream)
            records, buffered_bytes = [], 0
            for record in split_records(stream):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_batch(path, records)
                    records, buffered_bytes = [], 0
            yield build_batch(path, records)


def read_archives(spark: SparkSession, path: str, streamed: bool = False) -> DataFrame:
    """Read a WARC file, directory or glob into a DataFrame of source ``path`` and ``record`` bytes.

    Files may be uncompressed, gzipped whole or gzipped per record. By default, Spark passes each
    task one raw file at a time, which must be under 2 GB. With ``streamed``, tasks open the files
    directly and buffer only a few megabytes of records, regardless of file size. This requires a
    filesystem that PyArrow can access from the executors, such as S3, GCS, HDFS or a shared mount.
    """
    prepare_session(spark)
    columns = ["path"] if streamed else ["path", "content"]
    files_df = spark.read.format("binaryFile").load(path).select(columns)
    return files_df.mapInArrow(_read_files, "path string, record binary")


def write_archives(
    records: DataFrame, path: str, compress: bool = True, records_per_file: int = 20_000
) -> None:
    """Write non-null records as WARC archives in a new directory.

    Spark's text writer preserves the bytes and commits the output files, so task retries do not
    duplicate records. Files use the text writer's default names.
    """
    output_df = records.filter(col("record").isNotNull()).select(
        col("record").cast("string")
    )
    writer = output_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip" if compress else "none", lineSep=_SEPARATOR)
