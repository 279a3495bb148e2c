"""Executor-side Python code that decompresses files and splits them at record boundaries.

This module imports nothing from its package because it is shipped to the executors standalone.
"""

import codecs
import gzip
import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

BLOCK_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("member", pa.string()),
        ("separator", pa.string()),
        ("header", pa.binary()),
        ("first_record_no", pa.int64()),
        ("records", pa.list_(pa.binary())),
        ("error", pa.string()),
    ]
)
BYTES_PER_BLOCK = 2**16
BYTES_PER_BATCH = 2**22
CORRUPT_FILE_ERRORS = (
    gzip.BadGzipFile,
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ValueError,
    RuntimeError,
)


def unpack_batches(
    batches: Iterable[pa.RecordBatch], headers_only: bool = False
) -> Iterator[pa.RecordBatch]:
    """Convert batches of ``(file_path, separator, content, location)`` into size-bounded batches of record blocks.

    A file without ``content`` is streamed from its ``location``.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            path, separator, content, location = (value.as_py() for value in row)
            with _open(location) if location else io.BytesIO(content) as file:
                blocks = iter_file_blocks(path, file, separator)
                for block in _get_valid_headers(blocks) if headers_only else blocks:
                    buffer.append(block)
                    buffered_bytes += (
                        len(path)
                        + len(block.get("header", b""))
                        + sum(map(len, block.get("records", ())))
                    )
                    if buffered_bytes >= BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)
                        buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)


def iter_file_blocks(path: str, file: BinaryIO, separator: str) -> Iterator[dict]:
    """Yield a file's record blocks. If the file is corrupt, the last block contains an ``error``.

    Storage read errors are not treated as corruption; they fail the task so that the file is retried.
    """
    corruption_errors = (
        (*CORRUPT_FILE_ERRORS, OSError)
        if isinstance(file, io.BytesIO)
        else CORRUPT_FILE_ERRORS
    )
    try:
        for member, stream in _members(path, file):
            metadata, record_no = {
                "file_path": path,
                "member": member,
                "separator": separator,
            }, 1
            for records in filter(None, _split_records(stream, separator)):
                metadata["header"] = metadata.get("header") or records.pop(0)
                yield metadata | {"first_record_no": record_no, "records": records}
                record_no += len(records)
    except corruption_errors as error:
        yield {"file_path": path, "error": f"{type(error).__name__}: {error}"}


def _split_records(stream: BinaryIO, separator: str) -> Iterator[list[bytes]]:
    """Yield lists of non-empty records, splitting on line breaks except within quotes opened at a field's start."""
    at_field_start = rb"(?<![^%s\r\n])" % re.escape(separator.encode())
    record_pattern = re.compile(
        rb'(?:[^"\r\n]++|%s"(?:[^"]++|"")*+"?|")++' % at_field_start
    )
    remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while data := stream.read(max(BYTES_PER_BLOCK, len(remainder))):
        chunk = remainder + data
        records = record_pattern.findall(chunk)
        remainder = records.pop() if records and chunk.endswith(records[-1]) else b""
        yield records
    yield record_pattern.findall(remainder)


def _get_valid_headers(blocks: Iterable[dict]) -> list[dict]:
    headers = {block.get("member"): block | {"records": []} for block in blocks}
    return [] if None in headers else list(headers.values())


def _members(path: str, file: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    name = path.rpartition("/")[2]
    if name.endswith(".gz"):
        yield name, gzip.GzipFile(fileobj=file)
    elif ".zip" in name and not name.endswith(".csv"):
        with zipfile.ZipFile(file) as archive:
            for entry in archive.infolist():
                if not entry.is_dir():
                    yield entry.filename, archive.open(entry)
    else:
        yield name, file


def _open(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return fs.open_input_file(path)
