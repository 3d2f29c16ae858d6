"""Decompress zip archives inside Spark tasks, since Spark has no zip reader. All text parsing happens in the JVM."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa

from hourgrid.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 1 << 20
_BATCH_CHARACTERS = 16 << 20

BLOCK_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("fetched_micros", pa.int64()),
        ("first_line_no", pa.int64()),
        ("header", pa.string()),
        ("header_line_no", pa.int64()),
        ("text", pa.string()),
        ("failure", pa.string()),
    ]
)

# Errors raised by zipfile and the UTF-8 decoder for corrupt data, encryption or unsupported compression.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_text_chunks(content: bytes, block_bytes: int) -> Iterator[tuple[int, str]]:
    """Yield the starting line number and text of each line-aligned chunk of the archive's first member."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if not archive.infolist():
            raise zipfile.BadZipFile("the archive has no member")
        with archive.open(archive.infolist()[0]) as member:
            line_no = 1
            while chunk := member.read(block_bytes) + member.readline():
                yield line_no, chunk.decode("utf-8").replace("\r\n", "\n")
                line_no += chunk.count(b"\n")


def _iter_file_blocks(content: bytes, block_bytes: int) -> Iterator[dict]:
    """Yield one or more text blocks with the file's header (first non-empty line), or a failure row if unreadable."""
    # The checksum is only verified at EOF, so read the whole file before emitting anything. A multi-block file is
    # then decompressed again instead of being buffered in memory.
    line_no = 1
    text = ""
    header = ""
    header_line_no = 1
    try:
        for line_no, text in _iter_text_chunks(content, block_bytes):
            if not header:
                stripped = text.lstrip("\n")
                header, header_line_no = stripped.partition("\n")[0], line_no + len(
                    text
                ) - len(stripped)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {
            "first_line_no": 1,
            "text": "",
            "failure": f"{type(error).__name__}: {error}",
        }
        return
    for first_line_no, block in (
        _iter_text_chunks(content, block_bytes) if line_no > 1 else [(1, text)]
    ):
        yield {
            "first_line_no": first_line_no,
            "text": block,
            "header": header,
            "header_line_no": header_line_no,
        }


def unzip_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Unzip batches of ``path``, ``fetched_micros`` and ``content`` into size-bounded batches of text blocks."""
    rows, buffered_chars = [], 0
    for batch in batches:
        for file_metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            for block in _iter_file_blocks(content.as_py(), block_bytes):
                rows.append(file_metadata | block)
                buffered_chars += len(file_metadata["path"]) + len(block["text"])
                if buffered_chars >= _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                    rows, buffered_chars = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
