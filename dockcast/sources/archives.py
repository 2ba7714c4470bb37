"""Extraction of zipped release archives.

Spark cannot read zip files, so each task decompresses them in Python, one archive at a time. The output
is blocks of complete lines, which are distributed across the cluster before any line is split or parsed.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dockcast.sources.schemas import LONG, TEXT, schema_of
from dockcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 20

# All checksums in an archive must pass before any line is emitted. Members are buffered up to this total size.
_MAX_BUFFERED_BYTES = 64 << 20

_BLOCK_SCHEMA = schema_of(
    archive_name=TEXT, member_path=TEXT, header=TEXT, first_line_no=LONG, text=TEXT
)

# Exceptions raised by `zipfile` and its codecs for truncated, corrupt, encrypted or unsupported archives.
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


def _open_validated_members(
    content: bytes, member_pattern: str
) -> dict[str, IO[bytes]]:
    """Verify all checksums and return matching members as streams. Buffered members are decompressed only once."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = {}
    remaining_bytes = _MAX_BUFFERED_BYTES
    for entry in archive.infolist():
        is_match = re.fullmatch(
            member_pattern, entry.filename.rpartition("/")[2], re.ASCII | re.DOTALL
        )
        if is_match and entry.file_size <= remaining_bytes:
            members[entry.filename], remaining_bytes = (
                io.BytesIO(archive.read(entry)),
                remaining_bytes - entry.file_size,
            )
            continue
        with archive.open(entry) as member:
            while member.read(BLOCK_BYTES):
                pass
        if is_match:
            members[entry.filename] = archive.open(entry)
    return members


def _iter_member_blocks(member: IO[bytes], block_bytes: int) -> Iterator[dict]:
    header, line_no = None, 1
    with member:
        while chunk := member.read(block_bytes):
            text = (chunk + member.readline()).decode("utf-8", "replace")
            text = text.replace("\r\n", "\n").removesuffix("\n")
            if header is None:
                header = text.partition("\n")[0]
            yield {"header": header, "first_line_no": line_no, "text": text}
            line_no += text.count("\n") + 1


def _iter_archive_blocks(
    archive_name: str, content: bytes, member_pattern: str, block_bytes: int
) -> Iterator[dict]:
    try:
        members = _open_validated_members(content, member_pattern)
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"archive_name": archive_name}
        return
    for path, member in members.items():
        for block in _iter_member_blocks(member, block_bytes):
            yield {"archive_name": archive_name, "member_path": path, **block}


def unpack(
    archives_df: DataFrame, member_pattern: str = ".+", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Extract blocks of lines from the archive members whose file name matches the regex `member_pattern`.

    Each block has its `archive_name` and `member_path`, the member's first line as `header`, its
    starting line number as `first_line_no`, and its newline-separated lines as `text`. An archive
    that is unreadable or fails any checksum produces a single row with only `archive_name` set.
    """
    arrow_schema = to_arrow_schema(_BLOCK_SCHEMA)

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_size = [], 0
        for batch in batches:
            for archive_name, content in zip(batch["archive_name"], batch["zip_bytes"]):
                for block in _iter_archive_blocks(
                    archive_name.as_py(), content.as_py(), member_pattern, block_bytes
                ):
                    buffer.append(block)
                    buffered_size += len(block.get("text", "")) + len(
                        block["archive_name"]
                    )
                    if buffered_size >= block_bytes:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return archives_df.select("archive_name", "zip_bytes").mapInArrow(
        extract_blocks, _BLOCK_SCHEMA
    )
