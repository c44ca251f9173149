"""Serialisation and parsing of WARC 1.1 (ISO 28500) records, and safe file I/O from tasks."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO

from pyarrow import fs

RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Record:
    """A streamed record: raw header (`head`), `fields` keyed by lower-case name and content `block`."""

    head: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + RECORD_END


def scan_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Blocks are read in chunks, so they can be any size."""
    while line := stream.readline(_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, not {line[:40]!r}")
        header_lines, fields, name = [line], {}, ""
        while (line := stream.readline(_CHUNK_BYTES)).strip():
            header_lines.append(line)
            text = line.decode(errors="replace")
            if text[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
            else:
                name, _, value = text.partition(":")
                fields[name := name.lower()] = value.strip()
        if not line or not fields.get("content-length", "").isdigit():
            raise ValueError("a WARC header is cut short or lacks its Content-Length")
        block = _read_chunks(stream, int(fields["content-length"]))
        yield Record(b"".join([*header_lines, line]), fields, block)
        for _ in block:
            pass


def _read_chunks(stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise ValueError("a WARC record is shorter than its Content-Length")
        remaining_bytes -= len(chunk)
        yield chunk


def file_exists(path: str) -> bool:
    """Return whether a file exists at `path`."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).is_file


def open_file(path: str) -> BinaryIO:
    """Open a seekable file on any file system that Arrow supports, such as a mount, HDFS or S3."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def creating_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file and rename on success, so a failed task commits no partial file."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to an Arrow file system and path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("%", "%25").replace(" ", "%20"))
