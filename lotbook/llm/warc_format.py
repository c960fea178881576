"""Streaming, chunked reader and writer for WARC 1.1 records."""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

from lotbook.sources.filesystem import resolve_task_file_system

MAX_HEADER_BYTES = 2**24
RECORD_END = b"\r\n\r\n"


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative size and SHA-1 of the payload through this chunk."""

    chunk_no: int
    is_last: bool
    data: bytes
    bytes_so_far: int
    sha1_so_far: str


def write_files(
    output_uri: str,
    chunks: Iterable[tuple[str | None, bytes, str | None]],
    file_bytes: int,
    compression_level: int,
) -> Iterator[tuple[str, int, int]]:
    """Write records to new files, compressing each record as a separate gzip member.

    Args:
        output_uri: URI of the output directory.
        chunks: Record chunks in order, as ``(head, data, sha1)``. A record's first chunk carries
            its headers, and its last chunk carries the expected digest.
        file_bytes: Roll over to a new file after the record that brings a file to this size.
        compression_level: The gzip compression level.

    Yields:
        The name, record count and size of each completed file.
    """
    fs, path = resolve_task_file_system(output_uri)
    chunks = iter(chunks)
    while chunk := next(chunks, None):
        name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}", None, buffer_size=2**20) as stream:
            while chunk:
                _write_record(stream, chunk, chunks, compression_level)
                n_records, size = n_records + 1, stream.tell()
                chunk = next(chunks, None) if size < file_bytes else None
        yield name, n_records, size


def read_file(uri: str, chunk_bytes: int) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield ``(header, chunk)`` pairs for all records in a file, with lowercased header names.

    Files ending in ``.gz`` are decompressed. A record with no payload yields one empty chunk. A
    corrupt or truncated file raises ``ValueError``.
    """
    fs, path = resolve_task_file_system(uri)
    with io.BufferedReader(fs.open_input_stream(path), 2**16) as stream:
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError(f"a record starts with {line[:20]!r}")
        except (OSError, KeyError, ValueError) as error:
            raise ValueError(f"cannot read the archive {uri}: {error!r}") from error


def _write_record(
    stream: BinaryIO,
    first_chunk: tuple,
    chunks: Iterator[tuple],
    compression_level: int,
) -> None:
    header, data, expected_sha1 = first_chunk
    compressor = zlib.compressobj(compression_level, wbits=16 + zlib.MAX_WBITS)
    digest = hashlib.sha1()
    stream.write(compressor.compress(header.encode()))
    while True:
        stream.write(compressor.compress(data))
        digest.update(data)
        if expected_sha1 is not None:
            break
        _, data, expected_sha1 = next(chunks)
    if digest.hexdigest() != expected_sha1:
        raise ValueError("the chunks of a record did not arrive whole and in order")
    stream.write(compressor.compress(RECORD_END) + compressor.flush())


def _read_record(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    raw_header = _read_header(stream, MAX_HEADER_BYTES).decode(errors="replace")
    unfolded_header = re.sub(r"\r?\n[ \t]+", " ", raw_header)
    fields = (line.partition(":") for line in unfolded_header.split("\n"))
    header = {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
    payload_size = int(header["content-length"])
    if payload_size < 0:
        raise ValueError("a record has a negative length")
    if header.get("content-type", "").startswith("application/http"):
        payload_size -= len(_read_header(stream, min(payload_size, MAX_HEADER_BYTES)))
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in range(max(1, -(-payload_size // chunk_bytes))):
        data = stream.read(read_size := min(chunk_bytes, payload_size - bytes_read))
        if len(data) < read_size:
            raise ValueError("the last record is cut off")
        digest.update(data)
        bytes_read += read_size
        yield header, Chunk(
            chunk_no, bytes_read == payload_size, data, bytes_read, digest.hexdigest()
        )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, but no more than ``max_bytes`` bytes."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
