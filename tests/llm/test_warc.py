"""Test that each page is written once as a standard WARC record and can be read back in chunks."""

import gzip
import hashlib
import tracemalloc
from datetime import datetime, timezone

import pytest

from lotbook.llm.warc import (
    list_archive_files,
    read_chunks,
    build_record_index,
    write_archives,
)
from lotbook.llm.warc_format import read_file, write_files

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
# Synthetic pages. One embeds a WARC record in its payload; another injects a header in its URL.
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (page_id, "http://example.com/large", LARGE)
        for page_id in (None, 3, 9, 9, *range(-40, 0))
    ),
    *((page_id, "http://example.com/small", SMALL) for page_id in (4, 5)),
    (6, None, None),
    (7, "http://example.com/ü\r\nContent-Length: 0", ""),
    (
        8,
        "http://example.com/trap",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "y" * 600,
    ),
]


def record(block: bytes, length: int | None = None) -> bytes:
    """Build a WARC record as a third-party tool might write it."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
    return header % (length or len(block)) + block + b"\r\n\r\n"


def test_round_trip_preserves_pages(spark, tmp_path, any_room):
    archive_dir = tmp_path / "odd name%20"
    pages_df = spark.createDataFrame(
        PAGES, "page_id long, url string, html string"
    ).coalesce(2)
    pages_df = pages_df.withColumns({"payload": pages_df.url, "sha1": pages_df.url})
    write_archives(
        pages_df, str(archive_dir), CAPTURED_AT, chunk_bytes=333, file_bytes=6000
    )
    (archive_dir / "left-by-a-lost-executor.warc.gz").write_bytes(b"made-up debris")
    files_df = list_archive_files(spark, str(archive_dir))
    assert files_df.count() > 2

    chunks_df = read_chunks(files_df, chunk_bytes=250)
    payloads = {}
    for chunk in (
        chunks_df.filter("record_type = 'response'")
        .distinct()
        .sort("chunk_no")
        .collect()
    ):
        payload = payloads[chunk.page_id] = (
            payloads.get(chunk.page_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 250 and chunk.bytes_so_far == len(payload)
        assert chunk.sha1_so_far == hashlib.sha1(payload).hexdigest()
        assert chunk.is_last == (chunk.declared_digest == f"sha1:{chunk.sha1_so_far}")
        assert chunk.captured_at == "2024-05-06T07:08:09Z"

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 9
        assert payloads.get(page_id) == (None if is_revisit else payload)
        type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    actual = [row[:5] for row in build_record_index(chunks_df).collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk, n_chunks = bytes(2**16), 2**9
    digest = hashlib.sha1(chunk * n_chunks).hexdigest()
    header = f"WARC/1.1\r\nContent-Length: {len(chunk) * n_chunks}\r\n\r\n"
    parts = [
        (header, chunk, None),
        *[(None, chunk, None)] * (n_chunks - 2),
        (None, chunk, digest),
    ]
    tracemalloc.start()
    [(file_name, _, _)] = write_files(str(tmp_path), parts, 2**30, 1)
    digests = [
        part.sha1_so_far for _, part in read_file(f"{tmp_path}/{file_name}", len(chunk))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (len(digests), digests[-1]) == (n_chunks, digest)
    assert peak_bytes < len(chunk) * n_chunks / 10
    assert gzip.decompress((tmp_path / file_name).read_bytes()).endswith(b"\0\r\n\r\n")


def test_reads_uncompressed_third_party_archives(tmp_path):
    (tmp_path / "other.warc").write_bytes(record(b"a\r\n\r\nb") + record(b""))
    chunks = list(read_file(f"{tmp_path}/other.warc", 4))
    assert [part.data for _, part in chunks] == [b"a\r\n\r", b"\nb", b""]
    assert chunks[0][0]["note"] == "folded line"


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(b"ab", 99)),
        gzip.compress(record(b"ab"))[:-20],
        gzip.compress(b"junk"),
    ],
    ids=["short record", "short file", "no record"],
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc.gz"):
        list(read_file(f"{tmp_path}/bad.warc.gz", 10))
