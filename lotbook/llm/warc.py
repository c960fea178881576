"""Write web pages as WARC archives, and read archives as a DataFrame of chunks.

Reads and writes both split payloads into one row per record and chunk number, so no Python worker
has to buffer a whole record, and a record being read may exceed Spark's size limit for one value.

Tasks stream directly to and from files on any file system that PyArrow supports. Each task attempt
writes its own files, which become part of the archive only when Spark commits the manifest. An
executor failure therefore leaves no partial or duplicate records.
"""

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.llm.texts import BATCH_BYTES, text_bytes
from lotbook.llm.warc_format import read_file, write_files
from lotbook.operators.skew import join_lookup, salted_join
from lotbook.session import limit_arrow_batches, materialize
from lotbook.sources.filesystem import Folder

CHUNK_BYTES = 2**20
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to the WARC header fields included in every chunk row.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}

_MANIFEST_SCHEMA = "name string, records long, bytes long"
_CHUNK_SCHEMA = "".join(f"{name} string, " for name in HEADER_COLUMNS) + (
    "chunk_no long, is_last boolean, data binary, bytes_so_far long, sha1_so_far string"
)
_BATCH_ROWS = 4096


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 2**28,
    compression_level: int = 1,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the others become revisit records; null ids sort lowest. Null
    html is written as empty and a null url as ``about:blank``. Duplicate rows are all written, with
    the same record id.
    """
    limit_arrow_batches(pages.sparkSession, BATCH_BYTES)
    url = regexp_replace(make_valid_utf8("url"), r"[\x00-\x20]", "%20")
    date = lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    records = (
        pages.select("page_id", coalesce(url, lit("about:blank")), text_bytes("html"))
        .toDF("page_id", "uri", "payload")
        .withColumn("sha1", sha1("payload"))
        .withColumn("record_id", _record_id(struct("page_id", "uri", "sha1", date)))
    )
    canonical_record = F.max(struct("page_id", "record_id", "uri"))
    originals = (
        records.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(canonical_record.alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    original = when(col("original.record_id") != col("record_id"), col("original"))
    records = join_lookup(records, originals, ["sha1"]).withColumn("original", original)

    is_response = col("original").isNull()
    empty_payload = lit(b"")
    max_start = when(is_response, greatest(octet_length("payload"), lit(1))).otherwise(
        1
    )
    start = col("start")
    chunks = records.withColumn(
        "start", explode(sequence(lit(1), max_start, lit(chunk_bytes)))
    ).select(
        when(start == 1, _record_headers(date)),
        when(is_response, substring("payload", start, chunk_bytes)).otherwise(
            empty_payload
        ),
        when(
            start > max_start - chunk_bytes,
            when(is_response, col("sha1")).otherwise(sha1(empty_payload)),
        ),
    )
    output_uri = Folder(pages.sparkSession, output_dir).uri

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
        )
        for name, n_records, size in write_files(
            output_uri, rows, file_bytes, compression_level
        ):
            yield pa.record_batch(
                {"name": [name], "records": [n_records], "bytes": [size]}
            )

    manifest = chunks.toDF("head", "data", "sha1").mapInArrow(
        write_records, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{output_uri}/manifest")


def list_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``bytes`` of each committed file in an archive."""
    archive_uri = Folder(spark, archive_dir).uri
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_uri}/manifest")
    path = concat(lit(f"{archive_uri}/"), "name").alias("path")
    return manifest.select(path, "records", "bytes")


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the WARC file at each ``path`` into chunk rows. Supports third-party WARC files.

    Returns:
        The ``HEADER_COLUMNS``, then ``chunk_no``, ``is_last``, at most ``chunk_bytes`` of ``data``,
        and the payload's ``bytes_so_far`` and ``sha1_so_far``. The payload excludes HTTP headers.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for header, chunk in read_file(path, chunk_bytes):
                rows.append((*map(header.get, HEADER_COLUMNS.values()), *chunk))
                buffered_bytes += len(chunk.data)
                if buffered_bytes >= BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield to_record_batch(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    paths = files.select("path").repartitionByRange(max(1, files.count()), "path")
    chunks = paths.mapInArrow(read_records, _CHUNK_SCHEMA)
    return chunks.withColumn("page_id", col("page_id").try_cast("long"))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the payload size and SHA-1 computed during the read.

    A revisit record inherits both from the record it references, and gets that record's page id as
    ``refers_to``. All three are null if the referenced record is missing from ``chunks``.
    """
    records = materialize(chunks.filter("is_last").drop("data"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    record_columns = ["page_id", "record_type", "record_id", "target_uri"]
    payload_renames = {"bytes_so_far": "payload_bytes", "sha1_so_far": "payload_digest"}
    originals = (
        records.filter(~is_revisit)
        .select(*record_columns, *payload_renames)
        .withColumnsRenamed(payload_renames)
    )
    targets = originals.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_renames.values(),
    ).dropDuplicates(["refers_to_record"])
    revisits = records.filter(is_revisit).select(*record_columns, "refers_to_record")
    resolved = salted_join(revisits, targets, ["refers_to_record"]).drop(
        "refers_to_record"
    )
    return originals.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        *payload_renames.values(),
        "record_type",
        "refers_to",
        "record_id",
        "target_uri",
    )


def _record_id(content: Column) -> Column:
    """Build a name-based UUID so that record ids are deterministic across task retries."""
    hex_digest = md5(to_json(content))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _record_headers(date: Column) -> Column:
    """Build a record's WARC and HTTP headers, omitting null fields."""
    is_revisit = col("original").isNotNull()
    payload_size = octet_length("payload").cast("long")
    http_header = concat(lit(HTTP_HEAD), payload_size, lit("\r\n\r\n"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
