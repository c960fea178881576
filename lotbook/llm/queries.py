"""Predefined corpus queries. Each takes a session and a folder of ``<table>.parquet`` files.

Each query runs an operator on a full table with production settings. Large outputs are replaced
with hashes so that runs can be compared. Vocabularies are read from the folder specified by the
``TOKENIZER_DIR`` environment variable.
"""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from lotbook.llm import (
    bpe,
    classifier,
    embeddings,
    jaccard,
    licenses,
    packing,
    repetition,
    secret_scan,
    substrings,
    warc,
)
from lotbook.llm.texts import text_or_empty
from lotbook.session import scratch_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# One in FOLDS documents is held out of training. Scores >= QUALITY_THRESHOLD are high quality.
FOLDS, QUALITY_THRESHOLD = 5, 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a tokenizer file. The folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def build_packing_index(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_into_pieces(docs, vocabulary_file(PACKING_TOKENIZER))
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece."""
    return build_packing_index(read_table(spark, folder, "documents"))


def repetition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filter."""
    return repetition.repetition_report(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all documents into a new scan store. The counts and hash cover only generic rules."""
    store = secret_scan.BlobScanStore(spark, scratch_folder(spark, "blob-ledger"))
    scanned_docs = store.scan(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licenses it mentions."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words covered by duplicate 35-word windows and hash the remaining text."""
    deduplicated_docs = substrings.find_repeated_passages(
        read_table(spark, folder, "documents")
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    labels = read_table(spark, folder, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    docs = read_table(spark, folder, "documents")
    return classifier.score_quality(docs, labels.filter(~is_held_out)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, then read back and index."""
    archive_dir = scratch_folder(spark, "warc")
    warc.write_archives(
        read_table(spark, folder, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    return warc.build_record_index(
        warc.read_chunks(warc.list_archive_files(spark, archive_dir))
    ).drop("record_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and hash both the token IDs and the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(vocabulary_file(MULTILINGUAL_RANKS))
    return bpe.encode(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(bpe.encode_little_endian("ids", vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
