"""Test the built-in queries on the sample corpus and on empty tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from lotbook.llm import queries
from lotbook.llm.check_sql import CHECK_SQL
from tests.llm import brute_force
from tests.support.compare import assert_same_rows

TABLES = ("documents", "embeddings", "labels", "pages")


@pytest.fixture(scope="module")
def corpus(snapshot, tmp_path_factory):
    """Copy the sample corpus, injecting null texts, null pages and duplicate pages."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    replacements = {
        "documents": "if(doc_id % 97 = 0, NULL, text) AS text",
        "pages": "[repeat('é', 500), NULL, html, html][1 + page_id % 4] AS html",
    }
    for table, expr in replacements.items():
        relation = duckdb.sql(
            f"SELECT * REPLACE ({expr}) FROM '{snapshot}/{table}.parquet'"
        )
        relation.write_parquet(f"{corpus_dir}/{table}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(corpus):
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", CHECK_SQL)
def test_query_matches_reference_sql(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected = connection.sql(CHECK_SQL[name]).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, corpus), expected)


def test_secret_digests(spark, corpus, texts):
    rows = queries.secret_findings(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        secrets = brute_force.generic_secrets(texts[row.doc_id])
        spans = [":".join(map(str, s)) for s in secrets]
        kinds = [kind for kind, _, _ in secrets]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == sha256_hex(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(","))


def test_token_digests(spark, corpus, texts):
    expected = {}
    for doc_id, text in texts.items():
        ids = np.array(brute_force.multilingual_encoding().encode_ordinary(text), "<u4")
        expected[doc_id] = (
            len(ids),
            sha256_hex(ids.tobytes()),
            sha256_hex(text.encode()),
        )
    assert {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, corpus).collect()
    } == expected


def test_piece_checksums_and_padding(spark, corpus, texts):
    ids = {
        doc_id: np.array(brute_force.document_ids(t), "<u4")
        for doc_id, t in texts.items()
    }
    pieces = queries.packed_pieces(spark, corpus).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert (
        sum(piece.length for piece in pieces)
        == sum(map(len, ids.values()))
        > 0.99 * capacity
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.repetition_coverage,
        queries.secret_findings,
        queries.embedding_duplicates,
        queries.license_labels,
        queries.repeated_passages,
        queries.quality_scores,
        queries.jaccard_groups,
        queries.warc_round_trip,
        queries.bpe_round_trip,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, snapshot, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(f"{snapshot}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
