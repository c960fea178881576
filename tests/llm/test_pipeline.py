"""Test that the packed output reflects every pipeline stage and that a failed run resumes."""

from unittest import mock

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.brute_force import document_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support.faults import InjectedFailure


def test_pipeline_cleans_documents_and_resumes_after_failure(spark, tmp_path):
    clean, duplicate, prefix, suffix, passage, secret_context, null_id_text = (
        " ".join(random_words(n, 60)) for n in range(7)
    )
    rows = [
        (1, clean),
        *[(2, duplicate)] * 2,
        (3, duplicate),
        (4, f"{duplicate} and more"),
        (5, f"{prefix} {passage}"),
        (6, f"{passage} {suffix}"),
        # The password is a fake test value.
        (7, f"{secret_context} password=made-up"),
        (8, "spam and eggs " * 40),
        (None, null_id_text),
        *((9, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = documents(spark, [text for _, text in rows], [id_ for id_, _ in rows])
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    *cleaning_stages, (pack_name, pack_stage) = corpus_pipeline.STAGES
    failing_stage = mock.Mock(side_effect=InjectedFailure)
    with mock.patch.object(
        corpus_pipeline, "STAGES", [*cleaning_stages, (pack_name, failing_stage)]
    ):
        with pytest.raises(InjectedFailure):
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    cleaned_df = failing_stage.call_args.args[1]
    expected = {1: clean, 2: duplicate, None: null_id_text}
    expected |= {5: f"{prefix} ", 6: suffix, 7: f"{secret_context} [REDACTED]"}
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted(cleaned_df.select("text", "n_chars", "doc_id").collect()) == sorted(
        (text, len(text), doc_id) for doc_id, text in expected.items()
    )

    resume_stages = [
        *((name, failing_stage) for name, _ in cleaning_stages),
        (pack_name, pack_stage),
    ]
    with mock.patch.object(corpus_pipeline, "STAGES", resume_stages):
        pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").collect()
    token_counts = {
        doc_id: len(document_ids(text)) for doc_id, text in expected.items()
    }
    assert {piece.doc_id: piece.length for piece in pieces} == token_counts
