"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the columns of ``docs``, recomputing ``n_chars`` if they modify the text. Every
stage accepts null ids, duplicate rows, extra columns and empty tables; see its operator for details.

Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lotbook.llm.jaccard import drop_near_duplicates
from lotbook.llm.queries import build_packing_index, read_table
from lotbook.llm.repetition import drop_repetitive
from lotbook.llm.secret_scan import BlobScanStore
from lotbook.llm.substrings import remove_repeated_passages
from lotbook.session import build_session, scratch_folder
from lotbook.sources.filesystem import Folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or too repetitive."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 words or more, and drop documents left empty as a result."""
    return _update_char_count(remove_repeated_passages(docs))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets by replacing each with a placeholder."""
    return _update_char_count(
        BlobScanStore(spark, scratch_folder(spark, "blob-ledger")).redact(docs)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 2048 tokens and return the packing index."""
    return build_packing_index(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet for the next stage.

    Pass the ``work_folder`` of an interrupted run to resume after its last completed stage.
    """
    work_folder = work_folder or scratch_folder(spark, "corpus")
    checkpoints = Folder(spark, work_folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoints.has(f"{name}.done"):
            attempt_folder = f"{name}-{len(checkpoints.names(f'{name}-*'))}"
            stage(spark, docs, sf_dir).write.parquet(f"{work_folder}/{attempt_folder}")
            checkpoints.publish(f"{name}.done", attempt_folder)
        docs = spark.read.parquet(f"{work_folder}/{checkpoints.read(f'{name}.done')}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the list of packed pieces")
    parser.add_argument(
        "--work", help="a shared folder for the stages; name it again to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.work).write.parquet(
        arguments.output
    )
