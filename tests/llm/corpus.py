"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break em space next\x85line unit\x1fseparator",
    "\x00 \x00\x00 \x00",
    "Grüße, 世界! 🙂🙂 Kelvin İstanbul",
    "  leading and trailing  \n",
    "x" * 3001,
]

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    *(
        "count",
        "key",
        "node",
        "size",
        "component",
        "row_key",
        "doc",
        "spans",
        "cut",
        "verdict",
    ),
    *(
        "blob",
        "file",
        "words",
        "start",
        "label",
        "statistics",
        "ids",
        "piece",
        "rank",
        "a.b",
    ),
)


def random_words(seed: int, count: int, vocab_size: int = 10**6) -> list[str]:
    """Generate ``count`` random words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(count)]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a three-partition DataFrame with ``CLASHING_COLUMNS``. Ids start at 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by ``id_column`` with nulls last."""
    return df.toArrow().sort_by(id_column).to_pylist()
