"""Relational helpers that handle null keys and skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, max_by, struct, when
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).limit(0).select().to(schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Unless the join is broadcast, each side is shuffled even when it is already aggregated on the
    same keys. Adaptive query execution needs this plan shape to split skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate rather than a ranking window, so skewed keys are partially aggregated
    before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def label_rows(
    df: DataFrame, label_column: str, conditions: dict[str, Column]
) -> DataFrame:
    """Emit each row once per condition it meets, with the condition's name in ``label_column``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    return df.withColumn(label_column, explode(labels)).filter(
        col(label_column).isNotNull()
    )
