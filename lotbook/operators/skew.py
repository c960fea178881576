"""Detect data skew and run joins that handle hot keys."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lotbook.operators.relational import join_null_safe
from lotbook.session import materialize, get_shuffle_partitions

MIN_BLOCK_ROWS = "spark.lotbook.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 50_000
MAX_BROADCAST_BYTES = "spark.lotbook.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20

# Hot keys are split into blocks. Blocks are much smaller than a shuffle partition, so hash
# partitioning distributes them evenly, and small enough to fit in a Python worker's memory.
BLOCKS_PER_PARTITION = 16
MAX_BLOCK_ROWS = 2_000_000
# Above this limit, the block size grows instead of the block count. This bounds every table with
# one row per block or hot key, making those tables safe to broadcast or window by key.
MAX_BLOCKS = 200_000
SAMPLES_PER_BLOCK = 100
MAX_PUSHED_VALUES = 200
# Bloom filter sizing: bits set per key (all in one word), and the broadcast size of each word.
_BITS_PER_KEY = 4
_WORD_BYTES = 32

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


class SkewThresholds(NamedTuple):
    """The row count above which a key is hot, and the target row count per block."""

    hot_rows: int
    block_rows: int


def detect_skew(rows: DataFrame, keys: Sequence[str]) -> SkewThresholds | None:
    """Sample the keys and return the skew thresholds, or None if there are no hot keys.

    Splitting into blocks requires extra passes, so a key is hot only if it would fill a shuffle
    partition on its own or exceeds the maximum block size.
    """
    min_block_rows = int(
        rows.sparkSession.conf.get(MIN_BLOCK_ROWS, str(DEFAULT_MIN_BLOCK_ROWS))
    )
    fraction = min(1.0, SAMPLES_PER_BLOCK / min_block_rows)
    key_counts = _estimate_key_counts(rows, keys, fraction)
    total_rows, max_key_rows = key_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    if not total_rows:
        return None
    partition_rows = total_rows / get_shuffle_partitions(rows.sparkSession)

    def clamp(size: float) -> int:
        return int(
            max(min_block_rows, min(size, MAX_BLOCK_ROWS), total_rows / MAX_BLOCKS)
        )

    skew = SkewThresholds(
        clamp(partition_rows), clamp(partition_rows / BLOCKS_PER_PARTITION)
    )
    return skew if max_key_rows > skew.hot_rows else None


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    The table is materialized and its size estimated first. A small table is broadcast to avoid
    shuffling ``rows``. Otherwise this falls back to :func:`salted_join`, and for semi joins a
    Bloom filter drops most unmatched rows beforehand.

    Args:
        rows: The large side of the join, which may contain hot keys.
        table: The lookup table.
        keys: The join keys.
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        where: An additional join condition.
        bound: A materialized DataFrame at least as large as ``table``, used in its place for the
            size estimate.
    """
    if bound is None:
        bound = table = materialize(table)
    if fits_broadcast(bound):
        return join_null_safe(rows, broadcast(table), keys, how, where)
    if how == "semi":
        rows = _apply_bloom_filter(rows, table, keys)
    return salted_join(rows, table, keys, how, where)


def push_down_key_filter(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Push an IN predicate down to the scan of ``rows`` if ``table`` has only a few key values.

    This enables data skipping on files sorted by the key. It does not replace a join.
    """
    values = [row[0] for row in table.select(key).take(MAX_PUSHED_VALUES + 1)]
    can_push_down = len(values) <= MAX_PUSHED_VALUES and None not in values
    return rows.filter(col(key).isin(values)) if can_push_down else rows


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join to a large lookup table, salting hot keys. See :func:`join_lookup` for the arguments.

    Each hot key's rows are distributed over as many salts as needed, and its lookup rows are
    replicated for each salt. The salt hash includes the partition ID, which distributes duplicate
    rows and is stable across task retries.
    """
    skew = detect_skew(rows, keys)
    if skew is None:
        return join_null_safe(rows, table, keys, how, where)
    hot_keys = materialize(
        _estimate_key_counts(rows, keys, min(1.0, SAMPLES_PER_BLOCK / skew.block_rows))
        .select(*keys, ceil(col("_rows") / skew.block_rows).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_null_safe(df, broadcast(hot_keys), keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    hash_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salted = add_salt(rows, pmod(xxhash64(spark_partition_id(), *hash_cols), num_salts))
    replicated = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated, [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is within :func:`get_broadcast_threshold`, caching its size."""
    if table not in _size_cache:
        sizes = [
            _estimate_value_bytes(table[field.name], field.dataType)
            for field in table.schema
        ]
        _size_cache[table] = table.agg(F.sum(sum(sizes, lit(8)))).first()[0] or 0
    return _size_cache[table] <= get_broadcast_threshold(table.sparkSession)


def _apply_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` by the keys in ``table`` without shuffling them. Allows false positives.

    The Bloom filter is stored as a table of 64-bit words, sized to fit the broadcast threshold.
    """
    num_words = get_broadcast_threshold(rows.sparkSession) // _WORD_BYTES
    key_dtypes = rows.select(*keys).dtypes
    is_collated = any("collate" in dtype for _, dtype in key_dtypes)
    # Equal values hash differently if their types differ, or if only a collation makes them equal.
    if num_words < 1 or is_collated or key_dtypes != table.select(*keys).dtypes:
        return rows
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    offsets = (
        shiftright(key_hash, 6 * bit).bitwiseAND(63) for bit in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
    bloom = materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = mask.bitwiseAND(bitwise_not("_bits")) == 0
    return rows.join(broadcast(bloom), (word_index == col("_word")) & is_set, "semi")


def _estimate_key_counts(
    rows: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    sample = rows.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg((count("*") / fraction).alias("_rows"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value as 8 bytes plus any variable-length content."""
    if isinstance(kind, StructType):
        field_sizes = [
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        ]
        return sum(field_sizes, lit(8))
    if isinstance(kind, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType | MapType):
        content_bytes = octet_length(value.cast("string"))
    else:
        return lit(8)
    return 8 + coalesce(content_bytes, lit(0))
