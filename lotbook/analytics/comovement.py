"""Linear algebra on the returns matrix, which has one row per series and one column per day.

The number of series is unbounded but a period has few days, so rows stay distributed and only
aggregates indexed by day are collected to the driver.
"""

import math
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lotbook.operators.bars import SERIES
from lotbook.operators.blockwise import map_blocks
from lotbook.operators.skew import join_lookup
from lotbook.schemas import LONG, DOUBLE, record
from lotbook.session import materialize

# Daily returns this large indicate stock splits or data entry errors rather than market moves.
MAX_ORDINARY_RETURN = 0.3

BUCKET_SERIES = 256
TILE_SERIES = 1024
MISS_RATE = 0.002


def build_return_vectors(
    returns: DataFrame, first_day: date, last_day: date, min_days: int
) -> DataFrame:
    """Collect each series' non-outlier returns in a period as ``cells`` of (day offset, value)."""
    offset = datediff("day", lit(first_day)).alias("offset")
    return (
        returns.filter(col("day").between(first_day, last_day))
        .filter(F.abs("return_qc") < MAX_ORDINARY_RETURN)
        .groupBy(*SERIES)
        .agg(
            collect_list(struct(offset, col("return_qc").alias("value"))).alias("cells")
        )
        .filter(size("cells") >= min_days)
    )


def leading_return_factor(
    returns: DataFrame, first_day: date, last_day: date, min_days: int = 30
) -> DataFrame:
    """Compute each series' loading on the leading factor of the period's returns.

    The day-by-day Gram matrix is summed across partitions. Its top eigenvector gives the factor's
    daily returns, and a series' loading is the projection of its returns onto that factor.
    """
    num_days = (last_day - first_day).days + 1
    vectors = materialize(build_return_vectors(returns, first_day, last_day, min_days))
    moment_cells = (
        vectors.select("cells")
        .mapInArrow(
            partial(_compute_partition_moments, num_days),
            record(cell=LONG, value=DOUBLE),
        )
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    moments = np.zeros((num_days + 1, num_days))
    moments.flat[moment_cells["cell"].to_numpy()] = moment_cells["value"].to_numpy()
    gram, day_sums = moments[:-1], moments[-1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    loading = explained_share = lit(None).cast("double")
    if eigenvalues[-1] > 0:
        factor = eigenvectors[:, -1] / math.sqrt(eigenvalues[-1])
        weights = lit(factor if day_sums @ factor >= 0 else -factor)
        loading = aggregate(
            "cells",
            lit(0.0),
            lambda acc, cell: acc + cell["value"] * get(weights, cell["offset"]),
        )
        explained_share = lit(float(eigenvalues[-1] / gram.trace()))
    days = size("cells").cast("long").alias("days")
    return vectors.select(
        *SERIES,
        days,
        loading.alias("loading"),
        explained_share.alias("explained_share"),
    )


def find_similar_securities(
    returns: DataFrame,
    first_day: date,
    last_day: date,
    min_similarity: float = 0.9,
    min_days: int = 40,
) -> DataFrame:
    """Find pairs of series whose returns have a cosine similarity of at least ``min_similarity``.

    Random hyperplane LSH (Charikar, 2002) puts similar vectors in the same bucket in at least one
    hash table, with a false negative rate of ``MISS_RATE`` at the threshold and lower above it.
    Exact similarity is computed only within buckets. Oversized buckets are tiled, never truncated.
    """
    num_days = (last_day - first_day).days + 1
    vectors = materialize(
        build_return_vectors(returns, first_day, last_day, min_days)
        .filter(exists("cells", lambda cell: cell["value"] != 0))
        .select(struct(*SERIES).alias("series"), "cells")
    )
    hyperplanes = _generate_hyperplanes(vectors.count(), num_days, min_similarity)
    hashed = vectors.mapInArrow(
        partial(_hash_vectors, hyperplanes),
        record(vectors.schema, codes=ArrayType(LONG)),
    ).select("*", posexplode("codes").alias("table", "bucket"))

    oversized_buckets = (
        hashed.groupBy("table", "bucket").count().filter(col("count") > TILE_SERIES)
    )
    num_shards = coalesce(ceil(col("count") / TILE_SERIES), lit(1))
    tile_keys = ["table", "bucket", "low_shard", "high_shard"]
    tiles = (
        join_lookup(hashed, oversized_buckets, ["table", "bucket"])
        .withColumn("shard", pmod(xxhash64("series"), num_shards))
        .withColumn("other", explode(sequence(lit(0), num_shards - 1)))
        .withColumns(
            {
                "low_shard": least("shard", "other"),
                "high_shard": greatest("shard", "other"),
            }
        )
        .select(*tile_keys, "shard", "series", "cells", "codes")
        .repartition(*tile_keys)
    )
    series_type = vectors.schema["series"].dataType
    compare = partial(_compare_tiles, num_days, min_similarity)
    schema = record(one=series_type, other=series_type, similarity=DOUBLE)
    pair = {"a": least("one", "other"), "b": greatest("one", "other")}
    return map_blocks(tiles, tile_keys, ["shard"], compare, schema).select(
        *(
            key[name].alias(f"{name}_{suffix}")
            for suffix, key in pair.items()
            for name in SERIES
        ),
        "similarity",
    )


def _generate_hyperplanes(
    num_series: int, num_days: int, min_similarity: float
) -> np.ndarray:
    """Generate enough planes per table for small buckets, and enough tables for ``MISS_RATE``."""
    num_bits = max(1, math.ceil(math.log2(max(1, num_series) / BUCKET_SERIES)))
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** num_bits
    num_tables = math.ceil(
        math.log(MISS_RATE) / math.log(max(1 - collision_prob, MISS_RATE))
    )
    return np.random.default_rng(0).standard_normal((num_days, num_tables, num_bits))


def _to_dense_matrix(cells: pa.Array | pa.ChunkedArray, num_days: int) -> np.ndarray:
    flat = pc.list_flatten(cells)
    offsets, values = (
        np.asarray(pc.struct_field(flat, name)) for name in ("offset", "value")
    )
    matrix = np.zeros((len(cells), num_days))
    matrix[np.repeat(np.arange(len(cells)), pc.list_value_length(cells)), offsets] = (
        values
    )
    return matrix


def _compute_partition_moments(
    num_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lower triangle of a partition's Gram matrix, plus a row of daily return sums."""
    moments = np.zeros((num_days + 1, num_days))
    for batch in batches:
        matrix = _to_dense_matrix(batch["cells"], num_days)
        moments += np.vstack([np.tril(matrix.T @ matrix), matrix.sum(axis=0)])
    nonzero_idx = np.flatnonzero(moments)
    yield pa.record_batch({"cell": nonzero_idx, "value": moments.flat[nonzero_idx]})


def _hash_vectors(
    hyperplanes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_days, num_tables, num_bits = hyperplanes.shape
    for batch in batches:
        sign_bits = (
            np.tensordot(
                _to_dense_matrix(batch["cells"], num_days), hyperplanes, axes=1
            )
            > 0
        )
        codes = pa.FixedSizeListArray.from_arrays(
            (sign_bits @ 2 ** np.arange(num_bits)).ravel(), num_tables
        )
        yield batch.append_column("codes", codes.cast(pa.list_(pa.int64())))


def _compare_tiles(
    num_days: int, min_similarity: float, rows: pa.Table, tile_starts: np.ndarray
) -> pa.Table:
    """Compare each tile's two shards, emitting a pair only in the first table where it collides."""
    unit_vectors = _to_dense_matrix(rows["cells"], num_days)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    codes = np.asarray(pc.list_flatten(rows["codes"])).reshape(len(rows), -1)
    table, shard, low_shard, high_shard = (
        rows[name].to_numpy() for name in ("table", "shard", "low_shard", "high_shard")
    )
    matches = []
    for start, end in pairwise([*tile_starts, len(rows)]):
        tile = np.arange(start, end)
        left = tile[shard[tile] == low_shard[start]]
        right = tile[shard[tile] == high_shard[start]]
        cosines = unit_vectors[left] @ unit_vectors[right].T
        i, j = np.nonzero((cosines >= min_similarity) & (left[:, None] < right))
        previous_codes = codes[:, : table[start]]
        is_new = (previous_codes[left[i]] != previous_codes[right[j]]).all(axis=1)
        matches.append((left[i][is_new], right[j][is_new], cosines[i, j][is_new]))
    left_idx, right_idx, similarity = map(np.concatenate, zip(*matches))
    take_series = rows["series"].take
    return pa.table(
        {
            "one": take_series(left_idx),
            "other": take_series(right_idx),
            "similarity": similarity,
        }
    )
