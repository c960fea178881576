"""Distribute pairwise comparisons within groups of any size across tasks of bounded size.

Rows are grouped by ``arena``. Rows flagged ``is_host`` (*hosts*) are already known to match, so
host-host pairs are skipped. The other rows (*guests*) are compared with every other group member.
An oversized group is hash-partitioned, and each *tile* holds either one guest partition paired with
another partition, or a single guest partition.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lotbook.operators.skew import join_lookup
from lotbook.session import materialize, get_shuffle_partitions

# Partitions shrink by up to this factor to maintain parallelism on small inputs.
MAX_SHRINKAGE = 8


def compare_in_tiles(
    members: DataFrame,
    max_partition_load: int,
    compare: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each pair in a group once, except host-host pairs.

    Args:
        members: Rows with ``arena``, ``node``, ``is_host``, ``load`` and the inputs of ``compare``.
        max_partition_load: Maximum load per partition, approximate because rows are hashed.
        compare: Called with a tile's rows and a ``limits`` array. It must compare row ``i`` with
            the first ``limits[i]`` rows, all of which precede it.
        schema: Output schema of ``compare``.
    """
    members = materialize(members)
    total_load = members.agg(F.sum("load")).first()[0] or 0
    load_per_task = total_load / get_shuffle_partitions(members.sparkSession)
    target_load = min(
        max_partition_load, max(load_per_task, max_partition_load / MAX_SHRINKAGE)
    )

    def count_partitions(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)) / target_load)

    is_host = col("is_host")
    guest_parts = col("guest_parts")
    host_parts = col("host_parts")
    oversized_groups = (
        members.groupBy("arena")
        .agg(
            count_partitions(~is_host).alias("guest_parts"),
            count_partitions(is_host).alias("host_parts"),
            F.sum("load").alias("arena_load"),
        )
        .filter(col("arena_load") > target_load)
        .drop("arena_load")
    )
    # Guest partitions are numbered first. A group that is not oversized only has partition 0.
    row_hash = xxhash64("arena", "node")
    partition_id = when(
        is_host, guest_parts + pmod(row_hash, greatest(host_parts, lit(1)))
    ).otherwise(pmod(row_hash, greatest(guest_parts, lit(1))))
    n_replicas = greatest(guest_parts + when(is_host, 0).otherwise(host_parts), lit(1))
    replicated = (
        join_lookup(members, oversized_groups, ["arena"])
        .withColumn("part", coalesce(partition_id, lit(0)))
        .withColumn("partner", explode(sequence(lit(0), n_replicas - 1)))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .drop("guest_parts", "host_parts", "partner", "is_host", "load")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, np.arange(len(tile)))
        is_low = tile["part"].to_numpy() == tile["low"][0].as_py()
        return compare(tile, np.where(is_low, 0, is_low.sum()))

    return replicated.groupBy("arena", "low", "high").applyInArrow(compare_tile, schema)
