"""Compute connected components from the edges found by a similarity search."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from lotbook.operators.graph import find_connected_components
from lotbook.operators.skew import join_lookup
from lotbook.session import materialize

LINKS_PER_TASK = "spark.lotbook.linksPerTask"
DEFAULT_LINKS_PER_TASK = 500_000

EDGE_SCHEMA = "larger long, smaller long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(larger, smaller)`` edges so each node points to the smallest node in its component.

    Each task first contracts a bounded number of edges locally. This avoids most of the shuffles in
    :func:`find_connected_components`, and all of them if the edges fit in a single contraction.
    """
    edges_per_task = int(
        edges.sparkSession.conf.get(LINKS_PER_TASK, str(DEFAULT_LINKS_PER_TASK))
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_task:
                yield _contract_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_edges(pa.Table.from_batches(buffer))

    edges = materialize(edges)
    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    contracted = edges.coalesce(n_partitions).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )
    return (
        materialize(contracted)
        if n_partitions == 1
        else find_connected_components(contracted)
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column by looking up ``node`` in the output of :func:`connected_components`."""
    labels = components.select(
        col("larger").alias("node"), col("smaller").alias("component")
    )
    return join_lookup(df, labels, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(n_nodes)``."""
    labels = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
    return labels


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [edges["larger"].to_numpy(), edges["smaller"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"larger": nodes[roots != nodes], "smaller": roots[roots != nodes]}
    )
