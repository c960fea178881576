"""Find near-duplicate embeddings: decode to cap filters, join on filter id, verify cosine similarity.

Identical vectors are deduplicated into one *node*, identified by a 64-bit hash. Nodes that pass the
same filter are assigned to a candidate group (the ``arena`` column) keyed by the smallest of them.
Near-duplicates share many filters but fall into few groups, so they are shuffled and compared only
a few times. Each pair is counted only in the first group that contains both nodes.

A vector's filter ids are several times larger than the vector, so they are shuffled once and never
persisted.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from lotbook.llm.arrays import is_duplicated, find_runs
from lotbook.llm.buckets import (
    Buckets,
    packed_records_schema,
    apply_per_bucket,
    unpack_field,
)
from lotbook.llm.cap_filters import FILTERS_PASSED, ProductCodes
from lotbook.llm.components import (
    find_component_roots,
    connected_components,
    with_component,
)
from lotbook.llm.tiles import compare_in_tiles
from lotbook.operators.skew import join_lookup
from lotbook.session import materialize

# Most candidate groups hold a single pair. They are merged by id until they average this many
# members, which one matrix product compares almost as fast as a single pair.
CANDIDATE_GROUP_MEMBERS = 64


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    tile_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs almost always. Vectors that are null, empty or
    all zeros, or contain a null or non-finite value, are never linked; nor are vectors of different
    dimensions. Duplicate rows are counted separately and link to each other, and ``vec_id`` may be
    null.

    Returns:
        One row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id`` in
        its component) and ``kept`` (whether the row has that id).
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    node = when(is_finite & exists(embedding, lambda x: x != 0), xxhash64(embedding))
    hashed = embeddings.select("vec_id", node.alias("node"), embedding.alias("vector"))
    distinct_vectors = materialize(
        hashed.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(count("*").alias("copies"), first("vector").alias("vector"))
    )
    codes = ProductCodes.design(embeddings.count(), threshold, recall, seed)
    verified = materialize(
        compare_in_tiles(
            _build_candidate_groups(distinct_vectors, codes),
            tile_vectors,
            lambda tile, search_limits: _verify_candidate_pairs(
                tile, search_limits, threshold
            ),
            "node long, links long, root long",
        )
    )
    exact_duplicate_links = distinct_vectors.select(
        "node", (col("copies") - 1).alias("links")
    ).filter("links > 0")
    links_by_node = (
        verified.select("node", "links").union(exact_duplicate_links).groupBy("node")
    )
    edges = (
        verified.filter("node != root").select("node", "root").toDF("larger", "smaller")
    )
    linked_nodes = with_component(
        links_by_node.agg(F.sum("links").alias("n_links")), connected_components(edges)
    )

    labelled = materialize(join_lookup(hashed.drop("vector"), linked_nodes, ["node"]))
    by_component = labelled.dropna(subset="component").groupBy("component")
    with_min_id = join_lookup(
        labelled, by_component.agg(F.min("vec_id").alias("first_id")), ["component"]
    )
    component_id = coalesce("first_id", "vec_id")
    return with_min_id.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_candidate_groups(
    distinct_vectors: DataFrame, codes: ProductCodes
) -> DataFrame:
    """Return one row per candidate node and group, with the node's vector and ``earlier`` groups."""
    assignments = materialize(_join_on_filters(distinct_vectors, codes))
    # Safe to broadcast: there is one row per hot filter, and the number of hot keys is bounded.
    hot_filter_min_nodes = (
        assignments.filter("is_hot")
        .groupBy("arena")
        .agg(F.min("node").alias("founder"))
    )
    node_groups = materialize(
        assignments.join(broadcast(hot_filter_min_nodes), "arena", "left")
        .groupBy("node")
        .agg(collect_set(coalesce("founder", "arena")).alias("arenas"))
    )
    n_groups = math.ceil(
        (node_groups.agg(F.sum(size("arenas"))).first()[0] or 1)
        / CANDIDATE_GROUP_MEMBERS
    )
    merged_groups = array_distinct(
        transform("arenas", lambda group_id: pmod(group_id, n_groups))
    )
    return (
        distinct_vectors.join(node_groups.withColumn("arenas", merged_groups), "node")
        .withColumn("arena", explode("arenas"))
        .withColumn(
            "earlier", F.filter("arenas", lambda group_id: group_id < col("arena"))
        )
        .withColumns({"is_host": lit(False), "load": lit(1)})
        .drop("arenas")
    )


def _join_on_filters(distinct_vectors: DataFrame, codes: ProductCodes) -> DataFrame:
    """Bucket nodes by filter, shuffling only ids, and apply :func:`_assign_candidate_groups`."""
    buckets = Buckets.for_keys(
        distinct_vectors.select("vector"),
        lambda vectors: _passed_filters(vectors, codes)[1],
        distinct_vectors.count() * codes.codes * FILTERS_PASSED,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, filter_ids = _passed_filters(batch["vector"], codes)
            yield buckets.by_key(filter_ids, batch["node"].to_numpy()[rows])

    def assign_groups(bucket: pa.Table) -> pa.RecordBatch:
        return _assign_candidate_groups(bucket, buckets)

    postings = distinct_vectors.mapInArrow(
        emit_postings, packed_records_schema(["key", "owner"])
    )
    return apply_per_bucket(
        postings, assign_groups, "node long, arena long, is_hot boolean"
    )


def _passed_filters(
    vectors: pa.ListArray, codes: ProductCodes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and filter id for every filter that a vector passes, sorted by row."""
    row_indices, filter_ids = [], []
    for rows, matrix, norms in _matrices_by_dimension(vectors):
        matrix_rows, ids = codes.decode(matrix / norms[:, None])
        row_indices.append(rows[matrix_rows])
        filter_ids.append(ids)
    row_indices = np.concatenate(row_indices)
    filter_ids = np.concatenate(filter_ids)
    order = np.argsort(row_indices, kind="stable")
    return row_indices[order], filter_ids[order].view(np.uint64)


def _assign_candidate_groups(postings: pa.Table, buckets: Buckets) -> pa.RecordBatch:
    """Return each node's distinct candidate groups, based on the shared filters in one bucket.

    A hot filter spans many buckets, so its id is used as a placeholder group id until its smallest
    node is known.
    """
    key = unpack_field(postings, "key", np.uint64)
    shared = np.flatnonzero(is_duplicated(key) | buckets.is_hot(key))
    key = key[shared]
    node = unpack_field(postings, "owner", np.int64)[shared]
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    (starts, sizes), is_hot = find_runs(key), buckets.is_hot(key)
    group_id = np.where(is_hot, key.view(np.int64), np.repeat(node[starts], sizes))
    order = np.lexsort((group_id, node))
    distinct = order[find_runs(node[order], group_id[order])[0]]
    return pa.record_batch(
        {
            "node": node[distinct],
            "arena": group_id[distinct],
            "is_hot": is_hot[distinct],
        }
    )


def _verify_candidate_pairs(
    tile: pa.Table, search_limits: np.ndarray, threshold: float
) -> pa.Table:
    """Return each linked node's number of matching rows and its component root within the tile."""
    n_rows = len(tile)
    adjacency = np.zeros((n_rows, n_rows), dtype=bool)
    for rows, matrix, norms in _matrices_by_dimension(tile["vector"].combine_chunks()):
        is_query = search_limits[rows] > 0
        is_candidate = rows < search_limits.max()
        cosines = (
            matrix[is_query]
            @ matrix[is_candidate].T
            / np.outer(norms[is_query], norms[is_candidate])
        )
        adjacency[np.ix_(rows[is_query], rows[is_candidate])] = cosines >= threshold
    adjacency &= np.arange(n_rows) < search_limits[:, None]
    adjacency &= ~_shares_earlier_group(tile["earlier"].combine_chunks())

    order = np.argsort(tile["node"].to_numpy())
    node = tile["node"].to_numpy()[order]
    copies = tile["copies"].to_numpy()[order]
    src, dst = np.nonzero(adjacency[np.ix_(order, order)])
    link_counts = np.bincount(src, copies[dst], n_rows) + np.bincount(
        dst, copies[src], n_rows
    )
    root = node[find_component_roots(n_rows, src, dst)]
    return pa.table(
        {"node": node, "links": link_counts.astype(np.int64), "root": root}
    ).filter(link_counts > 0)


def _shares_earlier_group(earlier_groups: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the row pairs that share an earlier candidate group."""
    group_ids = earlier_groups.flatten().to_numpy()
    rows = pc.list_parent_indices(earlier_groups).to_numpy()
    is_shared = is_duplicated(group_ids)
    distinct_groups, columns = np.unique(group_ids[is_shared], return_inverse=True)
    membership = np.zeros((len(earlier_groups), len(distinct_groups)), np.float32)
    membership[rows[is_shared], columns] = 1
    return membership @ membership.T > 0


def _matrices_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices, scaled float64 matrix and norms."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix, np.linalg.norm(matrix, axis=1)
