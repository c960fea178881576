"""Cluster documents with similar word shingle sets, using an exact T-occurrence search.

1. Build an inverted index of the corpus. Shingles that occur in only one set are dropped, and
   shingles with identical posting lists are merged into one weighted list. Each set is identified
   by a content hash, its *node*, so exact duplicates add no work.
2. Keep only *candidates*, the sets that share enough of their shingles to reach the threshold.
3. Sort the candidates and search neighbouring ones with DivideSkip. This connects most of each
   near-duplicate group in linear time.
4. Apply prefix filtering: two similar sets must share one of the rarest posting lists of each. If
   such a list still spans multiple components, its sets are searched again, so no match is missed.

Texts are never shuffled. Shingles, posting lists and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    xxhash64,
)

from lotbook.llm.arrays import (
    sizes_to_offsets,
    is_duplicated,
    to_list_array,
    splitmix64,
    slice_by_weight,
    find_runs,
)
from lotbook.llm.buckets import (
    Buckets,
    packed_records_schema,
    apply_per_bucket,
    unpack_field,
)
from lotbook.llm.components import EDGE_SCHEMA, connected_components, with_component
from lotbook.llm.divide_skip import link_similar_sets
from lotbook.llm.texts import (
    RollingHash,
    Words,
    wrap_in_struct,
    prefix_sums,
    row_key,
    text_bytes,
    slice_texts,
)
from lotbook.llm.tiles import compare_in_tiles
from lotbook.operators.skew import join_lookup
from lotbook.session import materialize

# Number of sort orders used in step 3, and the number of MinHash values in each sort key.
ORDERS, HASHES_PER_ORDER = 2, 3
# Fixed load per set, added to its posting list count. This bounds the number of sets in a block.
SET_LOAD = 64

_UNCOUNTED = np.iinfo(np.int32).max
_CANDIDATE_SCHEMA = (
    "node long, size int, lists array<long>, weights array<int>, load long, "
    "probed long, indexed long, min_hashes array<double>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate document matching.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text is a single shingle.
        threshold: Minimum Jaccard similarity for a match (inclusive).
        block_load: Approximate number of postings a task searches at once. Does not affect results.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    block_load: int = 2**17

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row with the smallest ``doc_id`` in its connected component of near-duplicates.

    Matching is ASCII case-insensitive. Null texts and texts with no words never match. Rows are
    matched on text only, so ids may be duplicated or null; a group whose ids are all null has a
    null ``component_id``.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.
    """
    doc_components, groups = _build_duplicate_groups(docs, config)
    return join_lookup(doc_components, groups, ["component"]).select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each group to exactly one row with the smallest id, preserving all columns."""
    doc_components, groups = _build_duplicate_groups(docs, config)
    is_canonical = col("row_key") == col("first.row_key")
    group_members = join_lookup(doc_components, groups, ["component"], "inner")
    duplicate_keys = materialize(
        group_members.groupBy("row_key", is_canonical.alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    deduplicated = join_lookup(
        wrap_in_struct(docs), duplicate_keys, ["row_key"], "anti"
    )
    # Copies of a canonical row share its row key, so the anti join drops them all. Add one back.
    repeated_keys = duplicate_keys.filter("is_first")
    if not repeated_keys.isEmpty():
        repeated_rows = join_lookup(
            wrap_in_struct(docs), repeated_keys, ["row_key"], "semi"
        )
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("row_key").agg(first("doc"))
        )
    return deduplicated.select("doc.*")


class ShingleSets:
    """Shingle sets for a batch of texts: the flattened ``keys``, and each set's ``size`` and ``node``."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(texts, lower=True)
        starts = np.flatnonzero((words.left >= shingle_words) | (words.place == 0))
        keys = RollingHash(words.hashes()).of(
            starts, np.minimum(words.left[starts], shingle_words)
        )
        per_text_keys = keys + splitmix64(np.arange(len(texts)))[words.text_of[starts]]
        drop_mask = is_duplicated(per_text_keys)
        duplicate_indices = np.flatnonzero(drop_mask)
        drop_mask[
            duplicate_indices[
                np.unique(per_text_keys[duplicate_indices], return_index=True)[1]
            ]
        ] = False
        self.keys = keys[~drop_mask]
        self.size = words.total(starts[~drop_mask])
        self.node = np.diff(
            prefix_sums(splitmix64(self.keys))[sizes_to_offsets(self.size)]
        ).view(np.int64)


def _build_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's component, and the canonical row and size of each multi-row component."""

    @arrow_udf("node long, n_shingles long")
    def hash_shingle_sets(texts: pa.Array) -> pa.Array:
        chunk_sets = (
            ShingleSets(texts[chunk], config.shingle_words)
            for chunk in slice_texts(texts)
        )
        chunk_columns = [
            {"node": sets.node, "n_shingles": sets.size} for sets in chunk_sets
        ]
        return pa.concat_arrays(
            [pa.record_batch(columns).to_struct_array() for columns in chunk_columns]
        )

    candidates = materialize(_find_candidates(docs, config))
    neighbour_edges = connected_components(_search_neighbours(candidates, config))
    remaining_edges = _search_cross_component_lists(
        with_component(candidates, neighbour_edges), config
    )
    hashed = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        hash_shingle_sets(text_bytes()).alias("set"),
    )
    doc_components = materialize(
        with_component(
            hashed.select("doc_id", "row_key", "set.*"),
            connected_components(neighbour_edges.union(remaining_edges)),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = (
        doc_components.filter(col("n_shingles") > 0)
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"), count("*").alias("members"))
    )
    return doc_components, groups.filter(col("members") > 1)


def _find_candidates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the inverted index and return the candidate sets with their posting lists."""
    shingle_words = config.shingle_words
    buckets = Buckets.plan(docs, lambda texts: ShingleSets(texts, shingle_words).keys)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_nodes = set()
        for batch in batches:
            for chunk in slice_texts(batch[0], buckets.portion_bytes):
                sets = ShingleSets(batch[0][chunk], shingle_words)
                is_new = np.zeros(len(sets.node), dtype=bool)
                for i, node in enumerate(sets.node.tolist()):
                    is_new[i] = node not in seen_nodes
                    seen_nodes.add(node)
                size = sets.size[is_new]
                yield buckets.by_key(
                    sets.keys[np.repeat(is_new, sets.size)],
                    np.repeat(sets.node[is_new], size),
                    size=np.repeat(size.astype(np.int32), size),
                )

    def assign_list_ids(bucket: pa.Table) -> pa.RecordBatch:
        return _assign_posting_list_ids(bucket, buckets)

    def collect_lists(bucket: pa.Table) -> pa.RecordBatch:
        return _collect_posting_lists(bucket, config.threshold)

    texts = docs.select(text_bytes())
    postings = texts.mapInArrow(
        emit_postings, packed_records_schema(["key", "owner", "size"])
    )
    list_entries = apply_per_bucket(
        postings,
        assign_list_ids,
        packed_records_schema(["owner", "size", "list", "length"]),
    )
    return apply_per_bucket(list_entries, collect_lists, _CANDIDATE_SCHEMA)


def _assign_posting_list_ids(postings: pa.Table, buckets: Buckets) -> pa.RecordBatch:
    """Return the posting list id and length of each set's shared shingles, bucketed by set.

    The id is a hash of the list's members. A hot shingle's list spans many buckets, so it uses the
    shingle hash as its id and is treated as longer than any other list.
    """
    key = unpack_field(postings, "key", np.uint64)
    shared = np.flatnonzero(is_duplicated(key) | buckets.is_hot(key))
    key = key[shared]
    node = unpack_field(postings, "owner", np.int64)[shared]
    order = np.lexsort((node, key))
    order = order[find_runs(key[order], node[order])[0]]
    key = key[order]
    node = node[order]
    size = unpack_field(postings, "size", np.int32)[shared[order]]
    starts, list_sizes = find_runs(key)
    is_hot = buckets.is_hot(key[starts])
    list_ids = np.where(
        is_hot,
        key[starts],
        np.diff(prefix_sums(splitmix64(node))[sizes_to_offsets(list_sizes)]),
    )
    length = np.repeat(
        np.where(is_hot, _UNCOUNTED, list_sizes).astype(np.int32), list_sizes
    )
    is_shared = length > 1
    return buckets.by_owner(
        node[is_shared],
        size=size[is_shared],
        list=np.repeat(list_ids, list_sizes)[is_shared],
        length=length[is_shared],
    )


def _collect_posting_lists(
    list_entries: pa.Table, threshold: Fraction
) -> pa.RecordBatch:
    """Return one row per candidate, with its weighted posting lists sorted rarest first.

    A pair's overlap is at most the total weight from its rarest common list onward. For a similar
    pair, that list must therefore be in the ``probed`` prefix of both sets and in the ``indexed``
    prefix of the smaller one.
    """
    numerator, denominator = threshold.as_integer_ratio()
    node = unpack_field(list_entries, "owner", np.int64)
    size = unpack_field(list_entries, "size", np.int32)
    list_ids, length = unpack_field(list_entries, "list", np.int64), unpack_field(
        list_entries, "length", np.int32
    )
    _, node_indices, shared_counts = np.unique(
        node, return_inverse=True, return_counts=True
    )
    candidate_rows = np.flatnonzero(
        shared_counts[node_indices] * denominator >= numerator * size.astype(np.int64)
    )
    candidate_rows = candidate_rows[
        np.lexsort(
            (list_ids[candidate_rows], length[candidate_rows], node[candidate_rows])
        )
    ]
    run_starts, weights = find_runs(node[candidate_rows], list_ids[candidate_rows])
    node, size, list_ids = (
        node[candidate_rows[run_starts]],
        size[candidate_rows[run_starts]],
        list_ids[candidate_rows[run_starts]],
    )

    starts, list_counts = find_runs(node)
    offsets = sizes_to_offsets(list_counts)
    cumulative_weights = sizes_to_offsets(weights)
    suffix_weights = (
        np.repeat(cumulative_weights[offsets[1:]], list_counts)
        - cumulative_weights[:-1]
    )
    scaled_min_overlap = numerator * size.astype(np.int64)
    seeds = range(ORDERS * HASHES_PER_ORDER)
    weighted_hashes = (
        -np.log((splitmix64(list_ids ^ seed) + 0.5) / 2.0**64) / weights
        for seed in seeds
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes, starts) for hashes in weighted_hashes]
    )
    return pa.record_batch(
        {
            "node": node[starts],
            "size": size[starts],
            "lists": to_list_array(list_ids, offsets),
            "weights": to_list_array(weights.astype(np.int32), offsets),
            "load": list_counts + SET_LOAD,
            "probed": np.diff(
                sizes_to_offsets(suffix_weights * denominator >= scaled_min_overlap)[
                    offsets
                ]
            ),
            "indexed": np.diff(
                sizes_to_offsets(
                    suffix_weights * (numerator + denominator) >= 2 * scaled_min_overlap
                )[offsets]
            ),
            "min_hashes": to_list_array(
                min_hashes.ravel(), np.arange(len(offsets)) * len(seeds)
            ),
        }
    )


def _search_neighbours(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find edges within blocks of candidates sorted by MinHash. A group may be split across blocks."""

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slice_by_weight(batch["load"].to_numpy(), config.block_load):
                sets = pa.Table.from_batches([batch[block]])
                yield from link_similar_sets(
                    sets, np.arange(len(sets)), config.threshold
                ).to_batches()

    order = col("order")
    hashes = [
        get("min_hashes", order * HASHES_PER_ORDER + i) for i in range(HASHES_PER_ORDER)
    ]
    sort_keys = [order, *hashes, xxhash64(order, "node")]
    return (
        candidates.withColumn("order", explode(lit(list(range(ORDERS)))))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(col("node").alias("component"), "size", "lists", "weights", "load")
        .mapInArrow(search_blocks, EDGE_SCHEMA)
    )


def _search_cross_component_lists(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find all remaining edges between different components.

    Sets in a posting list that spans components are assigned to a candidate group (the ``arena``
    column) keyed by the list's largest component. Lists with the same largest component share a
    group, so a set is shuffled once for all of them.
    """
    prefix_entries = candidates.select(
        "node",
        "component",
        "indexed",
        posexplode(F.slice("lists", 1, col("probed").cast("int"))).alias(
            "rank", "list"
        ),
    )
    cross_component_lists = (
        prefix_entries.groupBy("list", "component")
        .agg(
            count("*").alias("sets"),
            F.max(col("rank") < col("indexed")).alias("indexed"),
        )
        .groupBy("list")
        .agg(
            max_by("component", struct("sets", "component")).alias("arena"),
            ((count("*") > 1) & F.max("indexed")).alias("is_open"),
        )
        .filter("is_open")
        .select("list", "arena")
    )
    assignments_by_node = join_lookup(
        prefix_entries, cross_component_lists, ["list"], "inner"
    ).groupBy("node")
    group_members = (
        candidates.join(
            assignments_by_node.agg(collect_set("arena").alias("arenas")), "node"
        )
        .withColumn("arena", explode("arenas"))
        .withColumn("is_host", col("component") == col("arena"))
        .select(
            "arena", "node", "is_host", "load", "component", "size", "lists", "weights"
        )
    )
    return compare_in_tiles(
        group_members,
        config.block_load,
        lambda sets, search_limits: link_similar_sets(
            sets, search_limits, config.threshold
        ),
        EDGE_SCHEMA,
    )
