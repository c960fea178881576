"""Test that hot keys, large groups and long chains are split across tasks without data loss."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, floor, lit

from lotbook.llm.buckets import Buckets
from lotbook.llm.components import EDGE_SCHEMA, LINKS_PER_TASK, connected_components
from lotbook.llm.texts import Words
from lotbook.llm.tiles import compare_in_tiles
from tests.llm.brute_force import find_component_ids
from tests.llm.corpus import documents, random_words


def test_hot_key_does_not_skew_bucket_sizes(spark):
    texts = [" ".join(random_words(n, 20) + ["hot"] * 10) for n in range(2000)]
    buckets = Buckets.plan(documents(spark, texts), lambda batch: Words(batch).hashes())
    words = Words(pa.array(texts, pa.binary()))
    sizes = [
        len(packed_keys.as_py())
        for packed_keys in buckets.by_key(words.hashes(), words.text_of)["key"]
    ]
    assert sum(sizes) == 8 * 60_000
    assert max(sizes) < 1.2 * np.mean(sizes)


def test_tiles_are_bounded_and_compare_each_candidate_pair_once(spark):
    def list_pairs(tile, candidate_counts):
        nodes = tile["node"].to_pylist()
        pairs = [
            sorted((node, other))
            for node, n in zip(nodes, candidate_counts)
            for other in nodes[:n]
        ]
        pairs_array = pa.array([pairs], pa.list_(pa.list_(pa.int64())))
        return pa.table({"rows": [len(tile)], "pairs": pairs_array})

    node = col("node")
    nodes_df = spark.range(104).toDF("node")
    tiling_columns = {"arena": floor(node / 100), "is_host": node < 60, "load": lit(1)}
    schema = "rows long, pairs array<array<long>>"
    tiles = compare_in_tiles(
        nodes_df.withColumns(tiling_columns), 10, list_pairs, schema
    ).collect()
    expected = [
        [a, b]
        for a, b in combinations(range(104), 2)
        if b >= 60 and a // 100 == b // 100
    ]
    assert sorted(pair for tile in tiles for pair in tile.pairs) == expected
    assert max(tile.rows for tile in tiles) < 40


def test_connected_components_converge_when_edges_exceed_task_limit(spark, settings):
    settings({LINKS_PER_TASK: "12"})
    nodes = random.Random(0).sample(range(-99, 99), 24)
    edges = [*pairwise(nodes[:14]), *pairwise(nodes[14:])]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = {
        node: root
        for node, root in find_component_ids(nodes, edges).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected
