"""Test that spherical cap filters have high recall and verification removes all false positives."""

from collections import Counter
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lotbook.llm.cap_filters import ProductCodes, list_decode
from lotbook.llm.embeddings import near_duplicate_vectors
from tests.llm.brute_force import cosine_links, find_component_ids
from tests.llm.corpus import collect_sorted_by_id

NAN, INFINITY = float("nan"), float("inf")


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_embeddings_df(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    return df.withColumns(dict.fromkeys(("node", "vector", "component"), lit("extra")))


def test_list_decode_finds_all_filters_above_threshold():
    scores = np.random.default_rng(0).standard_normal((3, 20, 6))
    expected = {
        (row, filter_id)
        for row in range(20)
        for filter_id, block_scores in enumerate(product(*scores[:, row]))
        if sum(block_scores) >= 3
    }
    assert expected and sorted(zip(*list_decode(scores, 3))) == sorted(expected)


@pytest.mark.parametrize("length", [8, 64])
def test_filters_have_high_recall_at_threshold_and_few_false_positives(length):
    rng = np.random.default_rng(1)
    codes = ProductCodes.design(5000, 0.9, 0.99)
    unit_vectors = l2_normalize(rng.standard_normal((500, length)))
    base_filters = set(zip(*codes.decode(unit_vectors)))

    def compute_collision_rate(cosine):
        neighbor_filters = set(
            zip(*codes.decode(make_vectors_at_cosine(unit_vectors, cosine, rng)))
        )
        return len({row for row, _ in base_filters & neighbor_filters}) / len(
            unit_vectors
        )

    assert compute_collision_rate(0.9) >= 0.97
    assert compute_collision_rate(0.1) <= 0.01


def test_degrees_and_components_match_brute_force(spark, any_room):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((60, 32)))
    random_walk = [base[0]]
    for _ in range(12):
        random_walk.append(make_vectors_at_cosine(random_walk[-1], 0.93, rng))
    cluster = make_vectors_at_cosine(np.tile(base[1], (70, 1)), 0.95, rng)
    near_threshold = [
        *make_vectors_at_cosine(base[2:12], 0.9001, rng),
        *make_vectors_at_cosine(base[12:22], 0.8999, rng),
    ]
    scaled = [base[1]] * 80 + [base[30] * 1e200, base[30] * 1e-200, -base[30]]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [None, 1.0],
        [NAN, 1.0],
        [INFINITY, 1.0],
        [1.0, 2.0],
        [1.0, 2.1],
    ]
    vectors = [
        v.tolist() for v in chain(base, random_walk, cluster, near_threshold, scaled)
    ] + edge_cases * 2

    embeddings_df = make_embeddings_df(spark, range(len(vectors)), vectors)
    result_df = near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-6, tile_vectors=40 if any_room else 1024
    )
    edges = cosine_links(dict(enumerate(vectors)))
    degrees = Counter(chain(*edges))
    roots = find_component_ids(range(len(vectors)), edges)
    assert collect_sorted_by_id(result_df, "vec_id") == [
        {
            "vec_id": id_,
            "n_links": degrees[id_],
            "component_id": root,
            "kept": id_ == root,
        }
        for id_, root in roots.items()
    ]


def test_preserves_duplicate_rows_and_null_ids(spark):
    embeddings_df = make_embeddings_df(
        spark, [4, 4, None, None], [[1.0, 0.0]] * 3 + [[0.0, 1.0]]
    )
    assert Counter(map(tuple, near_duplicate_vectors(embeddings_df).collect())) == {
        (4, 2, 4, True): 2,
        (None, 2, 4, False): 1,
        (None, 0, None, True): 1,
    }
