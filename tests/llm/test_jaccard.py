"""Test that Jaccard similarity search matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotbook.llm.divide_skip import link_similar_sets
from lotbook.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.brute_force import jaccard_components, build_shingles, find_component_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate duplicates, edit chains, clusters and shared passages, many near the threshold."""
    rng = random.Random(0)

    def mutate_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"e{rng.randrange(30)}" if i in positions else word
            for i, word in enumerate(words)
        ]

    edit_chain = [random_words(1, 90)]
    for _ in range(60):
        edit_chain.append(mutate_words(edit_chain[-1], rng.choice([1, 2, 2, 3])))
    cluster = [mutate_words(random_words(2, 120), rng.randint(1, 3)) for _ in range(80)]
    overlapping_docs = [
        sum((random_words(rng.randrange(3, 7), 50) for _ in range(3)), [])
        for _ in range(40)
    ]
    boundary_cases = [
        random_words(8, 44),
        random_words(8, 54),
        random_words(9, 43),
        random_words(9, 54),
    ]
    texts = [
        " ".join(words)
        for words in edit_chain
        + cluster
        + overlapping_docs
        + boundary_cases
        + [random_words(2, 120)] * 90
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        "la " * 5,
        "la " * 50,
    ]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
@settings(deadline=None, max_examples=200)
def test_divide_skip_components_match_brute_force(sets, threshold):
    def sum_weights(list_ids):
        return sum(1 + list_id % 3 for list_id in list_ids)

    block = pa.table(
        {
            "component": range(len(sets)),
            "size": list(map(sum_weights, sets)),
            "lists": list(map(sorted, sets)),
            "weights": [
                [sum_weights([list_id]) for list_id in sorted(list_ids)]
                for list_ids in sets
            ],
        }
    )
    actual_edges = zip(
        *link_similar_sets(block, np.arange(len(sets)), threshold).to_pydict().values()
    )
    expected_edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if sum_weights(left & right) >= threshold * sum_weights(left | right)
    ]
    assert find_component_ids(range(len(sets)), actual_edges) == find_component_ids(
        range(len(sets)), expected_edges
    )


def test_near_duplicate_groups_match_brute_force(spark, any_room):
    texts = make_near_duplicate_corpus()
    config = SimilarityConfig(block_load=3000) if any_room else SimilarityConfig()
    rows = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts), config))
    expected = list(jaccard_components(dict(enumerate(texts))).values())
    assert [row["component_id"] for row in rows] == expected
    assert [row["component_size"] for row in rows] == list(
        map(expected.count, expected)
    )
    assert [row["n_shingles"] for row in rows] == [
        len(build_shingles(text)) for text in texts
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    first, near_duplicate, second, third = (
        " ".join(random_words(*args)) for args in ((1, 50), (1, 52), (2, 9), (3, 9))
    )
    rows = [
        (5, first),
        (5, first),
        (7, near_duplicate),
        (None, near_duplicate),
        (5, second),
        (None, third),
    ]
    rows += [(None, third), (8, None), (9, None)]
    docs_df = documents(spark, [text for _, text in rows], [id_ for id_, _ in rows])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(5, first), (5, second), (None, third), (8, None), (9, None)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
