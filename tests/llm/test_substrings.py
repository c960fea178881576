"""Test that anchor matching finds all repeated windows at any offset, with no false positives."""

import random
from itertools import product

import pytest

from lotbook.llm.substrings import (
    DIFFERENCE_COVERS,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.brute_force import unrepeated_words, words_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)


def assert_matches_brute_force(spark, texts, window):
    rows = collect_sorted_by_id(find_repeated_passages(documents(spark, texts), window))
    for text, expected_words, row in zip(
        texts, unrepeated_words(texts, window), rows, strict=True
    ):
        assert words_of(row["text"]) == expected_words
        assert (
            row["n_words"]
            == len(words_of(text))
            == len(expected_words) + row["n_removed"]
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["passages"]
        )
        assert row["n_removed"] or row["text"] == text


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    differences = {
        (a - b) % period for a, b in product(DIFFERENCE_COVERS[period], repeat=2)
    }
    assert differences == set(range(period))


def test_finds_windows_at_every_offset_and_ignores_shorter_matches(spark, any_room):
    rng, texts = random.Random(0), EDGE_CASE_TEXTS * 2

    def pad_passage(passage, prefix_len):
        suffix_len = rng.choice([0, 9])
        return " ".join(
            random_words(rng.random(), prefix_len)
            + passage
            + random_words(rng.random(), suffix_len)
        )

    for shift, length in product(range(22), (34, 35, 36)):
        passage, prefix_len = random_words(rng.random(), length), rng.randrange(21)
        texts += [
            pad_passage(passage, prefix_len),
            pad_passage(passage, prefix_len + shift),
        ]
    texts += [pad_passage(random_words(1, 40), rng.randrange(50)) for _ in range(70)]
    texts += [
        "ha " * 35,
        "ho " * 36,
        "\n".join(random_words(2, 37) * 2),
        " ".join(random_words(1, 40)).upper(),
    ]
    texts += [
        pad_passage(random_words(1, 40), prefix_len)
        for prefix_len in (30_000, 2**16 - 3, 140_000)
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window", [1, 9])
def test_custom_window_sizes_with_small_vocabulary(spark, window):
    texts = [" ".join(random_words(n, n, 2 if window > 1 else 900)) for n in range(40)]
    assert_matches_brute_force(spark, texts, window)


def test_removal_preserves_schema_and_whitespace_with_duplicate_and_null_ids(spark):
    passage = " ".join(random_words(1, 35))
    duplicate = " ".join(random_words(2, 50))
    texts = [
        f"first\n\n{passage}  é\tlast",
        f"{passage} other",
        duplicate,
        duplicate,
        None,
        "",
        "short",
    ]
    docs_df = documents(spark, texts, [1, 1, 2, 2, None, None, None])
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = ["first\n\né\tlast", "other", None, "", "short"]
    assert sorted((row.text for row in cleaned_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_removal_uses_one_python_worker_per_task(spark, capsys):
    remove_repeated_passages(documents(spark, ["one", "other"])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
