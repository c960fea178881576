"""Brute-force reference implementations of the corpus operators, for small inputs."""

import base64
import re
import string
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lotbook.llm.pretokens import SPLIT_PATTERN
from lotbook.llm.queries import MULTILINGUAL_RANKS, PACKING_TOKENIZER, vocabulary_file

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def find_repeated_positions(words, length, counts):
    """Return the word positions covered by n-grams that occur more than once in ``counts``."""
    repeat_starts = (
        start
        for start, ngram in enumerate(sliding_windows(words, length))
        if counts[ngram] > 1
    )
    return {pos for start in repeat_starts for pos in range(start, start + length)}


def compute_repetition_stats(text):
    words = words_of(text)
    lines = (text or "").split("\n")
    duplicate_lines = list(
        (Counter(filter(words_of, lines)) - Counter(set(lines))).elements()
    )
    repeated_positions = {
        n: find_repeated_positions(words, n, Counter(sliding_windows(words, n)))
        for n in (5, 8, 10)
    }
    word_chars = sum(map(len, words))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_positions[8]),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions[8]) > 30 * len(words),
        "dup_line_share": sum(map(len, words_of(" ".join(duplicate_lines))))
        / max(word_chars, 1),
        **{
            f"dup_{n}gram_share": sum(len(words[pos]) for pos in positions)
            / max(word_chars, 1)
            for n, positions in repeated_positions.items()
        },
    }


def unrepeated_words(texts, window_size):
    """Return each text's words that are not covered by an n-gram repeated in the corpus."""
    word_lists = list(map(words_of, texts))
    counts = Counter(
        ngram for words in word_lists for ngram in sliding_windows(words, window_size)
    )
    repeated_positions = [
        find_repeated_positions(words, window_size, counts) for words in word_lists
    ]
    return [
        [w for pos, w in enumerate(words) if pos not in excluded]
        for words, excluded in zip(word_lists, repeated_positions)
    ]


def build_shingles(text, width=5):
    words = words_of((text or "").translate(ASCII_LOWER))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def find_component_ids(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}


def jaccard_components(texts_by_id, width=5, threshold=Fraction(4, 5)):
    """Cluster texts by the Jaccard similarity of their shingles and map each id to its component."""
    shingle_sets = {
        id_: set(map(hash, build_shingles(text, width)))
        for id_, text in texts_by_id.items()
    }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= threshold * (len(left) + len(right) - overlap)

    pairs = combinations(shingle_sets, 2)
    return find_component_ids(
        shingle_sets,
        (pair for pair in pairs if is_similar(*map(shingle_sets.get, pair))),
    )


def cosine_links(vectors_by_id, threshold=0.9):
    """Return the id pairs whose vectors have a cosine similarity of at least ``threshold``."""
    arrays = {
        id_: np.array(vector or [], dtype=float)
        for id_, vector in vectors_by_id.items()
    }
    scaled = {
        i: v / abs(v).max()
        for i, v in arrays.items()
        if np.isfinite(v).all() and v.any()
    }
    unit_vectors = {
        id_: vector / np.linalg.norm(vector) for id_, vector in scaled.items()
    }
    return [
        (left, right)
        for left, right in combinations(unit_vectors, 2)
        if len(unit_vectors[left]) == len(unit_vectors[right])
        and unit_vectors[left] @ unit_vectors[right] >= threshold
    ]


def generic_secrets(text):
    """Return ``(kind, start, end)`` for each match of the three generic secret detection rules."""
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = (
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@cache
def packing_tokenizer():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(PACKING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def document_ids(text):
    return [*packing_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


@cache
def multilingual_encoding():
    lines = map(
        bytes.split, vocabulary_file(MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
