"""Spherical-cap filters whose directions form a random product code.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching" (2016). A
filter takes one Gaussian codeword from each of a few subcodes, and a unit vector passes it if the
sum of its inner products with them reaches the cap height. There are billions of filters, but the
few that a vector passes can be enumerated from the subcodes alone. Every subcode spans the whole
vector, so the collision probability of two vectors depends only on their cosine similarity, and
not on their dimension.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from lotbook.llm.arrays import sizes_to_offsets, splitmix64, concat_ranges

SUBCODES = 4
# Expected number of filters that a vector passes per code.
FILTERS_PASSED = 2
# Filters per vector in the corpus, high enough that unrelated vectors rarely collide.
FILTERS_PER_VECTOR = 2**16

_TRIALS, _SCORES_AT_ONCE = 2000, 2**20


@dataclass(frozen=True)
class ProductCodes:
    """``codes`` independent product codes with ``words`` codewords per subcode and a cap ``height``."""

    words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls, n_vectors: int, cosine: float, recall: float, seed: int = 0
    ) -> "ProductCodes":
        """Size the codes for a corpus so that pairs at ``cosine`` are found with the target ``recall``.

        The per-code collision probability is estimated from simulated inner products.
        """
        if not (0 < cosine <= 1 and 0 < recall < 1):
            raise ValueError("cosine and recall must lie between 0 and 1")
        n_codewords = math.ceil(
            (max(n_vectors, 1) * FILTERS_PER_VECTOR) ** (1 / SUBCODES)
        )
        height = -math.sqrt(SUBCODES) * NormalDist().inv_cdf(
            FILTERS_PASSED / n_codewords**SUBCODES
        )
        rng = np.random.default_rng(seed)
        batch_size = _rows_per_batch(n_codewords)
        trials = collisions = 0
        while trials < _TRIALS:
            scores, noise = rng.standard_normal(
                (2, SUBCODES, batch_size, n_codewords), np.float32
            )
            neighbor_scores = cosine * scores + math.sqrt(1 - cosine**2) * noise
            left, right = (
                set(zip(*list_decode(side, height)))
                for side in (scores, neighbor_scores)
            )
            trials = trials + batch_size
            collisions = collisions + len({pair for pair, _ in left & right})
        collision_prob = (collisions - math.sqrt(collisions)) / trials
        if collision_prob <= 0:
            raise ValueError(f"cap filters cannot tell a cosine of {cosine} from noise")
        return cls(
            n_codewords,
            height,
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            seed,
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit filter id for every filter that a unit vector passes."""
        unit_vectors = unit_vectors.astype(np.float32)
        batch_size = _rows_per_batch(self.words)
        rows, filter_ids = [], []
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, unit_vectors.shape[1], code])
            salt = rng.integers(2**63, dtype=np.uint64)
            subcodes = rng.standard_normal(
                (SUBCODES, unit_vectors.shape[1], self.words), np.float32
            )
            for start in range(0, len(unit_vectors), batch_size):
                batch_rows, filter_indices = list_decode(
                    unit_vectors[start : start + batch_size] @ subcodes, self.height
                )
                rows.append(start + batch_rows)
                filter_ids.append(splitmix64(filter_indices) + salt)
        return np.concatenate(rows), np.concatenate(filter_ids).view(np.int64)


def list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all codeword combinations whose ``scores[subcode, row, word]`` sum to at least ``height``.

    A combination takes one codeword per subcode. It is extended one subcode at a time, and pruned
    once even the best codewords of the remaining subcodes cannot reach the height. Returns the row
    index and filter index of each combination.
    """
    _, n_rows, n_codewords = scores.shape
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - height
    rows = np.flatnonzero(slack >= 0)
    filter_indices = np.zeros_like(rows)
    remaining_slack = slack[rows]
    for subcode_scores, max_score in zip(scores, max_scores):
        row, codeword = np.divmod(
            np.flatnonzero(subcode_scores >= (max_score - slack)[:, None]), n_codewords
        )
        offsets = sizes_to_offsets(np.bincount(row, minlength=n_rows))
        n_candidates = np.diff(offsets)[rows]
        candidates = concat_ranges(offsets[rows], n_candidates)
        remaining_slack = (
            np.repeat(remaining_slack, n_candidates)
            - (max_score[row] - subcode_scores[row, codeword])[candidates]
        )
        filter_indices = (
            np.repeat(filter_indices, n_candidates) * n_codewords + codeword[candidates]
        )[remaining_slack >= 0]
        rows = row[candidates][remaining_slack >= 0]
        remaining_slack = remaining_slack[remaining_slack >= 0]
    return rows, filter_indices


def _rows_per_batch(n_codewords: int) -> int:
    return max(1, min(_TRIALS, _SCORES_AT_ONCE // (SUBCODES * n_codewords)))
