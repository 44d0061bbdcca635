"""The gap-weighted subsequence kernel on words (Lodhi et al., "Text Classification using String Kernels", 2002).

Two words are similar if they share subsequences of ORDER characters, with word boundaries counted as characters. Each
skipped character multiplies an occurrence's weight by DECAY, so an inserted letter weakens a match without breaking it.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np

from mendwatch.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
    splitmix64,
)

ORDER = 4
DECAY = 0.9
# Occurrences that skip more characters are ignored, which keeps the cost linear in word length.
MAX_SKIPPED = 2
# A sort key packs the word's index in its batch, the subsequence hash and the number of skipped characters.
WORD_BITS, HASH_BITS, SKIP_BITS = 10, 52, 2
WORDS_PER_STEP = 2**WORD_BITS
HASH_FILTER_MASK = 2**18 - 1


def _extract_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors for up to WORDS_PER_STEP words, as word indices, subsequence hashes and weights."""
    padded_words = [f" {word} ".ljust(ORDER) for word in words]
    lengths = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
    code_points = np.frombuffer(
        "".join(padded_words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    remaining_chars = np.repeat(counts_to_offsets(lengths)[1:], lengths) - np.arange(
        len(code_points)
    )
    word_indices = np.repeat(np.arange(len(words), dtype=np.uint64), lengths) << (
        HASH_BITS + SKIP_BITS
    )
    hashes_by_position = [
        splitmix64(code_points * ORDER + position) >> (64 - HASH_BITS) << SKIP_BITS
        for position in range(ORDER)
    ]

    occurrences = []
    for offsets in combinations(range(1, ORDER + MAX_SKIPPED), ORDER - 1):
        starts = np.flatnonzero(remaining_chars > offsets[-1])
        keys = (
            word_indices[starts]
            ^ hashes_by_position[0][starts]
            ^ (offsets[-1] + 1 - ORDER)
        )
        for position, offset in enumerate(offsets, 1):
            keys ^= hashes_by_position[position][starts + offset]
        occurrences.append(keys)
    keys = np.sort(np.concatenate(occurrences))

    is_run_start = mark_run_starts(keys >> SKIP_BITS)
    weights = np.bincount(
        np.cumsum(is_run_start) - 1,
        (DECAY ** np.arange(2**SKIP_BITS))[keys & (2**SKIP_BITS - 1)],
    )
    feature_keys = keys[is_run_start] >> SKIP_BITS
    word_indices = (feature_keys >> HASH_BITS).astype(np.int64)
    return (
        word_indices,
        feature_keys & (2**HASH_BITS - 1),
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )


class Landmarks:
    """A small set of landmark words, indexed by subsequence for computing kernel similarity to other words."""

    def __init__(self, words: Sequence[str]):
        if not 0 < len(words) <= WORDS_PER_STEP:
            raise ValueError(f"there must be 1 to {WORDS_PER_STEP} landmarks")
        self.words = list(words)
        word_indices, hashes, weights = _extract_features(words)
        hash_order = np.argsort(hashes, kind="stable")
        self.holders = word_indices[hash_order]
        self.weights = weights[hash_order]
        self.hashes, self.starts, self.counts = np.unique(
            hashes[hash_order], return_index=True, return_counts=True
        )
        # Most subsequences occur in no landmark. This single-hash Bloom filter rejects them without a binary search.
        self.sieve = np.zeros(HASH_FILTER_MASK + 1, dtype=bool)
        self.sieve[self.hashes & HASH_FILTER_MASK] = True

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the word-by-landmark kernel matrix for up to WORDS_PER_STEP words, from 0 to 1 (identical words)."""
        word_indices, hashes, weights = _extract_features(words)
        candidates = np.flatnonzero(self.sieve[hashes & HASH_FILTER_MASK])
        word_indices = word_indices[candidates]
        hashes = hashes[candidates]
        weights = weights[candidates]
        hash_indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        matches = np.flatnonzero(self.hashes[hash_indices] == hashes)
        counts = self.counts[hash_indices[matches]]
        postings = concat_ranges(self.starts[hash_indices[matches]], counts)
        flat_indices = (
            np.repeat(word_indices[matches] * len(self.words), counts)
            + self.holders[postings]
        )
        products = np.repeat(weights[matches], counts) * self.weights[postings]
        return np.bincount(
            flat_indices, products, len(words) * len(self.words)
        ).reshape(len(words), -1)

    def project(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel rows of any number of words by a coefficient vector or matrix, in batches."""
        batches = (
            words[start : start + WORDS_PER_STEP]
            for start in range(0, len(words), WORDS_PER_STEP)
        )
        return np.concatenate(
            [
                coefficients[:0],
                *(self.kernel(batch) @ coefficients for batch in batches),
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nyström matrix, which maps kernel rows to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        return eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )
