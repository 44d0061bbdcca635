"""Shingle sets and their SetSketches (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Register i of a set is the maximum of floor(1 - log_b x) over its elements, where x is an exponential variate seeded by
the element and i. The sketch of a union is therefore the element-wise maximum, and for b close to 1 the probability
that two sets have the same value in a register approximates their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from mendwatch.llm.batches import (
    flatten_with_parent_indices,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
    splitmix64,
)

# The paper's base and rate for 16-bit registers, which support sets of up to 10**18 elements.
BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")
SHINGLE_DTYPE = np.dtype("<u8")
# The stride is odd, so adding it repeatedly cycles through all 64-bit values.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
# Reject a similarity whose log-likelihood is more than this far below the maximum (five standard deviations).
MAX_LIKELIHOOD_GAP = 12.5


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle. A null text or one without words yields none.
    """
    words, text_indices = flatten_with_parent_indices(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
        SHINGLE_DTYPE,
    )
    hashes = vocabulary_hashes[encoded.indices.to_numpy()[is_nonempty]]
    counts = np.bincount(text_indices[is_nonempty], minlength=len(texts))

    # Zero-pad each text so that a short text still fills one shingle.
    starts = counts_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, SHINGLE_DTYPE)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    shingles = np.zeros(starts[-1], SHINGLE_DTYPE)
    for offset in range(width):
        shingles = (shingles ^ (shingles >> 29)) * STRIDE + padded[
            offset : offset + starts[-1]
        ]
    ends = starts[:-1] + np.maximum(counts - width + 1, counts > 0)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [
        text_shingles[mark_run_starts(text_shingles)]
        for text_shingles in sorted_shingles
    ]


def compute_sketches(sets: list[np.ndarray], num_registers: int) -> np.ndarray:
    """Return one row of registers per set. An empty set has all-zero registers.

    Each element generates ascending points with exponential spacings, each assigned to a random register. It stops once
    its points exceed all register minima of its set, so a large set costs about one point per element, not per register.
    """
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    minima = np.full((len(sets), num_registers), np.inf)
    last_points = np.zeros(len(elements))
    num_generated = 0
    while len(elements):
        steps = np.arange(
            num_generated + 1,
            num_generated + 2 + num_generated // 2,
            dtype=SHINGLE_DTYPE,
        )
        random_bits = splitmix64(elements + steps[:, None] * STRIDE)
        points = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_indices = set_indices * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), points.reshape(-1)
        )
        is_active = points[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1, is_active]
        num_generated = int(steps[-1])
    register_values = np.floor(
        1 - np.log(minima / (RATE * num_registers)) / np.log(BASE)
    )
    return np.clip(register_values, 0, np.iinfo(REGISTER_DTYPE).max).astype(
        REGISTER_DTYPE
    )


class JointEstimate:
    """Row-wise Jaccard similarity estimates from pairs of sketches and their set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self.above = np.count_nonzero(left > right, axis=1)
        self.below = np.count_nonzero(left < right, axis=1)
        self.equal = left.shape[1] - self.above - self.below
        self.left_share = left_sizes / (left_sizes + right_sizes)
        self.right_share = 1 - self.left_share

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        u, v = self.left_share, self.right_share
        p_above, p_below = (
            -np.log1p(-x * (1 - 1 / BASE)) / np.log(BASE)
            for x in (u - v * similarity, v - u * similarity)
        )
        outcomes = (
            (self.above, p_above),
            (self.below, p_below),
            (self.equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood estimate, using the paper's closed form for a base close to 1."""
        u, v = self.left_share, self.right_share
        left = u * u * (self.equal + self.below)
        right = v * v * (self.equal + self.above)
        root = np.sqrt((left - right) ** 2 + 4 * self.above * self.below * (u * v) ** 2)
        return (left + right - root) / (
            2 * (self.equal + self.above + self.below) * u * v
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        estimate = self.most_likely()
        gap = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (gap <= MAX_LIKELIHOOD_GAP)
