"""Utilities for slicing Arrow batches to fit in task memory, and vectorised array helpers."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
# Per-row overhead added to the text size, which caps the row count in a slice of short texts.
ROW_BYTES = 512


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would retain it through later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `slice_bytes` of `text` each."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        starts = np.flatnonzero(
            mark_run_starts((np.cumsum(row_sizes) - row_sizes) // slice_bytes)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
        release_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer `keys` so that no group spans batches. Groups must be of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            mark_run_starts(*(combined[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
    release_memory()


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flatten_with_parent_indices(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the index of each element's parent list."""
    counts = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten(), np.repeat(np.arange(len(list_array)), counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
