"""Arrow and NumPy helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_offsets(counts) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts) -> np.ndarray:
    """For each element of consecutive runs of these lengths, its place in its run."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list, with 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values, counts) -> pa.ListArray:
    """Cut `values` into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(counts), pa.int32()), values)


def to_binary_array(values: np.ndarray, counts) -> pa.BinaryArray:
    """Cut the bytes of `values` into consecutive strings of so many elements, without copying them."""
    offsets = pa.array(run_offsets(counts) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def to_utf8_bytes(strings: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of each string."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive ranges of rows that each hold at most `max_bytes` and one text more."""
    starts = run_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, in order, and how many each text has. Null has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), list_lengths(words)
