"""Compute word shingle sets as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sokolens.llm import arrays

SLICE_BYTES = 1 << 20

# The odd integer closest to 2 ** 64 divided by the golden ratio, a common multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _window_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sliding-window hashes. Zero padding completes the single window of a short text."""
    words, word_counts = arrays.split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, arrays.to_utf8_bytes(encoded.dictionary)),
        np.uint64,
    )
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()],
        np.repeat(np.cumsum(word_counts), width),
        0,
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    for start, count in zip(
        arrays.run_offsets(word_counts + width).tolist(), window_counts.tolist()
    ):
        yield hashes[start : start + count].view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    for row_slice in arrays.slices_by_size(texts, SLICE_BYTES):
        for hashes in _window_hashes(texts[row_slice], width):
            hashes.sort()
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
