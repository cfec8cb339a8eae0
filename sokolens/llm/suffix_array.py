"""Build suffix arrays and longest common prefix (LCP) arrays for integer sequences in linear memory.

Every input sequence must end with a unique sentinel symbol.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, "Faster Suffix
    Sorting", 2007), so text without long repeats needs only two or three passes.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    rank = np.empty_like(suffix_array)
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffix_array[tied]
        keys = rank[starts] * len(symbols) + rank[starts + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = starts[sort_order], keys[sort_order]
        prefix_length *= 2
    return suffix_array


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffix pairs with the same first symbol, comparing in increasing strides."""
    lengths = np.ones(len(left), np.int64)
    active = np.flatnonzero(symbols[left + 1] == symbols[right + 1])
    stride = 1
    while len(active):
        stride = min(2 * stride, len(symbols) // len(active))
        offsets = lengths[active, None] + np.arange(stride)
        left_chunk, right_chunk = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        match_counts = np.logical_and.accumulate(left_chunk == right_chunk, axis=1).sum(
            axis=1
        )
        lengths[active] += match_counts
        active = active[match_counts == stride]
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, in suffix array order.

    Only left-maximal matches are computed directly. Every other match is one symbol shorter than the
    match one position earlier (Kärkkäinen et al., "Permuted Longest-Common-Prefix Array", 2009).
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    matching = np.flatnonzero(symbols == symbols[predecessors])
    left_maximal = matching[
        symbols[matching - 1] != symbols[predecessors[matching] - 1]
    ]
    positions = np.arange(len(symbols))
    ends = positions.copy()
    ends[left_maximal] += _match_lengths(
        symbols, left_maximal, predecessors[left_maximal]
    )
    return (np.maximum.accumulate(ends) - positions)[suffix_array]


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeated substring occurrence not contained in a longer one.

    The deepest LCP interval containing a suffix gives the longest repeat starting at that position.
    Occurrences may overlap and are sorted by both start and end position.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def merge_spans(
    starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent maximal repeats of at least `min_length` and return the span starts and ends."""
    meets_min_length = lengths >= min_length
    starts, ends = (
        starts[meets_min_length],
        starts[meets_min_length] + lengths[meets_min_length],
    )
    is_span_start = starts > np.append(-1, ends)[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]
