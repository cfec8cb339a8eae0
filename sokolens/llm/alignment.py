"""Longest common subsequence (LCS) in linear memory, using Hirschberg's divide-and-conquer algorithm (1975)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np


def _lcs_lengths_by_prefix(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for symbol in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == symbol)),
            out=lengths[1:],
        )
    return lengths


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _align(indices: list[int], symbols: list[int], right: list[int]) -> list[int]:
    """Return the subset of `indices` whose `symbols` form an LCS with `right`.

    First drops symbols found on only one side and matches the common prefix and suffix, which
    resolves most inputs without recursion.
    """
    common_symbols = set(right).intersection(symbols[index] for index in indices)
    indices = [index for index in indices if symbols[index] in common_symbols]
    left, right = [symbols[index] for index in indices], [
        symbol for symbol in right if symbol in common_symbols
    ]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    inner_indices, left, right = (
        seq[prefix_len : len(seq) - suffix_len] for seq in (indices, left, right)
    )
    if len(left) > 1 and right:
        mid = len(left) // 2
        total_lengths = (
            _lcs_lengths_by_prefix(left[:mid], right)
            + _lcs_lengths_by_prefix(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(total_lengths.argmax())
        matched = _align(inner_indices[:mid], symbols, right[:split]) + _align(
            inner_indices[mid:], symbols, right[split:]
        )
    else:
        matched = [index for index in inner_indices if symbols[index] in right]
    return indices[:prefix_len] + matched + indices[len(indices) - suffix_len :]


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in `left` of a longest common subsequence with `right`."""
    symbol_ids = {item: index for index, item in enumerate(right)}
    return _align(
        list(range(len(left))),
        [symbol_ids.get(item, -1) for item in left],
        [symbol_ids[item] for item in right],
    )
