"""Compare two groups of token sets within a task: prune by an overlap bound, then verify Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sokolens.llm import arrays

TOKENS_PER_PRODUCT = 4096
LINKED_COLUMNS = ["set_id", "root", "n_links"]


class TokenGroup(NamedTuple):
    """A group's sorted token union, its member sets, and their flattened tokens with each token's member index."""

    union: np.ndarray
    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def from_arrow(cls, group: pa.StructScalar) -> TokenGroup:
        members = group["members"].values
        tokens = members.field("tokens")
        return cls(
            group["union"].values.to_numpy(),
            *(members.field(name).to_numpy() for name in ("set_id", "size", "copies")),
            tokens.flatten().to_numpy(),
            arrays.run_indices(np.diff(tokens.offsets.to_numpy())),
        )

    def qualifying(self, common_tokens: np.ndarray, threshold: Fraction) -> TokenGroup:
        """Return the members that could reach the threshold, given the `common_tokens` of two groups' unions.

        A member's overlap with the other group's union is an upper bound on its overlap with any set
        in that group. The returned tokens are indices into `common_tokens`.
        """
        token_indices = np.searchsorted(common_tokens, self.tokens)
        is_common = common_tokens.take(token_indices, mode="clip") == self.tokens
        overlap_bounds = np.bincount(self.owners[is_common], minlength=len(self.sizes))
        is_candidate = (
            overlap_bounds * threshold.denominator >= self.sizes * threshold.numerator
        )
        token_mask = is_common & is_candidate[self.owners]
        owners = (np.cumsum(is_candidate) - 1)[self.owners[token_mask]]
        return TokenGroup(
            common_tokens,
            self.set_ids[is_candidate],
            self.sizes[is_candidate],
            self.copies[is_candidate],
            token_indices[token_mask],
            owners,
        )

    def incidence(self, start: int) -> np.ndarray:
        """Build the member-by-token incidence matrix for the token block at `start`. Call on a `qualifying` result."""
        matrix = np.zeros(
            (len(self.sizes), min(TOKENS_PER_PRODUCT, len(self.union) - start)),
            np.float32,
        )
        in_block = (self.tokens >= start) & (self.tokens < start + TOKENS_PER_PRODUCT)
        matrix[self.owners[in_block], self.tokens[in_block] - start] = 1
        return matrix


def _find_component_roots(
    adjacency: np.ndarray, left_labels: np.ndarray, right_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the smallest id in its connected component, using label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], sentinel).min(axis=0),
        )
        new_left_labels = np.minimum(
            left_labels, np.where(adjacency, right_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_left_labels, left_labels):
            return left_labels, right_labels
        left_labels = new_left_labels


def _open(
    left: TokenGroup, right: TokenGroup, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield `LINKED_COLUMNS` rows for members with a similar set in the other group. The groups may be the same."""
    num_sides = 1 if left.set_ids[0] == right.set_ids[0] else 2
    common_tokens = np.intersect1d(left.union, right.union, assume_unique=True)
    left, right = left.qualifying(common_tokens, threshold), right.qualifying(
        common_tokens, threshold
    )
    if not (len(left.sizes) and len(right.sizes)):
        return
    intersection_sizes = sum(
        (left.incidence(start) @ right.incidence(start).T).astype(np.int64)
        for start in range(0, len(common_tokens), TOKENS_PER_PRODUCT)
    )
    union_sizes = left.sizes[:, None] + right.sizes - intersection_sizes
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    is_self_pair = left.set_ids[:, None] == right.set_ids
    roots = _find_component_roots(
        is_similar | is_self_pair, left.set_ids, right.set_ids
    )
    adjacency = is_similar & ~is_self_pair
    link_counts = (adjacency @ right.copies, left.copies @ adjacency)
    for group, group_roots, n_links in zip(
        (left, right)[:num_sides], roots, link_counts
    ):
        yield np.column_stack([group.set_ids, group_roots, n_links])[n_links > 0]


def open_pairs(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Aggregate the similarity links between each row's `left` and `right` groups, without emitting every pair.

    Each linked member gets one row with the smallest set id in its connected component within the two
    groups, and the number of documents represented by the sets that it is linked to.
    """
    for batch in batches:
        pairs = zip(
            map(TokenGroup.from_arrow, batch["left"]),
            map(TokenGroup.from_arrow, batch["right"]),
        )
        if results := [
            rows for left, right in pairs for rows in _open(left, right, threshold)
        ]:
            yield pa.record_batch(list(np.concatenate(results).T), LINKED_COLUMNS)
