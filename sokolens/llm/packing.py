"""Best-fit decreasing packing of documents into fixed-length training sequences.

The method is from Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents
longer than the context window are split, and each piece goes intact into the fullest window it fits in.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, cycle, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sokolens.llm import arrays
from sokolens.llm.documents import select_id_and_text
from sokolens.llm.tokenizer import DocumentTokenizer
from sokolens.session import ship_package

IDS_PER_BATCH = 1 << 20

PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(PLACEMENT_TYPE),
    }
)


class Piece(NamedTuple):
    """A contiguous span of a document's tokens that fits in one context window."""

    pool: int
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class OpenWindows:
    """Partially filled windows, in a segment tree indexed by free space.

    Leaf `r` holds `r` while some window has exactly that much free space, and each internal node holds the
    maximum of its children. Finding, adding and removing a window each take O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << (capacity - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[list[Piece]]] = defaultdict(list)

    def __iter__(self) -> Iterator[list[Piece]]:
        return (
            window
            for free_space in sorted(self._by_room)
            for window in self._by_room[free_space]
        )

    def add(self, window: list[Piece], free_space: int) -> None:
        """Index a window by its free space, which must be less than the capacity."""
        self._by_room[free_space].append(window)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[list[Piece], int] | None:
        """Pop the best-fit window for `length` tokens and return it with its free space, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        window = self._by_room[free_space].pop()
        self._refresh(free_space)
        return window, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, copies_apart: int = 1
) -> Iterator[list[Piece]]:
    """Pack pieces, already sorted by descending length, into windows. Yield each window as soon as it is full.

    Consecutive duplicate pieces are distributed round-robin across `copies_apart` disjoint sets of windows.
    """
    window_sets = [OpenWindows(capacity) for _ in range(copies_apart)]
    for _, copies in groupby(pieces):
        for piece, open_windows in zip(copies, cycle(window_sets)):
            window, free_space = open_windows.take_tightest(piece.length) or (
                [],
                capacity,
            )
            window.append(piece)
            if free_space == piece.length:
                yield window
            else:
                open_windows.add(window, free_space - piece.length)
    yield from chain.from_iterable(window_sets)


def _tokenize_and_split(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int, id_type: np.dtype
) -> DataFrame:
    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, token_counts in tokenizer.encode(batches):
            piece_counts = -(-token_counts // capacity)
            doc_indices = arrays.run_indices(piece_counts)
            starts = arrays.positions_in_runs(piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            columns = [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                token_counts[doc_indices],
            ]
            yield pa.record_batch(
                [*columns, arrays.to_binary_array(token_ids.astype(id_type), lengths)],
                Piece._fields[1:],
            )

    return docs.mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _build_sequence(
    sequence_id: int, window: list[Piece], capacity: int, id_type: np.dtype, pad_id: int
) -> dict:
    token_ids = np.full(capacity, pad_id, "<u4")
    placements, offset = [], 0
    for piece in window:
        token_ids[offset : offset + piece.length] = np.frombuffer(piece.ids, id_type)
        placements.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": token_ids.tobytes(),
        "pieces": placements,
    }


def _read_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        yield from map(Piece, *(batch[name].to_pylist() for name in Piece._fields))


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    pool_documents: int = 4096,
    copies_apart: int = 1,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Returns one row per sequence: a unique `sequence_id`; `ids`, little-endian unsigned 32-bit integers
    padded with `pad_id` after the first `n_tokens`; and `pieces`, which lists each piece's `doc_id`,
    `start` within the document, `length`, `doc_tokens` and `offset` within the sequence.

    Pieces are hash-partitioned into pools, each sorted by descending length and streamed by one task.
    A document produces at most one piece shorter than a window, so a task holds about `pool_documents`
    pieces in memory regardless of document length. The result doesn't depend on how the input is
    partitioned.

    Up to `copies_apart` copies of a row are guaranteed separate sequences. Set it to the mix's maximum
    number of epochs per source, or a model will often find a text's continuation earlier in its own context.

    A null or empty text produces only `end_id`. Null `doc_id` values are preserved, duplicate rows are
    each packed, and pieces of equal length are ordered by `doc_id`. Empty input returns no rows.
    """
    if min(capacity, pool_documents, copies_apart) < 1:
        raise ValueError("capacity, pool_documents and copies_apart must be positive.")
    ship_package(docs.sparkSession)
    tokenizer = DocumentTokenizer.load(docs.sparkSession, tokenizer_path, end_id)
    id_type = np.min_scalar_type(tokenizer.largest_id).newbyteorder("<")
    n_pools = max(1, math.ceil(docs.count() / pool_documents))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            _build_sequence(
                window_index * n_pools + pool, window, capacity, id_type, pad_id
            )
            for pool, pieces in groupby(_read_pieces(batches), attrgetter("pool"))
            for window_index, window in enumerate(
                pack_best_fit(pieces, capacity, copies_apart)
            )
        )
        while rows := list(islice(sequences, max(1, IDS_PER_BATCH // capacity))):
            yield pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)

    return (
        _tokenize_and_split(select_id_and_text(docs), tokenizer, capacity, id_type)
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(n_pools))
        )
        .repartition("pool")
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of `ids` and the checksum `ids_crc32`."""
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces_df.withColumn(
        "ids", F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
