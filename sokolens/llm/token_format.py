"""Binary file format for a shard of bit-packed token ids.

All numbers are little-endian. A shard contains, in order:

* blocks of whole documents, where token `i` occupies `bits` bits at bit offset `i * bits`, least
  significant bit first, zero-padded to a multiple of eight tokens;
* the index, as 64-bit integers: block byte offsets, document counts per block, document ids, and
  token counts per document;
* the `TRAILER`.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sokolens.llm import arrays

MAGIC = b"TOKBITS1"

# Fields: bit width, block count, document count, leading null document id count, index byte offset, magic bytes.
TRAILER = struct.Struct("<5q8s")

# Groups of eight ids are byte-aligned at any bit width, so the same shifts apply to every group.
LANES = 8

Block = tuple[pa.Array, np.ndarray, np.ndarray]


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids below `2 ** bits` into `bits` bits each. Supports widths from 1 to 32."""
    groups = np.pad(ids, (0, -len(ids) % LANES)).reshape(-1, LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the ids encoded by `pack_bits`, including any padding."""
    groups = np.empty((len(packed) // bits, LANES), "<u4")
    padded = packed + bytes(bits + 8)
    for lane in range(LANES):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, first_byte, (bits,))
        groups[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()


def write_shard(
    file: pa.NativeFile, blocks: Iterable[Block], bits: int
) -> tuple[pa.Array, np.ndarray]:
    """Write one or more blocks of document ids, token ids and token counts. Null document ids must come first.

    Returns the id and token count of every document written.
    """
    block_offsets = []
    block_doc_ids = []
    block_counts = []
    for doc_ids, token_ids, counts in blocks:
        block_offsets.append(file.tell())
        block_doc_ids.append(
            pa.concat_arrays([doc_ids])
        )  # Copy so the source batch and its texts can be freed.
        block_counts.append(counts)
        file.write(pack_bits(token_ids, bits))
    doc_ids = pa.concat_arrays(block_doc_ids)
    counts = np.concatenate(block_counts)
    index_offset = file.tell()
    for index_section in (
        block_offsets,
        list(map(len, block_doc_ids)),
        doc_ids.fill_null(0),
        counts,
    ):
        file.write(np.asarray(index_section, "<i8").tobytes())
    file.write(
        TRAILER.pack(
            bits,
            len(block_offsets),
            len(doc_ids),
            doc_ids.null_count,
            index_offset,
            MAGIC,
        )
    )
    return doc_ids, counts


class Shard:
    """Random-access reader for an open shard. Reads only the index and the requested byte ranges."""

    def __init__(self, file: pa.NativeFile):
        trailer = file.read_at(TRAILER.size, max(0, file.size() - TRAILER.size))
        if len(trailer) < TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete shard of token ids.")
        self.bits, n_blocks, n_docs, n_null_ids, index_offset, _ = TRAILER.unpack(
            trailer
        )
        index = np.frombuffer(
            file.read_at(16 * (n_blocks + n_docs), index_offset), "<i8"
        )
        self._block_offsets, block_sizes, doc_ids, self.counts = np.split(
            index, np.cumsum([n_blocks, n_blocks, n_docs])
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
        self.starts = arrays.run_offsets(self.counts)
        self._block_documents = arrays.run_offsets(block_sizes)
        self._block_starts = self.starts[self._block_documents]
        self._file = file

    def blocks(self) -> Iterator[slice]:
        """Yield a slice of shard-relative document indices for each block."""
        return (
            slice(start, end) for start, end in pairwise(self._block_documents.tolist())
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the shard-relative range `[start, end)`."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"The shard has no ids from {start} to {end}.")
        chunks = [np.zeros(0, "<u4")]
        while start < end:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(end, self._block_starts[block + 1]) - start
            group, lane = divmod(start - self._block_starts[block], LANES)
            n_bytes = -(-(lane + count) // LANES) * self.bits
            packed = self._file.read_at(
                n_bytes, self._block_offsets[block] + group * self.bits
            )
            chunks.append(unpack_bits(packed, self.bits)[lane : lane + count])
            start += count
        return np.concatenate(chunks)
