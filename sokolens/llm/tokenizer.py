"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sokolens.llm import arrays

SLICE_BYTES = 6 << 20
WORDS_PER_CALL = 256
REMEMBERED_WORDS = 600_000

# Decay applied to cached word frequencies after each slice of texts.
DECAY_FACTOR = 0.95

# Delimiter for words encoded in a single call, chosen because it rarely occurs in text.
WORD_END = "\x00"

# Probe text for detecting whether a tokenizer encodes any whitespace.
WHITE_SPACE_PROBE = " It's  one,\ttwo\n\n3 4\r\nof the\x0bété\x0c(end) . "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encoder that produces the same ids as tokenizing each full text, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct
    word is then encoded once, and up to `REMEMBERED_WORDS` of the most frequent are cached for later texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_word = self._encodes_words_alone()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty strings."""
        if not self._by_word:
            ids = self._encode_each(texts.fill_null("").to_pylist())
            return ids.flatten().to_numpy(), arrays.list_lengths(ids)
        words, word_counts = arrays.split_words(texts.cast(pa.string()))
        ids = self._look_up(words)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[arrays.run_offsets(word_counts)]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [np.array(self._ids(text), np.uint32) for text in texts],
            pa.list_(pa.uint32()),
        )

    def _encodes_words_alone(self) -> bool:
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        word_ids = list(chain.from_iterable(map(self._ids, WHITE_SPACE_PROBE.split())))
        return self._ids(WHITE_SPACE_PROBE) == word_ids and all(
            len(token.content.split()) == 1 for token in added_tokens
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, falling back to one call per word if the delimiter is ambiguous."""
        delimiter_ids = self._ids(WORD_END)
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        encoded_batches = (
            self._ids(f" {WORD_END} ".join([*batch, ""])) for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.uint32)
        word_ends = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(word_ends) != len(words):
            return self._encode_each(words)
        return arrays.to_list_array(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_indices = encoded.indices[n_cached:]
        new_words = (
            encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])

        counts = np.bincount(word_indices.to_numpy(), minlength=len(word_ids)).astype(
            float
        )
        counts[:n_cached] += DECAY_FACTOR * self._uses
        top_k = np.sort(np.argsort(-counts, kind="stable")[:REMEMBERED_WORDS])
        self._words, self._word_ids, self._uses = (
            encoded.dictionary.take(top_k),
            word_ids.take(top_k),
            counts[top_k],
        )
        return word_ids.take(word_indices)


@functools.lru_cache(maxsize=1)
def _task_encoder(definition: str) -> TextEncoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    return TextEncoder(definition)


@dataclass(frozen=True)
class DocumentTokenizer:
    """Tokenizer that uses a broadcast vocabulary and appends an end-of-document token id."""

    definition: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentTokenizer:
        """Load and broadcast a vocabulary file, which only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        largest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, largest_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, concatenated token ids and token counts for a few megabytes of text at a time."""
        encoder = _task_encoder(self.definition.value)
        for batch in batches:
            for row_slice in arrays.slices_by_size(batch["text"], SLICE_BYTES):
                ids, counts = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, np.cumsum(counts), self.end_id)
                yield batch["doc_id"][row_slice], ids, counts.astype(np.int64) + 1
        # The Python worker is reused across tasks and would otherwise hold this memory while other stages run.
        pa.default_memory_pool().release_unused()
