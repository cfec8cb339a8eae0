"""Quality filters for repetitive documents, based on a word-level suffix array.

Each document is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens.llm import arrays
from sokolens.llm.documents import select_id_and_text
from sokolens.llm.suffix_array import find_maximal_repeats, merge_spans
from sokolens.session import ship_package

SLICE_BYTES = 1 << 18
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_repeat_words bigint, longest_repeat bigint, covered_chars bigint,
    repeated_spans array<struct<start: bigint, end: bigint>>, n_symbols bigint, n_dup_lines bigint
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet. A value equal to its threshold passes.

    The base rules require `min_words` words, with at most `max_window_percent` of them in repeated
    trigrams. In addition, repeats of at least `min_repeat_words` may cover at most
    `max_covered_percent` of the words' characters, including first occurrences. The longest repeat is
    limited to `max_repeat_words` words or `max_repeat_percent` of all words, whichever is greater, so
    that a book isn't rejected for quoting one passage twice.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 10
    max_covered_percent: int = 30
    max_repeat_words: int = 200
    max_repeat_percent: int = 10

    def base_failed(self, metrics: Column) -> Column:
        """Return whether the document is too short or has too many words in repeated trigrams."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_window_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        """Return whether the document passes every rule."""
        longest_repeat = metrics["longest_repeat"]
        return (
            ~self.base_failed(metrics)
            & (
                100 * metrics["covered_chars"]
                <= self.max_covered_percent * metrics["word_chars"]
            )
            & (
                (longest_repeat <= self.max_repeat_words)
                | (100 * longest_repeat <= self.max_repeat_percent * metrics["n_words"])
            )
        )


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_repetition_metrics(
    texts: pa.Array, min_repeat_words: int
) -> pa.StructArray:
    """Compute metrics for a batch with one suffix array. Texts get disjoint alphabets, so no repeat spans two."""
    words, n_words = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    text_ends = np.cumsum(n_words)
    word_ids = np.insert(encoded.indices.to_numpy(), text_ends, len(encoded.dictionary))
    text_indices = arrays.run_indices(n_words + 1)
    text_offsets = arrays.run_offsets(n_words + 1)
    char_offsets = arrays.run_offsets(
        np.append(pc.utf8_length(encoded.dictionary).to_numpy(), 0)[word_ids]
    )
    starts, lengths = find_maximal_repeats(
        text_indices * (len(encoded.dictionary) + 1) + word_ids
    )

    def aggregate_by_text(
        reducer: np.ufunc, positions: np.ndarray, values
    ) -> np.ndarray:
        totals = np.zeros(len(texts), np.int64)
        reducer.at(totals, text_indices[positions], values)
        return totals

    window_starts, window_ends = merge_spans(starts, lengths, WINDOW_WORDS)
    span_starts, span_ends = merge_spans(starts, lengths, min_repeat_words)
    base_offsets = text_offsets[text_indices[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - base_offsets, span_ends - base_offsets], ["start", "end"]
    )
    utf8_texts = arrays.to_utf8_bytes(texts.fill_null(""))
    metrics = {
        "n_words": n_words,
        "word_chars": np.diff(char_offsets[text_offsets]),
        "n_repeat_words": aggregate_by_text(
            np.add, window_starts, window_ends - window_starts
        ),
        "longest_repeat": aggregate_by_text(np.maximum, starts, lengths),
        "covered_chars": aggregate_by_text(
            np.add, span_starts, char_offsets[span_ends] - char_offsets[span_starts]
        ),
        "repeated_spans": arrays.to_list_array(
            spans, aggregate_by_text(np.add, span_starts, 1)
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in utf8_texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in utf8_texts],
    }
    return pa.record_batch(metrics).to_struct_array()


def _repetition_metrics_column(text: Column, min_repeat_words: int) -> Column:
    @F.arrow_udf(METRICS_SCHEMA)
    def measure_repeats(texts: pa.Array) -> pa.Array:
        slices = arrays.slices_by_size(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [
                _compute_repetition_metrics(texts[row_slice], min_repeat_words)
                for row_slice in slices
            ]
        )

    # The UDF is deterministic, but is marked nondeterministic so the optimiser won't re-evaluate it for every filter.
    return measure_repeats.asNondeterministic()(text)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the `doc_id`, repetition metrics, `base_failed` and `kept` for each input row.

    Words are split on ASCII whitespace and compared exactly. `word_chars` counts their code points,
    `n_symbols` counts characters in `SYMBOLS`, and `n_dup_lines` counts non-blank lines that duplicate
    an earlier one. `n_repeat_words` counts words in trigrams that occur at least twice, and
    `longest_repeat` is measured in words. `repeated_spans` holds the half-open ranges of word positions
    covered by long repeats, and `covered_chars` counts the code points of those words.

    A null, empty or blank text has no words and fails the base rules. Texts are never truncated, so
    memory use is proportional to text length. Null ids and duplicate rows are processed like any other
    row. Empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    metrics_df = select_id_and_text(docs).select(
        "doc_id",
        _repetition_metrics_column(F.col("text"), rules.min_repeat_words).alias(
            "measures"
        ),
    )
    metrics = F.col("measures")
    return metrics_df.select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, with all columns unchanged."""
    ship_package(docs.sparkSession)
    metrics = _repetition_metrics_column(
        F.col("text").cast("string"), rules.min_repeat_words
    )
    metrics_df = docs.select(F.struct("*").alias("row"), metrics.alias("measures"))
    return metrics_df.filter(rules.kept(F.col("measures"))).select("row.*")
