"""Hash-based deduplication of lines that occur in many documents.

Line hashes are range-partitioned together with their document and position, so even a line that occurs
in every document does not skew a partition. Each task streams through its sorted rows and keeps first
occurrences. The result is a small bitmap per document, which can be stored and applied later.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens.llm import arrays
from sokolens.llm.documents import document_key, select_id_and_text, to_keyed_rows
from sokolens.llm.expressions import bind
from sokolens.session import materialize, ship_package

SLICE_BYTES = 4 << 20
LINE_HASH_COLUMNS = ["high", "low"]
HASHED_DOCUMENT_SCHEMA = """
    doc_id bigint, text_hash bigint, n_lines bigint, lines array<struct<high: bigint, low: bigint, position: int>>
"""


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with the position and 128-bit hash of every normalized line of at least `min_chars`."""
    for batch in batches:
        for row_slice in arrays.slices_by_size(batch["text"], SLICE_BYTES):
            lines = pc.split_pattern(batch["text"][row_slice].fill_null(""), "\n")
            n_lines = arrays.list_lengths(lines)
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            is_long = pc.utf8_length(keys).to_numpy() >= min_chars
            hash_halves = np.frombuffer(
                b"".join(
                    map(xxhash.xxh3_128_digest, arrays.to_utf8_bytes(keys)[is_long])
                ),
                "<i8",
            )
            positions = arrays.positions_in_runs(n_lines)[is_long].astype(np.int32)
            line_hashes = pa.StructArray.from_arrays(
                [hash_halves[::2], hash_halves[1::2], positions],
                [*LINE_HASH_COLUMNS, "position"],
            )
            counts = np.bincount(
                arrays.run_indices(n_lines)[is_long], minlength=len(lines)
            )
            doc_batch = (
                batch[row_slice]
                .drop_columns("text")
                .append_column("n_lines", pa.array(n_lines))
            )
            yield doc_batch.append_column(
                "lines", arrays.to_list_array(line_hashes, counts)
            )


def _find_duplicate_occurrences(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted rows and yield the lines to drop, plus boundary rows flagged as `undecided`.

    The first and last hash of a batch may continue in another batch or task. Their first `min_documents`
    documents are flagged, which is enough to determine whether the line is frequent and which document keeps it.
    """
    for batch in filter(len, batches):

        def detect_changes(values: pa.Array) -> np.ndarray:
            values = values.to_numpy(zero_copy_only=False)
            return np.append(True, values[1:] != values[:-1])

        is_new_hash = detect_changes(batch["high"]) | detect_changes(batch["low"])
        cumulative_docs = np.cumsum(
            is_new_hash
            | detect_changes(batch["doc_id"].fill_null(0))
            | detect_changes(batch["doc_id"].is_null())
        )
        run_ids = np.cumsum(is_new_hash) - 1
        run_starts = np.flatnonzero(is_new_hash)
        doc_ranks = cumulative_docs - cumulative_docs[run_starts][run_ids]
        is_frequent = (
            np.maximum.reduceat(doc_ranks, run_starts)[run_ids] + 1 >= min_documents
        )
        is_undecided = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            doc_ranks < min_documents
        )
        is_duplicate = is_frequent & (doc_ranks > 0)
        yield batch.append_column("undecided", pa.array(is_undecided)).filter(
            is_duplicate | is_undecided
        )


def _find_lines_to_drop(lines_df: DataFrame, min_documents: int) -> DataFrame:
    sort_keys = [*LINE_HASH_COLUMNS, F.desc("doc_id"), "position"]
    candidates_df = materialize(
        lines_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            functools.partial(_find_duplicate_occurrences, min_documents=min_documents),
            lines_df.withColumn("undecided", F.lit(True)).schema,
        )
    )
    undecided_df = candidates_df.filter("undecided")
    frequent_df = (
        undecided_df.groupBy(*LINE_HASH_COLUMNS)
        .agg(
            F.max("doc_id").alias("keeper"),
            F.count_distinct(F.struct("doc_id")).alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    boundary_duplicates_df = undecided_df.join(frequent_df, LINE_HASH_COLUMNS).filter(
        "NOT doc_id <=> keeper"
    )
    return (
        candidates_df.filter("NOT undecided")
        .select(*lines_df.columns)
        .union(boundary_duplicates_df.select(*lines_df.columns))
    )


def _run_ends(dropped_positions: Column, n_lines: Column) -> Column:
    """Run-end encode the keep bitmap. A run ends wherever a line's bit differs from the previous line's."""
    next_positions = F.transform(dropped_positions, lambda position: position + 1)
    boundaries = F.concat(
        F.array_except(dropped_positions, next_positions),
        F.array_except(next_positions, dropped_positions),
    )
    return F.array_append(F.sort_array(boundaries), n_lines.cast("int"))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document, without shuffling any text.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. If a key has at least `min_chars` code points and occurs in at least
    `min_documents` documents, only the document with the largest `doc_id` keeps it, including any repeats.

    Returns `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep_bitmap`. The bitmap is run-end
    encoded: it lists the ends of alternating runs of kept and dropped lines, starting and finishing with
    a kept run that may be empty. For example, `[9]` keeps nine lines and `[0, 2, 9]` drops the first two.

    A null or empty text counts as one empty line. Rows with the same `doc_id` count as one document and
    get one bitmap per distinct text. Null is treated as the smallest id. Empty input returns no rows.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive.")
    ship_package(docs.sparkSession)
    texts_df = (
        select_id_and_text(docs)
        .select(document_key().alias("key"), "text")
        .select("key.*", "text")
    )
    hashed_df = materialize(
        texts_df.mapInArrow(
            functools.partial(_hash_lines, min_chars=min_chars), HASHED_DOCUMENT_SCHEMA
        )
    )
    dropped_df = _find_lines_to_drop(
        hashed_df.select("doc_id", "text_hash", F.inline("lines")), min_documents
    )
    return (
        hashed_df.drop("lines")
        .unionByName(dropped_df.drop(*LINE_HASH_COLUMNS), allowMissingColumns=True)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        .select(
            "doc_id",
            "text_hash",
            "n_lines",
            F.size("dropped").cast("bigint").alias("n_dropped"),
            _run_ends(F.col("dropped"), F.col("n_lines")).alias("keep_bitmap"),
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as the struct `row`, with dropped lines removed from `text`, plus `n_dropped`.

    A text with no dropped lines or no bitmap is left unchanged, even if it is null.
    """
    removals_df = bitmaps.filter("n_dropped > 0").select(
        F.struct("doc_id", "text_hash").alias("key"),
        "n_dropped",
        F.array_prepend("keep_bitmap", 0).alias("cuts"),
    )
    boundaries = F.col("cuts")

    def join_kept_lines(lines: Column) -> Column:
        kept_run_indices = F.sequence(F.lit(0), F.size(boundaries) - 2, F.lit(2))
        kept_runs = F.transform(
            kept_run_indices,
            lambda i: F.slice(
                lines, boundaries[i] + 1, boundaries[i + 1] - boundaries[i]
            ),
        )
        return F.array_join(F.flatten(kept_runs), "\n")

    text = F.when(boundaries.isNull(), F.col("row.text")).otherwise(
        bind(F.split("row.text", "\n"), join_kept_lines)
    )
    return (
        to_keyed_rows(docs)
        .join(removals_df, "key", "left")
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.zeroifnull("n_dropped").alias("n_dropped"),
        )
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Deduplicate the lines of `text` according to `build_keep_bitmaps`, preserving all rows and columns."""
    return apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    ).select("row.*")
