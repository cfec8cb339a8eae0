"""Predefined queries that run each corpus operator over full tables, as functions of `(spark, data_dir)`.

They return checksums instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokolens.llm import mixing
from sokolens.llm.documents import select_id_and_text, read_documents, read_pages
from sokolens.llm.exact_dedup import deduplicate_files
from sokolens.llm.html_extraction import extract_main_text
from sokolens.llm.jaccard_join import cluster_by_jaccard
from sokolens.llm.license_scan import LicenseScanner
from sokolens.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from sokolens.llm.packing import explode_pieces, pack_sequences
from sokolens.llm.repetition import evaluate_repetition
from sokolens.llm.token_files import read_token_files, write_token_files
from sokolens.llm.tokenizer import tokenizer_file
from sokolens.session import new_work_folder

VOCABULARY_FILE = "word_bpe_49k.json"


def get_equivalent_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL over `documents` for the named query. Not every query has one."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the placement of each piece."""
    sequences_df = pack_sequences(
        read_documents(spark, data_dir), tokenizer_file(VOCABULARY_FILE), end_id=1
    )
    return explode_pieces(sequences_df).drop("ids")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paragraphs that state a licence, with the licence family and matching template."""
    return LicenseScanner.standard(spark).scan(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    return extract_main_text(read_pages(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and the SHA-256 of its remaining text."""
    docs = select_id_and_text(read_documents(spark, data_dir))
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("bigint")
    return apply_keep_bitmaps(
        docs.withColumn("n_lines", n_lines), build_keep_bitmaps(docs)
    ).selectExpr(
        "row.doc_id",
        "row.n_lines",
        "n_dropped",
        "sha2(coalesce(row.text, ''), 256) AS kept_sha256",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read the files back and summarize each document."""
    output_dir = new_work_folder(spark)
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_file(VOCABULARY_FILE),
        end_id=2,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results_df = evaluate_repetition(read_documents(spark, data_dir))
    return results_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "longest_repeat",
        "covered_chars",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with round-robin source weights 1, 2, 3 and at most three epochs."""
    doc_sizes = mixing.compute_document_sizes(read_documents(spark, data_dir))
    copy_counts_df = mixing.count_copies(
        doc_sizes,
        mixing.plan_mix(doc_sizes, mixing.assign_round_robin_weights(doc_sizes)),
    )
    return copy_counts_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table and return each document's exact-duplicate group, ignoring whitespace differences."""
    return deduplicate_files(
        spark, f"{data_dir}/documents.parquet", new_work_folder(spark)
    )
