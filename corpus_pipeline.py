"""Five-stage pipeline that turns raw documents into packed training sequences using `sokolens.llm`.

Every stage takes `(spark, docs, sf_dir)`, and all but the last return the `documents` schema. Extra
columns are dropped. Empty input produces empty output, a null `lang` or `n_chars` does not affect
processing, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokolens.llm import mixing
from sokolens.llm.documents import DOCUMENT_TYPES, read_documents
from sokolens.llm.jaccard_join import drop_near_duplicates
from sokolens.llm.line_dedup import drop_shared_lines
from sokolens.llm.packing import explode_pieces, pack_sequences
from sokolens.llm.queries import VOCABULARY_FILE
from sokolens.llm.repetition import drop_repetitive
from sokolens.llm.tokenizer import tokenizer_file
from sokolens.session import materialize, release_materialized

# Maximum number of times a document can be sampled into the mix.
MAX_EPOCHS = 3


def _cast_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(F.col(name).cast(data_type) for name, data_type in DOCUMENT_TYPES.items())
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including all null and empty texts.

    Each row is evaluated independently, even if it is a duplicate or has no id.
    """
    return drop_repetitive(_cast_document_columns(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in the one with the largest id.

    All rows are kept, even if their text becomes empty, and `n_chars` is recomputed. Null text stays
    null, and rows with the same id count as one document.
    """
    return drop_shared_lines(_cast_document_columns(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are kept once, null ids sort last, and texts without words are not treated as duplicates.
    """
    return drop_near_duplicates(_cast_document_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 1, 2 and 3, preserving the total size.

    A document appears up to three times and keeps its id. A null source sorts last, null text counts
    as zero words, and duplicate rows are sampled together.
    """
    docs = _cast_document_columns(docs)
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.sample_mix(
        docs,
        mixing.plan_mix(
            doc_sizes,
            mixing.assign_round_robin_weights(doc_sizes),
            max_epochs=MAX_EPOCHS,
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its position and `ids`.

    Every duplicate row is packed, and copies created by source mixing go into different sequences.
    Null or empty text produces only the end-of-document token.
    """
    return explode_pieces(
        pack_sequences(
            docs, tokenizer_file(VOCABULARY_FILE), end_id=1, copies_apart=MAX_EPOCHS
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    materialized: list[DataFrame] = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized)
        materialized = [docs]
    return docs
