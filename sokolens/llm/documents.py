"""Corpus table readers, and keys for joining operator results back to document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
DOCUMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DOCUMENT_TYPES.items()
)
PAGE_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, the two columns that every operator requires."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def document_key() -> Column:
    """Build a composite join key from `doc_id` and `text_hash`.

    The struct makes the join null-safe, and the hash distinguishes rows with the same id but different text.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's join `key`, with all its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))
