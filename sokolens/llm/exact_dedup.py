"""Exact deduplication as a stateful streaming query, using only DataFrame operations.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and row)
of the first document seen, but not its text. When a later document matches a digest, both texts are
fetched by locator and compared in full, so a hash collision can't cause a document to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokolens.llm.sieve import apply_bloom_filter
from sokolens.operators.skew import with_group_aggregates
from sokolens.session import materialize, release_materialized, session_settings
from sokolens.sources import files

LANDING_SCHEMA = "doc_id bigint, text string"
LEDGER_SCHEMA = """
    doc_id bigint, text_sha256 string, locator struct<file: string, row: bigint>, first_id bigint, is_copy boolean,
    colliding_text string, batch bigint
"""

# By default the file source skips files modified more than a week before the newest file.
UNBOUNDED_DURATION = "36500d"

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changes, and don't preallocate disk space that a partition may never use.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")


def _row_locator() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
    ).alias("locator")


def _build_documents_with_state(stream_df: DataFrame, digest_bytes: int) -> DataFrame:
    """Union each batch's documents with one state row per digest in the batch, holding its `first` document."""
    hashed_df = stream_df.select(
        "doc_id",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("text_sha256"),
        _row_locator(),
    )
    hashed_df = hashed_df.withColumn(
        "digest", F.unhex(F.substring("text_sha256", 1, 2 * digest_bytes))
    )
    # The batch timestamp is checkpointed with the offsets, so the first document stays the same on replay.
    state_df = (
        hashed_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(F.min(F.struct("batch_time", "doc_id", "locator")).alias("first"))
    )
    return hashed_df.unionByName(state_df, allowMissingColumns=True)


def _fetch_texts(spark: SparkSession, landing: str, locators: DataFrame) -> DataFrame:
    """Fetch the normalised texts for the given locators, opening only the files that they reference."""
    paths = [row.file for row in locators.select("locator.file").distinct().collect()]
    source_df = (
        spark.read.schema(LANDING_SCHEMA)
        .parquet(landing)
        .filter(F.col("_metadata.file_path").isin(paths))
    )
    candidates_df = apply_bloom_filter(
        source_df.select(_row_locator(), "text"), locators, "locator"
    )
    matched_df = candidates_df.join(locators.distinct(), "locator", "left_semi")
    return matched_df.select(
        "locator", normalize_whitespace(F.col("text")).alias("text")
    )


def _record_batch(
    spark: SparkSession, batch: DataFrame, landing: str, path: str
) -> None:
    """Compare each candidate duplicate with its digest's first document, and write the batch's ledger partition."""
    materialized_df = materialize(batch, spark)
    with_first_df = with_group_aggregates(
        materialized_df, ["digest"], known=F.max("first")
    ).filter("locator IS NOT NULL")
    docs_df = materialize(
        with_first_df.selectExpr(
            "doc_id",
            "text_sha256",
            "locator",
            "known.doc_id AS first_id",
            "known.locator AS first_locator",
        )
    )
    candidates_df = docs_df.filter("locator != first_locator").select(
        "locator", "first_locator"
    )
    texts_df = materialize(
        _fetch_texts(
            spark,
            landing,
            candidates_df.selectExpr("stack(2, locator, first_locator) AS locator"),
        )
    )
    collisions_df = (
        candidates_df.join(texts_df, "locator")
        .join(texts_df.toDF("first_locator", "first_text"), "first_locator")
        .filter("text != first_text")
        .selectExpr("locator", "text AS colliding_text")
    )
    is_copy_expr = "locator != first_locator AND colliding_text IS NULL AS is_copy"
    ledger_df = docs_df.join(collisions_df, "locator", "left")
    ledger_df = ledger_df.selectExpr(
        "doc_id", "text_sha256", "locator", "first_id", is_copy_expr, "colliding_text"
    )
    ledger_df.write.mode("overwrite").parquet(path)
    release_materialized(materialized_df, docs_df, texts_df)


def start_deduplication(
    spark: SparkSession,
    landing: str,
    folder: str,
    interval: str | None = None,
    max_batch_bytes: int = 1 << 40,
    digest_bytes: int = 16,
) -> StreamingQuery:
    """Stream the Parquet documents at `landing`, storing state, checkpoints and the ledger in `folder`.

    Without an `interval` the query stops after processing the available files, and the next run resumes
    from the checkpoint. Input files must not be moved or modified, because the state references their rows.
    The state key is the first `digest_bytes` bytes of each SHA-256. A shorter key makes the state smaller
    and collisions more likely, but doesn't change the result of `get_duplicate_groups`.
    """
    parent, separator, name = landing.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(LANDING_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    stream_df = reader.option("maxFileAge", UNBOUNDED_DURATION).parquet(
        parent + separator + files.glob_any_of([name])
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _record_batch(spark, batch, landing, f"{folder}/ledger/batch={batch_id}")

    writer = (
        _build_documents_with_state(stream_df, digest_bytes)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(spark, STATE_STORE_CONFIG):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the append-only ledger, which has one row per document processed so far.

    `is_copy` marks a verified duplicate of `first_id`, the first document with the same digest. If the
    digest matches but the text differs, the text is stored in `colliding_text`.
    """
    if not files.exists(spark, f"{folder}/ledger"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")


def get_duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Return each document's `keep_id` (smallest id with equal text), `group_size`, `kept` and `text_sha256`.

    Texts are compared after `normalize_whitespace`, so null equals empty but not whitespace-only text.
    The result is independent of batching and arrival order. Exactly one row per group is kept: the
    one with the smallest id, with null ids last and ties broken by locator.
    """
    docs_df = ledger.selectExpr(
        "doc_id",
        "text_sha256",
        "struct(colliding_text) AS variant",
        "struct(doc_id IS NULL AS lacks_id, doc_id, locator) AS precedence",
    )
    groups_df = with_group_aggregates(
        docs_df,
        ["text_sha256", "variant"],
        keeper=F.min("precedence"),
        group_size=F.count("*"),
    )
    return groups_df.selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "precedence = keeper AS kept",
        "text_sha256",
    )


def deduplicate_files(
    spark: SparkSession, landing: str, folder: str, **options
) -> DataFrame:
    """Process new files at `landing` and return `get_duplicate_groups` for all documents (empty if there are none)."""
    start_deduplication(spark, landing, folder, **options).awaitTermination()
    return get_duplicate_groups(read_ledger(spark, folder))
