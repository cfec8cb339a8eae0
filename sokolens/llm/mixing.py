"""Weighted source mixing by hash-threshold sampling, using only DataFrame operations.

Every document gets a deterministic sampling hash, `draw`. A source's target is met with full epochs over
the source, plus a partial epoch over the documents whose hash is below a threshold. The threshold comes
from histograms of word counts by hash, so documents are never sorted and their texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens.llm.expressions import word_count
from sokolens.session import materialize, release_materialized

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    ).alias("draw")


def compute_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize the columns needed to plan a mix: `doc_id`, `source`, `size` in words and `draw`."""
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            _sampling_hash(seed),
        )
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing any excess over a source's capacity (water-filling).

    Sources saturate in order of capacity per unit of weight. The ratio of remaining words to remaining
    weight rises while they saturate and falls afterwards, so its maximum is the level for all other sources.
    """
    source_weights_df = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, F.expr("source <=> weighted"), "left")
        .select(
            F.explode(F.lit(sorted(set(map(float, budgets))))).alias("budget"),
            "source",
            "source_size",
            F.greatest("weight", F.lit(0.0)).alias("weight"),
        )
    )
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(
        0
    )
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(F.try_divide(capacity, "weight"), "source")
    desc_window = budget_window.orderBy(
        F.try_divide(capacity, "weight").desc(), F.desc("source")
    )
    remaining_words = F.col("budget") * F.sum("source_size").over(budget_window) - (
        F.sum(capacity).over(asc_window) - capacity
    )
    levels_df = sources_df.withColumn(
        "level", F.try_divide(remaining_words, F.sum("weight").over(desc_window))
    )
    target = F.least(
        capacity, F.col("weight") * F.zeroifnull(F.max("level").over(budget_window))
    )
    return levels_df.select("budget", "source", "source_size", target.alias("target"))


def _refine_boundary_buckets(
    doc_sizes: DataFrame, searches_df: DataFrame, shift: int
) -> DataFrame:
    """Split each search's boundary bucket on the next hash bits and select the sub-bucket with the threshold.

    `missing` is the number of words still to sample from the bucket containing `threshold`. A bucket with
    a single distinct hash ends the search, and is included if that brings the total closer to the target.
    """
    same_bucket = F.shiftright("draw", shift + BUCKET_BITS) == F.shiftright(
        "threshold", shift + BUCKET_BITS
    )
    histogram_df = (
        doc_sizes.select(F.col("source").alias("drawn_from"), "size", "draw")
        .join(searches_df, F.expr("drawn_from <=> source") & same_bucket)
        .groupBy(*searches_df.columns, F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    ) - F.col("words")
    boundary_df = histogram_df.withColumn(
        "missing", F.col("missing") - preceding_words
    ).filter("missing BETWEEN 1 AND words")
    updated_columns = {
        "threshold": F.expr("lowest + int(lowest = highest AND 2 * missing >= words)"),
        "missing": F.expr("if(lowest = highest, 0, missing)"),
    }
    return boundary_df.withColumns(updated_columns).select(*searches_df.columns)


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Return the `source_size`, `target`, full `epochs` and `threshold` for each `budget` and `source`.

    `doc_sizes` comes from `compute_document_sizes`, and `weights` has the columns `source` and `weight`.
    A budget is a multiple of the total word count. Targets are capped at `max_epochs` times the source
    size, and the sampled word count is within half a document of the target. Samples are nested: a larger
    budget includes every document at least as often as a smaller one.

    Null is treated as a regular source. A source with no words or no positive weight gets a target of 0,
    and multiple weights for a source are summed. Rows with the same id and text have the same hash, so
    they are sampled together. Empty input returns no rows.
    """
    quota = F.round("target").cast("bigint")
    searches_df = materialize(
        _allocate_source_targets(doc_sizes, weights, budgets, max_epochs)
        .withColumn("quota", quota)
        .selectExpr(
            "* EXCEPT (quota)",
            "quota div greatest(source_size, 1) AS epochs",
            "0L AS threshold",
            "quota % greatest(source_size, 1) AS missing",
        )
    )
    for shift in reversed(range(0, SAMPLING_HASH_BITS, BUCKET_BITS)):
        previous_df = searches_df
        pending_df = searches_df.filter("missing > 0")
        if pending_df.isEmpty():
            break
        searches_df = materialize(
            previous_df.filter("missing = 0").union(
                _refine_boundary_buckets(doc_sizes, pending_df, shift)
            )
        )
        release_materialized(previous_df)
    return searches_df.drop("missing")


def count_copies(hashed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan to rows with `source` and `draw` columns, and add the number of `copies` per budget.

    The plan is materialized, so Spark broadcasts it if its measured size is small enough.
    """
    joined_df = hashed_docs.join(
        plan.withColumnRenamed("source", "planned"), F.expr("source <=> planned")
    )
    return joined_df.withColumn(
        "copies", F.expr("epochs + int(draw < threshold)")
    ).drop("planned")


def sample_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return each row as many times as the plan specifies for this budget, preserving all columns.

    `seed` must match the one passed to `compute_document_sizes`.
    """
    hashed_df = docs.select(F.struct("*").alias("row"), "source", _sampling_hash(seed))
    copy_counts_df = count_copies(hashed_df, plan.filter(F.col("budget") == budget))
    return copy_counts_df.select(
        "row", F.explode(F.expr("array_repeat(0, int(copies))"))
    ).select("row.*")


def assign_round_robin_weights(
    doc_sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(map(float, cycle)))[source_index % len(cycle)]
    return doc_sizes.select("source").distinct().withColumn("weight", weight)
