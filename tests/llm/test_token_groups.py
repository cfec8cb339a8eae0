"""Tests for skew handling of large near-duplicate clusters when building and querying the token group matrix."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from sokolens.llm import token_groups
from sokolens.session import materialize, session_settings
from tests.llm.corpus import get_executed_plan

# Make Spark plan a few thousand rows as it would a large table.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def test_hot_token_and_anchor_keys_use_skew_joins(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        df.collect()
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(token_groups, "materialize", capture_plan_and_materialize)
    sets_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id AS set_id", "1L AS size", "1L AS copies", "array(7L) AS tokens"
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        matrix = token_groups.TokenGroupMatrix.build(
            materialize(sets_df), Fraction(4, 5)
        )

    for join_key in ("token", "anchor"):
        assert any(f"Join(skew=true) [{join_key}#" in plan for plan in plans)
    group_sizes = [len(group.set_ids) for group in matrix.groups.collect()]
    assert (
        sum(group_sizes) == 4000 and max(group_sizes) < 1.5 * token_groups.GROUP_MEMBERS
    )


def test_hot_group_join_is_distributed_across_partitions(spark):
    groups_df = spark.range(903).selectExpr(
        "id AS group_id", "array(id) AS union", "array(id) AS members"
    )
    pairs_df = spark.range(1, 903).selectExpr(
        "if(id = 902, 901L, 0L) AS left_id", "id AS right_id"
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        joined_df = token_groups._join_group(
            pairs_df, "left", groups_df, token_groups._find_hot_groups(pairs_df)
        )
        joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()

    assert sorted(row.right_id for row in joined_rows) == list(range(1, 903))
    assert all(row.left.union == [row.left_id] for row in joined_rows)
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 3
