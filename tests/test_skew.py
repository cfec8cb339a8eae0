"""Tests for correctness and partition balance of keyed operations when a hot key holds half of the rows."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sokolens.operators import skew
from sokolens.operators.components import group_linked
from sokolens.operators.quantiles import ranked_prices
from tests.compare import assert_same_rows

ROW_COUNT = 40_000


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame. AQE and automatic broadcasts are off to isolate the operator's own skew handling."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.range(ROW_COUNT).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_group_aggregates_match_window_without_partition_skew(lopsided):
    result_df = skew.with_group_aggregates(
        lopsided, ["key"], least=F.min("id"), added=F.sum("id")
    )
    window = Window.partitionBy("key")
    assert_same_rows(
        result_df,
        lopsided.select("*", F.min("id").over(window), F.sum("id").over(window)),
    )
    assert get_max_partition_fraction(result_df) < 0.2


def test_group_aggregates_are_correct_when_hot_keys_exceed_broadcast_limit(
    lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_CROWDED_GROUPS", 3)
    result_df = skew.with_group_aggregates(lopsided, ["key"], added=F.sum("id"))
    assert_same_rows(
        result_df, lopsided.select("*", F.sum("id").over(Window.partitionBy("key")))
    )


def test_salted_join_matches_regular_join_without_partition_skew(lopsided):
    summary_df = (
        lopsided.where("key < 900").groupBy("key").agg(F.sum("id").alias("added"))
    )
    result_df = skew.salted_join(lopsided, summary_df, ["key"], "left")
    assert_same_rows(result_df, lopsided.join(summary_df, "key", "left"))
    assert get_max_partition_fraction(result_df) < 0.3


def test_single_group_of_distinct_prices_is_ranked_across_partitions(lopsided):
    prices_df = lopsided.selectExpr("'cars' AS category", "exp(id / 4000) AS price_kes")
    assert get_max_partition_fraction(ranked_prices(prices_df, ["category"])) < 0.2


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = Random(4)
    nodes = [f"{node_id:05}" for node_id in rng.sample(range(100_000), 12_600)]
    chain = nodes[:300]
    star = nodes[300:12_400]
    pairs = nodes[12_400:12_500]
    singletons = nodes[12_500:]
    edges = [
        (node, f"chain-{i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in star] + [(node, node) for node in singletons]
    edges += [(node, f"pair-{i // 2}") for i, node in enumerate(pairs)]
    edges_df = spark.createDataFrame(edges, "member string, via string")

    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    expected = [
        (node, min_node)
        for min_node, *other_nodes in map(sorted, components)
        for node in other_nodes
    ]
    assert_same_rows(group_linked(edges_df, "member", "via"), expected)
