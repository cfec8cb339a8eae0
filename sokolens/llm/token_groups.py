"""Token-group matrix: an exact index for Jaccard similarity joins on token sets.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Similar sets are
grouped, each group stores the union of its tokens, and a query scans a group only if its overlap
with that union is large enough. The grouping affects performance but never the result.

This implementation stores a sparse matrix and uses prefix filtering on each set's rarest tokens (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), so common passages generate no candidate pairs.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens.llm.expressions import bind
from sokolens.llm.group_overlap import open_pairs
from sokolens.session import materialize, release_materialized

GROUP_MEMBERS = 512
MAX_TOKENS_PER_GROUP = 1 << 17

# A group in more pairs than this threshold is hot. Only the top `MAX_HOT_GROUPS` hot keys are broadcast and salted.
HOT_GROUP_PAIR_THRESHOLD = 16
MAX_HOT_GROUPS = 100_000


def min_overlap(size: Column, ratio: Fraction) -> Column:
    """Return `ceil(size * ratio)` using integer arithmetic."""
    return F.call_function(
        "div",
        size * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """Return each `token` that occurs in multiple sets, with its set count as `holders`."""
    tokens = sets.select(F.explode("tokens").alias("token"))
    return (
        tokens.groupBy("token").agg(F.count("*").alias("holders")).filter("holders > 1")
    )


def _rank_tokens(
    sets: DataFrame, shared_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sort each set's shared tokens by ascending frequency, dropping sets with too few to meet the threshold.

    If a set matches one of equal or smaller size, its first `probed` tokens overlap the other's first
    `indexed` tokens. The `anchor` is the smallest token of near-median frequency, which is stable
    across near-duplicates despite edits and boilerplate.
    """
    set_tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "token"))
    ).alias("ranked")
    ranked, size = F.col("ranked"), F.col("size")

    def select_anchor(median: Column) -> Column:
        return F.array_min(
            F.filter(
                ranked, lambda entry: entry["holders"].between(median / 2, median * 2)
            )["token"]
        )

    return (
        set_tokens.join(shared_tokens, "token")
        .groupBy("set_id")
        .agg(tokens_by_frequency)
        .join(sets.drop("tokens"), "set_id")
        .select(
            F.struct("set_id", "size", "copies", ranked["token"].alias("tokens")).alias(
                "member"
            ),
            (F.size(ranked) - min_overlap(size, threshold) + 1)
            .cast("int")
            .alias("probed"),
            (F.size(ranked) - min_overlap(size, 2 * threshold / (1 + threshold)) + 1)
            .cast("int")
            .alias("indexed"),
            bind(
                ranked[F.shiftright(F.size(ranked), 1)]["holders"], select_anchor
            ).alias("anchor"),
            F.greatest(
                F.size(ranked), F.lit(MAX_TOKENS_PER_GROUP // GROUP_MEMBERS)
            ).alias("load"),
        )
        .filter("probed > 0")
    )


def _oversized_anchors(ranked: DataFrame) -> DataFrame:
    """Return each `anchor` whose sets exceed one group's capacity, with the number of `parts` required."""
    return (
        ranked.groupBy("anchor")
        .agg(F.ceil(F.sum("load") / MAX_TOKENS_PER_GROUP).alias("parts"))
        .filter("parts > 1")
    )


def _build_groups(ranked: DataFrame, oversized_anchors: DataFrame) -> DataFrame:
    """Group sets by anchor, splitting oversized anchors across multiple groups to limit group size."""
    # Hash anchor and part into one key, or Spark would reuse the join's partitioning and colocate an anchor's parts.
    group_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("member.set_id"), F.col("parts"))
    )

    def union_tokens(tokens_expr: str) -> Column:
        return F.expr(f"array_distinct(flatten(transform(sets, one -> {tokens_expr})))")

    return (
        ranked.join(oversized_anchors, "anchor", "left")
        .groupBy(group_key)
        .agg(F.collect_list(F.struct("member", "probed", "indexed")).alias("sets"))
        .select(
            F.array_min("sets.member.set_id").alias("group_id"),
            F.col("sets.member.set_id").alias("set_ids"),
            F.col("sets.member").alias("members"),
            F.sort_array(union_tokens("one.member.tokens")).alias("union"),
            union_tokens("slice(one.member.tokens, 1, one.probed)").alias("probed"),
            union_tokens("slice(one.member.tokens, 1, greatest(one.indexed, 0))").alias(
                "indexed"
            ),
        )
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(group_id, other) AS left_id", "greatest(group_id, other) AS right_id"
    ).distinct()


def _find_hot_groups(pairs: DataFrame) -> DataFrame:
    """Return groups that occur in many pairs, such as the first of a large cluster, with their number of `salts`.

    The square root balances the replicas one task creates for a hot group against the pairs joined to each replica.
    """
    pair_counts = (
        pairs.selectExpr("stack(2, left_id, right_id) AS group_id")
        .groupBy("group_id")
        .count()
    )
    hot_groups = (
        pair_counts.filter(F.col("count") > HOT_GROUP_PAIR_THRESHOLD)
        .orderBy(F.desc("count"), "group_id")
        .limit(MAX_HOT_GROUPS)
    )
    return F.broadcast(
        hot_groups.select("group_id", F.ceil(F.sqrt("count")).alias("salts"))
    )


def _join_group(
    pairs: DataFrame, side: str, groups: DataFrame, hot_groups: DataFrame
) -> DataFrame:
    """Join each pair to its `left` or `right` group, salting hot groups.

    Spark detects skew from join input sizes, so it would miss hot groups: pair rows are narrow and group rows are wide.
    """
    replicated_groups = groups.join(hot_groups, "group_id", "left").selectExpr(
        "group_id",
        "explode(sequence(0L, nvl(salts, 1) - 1)) AS salt",
        f"struct(`union`, members) AS `{side}`",
    )
    salted_pairs = (
        pairs.withColumn("group_id", F.col(f"{side}_id"))
        .join(hot_groups, "group_id", "left")
        .withColumn("salt", F.expr("pmod(xxhash64(left_id, right_id), nvl(salts, 1))"))
    )
    return salted_pairs.join(replicated_groups, ["group_id", "salt"]).select(
        *pairs.columns, side
    )


@dataclass(frozen=True)
class TokenGroupMatrix:
    """An index of materialized set groups that generates candidate group pairs as `left_id` and `right_id`."""

    groups: DataFrame
    threshold: Fraction

    @classmethod
    def build(cls, sets: DataFrame, threshold: Fraction) -> TokenGroupMatrix:
        """Index distinct sets with columns `set_id` (non-negative), `tokens`, `size` and `copies`.

        Both count tables are materialized before joining. Spark can't split a skewed join key when the join
        reads directly from an aggregation, so one task would receive an entire near-duplicate cluster.
        """
        shared_tokens = materialize(_shared_tokens(sets))
        ranked = materialize(_rank_tokens(sets, shared_tokens, threshold))
        oversized_anchors = materialize(_oversized_anchors(ranked))
        groups = materialize(_build_groups(ranked, oversized_anchors))
        release_materialized(shared_tokens, ranked, oversized_anchors)
        return cls(groups, threshold)

    def likely_pairs(self) -> DataFrame:
        """Pair each group with the lowest-id group indexing each probe token, and with itself if it has multiple sets.

        The pair count grows linearly, yet the pairs connect nearly all of even the largest near-duplicate cluster.
        """
        min_group_ids = (
            self._cells("indexed")
            .groupBy("token")
            .agg(F.min("group_id").alias("other"))
        )
        cross_pairs = (
            self._cells("probed")
            .join(min_group_ids, "token")
            .filter("group_id != other")
            .drop("token")
        )
        self_pairs = self.groups.filter("size(set_ids) > 1").selectExpr(
            "group_id", "group_id AS other"
        )
        return _deduplicate_pairs(cross_pairs.union(self_pairs))

    def pairs_between(self, clusters: DataFrame) -> DataFrame:
        """Return all candidate pairs except those whose groups both lie entirely within the same cluster.

        `clusters` maps `set_id` to `class_id`, the id of a set in that cluster. Unmapped sets are singletons.
        Groups are matched by cluster before pairing, which avoids a Cartesian product within a cluster.
        """
        labels = (
            self.groups.select("group_id", F.explode("set_ids").alias("set_id"))
            .join(clusters, "set_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "set_id"))
            .groupBy("group_id")
            .agg(
                F.expr(
                    "if(min(class_id) = max(class_id), min(class_id), -1 - group_id) AS label"
                )
            )
        )
        labelled = self.groups.select("group_id", "probed", "indexed").join(
            labels, "group_id"
        )
        probes = labelled.selectExpr("explode(probed) AS token", "group_id", "label")
        targets = labelled.selectExpr(
            "explode(indexed) AS token", "group_id AS other", "label AS other_label"
        )
        cross_cluster_probes = probes.join(
            targets.drop("other").distinct(), "token"
        ).filter("label != other_label")
        return _deduplicate_pairs(
            cross_cluster_probes.join(targets, ["token", "other_label"])
        )

    def open(self, pairs: DataFrame) -> DataFrame:
        """Verify each pair, returning `set_id`, `root` (lowest connected set id) and `n_links` per matched member."""
        joined_pairs = pairs
        hot_groups = _find_hot_groups(pairs)
        for side in ("left", "right"):
            joined_pairs = _join_group(joined_pairs, side, self.groups, hot_groups)
        verify = functools.partial(open_pairs, threshold=self.threshold)
        return joined_pairs.select("left", "right").mapInArrow(
            verify, "set_id bigint, root bigint, n_links bigint"
        )

    def _cells(self, tokens_column: str) -> DataFrame:
        return self.groups.select("group_id", F.explode(tokens_column).alias("token"))
