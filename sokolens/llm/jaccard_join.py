"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets.
2. Prune sets with so many unique shingles that no other set can reach the similarity threshold.
3. Index the remaining sets in a token-group matrix to find the links (pairs that meet the threshold).

No step introduces false negatives. Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.llm import arrays
from sokolens.llm.documents import document_key, select_id_and_text, to_keyed_rows
from sokolens.llm.shingles import shingle_sets
from sokolens.llm.sieve import apply_bloom_filter
from sokolens.llm.token_groups import TokenGroupMatrix, min_overlap
from sokolens.operators.components import connected_components
from sokolens.operators.skew import with_group_aggregates
from sokolens.session import (
    materialize,
    release_materialized,
    session_settings,
    ship_package,
)

# Prefix length as a multiple of the minimum number of shingles needed to prove that a set has no links.
PREFIX_LENGTH_FACTOR = Fraction(3, 2)

JOIN_SPARK_CONFIG = {
    # Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The executor and its Python worker hold several off-heap copies of each batch and its shingles.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return arrays.to_list_array(np.concatenate(sets), list(map(len, sets)))


def _profile_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute the `size`, `digest` and prefix (`witnesses`, the lowest hashes) of each row's shingle set."""
    max_prefix_hash = (
        int(min(1, PREFIX_LENGTH_FACTOR * (1 - threshold)) * (2**64 - 1)) - 2**63
    )

    @F.arrow_udf("size bigint, digest binary, witnesses array<bigint>")
    def profile_shingles(texts: pa.Array) -> pa.Array:
        sizes, digests, prefixes = [], [], []
        for shingles in shingle_sets(texts, width):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            prefixes.append(shingles[shingles <= max_prefix_hash])
        return pa.StructArray.from_arrays(
            [sizes, digests, _sets_to_list_array(prefixes)],
            ["size", "digest", "witnesses"],
        )

    profiled = texts.select("key", profile_shingles("text").alias("profile"))
    return profiled.select(
        F.monotonically_increasing_id().alias("row_id"), "key", "profile.*"
    )


def _find_candidate_sets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct set that may have a link, with the `key` of a representative document.

    A prefix shingle that occurs only once in the corpus cannot contribute to any intersection.
    """
    unique_shingle_counts = (
        profiles.select("row_id", F.explode("witnesses").alias("token"))
        .groupBy("token")
        .agg(F.expr("if(count(*) = 1, min(row_id), NULL) AS row_id"))
        .filter("row_id IS NOT NULL")
        .groupBy("row_id")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    return (
        profiles.drop("witnesses")
        .join(unique_shingle_counts, "row_id", "left")
        .filter(
            (size > 0)
            & (size - F.zeroifnull("unshared") >= min_overlap(size, threshold))
        )
        .groupBy("digest", "size")
        .agg(
            F.min(F.struct("row_id", "key")).alias("first"),
            F.count("*").alias("copies"),
        )
        .selectExpr("first.row_id AS set_id", "first.key", "digest", "size", "copies")
    )


def _build_matrix(
    texts: DataFrame, candidate_sets: DataFrame, width: int, threshold: Fraction
) -> TokenGroupMatrix:
    @F.arrow_udf("array<bigint>")
    def all_shingles(texts: pa.Array) -> pa.Array:
        return _sets_to_list_array(list(shingle_sets(texts, width)))

    candidate_texts = (
        apply_bloom_filter(texts, candidate_sets, "key")
        .join(candidate_sets.drop("digest"), "key")
        .dropDuplicates(["key"])
    )
    shingled = materialize(
        candidate_texts.select(
            "set_id", "size", "copies", all_shingles("text").alias("tokens")
        )
    )
    matrix = TokenGroupMatrix.build(shingled, threshold)
    release_materialized(shingled)
    return matrix


def _find_set_components(links: DataFrame) -> DataFrame:
    """Map each set connected to a lower set id to the minimum id in its connected component."""
    edges = links.filter("set_id != root").selectExpr(
        "set_id AS child", "root AS parent"
    )
    return connected_components(edges).toDF("set_id", "class_id")


def _link_sets(
    matrix: TokenGroupMatrix, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the sets' cluster assignments and the links found by verifying candidate group pairs.

    Likely pairs are verified first. Links within the resulting clusters can't change the clustering, so
    the remaining intra-cluster pairs are verified only if `count_links` is set.
    """
    likely_pairs = materialize(matrix.likely_pairs())
    links = materialize(matrix.open(likely_pairs))
    clusters = _find_set_components(links)
    remaining_pairs = materialize(
        matrix.pairs_between(clusters.filter(F.lit(not count_links))).subtract(
            likely_pairs
        )
    )
    if not remaining_pairs.isEmpty():
        additional_links = materialize(matrix.open(remaining_pairs))
        clusters = _find_set_components(
            additional_links.drop("n_links").union(clusters)
        )
        links = links.union(additional_links)
    release_materialized(likely_pairs, remaining_pairs, matrix.groups)
    return clusters, links


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    min_similarity: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least `min_similarity` and cluster them by connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct runs of
    `width` words, or a single shingle of all its words if it has fewer. The threshold is inclusive.
    Returns one row per input row: `doc_id`, `text_hash`, `n_shingles`, `component_id` (the smallest id
    in the cluster) and `kept`, which is true for the cluster's representative document.

    With `count_links`, `n_links` is the number of other rows each row is linked to. This requires a blockwise
    all-pairs comparison of each cluster's distinct texts, whereas clustering alone takes roughly linear work.

    A null, empty or blank text has no shingles and no links, and is kept. Duplicate rows link to each
    other and get the same result. Rows with the same id but different texts are separate documents.
    `component_id` is null only if every id in the cluster is null. Empty input returns no rows.
    """
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be positive, and min_similarity above 0 and at most 1."
        )
    ship_package(docs.sparkSession)
    texts = select_id_and_text(docs).select(document_key().alias("key"), "text")
    with session_settings(docs.sparkSession, JOIN_SPARK_CONFIG):
        profiles = materialize(_profile_shingle_sets(texts, width, threshold))
        candidate_sets = materialize(_find_candidate_sets(profiles, threshold))
        doc_digests = materialize(profiles.drop("witnesses"))
        release_materialized(profiles)
        clusters, links = _link_sets(
            _build_matrix(texts, candidate_sets, width, threshold), count_links
        )

        set_clusters = candidate_sets.select("set_id", "digest", "copies").join(
            clusters, "set_id", "left"
        )
        if count_links:
            set_clusters = set_clusters.join(
                links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
                "set_id",
                "left",
            )
        doc_clusters = doc_digests.join(set_clusters, "digest", "left").drop("digest")
        doc_clusters = materialize(
            doc_clusters.withColumn(
                "class_id", F.coalesce("class_id", "set_id", "row_id")
            )
        )
        release_materialized(doc_digests, candidate_sets)

    representative = F.min(F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key"))
    return with_group_aggregates(
        doc_clusters, ["class_id"], first=representative
    ).selectExpr(
        "key.*",
        "size AS n_shingles",
        "first.key.doc_id AS component_id",
        "key = first.key AS kept",
        *(
            ["zeroifnull(n_links) + zeroifnull(copies - 1) AS n_links"]
            if count_links
            else []
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return the representative row of each `cluster_by_jaccard` cluster, with all its columns.

    If several rows share an id and text, an arbitrary one is kept.
    """
    clusters = cluster_by_jaccard(docs, width, min_similarity)
    dropped_keys = clusters.filter("NOT kept").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    # One aggregation drops both near-duplicates and exact duplicates. An anti join would shuffle the texts twice.
    return (
        to_keyed_rows(docs)
        .unionByName(dropped_keys, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.any_value("row").alias("row"), F.every(F.isnotnull("row")).alias("kept"))
        .filter("kept")
        .select("row.*")
    )
