"""Advert identity resolution across renewals, which change the id, and title edits, which change the URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.functions.text import is_not_blank
from sokolens.operators.components import group_linked
from sokolens.operators.skew import with_group_aggregates
from sokolens.session import materialize


def advert_identity_groups(raw: DataFrame) -> DataFrame:
    """Assign each listing id to its connected component of ids linked by shared URLs.

    High-frequency URLs are not filtered out, so all adverts that ever held a paid slot form one large
    component. Every step is salted or pre-aggregated to handle this skew.
    """
    edges = materialize(
        raw.filter(is_not_blank("listing_id") & is_not_blank("listing_url"))
        .groupBy("listing_id", "listing_url")
        .agg(F.min("scrape_date").alias("day"))
    )
    # Attribute each URL to its minimum id, so that summing over a group's ids counts it once.
    url_owners = edges.groupBy(F.xxhash64("listing_url"), "listing_url").agg(
        F.min("listing_id").alias("listing_id")
    )
    id_stats = (
        edges.selectExpr("listing_id", "day", "0 AS urls")
        .union(url_owners.selectExpr("listing_id", "NULL", "1"))
        .groupBy("listing_id")
        .agg(F.min("day").alias("day"), F.sum("urls").alias("urls"))
        .join(
            group_linked(edges, "listing_id", via="listing_url"), "listing_id", "left"
        )
        .withColumn("group_id", F.coalesce("group_id", "listing_id"))
    )
    aggregates = {
        "id_count": F.count("*"),
        "url_count": F.sum("urls"),
        "first_seen": F.min("day"),
    }
    grouped = with_group_aggregates(materialize(id_stats), ["group_id"], **aggregates)
    return grouped.select("listing_id", "group_id", *aggregates)
