"""Entity resolution for adverts that offer the same physical car, phone or home.

Adverts are matched on signatures (blocking keys) rather than compared pairwise, and each connected
component is one item. There are three kinds of edge:

* Shared URL: the URL must only ever have had one title, which excludes the URL shared by paid slots.
* Distinctive text: the same subject (item, location and condition) and a set of description phrases
  that is rare in other adverts. Phrase sets ignore case, punctuation and order, and leave-one-out
  variants allow a seller to add, drop or reword one phrase.
* Repost: an advert starts at a similar price soon after another with the same signature ends, while no
  other advert with that signature is active. Boilerplate text often collides in a large market, so each
  advert also has progressively stricter signatures: full title, price bucket, and exact text and price.

Each advert has about ten signatures, so those rows carry only its surrogate key and dates, not its id, text or prices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.analytics.lifecycle import MAX_REPOST_GAP_DAYS
from sokolens.functions import titles
from sokolens.functions.prices import has_real_price
from sokolens.functions.text import (
    WORD_CHARACTERS,
    first_non_empty,
    fold,
    extract_words,
)
from sokolens.operators.components import group_linked
from sokolens.operators.skew import salted_join, with_group_aggregates
from sokolens.session import materialize, release_materialized

# Maximum expected number of chance matches for a text signature to count as distinctive.
MAX_CHANCE_MATCHES = 0.05
# Maximum ratio, in either direction, between an advert's last price and its repost's first price.
MAX_PRICE_CHANGE = 1.5
# Price bucket width on a log scale. With two staggered grids, prices within half a width share a bucket.
PRICE_RANGE = 0.3

_CONTENT_COLUMNS = ["category", "location", "condition", "title", "description_snippet"]
_OUTPUT_COLUMNS = ["category", "location", "title", "price_kes"]
# An advert's surrogate key and active date range.
_SPAN_COLUMNS = ["advert", "first_seen", "last_seen"]


def _real_price() -> Column:
    return F.when(has_real_price(), F.col("price_kes"))


def _hash_title_words() -> Column:
    return F.xxhash64(F.sort_array(F.array_distinct(extract_words("title"))))


def _subject_key() -> Column:
    """Hash the title's item attributes, ignoring promotional text, with the category, location and condition."""
    category = F.col("category")
    attributes = (
        F.when(
            category == "cars",
            F.concat_ws(" ", titles.car_model("title"), titles.model_year("title")),
        )
        .when(
            category == "phones",
            F.concat_ws(
                " ", titles.phone_model("title"), titles.extract_storage_gb("title")
            ),
        )
        .when(
            category == "property",
            F.concat_ws(" ", titles.bedrooms("title"), titles.extract_estate("title")),
        )
    )
    # Fall back to the title hash when no attributes can be parsed, e.g. for a miscategorized advert.
    attributes = first_non_empty(attributes, _hash_title_words().cast("string"))
    return F.xxhash64(
        category,
        fold("location"),
        "condition",
        titles.market_segment(category, "title"),
        attributes,
    )


def _extract_phrases() -> Column:
    """Extract the description's distinct phrases, keeping only letters and digits."""
    description = F.lower(F.coalesce("description_snippet", F.lit("")))
    normalized = F.regexp_replace(description, rf"[^{WORD_CHARACTERS},;.!?\n]+", "")
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(f"[{WORD_CHARACTERS}]+"), 0)
    )


def _build_signature(*parts: Column | str) -> Column:
    return F.unhex(F.md5(F.concat_ws("\t", *parts))).alias("signature")


def _build_listing_versions(listings: DataFrame) -> DataFrame:
    """Return one row per id, URL, content and price, with its date range and hashes replacing long text."""
    exact_content = F.concat_ws(
        "\t", fold("title"), fold("description_snippet"), "price_kes"
    )
    return (
        listings.groupBy("listing_id", "listing_url", *_CONTENT_COLUMNS, "price_kes")
        .agg(
            F.min("scrape_date").alias("first_seen"),
            F.max("scrape_date").alias("last_seen"),
        )
        .withColumns(
            {
                "subject": _subject_key(),
                "phrases": _extract_phrases(),
                "title_words": _hash_title_words(),
            }
        )
        .withColumn(
            "wording", F.xxhash64("subject", "title_words", F.sort_array("phrases"))
        )
        .withColumns(
            {
                "url": _build_signature("listing_url"),
                "exact": _build_signature("wording", exact_content),
            }
        )
        .withColumn(
            "phrases",
            F.transform("phrases", lambda phrase: F.xxhash64("category", phrase)),
        )
        .drop("listing_url", "condition", "description_snippet")
    )


def _assign_advert_ids(versions: DataFrame) -> DataFrame:
    """Return each id's latest version with its first and last price and an `advert` surrogate key.

    The key is only stable once the result is materialized.
    """
    adverts = versions.groupBy("listing_id").agg(
        F.min(F.struct("first_seen", _real_price().alias("first_price"))).alias(
            "first"
        ),
        F.max(F.struct("last_seen", _real_price().alias("last_price"))).alias("last"),
        F.max(F.struct("last_seen", *_OUTPUT_COLUMNS)).alias("latest"),
    )
    surrogate_key = F.monotonically_increasing_id().alias("advert")
    return adverts.select(
        surrogate_key, "listing_id", "first.*", "last.last_price", "latest.*"
    )


def _build_url_signatures(versions: DataFrame) -> DataFrame:
    url_titles = versions.selectExpr(
        "advert", "url AS signature", "title_words AS title_hash"
    ).distinct()
    bounds = {"low": F.min("title_hash"), "high": F.max("title_hash")}
    url_stats = with_group_aggregates(
        url_titles, ["signature"], **bounds, ids=F.count("*")
    )
    return url_stats.filter("low = high AND ids > 1").select("advert", "signature")


def _compute_phrase_frequencies(versions: DataFrame) -> DataFrame:
    """Return each advert's phrase sets, with each phrase's document frequency and log share within its category."""
    distinct_texts = versions.select(
        *_SPAN_COLUMNS, "category", "subject", "phrases"
    ).distinct()
    texts = materialize(
        distinct_texts.withColumn("text", F.monotonically_increasing_id())
    )
    category_counts = materialize(
        texts.groupBy("category").agg(F.count("*").alias("texts"))
    )
    phrase_counts = with_group_aggregates(
        texts.select("text", F.explode("phrases").alias("phrase")),
        ["phrase"],
        uses=F.count("*"),
    )
    phrases_by_text = phrase_counts.groupBy("text").agg(
        F.sort_array(F.collect_list(F.struct("uses", "phrase"))).alias("phrases")
    )
    weighted_phrases = F.expr(
        "transform(phrases, p -> struct(p.uses, p.phrase, ln(p.uses / texts) AS log_share))"
    )
    return (
        salted_join(texts.drop("phrases"), category_counts, ["category"])
        .join(phrases_by_text, "text")
        .withColumn("phrases", weighted_phrases)
        .withColumn(
            "phrase_set",
            F.expr("aggregate(phrases, 0L, (so_far, p) -> so_far ^ p.phrase)"),
        )
        .withColumn(
            "log_chance",
            F.expr("aggregate(phrases, 0D, (so_far, p) -> so_far + p.log_share)"),
        )
        .select(*_SPAN_COLUMNS, "subject", "phrase_set", "log_chance", "phrases")
    )


def _build_text_signatures(versions: DataFrame) -> DataFrame:
    """Build full and leave-one-out phrase signatures, with the rarest phrase's `uses` and expected chance matches."""
    texts = with_group_aggregates(
        materialize(_compute_phrase_frequencies(versions)),
        ["subject"],
        on_subject=F.count("*"),
    )
    # Omitting a phrase makes a chance match more likely, especially as either advert may omit any phrase.
    variants = F.expr(
        "array_append(transform(phrases, p -> struct(p.phrase, 2 * ln(size(phrases)) - p.log_share AS log_gain)),"
        " struct(0L AS phrase, 0D AS log_gain))"
    )
    return texts.select("*", F.inline(variants)).select(
        *_SPAN_COLUMNS,
        _build_signature("subject", F.expr("phrase_set ^ phrase")),
        F.expr("size(phrases) - int(phrase != 0) AS phrase_count"),
        F.expr("get(phrases, int(phrases[0].phrase = phrase)).uses AS uses"),
        F.expr("ln(on_subject) + log_chance + log_gain AS log_chance_matches"),
    )


def _filter_distinctive_signatures(
    signatures: DataFrame, max_chance_matches: float
) -> DataFrame:
    """Keep shared signatures that cover most uses of their rarest phrase and are unlikely to match by chance.

    Such a phrase's relative frequency is inversely proportional to market size, so both checks hold at scale.
    """
    candidates = signatures.filter(
        F.col("log_chance_matches") <= math.log(max_chance_matches)
    )
    candidates_with_counts = with_group_aggregates(
        candidates, ["signature"], holders=F.count("*")
    )
    return candidates_with_counts.filter("holders > 1 AND 2 * holders > uses").select(
        "advert", "signature"
    )


def _build_strict_signatures(versions: DataFrame) -> DataFrame:
    """Build signatures from the full title and any phrases: alone, per price bucket, and with exact text and price."""
    scaled_log_price = F.log(_real_price()) / PRICE_RANGE
    price_buckets = (
        F.concat(F.lit(f"{offset}:"), F.floor(scaled_log_price + offset))
        for offset in (0, 0.5)
    )
    price_signatures = (
        F.when(has_real_price(), _build_signature("wording", bucket))
        for bucket in price_buckets
    )
    signatures = F.explode(
        F.array(_build_signature("wording", F.lit("")), *price_signatures, "exact")
    ).alias("signature")
    return versions.select(*_SPAN_COLUMNS, signatures).filter("signature IS NOT NULL")


def _find_successors(signatures: DataFrame) -> DataFrame:
    """Find each `later` advert that starts as a signature's only active advert, soon after one `earlier` advert ends.

    Adverts are pre-aggregated by signature and date range, so the number of dates bounds the rows per signature.
    Only whether a range has one advert or several matters, so no separate deduplication is needed.
    """
    spans = signatures.groupBy("signature", "first_seen", "last_seen").agg(
        F.min("advert").alias("advert"),
        F.expr("if(min(advert) = max(advert), 1, 2) AS adverts"),
    )
    # Expand each span into start and end events only after its last shuffle.
    events = spans.repartition("signature").selectExpr(
        "signature",
        "advert",
        "stack(2, adverts, first_seen, -adverts, date_add(last_seen, 1)) AS (change, day)",
    )
    daily_changes = events.groupBy("signature", "day").agg(
        F.sum("change").alias("change"),
        F.expr("sum(if(change < 0, -change, 0)) AS endings"),
        F.expr("max(if(change > 0, advert, NULL)) AS begun"),
        F.expr("max(if(change < 0, advert, NULL)) AS ended"),
    )
    running_window = (
        Window.partitionBy("signature")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_end_event = F.max(
        F.expr("if(endings > 0, struct(day, ended, endings), NULL)")
    ).over(running_window)
    return (
        daily_changes.withColumns(
            {"online": F.sum("change").over(running_window), "ending": latest_end_event}
        )
        .filter("begun IS NOT NULL AND online = 1 AND ending.endings = 1")
        .filter(F.datediff("day", "ending.day") < MAX_REPOST_GAP_DAYS)
        .selectExpr("ending.ended AS earlier", "begun AS later")
        .distinct()
    )


def _build_repost_signatures(adverts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Build a signature that links each advert to its predecessor when their prices are similar."""
    price_change = F.zeroifnull(
        F.abs(F.log(F.col("first_price") / F.col("last_price")))
    )
    return (
        _find_successors(signatures)
        .join(adverts.selectExpr("advert AS earlier", "last_price"), "earlier")
        .join(adverts.selectExpr("advert AS later", "first_price"), "later")
        .filter(price_change <= math.log(MAX_PRICE_CHANGE))
        .select(
            F.explode(F.array("earlier", "later")).alias("advert"),
            _build_signature(F.lit("follows"), "earlier"),
        )
    )


def _assign_item_ids(adverts: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each matched advert its component's minimum listing id as `item_id` and size as `advert_count`."""
    members = components.union(
        components.selectExpr("group_id AS advert", "group_id").distinct()
    )
    members_with_ids = materialize(
        members.join(adverts.select("advert", "listing_id"), "advert")
    )
    items = with_group_aggregates(
        members_with_ids,
        ["group_id"],
        item_id=F.min("listing_id"),
        advert_count=F.count("*"),
    )
    return items.select("advert", "item_id", "advert_count")


def match_same_items(
    listings: DataFrame, max_chance_matches: float = MAX_CHANCE_MATCHES
) -> DataFrame:
    """Return the latest record for each listing id, with its `item_id` and that item's advert count.

    Expects clean rows rather than facts, because facts keep only one paid slot per day.
    """
    listing_versions = materialize(_build_listing_versions(listings))
    adverts = materialize(_assign_advert_ids(listing_versions))
    hashes = listing_versions.drop("first_seen", "last_seen", "location", "title")
    versions = materialize(
        hashes.join(adverts.select("listing_id", *_SPAN_COLUMNS), "listing_id").drop(
            "listing_id"
        )
    )
    release_materialized(listing_versions)
    text_signatures = materialize(_build_text_signatures(versions))
    candidate_signatures = (
        text_signatures.filter("phrase_count > 1")
        .select(*_SPAN_COLUMNS, "signature")
        .union(_build_strict_signatures(versions))
    )
    edges = _build_url_signatures(versions).union(
        _filter_distinctive_signatures(text_signatures, max_chance_matches)
    )
    edges = materialize(
        edges.union(_build_repost_signatures(adverts, candidate_signatures)).distinct()
    )
    components = group_linked(edges, "advert", via="signature")
    release_materialized(versions, text_signatures, edges)
    item_exprs = (
        "coalesce(item_id, listing_id) AS item_id",
        "coalesce(advert_count, 1) AS advert_count",
    )
    matched = adverts.join(_assign_item_ids(adverts, components), "advert", "left")
    return matched.selectExpr(
        "listing_id", *item_exprs, *_OUTPUT_COLUMNS, "first_seen", "last_seen"
    )


def true_supply(matches: DataFrame) -> DataFrame:
    """Count adverts and distinct items per category and city, with the ratio of adverts to items."""
    return (
        matches.groupBy(
            "category",
            F.coalesce("location", F.lit(rules.UNKNOWN_LOCATION)).alias("location"),
        )
        .agg(
            F.count("*").alias("advert_count"),
            F.count_distinct("item_id").alias("item_count"),
        )
        .withColumn("adverts_per_item", F.expr("advert_count / item_count"))
    )
