"""Price drop alerts for buyers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokolens import schemas
from sokolens.analytics.lifecycle import price_drops
from sokolens.functions.prices import has_real_price
from sokolens.functions.times import week_start
from sokolens.operators.staging import clean_listings
from sokolens.sources.merge import distinct_values, merge_into
from sokolens.sources.tables import Table
from sokolens.sources.url_index import UrlIndex
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming.batches import start_foreach_batch
from sokolens.streaming.facts import keep_preferred

_OBSERVATION_SCHEMA = {
    name: dtype
    for name, dtype in schemas.LISTING.items()
    if name != "description_snippet"
}

# Per-URL state in the index: the dates with a valid price, and the price on the latest of those dates.
_PRICE_STATE_SCHEMA = {"days": "array<date>", "last_price_kes": "double"}

_ALERT_SCHEMA = {
    "listing_url": "string",
    "scrape_date": "date",
    "category": "string",
    "price_kes": "double",
    "previous_date": "date",
    "previous_price_kes": "double",
    "drop_pct": "double",
    "week": "date",
}


def _alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/price_drops", _ALERT_SCHEMA, "week")


def _prices_in_scope(
    observations: Table, scope: DataFrame, batch_days: list[date]
) -> DataFrame:
    """Return each URL's valid prices on or after its `since` date, plus the preceding price.

    If a URL's rows arrive in order, the preceding price comes from the index. Date partitions outside the
    batch are read only for late-arriving rows, and only for the dates listed in the index.
    """
    is_late = F.coalesce(F.size("later") > 0, F.lit(False))
    previous_day = F.array_max("earlier")
    extra_days = distinct_values(
        scope.filter(is_late), F.explode(F.array_append("later", previous_day))
    )
    start_dates = scope.select(
        "listing_url", F.least("since", F.when(is_late, previous_day)).alias("start")
    )
    stored = (
        observations.read({*batch_days, *extra_days})
        .filter(has_real_price())
        .join(start_dates, "listing_url")
    )
    indexed = scope.filter(~is_late & previous_day.isNotNull())
    return (
        stored.filter("scrape_date >= start")
        .select("listing_url", "scrape_date", "price_kes", "category")
        .union(
            indexed.select("listing_url", previous_day, "last_price_kes", F.lit(None))
        )
    )


def update_price_drops(
    raw: DataFrame, warehouse: Warehouse, batch_id: str | None = None
) -> None:
    """Upsert the observations in `raw` and recompute each URL's alerts from its earliest date in the batch.

    A late-arriving or higher-priority row can therefore insert, update or delete alerts, including on later dates.
    """
    observations = warehouse.table(
        "state/price_sightings", _OBSERVATION_SCHEMA, "scrape_date"
    )
    index = UrlIndex.named(warehouse, "priced_days", _PRICE_STATE_SCHEMA)
    incoming = clean_listings(raw.select(*_OBSERVATION_SCHEMA))
    merge_into(observations, incoming, keep_preferred, batch_id=batch_id)

    state = index.look_up(
        incoming.groupBy("listing_url").agg(F.min("scrape_date").alias("since"))
    )
    day_exprs = {
        "earlier": "filter(days, day -> day < since)",
        "later": "filter(days, day -> day >= since)",
    }
    scope = warehouse.hold(
        "price_scope",
        state.withColumns({name: F.expr(sql) for name, sql in day_exprs.items()}),
    )
    prices = warehouse.hold(
        "prices",
        _prices_in_scope(observations, scope, distinct_values(incoming, "scrape_date")),
    )

    def replace_alerts(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
        joined = stored.join(
            scope.select("listing_url", "since"), "listing_url", "left"
        )
        return (
            joined.filter("since IS NULL OR scrape_date < since")
            .drop("since")
            .unionByName(recomputed)
        )

    alerts = price_drops(prices).withColumn("week", week_start("scrape_date"))
    weeks = distinct_values(scope, F.explode(F.transform("later", week_start)))
    merge_into(
        _alerts_table(warehouse),
        alerts,
        replace_alerts,
        scope.select("listing_url"),
        batch_id,
        among=weeks,
    )

    recent = prices.groupBy("listing_url").agg(
        F.collect_list("scrape_date").alias("recent"),
        F.max_by("price_kes", "scrape_date").alias("last_price_kes"),
    )
    index_entries = scope.select("listing_url", "earlier").join(
        recent, "listing_url", "left"
    )
    all_days_expr = (
        "sort_array(array_union(nvl(earlier, array()), nvl(recent, array()))) AS days"
    )
    index.put(
        index_entries.selectExpr("listing_url", all_days_expr, "last_price_kes"),
        batch_id,
    )


def start_price_drops(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Run `update_price_drops` on each micro-batch of a stream of raw rows."""
    return start_foreach_batch(
        raw, warehouse, "price_drops", update_price_drops, interval
    )


def stored_price_drops(warehouse: Warehouse) -> DataFrame:
    """Return the current price drop alerts."""
    return _alerts_table(warehouse).read().drop("week")
