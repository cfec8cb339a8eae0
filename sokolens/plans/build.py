"""Build the models: the staging view, the fact table and the three marts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.functions.numbers import sum_or_zero
from sokolens.operators.checks import union_all
from sokolens.operators.marts import (
    MARTS,
    cars_by_make,
    category_volume,
    daily_counts,
    aggregate_facts,
    price_by_location,
    tally_markets,
)
from sokolens.operators.staging import build_facts, stage_listings, with_price_tier
from sokolens.session import run_concurrently
from sokolens.sources import files
from sokolens.sources.tables import Table
from sokolens.sources.warehouse import Warehouse

Models = dict[str, DataFrame]

STAGING_VIEW = "stg_listings"
FACT_TABLE = "fct_listings"

# Full-history summary tables that let an incremental refresh avoid rereading unchanged days.
_SUMMARIES = {
    "markets": tally_markets,
    "counts": daily_counts,
    "volume": category_volume,
}

# A marker file records what is up to date with the facts: nothing, only the marts, or also the summaries in one of
# two folders. The marker and summaries are under the fact table's path, so a full rebuild can't leave them stale.
_DERIVED_PATH = "models/fct_listings/_derived"
_NOTHING, _MARTS_ONLY = "", "marts"
_OTHER_FOLDER = {"even": "odd", "odd": "even"}


def _read_freshness_marker(warehouse: Warehouse) -> str:
    return files.read_marker(
        warehouse.spark, f"{warehouse.root}/{_DERIVED_PATH}/up_to_date"
    )


def _write_freshness_marker(warehouse: Warehouse, state: str) -> None:
    files.write_marker(
        warehouse.spark, f"{warehouse.root}/{_DERIVED_PATH}/up_to_date", state
    )


def mark_marts_stale(warehouse: Warehouse) -> None:
    """Invalidate the marts and summaries. Call this before modifying the fact table."""
    _write_freshness_marker(warehouse, _NOTHING)


def _write_models(
    warehouse: Warehouse, get_table: Callable[[str], Table], models: Models
) -> Models:
    write_tasks = (
        partial(get_table(name).overwrite, df) for name, df in models.items()
    )
    return dict(zip(models, run_concurrently(warehouse.spark, write_tasks)))


def _build_marts(facts: DataFrame, warehouse: Warehouse) -> Models:
    marts = _write_models(
        warehouse,
        warehouse.mart,
        {name: compute(facts) for name, compute in MARTS.items()},
    )
    _write_freshness_marker(warehouse, _MARTS_ONLY)
    return marts


def define_staging_view(raw: DataFrame) -> DataFrame:
    """Register the staged rows as the `stg_listings` temp view. Every batch load re-registers it."""
    staged = stage_listings(raw)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged


def build_models(raw: DataFrame, warehouse: Warehouse) -> Models:
    """Rebuild every model in full."""
    staged = define_staging_view(raw)
    facts = warehouse.facts.overwrite(with_price_tier(staged))
    return {STAGING_VIEW: staged, FACT_TABLE: facts} | _build_marts(facts, warehouse)


def _restage_days(warehouse: Warehouse, days: Collection[date], folder: str) -> Models:
    """Overwrite the fact partitions for `days` and return the summaries in `folder` with the delta applied."""
    facts = warehouse.facts
    existing = {
        name: warehouse.table(f"{_DERIVED_PATH}/{folder}/{name}").read()
        for name in _SUMMARIES
    }
    removed = warehouse.hold(
        "removed_tallies",
        tally_markets(facts.read(days).withColumn("listings", F.lit(-1))),
    )
    facts.replace_where("scrape_date", days, build_facts(warehouse.raw.read(days)))
    added = warehouse.hold("digest", aggregate_facts(facts.read(days)))
    is_unchanged_day = ~F.col("scrape_date").isin(list(days))
    return {
        "markets": tally_markets(
            union_all([existing["markets"], removed, tally_markets(added)])
        ),
        "counts": existing["counts"]
        .filter(is_unchanged_day)
        .unionByName(daily_counts(added))
        .hint("rebalance"),
        "volume": existing["volume"]
        .filter(is_unchanged_day)
        .unionByName(category_volume(added))
        .hint("rebalance"),
    }


def refresh_models(warehouse: Warehouse, days: Collection[date]) -> Models:
    """Incrementally refresh the models after the raw rows for `days` changed, without rereading other days.

    Those days are restaged across all categories, since a URL may appear in more than one. The marts are
    built from full-history summaries, and daily counts replace the facts in the returned models. The whole
    fact table is scanned only to rebuild the summaries, after a full build or an interrupted refresh.
    """
    facts, folder = warehouse.facts, _read_freshness_marker(warehouse)
    mark_marts_stale(warehouse)
    if facts.is_ready() and folder in _OTHER_FOLDER:
        summaries = _restage_days(warehouse, days, folder)
    else:
        if facts.is_ready():
            facts.replace_where(
                "scrape_date", days, build_facts(warehouse.raw.read(days))
            )
            all_facts = facts.read()
        else:
            all_facts = facts.overwrite(build_facts(warehouse.raw.read()))
        aggregated_facts = warehouse.hold("digest", aggregate_facts(all_facts))
        summaries = {
            name: summarise(aggregated_facts) for name, summarise in _SUMMARIES.items()
        }

    folder = _OTHER_FOLDER.get(folder, "even")
    summaries = _write_models(
        warehouse,
        lambda name: warehouse.table(f"{_DERIVED_PATH}/{folder}/{name}"),
        summaries,
    )
    dates_by_make = summaries["counts"].selectExpr(
        "category", "make", "scrape_date", "0 AS listings"
    )
    marts = {
        "mart_cars_by_make": cars_by_make(
            summaries["markets"].unionByName(dates_by_make, allowMissingColumns=True)
        ),
        "mart_category_volume": summaries["volume"],
        "mart_price_by_location": price_by_location(summaries["markets"]),
    }
    models = {FACT_TABLE: summaries["counts"]} | _write_models(
        warehouse, warehouse.mart, marts
    )
    _write_freshness_marker(warehouse, folder)
    return models


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, raising `FileNotFoundError` if it is missing or incomplete."""
    if not warehouse.facts.is_ready():
        raise FileNotFoundError(
            f"{warehouse.facts.path} has not been built, or its build was cut short."
        )
    return warehouse.facts.read()


def get_or_build_models(warehouse: Warehouse) -> Models:
    """Return the fact table and the marts, first rebuilding stale marts (e.g. after streaming fact updates)."""
    facts = read_facts(warehouse)
    if _read_freshness_marker(warehouse) == _NOTHING:
        return {FACT_TABLE: facts} | _build_marts(facts, warehouse)
    return {FACT_TABLE: facts} | {name: warehouse.mart(name).read() for name in MARTS}


def describe_models(models: Models) -> DataFrame:
    """Return each model's row count and the number of listings it covers."""
    return union_all(
        model.agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            (sum_or_zero("listing_count") if name in MARTS else F.count("*")).alias(
                "listings_covered"
            ),
        )
        for name, model in models.items()
    )
