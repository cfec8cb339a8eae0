"""The daily pipeline: load captured pages or delivered CSV files, refresh and check the marts, and write a summary."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.numbers import sum_or_zero
from sokolens.operators import deliveries
from sokolens.operators.quantiles import listings_per_row
from sokolens.plans.build import FACT_TABLE, Models, define_staging_view, refresh_models
from sokolens.plans.crawl import scrape_to_staging
from sokolens.plans.load import (
    load_deliveries,
    replace_crawled_snapshots,
    snapshot_days,
    start_raw_table,
)
from sokolens.plans.quality import CheckReport, run_checks
from sokolens.sources.snapshots import Run
from sokolens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """A run's data quality results and summary. Call `checks.raise_for_failures()` to fail on a failed check."""

    checks: CheckReport
    summary: DataFrame


def run_from_captures(
    captures: DataFrame,
    warehouse: Warehouse,
    history: DataFrame | None = None,
    days: Collection[date] = (),
    categories: Collection[str] = (),
    origin: str = rules.SITE_ORIGIN,
) -> RunResult:
    """Scrape, load, build, check and summarise the crawls in `captures`.

    `history` seeds the raw table of a new warehouse. `days` and `categories` filter the captures to process.
    """
    start_raw_table(warehouse, history)
    runs = scrape_to_staging(captures, warehouse, days, categories, origin)
    result = apply_crawls(warehouse, runs, warehouse.staging.read(runs))
    define_staging_view(warehouse.raw.read())
    return result


def apply_crawls(
    warehouse: Warehouse, runs: Collection[Run], listings: DataFrame
) -> RunResult:
    """Overwrite the snapshots of `runs` with `listings`, then refresh the models, run checks and summarise."""
    days = {run.day for run in runs} | snapshot_days(
        warehouse, [run.snapshot for run in runs]
    )
    row_counts = replace_crawled_snapshots(warehouse, runs, listings)
    loaded = dict.fromkeys([*(run.category for run in runs), "total"], 0)
    for run in runs:
        loaded[run.category] += row_counts[run.snapshot]
        loaded["total"] += row_counts[run.snapshot]
    return _check_and_summarise(refresh_models(warehouse, days), loaded, warehouse)


def run_from_deliveries(
    files: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    history: DataFrame | None = None,
) -> RunResult:
    """Load delivered files, then build, check and summarise. Loaded row counts cover only the latest day."""
    load_result = load_deliveries(files, warehouse, history)
    delivery_statuses = load_result.verdicts
    latest_day = delivery_statuses.agg(F.max("run_date")).first()[0]
    counts = deliveries.load_counts(
        expected=deliveries.expected_runs(
            delivery_statuses.filter(F.col("run_date") == latest_day), registry
        ),
        loaded=deliveries.loaded_deliveries(delivery_statuses),
        stored=warehouse.raw.read([latest_day]),
    )
    loaded = dict(counts.select("category", "loaded_rows").collect())
    return _check_and_summarise(
        refresh_models(warehouse, load_result.days), loaded, warehouse
    )


def _check_and_summarise(
    models: Models, loaded: Mapping[str, int], warehouse: Warehouse
) -> RunResult:
    checks = run_checks(models, warehouse)
    facts = models[FACT_TABLE]
    metrics = {
        f"loaded_{category}": row_count
        for category, row_count in sorted(loaded.items())
    } | {
        "fact_rows": facts.agg(sum_or_zero(listings_per_row(facts))).first()[0],
        "checks_passed": len(checks.passed),
        "checks_failed": len(checks.failed),
    }
    log.info("Run summary: %s", metrics)
    metrics_map = F.map_from_arrays(
        F.lit(list(metrics)), F.lit(list(metrics.values())).cast("array<bigint>")
    )
    summary = warehouse.spark.range(0, 1, 1, 1).select(
        F.explode(metrics_map).alias("metric", "metric_value")
    )
    return RunResult(checks, warehouse.run_summary.overwrite(summary))
