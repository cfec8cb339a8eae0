"""Run data quality checks on the built models and quarantine rows rejected by staging."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.operators.checks import (
    MODEL_EXPECTATIONS,
    check_models,
    failed_check_count,
)
from sokolens.operators.staging import with_staging_outcome
from sokolens.plans.build import (
    FACT_TABLE,
    STAGING_VIEW,
    Models,
    define_staging_view,
    read_facts,
)
from sokolens.session import materialize
from sokolens.sources.tables import Table
from sokolens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised when a data quality check fails. The built tables and check results remain persisted."""


@dataclass(frozen=True)
class CheckReport:
    """Persisted check results, along with the same rows split into passed and failed."""

    results: DataFrame
    passed: list[Row]
    failed: list[Row]

    def raise_for_failures(self) -> None:
        """Raise `ChecksFailed` if any check failed."""
        if self.failed:
            raise ChecksFailed("; ".join(map(_format_failure, self.failed)))


def _format_failure(check: Row) -> str:
    return f"{check.check_name} on {check.model}.{check.column_name} has {check.failures} failures"


def _build_check_report(results_df: DataFrame, table: Table) -> CheckReport:
    stored_df = table.overwrite(results_df.repartition(1))
    rows = stored_df.collect()
    report = CheckReport(
        stored_df,
        [row for row in rows if row.passed],
        [row for row in rows if not row.passed],
    )
    for check in report.failed:
        log.error("Check failed: %s", _format_failure(check))
    return report


def run_checks(
    models: Models, warehouse: Warehouse, staged_df: DataFrame | None = None
) -> CheckReport:
    """Run all checks, write the results and log any failures.

    Right after a build, the fact table has exactly the staging view's rows, so staging checks run against
    it to avoid reshuffling the raw table. If rows may have been loaded since, pass the view as `staged_df`.
    """
    view_df = models[FACT_TABLE] if staged_df is None else staged_df
    return _build_check_report(
        check_models(models | {STAGING_VIEW: view_df}), warehouse.check_results
    )


def _with_row_hash(listings: DataFrame) -> DataFrame:
    """Select the staging check columns and a hash of all ten listing columns that distinguishes null from ""."""
    row_struct = F.struct(*schemas.LISTING).withField(
        "price_kes", F.col("price_kes") + 0.0
    )
    return listings.select(
        *MODEL_EXPECTATIONS[STAGING_VIEW].not_null,
        F.md5(F.to_json(row_struct)).alias("fingerprint"),
    )


def check_staging(warehouse: Warehouse) -> tuple[CheckReport, DataFrame]:
    """Validate the staging view over the current raw table and reconcile it with the fact table.

    Returns the six check results, which are also persisted, and staleness metrics for the facts
    per day and category. Does not modify any model.
    """
    expectations = MODEL_EXPECTATIONS[STAGING_VIEW]
    staged_df = materialize(_with_row_hash(define_staging_view(warehouse.raw.read())))
    report = _build_check_report(
        check_models({STAGING_VIEW: staged_df}, {STAGING_VIEW: expectations}),
        warehouse.staging_checks,
    )

    join_keys = ["scrape_date", "category", "listing_url"]
    facts_df = _with_row_hash(read_facts(warehouse)).select(
        *join_keys, F.col("fingerprint").alias("built")
    )
    by_snapshot = staged_df.join(facts_df, join_keys, "full").groupBy(
        "scrape_date", "category"
    )
    return report, by_snapshot.agg(
        F.count("fingerprint").alias("staged_rows"),
        F.count("built").alias("fact_rows"),
        F.expr("count_if(built IS NULL) AS unbuilt_rows"),
        F.expr("count_if(fingerprint IS NULL) AS orphan_rows"),
        F.expr("count_if(fingerprint != built) AS changed_rows"),
        F.expr("bool_or(NOT fingerprint <=> built) AS stale"),
        failed_check_count(expectations, F.isnotnull("fingerprint")).alias(
            "failed_checks"
        ),
    )


def quarantine_rejects(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine the raw rows that staging rejects, with the reason, and return daily row counts by outcome.

    The kept count is the daily total minus the rejects, which avoids ranking the table again.
    """
    rejected_df = warehouse.quarantine.overwrite(
        with_staging_outcome(raw_df).filter("outcome != 'kept'")
    )
    deltas_df = (
        raw_df.selectExpr("scrape_date", "'kept' AS outcome", "1 AS change")
        .union(rejected_df.selectExpr("scrape_date", "'kept'", "-1"))
        .union(rejected_df.selectExpr("scrape_date", "outcome", "1"))
    )
    return (
        deltas_df.groupBy("scrape_date", "outcome")
        .agg(F.sum("change").alias("row_count"))
        .filter("row_count > 0")
    )
