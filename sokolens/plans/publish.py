"""Export the models and publish report datasets from the export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.functions.numbers import sum_or_zero
from sokolens.operators.checks import null_counts, union_all
from sokolens.operators.marts import MARTS
from sokolens.operators.reports import REPORTS, SHARED_AGGREGATES, Report
from sokolens.plans.build import FACT_TABLE, Models
from sokolens.session import materialize, release_materialized, run_concurrently
from sokolens.sources.warehouse import Warehouse

EXPORTED = (FACT_TABLE, *MARTS)


def export_models(models: Models, warehouse: Warehouse) -> Models:
    """Export the fact table and marts, and register each copy as a temp view named after its model.

    Reports read from the export, so they are isolated from a build until its output is exported.
    """
    write_tasks = (
        partial(warehouse.export(name).overwrite, models[name]) for name in EXPORTED
    )
    exported_dfs = run_concurrently(warehouse.spark, write_tasks)
    return _register_views(dict(zip(EXPORTED, exported_dfs)))


def open_export(warehouse: Warehouse) -> Models:
    """Read the latest export and register its datasets as temp views."""
    return _register_views({name: warehouse.export(name).read() for name in EXPORTED})


def _register_views(export: Models) -> Models:
    for name, df in export.items():
        df.createOrReplaceTempView(name)
    return export


def describe_export(export: Models) -> DataFrame:
    """Return row and null counts for each column of each exported dataset."""
    return union_all(
        null_counts(df).select(F.lit(name).alias("dataset"), "*")
        for name, df in export.items()
    )


def publish_reports(export: Models, warehouse: Warehouse) -> dict[Report, DataFrame]:
    """Compute and write every report, overwriting the previous version.

    The export's file listing is fixed when it is opened. If the export is overwritten mid-run, the job
    fails instead of mixing two versions. The fact table is scanned only for the shared aggregates.
    """

    def materialize_aggregate(name: str) -> DataFrame:
        return materialize(SHARED_AGGREGATES[name](export[FACT_TABLE]))

    def publish_report(report: Report) -> DataFrame:
        return warehouse.report(report.page, report.name).overwrite(
            report.compute(sources[report.source])
        )

    aggregates = run_concurrently(
        warehouse.spark,
        (partial(materialize_aggregate, name) for name in SHARED_AGGREGATES),
    )
    sources = {name: export[name] for name in MARTS} | dict(
        zip(SHARED_AGGREGATES, aggregates)
    )
    report_dfs = run_concurrently(
        warehouse.spark, (partial(publish_report, report) for report in REPORTS)
    )
    release_materialized(*aggregates)
    return dict(zip(REPORTS, report_dfs))


def describe_reports(published_reports: dict[Report, DataFrame]) -> DataFrame:
    """Return the row count and number of listings covered for each published report."""
    return union_all(
        df.agg(
            F.lit(report.name).alias("report"),
            F.lit(report.page).alias("page"),
            F.count("*").alias("row_count"),
            sum_or_zero(report.count_column).alias("listings_covered"),
        )
        for report, df in published_reports.items()
    )
