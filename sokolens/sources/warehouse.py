"""Storage layout of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens import schemas
from sokolens.session import new_work_folder
from sokolens.sources.staging_csv import StagingArea
from sokolens.sources.tables import Table


class Warehouse:
    """The tables stored under one root folder.

    Raw rows are partitioned by scrape date and by the `snapshot` (run) that loaded them. A reload can
    then replace whole partitions without reading them, even if a delivery contains rows from another date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.staging = StagingArea(spark, f"{self.root}/staging")
        self.raw = self.table(
            "raw/listings",
            schemas.RAW_LISTING | {"snapshot": "string"},
            "scrape_date",
            "snapshot",
        )
        self.facts = self.table("models/fct_listings", schemas.FACT, "scrape_date")
        self.deliveries = self.run_table("audit/deliveries", schemas.VERDICT)
        self.scrape_losses = self.run_table("audit/scrape_losses", schemas.RUN_LOSSES)
        self.dropped_adverts = self.run_table(
            "audit/dropped_adverts", schemas.DROPPED_ADVERT
        )
        self.imported_records = self.table("raw/imported_records")
        self.refused_files = self.table("audit/refused_files")
        self.staging_checks = self.table("audit/staging_checks")
        self.missing_files = self.table("audit/missing_files")
        self.rejected_requests = self.table("audit/rejected_requests")
        self.quarantine = self.table("audit/quarantine")
        self.check_results = self.table("audit/check_results")
        self.run_summary = self.table("audit/run_summary")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a new folder on the session's shared storage."""
        return cls(spark, new_work_folder(spark))

    def table(
        self, name: str, schema: schemas.Schema | None = None, *partition_by: str
    ) -> Table:
        """Return the table at a path relative to the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def run_table(self, name: str, schema: schemas.Schema) -> Table:
        """Return a table partitioned by run, with the run's name in an added `snapshot` column."""
        return self.table(name, {**schema, "snapshot": "string"}, "snapshot")

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a micro-batch's intermediate result. Batches reuse the folder, so files don't accumulate."""
        return self.table(f"work/{name}").overwrite(df)

    def mart(self, name: str) -> Table:
        """Return a mart table written by the build."""
        return self.table(f"models/{name}")

    def export(self, name: str) -> Table:
        """Return the exported copy of a model, which the reports read."""
        return self.table(f"export/{name}")

    def report(self, page: str, name: str) -> Table:
        """Return the table for a published report dataset."""
        return self.table(f"reports/{page}/{name}")
