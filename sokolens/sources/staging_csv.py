"""CSV staging area, partitioned by date and category, that round-trips arbitrary text unchanged."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.sources import files
from sokolens.sources.snapshots import Run, folder_name, with_snapshot

_RUN_COLUMNS = {"run_date": "date", "run_category": "string"}

_DIALECT = schemas.CSV_QUOTING | {
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class StagingArea:
    """Folders `run_date=<day>/run_category=<category>` of CSV files that each start with the header."""

    spark: SparkSession
    path: str

    def write(self, listings_df: DataFrame, runs: Collection[Run]) -> None:
        """Overwrite each run's partition with its listings, or with a header-only file if it has none."""
        folders = {
            run: f"{self.path}/run_date={run.day}/run_category={run.category}"
            for run in runs
        }
        old_files = {
            run: files.find_data_file(self.spark, folder)
            for run, folder in folders.items()
        }
        output_df = listings_df.select(
            *schemas.LISTING,
            F.col("scrape_date").alias("run_date"),
            folder_name("category").alias("run_category"),
        )
        # Multiline CSV files aren't splittable on read, so rebalance large runs into several files.
        self._overwrite_runs(output_df.hint("rebalance", *_RUN_COLUMNS), header=True)

        def is_empty_run(run: Run) -> bool:
            if old_files[run]:
                return files.exists(self.spark, old_files[run])
            return files.find_data_file(self.spark, folders[run]) is None

        if empty_runs := list(filter(is_empty_run, runs)):
            run_keys = F.arrays_zip(
                F.lit([run.day for run in empty_runs]),
                F.lit([run.category for run in empty_runs]),
            )
            empty_runs_df = self.spark.range(0, 1, 1, 1).select(
                F.inline(run_keys).alias(*_RUN_COLUMNS)
            )
            self._overwrite_runs(
                empty_runs_df.withColumns(
                    {name: F.lit(name) for name in schemas.LISTING}
                ),
                header=False,
            )

    def runs(self) -> list[Run]:
        """List the runs that have staged output."""
        folders = (
            folder.split("/")
            for folder in files.glob_paths(
                self.spark, self.path, "run_date=*/run_category=*"
            )
        )
        return sorted(
            Run(date.fromisoformat(day.partition("=")[2]), category.partition("=")[2])
            for day, category in folders
        )

    def read(self, runs: Collection[Run]) -> DataFrame:
        """Read the typed listings for `runs`, with a `snapshot` column. Empty fields are read as null."""
        day_folders = sorted({f"{self.path}/run_date={run.day}" for run in runs})
        reader = self.spark.read.schema(schemas.ddl(schemas.LISTING | _RUN_COLUMNS))
        staged_df = reader.options(
            header=True, multiLine=True, basePath=self.path, **_DIALECT
        ).csv(day_folders)
        filtered_df = with_snapshot(staged_df).filter(
            F.col("snapshot").isin([run.snapshot for run in runs])
        )
        return filtered_df.select(*schemas.LISTING, "snapshot")

    def _overwrite_runs(self, df: DataFrame, header: bool) -> None:
        writer = df.write.mode("overwrite").partitionBy(*_RUN_COLUMNS)
        writer.options(
            partitionOverwriteMode="dynamic", header=header, emptyValue="", **_DIALECT
        ).csv(self.path)
