"""Folder and snapshot naming for runs. A run is one day's crawl of one category."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Run(NamedTuple):
    """One day's crawl of one category. `category` holds the category's folder name."""

    day: date
    category: str

    @property
    def snapshot(self) -> str:
        return f"{self.day}_{self.category}"


def folder_name(category_column: str) -> Column:
    """Convert a category to a folder name that is unique on any file system.

    Plain lowercase names stay readable. Anything else, such as `Cars` or `a/b`, is hashed.
    """
    category = F.col(category_column)
    return F.when(category.rlike(r"\A[a-z][a-z0-9-]{0,39}\z"), category).otherwise(
        F.concat(F.lit("x-"), F.md5(category))
    )


def snapshot_name(date_column: str, folder: Column) -> Column:
    """Build the column expression equivalent to `Run.snapshot`."""
    return F.concat_ws("_", date_column, folder)


def with_snapshot(
    df: DataFrame, date_column: str = "run_date", category_column: str = "run_category"
) -> DataFrame:
    """Add a `snapshot` column identifying each row's run."""
    return df.withColumn(
        "snapshot", snapshot_name(date_column, folder_name(category_column))
    )


def list_runs(runs: DataFrame) -> list[Run]:
    """Collect the distinct `run_date` and `run_category` pairs as sorted runs, one per output folder."""
    return sorted(
        Run(*row)
        for row in runs.select("run_date", folder_name("run_category"))
        .distinct()
        .collect()
    )
