"""Readers for the input tables, using their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sokolens import schemas


@dataclass(frozen=True)
class Inputs:
    """A folder containing each input table as a Parquet file or dataset named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def category_registry(self) -> DataFrame:
        """Read the crawler's registered categories and their first-page URLs."""
        return self._read("category_registry", schemas.CATEGORY)

    def crawl_requests(self) -> DataFrame:
        """Read the page ranges requested for each daily crawl."""
        return self._read("crawl_requests", schemas.CRAWL_REQUEST)

    def page_captures(self) -> DataFrame:
        """Read the stored fetches of the site's list pages."""
        return self._read("page_captures", schemas.PAGE_CAPTURE)

    def adverts(self) -> DataFrame:
        """Read adverts that were decoded upstream and are not yet cleaned."""
        return self._read("adverts", schemas.ADVERT)

    def staging_files(self) -> DataFrame:
        """Read the delivered CSV files, one file per row."""
        return self._read("staging_files", schemas.STAGING_FILE)

    def raw_listings(self) -> DataFrame:
        """Read the history of raw daily snapshots."""
        return self._read("raw_listings", schemas.RAW_LISTING)
