"""A narrow index with one row per advert URL, so a batch can locate rows without scanning the full history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.sources.merge import distinct_values, merge_into, read_merged
from sokolens.sources.tables import Table
from sokolens.sources.warehouse import Warehouse

# Hash partitions per index. Each may contain many files. Changing this number invalidates existing indexes.
BUCKETS = 16


def _bucket() -> Column:
    return F.pmod(F.hash("listing_url"), F.lit(BUCKETS))


@dataclass(frozen=True)
class UrlIndex:
    """An index partitioned by URL hash, so a batch reads and rewrites only the buckets it touches."""

    table: Table

    @classmethod
    def named(cls, warehouse: Warehouse, name: str, fields: schemas.Schema) -> UrlIndex:
        """Return the index with the given name and entry fields."""
        return cls(
            warehouse.table(
                f"state/{name}",
                {"listing_url": "string", **fields, "bucket": "int"},
                "bucket",
            )
        )

    def look_up(self, urls_df: DataFrame) -> DataFrame:
        """Left join the index fields onto rows with distinct URLs. The fields are null for new URLs."""
        entries_df = read_merged(self.table, distinct_values(urls_df, _bucket()))
        return urls_df.join(entries_df.drop("bucket"), "listing_url", "left")

    def put(self, entries_df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert index entries by URL. The URLs must be distinct."""

        def upsert_entries(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df.select("listing_url"), "listing_url", "left_anti"
            ).unionByName(updates_df)

        merge_into(
            self.table,
            entries_df.withColumn("bucket", _bucket()),
            upsert_entries,
            batch_id=batch_id,
        )
