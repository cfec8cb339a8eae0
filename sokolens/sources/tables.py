"""Plain Parquet tables with full and per-partition overwrites. Each assumes a single writer at a time."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.session import run_concurrently
from sokolens.sources import files

# Strings that rarely repeat within a day. Parquet would build a dictionary per column and file, only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "listing_id",
    "listing_url",
    "description_snippet",
    *(
        f"adverts.list.element.{name}"
        for name in ("guid", "slug", "url", "short_description", "description")
    ),
)
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}


@dataclass(frozen=True)
class Table:
    """A table stored as a folder of Parquet files.

    A partitioned table needs a declared schema, including partition columns, because it has no files
    while it is empty. Its partition values must be dates or plain names.
    """

    spark: SparkSession
    path: str
    schema: schemas.Schema | None = None
    partition_by: tuple[str, ...] = ()

    def is_ready(self) -> bool:
        """Return whether the initial full write has completed."""
        return files.exists(self.spark, f"{self.path}/_READY")

    def mark_ready(self) -> None:
        """Mark the table as complete, creating an empty table if it doesn't exist."""
        files.write_marker(self.spark, f"{self.path}/_READY")

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read all rows, or only those with the given values of the first partition column.

        Only the requested partitions are listed. A missing table with a declared schema reads as empty.
        """
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            folders = files.glob_paths(
                self.spark,
                self.path,
                f"{self.partition_by[0]}={files.glob_any_of(partitions)}",
            )
            paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(schemas.ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.schema)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return a DataFrame that reads it back."""
        self._write(df, "static")
        self.mark_ready()
        return (
            self.read()
            if self.schema
            else self.spark.read.schema(df.schema).parquet(self.path)
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others untouched."""
        self._write(df, "dynamic")

    def partitions(self) -> list[str]:
        """List the existing values of the first partition column in sorted order."""
        folders = files.glob_paths(self.spark, self.path, f"{self.partition_by[0]}=*")
        return sorted(folder.partition("=")[2] for folder in folders)

    def partitions_where(
        self, column: str, values: Collection[object]
    ) -> list[dict[str, str]]:
        """List the existing partitions whose `column` is in `values`, as mappings of column name to value."""
        folders = files.glob_paths(
            self.spark, self.path, self._folder_pattern(column, values)
        )
        return [
            dict(level.split("=", 1) for level in folder.split("/"))
            for folder in sorted(folders)
        ]

    def replace_where(
        self, column: str, values: Collection[object], df: DataFrame
    ) -> None:
        """Replace all partitions whose `column` is in `values` with the rows of `df`.

        A dynamic overwrite skips partitions that receive no rows. These stale partitions are detected by
        checking whether one of their old files still exists, and are then truncated concurrently.
        """
        folders = files.glob_paths(
            self.spark, self.path, self._folder_pattern(column, values)
        )
        old_files = [
            files.find_data_file(self.spark, f"{self.path}/{folder}")
            for folder in folders
        ]
        self.overwrite_partitions(df)

        def truncate_partition(folder: str) -> None:
            self._no_rows().drop(*self.partition_by).write.mode("overwrite").parquet(
                folder
            )

        stale_folders = [
            path.rpartition("/")[0]
            for path in old_files
            if path and files.exists(self.spark, path)
        ]
        run_concurrently(
            self.spark,
            (partial(truncate_partition, folder) for folder in stale_folders),
        )

    def _folder_pattern(self, column: str, values: Collection[object]) -> str:
        return "/".join(
            f"{name}={files.glob_any_of(values) if name == column else '*'}"
            for name in self.partition_by
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            *(
                F.lit(None).cast(sql_type).alias(name)
                for name, sql_type in self.schema.items()
            )
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        if self.schema:
            df = df.select(*self.schema)
        if self.partition_by:
            # Rebalance to write small partitions as single files and split large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        if {"scrape_date", "snapshot"} & set(self.partition_by):
            writer = writer.options(**_NO_DICTIONARY_OPTIONS)
        writer.parquet(self.path, partitionBy=list(self.partition_by))
