"""Factories for small input tables. All adverts, IDs and pages are synthetic test data."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sokolens import schemas

ORIGIN = "https://market.example"

_ids = count(10**9)


def day(day_number: int) -> date:
    """Return the date for a test day number, where day 1 is Monday, 4 March 2024."""
    return date(2024, 3, 3) + timedelta(days=day_number)


def make_timestamp(day_number: int, hour: float = 6) -> datetime:
    return datetime(2024, 3, 3, tzinfo=timezone.utc) + timedelta(
        days=day_number, hours=hour
    )


def make_arrow_table(schema: schemas.Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.ddl(schema)))
    )


def make_df(spark: SparkSession, schema: schemas.Schema, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_single_column_df(
    spark: SparkSession, values, sql_type: str = "string"
) -> DataFrame:
    """Build a DataFrame with a single `value` column, preserving input order."""
    return make_df(spark, {"value": sql_type}, [{"value": value} for value in values])


def raw(name: str = "a", on: int = 1, **values) -> dict:
    """Build a raw listing with ID `name`, scraped on day `on`."""
    return {
        "listing_id": name,
        "title": "Toyota Vitz 2015",
        "price_kes": 650_000.0,
        "location": "Nairobi",
        "category": "cars",
        "condition": "Used",
        "listing_url": f"{ORIGIN}/{name}",
        "description_snippet": "One owner.",
        "scraped_at": make_timestamp(on).isoformat(),
        "scrape_date": day(on),
        "loaded_at": make_timestamp(on, 7),
    } | values


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, schemas.RAW_LISTING, rows)


def make_advert(**values) -> dict:
    """Build a decoded advert row in its storage format."""
    metadata = {
        "advert_row_id": next(_ids),
        "category": "cars",
        "page_num": 1,
        "slot": 1,
        "fetched_at": make_timestamp(1),
    }
    return metadata | {"title": "Toyota Vitz 2015"} | values


def page(*slots, padded: bool = False) -> str:
    """Build an HTML page whose payload contains `slots` starting at index 1, or at index 40 if `padded`."""
    padding = ["decoy"] * 39 if padded else []
    return f"<html><script>{json.dumps([{'adverts_list': []}, *padding, *slots])}</script></html>"


def make_page_html(*names: str, price: int = 650_000) -> str:
    """Build an HTML page with one advert per name."""
    return page(
        *(
            {
                "guid": name,
                "title": f"Toyota {name}",
                "url": f"/{name}",
                "price_obj": {"value": price},
            }
            for name in names
        )
    )


def make_capture(html: str | None, on: int = 1, hour: float = 6, **values) -> dict:
    return {
        "capture_id": next(_ids),
        "category": "cars",
        "page_num": 1,
        "url": f"{ORIGIN}/motors",
        "fetch_method": "http",
        "html": html,
        "fetched_at": make_timestamp(on, hour),
        "landed_at": make_timestamp(on, hour),
    } | values


def csv_text(rows: list[dict], columns=tuple(schemas.LISTING)) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [columns, *([row[name] for name in columns] for row in rows)]
    )
    return buffer.getvalue()


def make_staging_file(rows: list[dict] | None, on: int = 1, **values) -> dict:
    """Build a staging file record containing `rows` as CSV. Pass `None` to represent a missing file."""
    return {
        "file_id": next(_ids),
        "run_date": day(on),
        "run_category": "cars",
        "attempt": 1,
        "csv_text": None if rows is None else csv_text(rows),
        "landed_at": make_timestamp(on, 7),
    } | values
