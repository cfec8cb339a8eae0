"""Schemas for the input and listing tables, as mappings of column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

LISTING = {
    "listing_id": "string",
    "title": "string",
    "price_kes": "double",
    "location": "string",
    "category": "string",
    "condition": "string",
    "listing_url": "string",
    "description_snippet": "string",
    "scraped_at": "string",
    "scrape_date": "date",
}

RAW_LISTING = LISTING | {"loaded_at": "timestamp"}

FACT = LISTING | {"price_category": "string"}

PAGE_CAPTURE = {
    "capture_id": "bigint",
    "category": "string",
    "page_num": "int",
    "url": "string",
    "fetch_method": "string",
    "html": "string",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
}

CRAWL_REQUEST = {
    "request_id": "bigint",
    "run_date": "date",
    "category": "string",
    "first_page": "int",
    "page_count": "int",
}

ADVERT = {
    "advert_row_id": "bigint",
    "category": "string",
    "page_num": "int",
    "slot": "int",
    "fetched_at": "timestamp",
    "guid": "string",
    "slug": "string",
    "title": "string",
    "url": "string",
    "price_obj": "struct<value:string, view:string>",
    "region_name": "string",
    "region_parent_name": "string",
    "attrs": "array<struct<name:string, value:string>>",
    "short_description": "string",
    "description": "string",
}

STAGING_FILE = {
    "file_id": "bigint",
    "run_date": "date",
    "run_category": "string",
    "attempt": "int",
    "csv_text": "string",
    "landed_at": "timestamp",
}

VERDICT = {
    "run_date": "date",
    "run_category": "string",
    "attempt": "int",
    "files": "bigint",
    "missing_files": "bigint",
    "records": "bigint",
    "invalid_records": "bigint",
    "status": "string",
}

DROPPED_ADVERT = {
    "scrape_date": "date",
    "category": "string",
    "page_num": "int",
    "capture_id": "bigint",
    "slot": "int",
    "reason": "string",
}

RUN_LOSSES = {
    "scrape_date": "date",
    "category": "string",
    "pages": "bigint",
    "unfetched_pages": "bigint",
    "pages_without_payload": "bigint",
    "found_count": "bigint",
    "undecodable_count": "bigint",
    "untitled_count": "bigint",
    "repeated_count": "bigint",
    "kept_count": "bigint",
}

CATEGORY = {"category": "string", "base_url": "string"}

# Standard CSV quoting: quotes are escaped by doubling and no other character is special. By default
# Spark escapes with a backslash and drops some NUL characters.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
