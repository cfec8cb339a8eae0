"""Expressions that parse the column layout of a listings CSV file from its header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokolens import schemas

# A field ends at the first unquoted comma or line ending.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_raw_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
    )


def parse_header_layout(header: Column) -> Column:
    """Parse a header line into a layout struct, accepting column names in any order and case.

    `places` holds the 1-based positions of the ten listing columns, with 0 for a missing column.
    `lacking` lists the missing columns, and `ignored` the extra ones in their original spelling.
    For a duplicate column name, the first occurrence is used.
    """
    expected_columns = F.lit(list(schemas.LISTING))
    raw_names = split_raw_fields(F.btrim(header, F.lit("\N{BYTE ORDER MARK}\r")))
    unquoted_names = F.transform(
        raw_names, lambda name: F.regexp_replace(name, r'\A"|"\z|"(")', "$1")
    )

    def build_layout(names: Column) -> Column:
        normalized = F.transform(names, lambda name: F.lower(F.trim(name)))
        return F.struct(
            F.transform(
                expected_columns,
                lambda name: F.array_position(normalized, name).cast("int"),
            ).alias("places"),
            F.array_except(expected_columns, normalized).alias("lacking"),
            F.filter(
                names,
                lambda name: ~F.array_contains(expected_columns, F.lower(F.trim(name))),
            ).alias("ignored"),
        )

    return F.transform(F.array(unquoted_names), build_layout)[0]
