"""Expressions that normalize advert URLs and extract their ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokolens import rules

# The site's ids: eight or more hex digits, optionally followed by hyphenated groups of four or more.
_HEX_ID_PATTERN = r"[0-9a-f]{8,}+(?:-[0-9a-f]{4,}+)*+"
_MIN_SEGMENT_LENGTH = 4


def canonical_url(url: Column, origin: str = rules.SITE_ORIGIN) -> Column:
    """Return the absolute URL without its query string; empty unless `url` starts with `/` or `http`."""
    prefix = F.when(url.startswith("/"), origin).when(url.startswith("http"), "")
    return F.coalesce(F.concat(prefix, F.substring_index(url, "?", 1)), F.lit(""))


def extract_hex_id(url: Column) -> Column:
    """Extract the first hexadecimal id from the lowercased URL, or null if absent."""
    return F.regexp_substr(F.lower(url), F.lit(_HEX_ID_PATTERN))


def extract_segment_id(url: Column) -> Column:
    """Return the last path segment if it is long enough to identify an advert, otherwise null."""
    segment = F.substring_index(F.btrim(url, F.lit("/")), "/", -1)
    return F.when(F.length(segment) >= _MIN_SEGMENT_LENGTH, segment)


def url_id(url: Column) -> Column:
    """Extract the advert id from a canonical URL, or null if absent."""
    return F.coalesce(extract_hex_id(url), extract_segment_id(url))
