"""Extract each page's main text by diffing it against the distinct same-host pages with the nearest URLs.

Pages are sorted by host and path and range-partitioned evenly, so a large host is spread over many tasks.
Each page is parsed once and shuffled once in compressed form, and a task holds only one host's pages from
its partition in memory at a time.

The search for a page's reference pages skips any number of duplicates and empty pages. To support this, each
partition receives the nearest distinct pages outside its boundaries, however many partitions away they are.
If those aren't enough for a page, its reference pages are looked up in all partitions of its host.
"""

from __future__ import annotations

import functools
import pickle
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from itertools import chain, groupby, islice, zip_longest
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sokolens.llm.html_lines import parse_page
from sokolens.llm.page_difference import PageFingerprint, extract_unique_text
from sokolens.session import ship_package

NEIGHBOUR_COUNT = 4
PAGES_PER_BATCH = 256

# Group 1 captures the host and group 2 the path and query. Scheme, user, port and fragment are ignored.
URL_PARTS_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^#]*)"
KEY_SEPARATOR = "\x00"

# Number of distinct candidate pages cached on each side. This speeds up the search but doesn't limit it.
MAX_CANDIDATE_PAGES = 2 * NEIGHBOUR_COUNT

# Slice steps for scanning a partition: 1 finds the reference pages before each page, -1 those after it.
SCAN_DIRECTIONS = (1, -1)

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
ROUTED_SCHEMA = pa.schema(
    {"part": pa.int32(), "key": pa.string()}
    | _PAGE_FIELDS
    | {"outline": pa.binary(), "parsed": pa.binary()}
)
EXTRACTED_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {
        "text": pa.string(),
        "n_chars": pa.int64(),
        "neighbour_ids": pa.list_(pa.int64()),
    }
)


class _PageEntry(NamedTuple):
    key: str
    page_id: int | None
    url: str | None
    outline: PageFingerprint
    parsed: bytes


def _sort_key() -> Column:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return F.concat_ws(
        KEY_SEPARATOR, F.lower(host), path, F.col("page_id").cast("string")
    ).alias("key")


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, PAGES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), PAGES_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, PAGES_PER_BATCH).columns
                )
            )


def _extract_host(key: str) -> str:
    return key.partition(KEY_SEPARATOR)[0]


def _compute_range_boundaries(keys: DataFrame) -> list[str]:
    """Range-partition the keys and return the minimum key of every partition except the first."""
    # Set the partition count explicitly, or Spark would coalesce partitions by key size rather than page size.
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = keys.repartitionByRange(num_partitions, "key").withColumn(
        "part", F.spark_partition_id()
    )
    return sorted(
        min_key
        for _, min_key in partitioned.groupBy("part").agg(F.min("key")).collect()
    )[1:]


def _parse_and_route(
    batches: Iterable[pa.RecordBatch], cuts: Broadcast
) -> Iterator[pa.RecordBatch]:
    def iter_routed_rows() -> Iterator[tuple]:
        for page_id, url, key, html in _iter_rows(batches):
            page = parse_page(html)
            fingerprint = pickle.dumps(tuple(PageFingerprint.of(page)))
            parsed = zlib.compress(pickle.dumps(page))
            yield bisect_right(cuts.value, key), key, page_id, url, fingerprint, parsed

    return _to_record_batches(iter_routed_rows(), ROUTED_SCHEMA)


def _group_pages_by_host(
    rows: Iterable[tuple], hosts: Container[str] | None = None
) -> Iterator[tuple[int, str, list[_PageEntry]]]:
    """Group sorted pages by partition and host, optionally keeping only the given hosts."""
    for (partition_id, host), host_rows in groupby(
        rows, lambda row: (row[0], _extract_host(row[1]))
    ):
        if hosts is None or host in hosts:
            yield partition_id, host, [
                _PageEntry(*ids, PageFingerprint(*pickle.loads(fingerprint)), page)
                for _, *ids, fingerprint, page in host_rows
            ]


def _article_key(fingerprint: PageFingerprint | None) -> tuple | None:
    """Return a key identifying the page's article. Pages with equal keys accept the same reference pages."""
    return fingerprint and (fingerprint.titles, fingerprint.digest)


def _take_distinct_pages(
    entries: Iterable[_PageEntry], target: PageFingerprint | None
) -> list[_PageEntry]:
    """Return the first `NEIGHBOUR_COUNT` distinct reference pages for `target`.

    Without a target, return the first `MAX_CANDIDATE_PAGES` distinct non-empty pages.
    """
    selected: list[_PageEntry] = []
    for entry in entries:
        is_usable = target.has_witness(entry.outline) if target else entry.outline.lines
        if is_usable and not any(
            entry.outline.is_copy(other.outline) for other in selected
        ):
            selected.append(entry)
            if len(selected) == (NEIGHBOUR_COUNT if target else MAX_CANDIDATE_PAGES):
                break
    return selected


def _find_cross_partition_neighbours(
    pages_rdd: RDD, targets_by_host: dict[str, list[PageFingerprint | None]]
) -> dict[tuple, list[_PageEntry]]:
    """Find the nearest pages outside each partition for every target, as selected by `_take_distinct_pages`.

    The result is keyed by (host, article key, scan direction, partition id).
    """
    broadcast_targets = pages_rdd.context.broadcast(targets_by_host)

    def iter_boundary_pages(rows: Iterable[tuple]) -> Iterator[tuple]:
        for partition_id, host, entries in _group_pages_by_host(
            rows, broadcast_targets.value
        ):
            for target in broadcast_targets.value[host]:
                for direction in SCAN_DIRECTIONS:
                    boundary_pages = [
                        entry._replace(parsed=b"")
                        for entry in _take_distinct_pages(entries[::-direction], target)
                    ]
                    yield (
                        host,
                        _article_key(target),
                        direction,
                    ), partition_id * direction, target, boundary_pages

    neighbours, nearest_seen = {}, defaultdict(list)
    for search_key, scan_order, target, boundary_pages in sorted(
        pages_rdd.mapPartitions(iter_boundary_pages).collect(), key=lambda row: row[1]
    ):
        neighbours[(*search_key, abs(scan_order))] = nearest_seen[search_key]
        nearest_seen[search_key] = _take_distinct_pages(
            boundary_pages + nearest_seen[search_key], target
        )
    return neighbours


def _scan_reference_pages(
    partition_id: int,
    host: str,
    entries: list[_PageEntry],
    direction: int,
    beyond: dict,
) -> list[list[_PageEntry]]:
    """Return each page's reference pages for one scan direction, nearest first."""
    boundary_pages = beyond.get((host, None, direction, partition_id), [])
    seen: list[_PageEntry] = []
    references = []
    for entry in entries[::direction]:
        if not (host and entry.outline.lines):
            references.append([])
            continue
        cross_partition_pages = beyond.get(
            (host, _article_key(entry.outline), direction, partition_id), boundary_pages
        )
        references.append(
            _take_distinct_pages(
                chain(reversed(seen), cross_partition_pages), entry.outline
            )
        )
        # Replace recent duplicates with this page, so later searches skip a run of duplicates in one step.
        seen[-MAX_CANDIDATE_PAGES:] = [
            *(
                other
                for other in seen[-MAX_CANDIDATE_PAGES:]
                if not entry.outline.is_copy(other.outline)
            ),
            entry,
        ]
    return references[::direction]


def _broadcast_boundary_pages(pages_rdd: RDD, cuts: list[str]) -> Broadcast:
    """Broadcast the pages each partition needs from other partitions, keyed as in `_find_cross_partition_neighbours`."""
    boundary_hosts = set(map(_extract_host, cuts)) - {""}
    boundary_pages = pages_rdd.context.broadcast(
        _find_cross_partition_neighbours(
            pages_rdd, {host: [None] for host in boundary_hosts}
        )
    )

    def find_unresolved_pages(rows: Iterable[tuple]) -> Iterable[tuple]:
        unresolved = {}
        for partition_id, host, entries in _group_pages_by_host(rows, boundary_hosts):
            # A shorter candidate list means the host has no more distinct pages on that side.
            for direction in (
                direction
                for direction in SCAN_DIRECTIONS
                if len(boundary_pages.value[host, None, direction, partition_id])
                == MAX_CANDIDATE_PAGES
            ):
                for entry, references in zip(
                    entries,
                    _scan_reference_pages(
                        partition_id, host, entries, direction, boundary_pages.value
                    ),
                ):
                    if entry.outline.lines and len(references) < NEIGHBOUR_COUNT:
                        unresolved[host, _article_key(entry.outline)] = entry.outline
        return unresolved.items()

    targets_by_host = defaultdict(list)
    for (host, _), target in (
        pages_rdd.mapPartitions(find_unresolved_pages).collectAsMap().items()
    ):
        targets_by_host[host].append(target)
    return (
        pages_rdd.context.broadcast(
            boundary_pages.value
            | _find_cross_partition_neighbours(pages_rdd, targets_by_host)
        )
        if targets_by_host
        else boundary_pages
    )


def _extract_articles(rows: Iterable[tuple], beyond: Broadcast) -> Iterator[tuple]:
    """Diff each page against the reference pages with the longest common path prefix, breaking ties by proximity."""
    for partition_id, host, entries in _group_pages_by_host(rows):
        for entry, *references_by_direction in zip(
            entries,
            *(
                _scan_reference_pages(
                    partition_id, host, entries, direction, beyond.value
                )
                for direction in SCAN_DIRECTIONS
            ),
        ):
            candidates = [
                other
                for pair in zip_longest(*references_by_direction)
                for other in pair
                if other
            ]
            candidates.sort(
                key=lambda other: -len(commonprefix([entry.key, other.key]))
            )
            neighbours = _take_distinct_pages(candidates, entry.outline)
            page = pickle.loads(zlib.decompress(entry.parsed))
            text = extract_unique_text(
                page, entry.outline, [other.outline for other in neighbours]
            )
            yield entry.page_id, entry.url, text, len(text), [
                other.page_id for other in neighbours
            ]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from each row of `page_id`, `url` and `html`, as newline-separated blocks.

    Returns `page_id`, `url`, `text`, its length `n_chars`, and the `neighbour_ids` of the reference pages:
    the `NEIGHBOUR_COUNT` nearest pages with a different article, or all of them if the host has fewer.
    Empty pages are never used as references, and only the nearest of a set of duplicates is used.

    Null or empty HTML produces empty text, and pages are never truncated. If a page is the only one on its
    host, or its URL is null or has no host, extraction relies on its markup alone. Pages with equal paths
    are ordered by id, compared as strings. Duplicate pages don't remove each other's article, so every
    duplicate row gets its text. A null `page_id` stays null, and empty input returns no rows.
    """
    spark = pages.sparkSession
    ship_package(spark)
    typed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    boundaries = spark.sparkContext.broadcast(
        _compute_range_boundaries(typed_pages.select(_sort_key()))
    )
    # Use an RDD so that every pass reuses the same shuffle output instead of parsing the pages again.
    pages_rdd = (
        typed_pages.select("page_id", "url", _sort_key(), "html")
        .mapInArrow(
            functools.partial(_parse_and_route, cuts=boundaries),
            from_arrow_schema(ROUTED_SCHEMA),
        )
        .repartitionById(len(boundaries.value) + 1, "part")
        .sortWithinPartitions("part", "key", "url", "parsed")
        .rdd
    )
    extracted = pages_rdd.mapPartitions(
        functools.partial(
            _extract_articles,
            beyond=_broadcast_boundary_pages(pages_rdd, boundaries.value),
        )
    )
    return spark.createDataFrame(
        extracted, from_arrow_schema(EXTRACTED_SCHEMA), verifySchema=False
    )
