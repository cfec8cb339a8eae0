"""Tests for payload extraction and decoding. The malformed pages are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.operators import payloads
from sokolens.operators.pages import decode_pages, page_listings, store_decoded_pages
from sokolens.queries.crawl import extract_payloads, resolve_adverts
from sokolens.session import materialize
from tests.compare import assert_same_rows
from tests.plain_pages import parse_adverts, extract_payload
from tests.samples import make_capture, day, make_df, page, make_page_html

VALID_PAYLOAD = '[{"adverts_list": 1}, "<b>"] '


def extract_page_payloads(spark, pages):
    captures = [make_capture(html, capture_id=i) for i, html in enumerate(pages)]
    return payloads.extract_payloads(make_df(spark, schemas.PAGE_CAPTURE, captures))


def decode_adverts(spark, *slots):
    """Build a payload with `slots` starting at index 40 and return its decoded adverts."""
    return (
        payloads.resolve_adverts(
            extract_page_payloads(spark, [page(*slots, padded=True)])
        )
        .orderBy("slot")
        .collect()
    )


def test_decoded_sample_pages_match_python_reference(spark, data_dir):
    captures = pq.read_table(f"{data_dir}/page_captures.parquet").to_pylist()
    expected_payloads = [
        (row["capture_id"], extract_payload(row["html"])) for row in captures
    ]
    assert_same_rows(
        extract_payloads(spark, data_dir).drop("slot_count"),
        [row for row in expected_payloads if row[1]],
    )
    expected_adverts = [
        (row["capture_id"], *advert.values())
        for row in captures
        for advert in parse_adverts(row["html"])
    ]
    assert_same_rows(resolve_adverts(spark, data_dir), expected_adverts)


def test_page_is_parsed_into_clean_listing(spark):
    advert = {
        "guid": 41,
        "slug": 17,
        "title": 42,
        "price_obj": 43,
        "region_name": 46,
        "url": 47,
        "attrs": 48,
    }
    slots = [
        "g-1",
        " Toyota Vitz 2015 ",
        ["Reactive", 44],
        {"value": 45},
        650_000,
        "Kilimani",
        "/cars/vitz-1?pos=3",
    ]
    html = page(
        advert | {"description": "One owner"},
        *slots,
        [49],
        {"value": 50},
        "Used",
        padded=True,
    )
    (listing,) = page_listings(
        decode_pages(make_df(spark, schemas.PAGE_CAPTURE, [make_capture(html)]))
    ).collect()
    assert listing.asDict() == {
        "listing_id": "g-1",
        "title": "Toyota Vitz 2015",
        "price_kes": 650_000.0,
        "location": "Nairobi",
        "category": "cars",
        "condition": "Used",
        "listing_url": "https://market.example/cars/vitz-1",
        "description_snippet": "One owner",
        "scraped_at": "2024-03-04T06:00:00+00:00",
        "scrape_date": day(1),
    }


def test_payload_is_extracted_from_first_valid_script(spark):
    script = f"<script>{VALID_PAYLOAD}</script>"
    pages = [
        script,
        f"<SCRIPT data-x='>' id=\"a>b\">{VALID_PAYLOAD}</SCRIPT >",
        f'<script>["adverts_list",</script>{script}',
        f'<!-- <script>["adverts_list"]</script> -->{script}',
        f'<script>var start = "<!--";</script>{script}<!-- -->',
        f'<scripture>["adverts_list"]</scripture>{script}<script>["adverts_list"]</script>',
        "<p>" * 200_000 + script,
    ]
    assert_same_rows(
        extract_page_payloads(spark, pages),
        [(i, VALID_PAYLOAD, 2) for i in range(len(pages))],
    )


def test_malformed_pages_yield_no_payload(spark):
    scripts = [
        " " + VALID_PAYLOAD,
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + ',"seal":0}',
        '{"adverts_list": 1}',
        '["ADVERTS_LIST"]',
        "['adverts_list']",
        '["adverts_list",]',
        '["adverts_list", NaN]',
        '["adverts_list", {"a": [NaN]}]',
        '["adverts_list", "raw\ttab"]',
        '["adverts_list", ' + "[" * 50_000,
    ]
    pages = [
        None,
        "",
        f"<script>{VALID_PAYLOAD}",
        f"<!-- <script>{VALID_PAYLOAD}</script>",
        "<script>" * 50_000,
        "<script " * 50_000,
    ]
    assert (
        extract_page_payloads(
            spark, pages + [f"<script>{text}</script>" for text in scripts]
        ).collect()
        == []
    )


def test_only_top_level_objects_with_guid_and_title_are_adverts(spark):
    payload = (
        r'["adverts_list", {"guid": null, "title": null}, {"guid": 1}, {"GUID": 1, "title": 1},'
        r' [{"guid": 1, "title": 1}], "{\"guid\":1,\"title\":1}", {"guid": 1, "title": 1, "x": 1, "x": 2}]'
    )
    payloads_df = extract_page_payloads(spark, [f"<script>{payload}</script>"])
    assert_same_rows(
        payloads.explode_adverts(payloads_df), [(0, 1, 1, 2), (0, 6, 2, 3)]
    )
    assert_same_rows(payloads.resolve_adverts(payloads_df).select("slot"), [(1,), (6,)])


def test_sentinels_apply_to_references_but_not_to_slot_values(spark):
    (advert,) = decode_adverts(
        spark, {"guid": 41, "slug": 17, "title": 12, "url": 32, "region_name": 11}, 12
    )
    assert (advert.guid, advert.slug, advert.title, advert.url, advert.region_name) == (
        "12",
        None,
        None,
        None,
        "decoy",
    )


def test_non_reference_values_are_decoded_as_literals(spark):
    nested_fields = {
        "price_obj": {"value": 17, "view": 3},
        "attrs": [5, {"value": "New"}, {}],
    }
    inline_advert = {"guid": -1, "slug": 9999, "title": True} | nested_fields
    (advert,) = decode_adverts(spark, inline_advert)
    assert (advert.guid, advert.slug, advert.title) == ("-1", "9999", None)
    assert (advert.price_value, advert.price_view, advert.attr_values) == (
        "17",
        None,
        ["New", None],
    )


def test_numbers_are_formatted_without_scientific_notation(spark):
    (advert,) = decode_adverts(
        spark,
        {"guid": 1e21, "slug": 10**30, "title": 2.5, "price_obj": 41},
        {"value": 42},
        104999.75,
    )
    assert (advert.guid, advert.slug, advert.title, advert.price_value) == (
        str(10**21),
        str(10**30),
        None,
        "104999.75",
    )


def test_deeply_nested_wrappers_are_unwrapped(spark):
    tags = ["ShallowReactive", "Reactive", "Ref", "ShallowRef", "Raw"] * 1000
    wrappers = [[tag, 43 + depth, 40] for depth, tag in enumerate(tags)]
    (advert,) = decode_adverts(
        spark, {"guid": 41, "title": 42}, ["Ref"], *wrappers, "At the bottom"
    )
    assert (advert.guid, advert.title) == (None, "At the bottom")


def test_circular_reference_drops_only_affected_adverts(spark):
    adverts = decode_adverts(
        spark,
        {"value": 1, "again": 41},
        ["Ref", 40],
        {"guid": "first", "title": "t", "price_obj": 40},
        {"guid": "sound", "title": "t", "unused": 40},
        {"guid": "second", "title": 41},
    )
    assert [advert.guid for advert in adverts] == ["sound"]


def test_unpaired_surrogate_does_not_fail_job(spark):
    (advert,) = decode_adverts(spark, {"guid": "g", "title": "cut off " + chr(0xD83D)})
    assert advert.title == "cut off ?"


def test_worker_keeps_few_decoded_pages_in_memory_for_large_batches(spark, monkeypatch):
    class InstanceCountingAdvert(dict):
        alive = 0

        def __init__(self, fields):
            InstanceCountingAdvert.alive += 1
            super().__init__(
                guid=fields["guid"], title=str(InstanceCountingAdvert.alive)
            )

        def __or__(self, other):
            self.update(other)
            return self

        def __del__(self):
            InstanceCountingAdvert.alive -= 1

    monkeypatch.setattr(payloads.payload_graph, "_typed_advert", InstanceCountingAdvert)
    payload_col = F.format_string(
        f'[{{"guid": "%d", "title": "{"x" * 2000}"}}]', "id"
    ).alias("payload")
    payloads_df = spark.range(0, 3000, 1, 1).select(
        F.col("id").alias("capture_id"), payload_col
    )
    adverts = payloads.resolve_adverts(payloads_df).collect()
    assert [(row.capture_id, row.guid) for row in adverts] == [
        (i, str(i)) for i in range(3000)
    ]
    assert max(int(row.title) for row in adverts) < 300


def test_store_decoded_pages_limits_arrow_batch_size(spark):
    @F.arrow_udf("bigint")
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    sizes_df = spark.range(0, 2000, 1, 1).select(
        get_batch_bytes(F.rpad("id", 10_000, "x")).alias("size")
    )
    captures_df = make_df(
        spark, schemas.PAGE_CAPTURE, [make_capture(make_page_html("a"))]
    )
    stored_df = store_decoded_pages(captures_df, lambda _: materialize(sizes_df))
    assert stored_df.agg(F.max("size")).first()[0] < 3_000_000


def test_adverts_are_counted_when_payload_decoding_fails(spark, monkeypatch):
    failed_result = payloads.decode_payload("[")
    monkeypatch.setattr(payloads, "decode_payload", lambda _: failed_result)
    captures = [
        make_capture(page({"guid": "a", "title": "A"})),
        make_capture("Blocked", page_num=2),
    ]
    pages = (
        decode_pages(make_df(spark, schemas.PAGE_CAPTURE, captures))
        .orderBy("page_num")
        .collect()
    )
    assert [(row.slots, row.adverts) for row in pages] == [([1], []), (None, [])]
