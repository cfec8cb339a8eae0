"""Edge-case rows for every input table. All rows, including the corrupted text, are synthetic test data."""

from __future__ import annotations

from tests.samples import (
    make_advert,
    make_capture,
    day,
    make_timestamp,
    page,
    make_page_html,
    raw,
    make_staging_file,
)

NAN, INFINITY = float("nan"), float("inf")
WHITESPACE_PADDING = "\N{NO-BREAK SPACE}\t\N{EM SPACE}"
EDGE_CASE_TEXT = ' "Quoted", back\\slash\r\nnew line\rreturn \N{FIRE} '

RAW_LISTINGS = [
    raw("copy"),
    raw("copy"),
    raw("tie", price_kes=None),
    raw("tie", price_kes=5.0, location=None),
    raw("tie", price_kes=5.0, location=""),
    raw("undated", scraped_at=None, title="Audi A4"),
    raw(
        "undated", scraped_at="2024-03-04T06:00:00", category="Phones", title="Apple 12"
    ),
    raw("nan", price_kes=NAN),
    raw("infinite", price_kes=-INFINITY),
    raw("negative", price_kes=-1.0, condition=f"{WHITESPACE_PADDING}NEW "),
    raw("free", price_kes=0.0, condition=None, description_snippet=None),
    raw("no-id", listing_id=WHITESPACE_PADDING),
    raw("no-title", title=WHITESPACE_PADDING),
    raw("no-url", listing_url=None),
    raw(
        "padded",
        title=f"{WHITESPACE_PADDING}affordable RANGE ROVER\N{NO-BREAK SPACE}Évoque, 2029{WHITESPACE_PADDING}",
    ),
    raw("bare-make", title="2015 Toyota"),
    raw("unlisted", title="4x4-o'neil 19999 1979"),
    raw(
        "text",
        title=EDGE_CASE_TEXT,
        description_snippet=EDGE_CASE_TEXT,
        location="#1, Lane",
    ),
    raw("blank-category", category=""),
    raw("path-category", category="../Boats=1/%20{é}*"),
    raw("flat", category="property", title="123 bed, 12-BR Studio", price_kes=200.0),
    raw("moved", 1, category="phones", price_kes=1000.0),
    raw("moved", 2, price_kes=None),
    raw("moved", 5, price_kes=900.0, loaded_at=make_timestamp(-80)),
    raw("moved", 6, category="phones", price_kes=1000.0),
]

ADVERTS = [
    make_advert(),
    make_advert(title=None),
    make_advert(title=WHITESPACE_PADDING),
    make_advert(
        guid="", slug=" ", url=" /padded", price_obj={"value": None, "view": "KSh 5"}
    ),
    make_advert(
        url="//cdn/x/ABCDEF12-3456-78/?q=1#top",
        price_obj={"value": f"{WHITESPACE_PADDING}+1.5e3", "view": None},
    ),
    make_advert(
        url="http://h/abc///", price_obj={"value": "12d", "view": "kkshs. 1,2\n-3"}
    ),
    make_advert(
        price_obj={"value": "NaN", "view": f"FREE{WHITESPACE_PADDING}"},
        fetched_at=make_timestamp(7, 2.5),
    ),
    make_advert(
        region_name="",
        region_parent_name="murang'a 4x4, central",
        attrs=[None, {"name": "x", "value": None}],
    ),
    make_advert(
        region_name=", Voi",
        attrs=[{"name": None, "value": " used"}, {"name": None, "value": "nEw"}],
    ),
    make_advert(
        region_name=WHITESPACE_PADDING,
        region_parent_name="Thika",
        short_description="",
        description="\N{FIRE}" * 250,
    ),
    make_advert(guid="twice", page_num=2, fetched_at=make_timestamp(1, 1)),
    make_advert(guid="twice", page_num=1, fetched_at=make_timestamp(1, 23.99)),
]

PAGE_CAPTURES = [
    make_capture(None, 30, category="Boats & more"),
    make_capture("", 30, fetch_method="HTTP"),
    make_capture("adverts_list", 30, page_num=2),
    make_capture(make_page_html("late"), 30, 23.999, page_num=3),
    make_capture(
        page(
            '{"guid": 1, "title": 2}',
            [{"guid": 1, "title": 2}],
            {"guid": None, "title": None},
        ),
        31,
    ),
    make_capture(make_page_html("stray"), 1, category="Phones"),
]

CRAWL_REQUESTS = [
    {
        "request_id": -1,
        "run_date": day(30),
        "category": "cars",
        "first_page": 0,
        "page_count": None,
    },
    {
        "request_id": -2,
        "run_date": day(30),
        "category": "cars",
        "first_page": 2,
        "page_count": -4,
    },
    {
        "request_id": -3,
        "run_date": day(30),
        "category": "cars ",
        "first_page": 9,
        "page_count": 3,
    },
]

STAGING_FILES = [
    make_staging_file(
        [
            raw("#text", 30, title=EDGE_CASE_TEXT, price_kes=" 1e3 "),
            raw("comma", 30, price_kes="1,000"),
        ],
        30,
    ),
    make_staging_file([raw("bad-day", scrape_date="2024-02-30")], 30, attempt=2),
    make_staging_file(None, 30, attempt=3),
    make_staging_file([raw("stale", 30), raw("untitled", title="", category="")], 31),
    make_staging_file([], 32, csv_text=""),
    make_staging_file([raw("stray", category="Phones")], 1, run_category="Phones"),
    make_staging_file([], 1, run_category=""),
]

ROWS_BY_TABLE = {
    "raw_listings": RAW_LISTINGS,
    "adverts": ADVERTS,
    "page_captures": PAGE_CAPTURES,
    "crawl_requests": CRAWL_REQUESTS,
    "staging_files": STAGING_FILES,
    "category_registry": [],
}
