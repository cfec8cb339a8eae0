"""Check mart and report thresholds, boundaries, ties and row order against hand-computed results."""

import pytest

from sokolens.operators import marts, reports
from sokolens.operators.staging import build_facts
from tests.compare import as_tuples, assert_same_rows
from tests.samples import day, raw, make_raw_df


@pytest.fixture
def facts_of(spark):
    """Return a factory that builds facts from per-row overrides of a default car advert."""
    return lambda rows: build_facts(
        make_raw_df(
            spark, [raw(str(i), **overrides) for i, overrides in enumerate(rows)]
        )
    )


def test_price_by_location_requires_five_priced_listings(facts_of):
    prices = {
        "Voi": [1, 2, 3, 4, 11],
        "Lamu": [1, 2, 3, 4, None],
        "Unknown": [1] * 5,
        None: [1] * 5,
    }
    facts_df = facts_of(
        {"location": location, "price_kes": price}
        for location in prices
        for price in prices[location]
    )
    assert as_tuples(marts.price_by_location(facts_df)) == [
        ("cars", "Voi", 5, 4.2, 3.0, 1.0, 11.0)
    ]


def test_pct_new_is_null_for_day_without_known_conditions(facts_of):
    rows = [{"condition": "N/A", "price_kes": None}]
    rows += [
        {"on": 2, "condition": condition} for condition in ("new", "Used", "Used", None)
    ]
    assert_same_rows(
        marts.category_volume(facts_of(rows)),
        [
            ("cars", day(1), 1, None, None, 0, 0, 1, None),
            ("cars", day(2), 4, 650_000.0, 650_000.0, 1, 2, 1, 33.33),
        ],
    )


def test_top_makes_ranks_by_count_then_name_and_rounds_prices_twice(facts_of):
    cars = [("Handcart", None), ("Tuk-tuk", None), ("Kia", 10.496), ("Audi", 10.494)]
    by_make_df = marts.cars_by_make(
        facts_of({"title": title, "price_kes": price} for title, price in cars)
    )
    expected = [
        ("Other", 2, None, None, 1),
        ("Audi", 1, 10.0, 10.0, 2),
        ("Kia", 1, 11.0, 11.0, 3),
    ]
    assert as_tuples(reports.top_makes(by_make_df)) == expected


def test_boundary_price_falls_into_higher_bucket_but_lower_tier(facts_of):
    facts_df = facts_of(
        {"price_kes": price}
        for price in (5_000_000, 500_000, 200_000, 199_999.99, None)
    )
    expected_buckets = [
        ("Under 200K", 1, 1),
        ("200K – 500K", 1, 2),
        ("500K – 1M", 1, 3),
        ("Over 5M", 1, 6),
    ]
    assert as_tuples(reports.cars_price_buckets(facts_df)) == expected_buckets
    assert as_tuples(reports.cars_price_tiers(facts_df)) == [
        ("budget", 3),
        ("premium", 1),
        ("unknown", 1),
    ]


def test_top_ten_cities_are_ordered_by_count_then_name(facts_of):
    locations = ["Zed"] + [name for name in [*"ABCDEFGHIJK", "Zed"] for _ in range(5)]
    cities_df = reports.cars_by_city(
        marts.price_by_location(
            facts_of({"location": location} for location in locations)
        )
    )
    assert [row.location for row in cities_df.collect()] == ["Zed", *"ABCDEFGHI"]


def test_daily_volume_is_limited_to_thirty_rows_not_thirty_days(facts_of):
    facts_df = facts_of(
        {"on": day_num, "category": category}
        for day_num in range(1, 11)
        for category in "abcd"
    )
    actual = as_tuples(reports.daily_volume(marts.category_volume(facts_df)))
    assert (
        actual
        == [
            (str(day(day_num)), category, 1)
            for day_num in range(10, 0, -1)
            for category in "abcd"
        ][:30]
    )


def test_phones_overview_returns_one_row_without_phone_listings(facts_of):
    assert as_tuples(reports.phones_overview(facts_of([{}]))) == [(0, None, None, 0, 0)]


def test_marts_round_half_up_despite_floating_point_error(facts_of):
    rows = [
        {"condition": "New" if i < 23 else "Used", "price_kes": None}
        for i in range(4000)
    ]
    rows += [
        {"condition": "N/A", "price_kes": 5001.0 if i < 5 else 5000.0}
        for i in range(200)
    ]
    facts_df = facts_of(rows)
    assert marts.category_volume(facts_df).select(
        "pct_new", "avg_price_kes"
    ).first() == (0.58, 5000.03)
    assert marts.cars_by_make(facts_df).first().avg_price_kes == 5000.03
    assert marts.price_by_location(facts_df).first().avg_price_kes == 5000.03
