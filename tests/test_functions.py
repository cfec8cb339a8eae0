"""Test column expressions against example inputs and expected outputs."""

from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sokolens.functions import (
    conditions,
    numbers,
    places,
    prices,
    text,
    times,
    titles,
    urls,
)
from tests.samples import ORIGIN, make_single_column_df

PRICES = {
    "KSh 15,000": 15_000,
    "KSh 1,500,000": 1_500_000,
    "KES 45,000": 45_000,
    "KSh 25,000 / month": 25_000,
    "50000": 50_000,
    "KSh 1,250,000.50": 1_250_000.5,
    "Ksh.900/=": 900,
    "10,000 - 20,000": 10_000,
    "1.5M": 1.5,
    "KSh 15 000": 15,
    "1 ks 2": 1,
    "1ks 2": 12,
    "Free": 0,
    "Free offer": None,
    "Negotiable": None,
    "KSh 5,000 negotiable": None,
    "900 locally": None,
    "Call for price": None,
    "Contact seller": None,
    "N/A": None,
    "-500": None,
    "": None,
    None: None,
}

LOCATIONS = {
    "Nairobi": "Nairobi",
    "Westlands, Nairobi": "Nairobi",
    "Karen": "Nairobi",
    "Kasarani": "Nairobi",
    "Kilimani": "Nairobi",
    "Mombasa Road, Nairobi": "Nairobi",
    "Mombasa": "Mombasa",
    "Nyali, Mombasa": "Mombasa",
    "Kisumu": "Kisumu",
    "Nakuru": "Nakuru",
    "Kasarani, Thika Road": "Thika",
    " JUJA ": "Thika",
    "Somewhere Unknown": "Somewhere Unknown",
    "murang'a, central": "Murang'A",
    ", Voi": "",
    " \t": "Unknown",
    "": "Unknown",
    None: "Unknown",
}

CANONICAL_URLS = {
    "/a?x=1#top": f"{ORIGIN}/a",
    "//cdn/a": f"{ORIGIN}//cdn/a",
    "http://h/a#top": "http://h/a#top",
    "HTTP://h/a": "",
    " /a": "",
    "a/b": "",
    None: "",
}

URL_IDS = {
    f"{ORIGIN}/cars/toyota-land-cruiser-abc123def456": "abc123def456",
    f"{ORIGIN}/cars/ford-ranger-2019": "ford-ranger-2019",
    "http://h/ABCDEF12-3456-789/x": "abcdef12-3456",
    "http://h/Item//": "Item",
    "http://h/abc": None,
    "": None,
    None: None,
}

# Maps each title to its expected labels from the (basic, extended) lookup lists.
CAR_MAKES = {
    "Toyota Land Cruiser V8 2019": ("Toyota", "Toyota"),
    "Nissan X-Trail 2018": ("Nissan", "Nissan"),
    "Subaru Forester 2.0 XT": ("Subaru", "Subaru"),
    "BMW 3 Series 320i": ("BMW", "BMW"),
    "Mercedes Benz C200 Kompressor": ("Mercedes", "Mercedes"),
    "Land Rover Discovery 4": ("Land Rover", "Land Rover"),
    "Range Rover Sport": ("Land Rover", "Range Rover"),
    "VW Golf": ("Volkswagen", "Vw"),
    "SSANGYONG Rexton": ("SsangYong", "Ssangyong"),
    "Fiat or Renault": ("Renault", "Fiat"),
    "Ford Focus with audio": ("Audi", "Audi"),
    "Some Unknown Brand XYZ": ("Other", "Some"),
    "4x4\N{NO-BREAK SPACE}truck": ("Other", "4X4"),
    "": ("Other", "Unknown"),
}

PHONE_BRANDS = {
    "Samsung Galaxy S23 Ultra 256GB": ("Samsung", "Samsung"),
    "iPhone 14 Pro Max 128GB": ("iPhone", "iPhone"),
    "Apple iPhone 13 Pro": ("iPhone", "iPhone"),
    "Tecno Spark 20 Pro+ 8GB/256GB": ("Tecno", "Tecno"),
    "Infinix Note 40 Pro 5G": ("Infinix", "Infinix"),
    "Huawei P40 Pro 8GB": ("Huawei", "Huawei"),
    "Nokia with pineapple case": ("iPhone", "iPhone"),
    "Redmi Note 12": ("Xiaomi", "Redmi"),
    "Google Pixel": ("Other", "Google"),
    "Generic Android Smartphone": ("Other", "Other"),
    "": ("Other", "Other"),
}


def select_labels(examples: dict, label_index: int) -> dict:
    return {title: labels[label_index] for title, labels in examples.items()}


TEXT_EXAMPLES = {
    prices.parse_price: PRICES,
    places.normalize_location: LOCATIONS,
    urls.canonical_url: CANONICAL_URLS,
    urls.url_id: URL_IDS,
    titles.car_make: select_labels(CAR_MAKES, 0),
    titles.extended_car_make: select_labels(CAR_MAKES, 1),
    titles.phone_brand: select_labels(PHONE_BRANDS, 0),
    titles.extended_phone_brand: select_labels(PHONE_BRANDS, 1),
    titles.car_model: {
        "Mercedes-Benz C-200,": "c200",
        "Land Rover\tÉvoque": "évoque",
        "A Toyota": "",
        "Cart": None,
    },
    titles.phone_model: {
        "Boxed Xiaomi Redmi Note 12": "note",
        "iPhone 14": "14",
        "pineapple case": "",
    },
    titles.model_year: {
        "1500cc 2015": 2015,
        "2030 1979 (1980)": 1980,
        "x2015 2015é 20155": None,
    },
    titles.bedrooms: {
        "2bdrm": 2,
        "10-Bedroom studio": 10,
        "123 bed": None,
        "3  bed": None,
        "Bedsitter": 0,
    },
    conditions.standard_condition: {
        "\tNEW ": "New",
        "used": "Used",
        "Refurbished": "N/A",
        None: "N/A",
    },
    numbers.to_number: {
        "-1.5e3": -1500,
        "+.5": 0.5,
        "12d": None,
        "NaN": None,
        "1,0": None,
        "1\n": None,
        "": None,
    },
    times.to_day: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-06": None,
        "2024-6-1": None,
    },
}


def evaluate_expression(spark, expression, values, sql_type="string") -> list:
    return [
        row[0]
        for row in make_single_column_df(spark, values, sql_type)
        .select(expression(F.col("value")))
        .collect()
    ]


@pytest.mark.parametrize(
    "expression", TEXT_EXAMPLES, ids=lambda expression: expression.__name__
)
def test_text_examples(spark, expression):
    examples = TEXT_EXAMPLES[expression]
    assert (
        dict(zip(examples, evaluate_expression(spark, expression, examples)))
        == examples
    )


@pytest.mark.parametrize(
    "category, budget, mid, premium",
    [
        ("cars", [400_000, 500_000], [1_200_000, 2_000_000], [2_000_000.01, 5_000_000]),
        ("phones", [8_000, 10_000], [30_000, 50_000], [50_001, 80_000]),
        ("property", [12_000, 15_000], [35_000, 50_000], [50_001, 120_000]),
        ("boats", [-1, 10_000], [10_001, 100_000], [100_001, 1e9]),
    ],
)
def test_tier_bounds_are_inclusive(spark, category, budget, mid, premium):
    asking_prices = [*budget, *mid, *premium, None]
    tiers = evaluate_expression(
        spark,
        lambda price: prices.price_tier(price, F.lit(category)),
        asking_prices,
        "double",
    )
    assert tiers == ["budget", "budget", "mid", "mid", "premium", "premium", "unknown"]


def test_falls_back_to_displayed_price_only_for_non_null_non_numeric_values(spark):
    parsed_prices = evaluate_expression(
        spark,
        lambda value: prices.parse_asking_price(value, F.lit("KSh 500")),
        [None, "ask", "", " 0", "-1"],
    )
    assert parsed_prices == [None, 500, 500, 0, -1]


def test_condition_uses_first_attribute_equal_to_new_or_used(spark):
    attribute_lists = [
        ["Automatic", None, "USED", "new"],
        ["Brand New", " used"],
        [],
        None,
    ]
    assert (
        evaluate_expression(
            spark,
            conditions.condition_from_attributes,
            attribute_lists,
            "array<string>",
        )
        == ["Used"] + ["N/A"] * 3
    )


def test_rounds_half_away_from_zero(spark):
    rounded = evaluate_expression(
        spark,
        lambda value: numbers.round_to(value, 2),
        [0.125, -0.125, -0.575, 1e308, None],
        "double",
    )
    assert rounded == [0.13, -0.13, -0.58, 1e308, None]


def test_timestamps_use_utc_during_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, micros, timezone.utc)
        for micros in (0, 1, 250_000)
    ]
    assert evaluate_expression(spark, times.utc_text, timestamps, "timestamp") == [
        ts.isoformat() for ts in timestamps
    ]
    assert set(evaluate_expression(spark, times.utc_day, timestamps, "timestamp")) == {
        date(2024, 3, 10)
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "aZéÎ4'-!~\N{FIRE}" * 3, max_size=8),
        min_size=100,
        max_size=100,
    )
)
def test_text_helpers_match_python_string_methods(spark, texts):
    expressions = (
        text.strip("value"),
        text.is_not_blank("value"),
        text.title_case("value"),
    )
    results = make_single_column_df(spark, texts).select(*expressions).collect()
    assert [tuple(result) for result in results] == [
        (value.strip(), bool(value.strip()), value.title()) for value in texts
    ]
