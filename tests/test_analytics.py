"""Test analytics that cannot be expressed in SQL against Python reference implementations."""

import re
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from sokolens.analytics import lifecycle, outliers, same_item, sketches
from sokolens.operators.staging import clean_listings
from sokolens.queries import market
from sokolens.session import materialize, session_settings
from tests.compare import assert_same_rows, sql_result
from tests.samples import ORIGIN, raw, make_raw_df


def filter_known_locations(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.location.notna() & (pdf.location != "Unknown")]


def compute_sigma_clipped_stats(prices) -> tuple:
    inliers, iterations = np.array(prices), 0
    while True:
        log_prices = np.log(inliers)
        is_inlier = (
            np.abs(log_prices - log_prices.mean()) <= 3 * log_prices.std() + 1e-6
        )
        if is_inlier.all():
            return (
                len(prices),
                len(inliers),
                iterations,
                np.exp(log_prices.mean()),
                inliers.min(),
                inliers.max(),
            )
        inliers = inliers[is_inlier]
        iterations = iterations + 1


def test_clipped_prices_match_numpy(spark, data_dir):
    adverts = filter_known_locations(
        sql_result("latest_adverts", data_dir).to_pandas()
    ).query("price_kes > 0")
    expected = [
        (*key, *compute_sigma_clipped_stats(prices))
        for key, prices in adverts.groupby(["category", "location"]).price_kes
    ]
    assert_same_rows(market.clipped_typical_prices(spark, data_dir), expected)


def test_sigma_clipping_iterates_until_convergence(spark):
    skewed_prices = [1000.0] * 30 + [1000 * np.exp(20 / 5**step) for step in range(8)]
    markets = {"Layered": skewed_prices, "Flat": [0.1] * 50, "Lone": [7.0]}
    rows = [
        raw(location=location, price_kes=price)
        for location, prices in markets.items()
        for price in prices
    ]
    expected = [
        ("cars", location, *compute_sigma_clipped_stats(prices))
        for location, prices in markets.items()
    ]
    assert expected[0][4] == 8
    assert_same_rows(
        outliers.clipped_typical_prices(make_raw_df(spark, rows)), expected
    )


def test_identity_groups_match_connected_components(spark, data_dir):
    raw_pdf = pd.read_parquet(f"{data_dir}/raw_listings.parquet").dropna(
        subset=["listing_id", "listing_url"]
    )
    neighbours, first_seen = defaultdict(set), {}
    for row in raw_pdf.itertuples():
        if row.listing_id.strip() and row.listing_url.strip():
            neighbours["id", row.listing_id].add(("url", row.listing_url))
            neighbours["url", row.listing_url].add(("id", row.listing_id))
            first_seen[row.listing_id] = min(
                row.scrape_date, first_seen.get(row.listing_id, row.scrape_date)
            )
    expected, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        ids = [value for node_type, value in component if node_type == "id"]
        stats = (
            min(ids),
            len(ids),
            len(component) - len(ids),
            min(map(first_seen.get, ids)),
        )
        expected += [(listing_id, *stats) for listing_id in ids]
    assert_same_rows(market.advert_identity_groups(spark, data_dir), expected)


def assert_deciles_are_close(row, prices: np.ndarray) -> None:
    assert row.listing_count == len(prices)
    for quantile, estimate in zip(
        (0.1, 0.5, 0.9), (row.p10_kes, row.p50_kes, row.p90_kes)
    ):
        assert (prices < estimate).mean() <= quantile + 0.01 and (
            prices <= estimate
        ).mean() >= quantile - 0.01


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    facts = filter_known_locations(
        sql_result("fct_listings", data_dir).to_pandas()
    ).dropna(subset="price_kes")
    markets = facts.groupby(["category", "location"]).price_kes
    prices_by_market = {
        key: prices.to_numpy() for key, prices in markets if len(prices) >= 5
    }
    estimates = market.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(prices_by_market)
    for row in estimates:
        assert_deciles_are_close(row, prices_by_market[row.category, row.location])


def test_approx_distinct_advert_counts_are_within_five_percent(spark, data_dir):
    facts = sql_result("fct_listings", data_dir).to_pandas()
    estimates = market.approx_distinct_adverts(spark, data_dir).collect()
    assert len(estimates) == facts.groupby(["category", "scrape_date"]).ngroups
    for row in estimates:
        facts_to_date = facts[
            (facts.category == row.category) & (facts.scrape_date <= row.scrape_date)
        ]
        facts_28d = facts_to_date[
            facts_to_date.scrape_date > row.scrape_date - timedelta(days=28)
        ]
        assert row.listing_count == (facts_to_date.scrape_date == row.scrape_date).sum()
        assert row.adverts_28d == pytest.approx(
            facts_28d.listing_url.nunique(), rel=0.05, abs=2
        )
        assert row.adverts_to_date == pytest.approx(
            facts_to_date.listing_url.nunique(), rel=0.05, abs=2
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    facts_df = spark.range(300_000).selectExpr(
        "'cars' AS category",
        "'Nairobi' AS location",
        "double(id) AS price_kes",
        "string(id % 200000) AS listing_url",
        "date_add(DATE '2024-01-01', int(id / 10000)) AS scrape_date",
    )
    assert_deciles_are_close(
        sketches.approx_price_quantiles(facts_df).first(), np.arange(300_000)
    )
    latest_row = (
        sketches.approx_distinct_adverts(facts_df).orderBy("scrape_date").tail(1)[0]
    )
    assert latest_row.adverts_to_date == pytest.approx(200_000, rel=0.02)


def test_repost_links_to_most_recently_ended_advert_within_two_weeks(spark):
    rows = [
        raw("b", 1),
        raw("a", 1),
        raw("overlapping", 1),
        raw("overlapping", 15),
        raw("repost", 15, title=" TOYOTA  vitz\t2015"),
        raw("too-late", 30),
        raw("elsewhere", 2, location="Voi"),
    ]
    reposts_df = lifecycle.reposted_adverts(clean_listings(make_raw_df(spark, rows)))
    expected = [(f"{ORIGIN}/repost", f"{ORIGIN}/a", 14)]
    assert_same_rows(
        reposts_df.select("listing_url", "earlier_url", "gap_days"), expected
    )


def test_same_item_matching_finds_reworded_adverts_without_false_positives(spark):
    rng = Random(5)
    boilerplate = ["Well kept", "no brokers", "papers ready", "call any time"]
    background_rows = [
        raw(
            f"crowd-{i}",
            description_snippet=", ".join(
                rng.sample(boilerplate, 2) + [f"lot {i}"][i % 2 :]
            ),
        )
        for i in range(600)
    ]
    snippet = (
        "Dent in the left door, new clutch in May, roof rack included, no brokers."
    )
    mazda = {"title": "Mazda Demio 2014 Red", "description_snippet": snippet}
    duplicate_rows = [
        raw("item", **mazda),
        raw(
            "item-shouted",
            9,
            title="2014 MAZDA DEMIO quick sale",
            description_snippet=snippet.upper(),
            price_kes=5e5,
        ),
        raw(
            "item-reordered",
            **mazda
            | {"description_snippet": "; ".join(snippet.strip(".").split(", ")[::-1])},
        ),
        raw(
            "item-extended",
            **mazda | {"description_snippet": snippet + " Must go this week!"},
        ),
        raw(
            "item-renewed",
            2,
            **mazda | {"description_snippet": None, "listing_url": f"{ORIGIN}/item"},
        ),
        raw("item-paid", **mazda | {"listing_url": f"{ORIGIN}/sponsored"}),
    ]
    distinct_rows = [
        raw("other-year", **mazda | {"title": "Mazda Demio 2009 Red"}),
        raw("other-city", **mazda | {"location": "Kisumu"}),
        raw("other-make", **mazda | {"title": "Handcart"}),
        raw("another-make", **mazda | {"title": "Tuk-tuk"}),
        raw(
            "other-paid",
            listing_url=f"{ORIGIN}/sponsored",
            location=None,
            description_snippet=None,
        ),
    ]
    matches_df = same_item.match_same_items(
        clean_listings(
            make_raw_df(spark, background_rows + duplicate_rows + distinct_rows)
        )
    )

    expected = [
        (row["listing_id"], "item", len(duplicate_rows)) for row in duplicate_rows
    ]
    expected += [
        (row["listing_id"], row["listing_id"], 1)
        for row in background_rows + distinct_rows
    ]
    assert_same_rows(
        matches_df.select("listing_id", "item_id", "advert_count"), expected
    )
    supply_df = same_item.true_supply(matches_df).select(
        "location", "advert_count", "item_count"
    )
    assert_same_rows(
        supply_df, [("Nairobi", 609, 604), ("Kisumu", 1, 1), ("Unknown", 1, 1)]
    )


@pytest.mark.parametrize("market_size", [200, 20_000])
def test_boilerplate_reposts_match_without_false_positives_at_any_market_size(
    spark, market_size
):
    rng = Random(6)
    boilerplate = [
        "Well kept",
        "no brokers",
        "papers ready",
        "call any time",
        "new tyres",
        "first owner",
    ]

    def make_offer() -> dict:
        return {
            "description_snippet": ", ".join(rng.sample(boilerplate, 3)),
            "price_kes": 1e4 * rng.randint(50, 80),
        }

    background_rows = [raw(f"crowd-{i}", **make_offer()) for i in range(market_size)]
    rows = background_rows + [
        row | {"scrape_date": row["scrape_date"] + timedelta(days=9)}
        for row in background_rows
    ]
    reposted = make_offer() | {"price_kes": 612_500.0}
    concurrent = make_offer() | {"price_kes": 633_500.0}
    no_description = {"title": "Toyota Vitz 2015 silver", "description_snippet": None}
    rows += [
        raw("a", 2, **reposted),
        raw("a-again", 4, **reposted),
        raw("b", 2, **concurrent),
        raw("c", 2, **concurrent),
    ]
    rows += [
        raw("d", 2, **no_description),
        raw("d-again", 16, price_kes=6e5, **no_description),
        raw("e", 31, **no_description),
    ]

    matches_df = same_item.match_same_items(
        clean_listings(make_raw_df(spark, rows))
    ).where("advert_count > 1")
    expected = [("a", "a"), ("a-again", "a"), ("d", "d"), ("d-again", "d")]
    assert_same_rows(matches_df.select("listing_id", "item_id"), expected)


def test_same_item_matching_has_high_recall_on_identically_worded_reposts(
    spark, data_dir
):
    item_id_by_listing = dict(
        market.same_item_matching(spark, data_dir)
        .select("listing_id", "item_id")
        .collect()
    )
    item_ids_by_url = defaultdict(set)
    for fact in sql_result("fct_listings", data_dir).to_pylist():
        item_ids_by_url[fact["listing_url"]].add(item_id_by_listing[fact["listing_id"]])
    reposts = sql_result("reposted_adverts", data_dir).to_pylist()
    matched = [
        not item_ids_by_url[pair["listing_url"]].isdisjoint(
            item_ids_by_url[pair["earlier_url"]]
        )
        for pair in reposts
    ]
    assert sum(matched) >= 0.93 * len(matched) > 30


@pytest.fixture
def shuffles(capsys, monkeypatch) -> list[set[str]]:
    """Record the input columns of each shuffle in the physical plans of the test's Parquet writes."""
    shuffle_columns = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return shuffle_columns


def test_signatures_are_shuffled_without_ids_and_self_matches_are_not_ambiguous(
    spark, shuffles
):
    repriced_rows = [
        raw("z", 1, price_kes=6e5),
        raw("z", 2, price_kes=6.1e5),
        raw("again", 4, price_kes=6.2e5),
    ]
    ambiguous_rows = [
        raw(listing_id, day_num, location="Kisumu")
        for listing_id, day_num in (("twin", 1), ("other-twin", 1), ("after-twins", 3))
    ]
    matches_df = same_item.match_same_items(
        clean_listings(make_raw_df(spark, repriced_rows + ambiguous_rows))
    )

    expected = [
        ("z", "again", 2),
        ("again", "again", 2),
        *((row["listing_id"], row["listing_id"], 1) for row in ambiguous_rows),
    ]
    assert_same_rows(
        matches_df.select("listing_id", "item_id", "advert_count"), expected
    )
    signature_shuffles = [columns for columns in shuffles if "signature" in columns]
    assert signature_shuffles and not any(
        columns & {"listing_id", "title", "price_kes"} for columns in signature_shuffles
    )


def test_true_supply_shuffles_titles_only_to_select_latest_records(spark, shuffles):
    listings_df = clean_listings(
        make_raw_df(
            spark, [raw("a", 1), raw("a-again", 3), raw("b", location="Kisumu")]
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        supply_df = materialize(
            same_item.true_supply(same_item.match_same_items(listings_df))
        )

    assert_same_rows(
        supply_df, [("cars", "Nairobi", 2, 1, 2.0), ("cars", "Kisumu", 1, 1, 1.0)]
    )
    assert sum("title" in columns for columns in shuffles) == 1
