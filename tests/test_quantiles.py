"""Validate exact quantiles against NumPy."""

import numpy as np
import pytest

from sokolens.operators.quantiles import (
    listing_count,
    mean_price,
    price_quantile,
    rank_price_counts,
    ranked_prices,
    count_by_price,
)
from tests.compare import assert_same_rows
from tests.samples import make_df

PROBABILITIES = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)

_random = np.random.default_rng(3)
GROUPS = {
    "wide": _random.lognormal(10, 3, 4000).tolist(),
    "one band": (1e6 + _random.random(501)).tolist(),
    "repeats": _random.choice([-5.0, -0.0, 0.0, 1.0, 1e12], 1000).tolist(),
    "signed": _random.normal(0, 100, 800).tolist(),
    "pair": [1.0, 11.0],
    "partly priced": [None, 3.0, None],
    "unpriced": [None, None],
    None: [4.0, 6.0],
}


@pytest.fixture(scope="module")
def listings(spark):
    rows = [
        {"market": market, "price_kes": price, "side": i % 3}
        for market, prices in GROUPS.items()
        for i, price in enumerate(prices)
    ]
    return make_df(
        spark, {"market": "string", "price_kes": "double", "side": "int"}, rows
    ).repartition(4)


@pytest.mark.parametrize("tally_keys", [["market"], ["market", "side"]])
def test_statistics_match_numpy_regardless_of_preaggregation_grain(
    listings, tally_keys
):
    ranked_df = rank_price_counts(count_by_price(listings, tally_keys), ["market"])
    expected = []
    for market, prices in GROUPS.items():
        non_null_prices = [price for price in prices if price is not None]
        stats = (
            [np.mean(non_null_prices), *np.quantile(non_null_prices, PROBABILITIES)]
            if non_null_prices
            else [None] * (1 + len(PROBABILITIES))
        )
        expected.append((market, len(prices), *stats))
    stats = ranked_df.groupBy("market").agg(
        listing_count(), mean_price(), *map(price_quantile, PROBABILITIES)
    )
    assert_same_rows(stats, expected)


def test_below_column_counts_lower_priced_listings(listings):
    for row in ranked_prices(
        listings.filter("market IN ('repeats', 'signed')"), ["market"]
    ).collect():
        prices = np.array(GROUPS[row.market])
        assert (row.below, row.priced) == ((prices < row.price_kes).sum(), len(prices))
