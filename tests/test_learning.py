"""Evaluate the fitted models on held-out adverts or against an exact solution."""

from itertools import combinations, cycle

import numpy as np
import pandas as pd
import pytest

from sokolens.learning.asking_price import estimate_prices
from sokolens.learning.catalog import UNRESOLVED, model_name_catalog
from sokolens.learning.classifiers import classify_conditions, find_misfiled_adverts
from sokolens.learning.features import TOLERANCE
from sokolens.learning.price_tiers import learn_price_tiers
from sokolens.operators.staging import clean_listings
from sokolens.plans import scoring
from sokolens.queries import learning
from sokolens.queries.listings import clean_rows
from tests.compare import assert_same_rows, sql_result
from tests.samples import day, raw, make_raw_df


@pytest.fixture(scope="module")
def adverts(data_dir) -> pd.DataFrame:
    """Return the earliest fact row for each URL, labelled with its train/test split."""
    facts = sql_result("fct_listings", data_dir).to_pandas()
    earliest = facts.sort_values("scrape_date").drop_duplicates("listing_url")
    max_date = facts.scrape_date.max()
    return earliest.assign(
        role=[
            "test" if (max_date - first_seen).days < 14 else "train"
            for first_seen in earliest.scrape_date
        ]
    )


def assert_roles(
    scored: pd.DataFrame, adverts: pd.DataFrame, expected_roles: pd.Series
) -> None:
    assert_same_rows(
        zip(scored.listing_url, scored.data_role),
        zip(adverts.listing_url, expected_roles),
    )


def assert_converged(evaluation_df) -> None:
    metrics = evaluation_df.first()
    assert metrics.iterations > 1 and 0 <= metrics.last_gain <= TOLERANCE


def test_price_model_beats_median_baseline_on_holdout(
    spark, data_dir, warehouse, adverts
):
    scored = scoring.score_prices(clean_rows(spark, data_dir), warehouse).toPandas()
    eligible = adverts[adverts.category.isin(["cars", "phones", "property"])]
    assert_roles(
        scored, eligible, eligible.role.where(eligible.price_kes >= 200, "unpriced")
    )
    assert np.isfinite(np.log(scored.predicted_price_kes)).all()

    evaluation_df = warehouse.table("scores/asking_price/evaluation").read()
    assert_converged(evaluation_df)
    reported_errors = dict(
        evaluation_df.select("category", "median_log_error").collect()
    )
    for category, rows in scored.groupby("category"):
        train = rows[rows.data_role == "train"]
        test = rows[rows.data_role == "test"]
        error = np.log(test.predicted_price_kes / test.price_kes).abs().median()
        assert (
            error
            <= 0.7 * np.log(train.price_kes.median() / test.price_kes).abs().median()
        )
        assert reported_errors[category] == pytest.approx(error, abs=0.03)


def test_condition_classifier_has_high_macro_recall_on_holdout(
    spark, data_dir, warehouse, adverts
):
    scored = scoring.score_conditions(clean_rows(spark, data_dir), warehouse).toPandas()
    eligible = adverts[adverts.category.isin(["cars", "phones"])]
    assert_roles(
        scored, eligible, eligible.role.where(eligible.condition != "N/A", "unlabelled")
    )
    assert scored.new_probability.between(0, 1).all()

    test = scored[scored.data_role == "test"]
    recalls = (
        (test.condition == test.predicted_condition).groupby(test.condition).mean()
    )
    evaluation_df = (
        warehouse.table("scores/condition/evaluation")
        .read()
        .where("condition != 'all'")
    )
    assert recalls.mean() >= 0.85
    assert_converged(evaluation_df)
    assert_same_rows(evaluation_df.select("condition", "accuracy"), recalls.items())


def test_category_classifier_flags_misfiled_adverts_with_low_holdout_flag_rate(
    spark, data_dir, adverts
):
    scored = (
        learning.misfiled_advert_model(spark, data_dir)
        .toPandas()
        .merge(adverts[["listing_url", "title"]])
    )
    assert scored[scored.data_role == "test"].suspect.mean() <= 0.05
    toyotas = scored[scored.title.str.startswith("Toyota")]
    assert set(toyotas.predicted_category) == {"cars"} and toyotas.suspect.any()


@pytest.mark.parametrize(
    "predict, output, leak",
    [
        (estimate_prices, "predicted_price_kes", {"price_kes": 9e9}),
        (classify_conditions, "new_probability", {"condition": "New"}),
        (find_misfiled_adverts, "predicted_category", {"category": "property"}),
    ],
)
def test_models_avoid_label_leakage_and_handle_small_training_sets(
    spark, predict, output, leak
):
    train = [
        raw("car"),
        raw(
            "phone",
            title="Sealed Nokia",
            category="phones",
            condition="New",
            price_kes=9000.0,
        ),
    ]
    unseen_features = {
        "title": "\N{FIRE}",
        "location": None,
        "description_snippet": None,
    }

    def collect_predictions(train_rows: list[dict], **label_overrides) -> list[tuple]:
        test_rows = [
            raw("same", 30, **label_overrides),
            raw("shouted", 30, title="TOYOTA VITZ 2015", **label_overrides),
        ]
        test_rows.append(raw("odd", 30, **unseen_features))
        return (
            predict(make_raw_df(spark, train_rows + test_rows), day(30))
            .select("listing_url", output)
            .collect()
        )

    baseline = collect_predictions(train)
    assert_same_rows(collect_predictions(train, **leak), baseline, tolerance=1e-6)
    assert (
        len({value for url, value in baseline if url.endswith(("same", "shouted"))})
        == 1
    )
    for train_rows in ([], train[:1]):
        assert all(value is not None for _, value in collect_predictions(train_rows))


def test_sell_through_model_predicts_holdout_outcomes_from_fair_price_gap(
    spark, warehouse
):
    rng = np.random.default_rng(3)
    rows = [raw("unpriced", 60, price_kes=None)]
    expected = []
    for i in range(3000):
        first_day, log_price_gap, model_index = (
            int(rng.integers(1, 54)),
            rng.normal(0, 0.15),
            i % 3,
        )
        gone_in_week = bool(rng.random() < 1 / (1 + np.exp(12 * log_price_gap)))
        fields = {
            "title": f"Toyota model{'abc'[model_index]}",
            "price_kes": float(3e5 * 3**model_index * np.exp(log_price_gap)),
        }
        rows += [
            raw(str(i), day_num, **fields)
            for day_num in (first_day, first_day + (6 if gone_in_week else 7))
        ]
        role = "open" if first_day > 50 else "test" if first_day > 36 else "train"
        expected.append(
            (
                rows[-1]["listing_url"],
                "cars",
                role,
                None if role == "open" else gone_in_week,
            )
        )

    scored_df = scoring.score_sell_through(
        clean_listings(make_raw_df(spark, rows)), warehouse
    )
    assert_same_rows(scored_df.drop("gone_probability"), expected)
    test = scored_df.where("data_role = 'test'").toPandas()
    positive_scores, negative_scores = (
        test.gone_probability[test.gone_in_week == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.75 and test.gone_probability.mean() == pytest.approx(
        test.gone_in_week.mean(), abs=0.05
    )
    evaluation_df = warehouse.table("scores/sell_through/evaluation").read()
    assert evaluation_df.first().area_under_roc == pytest.approx(auc, abs=1e-4)
    assert_converged(evaluation_df)


def test_price_effects_match_dense_ridge_regression(spark, data_dir):
    cars = (
        sql_result("priced_cars", data_dir)
        .to_pandas()
        .dropna(subset=["location", "model_year"])
    )
    cars = cars[cars.location != "Unknown"].astype({"model_year": int})
    design = pd.get_dummies(
        cars[["location", "make", "model_year"]].astype(str),
        prefix_sep="=",
        dtype=float,
    )
    log_prices = np.log(cars.price_kes.to_numpy())
    matrix = design.to_numpy()
    effects = np.linalg.solve(
        matrix.T @ matrix + np.eye(design.shape[1]),
        matrix.T @ (log_prices - log_prices.mean()),
    )
    expected = [
        (*name.split("=", 1), int(design[name].sum()), np.exp(effect))
        for name, effect in zip(design, effects)
    ]
    assert_same_rows(
        learning.car_price_effects(spark, data_dir), expected, tolerance=1e-9
    )


def brute_force_min_sse(log_prices: np.ndarray) -> float:
    """Return the minimum within-cluster sum of squares over all three-way splits of the sorted values."""
    prefix_sums = np.concatenate([[0], np.cumsum(log_prices)])
    split_points = np.flatnonzero(np.diff(log_prices)) + 1
    explained_ss = (
        sum(
            (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
            for start, end in ((0, a), (a, b), (b, len(log_prices)))
        )
        for a, b in combinations(split_points, 2)
    )
    return (log_prices**2).sum() - max(explained_ss)


def test_learned_tiers_have_near_optimal_sse(spark, data_dir):
    priced = (
        sql_result("latest_adverts", data_dir).to_pandas().query("price_kes >= 200")
    )
    prices_by_category = {
        name: np.sort(prices)
        for name, prices in priced.groupby("category").price_kes
        if prices.nunique() >= 3
    }
    learned_tiers = (
        learning.learned_price_tiers(spark, data_dir)
        .toPandas()
        .sort_values("min_price_kes")
    )
    assert set(learned_tiers.category) == set(prices_by_category)
    for category, tiers in learned_tiers.groupby("category"):
        prices = prices_by_category[category]
        assigned_tiers = np.searchsorted(tiers.max_price_kes, prices)
        distances = (np.log(prices)[:, None] - np.log(tiers.centre_kes.to_numpy())) ** 2
        assert list(tiers.tier) == ["budget", "mid", "premium"] and set(
            tiers.category_count
        ) == {len(prices)}
        assert list(tiers.advert_count) == list(np.bincount(assigned_tiers))
        assert (
            distances[np.arange(len(prices)), assigned_tiers].sum()
            <= 1.01 * brute_force_min_sse(np.log(prices)) + 1e-9
        )
        assert (distances.argmin(axis=1) == assigned_tiers).mean() >= 0.98


def test_tiers_are_accurate_when_prices_far_outnumber_bins(spark):
    prices = np.exp(np.random.default_rng(6).normal(13, 1, 60_000))
    adverts_df = spark.createDataFrame(
        pd.DataFrame({"category": "cars", "price_kes": prices})
    )
    tiers = learn_price_tiers(adverts_df).toPandas().sort_values("min_price_kes")
    nearest_centroids = np.abs(
        np.log(prices)[:, None] - np.log(tiers.centre_kes.to_numpy())
    ).argmin(axis=1)
    assert (
        nearest_centroids == np.searchsorted(tiers.max_price_kes, prices)
    ).mean() >= 0.995
    # The three optimal centroids for a normal distribution are 1.224 standard deviations apart.
    assert list(np.log(tiers.centre_kes)) == pytest.approx(
        [13 - 1.224, 13, 13 + 1.224], abs=0.05
    )


def test_three_nearly_equal_prices_produce_three_tiers(spark):
    prices = {
        "cars": [1000.0, 1000.01] + [1000.02] * 5000,
        "phones": [500.0, 900.0, 900.0, 1.0],
    }
    rows = [
        raw(category=category, price_kes=price)
        for category in prices
        for price in prices[category]
    ]
    tiers_df = learn_price_tiers(make_raw_df(spark, rows)).select(
        "category", "tier", "advert_count"
    )
    assert_same_rows(
        tiers_df, [("cars", "budget", 1), ("cars", "mid", 1), ("cars", "premium", 5000)]
    )


def test_catalog_merges_misspellings_and_variants_but_not_similarly_named_models(spark):
    title_counts = {
        "cars": {
            "Toyota Premio 2015": 40,
            "Tidy 2014 TOYOTA Premio 1.8": 4,
            "Toyota Premi": 3,
            "Toyota Pramio": 1,
            "Toyta Premio": 2,
            "Toyota Land Cruiser": 12,
            "Mazda Axela": 30,
            "Mazda Atela": 12,
            "Mercedes-Benz C200": 12,
            "VW Golf": 9,
            "Volkswagen Golf": 9,
            "Zorvane Dart": 9,
            "Tidy Zorvane Dart or swap for Mazda": 1,
            "Samsung Galaxy S22": 2,
            "Toyota": 3,
            "Toyota " + "x" * 200_000: 1,
            "Toyota Century": 1,
            "Ford Ranger": 9,
            "Frd Ranger": 2,
            "Kio Breeze": 3,
            "Nisan Note": 3,
            "Zorvne Dart": 1,
            "Keltro-X Lyko": 6,
            "Kia " + "long" * 20: 6,
            "Kia " + "long" * 19 + "lng": 1,
        },
        "phones": {
            "Samsung Galaxy S22 128 GB": 60,
            "Samsung Galaxy S23": 6,
            "Apple iPhone 14": 9,
            "iPhone 14 256GB": 9,
        },
    }
    suffixes = cycle(["Red", "Blue, quick sale", ""])
    rows = [
        raw(category=category, title=f"{title} {next(suffixes)}")
        for category, counts in title_counts.items()
        for title, count in counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        model_name_catalog(make_raw_df(spark, rows)).select(
            "make", "model", "spellings", "advert_count"
        ),
        [
            ("Toyota", "premio", "pramio, premi, premio", 50),
            ("Toyota", "land cruiser", "land cruiser", 12),
            ("Mazda", "axela", "axela", 30),
            ("Mazda", "atela", "atela", 12),
            ("Mercedes", "c200", "c200", 12),
            ("Volkswagen", "golf", "golf", 18),
            ("Zorvane", "dart", "dart", 11),
            ("Toyota", "x" * 200_000, "x" * 200_000, 1),
            ("Toyota", "century", "century", 1),
            ("Ford", "ranger", "ranger", 11),
            ("Kio", "breeze", "breeze", 3),
            ("Nissan", "note", "note", 3),
            ("Keltro-X", "lyko", "lyko", 6),
            ("Kia", "long" * 20, f"{'long' * 19}lng, {'long' * 20}", 7),
            (UNRESOLVED, UNRESOLVED, "", 3),
            ("Samsung", "galaxy s22", "galaxy s22", 62),
            ("Samsung", "galaxy s23", "galaxy s23", 6),
            ("iPhone", "14", "14", 18),
        ],
    )


def test_catalog_covers_every_car_and_phone_advert(spark, data_dir):
    categories = sql_result("latest_adverts", data_dir)["category"].to_pylist()
    catalog = learning.model_name_catalog(spark, data_dir).toPandas()
    assert catalog.advert_count.sum() == categories.count("cars") + categories.count(
        "phones"
    )
    assert (
        catalog.advert_count[catalog.make == UNRESOLVED].sum()
        < 0.03 * catalog.advert_count.sum()
    )
