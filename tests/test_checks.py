"""Test that each type of data quality check passes on valid models and fails on invalid ones."""

import pytest
from pyspark.sql import functions as F

from sokolens.operators.checks import Expectations, check_models, check_unique
from sokolens.operators.marts import aggregate_facts
from sokolens.operators.staging import with_price_tier
from sokolens.plans.build import build_models
from sokolens.plans.quality import ChecksFailed, run_checks
from sokolens.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.samples import raw, make_raw_df


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        raw(f"{make}-{i}", title=make)
        for make in ("Kia", "Audi", "Ford")
        for i in range(2)
    ]
    return build_models(make_raw_df(spark, rows), Warehouse.scratch(spark))


def test_valid_models_pass_all_23_checks(models, warehouse):
    report = run_checks(models, warehouse)
    report.raise_for_failures()
    assert len(report.passed) == warehouse.check_results.read().count() == 23


def test_all_failures_are_stored_before_run_fails(models, warehouse):
    invalid_columns = {
        "title": F.expr("nullif(title, 'Kia')"),
        "price_category": F.expr("nullif(title, 'Ford')"),
    }
    invalid_models = models | {
        "fct_listings": models["fct_listings"].withColumns(invalid_columns),
        "mart_cars_by_make": models["mart_cars_by_make"].withColumn("rank", F.lit(1)),
    }
    report = run_checks(invalid_models, warehouse)
    assert_same_rows(
        warehouse.check_results.read().filter("NOT passed").drop("passed"),
        [
            ("stg_listings", "title", "not_null", 2),
            ("fct_listings", "title", "not_null", 2),
            ("fct_listings", "price_category", "not_null", 2),
            ("fct_listings", "price_category", "accepted_values", 2),
            ("mart_cars_by_make", "rank", "unique", 1),
        ],
    )
    with pytest.raises(ChecksFailed, match="unique on mart_cars_by_make.rank"):
        report.raise_for_failures()


def test_check_unique_returns_one_row_per_key_in_single_scan(spark, capsys):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", None),
        ("b", None),
        (None, 3),
        (None, 3),
    ]
    df = spark.createDataFrame(rows, "url string, day int")
    keys = {"by_url": ["url"], "by_both": ["url", "day"]}

    assert_same_rows(
        check_unique(df, keys), [("by_url", 2, 3, False), ("by_both", 1, 1, False)]
    )
    assert_same_rows(
        check_unique(df.limit(0), keys),
        [("by_url", 0, 0, True), ("by_both", 0, 0, True)],
    )
    check_unique(df, keys).explain()
    assert capsys.readouterr().out.count("Scan") == 1


def test_aggregated_and_row_level_facts_report_same_failures(spark):
    rows = [raw(str(i), title=None, category="boats") for i in range(3)] + [
        raw(listing_id=None),
        raw(),
    ]
    facts_df = with_price_tier(make_raw_df(spark, rows))
    expectations = {
        "facts": Expectations(
            not_null=["title", "listing_id"], accepted_values={"category": ["cars"]}
        )
    }
    for model_df in (facts_df, aggregate_facts(facts_df)):
        failures_df = check_models({"facts": model_df}, expectations).select(
            "column_name", "failures"
        )
        assert dict(failures_df.collect()) == {
            "title": 3,
            "listing_id": 1,
            "category": 1,
        }
