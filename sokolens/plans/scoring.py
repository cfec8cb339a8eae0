"""Train the text models, write their predictions and evaluate them on the latest adverts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens.learning.asking_price import estimate_prices, price_errors
from sokolens.learning.classifiers import (
    accuracy_by_class,
    classify_conditions,
    find_misfiled_adverts,
)
from sokolens.learning.features import FIT_METRIC_COLUMNS
from sokolens.learning.sell_through import predict_sell_through, ranking_quality
from sokolens.operators.skew import with_group_aggregates
from sokolens.operators.staging import earliest_adverts
from sokolens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _score(
    model_name: str,
    predict: Callable[[DataFrame, date | None], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
    listings: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    latest_date = listings.agg(F.max("scrape_date")).first()[0]
    scored_df = predict(earliest_adverts(listings), latest_date)
    predictions_df = warehouse.table(f"scores/{model_name}/predictions").overwrite(
        scored_df
    )
    fit_metrics = predictions_df.select(*FIT_METRIC_COLUMNS).first() or (0, 0.0)
    evaluation_df = evaluate(predictions_df).withColumns(
        {name: F.lit(value) for name, value in zip(FIT_METRIC_COLUMNS, fit_metrics)}
    )
    for metrics in (
        warehouse.table(f"scores/{model_name}/evaluation")
        .overwrite(evaluation_df)
        .collect()
    ):
        log.info("Test result of %s: %s", model_name, metrics.asDict())
    return predictions_df.drop(*FIT_METRIC_COLUMNS)


def score_prices(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict each advert's price from cleaned listings or facts, and report the test error per category."""
    return _score("asking_price", estimate_prices, price_errors, listings, warehouse)


def score_conditions(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict New or Used for every car and phone, and report the test accuracy per condition."""
    return _score(
        "condition",
        classify_conditions,
        partial(accuracy_by_class, target="condition"),
        listings,
        warehouse,
    )


def score_categories(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Flag likely miscategorized adverts based on their text, and report the test accuracy."""
    return _score(
        "category",
        find_misfiled_adverts,
        partial(accuracy_by_class, target="category"),
        listings,
        warehouse,
    )


def score_sell_through(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Predict each priced advert's probability of being delisted within a week, and report the test ROC AUC."""
    last_seen_df = with_group_aggregates(
        listings, ["listing_url"], last_seen=F.max("scrape_date")
    )
    return _score(
        "sell_through", predict_sell_through, ranking_quality, last_seen_df, warehouse
    )
