"""Estimate the effects of location, make and model year on car prices, each controlling for the others.

This is a ridge regression of log price on the three factors, solved exactly. Location cardinality is
unbounded, but there are only a few dozen makes and years. Each advert has one location, so the location
effects can be eliminated from the normal equations in Spark. The small remaining system over makes
and years is solved on the driver, and the location effects are recovered by back-substitution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sokolens.analytics.cars import priced_cars
from sokolens.functions.places import has_known_location
from sokolens.session import materialize

# L2 penalty weight in the objective. It shrinks effects with few observations towards zero.
RIDGE_PENALTY = 1.0


def _explode_factor_levels(cells_df: DataFrame) -> DataFrame:
    """Explode each (location, make, year) cell into two rows, with its make and its year as the `level`."""
    return cells_df.withColumn("level", F.explode("levels"))


def _build_normal_equations(cells_df: DataFrame) -> list[Row]:
    """Collect the entries of the normal equations over makes and years, with location effects eliminated."""
    gram_df = _explode_factor_levels(cells_df).selectExpr(
        "level", "explode(levels) AS other", "adverts AS weight", "excess AS target"
    )
    location_stats_df = (
        _explode_factor_levels(cells_df)
        .groupBy("location", "level")
        .agg(F.sum("adverts").alias("adverts"), F.sum("excess").alias("excess"))
        .groupBy("location")
        .agg(
            F.collect_list(F.struct("level", "adverts")).alias("mix"),
            (F.sum("adverts") / 2 + RIDGE_PENALTY).alias("support"),
            (F.sum("excess") / 2).alias("excess"),
        )
    )
    schur_correction_df = (
        location_stats_df.withColumn("a", F.explode("mix"))
        .withColumn("b", F.explode("mix"))
        .selectExpr(
            "a.level",
            "b.level",
            "-a.adverts * (b.adverts / support)",
            "-a.adverts * (excess / support)",
        )
    )
    grouped_entries = gram_df.union(schur_correction_df).groupBy("level", "other")
    return grouped_entries.agg(
        F.sum("weight").alias("weight"), F.sum("target").alias("target")
    ).collect()


def _solve_normal_equations(entries: list[Row]) -> dict[str, float]:
    level_to_index = {
        level: index
        for index, level in enumerate(sorted({entry.level for entry in entries}))
    }
    matrix = RIDGE_PENALTY * np.eye(len(level_to_index))
    rhs = np.zeros(len(level_to_index))
    for entry in entries:
        matrix[level_to_index[entry.level], level_to_index[entry.other]] += entry.weight
        if entry.level == entry.other:
            rhs[level_to_index[entry.level]] = entry.target
    return dict(zip(level_to_index, np.linalg.solve(matrix, rhs).tolist()))


def car_price_effects(adverts: DataFrame) -> DataFrame:
    """Return one row for each location, each make and each model year, with its price multiplier."""
    totals_df = materialize(
        priced_cars(adverts.filter(has_known_location()))
        .filter("model_year IS NOT NULL")
        .groupBy("location", "make", "model_year")
        .agg(
            F.count("*").alias("adverts"), F.sum(F.log("price_kes")).alias("log_prices")
        )
    )
    mean_log_price = totals_df.agg(F.sum("log_prices") / F.sum("adverts")).first()[0]
    cells_df = totals_df.select(
        "location",
        F.expr("array('make=' || make, 'model_year=' || model_year)").alias("levels"),
        "adverts",
        (F.col("log_prices") - F.col("adverts") * (mean_log_price or 0.0)).alias(
            "excess"
        ),
    )
    coefficients = _solve_normal_equations(_build_normal_equations(cells_df))
    effect_map = F.create_map(
        *(F.lit(part) for entry in coefficients.items() for part in entry)
    ).cast("map<string, double>")

    make_year_contribution = F.col("adverts") * (
        effect_map[F.col("levels")[0]] + effect_map[F.col("levels")[1]]
    )
    location_effects_df = cells_df.groupBy(
        F.expr("'location=' || location").alias("level")
    ).agg(
        F.sum("adverts").alias("advert_count"),
        (
            F.sum(F.col("excess") - make_year_contribution)
            / (F.sum("adverts") + RIDGE_PENALTY)
        ).alias("effect"),
    )
    make_year_effects_df = (
        _explode_factor_levels(cells_df)
        .groupBy("level")
        .agg(F.sum("adverts"))
        .withColumn("effect", effect_map[F.col("level")])
    )
    return location_effects_df.union(make_year_effects_df).selectExpr(
        "split(level, '=', 2)[0] AS factor",
        "split(level, '=', 2)[1] AS factor_value",
        "advert_count",
        "exp(effect) AS price_factor",
    )
