"""Data quality checks: not-null, accepted values and key uniqueness."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.numbers import sum_or_zero
from sokolens.operators.quantiles import listings_per_row


@dataclass(frozen=True)
class Expectations:
    """Column-level data quality constraints for one model."""

    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique: Sequence[str] = ()


MODEL_EXPECTATIONS = {
    "stg_listings": Expectations(
        not_null=("listing_id", "title", "category", "scrape_date", "listing_url"),
        accepted_values={"category": rules.CATEGORIES},
    ),
    "fct_listings": Expectations(
        not_null=("listing_id", "title", "category", "scrape_date", "price_category"),
        accepted_values={
            "category": rules.CATEGORIES,
            "price_category": rules.PRICE_TIERS,
        },
    ),
    "mart_price_by_location": Expectations(
        not_null=("category", "location", "listing_count")
    ),
    "mart_category_volume": Expectations(
        not_null=("category", "scrape_date", "listing_count")
    ),
    "mart_cars_by_make": Expectations(
        not_null=("make", "listing_count", "rank"), unique=("rank",)
    ),
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _with_passed(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("passed", F.expr("failures = 0"))


def _unaccepted_value(column: str, accepted: Sequence[str]) -> Column:
    """Return the column's value if it isn't accepted, otherwise null. Nulls are left to the not-null check."""
    return F.when(~F.col(column).isin(*accepted), F.col(column))


def null_counts(df: DataFrame) -> DataFrame:
    """Compute `row_count` and `null_count` for each `column_name` in a single scan."""
    counts_df = df.agg(
        F.count("*").alias("_rows"), *(F.count(name).alias(name) for name in df.columns)
    )
    unpivoted_df = counts_df.unpivot("_rows", df.columns, "column_name", "_filled")
    return unpivoted_df.selectExpr(
        "column_name", "_rows AS row_count", "_rows - _filled AS null_count"
    )


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one result per column, with its null count as `failures`. Blank strings don't count as null."""
    return _with_passed(
        null_counts(df.select(*columns)).withColumnRenamed("null_count", "failures")
    )


def unaccepted_values(
    listings_df: DataFrame, accepted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each value outside its column's accepted set, with its row count and first and last scrape dates."""
    invalid_df = listings_df.withColumns(
        {name: _unaccepted_value(name, values) for name, values in accepted.items()}
    )
    return (
        invalid_df.unpivot("scrape_date", list(accepted), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
        )
    )


def check_unique(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Check all named keys for uniqueness in a single scan, returning one row per key.

    `failures` counts duplicated key values and `surplus_rows` their extra rows. Values containing a null are ignored.
    """
    key_cols = sorted(set().union(*keys.values()))

    def build_key_struct(name: str) -> Column:
        all_not_null = reduce(operator.and_, map(F.isnotnull, keys[name]))
        key_fields = (
            F.when(F.lit(column in keys[name]), F.col(column)).alias(column)
            for column in key_cols
        )
        return F.struct(F.when(all_not_null, name).alias("_key"), *key_fields)

    def build_result(name: str) -> Column:
        surplus_rows = F.when(F.col("_key") == name, F.col("_rows") - 1)
        counts = F.count(surplus_rows).alias("failures"), sum_or_zero(
            surplus_rows
        ).alias("surplus_rows")
        return F.struct(F.lit(name).alias("check_name"), *counts)

    key_values_df = df.select(F.inline(F.array(*map(build_key_struct, keys))))
    dupes_df = (
        key_values_df.groupBy("_key", *key_cols)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    return _with_passed(
        dupes_df.agg(F.array(*map(build_result, keys)).alias("results")).select(
            F.inline("results")
        )
    )


def _value_checks(df: DataFrame, expected: Expectations) -> DataFrame:
    """Run a model's not-null and accepted-values checks in a single scan.

    Rows are first grouped by their invalid values, so all valid rows fall into one group. The distinct
    counts then run over only a few groups.
    """
    accepted = expected.accepted_values
    invalid = {
        f"accepted_values {name}": _unaccepted_value(name, values)
        for name, values in accepted.items()
    }
    nulls = {
        f"not_null {name}": sum_or_zero(F.when(F.isnull(name), listings_per_row(df)))
        for name in expected.not_null
    }
    grouped_df = df.groupBy(
        *(value.alias(check) for check, value in invalid.items())
    ).agg(F.count("*"), *(count.alias(check) for check, count in nulls.items()))
    failures_df = grouped_df.agg(
        *(F.count_distinct(check).alias(check) for check in invalid),
        *(sum_or_zero(check).alias(check) for check in nulls),
    )
    return failures_df.unpivot([], failures_df.columns, "check", "failures").selectExpr(
        "split(check, ' ', 2)[1] AS column_name",
        "split(check, ' ', 2)[0] AS check_name",
        "failures",
    )


def failed_check_count(expected: Expectations, row_filter: Column) -> Column:
    """Return an aggregate counting the not-null and accepted-values checks that fail on rows matching `row_filter`."""
    violations = [*map(F.isnull, expected.not_null)]
    violations += [
        _unaccepted_value(name, values).isNotNull()
        for name, values in expected.accepted_values.items()
    ]
    return reduce(
        operator.add,
        (F.bool_or(row_filter & violation).cast("bigint") for violation in violations),
    )


def check_models(
    models: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectations] = MODEL_EXPECTATIONS,
) -> DataFrame:
    """Return one result per model, column and check. Every check runs even if others fail."""
    result_dfs = []
    for name, expected in expectations.items():
        check_dfs = []
        if expected.unique:
            uniqueness_df = check_unique(
                models[name], {column: [column] for column in expected.unique}
            )
            check_dfs.append(
                uniqueness_df.selectExpr(
                    "check_name AS column_name", "'unique' AS check_name", "failures"
                )
            )
        if expected.not_null or expected.accepted_values:
            check_dfs.append(_value_checks(models[name], expected))
        result_dfs += [
            check_df.select(F.lit(name).alias("model"), "*") for check_df in check_dfs
        ]
    return _with_passed(union_all(result_dfs))
