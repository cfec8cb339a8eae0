"""Test the physical plan properties and shared storage behaviour that matter on a cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sokolens import schemas
from sokolens.operators import losses, reports
from sokolens.operators.pages import store_decoded_pages
from sokolens.operators.staging import build_facts
from sokolens.queries.catalog import QUERIES
from sokolens.session import (
    materialize,
    release_materialized,
    session_settings,
    get_checkpoint_folder,
)
from tests.samples import make_capture, day, make_df, make_page_html, raw, make_raw_df


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["adverts_to_listings", "typed_raw_listings", "explode_adverts"]
)
def test_narrow_transformations_use_no_shuffle_or_python_udf(
    spark, data_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_pages_and_records_are_parsed_once(spark, data_dir, plan_of):
    decode_plan = plan_of(QUERIES["resolve_adverts"](spark, data_dir))
    assert (
        decode_plan.count("regexp_extract_all") == 1
        and decode_plan.count(") ArrowEvalPython") == 1
    )
    assert (
        plan_of(QUERIES["typed_raw_listings"](spark, data_dir)).count("from_csv") == 1
    )


def test_staging_partially_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(QUERIES["tag_car_makes"](spark, data_dir))
    assert "1, Partial" in plan and plan.count(") Exchange") == 1
    assert "description_snippet" not in plan and "loaded_at" not in plan


def test_select_captures_does_not_shuffle_html(spark, data_dir, plan_of):
    plan_nodes = plan_of(QUERIES["select_captures"](spark, data_dir)).split("\n\n")
    (shuffle,) = [node for node in plan_nodes if ") Exchange" in node]
    assert "html" not in shuffle


def test_loss_audit_reads_only_advert_identity_fields(spark, plan_of):
    pages = store_decoded_pages(
        make_df(spark, schemas.PAGE_CAPTURE, [make_capture(make_page_html("a"))])
    )
    read_schemas = [
        line
        for line in plan_of(losses.dropped_adverts(pages)).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert read_schemas and not any(
        "description" in schema or "price" in schema for schema in read_schemas
    )


def test_median_scans_facts_once_with_predicate_pushdown(spark, warehouse, plan_of):
    facts_df = warehouse.facts.overwrite(
        build_facts(make_raw_df(spark, [raw("a", 1), raw("b", 2)]))
    )
    summary_df = reports.category_summary(
        facts_df.filter(f"category = 'cars' AND scrape_date = '{day(1)}'")
    )
    summary_df.collect()
    plan = plan_of(summary_df)
    assert plan.partition("== Initial Plan ==")[0].count("Scan parquet") == 1
    assert (
        "EqualTo(category,cars)" in plan
        and "PartitionFilters" in plan
        and "title" not in plan
    )


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_does_not_fall_back_to_local_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    data_path = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(str(data_path)))
    assert data_path.exists()
    release_materialized(materialized_df)
    assert not data_path.exists()


def test_session_settings_are_restored_on_exit(spark):
    keys = "spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"
    with session_settings(spark, dict.fromkeys(keys, "3")):
        assert [spark.conf.get(key) for key in keys] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in keys] == ["8", None]
