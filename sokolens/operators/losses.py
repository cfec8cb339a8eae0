"""Report the pages and adverts in a scrape that produce no listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sokolens import rules, schemas
from sokolens.functions.text import is_not_blank
from sokolens.operators.adverts import with_listing_id, with_listing_url
from sokolens.operators.checks import union_all
from sokolens.operators.crawl import PAGE_KEY, UNUSABLE
from sokolens.operators.pages import page_adverts
from sokolens.operators.skew import with_group_aggregates

RUN_KEY = ["scrape_date", "category"]
DROP_REASONS = ("undecodable", "untitled", "repeated")

# Running totals are computed in buckets of this many page numbers, so no single task gets all pages of a run.
PAGES_PER_STRETCH = 10_000


def dropped_adverts(pages: DataFrame, origin: str = rules.SITE_ORIGIN) -> DataFrame:
    """Return each advert dropped from the decoded pages, with its capture, slot and first applicable `reason`."""
    adverts_df = page_adverts(pages, "title", "guid", "slug", "url")
    with_id_df = with_listing_id(
        with_listing_url(adverts_df.filter(is_not_blank("title")), origin)
    )
    keyed_df = with_id_df.filter("natural_id IS NOT NULL").select(
        *PAGE_KEY, "capture_id", "slot", "natural_id"
    )
    position = F.struct("page_num", "slot")
    dropped_dfs = (
        pages.withColumn("slot", F.explode(F.array_except("slots", "adverts.slot"))),
        adverts_df.filter(~is_not_blank("title")),
        with_group_aggregates(
            keyed_df, [*RUN_KEY, "natural_id"], first=F.min(position)
        ).filter(position != F.col("first")),
    )
    labelled_dfs = (
        df.withColumn("reason", F.lit(reason))
        for reason, df in zip(DROP_REASONS, dropped_dfs)
    )
    return union_all(df.select(*schemas.DROPPED_ADVERT) for df in labelled_dfs)


def page_losses(pages: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Return each page's `status` and its counts of adverts found, dropped (by reason) and kept."""
    status = F.when(F.col("preference") == UNUSABLE, "unfetched").when(
        F.isnull("slots"), "no_payload"
    )
    found_count = F.zeroifnull(F.array_size("slots")).cast("bigint")
    count_cols = [f"{reason}_count" for reason in DROP_REASONS]
    count_exprs = (
        F.count_if(F.col("reason") == reason).alias(name)
        for reason, name in zip(DROP_REASONS, count_cols)
    )
    return (
        pages.select(
            *PAGE_KEY,
            status.otherwise("decoded").alias("status"),
            found_count.alias("found_count"),
        )
        .join(dropped_df.groupBy(*PAGE_KEY).agg(*count_exprs), list(PAGE_KEY), "left")
        .fillna(0, count_cols)
        .withColumn("kept_count", F.expr(" - ".join(["found_count", *count_cols])))
    )


def run_losses(page_losses_df: DataFrame) -> DataFrame:
    """Aggregate the output of `page_losses` by run."""
    return page_losses_df.groupBy(*RUN_KEY).agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("status") == "unfetched").alias("unfetched_pages"),
        F.count_if(F.col("status") == "no_payload").alias("pages_without_payload"),
        *(
            F.sum(name).alias(name)
            for name in page_losses_df.columns
            if name.endswith("_count")
        ),
    )


def with_running_total(page_losses_df: DataFrame) -> DataFrame:
    """Add each run's `running_total` of kept listings, including the current page, and an `empty_run` flag."""
    pages_df = page_losses_df.withColumn(
        "stretch", F.floor(F.col("page_num") / PAGES_PER_STRETCH)
    )
    run_window = Window.partitionBy(*RUN_KEY)
    kept_sum = F.sum("kept_count")
    offsets_df = pages_df.groupBy(*RUN_KEY, "stretch").agg(
        (F.sum(kept_sum).over(run_window.orderBy("stretch")) - kept_sum).alias(
            "running_total"
        ),
        (F.sum(kept_sum).over(run_window) == 0).alias("empty_run"),
    )
    cumsum = kept_sum.over(Window.partitionBy(*RUN_KEY, "stretch").orderBy("page_num"))
    totals_df = pages_df.join(offsets_df, [*RUN_KEY, "stretch"]).withColumn(
        "running_total", F.col("running_total") + cumsum
    )
    return totals_df.select(*page_losses_df.columns, "running_total", "empty_run")
