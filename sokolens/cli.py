"""Command-line interface: `python -m sokolens <command>`. The exit code is 1 when a data check fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sokolens import rules, schemas
from sokolens.plans import build, crawl, current, daily, load, publish, scoring
from sokolens.plans.quality import (
    ChecksFailed,
    check_staging,
    quarantine_rejects,
    run_checks,
)
from sokolens.queries.catalog import QUERIES
from sokolens.session import create_session
from sokolens.sources.csv_files import read_csv_files, read_delivered_files
from sokolens.sources.inputs import Inputs
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming import (
    capture_health,
    facts,
    loads,
    price_drops,
    refresh,
    sessions,
)
from sokolens.streaming.batches import read_landing_stream

log = logging.getLogger("sokolens")

# Maps each stream name to its input schema, its start function and the options that function accepts.
STREAMS = {
    "refresh": (schemas.PAGE_CAPTURE, refresh.start_refresh, "history", "origin"),
    "loads": (schemas.STAGING_FILE, loads.start_staging_loads, "history"),
    "facts": (schemas.RAW_LISTING, facts.start_fact_upserts),
    "price-drops": (schemas.RAW_LISTING, price_drops.start_price_drops),
    "sessions": (schemas.RAW_LISTING, sessions.start_sessions),
    "capture-health": (schemas.PAGE_CAPTURE, capture_health.start_capture_health),
}

MODELS = {
    "price": scoring.score_prices,
    "condition": scoring.score_conditions,
    "category": scoring.score_categories,
    "sell-through": scoring.score_sell_through,
}

ARGUMENTS = {
    "--input": {
        "default": ".",
        "help": "folder of input tables, each called <table>.parquet (default: .)",
    },
    "--warehouse": {
        "required": True,
        "help": "folder in which the jobs keep their tables",
    },
    "--history": {
        "help": "Parquet dataset of earlier raw listings, with which a new raw table starts"
    },
    "--raw": {
        "help": "Parquet dataset of raw listings to build from, instead of the warehouse's raw table"
    },
    "--csv": {
        "help": "folder of run_date=<day>/run_category=<name>/*.csv, to load instead of staging_files"
    },
    "--day": {
        "action": "append",
        "default": [],
        "type": date.fromisoformat,
        "help": "only this UTC day",
    },
    "--category": {"action": "append", "default": [], "help": "only this category"},
    "--origin": {
        "default": rules.SITE_ORIGIN,
        "help": "the site's address, for adverts with a relative URL",
    },
    "--landing": {"required": True, "help": "folder in which Parquet files arrive"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '10 minutes'"
    },
    "--max-files": {"type": int, "help": "the most files per batch"},
    "--output": {
        "help": "write the result to this new Parquet dataset instead of showing its first rows"
    },
    "--force": {"action": "store_true", "help": "export even if a data check fails"},
    "folder": {"help": "folder of CSV files, in any mix of layouts"},
    "model": {"choices": MODELS},
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
}


class Commands:
    """Command handlers: one method per subcommand, configured by the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.args.input)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def history(self) -> DataFrame | None:
        return self._raw_listings(self.args.history) if self.args.history else None

    @property
    def delivered_files(self) -> DataFrame:
        return (
            read_delivered_files(self.spark, self.args.csv)
            if self.args.csv
            else self.inputs.staging_files()
        )

    def daily(self) -> None:
        """Run the whole daily job: scrape, load, build, check and summarise."""
        scope = self.args.day, self.args.category, self.args.origin
        result = daily.run_from_captures(
            self.inputs.page_captures(), self.warehouse, self.history, *scope
        )
        result.checks.raise_for_failures()

    def deliveries(self) -> None:
        """Load delivered CSV files, then build, check and summarise."""
        files = self.delivered_files
        registry = self.inputs.category_registry()
        daily.run_from_deliveries(
            files, registry, self.warehouse, self.history
        ).checks.raise_for_failures()

    def plan(self) -> None:
        """List the pages that the requested crawls must fetch."""
        requests = self.inputs.crawl_requests()
        registry = self.inputs.category_registry()
        self._deliver(crawl.plan_crawl(requests, registry, self.warehouse))

    def scrape(self) -> None:
        """Parse stored pages into staging CSV."""
        scope = self.args.day, self.args.category, self.args.origin
        crawl.scrape_to_staging(self.inputs.page_captures(), self.warehouse, *scope)

    def load_staging(self) -> None:
        """Load the staging CSV that `scrape` wrote into the raw table."""
        load.load_staging_area(self.warehouse, self.args.day, self.history)

    def load(self) -> None:
        """Load delivered CSV files into the raw table."""
        load.load_deliveries(self.delivered_files, self.warehouse, self.history)

    def import_csv(self) -> None:
        """Import typed records from CSV files in any layout, and report files with missing columns."""
        load.import_records(
            read_csv_files(self.spark, self.args.folder), self.warehouse
        )

    def build(self) -> None:
        """Rebuild the fact table and the marts from the raw table."""
        build.build_models(
            self._raw_listings(self.args.raw or self.warehouse.raw.path), self.warehouse
        )

    def check(self) -> None:
        """Run the data checks on the stored models, and on the staging view of all rows loaded so far."""
        raw = self.warehouse.raw
        staged = build.define_staging_view(raw.read()) if raw.is_ready() else None
        run_checks(
            build.get_or_build_models(self.warehouse), self.warehouse, staged
        ).raise_for_failures()

    def check_load(self) -> None:
        """Check the staging view after a load, and list the snapshots whose facts are out of date."""
        report, snapshots = check_staging(self.warehouse)
        self._deliver(snapshots)
        report.raise_for_failures()

    def export(self) -> None:
        """Export the fact table and the marts for the report pages, if they pass the data checks."""
        models = build.get_or_build_models(self.warehouse)
        # Stored check results may come from an earlier build, so rerun the checks before exporting.
        if not self.args.force:
            run_checks(models, self.warehouse).raise_for_failures()
        publish.export_models(models, self.warehouse)

    def publish(self) -> None:
        """Compute the report datasets from the last export."""
        publish.publish_reports(publish.open_export(self.warehouse), self.warehouse)

    def current(self) -> None:
        """Merge stored facts into the table of each advert's latest state."""
        current.merge_current_listings(
            self.warehouse.facts.read(self.args.day or None), self.warehouse
        )

    def quarantine(self) -> None:
        """Store the raw rows that staging drops, and count each day's rows by outcome."""
        self._deliver(quarantine_rejects(self.warehouse.raw.read(), self.warehouse))

    def score(self) -> None:
        """Fit a text model to the stored facts, and store its predictions and test results."""
        MODELS[self.args.model](self.warehouse.facts.read(), self.warehouse)

    def stream(self) -> None:
        """Run a streaming job over a landing folder."""
        schema, start, *option_names = STREAMS[self.args.stream]
        df = read_landing_stream(
            self.spark, self.args.landing, schema, self.args.max_files
        )
        options = {"history": self.history, "origin": self.args.origin}
        start(
            df,
            self.warehouse,
            self.args.interval,
            **{name: options[name] for name in option_names},
        ).awaitTermination()

    def query(self) -> None:
        """Run one of the predefined queries."""
        self._deliver(QUERIES[self.args.query](self.spark, self.args.input))

    def _raw_listings(self, path: str) -> DataFrame:
        return self.spark.read.schema(schemas.ddl(schemas.RAW_LISTING)).parquet(path)

    def _deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=60)


_CRAWL_SCOPE_ARGS = ("--day", "--category", "--origin")

COMMANDS = {
    Commands.daily: ("--input", "--warehouse", "--history", *_CRAWL_SCOPE_ARGS),
    Commands.deliveries: ("--input", "--warehouse", "--history", "--csv"),
    Commands.plan: ("--input", "--warehouse", "--output"),
    Commands.scrape: ("--input", "--warehouse", *_CRAWL_SCOPE_ARGS),
    Commands.load_staging: ("--warehouse", "--history", "--day"),
    Commands.load: ("--input", "--warehouse", "--history", "--csv"),
    Commands.import_csv: ("folder", "--warehouse"),
    Commands.build: ("--warehouse", "--raw"),
    Commands.check: ("--warehouse",),
    Commands.check_load: ("--warehouse", "--output"),
    Commands.export: ("--warehouse", "--force"),
    Commands.publish: ("--warehouse",),
    Commands.current: ("--warehouse", "--day"),
    Commands.quarantine: ("--warehouse", "--output"),
    Commands.score: ("model", "--warehouse"),
    Commands.stream: (
        "stream",
        "--landing",
        "--warehouse",
        "--history",
        "--origin",
        "--interval",
        "--max-files",
    ),
    Commands.query: ("query", "--input", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sokolens", description="Market analytics for classified adverts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in arguments:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(Commands(SparkSession.getActiveSession() or create_session(), args))
    except ChecksFailed as exc:
        log.error("The run failed its checks: %s", exc)
        return 1
    return 0
