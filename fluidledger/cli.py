"""CLI for the jobs. Exits with status 1 if a download fails validation, or 2 on invalid input."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from fluidledger.catalog import all_queries
from fluidledger.dashboard.filters import FilterState
from fluidledger.monitor.run import check_downloads
from fluidledger.plans import stages, star_refresh
from fluidledger.plans.downloads import load_exports
from fluidledger.plans.rebuild import STAGES, rebuild, refresh
from fluidledger.plans.restatement import restate
from fluidledger.preparation.lookups import LookupPaths
from fluidledger.session import session_builder
from fluidledger.sources.exports import read_disclosures
from fluidledger.sources.store import TableStore
from fluidledger.sources.tables import read_parquet
from fluidledger.star.csv_files import export_star_csv
from fluidledger.star.model import StoredStar
from fluidledger.streaming import deliveries, downloads

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_OPTIONS = {
    "--well-list": {
        "required": True,
        "help": "well register: tab-delimited file or Parquet table",
    },
    "--field-pools": {
        "required": True,
        "help": "field and pool list: CSV file or Parquet table",
    },
    "--licence-list": {
        "required": True,
        "help": "licence holders: CSV file or Parquet table",
    },
    "--supplier-map": {"help": "supplier spellings: CSV file or Parquet table"},
    "--baselines": {"help": "saved profiles: JSON folder or Parquet table"},
    "--save": {
        "action": "store_true",
        "help": "add the checked files' profiles to the baselines",
    },
    "--stop-after": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "the last stage to run",
    },
    "--interval": {
        "help": "keep running, such as '10 minutes'; by default stop once caught up"
    },
    "--year-min": {"type": int, "help": "first start year, by default 2011"},
    "--year-max": {"type": int, "help": "last start year"},
    "--operators": {"nargs": "+"},
    "--centres": {"nargs": "+"},
    "--formations": {"nargs": "+"},
    "--suppliers": {"nargs": "+"},
    "--purposes": {"nargs": "+"},
    "--purpose": {"help": "the purpose to drill into"},
    "--terms": {"nargs": "+", "help": "chemical names or CAS numbers to search for"},
    "--patterns": {
        "action": "store_const",
        "const": True,
        "help": "terms are regular expressions",
    },
    "--write": {"help": "write the whole result as Parquet to this new folder"},
    "--show": {
        "type": int,
        "default": 30,
        "help": "rows to print if nothing is written",
    },
}
_LOOKUPS = "--well-list --field-pools --licence-list --supplier-map"
_FILTERS = (
    "--year-min --year-max --operators --centres --formations --suppliers --purposes"
)

_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, usage: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, usage.split())
        return handler

    return register


def _lookups(args: Arguments) -> LookupPaths:
    return LookupPaths(
        args.well_list, args.field_pools, args.licence_list, args.supplier_map
    )


@_register_command("monitor", "downloads --baselines --supplier-map --save")
def _monitor(spark: SparkSession, args: Arguments) -> int:
    """Check downloads for drift."""
    result = check_downloads(
        spark, args.downloads, args.baselines, args.supplier_map, args.save
    )
    for finding in result.findings.orderBy(
        "file_id", "check_name", "subject"
    ).toLocalIterator():
        print(*(value for value in finding if value not in (None, "")), sep="\t")
    unmatched = result.unmatched_suppliers().orderBy("file_id", "supplier_name")
    for file_id, name, row_count in unmatched.toLocalIterator():
        print(file_id, "not in the supplier map", name, f"{row_count} row(s)", sep="\t")
    for (file_id,) in result.unchanged_files().toLocalIterator():
        print(file_id, "is the same file as the baseline")
    return 0 if result.passed() else 1


@_register_command("load-exports", "downloads output")
def _load_exports(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of exports into the standard schema, with side tables for the rest."""
    load_exports(spark, args.downloads, args.output)


@_register_command("ingest", "source output --supplier-map")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stage one: clean an export file or a raw table."""
    stages.ingest(spark, args.source, args.supplier_map, args.output)


@_register_command("normalize", "source output")
def _normalize(spark: SparkSession, args: Arguments) -> None:
    """Stage two: add pumped amounts and normalized concentrations."""
    stages.normalize(spark, args.source, args.output)


@_register_command("enrich", f"source output {_LOOKUPS}")
def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Stage three: add field, pool, formation and operator."""
    stages.enrich(spark, args.source, _lookups(args), args.output)


@_register_command("prepare", f"source output {_LOOKUPS}")
def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Run stages one to three in a single pass."""
    stages.prepare(spark, args.source, _lookups(args), args.output)


@_register_command("publish", "source output")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Stage four: write the star schema."""
    stages.publish(spark, args.source, args.output)


@_register_command("export-csv", "star folder")
def _export_csv(spark: SparkSession, args: Arguments) -> None:
    """Export a published star schema as CSV for reporting tools."""
    export_star_csv(StoredStar.load(spark, args.star), args.folder)


@_register_command("rebuild", f"source workspace {_LOOKUPS} --stop-after")
def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Run all four stages, skipping those that are already complete."""
    rebuild(spark, args.source, _lookups(args), args.workspace, args.stop_after)


@_register_command("refresh", f"downloads workspace {_LOOKUPS} --baselines")
def _refresh(spark: SparkSession, args: Arguments) -> int:
    """Validate the downloads and publish the latest one that passes."""
    result = refresh(
        spark, args.downloads, args.baselines, _lookups(args), args.workspace
    )
    return 1 if result.star is None else 0


@_register_command("restate", f"source workspace {_LOOKUPS}")
def _restate(spark: SparkSession, args: Arguments) -> None:
    """Add suggested variants to a copy of the supplier map, and republish the CSV files."""
    restate(spark, args.source, _lookups(args), args.workspace)
    unmatched = TableStore(spark, f"{args.workspace}/report").read("still_unmatched")
    for name, row_count in unmatched.orderBy("supplier_name").toLocalIterator():
        print("still not in the supplier map", name, f"{row_count} row(s)", sep="\t")


@_register_command("start-star", f"source star {_LOOKUPS}")
def _start_star(spark: SparkSession, args: Arguments) -> None:
    """Publish a star schema that supports incremental updates from monthly deliveries."""
    star_refresh.start_star(
        read_disclosures(spark, args.source), _lookups(args), args.star
    )


@_register_command("apply-deliveries", f"deliveries star {_LOOKUPS}")
def _apply_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Apply deliveries to a star schema created by start-star."""
    updates = read_parquet(spark, "disclosure_updates", args.deliveries)
    star_refresh.refresh_star(updates, _lookups(args), args.star)


@_register_command(
    "stream-monitor", "landing output --baselines --supplier-map --interval"
)
def _stream_monitor(spark: SparkSession, args: Arguments) -> None:
    """Check each incoming download for drift against the previous one."""
    paths = (args.landing, args.baselines, args.supplier_map, args.output)
    downloads.start_source_monitor(spark, *paths, args.interval).awaitTermination()


@_register_command("stream-rows", f"landing output {_LOOKUPS} --interval")
def _stream_rows(spark: SparkSession, args: Arguments) -> None:
    """Clean, enrich and store delivered rows as they land."""
    paths = (args.landing, _lookups(args), args.output)
    deliveries.start_enriched_rows(spark, *paths, args.interval).awaitTermination()


@_register_command("stream-submissions", "landing output --interval")
def _stream_submissions(spark: SparkSession, args: Arguments) -> None:
    """Maintain a summary of each job's latest submission."""
    paths = (args.landing, args.output)
    deliveries.start_latest_submissions(spark, *paths, args.interval).awaitTermination()


@_register_command("stream-activity", "landing output --interval")
def _stream_activity(spark: SparkSession, args: Arguments) -> None:
    """Maintain job and row counts per field centre and month."""
    paths = (args.landing, args.output)
    deliveries.start_monthly_activity(spark, *paths, args.interval).awaitTermination()


@_register_command("stream-alerts", "landing output --supplier-map --interval")
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Emit one alert per name variant missing from the supplier map."""
    paths = (args.landing, args.supplier_map, args.output)
    deliveries.start_supplier_alerts(spark, *paths, args.interval).awaitTermination()


@_register_command(
    "query", f"name data {_FILTERS} --purpose --terms --patterns --write --show"
)
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of raw tables, or a dashboard query on a star schema."""
    query = all_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"unknown query '{args.name}'; the command 'list' shows them all"
        )
    params = {name: value for name, value in vars(args).items() if value is not None}
    options = {
        name: params[name]
        for name in ("purpose", "terms", "patterns")
        if name in params
    }
    filters = {f.name: params[f.name] for f in fields(FilterState) if f.name in params}
    if filters:
        options["state"] = FilterState(**filters)
    if unsupported := set(options) - set(inspect.signature(query).parameters):
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    result = query(spark, args.data, **options)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fluidledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries.")
    for name, (handler, usage) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in usage:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fluidledger").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        return handler(session_builder().getOrCreate(), args) or 0
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        log.error("%s", exc)
        return 2
