"""Run the lake's jobs and reports from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docketlake.forms import ANNUAL_REPORT
from docketlake.functions.identifiers import mask_cik
from docketlake.functions.matching import CIK_RULE, IdentifierRule
from docketlake.lake import ZONES, Lake
from docketlake.operators.curate import Mask, create_tickers_df
from docketlake.operators.grants import DEFAULT_ROLE_GRANTS, AccessDenied
from docketlake.operators.ingest import ANNUAL_REPORTS, RecordSelection
from docketlake.operators.masking import create_keyed_mask
from docketlake.plans import (
    audit,
    build,
    classification,
    compaction,
    crawler,
    curated_zone,
    ingest,
    raw_zone,
    refined_zone,
)
from docketlake.plans.role_sql import InvalidResultLocationError, RoleSession
from docketlake.queries.index import all_queries
from docketlake.schemas import INPUT_TABLE_SCHEMAS
from docketlake.session import build_session
from docketlake.sources import json_files
from docketlake.sources.csv_files import read_csv
from docketlake.sources.inventory import list_objects
from docketlake.sources.tables import create_local_dataframe
from docketlake.sources.writing import overwrite_and_reload, write_files
from docketlake.streaming.jobs import STREAM_JOBS
from docketlake.streaming.runner import StreamRunner, await_all

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Report = dict[str, Any]
Command = Callable[[SparkSession, Arguments], Report]


def _lake(args: Arguments) -> Lake:
    return Lake(args.lake, args.database, dict(args.zone_at))


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table as CSV with a header if the location ends in .csv, else as Parquet."""
    if location.endswith(".csv"):
        return read_csv(spark, location, INPUT_TABLE_SCHEMAS[name])
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(location)


def _load_tickers(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        _table(spark, args.tickers, "tickers")
        if args.tickers
        else create_tickers_df(spark)
    )


def _get_mask(spark: SparkSession, args: Arguments) -> Mask:
    return (
        create_keyed_mask(spark, args.key_file.read_bytes())
        if args.key_file
        else mask_cik
    )


def _load_inventory(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return _table(spark, args.inventory, "lake_objects") if args.inventory else None


def _load_json_sources(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    if args.json_files:
        documents = json_files.read_documents(spark, args.documents)
        pages = json_files.read_history_pages(spark, args.pages)
    else:
        documents = _table(spark, args.documents, "submissions")
        pages = _table(spark, args.pages, "history_pages")
    return [_table(spark, args.registry, "filers"), documents, pages]


def _build_selection(args: Arguments) -> RecordSelection:
    return RecordSelection(tuple(args.forms) or None, args.max_per_filer or None)


def _build(spark: SparkSession, args: Arguments) -> Report:
    """Build all zones from the fetched JSON."""
    sources = build.Sources(
        *_load_json_sources(spark, args),
        _load_tickers(spark, args),
        _build_selection(args),
        _get_mask(spark, args)
    )
    return build.build_lake(sources, _lake(args), args.resume, args.last_stage)


def _ingest(spark: SparkSession, args: Arguments) -> Report:
    """Save the registered filers' valid, deduplicated filings as CSV."""
    return asdict(
        ingest.ingest_filings(
            *_load_json_sources(spark, args), _lake(args), _build_selection(args)
        )
    )


def _land(spark: SparkSession, args: Arguments) -> Report:
    """Load a CSV of filings into the raw zone, overwriting the affected month partitions."""
    lake = _lake(args)
    report = raw_zone.land_csv(spark, args.csv or lake.fetched_csv, lake)
    return {"landed": report.landed, "set_aside": report.set_aside}


def _curate(spark: SparkSession, args: Arguments) -> Report:
    """Overwrite the curated table with cleaned, masked rows from the raw table."""
    report = curated_zone.curate(
        spark, _load_tickers(spark, args), _lake(args), mask=_get_mask(spark, args)
    )
    return asdict(report)


def _refine(spark: SparkSession, args: Arguments) -> Report:
    """Rebuild the two refined rollups from the curated table."""
    return asdict(refined_zone.refine(spark, _lake(args)))


def _merge(spark: SparkSession, args: Arguments) -> Report:
    """Merge fetched records into the curated table and refresh the rollups."""
    lake = _lake(args)
    records = _table(spark, args.filings, "filings")
    n_rows = curated_zone.merge_batch(
        records, _load_tickers(spark, args), lake, _get_mask(spark, args)
    )
    changes = refined_zone.refresh_rollups(spark, lake)
    return {"rows_written": n_rows, "company_years_changed": changes.count()}


def _compact(spark: SparkSession, args: Arguments) -> Report:
    """Compact the curated table's fragmented month partitions."""
    partition_stats = compaction.compact(spark, _lake(args).curated)
    files_before, files_after = (
        partition_stats.groupBy().sum("files_before", "files_after").first()
    )
    return {"files_before": files_before, "files_after": files_after}


def _crawl(spark: SparkSession, args: Arguments) -> Report:
    """Discover a table's schema and partitions, and register it in the catalog."""
    if args.parquet:
        table = crawler.crawl_parquet_table(
            spark, args.parquet, _lake(args), args.prefix
        )
        return dict(table.read(spark).dtypes)
    lake = _lake(args)
    crawler.crawl_raw_table(spark, lake, _load_inventory(spark, args), args.prefix)
    return dict(replace(lake.raw, name=args.prefix + lake.raw.name).read(spark).dtypes)


def _audit(spark: SparkSession, args: Arguments) -> Report:
    """Reconcile raw and curated monthly counts, and check the stored files for data leaks."""
    lake = _lake(args)
    monthly_counts = overwrite_and_reload(
        audit.reconcile_zones(spark, lake), lake.path("governance", "month_tallies")
    )
    column_audit = overwrite_and_reload(
        audit.audit_columns(spark, lake), lake.path("governance", "stored_columns")
    )
    return {
        "months": dict(monthly_counts.groupBy("status").count().collect()),
        "columns": dict(column_audit.groupBy("verdict").count().collect()),
    }


def _classify(spark: SparkSession, args: Arguments) -> Report:
    """Scan a zone's new objects for an identifier."""
    rule = IdentifierRule(
        args.rule_name, args.pattern, tuple(args.keywords), args.max_distance
    )
    if args.ledger:
        ledger = _table(spark, args.ledger, "scan_ledger")
    else:
        ledger = create_local_dataframe(spark, [], INPUT_TABLE_SCHEMAS["scan_ledger"])
    lake = _lake(args)
    objects = _load_inventory(spark, args) or list_objects(
        spark, args.zone, lake.path(args.zone)
    )
    findings = classification.classify_zone(objects, ledger, lake, args.zone, rule)
    return {"findings": findings.count()}


def _sql(spark: SparkSession, args: Arguments) -> Report:
    """Run a query under a role's column grants and save the result as CSV."""
    lake = _lake(args)
    if args.grants:
        events = _table(spark, args.grants, "grant_events")
        session = RoleSession.of_principal(lake, events, args.role)
    else:
        session = RoleSession(spark, lake, DEFAULT_ROLE_GRANTS.get(args.role, ()))
    return asdict(session.save(args.statement, args.output))


def _stream(spark: SparkSession, args: Arguments) -> Report:
    """Run streaming jobs against a directory of input tables."""
    runner = StreamRunner(
        _lake(args),
        args.interval,
        state_partitions=args.state_partitions,
        mask=_get_mask(spark, args),
    )
    jobs = (STREAM_JOBS[name] for name in args.jobs)
    await_all(query for job in jobs for query in job.start(spark, args.tables, runner))
    return {"caught_up": args.jobs}


def _query(spark: SparkSession, args: Arguments) -> Report:
    """Run a query against a directory of input tables, and show or save its result."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        return {"n_rows": write_files(result, args.output, mode="errorifexists")}
    result.show(truncate=False)
    return {}


def _build_parser() -> argparse.ArgumentParser:
    lake, sources, key, inventory = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    key.add_argument("--key-file", type=Path, help="mask with this secret key")
    curation = argparse.ArgumentParser(add_help=False, parents=[key])
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--database", default=Lake.database_name, help="its database in the catalog"
    )
    lake.add_argument(
        "--zone-at",
        nargs=2,
        action="append",
        default=[],
        metavar=("ZONE", "LOCATION"),
        help="keep a zone outside the root folder",
    )
    sources.add_argument(
        "--registry", required=True, help="table of company_ord, company, cik"
    )
    sources.add_argument(
        "--documents", required=True, help="table of the filers' documents"
    )
    sources.add_argument("--pages", required=True, help="table of their history pages")
    sources.add_argument(
        "--json-files", action="store_true", help="these two are folders of JSON"
    )
    sources.add_argument(
        "--forms", nargs="*", default=[ANNUAL_REPORT], help="give none for all"
    )
    sources.add_argument(
        "--max-per-filer",
        type=int,
        default=ANNUAL_REPORTS.max_per_filer,
        help="0 for no limit",
    )
    curation.add_argument(
        "--tickers", help="table of company, ticker; default: the built-in names"
    )
    inventory.add_argument(
        "--inventory", help="table of object versions; default: list the zone"
    )

    parser = argparse.ArgumentParser(prog="docketlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        command = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("build", _build, lake, sources, curation)
    command.add_argument(
        "--resume", action="store_true", help="keep the completed stages"
    )
    command.add_argument("--last-stage", choices=build.STAGES, default="refined")

    add_command("ingest", _ingest, lake, sources)

    command = add_command("land", _land, lake)
    command.add_argument(
        "--csv", help="file or folder to load; default: what ingest saved"
    )

    add_command("curate", _curate, lake, curation)

    add_command("refine", _refine, lake)

    command = add_command("merge", _merge, lake, curation)
    command.add_argument("--filings", required=True, help="table of fetched records")

    add_command("compact", _compact, lake)

    command = add_command("crawl", _crawl, lake, inventory)
    command.add_argument(
        "--parquet", help="folder of a Parquet table; default: the raw table"
    )
    command.add_argument(
        "--prefix", default="", help="put before the table's folder name"
    )

    add_command("audit", _audit, lake)

    command = add_command("classify", _classify, lake, inventory)
    command.add_argument("--zone", choices=ZONES, default="raw")
    command.add_argument(
        "--ledger", help="table of versions that another scanner has covered"
    )
    command.add_argument("--rule-name", default=CIK_RULE.name)
    command.add_argument("--pattern", default=CIK_RULE.value_pattern)
    command.add_argument("--keywords", nargs="+", default=CIK_RULE.keywords)
    command.add_argument("--max-distance", type=int, default=CIK_RULE.max_distance)

    command = add_command("sql", _sql, lake)
    command.add_argument("statement")
    command.add_argument("--role", required=True)
    command.add_argument(
        "--grants", help="table of grant events; default: the standing roles"
    )
    command.add_argument(
        "--output", required=True, help="a new folder outside the data zones"
    )

    command = add_command("stream", _stream, lake, key)
    command.add_argument("jobs", nargs="+", choices=STREAM_JOBS)
    command.add_argument("--tables", required=True, help="folder of the input tables")
    command.add_argument(
        "--interval", help="such as '1 minute'; default: catch up and end"
    )
    command.add_argument(
        "--state-partitions", type=int, help="counts at a job's first start only"
    )

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--tables", required=True, help="folder of the input tables")
    command.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its report as JSON and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("docketlake").setLevel(logging.INFO)
    try:
        report = args.run(spark or build_session(), args)
    except (
        AccessDenied,
        InvalidResultLocationError,
        build.ResumeMismatchError,
        FileNotFoundError,
    ) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    if report:
        print(json.dumps(report))
    return 0
