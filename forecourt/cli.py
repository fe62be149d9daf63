"""Command-line interface. See ``python -m forecourt --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.daily import daily_update, initial_load
from forecourt.jobs.imports import land_csv
from forecourt.jobs.raw_zone import detail_pass_resume, export_csv
from forecourt.jobs.warehouse import LoadMode, load_warehouse
from forecourt.registry import JOBS, REPORTS
from forecourt.reporting import logger
from forecourt.session import build_session
from forecourt.sources.lake import LAKE_DIR_CONF, WAREHOUSE_DIR_CONF, Lake
from forecourt.sources.schemas import INPUT_SCHEMAS, schema
from forecourt.streaming import crawl, records
from forecourt.streaming.landing import read_landing_stream

# Maps each stream name to its job and the landing tables it reads.
STREAMS = {
    "first_seen_ads": (crawl.track_first_sightings, ["search_pages"]),
    "detail_history": (crawl.track_details, ["ad_pages"]),
    "fetch_outcomes": (crawl.track_fetch_outcomes, ["ad_pages"]),
    "listing_detail_join": (
        records.pair_listings_with_details,
        ["listing_raw", "detail_raw"],
    ),
    "warehouse_upsert": (records.upsert_clean_listings, ["listing_raw"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_names()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        _run_command(spark or build_session(), args)
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    data_dir = args.data
    lake_dir = getattr(args, "lake", None) or args.data
    lake = Lake.open(spark, data_dir, lake_dir, getattr(args, "warehouse", None))
    match args.command:
        case "daily":
            daily_update(
                spark, data_dir, lake_dir, args.warehouse, args.load, args.next
            )
        case "init":
            initial_load(spark, data_dir, lake_dir, args.warehouse, args.instalment)
        case "details":
            detail_pass_resume(spark, data_dir, lake_dir, args.instalment)
        case "load":
            load_warehouse(lake, args.load)
        case "job":
            JOBS[args.name](spark, data_dir, lake_dir)
        case "report":
            _publish_report(lake, args.name).show(args.show, truncate=40)
        case "sql":
            lake.sql(args.query).show(args.show, truncate=40)
        case "stream":
            job, tables = STREAMS[args.name]
            streams = [
                read_landing_stream(
                    spark, f"{args.landing}/{table}", table, args.files_per_batch
                )
                for table in tables
            ]
            job(*streams, lake, args.every)
        case "superseded":
            for path in lake.table(args.table, schema()).superseded():
                print(path)
        case "export-csv":
            export_csv(spark, data_dir, lake_dir, table=args.table)
        case "land-csv":
            land_csv(spark, data_dir, table=args.table, source=args.source)


def _publish_report(lake: Lake, name: str) -> DataFrame:
    path_conf = {LAKE_DIR_CONF: lake.root, WAREHOUSE_DIR_CONF: lake.warehouse_dir}
    for key, path in path_conf.items():
        lake.spark.conf.set(key, path)
    try:
        return lake.publish_report(name, REPORTS[name](lake.spark, lake.data_dir))
    finally:
        for key in path_conf:
            lake.spark.conf.unset(key)


def _print_names() -> None:
    streams = {name: job for name, (job, _) in STREAMS.items()}
    for command, functions in {
        "job": JOBS,
        "report": REPORTS,
        "stream": streams,
    }.items():
        for name, function in functions.items():
            print(f"{command} {name}: {function.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "forecourt", description="Used-car listings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs, reports and streams")

    def add_command(
        name: str, help_text: str, lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--data", required=True, help="folder of the landed input tables"
        )
        if lake:
            subparser.add_argument(
                "--lake", help="folder of the zones (default: the data folder)"
            )
        return subparser

    init = add_command(
        "init", "build the histories and the warehouse from landed pages alone"
    )
    details = add_command(
        "details", "extract the details of all listed ads that have none"
    )
    for subparser in (init, details):
        subparser.add_argument(
            "--instalment", type=int, help="ads to extract between two saves"
        )

    daily = add_command(
        "daily", "refresh the histories, join and clean them, load the warehouse"
    )
    daily.add_argument(
        "--next", action="store_true", help="also take in the *_next page tables"
    )
    load = add_command("load", "load the clean table into the warehouse")
    for subparser in (daily, load):
        modes = subparser.add_mutually_exclusive_group()
        for flag, mode, help_text in (
            ("--all-columns", LoadMode.UPSERT, "replace every column of stored ads"),
            (
                "--full-reload",
                LoadMode.FULL_RELOAD,
                "recreate the warehouse from the clean table",
            ),
        ):
            modes.add_argument(
                flag, dest="load", action="store_const", const=mode, help=help_text
            )
        subparser.set_defaults(load=LoadMode.MERGE)

    add_command("job", "run one batch job").add_argument(
        "name", choices=JOBS, metavar="NAME"
    )

    report = add_command("report", "store a report in the lake and show its first rows")
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    sql = add_command(
        "sql", "run a query that names tables in braces, as in {warehouse_ads}"
    )
    sql.add_argument("query")
    for subparser in (report, sql):
        subparser.add_argument("--show", type=int, default=20, help="rows to print")

    stream = add_command("stream", "keep a table current from files as they land")
    stream.add_argument("name", choices=STREAMS, metavar="NAME")
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per table"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    for subparser in (init, daily, load, report, sql, stream):
        subparser.add_argument(
            "--warehouse", help="folder of the warehouse (default: in the lake)"
        )

    superseded = add_command(
        "superseded", "print the folders of a stored table that are no longer read"
    )
    superseded.add_argument("table", help="its path in the lake, such as warehouse/ads")

    add_command("export-csv", "write a table as CSV files").add_argument(
        "table", choices=INPUT_SCHEMAS
    )
    landing = add_command("land-csv", "land CSV files as an input table", lake=False)
    landing.add_argument("table", choices=INPUT_SCHEMAS)
    landing.add_argument("source", help="a CSV file or a folder of them")
    return parser
