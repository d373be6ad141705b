"""Command-line interface. See `python -m ordermill --help`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermill.excel import write_workbooks
from ordermill.plans import compaction, etl, load, maintenance, publish
from ordermill.queries.catalog import discover_queries
from ordermill.rules import VALID_CATEGORIES, AuditSettings
from ordermill.session import build_session
from ordermill.sources import landing
from ordermill.storage import RunFolder, scratch_scope
from ordermill.streaming.loads import ingest_folder
from ordermill.warehouse import DEFAULT_BUCKETS, Warehouse


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, f"{args.output}/warehouse", args.prefix, args.buckets)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = AuditSettings(valid_categories=tuple(args.category or VALID_CATEGORIES))
    file_kinds = landing.MERGED_KINDS if args.skip_rar else landing.ALL_KINDS
    warehouse = _get_warehouse(spark, args)
    counts = etl.run_etl(
        spark, args.landing, args.output, warehouse, settings, file_kinds, args.excel
    )
    if counts is None:
        print("The delivered files hold no records; nothing was changed.")
    else:
        counts.show(truncate=False)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(spark, args).create()
    with RunFolder(spark, f"{args.output}/runs") as run_folder:
        load.catch_up(warehouse, run_folder)
        publish.publish_marts(warehouse.star(), warehouse, run_folder).show(
            truncate=False
        )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _get_warehouse(spark, args).create()
    with RunFolder(spark, f"{args.output}/runs") as run_folder:
        maintenance.restate_facts(
            spark.read.parquet(args.batch), warehouse, run_folder
        ).show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    with RunFolder(spark, f"{args.output}/runs") as run_folder:
        compaction.compact(_get_warehouse(spark, args).create(), run_folder).show(
            truncate=False
        )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    ledger = ingest_folder(spark, args.landing, args.output, args.every).finish()
    ledger.groupBy("status", "reason").count().show(truncate=False)


def _excel(spark: SparkSession, args: argparse.Namespace) -> None:
    write_workbooks(spark.read.parquet(args.table), args.target, args.sheet).show(
        truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Retail order ETL on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("run", help="load a landing folder and publish the marts")
    run.add_argument("landing", help="the folder of delivered files")
    run.add_argument(
        "--skip-rar", action="store_true", help="leave RAR archives unopened"
    )
    run.add_argument(
        "--excel", action="store_true", help="also export the reports as workbooks"
    )
    run.add_argument(
        "--category", action="append", help="a valid category; may be repeated"
    )
    run.set_defaults(job=_run)

    resume = commands.add_parser(
        "resume", help="finish a stopped load and publish the marts"
    )
    resume.set_defaults(job=_resume)

    restate = commands.add_parser(
        "restate", help="carry corrected lines into the fact and marts"
    )
    restate.add_argument("batch", help="a Parquet folder of cleaned order lines")
    restate.set_defaults(job=_restate)

    compact = commands.add_parser(
        "compact", help="consolidate the files of staging and the fact"
    )
    compact.set_defaults(job=_compact)

    for command in (run, resume, restate, compact):
        command.add_argument(
            "output", help="the folder for the warehouse and the runs' reports"
        )
        command.add_argument(
            "--prefix", default="", help="a prefix for the catalog's databases"
        )
        command.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="for a new warehouse: about one for each 128 MB that staging will reach",
        )

    watch = commands.add_parser(
        "watch", help="ingest each new file of a landing folder once"
    )
    watch.add_argument("landing", help="the folder of delivered files")
    watch.add_argument(
        "output", help="the folder for the merged lines, quarantine and ledger"
    )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    watch.set_defaults(job=_watch)

    excel = commands.add_parser(
        "excel", help="export a report or mart as Excel workbooks"
    )
    excel.add_argument("table", help="a Parquet folder that a run has written")
    excel.add_argument("target", help="a new folder for the workbooks")
    excel.add_argument("--sheet", default="Report", help="the name of the worksheet")
    excel.set_defaults(job=_excel)

    query = commands.add_parser("query", help="run a named query over a data folder")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `list`"
    )
    query.add_argument("data_dir", help="the folder of Parquet tables")
    query.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    query.set_defaults(job=_query)

    commands.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        args.job(spark, args)
