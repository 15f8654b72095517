"""Command-line interface for running batch loads, streaming jobs and built-in queries."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.frames import union_all
from tierhouse.plans.courier_income import (
    INCOME_HISTORY,
    backfill_income,
    recompute_income_month,
)
from tierhouse.plans.loads import (
    delivery_delta_load,
    delivery_full_load,
    messaging_delta_load,
    messaging_full_load,
)
from tierhouse.plans.staging import ChatFolder
from tierhouse.session import build_session
from tierhouse.sources.documents import EXPORTED_COLLECTIONS, read_export_files
from tierhouse.sources.extracts import Extracts, Sources
from tierhouse.sources.jdbc import DATABASE_URL_SETTING, Database
from tierhouse.sources.messaging import CHAT_FILES
from tierhouse.sources.rest import read_service
from tierhouse.sources.schemas import DELIVERY_SOURCES
from tierhouse.storage.warehouse import Warehouse


def _read_exports(spark: SparkSession, args: Namespace) -> Sources:
    if args.load_no is None:
        raise SystemExit("--exports needs --load-no")

    def read_collection(collection: str) -> DataFrame:
        path = f"{args.exports}/{dict(args.file).get(collection, f'{collection}.json')}"
        return read_export_files(
            spark, path, collection, args.load_no, arrays=args.arrays
        )

    return {
        "order_exports": read_collection("orders"),
        "doc_exports": union_all(map(read_collection, EXPORTED_COLLECTIONS)),
    }


def _load_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    sources = dict(_read_exports(spark, args)) if args.exports else {}
    if args.service:
        sources |= read_service(spark, args.service, pages=args.pages)
    supplied_tables = {*sources, "order_docs"} if args.exports else set(sources)
    extracts = Extracts(
        spark,
        args.landing,
        file_names=dict(args.file),
        log_columns=dict(args.log_column),
    )
    sources |= extracts.tables(
        *[table for table in args.tables if table not in supplied_tables]
    )
    return args.load(
        spark,
        sources,
        args.warehouse,
        args.loaded_at,
        args.month.year,
        args.month.month,
    )


def _load_messaging(spark: SparkSession, args: Namespace) -> DataFrame:
    chat_folder = ChatFolder(
        args.landing, dict(args.file), args.number_lines, not args.single_lines
    )
    return messaging_full_load(
        spark, chat_folder, args.warehouse, args.loaded_at, args.year
    )


def _load_messaging_delta(spark: SparkSession, args: Namespace) -> DataFrame:
    chat_folder = ChatFolder(
        args.landing, dict(args.file), line_breaks=not args.single_lines
    )
    sources = {file.table: chat_folder.read(spark, file) for file in CHAT_FILES}
    return messaging_delta_load(spark, sources, args.warehouse, args.loaded_at)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.publishing() as draft:
        if args.month:
            recompute_income_month(draft, args.month.year, args.month.month)
        else:
            backfill_income(draft)
    return warehouse.read(INCOME_HISTORY)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    stream_fn = resolve_name(f"tierhouse.streaming.queries:{args.name}")
    return stream_fn(spark, args.landing, Warehouse(spark, args.warehouse))


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    return resolve_name(f"tierhouse.{args.name}")(spark, args.landing)


def _read_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return Warehouse(spark, args.warehouse).read(args.name)


def _parse_year_month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m")


def _parse_name_mapping(text: str) -> tuple[str, str]:
    canonical_name, external_name = text.split("=", 1)
    return canonical_name, external_name


def _build_option_parser(*flags: str, **kwargs: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _build_parser() -> ArgumentParser:
    landing = _build_option_parser(
        "--landing", required=True, help="the folder of raw tables or CSV files"
    )
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="the warehouse folder"
    )
    loaded_at = _build_option_parser(
        "--loaded-at",
        required=True,
        type=datetime.fromisoformat,
        help="the UTC time naming the run",
    )
    mapping_kwargs = {"type": _parse_name_mapping, "action": "append", "default": []}
    file_names = _build_option_parser(
        "--file",
        **mapping_kwargs,
        metavar="SOURCE=NAME",
        help="a table's or collection's own file name",
    )
    single_lines = _build_option_parser(
        "--single-lines",
        action="store_true",
        help="no CSV field spans lines, which saves two shuffles",
    )
    load_options = (landing, warehouse, loaded_at, file_names)
    output_options = [
        _build_option_parser(
            "--output",
            help="write the result to this new Parquet folder instead of showing its first rows",
        ),
        _build_option_parser(
            "--database-table",
            help=f"replace this table of the database at {DATABASE_URL_SETTING} with it",
        ),
    ]
    parser = ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, summary: str, *parents: ArgumentParser, **defaults: object
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[*parents, *output_options]
        )
        subparser.set_defaults(**defaults)
        return subparser

    for name, summary, load_fn in (
        ("full-load", "load the delivery warehouse from scratch", delivery_full_load),
        ("delta-load", "bring the delivery warehouse up to date", delivery_delta_load),
    ):
        delivery_parser = add_command(
            name, summary, *load_options, run=_load_deliveries, load=load_fn
        )
        delivery_parser.add_argument(
            "--month",
            required=True,
            type=_parse_year_month,
            help="the month to report, as YYYY-MM",
        )
        delivery_parser.add_argument(
            "--tables",
            nargs="+",
            default=DELIVERY_SOURCES,
            help="the landing tables to read",
        )
        delivery_parser.add_argument(
            "--log-column",
            **mapping_kwargs,
            metavar="COLUMN=NAME",
            help="a log column's own name",
        )
        delivery_parser.add_argument(
            "--exports",
            help="take the collections from <collection>.json in this folder",
        )
        delivery_parser.add_argument(
            "--arrays",
            action="store_true",
            help="exports are JSON arrays, not JSON lines",
        )
        delivery_parser.add_argument(
            "--load-no",
            type=int,
            help="the number of these exports, higher than the last",
        )
        delivery_parser.add_argument(
            "--service", help="take the REST resources from this endpoint or folder"
        )
        delivery_parser.add_argument(
            "--pages",
            type=int,
            help="the number of pages per resource, if the service has any",
        )

    backfill_parser = add_command(
        "backfill",
        "store courier income for every month of the star",
        warehouse,
        run=_backfill,
    )
    backfill_parser.add_argument(
        "--month",
        type=_parse_year_month,
        help="recompute only this month, given as YYYY-MM",
    )

    add_command(
        "vault-delta",
        "add new CSV lines to the messaging vault",
        *load_options,
        single_lines,
        run=_load_messaging_delta,
    )
    vault_parser = add_command(
        "vault-load",
        "load the messaging warehouse",
        *load_options,
        single_lines,
        run=_load_messaging,
    )
    vault_parser.add_argument(
        "--year", required=True, type=int, help="the year for which ages are computed"
    )
    vault_parser.add_argument(
        "--number-lines", action="store_true", help="the files have no line_no column"
    )

    stream_parser = add_command(
        "stream", "let a stream catch up", landing, warehouse, run=_run_stream
    )
    stream_parser.add_argument("name", help="for example stream_chat_sessions")
    query_parser = add_command(
        "query", "run a ready-made query", landing, run=_run_query
    )
    query_parser.add_argument(
        "name",
        help="its path in the package, for example reports.orders.menu_price_audit",
    )
    table_parser = add_command(
        "table", "read a published table", warehouse, run=_read_table
    )
    table_parser.add_argument("name", help="for example star/dim_clients")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and write its result to Parquet, a database table or the console."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = args.run(spark, args)
    if args.output:
        result_df.write.parquet(args.output)
    if args.database_table:
        Database(spark, spark.conf.get(DATABASE_URL_SETTING)).replace_rows(
            args.database_table, result_df
        )
    if not args.output and not args.database_table:
        result_df.show(truncate=40)
