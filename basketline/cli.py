"""The command line: `python -m basketline <command>`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketline.config import (
    BASE_WINDOW,
    BASKET_LEVEL,
    REPORT_WINDOW,
    DateWindow,
    IndexConfig,
)
from basketline.errors import CheckFailedError, MissingColumnsError
from basketline.functions.parsing import Notation
from basketline.functions.periods import GRANULARITIES
from basketline.models.classifier import NameClassifier, classify_catalog
from basketline.plans import ingest as ingest_jobs
from basketline.plans.file_ledger import FileLedger
from basketline.plans.full_run import run_pipeline
from basketline.plans.price_table import PriceTable
from basketline.plans.quarantine import Quarantine
from basketline.plans.report import IndexReport, calculate_index
from basketline.plans.restatement import RestatedHistory
from basketline.plans.transcode import transcode_folder
from basketline.queries.catalog import get_all_queries
from basketline.session import build_session
from basketline.sources.csv_files import audit_files
from basketline.sources.database import Database
from basketline.sources.listing import ANY_CASE_CSV, list_files
from basketline.sources.tables import Tables
from basketline.streaming import aggregates, lines
from basketline.streaming.folder import FolderIngest
from basketline.streaming.job import StreamJob, read_feed_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_FEED_JOBS: dict[str, Callable[[Tables, str], StreamJob]] = {
    "clean": lambda tables, root: lines.CleanFeed(tables.spark, root),
    "alerts": lambda tables, root: lines.PriceAlerts(tables.spark, root, tables.prices),
    "index": lambda tables, root: aggregates.DailyIndex(
        tables.spark, root, tables.categories
    ),
    "latest": lambda tables, root: aggregates.LatestPrices(tables.spark, root),
    "sliding": lambda tables, root: aggregates.SlidingCategoryPrices(
        tables.spark, root
    ),
    "runs": lambda tables, root: aggregates.DeliveryRuns(tables.spark, root),
}
_HELP = {
    "folder": "folder of delivered CSV files",
    "data_folder": "folder with daily_price/, products.csv and categories.csv",
    "output_folder": "folder to write to; created if absent",
    "store": "folder in which this job keeps its tables and its progress",
    "database": "TOML file that describes the tables, or a folder of Parquet tables",
    "tables": "folder of Parquet tables",
    "quarantine": "folder of a stored quarantine table",
    "model": "folder in which the model is kept",
    "table": "name of a table",
    "statement": "Spark SQL, with :name for each parameter",
}


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the encoding, header and health of every CSV file in a folder."""
    return audit_files(
        list_files(spark, args.folder, ANY_CASE_CSV), encoding=args.encoding
    ).files


def transcode(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite a folder of CSV files in one encoding."""
    return transcode_folder(
        spark, args.folder, args.output_folder, args.to, args.encoding
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean price table from the deliveries, and fill the category file."""
    result = ingest_jobs.ingest_prices(
        spark, args.data_folder, args.deliveries, args.encoding, _build_notation(args)
    )
    print(result.price_table)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the files that are new since the last run, or keep watching for them."""
    if args.every:
        job = FolderIngest(spark, args.store, args.folder)
        job.run(job.arrivals(), args.every)
        return job.ledger.entries()
    ledger = FileLedger(spark, args.store)
    run_no = ledger.ingest_folder(args.folder)
    return ledger.entries().filter(col("run_no") == run_no)


def restate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Follow a folder's added, corrected and withdrawn files, and show how the index is revised."""
    history = RestatedHistory(spark, args.store, _config(args))
    history.run(
        args.folder, _open_database(spark, args).table("categories"), args.encoding
    )
    return history.revisions()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge a stored price table's small files, and print the folders that it no longer needs."""
    table = PriceTable(spark, args.store)
    log.info("rewrote %d months", len(table.compact(args.megabytes << 20)))
    print(*table.superseded_folders(), sep="\n")


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move the quarantined rows that further notations can read to a stored price table."""
    return Quarantine(spark, args.quarantine).repair(
        _build_notation(args), PriceTable(spark, args.store)
    )


def learn(spark: SparkSession, args: Arguments) -> DataFrame:
    """Learn categories from the catalog's product names, and save the model."""
    return classify_catalog(Tables(spark, args.tables).products, args.model)


def classify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Propose a category for each product with a saved model."""
    products = (
        _open_database(spark, args).table(args.table).select("product_id", "name")
    )
    return NameClassifier.load(spark, args.model).predict(products)


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a stored table up to date with the live feed, or keep it so."""
    tables = Tables(spark, args.tables)
    job = _FEED_JOBS[args.job](tables, args.store)
    job.run(read_feed_stream(spark, tables.path("raw_prices")), args.every)
    return job.read()


def index(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the index for one granularity."""
    return calculate_index(
        *_load_index_inputs(spark, args), args.granularity, _config(args)
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Write the combined daily and monthly report and the trend table."""
    calculated = IndexReport.calculate(*_load_index_inputs(spark, args), _config(args))
    print(calculated.write_combined(args.output_folder))
    print(calculated.write_trend(args.output_folder))


def run(spark: SparkSession, args: Arguments) -> None:
    """Transcode, ingest and report in one go."""
    result = run_pipeline(
        spark,
        args.data_folder,
        args.output_folder,
        _config(args),
        args.encoding,
        _build_notation(args),
    )
    print(result.report, result.trend, sep="\n")


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL against the database."""
    return _open_database(spark, args).query(args.statement, dict(args.set))


def preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show three rows of a table, to confirm that it can be read and has data."""
    return _open_database(spark, args).preview(args.table).require_rows()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made queries."""
    return get_all_queries()[args.name](spark, args.tables)


def build_parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--save", metavar="PATH", help="write the result as Parquet")
    result.add_argument("--show", type=int, default=40, help="rows to print otherwise")
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--encoding", help="of files without a byte-order mark; detected if absent"
    )
    notation = argparse.ArgumentParser(add_help=False)
    for flag, example in (("--date-layout", "d.M.yyyy"), ("--currency-mark", "$")):
        notation.add_argument(
            flag, action="append", default=[], help=f"also read, as in {example}"
        )
    repeat = argparse.ArgumentParser(add_help=False)
    repeat.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in "1 minute"'
    )
    windows = argparse.ArgumentParser(add_help=False)
    for flag, window in (("--base", BASE_WINDOW), ("--period", REPORT_WINDOW)):
        ends = window.start, window.end
        windows.add_argument(
            flag, nargs=2, type=date.fromisoformat, default=ends, metavar="DAY"
        )
    windows.add_argument(
        "--level", default=BASKET_LEVEL, help="tree level that holds the weights"
    )

    parser = argparse.ArgumentParser(
        prog="basketline", description="Consumer price indexes."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        action: Callable, paths: Sequence[str], *shared: argparse.ArgumentParser
    ) -> Callable:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, parents=shared
        )
        command.set_defaults(action=action)
        for name in paths:
            command.add_argument(name, help=_HELP[name])
        return command.add_argument

    add(audit, ["folder"], files, result)
    option = add(transcode, ["folder", "output_folder"], files, result)
    option("--to", default="utf-8", help="target encoding")
    option = add(ingest, ["data_folder"], files, notation)
    option(
        "--deliveries",
        default=ingest_jobs.DELIVERY_FOLDER,
        help="subfolder of price files",
    )
    add(load, ["folder", "store"], repeat, result)
    add(restate, ["folder", "database", "store"], files, windows, result)
    option = add(compact, ["store"])
    option("--megabytes", type=int, default=128, help="target size of a file")
    add(repair, ["quarantine", "store"], notation, result)
    add(learn, ["tables", "model"], result)
    add(classify, ["database", "table", "model"], result)
    option = add(follow, ["tables", "store"], repeat, result)
    option("job", choices=_FEED_JOBS)
    option = add(index, ["database"], windows, result)
    option("--granularity", choices=GRANULARITIES, default="month")
    add(report, ["database", "output_folder"], windows)
    add(run, ["data_folder", "output_folder"], windows, files, notation)
    option = add(sql, ["database", "statement"], result)
    option("--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))
    add(preview, ["database", "table"], result)
    option = add(query, ["tables"], result)
    option(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an input guard stopped it."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketline").setLevel(logging.INFO)
    try:
        table = args.action(build_session(), args)
    except (CheckFailedError, MissingColumnsError) as error:
        log.error("%s", error)
        return 1
    if table is not None and args.save:
        table.write.parquet(args.save)
    elif table is not None:
        table.show(args.show, truncate=False)
    return 0


def _config(args: Arguments) -> IndexConfig:
    return IndexConfig(DateWindow(*args.base), DateWindow(*args.period), args.level)


def _build_notation(args: Arguments) -> Notation:
    return Notation(args.date_layout, args.currency_mark)


def _open_database(spark: SparkSession, args: Arguments) -> Database:
    described = args.database.endswith(".toml")
    return (Database.from_file if described else Database.of_folder)(
        spark, args.database
    )


def _load_index_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    database = _open_database(spark, args)
    return database.table("commodity_prices"), database.table("categories")
