"""Command-line interface. Spark configuration comes from `spark-submit` or `spark-defaults.conf` as usual."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import JOBS
from tillhouse.maintenance.housekeeping import find_superseded_folders
from tillhouse.plans.from_files import build_warehouse
from tillhouse.plans.report_pack import publish_reports
from tillhouse.plans.sql_access import DEFAULT_DATABASE, register_star
from tillhouse.reports import DEFAULT_YEAR
from tillhouse.sources.database import Database
from tillhouse.sources.files import Location
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.differences import compare_stars
from tillhouse.star.rebuild import open_star
from tillhouse.streaming.loaders import load_files_into_database


def build(
    spark: SparkSession,
    products: str,
    customers: str,
    transactions: str,
    out: str,
    strict: bool = False,
) -> DataFrame:
    """Build or update a warehouse from three folders of CSV files, and show its store scorecard."""
    return build_warehouse(
        products, customers, Inbox(transactions), Warehouse(spark, out), strict
    )


def load_database(
    spark: SparkSession,
    transactions: str,
    url: str,
    out: str,
    customer_table: str = "customers",
    product_table: str = "products",
    wide_table: str = "wide_orders",
) -> DataFrame:
    """Stream transaction files into a JDBC table, enriching them from the master tables in the same database."""
    database = Database.configured(spark, url)
    table_names = (customer_table, product_table, wide_table)
    return load_files_into_database(
        Inbox(transactions), database, *table_names, Warehouse(spark, out)
    )


def reports(spark: SparkSession, warehouse: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Publish the ten standard reports from a warehouse's star schema, and show their control totals."""
    tables = Warehouse(spark, warehouse)
    return publish_reports(open_star(tables), year, tables)


def sql(
    spark: SparkSession, warehouse: str, query: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Run a Spark SQL query against a warehouse's star schema and scorecard view."""
    register_star(Warehouse(spark, warehouse), database)
    spark.catalog.setCurrentDatabase(database)
    return spark.sql(query)


def superseded(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the warehouse folders superseded by later writes, with their sizes. Nothing is deleted."""
    folders = [
        (folder.path, folder.size())
        for folder in find_superseded_folders(Location(spark, warehouse))
    ]
    return spark.createDataFrame(sorted(folders), "folder STRING, bytes BIGINT")


def _add_command(
    subparsers: argparse._SubParsersAction, job: Callable[..., DataFrame]
) -> None:
    """Add a subcommand for `job`, with one option for each parameter after the Spark session."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        job.__name__, help=summary, description=description
    )
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty or default is None:
            subparser.add_argument(option, required=default is parameter.empty)
        elif default is False:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to this new folder"
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print otherwise; default: 20",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the tillhouse CLI."""
    jobs = [
        build,
        load_database,
        reports,
        sql,
        compare_stars,
        superseded,
        *JOBS.values(),
    ]
    run_command("tillhouse", "A retail sales warehouse on Spark.", jobs, argv)


def run_command(
    program: str,
    description: str,
    jobs: Sequence[Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Parse `argv` and run the selected job. On failure, the process exits with a non-zero status."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in jobs:
        _add_command(subparsers, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"{program} {job.__name__}").getOrCreate()
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
