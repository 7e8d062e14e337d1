"""Register the published star schema in the catalog for SQL users and reporting tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.reports.scorecard_view import scorecard_query
from tillhouse.reports.stores import SCORECARD_VIEW
from tillhouse.sources.catalog import qualified_name, register_tables
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import DIMENSIONS, FACT_SALES
from tillhouse.star.rebuild import STAR, build_star
from tillhouse.star.sales import booked_sales

DEFAULT_DATABASE = "retail"

_REGISTRATION_ORDER = [*DIMENSIONS.values(), FACT_SALES]


def register_star(warehouse: Warehouse, database: str = DEFAULT_DATABASE) -> list[str]:
    """Register the latest star schema's six tables and the scorecard view in `database`, and return their names."""
    refresh_star_tables(warehouse, database)
    query = scorecard_query(
        qualified_name(database, FACT_SALES.name),
        qualified_name(database, DIMENSIONS["store"].name),
    )
    warehouse.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {qualified_name(database, SCORECARD_VIEW)} AS {query}"
    )
    return [*(spec.name for spec in _REGISTRATION_ORDER), SCORECARD_VIEW]


def refresh_star_tables(warehouse: Warehouse, database: str) -> None:
    """Refresh the catalog tables, and therefore the view, from the latest star schema release.

    Dimensions are registered first so that a fact row is never visible before the dimension rows it references.
    """
    release = warehouse.release(STAR)
    register_tables(
        database,
        warehouse.root / "catalog",
        [release[spec] for spec in _REGISTRATION_ORDER],
    )


def publish_star_catalog(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Rebuild the star schema, register it in `database`, and return the row count of each table and view."""
    warehouse = Warehouse(spark, out)
    build_star(
        booked_sales(spark, data_dir),
        Inputs(spark, data_dir).customer_master,
        warehouse,
    )
    row_counts = [
        spark.table(qualified_name(database, name)).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in register_star(warehouse, database)
    ]
    return materialize(reduce(DataFrame.unionByName, row_counts))
