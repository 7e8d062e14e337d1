"""Load the feed and the second sales channel into the published star schema that also serves reports."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_matching_label
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.lookup import flag_known_keys
from tillhouse.operators.quarantine import split_by_reason
from tillhouse.operators.sizing import TABLE_TASK_BYTES, bounded_tasks
from tillhouse.plans.report_pack import publish_reports
from tillhouse.plans.sql_access import (
    DEFAULT_DATABASE,
    register_star,
    refresh_star_tables,
)
from tillhouse.reports import DEFAULT_YEAR
from tillhouse.reports.stores import SCORECARD_VIEW
from tillhouse.schemas import BIGINT, MONEY, TEXT, TRANSACTION, schema
from tillhouse.sources.catalog import qualified_name
from tillhouse.sources.deliveries import read_lines
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import replay_deliveries
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.growth import append_feed_to_star, extend_star, member_attributes
from tillhouse.star.integrity import verify_keys
from tillhouse.star.model import DIMENSION_KEYS, DIMENSIONS, FACT_SALES, Star
from tillhouse.star.rebuild import STAR, published_star
from tillhouse.star.sales import booked_sales
from tillhouse.streaming.loaders import WIDE_ORDERS, load_order_batch
from tillhouse.streaming.runner import StreamRun

CHANNEL_QUARANTINE = TableSpec(
    "channel_quarantine", schema(WIDE_ORDERS.schema, reason=TEXT)
)


def load_channel(
    inbox: Inbox,
    customers: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    database: str,
) -> None:
    """Stream transaction files into the published star schema, refreshing the catalog after each micro-batch.

    Each order becomes one fact row. Orders that pass the streaming loader can still be quarantined as
    'unknown_product' or 'already_booked'. The checkpoint is stored with the star schema, so a rebuild
    reprocesses all files.
    """
    register_star(warehouse, database)
    stream_run = StreamRun(warehouse.release(STAR), "channel")
    masters = member_attributes(customers, products)
    masters = dict(zip(masters, stream_run.snapshots(**masters)))

    def process_batch(
        batch_df: DataFrame, tables: Warehouse, scratch: ScratchDir
    ) -> None:
        orders = load_order_batch(
            batch_df, masters["customer"], masters["product"], tables, scratch
        )
        booked_ids = (
            tables[FACT_SALES]
            .near(orders, "order_id")
            .select("order_id", F.lit(True).alias("booked"))
            .distinct()
        )
        reject_reason = first_matching_label(
            unknown_product=~F.col("known"), already_booked=F.col("booked").isNotNull()
        )
        flagged_orders = flag_known_keys(orders, masters["product"], "product_id").join(
            booked_ids, "order_id", "left"
        )
        order_lines = flagged_orders.withColumns(
            {
                "reason": reject_reason,
                "line_no": F.lit(1),
                "arrival_no": F.lit(None).cast(BIGINT),
            }
        )
        valid_df, rejected_df = split_by_reason(scratch.save(order_lines))
        run_concurrently(
            tables.spark,
            lambda: tables[CHANNEL_QUARANTINE].append(rejected_df),
            lambda: extend_star(tables, valid_df, masters, scratch),
        )
        refresh_star_tables(warehouse, database)

    stream_run.drain(inbox, read_lines, process_batch)


def stream_channel_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Stream the second channel's files into the published star schema and return the scorecard for both channels."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    database = database or _default_database(out)
    with bounded_tasks(inputs.order_lines, TABLE_TASK_BYTES):
        inbox, _ = run_concurrently(
            spark,
            lambda: replay_deliveries(
                inputs.transaction_csv,
                TRANSACTION.names,
                warehouse.inbox("transaction_csv"),
            ),
            lambda: published_star(inputs, warehouse),
        )
        load_channel(
            inbox, inputs.customer_master, inputs.product_master, warehouse, database
        )
        return materialize(spark.table(qualified_name(database, SCORECARD_VIEW)))


def refresh_published_warehouse(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    year: int = DEFAULT_YEAR,
    database: str | None = None,
) -> DataFrame:
    """Append the feed to the star schema, verify its keys, republish all ten reports, and return control totals.

    `booked_count` is a table's row count excluding the feed. The load is idempotent, and loading a feed in
    several parts gives the same result.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    database = database or _default_database(out)
    with bounded_tasks(inputs.order_lines, TABLE_TASK_BYTES):
        tables = published_star(inputs, warehouse)
        register_star(warehouse, database)
        append_feed_to_star(
            inputs.transaction_feed,
            booked_sales(spark, data_dir),
            inputs.customer_master,
            tables,
        )
        star = Star.read(tables)
        verify_keys(star)
        refresh_star_tables(warehouse, database)

        report_totals = publish_reports(
            star,
            year,
            warehouse,
            scorecard=spark.table(qualified_name(database, SCORECARD_VIEW)),
        )
        report_totals = report_totals.withColumnRenamed("report", "object_name")
        return materialize(
            _table_totals(star).unionByName(report_totals, allowMissingColumns=True)
        )


def _default_database(out: str | None) -> str:
    """Return the default database name.

    Trial runs (no output directory) get a unique suffix so they do not replace tables that SQL users rely on.
    """
    return DEFAULT_DATABASE if out else f"{DEFAULT_DATABASE}_{uuid4().hex}"


def _table_totals(star: Star) -> DataFrame:
    is_booked = F.col("arrival_no").isNull()
    booked_count = F.count("booked").alias("booked_count")

    def compute_totals(spec: TableSpec, df: DataFrame) -> DataFrame:
        revenue = (
            F.zeroifnull(F.sum("total_sales")) if spec is FACT_SALES else F.lit(None)
        )
        object_name = F.lit(spec.name).alias("object_name")
        row_count = F.count("*").alias("row_count")
        return df.agg(
            object_name,
            booked_count,
            row_count,
            revenue.cast(MONEY).alias("control_total"),
        )

    totals = [
        compute_totals(
            FACT_SALES, star.fact.withColumn("booked", F.when(is_booked, True))
        )
    ]
    for name, key in DIMENSION_KEYS.items():
        booked_keys = (
            star.fact.filter(is_booked)
            .select(key, F.lit(True).alias("booked"))
            .distinct()
        )
        totals.append(
            compute_totals(
                DIMENSIONS[name], star.dimensions[name].join(booked_keys, key, "left")
            )
        )
    return reduce(DataFrame.unionByName, totals)
