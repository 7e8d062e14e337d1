"""Upsert changes into the master and order line tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_null
from tillhouse.loading.masters import (
    CUSTOMER_EXPORT,
    CUSTOMER_MASTER,
    PRODUCT_MASTER,
    read_export,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.quarantine import split_by_reason
from tillhouse.pricing.changes import check_changes, latest_changes
from tillhouse.schemas import (
    BIGINT,
    FEED,
    LINE_KEY,
    LINE_VALUES,
    ORDER_LINE,
    STAGED_PRODUCT,
    TEXT,
    select_fields,
    schema,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import restore_deliveries
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse

STAGING_QUARANTINE = TableSpec(
    "product_staging_quarantine", schema(STAGED_PRODUCT, reason=TEXT)
)
# `booked` preserves a corrected line's original values, if any, as the baseline for comparing later corrections.
CORRECTED_LINES = TableSpec(
    "corrected_lines",
    schema(
        ORDER_LINE,
        arrival_no=BIGINT,
        action=TEXT,
        booked=select_fields(ORDER_LINE, *LINE_VALUES),
    ),
    key=LINE_KEY,
)
KEYLESS_CORRECTIONS = TableSpec(
    "correction_quarantine", schema(FEED, reason=TEXT), key=["arrival_no"]
)


def _merge_action(old: str, new: str) -> Column:
    """Label a row 'inserted', 'updated' or 'unchanged' by a null-safe comparison of the `old` and `new` structs."""
    return (
        F.when(F.col(old).isNull(), "inserted")
        .when(F.col(old) != F.col(new), "updated")
        .otherwise("unchanged")
    )


def merge_master(
    master: DataFrame, changes: DataFrame, untouched: str = "unchanged"
) -> DataFrame:
    """Merge `changes` (one full row per key) into `master` and label each row with its merge `action`.

    The join key is the first column. Master rows with no matching change are kept with the `untouched` label.
    """
    key, *attributes = master.columns
    target = master.select(key, F.struct(*attributes).alias("old"))
    source = changes.select(key, F.struct(*attributes).alias("new"))
    action = F.when(F.col("new").isNull(), untouched).otherwise(
        _merge_action("old", "new")
    )
    merged = target.join(source, key, "full").select(
        key, F.coalesce("new", "old").alias("row"), action.alias("action")
    )
    return merged.select(key, "row.*", "action")


def _publish_merge(
    warehouse: Warehouse, master: TableSpec, merged: DataFrame
) -> DataFrame:
    """Write the merge result with its actions, then overwrite the master table."""
    merge_result = warehouse[
        TableSpec(f"{master.name}_merge", schema(master.schema, action=TEXT))
    ].replace(merged)
    warehouse[master].replace(merge_result)
    return merge_result


def apply_corrections(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest feed record per line key, unless it or a later arrival has already been applied.

    Only corrected lines are written, and reads are pruned to order ids near those in the feed.
    """
    target = warehouse[CORRECTED_LINES]
    has_null_key = any_null(LINE_KEY)
    latest = first_per_key(feed.filter(~has_null_key), LINE_KEY, [F.desc("arrival_no")])
    booked = F.when(F.col("arrival_no").isNull(), F.struct(*LINE_VALUES)).otherwise(
        F.col("booked")
    )
    existing = target.near(feed, "order_id").select(
        *LINE_KEY, booked.alias("booked"), F.col("arrival_no").alias("applied")
    )
    corrections = (
        latest.join(existing, LINE_KEY, "left")
        .filter(F.col("applied").isNull() | (F.col("arrival_no") > F.col("applied")))
        .withColumn("new", F.struct(*LINE_VALUES))
        .withColumn("action", _merge_action("booked", "new"))
    )
    rejected = (
        feed.filter(has_null_key).distinct().withColumn("reason", F.lit("null_key"))
    )
    quarantine = warehouse[KEYLESS_CORRECTIONS]
    run_concurrently(
        warehouse.spark,
        lambda: target.upsert(corrections),
        lambda: quarantine.upsert(rejected),
    )


def upsert_product_master(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest staged catalogue change for each product into the product master.

    Prices are cleaned before the merge, and invalid staged rows are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    _, rejected = split_by_reason(check_changes(inputs.product_staging))
    master, _ = run_concurrently(
        spark,
        lambda: warehouse[PRODUCT_MASTER].seed(inputs.product_master),
        lambda: warehouse[STAGING_QUARANTINE].replace(rejected),
    )
    return _publish_merge(
        warehouse,
        PRODUCT_MASTER,
        merge_master(master, latest_changes(inputs.product_staging)),
    )


def upsert_customer_master(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert a customer CSV export into the customer master.

    Customers are labelled 'inserted', 'updated' or 'unchanged', or 'kept' if absent from the export.
    Rejected lines are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    with ScratchDir(spark) as staging:
        input_dir, master = run_concurrently(
            spark,
            lambda: restore_deliveries(
                inputs.customer_csv, CUSTOMER_EXPORT.fields, staging / "delivered"
            ),
            lambda: warehouse[CUSTOMER_MASTER].seed(inputs.customer_master),
        )
        accepted, rejected = read_export(CUSTOMER_EXPORT, input_dir, staging)
        merge_result, _ = run_concurrently(
            spark,
            lambda: _publish_merge(
                warehouse,
                CUSTOMER_MASTER,
                merge_master(master, accepted, untouched="kept"),
            ),
            lambda: warehouse[CUSTOMER_EXPORT.quarantine].replace(rejected),
        )
    return merge_result


def merge_feed_corrections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the booked lines, treating redelivered lines as corrections."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    warehouse[CORRECTED_LINES].seed(
        inputs.order_lines.withColumns(
            {
                "arrival_no": F.lit(None),
                "action": F.lit("unchanged"),
                "booked": F.lit(None),
            }
        )
    )
    apply_corrections(inputs.transaction_feed, warehouse)
    return warehouse[CORRECTED_LINES].read().drop("booked")
