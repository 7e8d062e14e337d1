"""Feed monitoring: hourly health metrics and alerts for product sales spikes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.scores import NO_SPIKE, deviation, spike_category, z_score
from tillhouse.loading.admission import is_incomplete, get_new_arrivals
from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import BIGINT, DATE, INT, MONEY, TEXT, TIMESTAMP, schema
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import BY_MONTH, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    FEED_FILES,
    StreamRun,
    add_to_totals,
    sync_feed_inbox,
)

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"

FEED_HEALTH = TableSpec(
    "feed_health",
    schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        row_count=BIGINT,
        late_rows=BIGINT,
        unknown_products=BIGINT,
        unknown_customers=BIGINT,
        incomplete_rows=BIGINT,
    ),
    key=["window_start"],
)

_PRODUCT_DAY = schema(product_id=BIGINT, order_date=DATE)
MONITORED_ARRIVALS = TableSpec(
    "watched_arrivals", schema(_PRODUCT_DAY, quantity_ordered=INT, arrival_no=BIGINT)
)
DAILY_UNITS = TableSpec(
    "daily_product_units",
    schema(_PRODUCT_DAY, daily_units=BIGINT),
    key=_PRODUCT_DAY.names,
    partition_by=BY_MONTH,
)
SPIKE_ALERTS = replace(
    DAILY_UNITS,
    name="spike_alerts",
    schema=schema(DAILY_UNITS.schema, units_z_score=MONEY, spike_category=TEXT),
)


def _health_windows(
    inbox: Inbox, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the feed stream to the master ids and aggregate health metrics per sliding window of arrival time."""
    spark = customers.sparkSession
    stream = inbox.stream(spark, FEED_FILES)
    static_feed = inbox.arrived(spark, FEED_FILES)
    for key, master in ("product_id", products), ("customer_id", customers):
        stream = lookup_join(
            stream,
            master.withColumn(f"known_{key}", F.col(key)),
            key,
            skew_of=static_feed,
        )
    windows = stream.groupBy(
        F.window("received_at", WINDOW_DURATION, SLIDE_DURATION)
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("order_date") < F.col("received_at").cast(DATE)).alias(
            "late_rows"
        ),
        (F.count("product_id") - F.count("known_product_id")).alias("unknown_products"),
        (F.count("customer_id") - F.count("known_customer_id")).alias(
            "unknown_customers"
        ),
        F.count_if(is_incomplete()).alias("incomplete_rows"),
    )
    return windows.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    )


def monitor_feed_health(
    inbox: Inbox, customers: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the health metrics per sliding window of arrival time.

    State is one row per window (96 per day regardless of volume), so no watermark is needed.
    """
    run = StreamRun(warehouse, "feed_health")
    master_ids = run.snapshots(
        customers=customers.select("customer_id"),
        products=products.select("product_id"),
    )

    def load_batch(
        changed_windows: DataFrame, tables: Warehouse, scratch: ScratchDir
    ) -> None:
        # Spark commits state while computing a batch, so materialize the batch even if the upsert is skipped.
        tables[FEED_HEALTH].upsert(scratch.save(changed_windows))

    run.drain_stream(
        _health_windows(inbox, *master_ids), load_batch, output_mode="update"
    )
    return warehouse[FEED_HEALTH].read()


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return df.dropna(subset=[*_PRODUCT_DAY.names, "quantity_ordered"])


def _aggregate_daily_units(df: DataFrame) -> DataFrame:
    return df.groupBy(_PRODUCT_DAY.names).agg(
        F.sum("quantity_ordered").alias("daily_units")
    )


def update_spike_alerts(
    inbox: Inbox, order_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the alerts for product-days whose units spike relative to the booked history.

    Each batch rescores the affected days and deletes alerts that no longer apply because of product returns.
    """
    units = F.col("daily_units")
    historical_stats = (
        _aggregate_daily_units(_drop_incomplete_rows(order_lines))
        .groupBy("product_id")
        .agg(F.avg(units).alias("mean"), deviation(units).alias("spread"))
    )
    run = StreamRun(warehouse, "spike_alerts")
    (baseline,) = run.snapshots(baseline=historical_stats)

    def load_batch(batch: DataFrame, tables: Warehouse, _: ScratchDir) -> None:
        arrival_log = tables[MONITORED_ARRIVALS]
        alerts = tables[SPIKE_ALERTS]
        arrivals = arrival_log.append(
            get_new_arrivals(_drop_incomplete_rows(batch), arrival_log)
        )
        daily_totals = add_to_totals(
            tables[DAILY_UNITS], _aggregate_daily_units(arrivals)
        )
        active_alerts = alerts.matching(daily_totals).select(
            *_PRODUCT_DAY.names, F.lit(True).alias("was_raised")
        )
        alerts.upsert(
            daily_totals.join(baseline, "product_id")
            .withColumn("units_z_score", z_score(units, F.col("mean"), F.col("spread")))
            .withColumn("spike_category", spike_category(F.col("units_z_score")))
            .withColumn("removed", F.col("spike_category") == NO_SPIKE)
            .join(active_alerts, _PRODUCT_DAY.names, "left")
            .filter(~F.col("removed") | F.col("was_raised"))
        )

    run.drain(inbox, FEED_FILES, load_batch)
    return warehouse[SPIKE_ALERTS].read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed, tracking volume, late rows and failed lookups in one-hour windows sliding every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    return monitor_feed_health(
        sync_feed_inbox(inputs, warehouse),
        inputs.customer_master,
        inputs.product_master,
        warehouse,
    )


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed, alerting while a product's daily units are far above its historical baseline."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    return update_spike_alerts(
        sync_feed_inbox(inputs, warehouse), inputs.order_lines, warehouse
    )
