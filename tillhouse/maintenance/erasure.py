"""Erase long-inactive customers and anonymize their sales."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.enrichment import WIDE_LINES, enrich_transactions
from tillhouse.loading.masters import CUSTOMER_MASTER
from tillhouse.maintenance.housekeeping import find_superseded_folders
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import TABLE_TASK_BYTES, bounded_tasks
from tillhouse.schemas import CUSTOMER, DATE
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.growth import FEED_QUARANTINE
from tillhouse.star.model import DIMENSIONS, FACT_SALES
from tillhouse.star.rebuild import STAR, UNSOLD_LINES, new_star, published_star

DEFAULT_CUTOFF = "2019-01-01"

_log = logging.getLogger(__name__)


def find_lapsed_customers(
    order_lines: DataFrame, feed: DataFrame, cutoff: str
) -> DataFrame:
    """Return the ids of customers whose latest order date is before `cutoff` and who are absent from the feed."""
    latest = (
        order_lines.dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("day"))
    )
    inactive = latest.filter(F.col("day") < F.lit(cutoff).cast(DATE)).select(
        "customer_id"
    )
    return inactive.join(
        feed.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def erase_customers(df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Delete the given customers from a customer table, or null out their id and attributes in any other table."""
    if df.columns[0] == "customer_id":
        return df.join(customer_ids, "customer_id", "left_anti")
    if "customer_id" not in df.columns:
        return df
    flagged = lookup_join(
        df, customer_ids.withColumn("_erased", F.lit(True)), "customer_id"
    )
    pii_columns = [name for name in CUSTOMER.names if name in df.columns]
    return flagged.withColumns(
        {name: F.when(F.isnull("_erased"), F.col(name)) for name in pii_columns}
    ).drop("_erased")


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Erase customers inactive since `cutoff` from the master, wide table and star schema; return the wide table.

    Facts keep their surrogate keys, and counts and sums are unchanged. Tables missing from `out` are first staged
    in a temporary directory, so only their anonymized version is written to `out`. Files from earlier runs are
    superseded but never deleted by the library: their paths are logged and must be deleted to complete the erasure.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)

    def anonymize_table(
        spec: TableSpec, build_initial: Callable[[], DataFrame]
    ) -> DataFrame:
        source = (
            warehouse[spec].read()
            if warehouse[spec].exists()
            else staging[spec].replace(build_initial())
        )
        return warehouse[spec].replace(erase_customers(source, lapsed_ids))

    def anonymize_star_schema() -> None:
        source = published_star(
            inputs, warehouse if warehouse.has_release(STAR) else staging
        )
        specs = [FACT_SALES, *DIMENSIONS.values(), UNSOLD_LINES, FEED_QUARANTINE]
        with new_star(warehouse) as tables:
            tables.replace_all(
                *(
                    (spec, erase_customers(source[spec].read(), lapsed_ids))
                    for spec in specs
                )
            )

    with bounded_tasks(inputs.order_lines, TABLE_TASK_BYTES), ScratchDir(
        spark
    ) as scratch:
        lapsed_ids = scratch.save(
            find_lapsed_customers(inputs.order_lines, inputs.transaction_feed, cutoff)
        )
        staging = Warehouse(spark, (scratch / "unerased").path)
        customers = inputs.customer_master
        wide_lines, *_ = run_concurrently(
            spark,
            lambda: anonymize_table(
                WIDE_LINES,
                lambda: enrich_transactions(
                    inputs.order_lines, customers, inputs.product_master
                ),
            ),
            lambda: anonymize_table(CUSTOMER_MASTER, lambda: customers),
            anonymize_star_schema,
        )
    for folder in find_superseded_folders(warehouse.root):
        _log.warning(
            "%s is superseded and may still hold erased customers; delete it",
            folder.path,
        )
    return wide_lines
