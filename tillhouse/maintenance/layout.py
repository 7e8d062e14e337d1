"""File layouts for the wide table: monthly compaction and Z-order clustering for point lookups."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_null
from tillhouse.functions.money import money_sum
from tillhouse.loading.enrichment import enrich_transactions
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.sizing import TABLE_TASK_BYTES, bounded_tasks, fits_broadcast
from tillhouse.schemas import FEED, INT, LINE_KEY, ORDER_LINE, WIDE_LINE, schema
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import BY_MONTH, COMPRESSION_OPTIONS, Table, TableSpec
from tillhouse.sources.warehouse import Warehouse

# Loads append one partition per arrival date (yyyymmdd). Compaction repartitions by order month (yyyymm).
LOADED_FEED = TableSpec(
    "loaded_feed",
    schema(FEED, WIDE_LINE),
    partition_by={"period": BY_MONTH["year_month"]},
)

LOOKUP_IDS = ["customer_id", "product_id", "time_id"]
LOOKUP_COLUMNS = [*LOOKUP_IDS, "order_date"]
BUCKET_BITS = 10

LOOKUP_WIDE = TableSpec(
    "wide_lines_for_lookup",
    schema(WIDE_LINE, **{f"{name}_bucket": INT for name in LOOKUP_IDS}),
    partition_by=BY_MONTH,
    options={
        **COMPRESSION_OPTIONS,
        "parquet.page.row.count.limit": "4096",
        "parquet.bloom.filter.adaptive.enabled": "true",
        **{f"parquet.bloom.filter.enabled#{name}": "true" for name in LOOKUP_IDS},
    },
)


class CompactionError(RuntimeError):
    """Raised when the compacted files' control totals do not match the original table's."""


def _control_totals(df: DataFrame) -> Row:
    return df.agg(
        F.count("*").alias("rows"), money_sum("total_sales").alias("revenue")
    ).first()


def compact_by_month(table: Table) -> DataFrame:
    """Compact a wide table into large files partitioned by order month, verifying totals before publishing."""
    original = table.read()

    def verify_totals(compacted: DataFrame) -> None:
        before, after = run_concurrently(
            original.sparkSession,
            lambda: _control_totals(original),
            lambda: _control_totals(compacted),
        )
        if before != after:
            raise CompactionError(f"expected {before} but the new files hold {after}")

    return table.replace(table.spec.rebalanced(original), verify_totals)


def _bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(1 << BUCKET_BITS)).cast(INT)


def _add_z_order_columns(df: DataFrame) -> DataFrame:
    """Add the month partition column, a hash bucket per lookup id, and the buckets' Z-order value as `curve`."""
    bit_exprs = [
        f"((({name}_bucket >> {bit}) & 1) << {bit * len(LOOKUP_IDS) + offset})"
        for offset, name in enumerate(reversed(LOOKUP_IDS))
        for bit in range(BUCKET_BITS)
    ]
    bucketed = df.withColumns(
        {f"{name}_bucket": _bucket(F.col(name)) for name in LOOKUP_IDS}
    )
    return bucketed.withColumns(
        {**LOOKUP_WIDE.folder_columns(), "curve": F.expr(" | ".join(bit_exprs))}
    )


def save_for_lookups(
    lines: DataFrame, customers: DataFrame, products: DataFrame, table: Table
) -> None:
    """Write one copy of the enriched lines, clustered for data skipping by customer, product, time id or date.

    Rows are partitioned by month and Z-ordered within each file, so Parquet pages cover narrow ranges of each bucket
    column regardless of id distribution. If both masters can be broadcast, each file covers a contiguous Z-order
    range. Otherwise files keep the last join's partitioning by id, which avoids another shuffle of the wide rows.
    In both cases, Bloom filters skip files that do not contain the requested id.
    """
    if fits_broadcast(customers) and fits_broadcast(products):
        # Broadcast joins preserve partitioning, so shuffle the narrow rows before enrichment.
        # The line key breaks ties, spreading a skewed customer or product across many tasks.
        enriched = enrich_transactions(
            _add_z_order_columns(lines).repartitionByRange(
                *BY_MONTH, "curve", *LINE_KEY
            ),
            customers,
            products,
        )
    else:
        enriched = _add_z_order_columns(enrich_transactions(lines, customers, products))
    with bounded_tasks(lines, TABLE_TASK_BYTES):
        table.replace(enriched.sortWithinPartitions(*BY_MONTH, "curve"))


def find_lines(table: Table, column: str, value: object) -> DataFrame:
    """Return the rows where `column` equals `value` from a table written by `save_for_lookups`."""
    literal = F.lit(value).cast(WIDE_LINE[column].dataType)
    if column in LOOKUP_IDS:
        pruning_filter = F.col(f"{column}_bucket") == _bucket(literal)
    else:
        pruning_filter = F.col("year_month") == F.year(literal) * 100 + F.month(literal)
    return table.read(
        lambda df: df.filter(pruning_filter & (F.col(column) == literal))
    ).select(WIDE_LINE.names)


def compact_wide_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact the enriched feed's small daily files into a few files per order month, preserving all rows.

    Feed rows missing from the table are first appended by arrival date to simulate continuous ingestion.
    Returns the compacted table's row count, units, revenue and file count per month.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out)[LOADED_FEED]
    with ScratchDir(spark) as scratch:
        feed = inputs.transaction_feed
        missing = (
            scratch.save(feed.exceptAll(table.read().select(FEED.names)))
            if table.exists()
            else feed
        )
        by_day = missing.withColumn(
            "period", F.date_format("received_at", "yyyyMMdd").cast(INT)
        )
        table.append(
            enrich_transactions(
                by_day, inputs.customer_master, inputs.product_master
            ).hint("rebalance", "period")
        )
    return (
        compact_by_month(table)
        .withColumn("file", F.input_file_name())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity_ordered").alias("units"),
            money_sum("total_sales").alias("revenue"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def write_lookup_layout(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    customer_id: int | None = None,
    product_id: int | None = None,
    time_id: int | None = None,
    order_date: date | None = None,
) -> DataFrame:
    """Write the clustered wide table and run one point lookup each by customer, product, time id and date.

    If no lookup values are given, they default to those of the latest booked line where all four are non-null.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out)[LOOKUP_WIDE]
    save_for_lookups(
        inputs.order_lines, inputs.customer_master, inputs.product_master, table
    )
    values = customer_id, product_id, time_id, order_date
    if all(value is None for value in values):
        complete_lines = inputs.order_lines.filter(~any_null(LOOKUP_COLUMNS))
        values = (
            complete_lines.orderBy(*map(F.desc, LINE_KEY))
            .select(LOOKUP_COLUMNS)
            .first()
            or values
        )
    output_columns = [*ORDER_LINE.names, "customer_name", "product_name", "total_sales"]
    results = [
        find_lines(table, column, value).select(
            F.lit(column).alias("lookup"), *output_columns
        )
        for column, value in zip(LOOKUP_COLUMNS, values)
    ]
    return reduce(DataFrame.unionByName, results)
