"""Checks for primary keys, foreign keys, line number gaps and ids with conflicting names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_null, first_matching_label
from tillhouse.functions.idsets import id_bit, id_block, id_count
from tillhouse.operators.lookup import flag_known_keys
from tillhouse.operators.pruning import build_range_filter
from tillhouse.schemas import LINE_KEY, LINE_VALUES
from tillhouse.sources.inputs import Inputs


def count_key_versions(
    df: DataFrame, key: list[str], value_cols: list[str]
) -> DataFrame:
    """Count rows (`row_count`) and distinct `value_cols` combinations (`version_count`) per key, including nulls."""
    versions = df.groupBy(*key, *value_cols).count()
    return versions.groupBy(key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    )


def find_primary_key_violations(feed: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the feed's null, already booked or duplicate line keys, and booked orders with conflicting times."""
    booked_keys = order_lines.filter(build_range_filter(feed, "order_id")).select(
        *LINE_KEY, F.lit(True).alias("booked")
    )
    violation_type = first_matching_label(
        null_key=any_null(LINE_KEY),
        already_booked=F.col("booked"),
        duplicate=F.col("row_count") > 1,
    )
    feed_violations = (
        count_key_versions(feed, LINE_KEY, LINE_VALUES)
        .join(booked_keys, LINE_KEY, "left")
        .withColumns({"check_name": F.lit("feed_line"), "problem": violation_type})
        .filter(F.col("problem").isNotNull())
    )
    time_conflicts = (
        count_key_versions(order_lines, ["order_id"], ["time_id", "order_date"])
        .filter(F.col("version_count") > 1)
        .withColumns({"check_name": F.lit("order_time"), "problem": F.lit("conflict")})
    )
    violations = feed_violations.unionByName(time_conflicts, allowMissingColumns=True)
    return violations.select(
        "check_name", *LINE_KEY, "problem", "row_count", "version_count"
    )


def find_orphan_keys(transactions: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Return each foreign key absent from `master` as `missing_id`, with its row count, order count and date range."""
    orphan_rows = flag_known_keys(
        transactions.filter(F.col(key).isNotNull()), master, key
    ).filter("NOT known")
    return orphan_rows.groupBy(F.col(key).alias("missing_id")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def find_name_conflicts(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return product and line counts per name, including null, for store and supplier ids with multiple names."""
    stack_expr = "stack(2, 'store', store_id, store_name, 'supplier', supplier_id, supplier_name)"
    return (
        products.join(order_lines.groupBy("product_id").count(), "product_id", "left")
        .selectExpr(
            f"{stack_expr} AS (dimension, member_id, member_name)",
            "coalesce(count, 0) AS lines",
        )
        .filter(F.col("member_id").isNotNull())
        .groupBy("dimension", "member_id", "member_name")
        .agg(F.count("*").alias("product_count"), F.sum("lines").alias("line_count"))
        .withColumn(
            "names", F.count("*").over(Window.partitionBy("dimension", "member_id"))
        )
        .filter(F.col("names") > 1)
        .drop("names")
    )


def find_incomplete_orders(order_lines: DataFrame) -> DataFrame:
    """Return orders with gaps in the sequence from 1 to their highest line number."""
    return (
        order_lines.filter("order_id IS NOT NULL AND line_no > 0")
        .groupBy("order_id", id_block("line_no"))
        .agg(
            F.max("line_no").alias("highest"), F.bit_or(id_bit("line_no")).alias("seen")
        )
        .groupBy("order_id")
        .agg(
            F.max("highest").alias("highest_line_no"),
            (F.max("highest") - id_count("seen")).alias("missing_lines"),
        )
        .filter(F.col("missing_lines") > 0)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would violate the primary key of the wide table or the time dimension.

    The 'feed_line' check reports 'null_key', 'already_booked' and 'duplicate'; 'order_time' reports 'conflict'.
    """
    inputs = Inputs(spark, data_dir)
    return find_primary_key_violations(inputs.transaction_feed, inputs.order_lines)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer ids in booked or pending transactions that are missing from the master tables."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "order_lines": inputs.order_lines,
        "transaction_feed": inputs.transaction_feed,
    }
    masters = {
        "product_id": inputs.product_master,
        "customer_id": inputs.customer_master,
    }
    violations = (
        find_orphan_keys(df, master, key).select(
            F.lit(source).alias("source_table"), F.lit(key).alias("key_column"), "*"
        )
        for source, df in sources.items()
        for key, master in masters.items()
    )
    return reduce(DataFrame.unionByName, violations)


def check_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and supplier ids with multiple names, and count the products and lines each name affects."""
    inputs = Inputs(spark, data_dir)
    return find_name_conflicts(inputs.product_master, inputs.order_lines)


def check_line_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with line number gaps across the booked lines and the feed combined."""
    inputs = Inputs(spark, data_dir)
    return find_incomplete_orders(
        inputs.order_lines.select(LINE_KEY).union(
            inputs.transaction_feed.select(LINE_KEY)
        )
    )
