"""Pre-load validation and profiling of the transaction feed, and post-load reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.functions.money import money_sum, over_line_limit
from tillhouse.loading.admission import (
    get_booked_keys,
    deduplicate_line_keys,
    validate_feed,
)
from tillhouse.loading.enrichment import enrich_transactions
from tillhouse.schemas import (
    BIGINT,
    DATE,
    GENDER_LIMIT,
    INT,
    NAME_COLUMNS,
    ORDER_LINE,
    TEXT,
    WAREHOUSE_NAME_LIMIT,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir


@dataclass(frozen=True)
class ColumnRules:
    """Column constraints: non-null columns, maximum string lengths, and amounts subject to the per-line limit."""

    required: Sequence[str]
    text_limits: Mapping[str, int]
    amounts: Sequence[str]


WAREHOUSE_RULES = ColumnRules(
    required=[*ORDER_LINE.names, "store_id", "supplier_id"],
    text_limits={
        **dict.fromkeys(NAME_COLUMNS, WAREHOUSE_NAME_LIMIT),
        "gender": GENDER_LIMIT,
    },
    amounts=["total_sales"],
)


def find_rule_violations(
    df: DataFrame, key: str, rules: ColumnRules = WAREHOUSE_RULES
) -> DataFrame:
    """Return one row per `key` and violated rule, with `text_length` set for strings that are too long."""
    null_length = F.lit(None).cast(INT)
    checks = [
        (name, "missing", F.col(name).isNull(), null_length) for name in rules.required
    ]
    checks += [
        (name, "too_long", F.length(name) > limit, F.length(name))
        for name, limit in rules.text_limits.items()
    ]
    checks += [
        (name, "overflow", over_line_limit(name), null_length) for name in rules.amounts
    ]
    violations = [
        F.when(is_violated, F.struct(F.lit(name), F.lit(rule), length))
        for name, rule, is_violated, length in checks
    ]
    return (
        df.filter(any_of(is_violated for _, _, is_violated, _ in checks))
        .select(
            key,
            F.inline(F.array(*violations)).alias("column_name", "rule", "text_length"),
        )
        .filter(F.col("rule").isNotNull())
        .distinct()
    )


def reconcile(
    feed: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return row counts, units and revenue by received date and load outcome. Counts sum to the feed's row count."""
    scratch = ScratchDir(feed.sparkSession)
    distinct_feed = feed.groupBy(feed.columns).agg(F.count("*").alias("copies"))
    validated_feed = deduplicate_line_keys(
        scratch.save(validate_feed(distinct_feed, products, skew_of=feed)),
        get_booked_keys(order_lines),
        scratch,
    )
    stack_expr = "stack(2, coalesce(reason, 'loaded'), 1L, 'redelivered', copies - 1) AS (outcome, share)"
    row_weight = F.col("share")
    return (
        validated_feed.selectExpr(
            "CAST(received_at AS DATE) AS received_date",
            "quantity_ordered",
            "total_sales",
            stack_expr,
        )
        .filter(row_weight > 0)
        .groupBy("received_date", "outcome")
        .agg(
            F.sum(row_weight).alias("row_count"),
            F.sum(row_weight * F.col("quantity_ordered")).alias("units"),
            money_sum(row_weight * F.col("total_sales")).alias("revenue"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts, min, max and mode for each integer or date column in a single scan."""
    date_cols = [field.name for field in df.schema if field.dataType == DATE]
    numeric_cols = [
        (F.unix_date(name) if name in date_cols else F.col(name))
        .cast(BIGINT)
        .alias(name)
        for name in df.columns
    ]
    unpivoted_df = df.select(*numeric_cols).unpivot(
        [], df.columns, "column_name", "value"
    )
    frequencies = unpivoted_df.groupBy("column_name", "value").count()
    # Add a zero-count row per column so that every column is profiled even when the table is empty.
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count).otherwise(0)
    # Pack frequency and tie-breaker (smallest value) into one number so Spark can use hash instead of sort aggregation.
    mode_score = non_null_count.cast("decimal(17,0)") * F.expr(f"{2**64}BD") - value

    def format_value(numeric_value: Column) -> Column:
        date_str = F.date_from_unix_date(numeric_value.try_cast(INT)).cast(TEXT)
        return F.when(F.col("column_name").isin(date_cols), date_str).otherwise(
            numeric_value.cast(TEXT)
        )

    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count - non_null_count).alias("null_count"),
            F.count(value).alias("distinct_count"),
            format_value(F.min(value)).alias("min_value"),
            format_value(F.max(value)).alias("max_value"),
            format_value(F.max_by(value, mode_score)).alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the not-null, string length and amount limit violations in the enriched feed."""
    inputs = Inputs(spark, data_dir)
    return find_rule_violations(
        enrich_transactions(
            inputs.transaction_feed, inputs.customer_master, inputs.product_master
        ),
        "arrival_no",
    )


def reconcile_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed by received date, counting the rows loaded and the rows rejected for each reason.

    A row's outcome is the first match among 'redelivered', 'incomplete', 'unknown_product',
    'overflow', 'already_booked', 'repeated' and 'loaded'.
    """
    inputs = Inputs(spark, data_dir)
    return reconcile(inputs.transaction_feed, inputs.order_lines, inputs.product_master)


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's transaction columns: nulls, distinct values, range and most frequent value."""
    return profile_columns(
        Inputs(spark, data_dir).transaction_feed.select(ORDER_LINE.names)
    )
