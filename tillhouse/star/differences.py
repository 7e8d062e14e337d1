"""Diff a rebuilt star schema against the published one, for review before replacing it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_matching_label
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.sizing import TABLE_TASK_BYTES, bounded_tasks
from tillhouse.pricing.changes import latest_changes
from tillhouse.schemas import INT, LINE_KEY, MONEY
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import exclude_keys
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import DIMENSION_KEYS, DIMENSIONS, FACT_SALES
from tillhouse.star.rebuild import build_star, open_star, published_star
from tillhouse.star.sales import BookedSales

CANDIDATE = "candidate"


def compare_stars(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Return the rows added, removed or changed between the star schemas of the `old` and `new` warehouses.

    Fact rows are matched on the order line key because surrogate keys can differ between builds.
    `revenue_change` sums to the difference in total revenue.
    """
    stars = [open_star(Warehouse(spark, root)) for root in (old, new)]
    fact_dfs = [star.fact.drop("sales_sk", "arrival_no", "year") for star in stars]
    diffs = [_diff_table(FACT_SALES.name, *fact_dfs, LINE_KEY)]
    for name, spec in DIMENSIONS.items():
        dimension_dfs = [star.dimensions[name].drop("name_count") for star in stars]
        diffs.append(_diff_table(spec.name, *dimension_dfs, [DIMENSION_KEYS[name]]))
    return reduce(DataFrame.unionByName, diffs)


def diff_warehouse_rebuild(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a candidate star schema with all corrections and staged changes, and diff it against the published one."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    candidate = warehouse.section(CANDIDATE)

    def build_candidate() -> None:
        keyed_feed = inputs.transaction_feed.dropna(subset=LINE_KEY)
        unchanged_lines = exclude_keys(
            inputs.order_lines, keyed_feed.select(LINE_KEY).distinct()
        )
        corrections = first_per_key(
            keyed_feed, LINE_KEY, [F.desc("arrival_no")]
        ).select(unchanged_lines.columns)
        with ScratchDir(spark) as scratch:
            lines = scratch.save(
                unchanged_lines.unionByName(corrections).dropna(subset=["time_id"])
            )
            products = _upsert_rows(
                inputs.product_master,
                latest_changes(inputs.product_staging),
                ["product_id"],
            )
            build_star(
                BookedSales(lines, scratch.save(products)),
                inputs.customer_master,
                candidate,
            )

    with bounded_tasks(inputs.order_lines, TABLE_TASK_BYTES):
        run_concurrently(
            spark, lambda: published_star(inputs, warehouse), build_candidate
        )
    return compare_stars(spark, warehouse.root.path, candidate.root.path)


def _upsert_rows(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    return target.join(updates, key, "left_anti").unionByName(
        updates.select(target.columns)
    )


def _diff_table(
    table_name: str, old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    value_cols = sorted(set(old.columns) - set(key))
    before, after = F.col("old"), F.col("new")
    joined = old.select(*key, F.struct(*value_cols).alias("old")).join(
        new.select(*key, F.struct(*value_cols).alias("new")), list(key), "full"
    )
    changed_cols = F.concat_ws(
        ",",
        *(F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols),
    )
    line_no, revenue_change = F.lit(None), F.lit(None)
    if table_name == FACT_SALES.name:
        line_no = F.col("line_no")
        revenue_change = F.zeroifnull(after["total_sales"]) - F.zeroifnull(
            before["total_sales"]
        )
    return joined.filter(~before.eqNullSafe(after)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key[0]).alias("member_id"),
        line_no.cast(INT).alias("line_no"),
        F.coalesce(
            first_matching_label(added=before.isNull(), removed=after.isNull()),
            F.lit("changed"),
        ).alias("change_type"),
        F.when(before.isNotNull() & after.isNotNull(), changed_cols).alias(
            "changed_columns"
        ),
        revenue_change.cast(MONEY).alias("revenue_change"),
    )
