"""Reprocess order lines that reference late-arriving products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_total
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.lookup import lookup_join, flag_known_keys
from tillhouse.pricing.changes import usable_changes
from tillhouse.schemas import LINE_TOTAL, ORDER_LINE, PRODUCT, TEXT, schema
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse

REPAIRED_LINES = TableSpec(
    "repaired_lines", schema(ORDER_LINE, PRODUCT, total_sales=LINE_TOTAL, status=TEXT)
)
UNRESOLVED_LINES = TableSpec(
    "unknown_product_quarantine", schema(ORDER_LINE, status=TEXT)
)


def repair_lines(unmatched_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Enrich lines from their product's earliest valid change and set `status` to 'repaired' or 'unresolved'."""
    enriched = lookup_join(
        unmatched_lines,
        first_per_key(changes, ["product_id"], ["stage_no"]),
        "product_id",
    )
    status = F.when(F.col("stage_no").isNull(), "unresolved").otherwise("repaired")
    return enriched.withColumns({"total_sales": line_total(), "status": status})


def repair_unknown_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Re-enrich lines whose product is missing from the master, using catalogue rows staged later.

    Repaired lines are written ready for loading; unresolved lines remain quarantined.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    with_product_id = inputs.order_lines.filter(F.col("product_id").isNotNull())
    with ScratchDir(spark) as scratch:
        unmatched = scratch.save(
            flag_known_keys(
                with_product_id, inputs.product_master, "product_id"
            ).filter("NOT known")
        )
        lines = repair_lines(unmatched, usable_changes(inputs.product_staging))
        repaired, unresolved = warehouse.replace_all(
            (REPAIRED_LINES, lines.filter(F.col("status") == "repaired")),
            (UNRESOLVED_LINES, lines.filter(F.col("status") == "unresolved")),
        )
    return repaired.unionByName(unresolved, allowMissingColumns=True).select(
        *[
            "order_id",
            "line_no",
            "product_id",
            "quantity_ordered",
            "product_name",
            "product_price",
        ],
        *["store_id", "supplier_id", "total_sales", "status"],
    )
