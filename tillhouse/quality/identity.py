"""Supplier entity resolution: find supplier ids that belong to the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import fold_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir

_SUPPLIER = ["supplier_id", "supplier_name"]


def identity_groups(supplier_records: DataFrame) -> DataFrame:
    """Assign each supplier id to a connected component of ids linked by shared normalized names.

    Each id gets an edge to the minimum id for each of its names. This yields the same components as
    linking all pairs of ids that share a name, with only one edge per record.
    """
    name_variants = (
        supplier_records.select(_SUPPLIER)
        .filter(F.col("supplier_id").isNotNull())
        .distinct()
    )
    with ScratchDir(supplier_records.sparkSession) as scratch:
        normalized_names = scratch.save(
            name_variants.select(
                "supplier_id", fold_name(F.col("supplier_name")).alias("name")
            )
        )
        non_empty_names = normalized_names.filter(F.col("name") != "")
        min_id_by_name = non_empty_names.groupBy("name").agg(
            F.min("supplier_id").alias("anchor")
        )
        edges = lookup_join(non_empty_names, min_id_by_name, "name", "inner").select(
            "supplier_id", "anchor"
        )
        suppliers = normalized_names.groupBy("supplier_id").agg(
            F.min(F.nullif("name", F.lit(""))).alias("name")
        )
        components = connected_components(suppliers, "supplier_id", edges)
    group_summary = components.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("name").alias("group_name")
    )
    return lookup_join(components, group_summary, "group_id").select(
        "supplier_id", "group_id", "group_size", "group_name"
    )


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids by company, matching names transitively across renames and re-registrations."""
    inputs = Inputs(spark, data_dir)
    return identity_groups(
        inputs.product_master.select(_SUPPLIER).union(
            inputs.product_staging.select(_SUPPLIER)
        )
    )
