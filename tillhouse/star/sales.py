"""The sales interface used by reports, backed by either a persisted star schema or booked order lines.

A sale is an order line with a non-null date and a product that exists in the product master.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import in_year
from tillhouse.functions.conditions import first_matching_label
from tillhouse.functions.money import line_total
from tillhouse.operators.lookup import lookup_join, flag_known_keys
from tillhouse.schemas import MONEY
from tillhouse.sources.inputs import Inputs


class Sales(ABC):
    """Query interface for sales reports."""

    @property
    @abstractmethod
    def sold_lines(self) -> DataFrame:
        """One row per sale with its order line columns. Can be cheaper to compute than `facts`."""

    @property
    @abstractmethod
    def facts(self) -> DataFrame:
        """The `sold_lines` with their `store_id`, `supplier_id` and `total_sales`."""

    @abstractmethod
    def of_year(self, year: int) -> Sales:
        """Return the sales dated in the given year."""

    @abstractmethod
    def product_totals(self, **periods: Column) -> DataFrame:
        """Aggregate `line_count`, `units` and `revenue` by product and `periods` (expressions over `order_date`).

        The result also includes the product's name, price, store_id and supplier_id.
        """

    @abstractmethod
    def with_names(self, df: DataFrame, *dimensions: str) -> DataFrame:
        """Add a `<dimension>_name` column for each requested dimension: 'store', 'supplier' or 'product'."""


@dataclass(frozen=True, eq=False)
class BookedSales(Sales):
    """Sales derived from order lines and the product master."""

    lines: DataFrame
    products: DataFrame

    @property
    def dated_lines(self) -> DataFrame:
        """Lines with a non-null order date, not yet checked against the product master."""
        return self.lines.filter(F.col("order_date").isNotNull())

    @cached_property
    def _marked_lines(self) -> DataFrame:
        return flag_known_keys(self.lines, self.products, "product_id")

    @property
    def sold_lines(self) -> DataFrame:
        return self._marked_lines.filter("known AND order_date IS NOT NULL").drop(
            "known"
        )

    @property
    def unsold_lines(self) -> DataFrame:
        """Lines that do not qualify as sales, with a `reason` column."""
        reason = first_matching_label(
            undated=F.col("order_date").isNull(),
            missing_product=F.col("product_id").isNull(),
            unknown_product=~F.col("known"),
        )
        return (
            self._marked_lines.withColumn("reason", reason)
            .filter("reason IS NOT NULL")
            .drop("known")
        )

    @cached_property
    def facts(self) -> DataFrame:
        return self.valued(self.dated_lines)

    def valued(self, lines: DataFrame) -> DataFrame:
        """Inner join booked `lines` to the product master, adding `store_id`, `supplier_id` and `total_sales`."""
        product_attrs = self.products.select(
            "product_id", "product_price", "store_id", "supplier_id"
        )
        priced_lines = lookup_join(
            lines, product_attrs, "product_id", "inner", skew_of=self.lines
        )
        return priced_lines.withColumn("total_sales", line_total()).drop(
            "product_price"
        )

    def of_year(self, year: int) -> BookedSales:
        return replace(self, lines=self.lines.filter(in_year("order_date", year)))

    def product_totals(self, **periods: Column) -> DataFrame:
        # Each product has a single price, so units can be aggregated before pricing. The join
        # then has one row per product and period, which avoids skew from best-selling products.
        period_cols = [period.alias(name) for name, period in periods.items()]
        units = self.dated_lines.groupBy("product_id", *period_cols).agg(
            F.count("*").alias("line_count"), F.sum("quantity_ordered").alias("units")
        )
        product_attrs = self.products.select(
            "product_id", "product_name", "product_price", "store_id", "supplier_id"
        )
        revenue = (F.col("units") * F.col("product_price")).cast(MONEY)
        return units.join(product_attrs, "product_id").withColumn("revenue", revenue)

    def with_names(self, df: DataFrame, *dimensions: str) -> DataFrame:
        for dimension in dimensions:
            df = lookup_join(
                df,
                dimension_member_names(self.products, dimension),
                f"{dimension}_id",
                skew_of=self.products,
            )
        return df


def booked_sales(spark: SparkSession, data_dir: str) -> BookedSales:
    """Read booked sales from the source tables in `data_dir`."""
    inputs = Inputs(spark, data_dir)
    return BookedSales(inputs.order_lines, inputs.product_master)


def dimension_member_names(products: DataFrame, dimension: str) -> DataFrame:
    """Return one name per dimension id, taking the minimum if the product master has several."""
    key, name = f"{dimension}_id", f"{dimension}_name"
    if dimension == "product":
        return products.select(key, name)
    return (
        products.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(name).alias(name))
    )
