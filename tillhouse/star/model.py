"""Fact and dimension tables of the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import in_year
from tillhouse.functions.money import money_sum
from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import (
    BIGINT,
    CUSTOMER,
    DATE,
    INT,
    LINE_TOTAL,
    PRODUCT,
    TEXT,
    select_fields,
    schema,
)
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import BY_YEAR, COMPRESSION_OPTIONS, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.sales import Sales

# Each dimension's key is its first column. The time dimension has one row per order, not per day.
DIMENSIONS = {
    "customer": TableSpec("dim_customer", CUSTOMER),
    "product": TableSpec(
        "dim_product",
        select_fields(PRODUCT, "product_id", "product_name", "product_price"),
    ),
    "supplier": TableSpec(
        "dim_supplier",
        schema(supplier_id=BIGINT, supplier_name=TEXT, name_count=BIGINT),
    ),
    "store": TableSpec(
        "dim_store", schema(store_id=BIGINT, store_name=TEXT, name_count=BIGINT)
    ),
    "time": TableSpec(
        "dim_time",
        schema(
            order_id=BIGINT,
            time_id=BIGINT,
            order_date=DATE,
            year=INT,
            month=INT,
            day=INT,
        ),
    ),
}
DIMENSION_KEYS = {name: spec.schema.names[0] for name, spec in DIMENSIONS.items()}

# The fact table stores each sale's date so reports can avoid joining the time dimension, which is nearly as large.
# arrival_no identifies the source feed row; it is null for booked sales.
FACT_SALES = TableSpec(
    "fact_sales",
    schema(
        sales_sk=BIGINT,
        order_id=BIGINT,
        line_no=INT,
        order_date=DATE,
        customer_id=BIGINT,
        product_id=BIGINT,
        supplier_id=BIGINT,
        store_id=BIGINT,
        quantity_ordered=INT,
        total_sales=LINE_TOTAL,
        arrival_no=BIGINT,
        year=INT,
    ),
    partition_by=BY_YEAR,
    options=COMPRESSION_OPTIONS,
)


@dataclass(frozen=True, eq=False)
class Star(Sales):
    """A fact table, its dimensions keyed as in `DIMENSIONS`, and an optional pre-aggregated `summary`."""

    fact: DataFrame
    dimensions: Mapping[str, DataFrame]
    summary: DataFrame | None = None

    @classmethod
    def read(cls, tables: Warehouse) -> Star:
        """Read the current star schema from a warehouse."""
        # Loaders write dimension members before the facts that reference them, so read the fact table first.
        fact = tables[FACT_SALES].read()
        return cls(
            fact, {name: tables[spec].read() for name, spec in DIMENSIONS.items()}
        )

    @property
    def sold_lines(self) -> DataFrame:
        return self.fact

    @property
    def facts(self) -> DataFrame:
        return self.fact

    def of_year(self, year: int) -> Star:
        summary = (
            None
            if self.summary is None
            else self.summary.filter(in_year("order_date", year))
        )
        return replace(
            self, fact=self.fact.filter(F.col("year") == year), summary=summary
        )

    def condensed(self, scratch: ScratchDir, **grain: Column) -> Star:
        """Return a copy with a summary pre-aggregated by product and `grain`, for reuse across reports.

        Its product totals are only correct for periods that the grain rolls up to exactly.
        """
        return replace(
            self,
            summary=scratch.save(
                self._summed(grain, F.min("order_date").alias("order_date"))
            ),
        )

    def product_totals(self, **periods: Column) -> DataFrame:
        return self._summed(periods).join(self.dimensions["product"], "product_id")

    def with_names(self, df: DataFrame, *dimensions: str) -> DataFrame:
        for dimension in dimensions:
            names = self.dimensions[dimension].select(
                f"{dimension}_id", f"{dimension}_name"
            )
            df = lookup_join(df, names, f"{dimension}_id", skew_of=self.fact)
        return df

    def joined(self, *dimensions: str) -> DataFrame:
        """Join the fact table to the given dimensions (default: all). A null foreign key yields null attributes.

        Joining the time dimension replaces each sale's date with the date of its order.
        """
        df = self.fact
        # Join the largest dimensions first, so any shuffle happens while the rows are still narrow.
        for name in dimensions or ["time", "customer", "product", "supplier", "store"]:
            dimension_df = self.dimensions[name].drop("name_count")
            df = lookup_join(
                df.drop(*dimension_df.columns[1:]),
                dimension_df,
                DIMENSION_KEYS[name],
                skew_of=self.fact,
            )
        return df

    def _summed(self, periods: Mapping[str, Column], *extra_aggs: Column) -> DataFrame:
        line_measures = {
            "line_count": F.lit(1),
            "units": F.col("quantity_ordered"),
            "revenue": F.col("total_sales"),
        }
        df = (
            self.fact.withColumns(line_measures)
            if self.summary is None
            else self.summary
        )
        period_cols = [period.alias(name) for name, period in periods.items()]
        return df.groupBy("product_id", "store_id", "supplier_id", *period_cols).agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
            *extra_aggs,
        )
