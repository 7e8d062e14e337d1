"""The store scorecard in Spark SQL, since a catalog can only persist a view as SQL text."""

from __future__ import annotations


def scorecard_query(fact_table: str, store_table: str) -> str:
    """Build the SQL equivalent of `stores.scorecard` over the given fact and store dimension tables."""

    def build_growth(offset: int) -> str:
        previous = f"lag(quarterly_revenue, {offset}) OVER (PARTITION BY store_id ORDER BY year, quarter)"
        return _ratio(f"(quarterly_revenue - {previous}) * 100", previous)

    return f"""
        WITH quarters AS (
            SELECT store_id, year, quarter(order_date) AS quarter,
                   CAST(sum(total_sales) AS DECIMAL(38, 2)) AS quarterly_revenue, sum(quantity_ordered) AS units_sold,
                   count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
                   count(DISTINCT order_id) AS total_transactions
            FROM {fact_table}
            WHERE store_id IS NOT NULL
            GROUP BY store_id, year, quarter(order_date)
        )
        SELECT store_id, store_name, year, quarter, quarterly_revenue, units_sold,
               unique_customers, unique_products, total_transactions,
               {_ratio("quarterly_revenue", "units_sold")} AS avg_unit_price,
               {_ratio("quarterly_revenue", "unique_customers")} AS avg_customer_spend,
               {_ratio("quarterly_revenue", "total_transactions")} AS avg_transaction_value,
               {_ratio("units_sold", "total_transactions")} AS avg_units_per_transaction,
               {build_growth(1)} AS revenue_growth_pct,
               {build_growth(4)} AS yoy_growth_pct,
               rank() OVER (PARTITION BY year, quarter ORDER BY quarterly_revenue DESC) AS revenue_rank,
               rank() OVER (PARTITION BY year, quarter ORDER BY unique_customers DESC) AS customer_rank,
               sum(quarterly_revenue) OVER (PARTITION BY store_id, year ORDER BY quarter) AS ytd_revenue,
               sum(units_sold) OVER (PARTITION BY store_id, year ORDER BY quarter) AS ytd_units
        FROM quarters LEFT JOIN {store_table} USING (store_id)
    """


def _ratio(dividend: str, divisor: str) -> str:
    """Build the SQL equivalent of `money.ratio`, truncating the quotient to thousandths to avoid double rounding."""
    scaled = f"CAST({dividend} AS DECIMAL(33, 2)) * 1000"
    return f"CAST(try_divide({scaled} - try_mod({scaled}, {divisor}), {divisor}) / 1000 AS DECIMAL(38, 2))"
