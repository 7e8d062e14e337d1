WITH quarters AS (
    SELECT store_id, store_name, year, quarter, sum(total_sales) AS revenue, sum(quantity_ordered)::BIGINT AS units,
           count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
           count(DISTINCT order_id) AS orders
    FROM ${named_sales}
    WHERE store_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, store_name, year, quarter, revenue AS quarterly_revenue, units AS units_sold,
       customers AS unique_customers, products AS unique_products, orders AS total_transactions,
       ${revenue / units} AS avg_unit_price, ${revenue / customers} AS avg_customer_spend,
       ${revenue / orders} AS avg_transaction_value, ${units / orders} AS avg_units_per_transaction,
       ${100 * (revenue - lag(revenue) OVER history) / lag(revenue) OVER history} AS revenue_growth_pct,
       ${100 * (revenue - lag(revenue, 4) OVER history) / lag(revenue, 4) OVER history} AS yoy_growth_pct,
       rank() OVER (peers ORDER BY revenue DESC NULLS LAST)::INT AS revenue_rank,
       rank() OVER (peers ORDER BY customers DESC)::INT AS customer_rank,
       sum(revenue) OVER so_far AS ytd_revenue, sum(units) OVER so_far::BIGINT AS ytd_units
FROM quarters
WINDOW history AS (PARTITION BY store_id ORDER BY year, quarter), peers AS (PARTITION BY year, quarter),
       so_far AS (PARTITION BY store_id, year ORDER BY quarter)
