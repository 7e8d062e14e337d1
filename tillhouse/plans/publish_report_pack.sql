SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'top_products_by_day_type', count(*), sum(total_revenue) FROM ${top_products_by_day_type}
    UNION ALL SELECT 'store_quarterly_growth', count(*), sum(current_revenue) FROM ${store_quarterly_growth}
    UNION ALL SELECT 'supplier_contribution', count(*), sum(total_sales) FROM ${supplier_contribution}
    UNION ALL SELECT 'seasonal_product_sales', count(*), sum(total_sales) FROM ${seasonal_product_sales}
    UNION ALL SELECT 'monthly_revenue_volatility', count(*), sum(current_revenue) FROM ${monthly_revenue_volatility}
    UNION ALL SELECT 'product_affinity', count(*), sum(purchase_count)::BIGINT FROM ${product_affinity}
    UNION ALL SELECT 'yearly_revenue_breakdown', count(*), sum(total_revenue) FROM ${yearly_revenue_breakdown}
    UNION ALL SELECT 'half_year_comparison', count(*), sum(yearly_revenue) FROM ${half_year_comparison}
    UNION ALL SELECT 'daily_sales_spikes', count(*), sum(daily_revenue) FROM ${daily_sales_spikes}
    UNION ALL SELECT 'store_quarterly_sales', count(*), sum(quarterly_revenue) FROM ${store_quarterly_sales}
) AS totals (report, row_count, total)
