"""Job registry, keyed by name. Each job runs on a directory of source tables as `job(spark, data_dir)`."""

from tillhouse.baskets.itemsets import frequent_product_sets
from tillhouse.baskets.network import product_affinity_groups, product_affinity_rank
from tillhouse.baskets.pairs import (
    approx_heavy_product_pairs,
    basket_association_rules,
    product_affinity,
)
from tillhouse.estimates.sampling import sample_orders_by_month
from tillhouse.estimates.sketches import (
    approx_order_value_quantiles,
    approx_store_reach,
)
from tillhouse.loading.enrichment import backfill_wide_table
from tillhouse.loading.masters import load_customer_master, load_product_master
from tillhouse.loading.through_database import enrich_through_database
from tillhouse.loading.transactions import ingest_transaction_files
from tillhouse.maintenance.erasure import erase_lapsed_customers
from tillhouse.maintenance.layout import compact_wide_table, write_lookup_layout
from tillhouse.maintenance.repairs import repair_unknown_products
from tillhouse.maintenance.totals import refresh_quarterly_totals
from tillhouse.maintenance.upserts import (
    merge_feed_corrections,
    upsert_customer_master,
    upsert_product_master,
)
from tillhouse.models.forecasts import forecast_product_demand, forecast_store_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.models.segments import segment_customers
from tillhouse.models.unusual_orders import detect_unusual_orders
from tillhouse.plans.from_files import build_warehouse_from_files
from tillhouse.plans.live_warehouse import (
    refresh_published_warehouse,
    stream_channel_into_warehouse,
)
from tillhouse.plans.report_pack import publish_report_pack
from tillhouse.plans.sql_access import publish_star_catalog
from tillhouse.pricing.changes import product_version_history
from tillhouse.pricing.dated import (
    daily_price_patterns,
    product_price_elasticity,
    revenue_at_dated_prices,
)
from tillhouse.pricing.effects import (
    price_change_impact,
    restate_store_revenue,
    store_revenue_bridge,
)
from tillhouse.quality.feed import (
    check_column_rules,
    profile_feed_columns,
    reconcile_feed_load,
)
from tillhouse.quality.identity import supplier_identity_groups
from tillhouse.quality.keys import (
    check_foreign_keys,
    check_line_sequences,
    check_name_conflicts,
    check_primary_keys,
)
from tillhouse.quality.returns import audit_returns
from tillhouse.reports.customers import (
    customer_cohort_retention,
    customer_lifecycle_flows,
    customer_rfm_scores,
    gender_season_cube,
)
from tillhouse.reports.products import (
    half_year_comparison,
    product_abc_classes,
    product_sales_gaps,
    revenue_by_folded_name,
    seasonal_product_sales,
    top_products_by_day_type,
    top_products_per_month,
)
from tillhouse.reports.spikes import daily_sales_spikes, product_daily_baseline
from tillhouse.reports.stores import (
    store_calendar_growth,
    store_quarterly_growth,
    store_quarterly_sales,
    store_rolling_sales,
)
from tillhouse.reports.suppliers import (
    monthly_revenue_volatility,
    sales_rollup,
    supplier_contribution,
    yearly_revenue_breakdown,
)
from tillhouse.star.differences import diff_warehouse_rebuild
from tillhouse.star.dimensions import (
    load_customer_dimension,
    load_product_dimension,
    load_store_supplier_dimensions,
    load_time_dimension,
)
from tillhouse.star.fact import load_sales_fact
from tillhouse.star.from_wide import load_star_from_wide_table
from tillhouse.star.growth import append_feed_to_fact
from tillhouse.star.rebuild import rebuild_star_schema
from tillhouse.streaming.loaders import (
    stream_enrich_feed,
    stream_load_transaction_files,
    stream_unique_order_lines,
)
from tillhouse.streaming.monitors import stream_feed_health, stream_spike_alerts
from tillhouse.streaming.repricing import stream_reprice_feed
from tillhouse.streaming.sessions import stream_basket_sessions
from tillhouse.streaming.star_refresh import stream_star_refresh
from tillhouse.streaming.totals import stream_customer_totals, stream_daily_store_sales

JOBS = {
    job.__name__: job
    for job in [
        load_product_master,
        load_customer_master,
        ingest_transaction_files,
        backfill_wide_table,
        enrich_through_database,
        rebuild_star_schema,
        load_customer_dimension,
        load_product_dimension,
        load_store_supplier_dimensions,
        load_time_dimension,
        load_sales_fact,
        append_feed_to_fact,
        top_products_by_day_type,
        store_quarterly_growth,
        supplier_contribution,
        seasonal_product_sales,
        monthly_revenue_volatility,
        yearly_revenue_breakdown,
        half_year_comparison,
        daily_sales_spikes,
        store_quarterly_sales,
        sales_rollup,
        top_products_per_month,
        product_daily_baseline,
        store_calendar_growth,
        revenue_by_folded_name,
        store_rolling_sales,
        product_abc_classes,
        product_sales_gaps,
        gender_season_cube,
        customer_rfm_scores,
        customer_cohort_retention,
        customer_lifecycle_flows,
        product_version_history,
        revenue_at_dated_prices,
        daily_price_patterns,
        product_price_elasticity,
        price_change_impact,
        store_revenue_bridge,
        restate_store_revenue,
        product_affinity,
        basket_association_rules,
        frequent_product_sets,
        product_affinity_groups,
        product_affinity_rank,
        approx_heavy_product_pairs,
        check_primary_keys,
        check_name_conflicts,
        check_foreign_keys,
        check_column_rules,
        check_line_sequences,
        audit_returns,
        reconcile_feed_load,
        profile_feed_columns,
        supplier_identity_groups,
        write_lookup_layout,
        upsert_product_master,
        upsert_customer_master,
        merge_feed_corrections,
        refresh_quarterly_totals,
        repair_unknown_products,
        compact_wide_table,
        stream_load_transaction_files,
        stream_enrich_feed,
        stream_unique_order_lines,
        stream_star_refresh,
        stream_daily_store_sales,
        stream_feed_health,
        stream_spike_alerts,
        stream_customer_totals,
        stream_basket_sessions,
        stream_reprice_feed,
        approx_store_reach,
        approx_order_value_quantiles,
        sample_orders_by_month,
        forecast_store_demand,
        forecast_product_demand,
        predict_repeat_purchase,
        recommend_products,
        segment_customers,
        detect_unusual_orders,
        build_warehouse_from_files,
        publish_report_pack,
        publish_star_catalog,
        refresh_published_warehouse,
        stream_channel_into_warehouse,
        load_star_from_wide_table,
        diff_warehouse_rebuild,
        erase_lapsed_customers,
    ]
}
