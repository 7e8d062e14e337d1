"""Check that data appended or streamed to the published star schema is visible to reports and SQL queries."""

from tests.runs import parametrize_jobs
from tests.support import make_order_line, product, collect_tuples
from tillhouse.cli import reports, sql
from tillhouse.plans.live_warehouse import (
    refresh_published_warehouse,
)

MASTER_TABLES = {
    "product_master": [product(1), product(2, "10.00", store=2)],
    "customer_master": [(9, "New", None)],
}
BOOKED_LINES = [make_order_line(1, "2019-01-01", 1, 3)]


@parametrize_jobs("refresh_published_warehouse", on=["odd"])
def test_refresh_is_idempotent(outcome):
    warehouse = outcome.warehouse
    rerun_df = refresh_published_warehouse(
        warehouse.spark, outcome.data_dir, warehouse.root.path, database="refreshed"
    )
    assert set(rerun_df.collect()) == set(outcome.rows)
