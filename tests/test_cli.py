"""End-to-end CLI tests on nine synthetic orders, with expected reports calculated by hand."""

from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_order_line, product, write_sources
from tillhouse.cli import main
from tillhouse.jobs import JOBS

PRODUCTS_CSV = """product_id,product_name,product_price,supplier_name,store_id,store_name,supplier_id
101,Cable,10.00$,"Acme, Inc.",1,North,11
102,"27"" Monitor",$200.00,Bolt,1,North,12
103,Mouse,25.50,Bolt,2,South,12
104,Unsold,$5.00,Idle,3,Empty,13
"""
CUSTOMERS_CSV = """customer_id,customer_name,gender
1,Customer A,Female
2,Customer B,Male
3,"Customer, C",Female
4,Never Buys,Male
"""
SALES_CSV = """order_id,order_date,product_id,quantity_ordered,customer_id,time_id
1,2019-01-05,101,2,1,1
2,2019-01-07,102,1,2,2
3,2019-01-07,101,3,1,2
4,2019-02-11,103,2,3,3
5,2019-04-14,101,4,2,4
6,2019-07-01,102,2,1,5
7,2019-10-15,101,6,3,6
8,2019-12-25,103,1,3,7
9,2020-01-06,101,5,1,8
"""


def read_parquet_values(directory, *columns):
    """Read all Parquet files under a directory in order, returning scalars for one column or tuples for several."""
    rows = [
        row
        for file in sorted(Path(directory).rglob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    return list(map(itemgetter(*columns), rows))


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("site")
    options = []
    for name, text in {
        "products": PRODUCTS_CSV,
        "customers": CUSTOMERS_CSV,
        "transactions": SALES_CSV,
    }.items():
        (base_dir / name).mkdir()
        (base_dir / name / f"{name}.csv").write_text(text)
        options.append(f"--{name}={base_dir / name}")
    main(
        [
            "build",
            *options,
            f"--out={base_dir}/warehouse",
            f"--save={base_dir}/scorecard",
        ]
    )
    return base_dir


def test_build_writes_scorecard(site):
    assert read_parquet_values(
        site / "scorecard",
        "store_name",
        "year",
        "quarter",
        "ytd_revenue",
        "yoy_growth_pct",
    ) == [
        ("North", 2020, 1, 50, -80),
        ("North", 2019, 4, 750, None),
        ("North", 2019, 3, 690, None),
        ("North", 2019, 2, 290, None),
        ("North", 2019, 1, 250, None),
        ("South", 2019, 4, 76.5, None),
        ("South", 2019, 1, 51, None),
    ]


def test_reports_are_published_from_star_schema(site):
    main(
        [
            "reports",
            f"--warehouse={site}/warehouse",
            "--year=2019",
            f"--save={site}/totals",
        ]
    )
    assert (
        dict(read_parquet_values(site / "totals", "report", "control_total"))[
            "supplier_contribution"
        ]
        == 876.5
    )
    reports_dir = site / "warehouse/reports/write=1"
    assert read_parquet_values(
        reports_dir / "top_products_by_day_type", "total_revenue"
    ) == [200, 30, 20, 51, 40]
    assert read_parquet_values(
        reports_dir / "store_quarterly_growth", "growth_rate"
    ) == [None, -84, 900, -85, None, -50]
    assert read_parquet_values(
        reports_dir / "supplier_contribution",
        "supplier_name",
        "product_name",
        "total_sales",
    ) == [
        ("Acme, Inc.", "Cable", 200),
        ("Bolt", '27" Monitor', 600),
        ("Bolt", "Mouse", 76.5),
    ]
    assert read_parquet_values(
        reports_dir / "seasonal_product_sales", "total_sales"
    ) == [400, 200, 40, 60, 100, 76.5]
    expected_volatility = [None, -20, 50, Decimal("-16.67"), None, 100, None, -50]
    assert (
        read_parquet_values(
            reports_dir / "monthly_revenue_volatility", "revenue_volatility"
        )
        == expected_volatility
    )
    assert read_parquet_values(
        reports_dir / "yearly_revenue_breakdown", "pct_of_store_revenue"
    ) == [20, 100, 80, 100]
    assert read_parquet_values(
        reports_dir / "half_year_comparison", "revenue_growth_pct"
    ) == [100, Decimal("-33.33"), -50, None]
    assert read_parquet_values(reports_dir / "product_affinity", "purchase_count") == []
    assert (
        read_parquet_values(reports_dir / "daily_sales_spikes", "spike_category") == []
    )


def test_sql_command_joins_star_schema_tables_by_name(spark, site):
    revenue_sql = "SELECT gender, sum(total_sales) AS revenue FROM fact_sales JOIN dim_customer USING (customer_id)"
    options = [
        f"--warehouse={site}/warehouse",
        "--database=site",
        f"--save={site}/answer",
    ]
    try:
        main(["sql", *options, f"--query={revenue_sql} GROUP BY gender"])
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert dict(read_parquet_values(site / "answer", "gender", "revenue")) == {
        "Female": 636.5,
        "Male": 240,
    }


def test_job_accepts_parameters_as_cli_options(spark, tmp_path):
    data_dir = write_sources(
        tmp_path,
        order_lines=[make_order_line(1, "2023-05-01", 1, 3)],
        product_master=[product(1)],
    )
    main(
        [
            "store_quarterly_growth",
            f"--data-dir={data_dir}",
            "--year=2023",
            f"--save={tmp_path}/growth",
        ]
    )
    assert read_parquet_values(tmp_path / "growth", "quarter", "current_revenue") == [
        (2, 3)
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
