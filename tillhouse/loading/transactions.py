"""Ingest transaction CSV files: six unquoted fields per line, one product per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_null, any_of, first_matching_label
from tillhouse.functions.parsing import calendar_day, is_unparseable, whole_number
from tillhouse.operators.quarantine import split_by_reason
from tillhouse.schemas import DATE, DELIVERED_LINE, REJECTED_LINE, TRANSACTION, schema
from tillhouse.sources.deliveries import read_lines, stage_lines
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import restore_deliveries
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse

TRANSACTIONS = TableSpec("transactions", schema(TRANSACTION, DELIVERED_LINE))
TRANSACTION_QUARANTINE = TableSpec("transaction_quarantine", REJECTED_LINE)

REQUIRED_FIELDS = ["order_id", "order_date", "quantity_ordered", "time_id"]


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into six typed columns and set a rejection `reason` on invalid lines.

    Extra fields are ignored, and whitespace is not trimmed.
    """
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(TRANSACTION.names)
    }
    numeric_fields = {
        column.name: whole_number(raw_fields[column.name], column.dataType)
        for column in TRANSACTION
        if column.dataType != DATE
    }
    reason = first_matching_label(
        short_line=F.size("_fields") < len(TRANSACTION),
        bad_date=is_unparseable(raw_fields["order_date"], F.col("order_date")),
        bad_number=any_of(
            is_unparseable(raw_fields[name], F.col(name)) for name in numeric_fields
        ),
        missing_value=any_null(REQUIRED_FIELDS),
    )
    return (
        lines.withColumn("_fields", F.split("line_text", ","))
        .withColumns(
            {"order_date": calendar_day(raw_fields["order_date"]), **numeric_fields}
        )
        .withColumn("reason", reason)
        .drop("_fields")
    )


def ingest_transactions(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Write valid lines from all files in `input_dir` to a typed table and quarantine invalid lines."""
    spark = warehouse.spark
    with ScratchDir(spark) as staging:
        valid, invalid = split_by_reason(
            stage_lines(read_lines(spark.read, input_dir), parse_transactions, staging)
        )
        accepted, rejected = warehouse.replace_all(
            (TRANSACTIONS, valid), (TRANSACTION_QUARANTINE, invalid)
        )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the transaction files in one batch, parsing their fields into typed columns.

    Returns each line with a `reason`: null if valid, otherwise 'short_line', 'bad_date', 'bad_number' or
    'missing_value'. Lines and order ids are not deduplicated.
    """
    with ScratchDir(spark) as landing:
        input_dir = restore_deliveries(
            Inputs(spark, data_dir).transaction_csv, TRANSACTION.names, landing
        )
        return ingest_transactions(input_dir, Warehouse(spark, out))
