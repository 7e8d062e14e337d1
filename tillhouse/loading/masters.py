"""Load the product and customer master tables from CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of, first_matching_label
from tillhouse.functions.parsing import (
    clean_price,
    parse_csv_fields,
    is_unparseable,
    whole_number,
)
from tillhouse.operators.quarantine import split_by_reason
from tillhouse.schemas import (
    BIGINT,
    CUSTOMER,
    DELIVERED_LINE,
    GENDER_LIMIT,
    MASTER_NAME_LIMIT,
    PRICE,
    PRODUCT,
    REJECTED_LINE,
    schema,
)
from tillhouse.sources.deliveries import (
    fail_on_rejects,
    read_lines,
    reject_duplicate_keys,
    stage_lines,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import restore_deliveries
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse

PRODUCT_MASTER = TableSpec("product_master", PRODUCT)
CUSTOMER_MASTER = TableSpec("customer_master", CUSTOMER)


@dataclass(frozen=True)
class MasterExport:
    """CSV export format for a master table. Fields match the table's columns, with the primary key first."""

    subject: str
    master: TableSpec
    text_limits: Mapping[str, int]

    @property
    def fields(self) -> list[str]:
        """Field names in CSV column order."""
        return self.master.schema.names

    @property
    def accepted(self) -> TableSpec:
        """Table spec for accepted rows and their source lines."""
        return TableSpec(
            f"{self.subject}_lines", schema(self.master.schema, DELIVERED_LINE)
        )

    @property
    def quarantine(self) -> TableSpec:
        """Table spec for lines rejected by the latest load."""
        return TableSpec(f"{self.subject}_quarantine", REJECTED_LINE)


PRODUCT_EXPORT = MasterExport(
    "product",
    PRODUCT_MASTER,
    dict.fromkeys(["product_name", "supplier_name", "store_name"], MASTER_NAME_LIMIT),
)
CUSTOMER_EXPORT = MasterExport(
    "customer",
    CUSTOMER_MASTER,
    {"customer_name": MASTER_NAME_LIMIT, "gender": GENDER_LIMIT},
)


def read_export(
    export: MasterExport, input_dir: str, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return an export's accepted rows, typed and unique by key, and its rejected rows with a rejection reason.

    Both DataFrames are only valid until `scratch` is cleaned up.
    """
    staged = stage_lines(
        read_lines(scratch.spark.read, input_dir), partial(_parse, export), scratch
    )
    return split_by_reason(reject_duplicate_keys(staged, export.fields[0], scratch))


def _parse(export: MasterExport, lines: DataFrame) -> DataFrame:
    """Parse CSV lines into cleaned, typed columns and set a rejection `reason` on invalid lines."""
    raw_fields = {
        name: F.get("text", index) for index, name in enumerate(export.fields)
    }
    types = {column.name: column.dataType for column in export.master.schema}
    ids = {
        name: whole_number(raw_fields[name])
        for name in raw_fields
        if types[name] == BIGINT
    }
    prices = {
        name: clean_price(raw_fields[name])
        for name in raw_fields
        if types[name] == PRICE
    }
    reason = first_matching_label(
        malformed=F.col("text").isNull(),
        bad_id=F.col(export.fields[0]).isNull()
        | any_of(is_unparseable(raw_fields[name], F.col(name)) for name in ids),
        bad_price=any_of(
            is_unparseable(raw_fields[name], F.col(name)) for name in prices
        ),
        too_long=any_of(
            F.length(name) > limit for name, limit in export.text_limits.items()
        ),
    )
    return (
        lines.withColumn(
            "text", parse_csv_fields(F.col("line_text"), len(export.fields))
        )
        .withColumns(raw_fields | ids | prices)
        .withColumn("reason", reason)
        .drop("text")
    )


def load_master(
    export: MasterExport, input_dir: str, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite a master table with the export in `input_dir` and return every line with its validation result.

    Rejected lines are quarantined. With `strict`, any rejected line fails the load before anything
    is published.
    """
    with ScratchDir(warehouse.spark) as staging:
        accepted, rejected = read_export(export, input_dir, staging)
        if strict:
            fail_on_rejects(rejected, export.subject)
        accepted, rejected = warehouse.replace_all(
            (export.accepted, accepted), (export.quarantine, rejected)
        )
    warehouse[export.master].replace(accepted)
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _load_archived(
    export: MasterExport, archive: DataFrame, out: str | None, strict: bool
) -> DataFrame:
    with ScratchDir(archive.sparkSession) as landing:
        input_dir = restore_deliveries(archive, export.fields, landing)
        return load_master(
            export, input_dir, Warehouse(archive.sparkSession, out), strict
        )


def load_product_master(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the product CSV files into the product master, cleaning prices.

    Returns each line with a `reason`: null if loaded, otherwise 'malformed', 'bad_id', 'bad_price',
    'too_long' or 'duplicate_key'.
    """
    return _load_archived(
        PRODUCT_EXPORT, Inputs(spark, data_dir).product_csv, out, strict
    )


def load_customer_master(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the customer CSV files into the customer master.

    Returns each line with a `reason`: null if loaded, otherwise 'malformed', 'bad_id', 'too_long' or
    'duplicate_key'.
    """
    return _load_archived(
        CUSTOMER_EXPORT, Inputs(spark, data_dir).customer_csv, out, strict
    )
