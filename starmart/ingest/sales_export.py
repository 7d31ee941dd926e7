"""Strict ingestion of the outlets' tab-separated sales files: each line is either fully parsed or quarantined."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.runtime import with_pushdown_barrier
from starmart.sources.schemas import SALE_COLUMNS, SALES, SCHEMAS
from starmart.sources.warehouse import Warehouse

EXPORTED_SALES = "exported_sales"
EXPORT_QUARANTINE = "export_quarantine"
INGESTED_FILES = "ingested_files"

# Reject reasons in order of precedence, each with the fields it covers and the regex they must match.
_FIELD_PATTERNS = {
    "date": (("order_date", "ship_date"), r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "integer": (("product_id", "customer_state_id", "quantity"), r"-?[0-9]+"),
    "amount": (("unit_price", "discount_amount"), r"-?[0-9]{1,16}(\.[0-9]{1,2})?"),
}


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under `path`, assigning line IDs that are unique per read and increase within a file.

    Files are identified by full path because different outlets use the same file names.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed sale columns to valid lines and a `reject_reason` to invalid ones. Skip headers and empty lines."""
    fields = F.col("fields")
    raw_columns = {
        f"{name}_text": F.nullif(F.trim(F.get(fields, i)), F.lit(""))
        for i, name in enumerate(SALE_COLUMNS)
    }
    tokenized = (
        lines.where(F.col("line_text") != "")
        .withColumn("fields", F.split("line_text", "\t"))
        .withColumns(raw_columns)
    )

    values = {name: F.col(f"{name}_text") for name in SALE_COLUMNS}
    reason = F.when(F.size(fields) != len(SALE_COLUMNS), "field_count").when(
        F.isnull("order_number"), "order_number"
    )
    for reason_code, (field_names, pattern) in _FIELD_PATTERNS.items():
        malformed = (values[name].isNotNull() & F.isnull(name) for name in field_names)
        reason = reason.when(reduce(operator.or_, malformed), reason_code)
        values |= {
            name: _parse_field(values[name], name, pattern) for name in field_names
        }

    validated = tokenized.withColumns(values).select(
        *lines.columns, reason.alias("reject_reason"), *SALE_COLUMNS
    )
    is_header = F.col("order_number").eqNullSafe("order_number")
    accepted_values = {
        name: F.when(F.isnull("reject_reason"), F.col(name)) for name in SALE_COLUMNS
    }
    return (
        with_pushdown_barrier(validated).where(~is_header).withColumns(accepted_values)
    )


def _parse_field(text: Column, name: str, pattern: str) -> Column:
    return F.when(
        text.rlike(rf"\A{pattern}\z"), text.try_cast(SCHEMAS[SALES][name].dataType)
    )


def ingest_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append each line to the sales or quarantine table, skipping files that were already ingested.

    Files are tracked by name, so each file must be delivered in full.
    """
    with warehouse.transaction() as txn:
        if INGESTED_FILES in txn:
            lines = lookup(lines, txn.read(INGESTED_FILES), "file_name", "anti")
        parsed = parse_lines(lines)
        tables = {
            EXPORTED_SALES: parsed.where(F.isnull("reject_reason")).drop(
                "line_text", "reject_reason"
            ),
            EXPORT_QUARANTINE: parsed.where(F.isnotnull("reject_reason")).drop(
                *SALE_COLUMNS
            ),
            INGESTED_FILES: lines.groupBy("file_name").agg(
                F.count("*").alias("line_count")
            ),
        }
        txn.append_all(tables)
