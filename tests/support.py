"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.runtime import SINGLE_MACHINE_SETTINGS, build_session
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.statements import expected_sql, expand_fragments

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

# Thousands of tiny jobs gain nothing from the optimizing JIT compiler or a large young generation.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn300m"
)
QUICK_START_SETTINGS = {
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
}


def start_session() -> SparkSession:
    """Start a local Spark session with logging disabled."""
    spark = build_session("local[*]", SINGLE_MACHINE_SETTINGS | QUICK_START_SETTINGS)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sale(order_number: str = "A", **overrides) -> dict:
    """Build a default sale record for product 1 in state 10, with optional field overrides."""
    defaults = {
        "order_number": order_number,
        "order_date": date(2019, 5, 5),
        "product_id": 1,
        "customer_state_id": 10,
        "quantity": 1,
        "unit_price": Decimal("19.90"),
        "discount_amount": Decimal("0.00"),
        "recorded_at": datetime(2019, 5, 5, 12),
    }
    return defaults | overrides


def product(product_id: int = 1, **overrides) -> dict:
    """Build a default product record, with optional field overrides."""
    defaults = {
        "product_id": product_id,
        "product_sku": f"A{product_id}",
        "product_name": "Glider",
        "product_category": "Plane",
        "item_group": "Air",
        "kit_type": "KIT",
        "channels": 4,
        "retail_price": Decimal("19.90"),
    }
    return defaults | overrides


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named source's schema. Omitted fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.SCHEMAS[name]))


def create_source_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named source's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows), schemas.SCHEMAS[name])


def create_small_sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Create minimal sources, replacing the defaults with any given `tables`.

    The defaults are one sale, two products, one region and two states, one of which has no matching region.
    """
    defaults = {
        schemas.SALES: [sale()],
        schemas.PRODUCTS: [product(1), product(2)],
        schemas.STATES: [
            {"state_id": 10, "state_name": "Elm", "region_id": 1},
            {"state_id": 20, "region_id": 99},
        ],
        schemas.REGIONS: [{"region_id": 1, "region_name": "North"}],
    }
    return Sources(
        spark,
        {
            name: create_source_df(spark, name, rows)
            for name, rows in (defaults | tables).items()
        },
    )


def write_tables(folder: Path, tables: Mapping[str, list[dict] | pa.Table]) -> str:
    """Write one Parquet file per table and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.select(*columns or rows.columns).collect()))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(folder: str, sql: str) -> list[tuple]:
    """Expand the library's shared SQL fragments, run the statement in DuckDB and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(expand_fragments(sql)).fetchall()


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, falling back to the variant without newly generated surrogate keys."""
    return expected_sql(query) or expected_sql(query, "_without_keys")


def assert_matches_reference_sql(
    query: Callable, spark: SparkSession, folder: str
) -> DataFrame:
    """Assert that a query's column names, types and rows match its reference SQL, and return the compared DataFrame.

    Only double columns are compared with a tolerance.
    """
    result_df = query(spark, folder)
    with connect_duckdb(folder) as connection:
        expected = connection.sql(get_reference_sql(query))
        if not expected_sql(query):
            result_df = result_df.drop(
                *(
                    name
                    for name in result_df.columns
                    if name.endswith("_key") and name not in expected
                )
            )
        actual = connection.from_arrow(result_df.toArrow())
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )

        double_columns = [
            name for name, data_type in result_df.dtypes if data_type == "double"
        ]
        order_by = ", ".join(
            f'"{name}"'
            for name in sorted(result_df.columns, key=double_columns.__contains__)
        )
        actual_table, expected_table = (
            pa.table(relation.order(order_by)) for relation in (actual, expected)
        )

    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    if not actual_table.drop_columns(double_columns).equals(
        expected_table.drop_columns(double_columns)
    ):
        actual_row, expected_row = next(
            pair
            for pair in zip(actual_table.to_pylist(), expected_table.to_pylist())
            if pair[0] != pair[1]
        )
        raise AssertionError(f"Found {actual_row} instead of {expected_row}")
    for name in double_columns:
        np.testing.assert_allclose(
            actual_table[name].to_numpy(),
            expected_table[name].to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )
    return result_df


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return get_physical_plan(rows).partition("== Initial Plan ==")[0]


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[JavaObject]]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    # Spark trims its retained stages from 1,000 to 900, evicting skipped stages (which did no work), then the oldest.
    assert len(stage_ids) < 900
    retained_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    stages.extend(map(context.statusStore().lastStageAttempt, retained_ids))


@contextmanager
def counted_reads(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the total number of rows tasks read from files inside the block."""
    rows_read = []
    with recorded_stages(spark) as stages:
        yield rows_read
    rows_read.append(sum(stage.inputRecords() for stage in stages))


@contextmanager
def recorded_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
