"""Catalog of source tables by logical name, decoupling jobs from input locations and formats."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starmart.runtime import run_in_parallel
from starmart.sources.schemas import SCHEMAS

_FORMATS_WITHOUT_TYPES = ("csv", "json")
_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())


class SourceError(ValueError):
    """Raised when a source is not configured or fails validation."""


@dataclass(frozen=True)
class Location:
    """A source location: files in a Spark-supported format, a catalog table, or JDBC reader options.

    `columns` maps each declared column that is stored under a different name or type to a SQL expression.
    """

    path: str | None = None
    format: str = "parquet"
    table: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_plain_parquet(self) -> bool:
        """Whether this is a Parquet path without column mappings, so the declared schema applies directly."""
        return bool(self.path) and self.format == "parquet" and not self.columns

    def read(self, spark: SparkSession, declared_schema: StructType) -> DataFrame:
        """Read the source and apply column mappings. CSV and JSON without mappings use the declared schema."""
        reader = spark.read.options(**self.options)
        if self.format in _FORMATS_WITHOUT_TYPES and not self.columns:
            reader = reader.schema(declared_schema).options(
                mode="FAILFAST", enforceSchema=False
            )
        df = (
            reader.table(self.table)
            if self.table
            else reader.format(self.format).load(self.path)
        )
        return df.withColumns({name: F.expr(sql) for name, sql in self.columns.items()})


@dataclass(frozen=True)
class Sources:
    """Binds each logical source name to a location or a DataFrame."""

    spark: SparkSession
    bindings: Mapping[str, Location | DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Bind every logical name to `<folder>/<name>.parquet`."""
        return cls(
            spark, {name: Location(f"{folder}/{name}.parquet") for name in SCHEMAS}
        )

    @classmethod
    def from_config(cls, spark: SparkSession, config: Mapping[str, Mapping]) -> Self:
        """Create bindings from a config that maps each source name to its `Location` fields."""
        return cls(spark, {name: Location(**fields) for name, fields in config.items()})

    @classmethod
    def of_frames(cls, spark: SparkSession, dfs: Mapping[str, DataFrame]) -> Self:
        """Bind names to DataFrames, filling any missing declared columns with nulls."""
        return cls(spark, {name: df.to(SCHEMAS[name]) for name, df in dfs.items()})

    def read(self, name: str) -> DataFrame:
        """Read a source, conformed to its declared schema."""
        binding = self._binding(name)
        declared_schema = SCHEMAS[name]
        if isinstance(binding, Location) and binding.is_plain_parquet:
            return (
                self.spark.read.schema(declared_schema)
                .options(**binding.options)
                .parquet(binding.path)
            )
        return conform_columns(self.read_as_stored(name), declared_schema)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a source without conforming its columns, types or column order to the declared schema."""
        binding = self._binding(name)
        return (
            binding
            if isinstance(binding, DataFrame)
            else binding.read(self.spark, SCHEMAS[name])
        )

    def verified(self, *names: str) -> Self:
        """Return the named sources, validated against their declared schemas.

        Input files are listed once, in this call, so every step that shares the result reads the same files.
        """
        dfs = run_in_parallel(
            self.spark, [partial(self.read_as_stored, name) for name in names]
        )
        tables = dict(zip(names, dfs))
        errors = [
            error
            for name, df in tables.items()
            for error in _schema_mismatches(name, df.schema)
        ]
        if errors:
            raise SourceError("; ".join(errors))
        return type(self)(self.spark, tables)

    def read_verified(self, name: str) -> DataFrame:
        """Like `read`, but raise on a missing or mistyped column instead of returning nulls."""
        return self.verified(name).read(name)

    def _binding(self, name: str) -> Location | DataFrame:
        if name not in self.bindings:
            raise SourceError(f"No location is configured for {name}")
        return self.bindings[name]


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Timezone-aware timestamps are converted to UTC."""
    tz_cols = {
        name.lower() for name, data_type in df.dtypes if data_type == "timestamp"
    }

    def to_expr(col: str) -> str:
        return (
            f"timestampadd(MICROSECOND, unix_micros({col}), TIMESTAMP_NTZ '1970-01-01')"
            if col in tz_cols
            else col
        )

    return df.selectExpr(
        *(
            f"CAST({to_expr(col.name)} AS {col.dataType.simpleString()}) {col.name}"
            for col in schema
        )
    )


def _schema_mismatches(name: str, actual_schema: StructType) -> list[str]:
    actual_types = {column.name.lower(): column.dataType for column in actual_schema}
    errors = []
    for column in SCHEMAS[name]:
        actual = actual_types.get(column.name)
        declared = column.dataType
        if actual is None:
            errors.append(f"{name} lacks the column {column.name}")
        elif not _widens_to(actual, declared):
            errors.append(
                f"{name}.{column.name} is {actual.simpleString()}, not {declared.simpleString()}"
            )
    return errors


def _widens_to(actual: DataType, declared: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and declared in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(declared)
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= declared.precision - declared.scale
        )
        return integer_digits_fit and actual.scale <= declared.scale
    if isinstance(declared, StringType):
        return isinstance(actual, StringType)
    return actual == declared or (actual, declared) == (
        TimestampType(),
        TimestampNTZType(),
    )
