"""Access to a folder of Parquet tables, and default settings for the predefined queries.

Every `queries` module exposes functions that take `(spark, data_dir)`. Each runs a job end to end on
such a folder, writes to its own warehouse in the shared scratch space, and returns the result.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import format_timestamp
from starmart.mart import SalesMart
from starmart.operators.calendar import DateRange, build_calendar
from starmart.runtime import scratch_folder
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.files import Folder
from starmart.sources.warehouse import Warehouse
from starmart.star import DIM_DATE, STORED_DIMENSIONS, Dimensions, filter_to_calendar

# Default calendar range and load time.
CALENDAR = DateRange(date(2018, 1, 1), date(2022, 12, 31))
LOAD_TIME = datetime(2023, 2, 1)


@dataclass(frozen=True)
class Dataset:
    """A folder with one `<logical name>.parquet` per source, feed and stored dimension."""

    spark: SparkSession
    folder: str

    @property
    def sources(self) -> Sources:
        """The folder's tables, keyed by logical name."""
        return Sources.in_folder(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.sources.read(name)

    def has(self, name: str) -> bool:
        """Return whether an optional table exists in the folder."""
        return Folder.at(self.spark, self.sources.bindings[name].path).exists()

    def sales(self) -> DataFrame:
        """Read all source sales."""
        return self.read(schemas.SALES)

    def calendar(self) -> DataFrame:
        """Build the date dimension for the default calendar range."""
        return build_calendar(self.spark, CALENDAR)

    def stored_dimensions(self) -> Dimensions:
        """Read the dimensions stored by the last load."""
        return Dimensions(*(self.read(name) for name in STORED_DIMENSIONS.values()))

    def stored_facts(self) -> DataFrame:
        """Build the rows that a fact load would produce using the stored dimensions."""
        return self.stored_dimensions().facts_of(
            filter_to_calendar(self.sales(), self.calendar())
        )

    def mart(self) -> SalesMart:
        """Return a sales mart over the default calendar range, for reports and models."""
        return SalesMart(self.sources, CALENDAR)

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse in a scratch folder."""
        return Warehouse(self.spark, scratch_folder(self.spark, "warehouse"))

    def stored_warehouse(self, with_calendar: bool = False) -> Warehouse:
        """Create a warehouse seeded with the stored dimensions."""
        warehouse = self.empty_warehouse()
        with warehouse.transaction() as txn:
            for table, source in STORED_DIMENSIONS.items():
                txn.adopt(
                    table, self.sources.bindings[source].path, schemas.SCHEMAS[source]
                )
            if with_calendar:
                txn.replace(DIM_DATE, self.calendar())
        return warehouse


def format_for_display(versions: DataFrame) -> DataFrame:
    """Format validity timestamps as strings and hashes as hex. Clients like pandas cannot represent year 9999."""
    formatted_columns = {
        "start_date": format_timestamp(F.col("start_date")),
        "end_date": format_timestamp(F.col("end_date")),
        "hash_diff": F.translate(F.hex("hash_diff"), "ABCDEF", "abcdef"),
    }
    return versions.withColumns(
        {
            name: expr
            for name, expr in formatted_columns.items()
            if name in versions.columns
        }
    )
