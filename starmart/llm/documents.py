"""Deduplicate documents and vectors by id for operators that compare rows with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate a two-column (id, value) DataFrame, keeping the maximum value for each id.

    Rows with a null id are dropped because results cannot reference them. Values are shuffled only
    if there are duplicate ids.
    """
    id_col, value_col = df.columns
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    return df.groupBy(id_col).agg(F.max(value_col).alias(value_col))


def deduplicate_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `text`) row per non-null id, keeping the maximum text for duplicate ids."""
    return deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
