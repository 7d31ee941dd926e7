"""String normalization for comparing codes and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(text: Column | str) -> Column:
    """Lowercase and trim trailing spaces to emulate a case-insensitive, accent-sensitive SQL collation."""
    return F.lower(F.rtrim(text))


def normalize_label(text: Column | str) -> Column:
    """Lowercase and trim surrounding spaces, converting blank strings to null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
