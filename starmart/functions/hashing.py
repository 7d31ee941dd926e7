"""Row hashing for dimension change detection."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

# Stored hash format: the separator prepended to each value, and the encoding of the concatenated string.
SEPARATOR = "|"
ENCODING = "UTF-16LE"


def row_hash(fields: Iterable[StructField], null_placeholder: str = "") -> Column:
    """Return the 16-byte MD5 of the fields as strings, using `null_placeholder` for nulls and 1 or 0 for booleans.

    Existing dimensions use this format, so its limitations are preserved for compatibility: a null
    hashes the same as `null_placeholder`, and separators inside values are not escaped.
    """
    parts = []
    for field in fields:
        value = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            value = value.cast("int")
        parts += [
            F.lit(SEPARATOR),
            F.coalesce(value.cast("string"), F.lit(null_placeholder)),
        ]
    return F.unhex(F.md5(F.encode(F.concat(*parts), ENCODING)))
