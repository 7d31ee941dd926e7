"""Read-only audits of SCD Type 2 dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.ordering import Timelines
from starmart.operators.scd2 import OPEN_END, Dimension, latest_current_rows


def build_change_report(
    existing: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a load by reporting each member's `status` and the attributes that differ from its current version.

    A `hidden` change is one that the hash does not detect, such as a null replaced by an empty string.
    """
    payload = F.struct(*dimension.attributes, "hash_diff")
    current = latest_current_rows(existing, dimension).select(
        dimension.natural_key, dimension.key, payload.alias("old")
    )
    joined = current.join(
        members.select(dimension.natural_key, payload.alias("new")),
        dimension.natural_key,
        "full",
    )

    old, new = F.col("old"), F.col("new")
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~old[name].eqNullSafe(new[name]), name)
            for name in dimension.attributes
        )
    )
    status = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "absent")
        .when(old.hash_diff != new.hash_diff, "changed")
        .when(changed_cols != "", "hidden")
        .otherwise("unchanged")
    )
    return joined.select(
        dimension.natural_key,
        dimension.key,
        status.alias("status"),
        F.when(old.isNotNull() & new.isNotNull(), changed_cols).alias(
            "changed_columns"
        ),
    )


def audit_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and detected `problem`. The result is empty if the history is valid."""
    start, end, is_current, stored_hash = map(
        F.col, ("start_date", "end_date", "is_current", "hash_diff")
    )
    pruned = versions.withColumn(
        "hash_fits", stored_hash == dimension.hash_of(versions)
    ).drop(*dimension.attributes)
    with_adjacent = (
        Timelines.of(pruned, dimension.natural_key, [start, F.col(dimension.key)])
        .with_previous(
            previous_end=end,
            previous_hash=stored_hash,
            was_current=F.when(is_current, True),
        )
        .with_next(next_start=start)
        .rows()
    )
    is_last = F.isnull("next_start")
    checks = {
        "gap": start > F.col("previous_end"),
        "overlap": start < F.col("previous_end"),
        "redundant": stored_hash == F.col("previous_hash"),
        "no_length": end <= start,
        "stale_current": is_current & ~is_last,
        "no_current": is_last & ~is_current & F.isnull("was_current"),
        "flag_mismatch": is_current != (end == time_literal(OPEN_END)),
        "hash_mismatch": ~F.col("hash_fits"),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return with_adjacent.select(
        dimension.key, problem.alias("problem"), dimension.natural_key
    ).dropna(subset="problem")
