"""Load the product, state and flag dimensions."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import junk, scd2
from starmart.operators.lookup import lookup
from starmart.runtime import run_in_parallel
from starmart.sources import schemas
from starmart.sources.catalog import SourceError, Sources
from starmart.sources.warehouse import Snapshot, Transaction, Warehouse
from starmart.star import (
    FLAGS,
    PRODUCT,
    STATE,
    Collation,
    flag_combinations,
    product_members,
    state_members,
)

_SOURCES_BY_DIMENSION = {
    PRODUCT.name: (schemas.PRODUCTS,),
    STATE.name: (schemas.STATES, schemas.REGIONS),
    FLAGS.name: (schemas.SALES,),
}
DIMENSIONS = tuple(_SOURCES_BY_DIMENSION)

_MAX_REPORTED_IDS = 5


def load_dimensions(
    sources: Sources,
    warehouse: Warehouse,
    load_time: datetime,
    names: Sequence[str] = DIMENSIONS,
) -> None:
    """Refresh the named dimensions in parallel and commit them atomically, leaving other tables unchanged."""
    sources = validate_sources(
        sources, [source for name in names for source in _SOURCES_BY_DIMENSION[name]]
    )
    with warehouse.transaction() as txn:
        run_in_parallel(
            warehouse.spark,
            [
                partial(refresh_dimension, sources, txn, load_time, name)
                for name in names
            ],
        )


def validate_sources(sources: Sources, names: Sequence[str]) -> Sources:
    """Validate the schemas and primary keys of the named sources.

    Null or duplicate keys are rejected because they would give a dimension member multiple current rows.
    """
    sources = sources.verified(*names)
    key_dfs = [
        sources.read(name).select(
            F.lit(f"{name}.{column}").alias("source"), F.col(column).alias("id")
        )
        for name, column in schemas.PRIMARY_KEYS.items()
        if name in names
    ]
    if key_dfs:
        key_counts = (
            reduce(DataFrame.unionByName, key_dfs).groupBy("source", "id").count()
        )
        invalid_keys = key_counts.where(
            F.col("id").isNull() | (F.col("count") > 1)
        ).take(_MAX_REPORTED_IDS)
        if invalid_keys:
            raise SourceError(
                "Null or repeated ids: "
                + ", ".join(f"{row.source} = {row.id}" for row in invalid_keys)
            )
    return sources


def refresh_dimension(
    sources: Sources, change: Transaction, load_time: datetime, name: str
) -> None:
    """Refresh one dimension from sources that have already been validated."""
    advance_load_time(change, name, load_time)
    existing = change.read(name) if name in change else None
    match name:
        case PRODUCT.name:
            change.replace(
                name, scd2.merge(existing, product_members(sources), PRODUCT, load_time)
            )
        case STATE.name:
            change.replace(
                name, scd2.merge(existing, state_members(sources), STATE, load_time)
            )
        case FLAGS.name:
            change.append(
                name,
                new_flag_rows(
                    change, flag_combinations(sources.read(schemas.SALES)), load_time
                ),
            )
        case _:
            raise ValueError(f"{name} is not one of {', '.join(DIMENSIONS)}")


def new_flag_rows(
    snapshot: Snapshot, combinations: DataFrame, load_time: datetime
) -> DataFrame:
    """Return rows to append for the flag `combinations` that have no current row under the warehouse's collation."""
    existing = snapshot.read(FLAGS.name) if FLAGS.name in snapshot else None
    collation = Collation.of(snapshot)
    if collation is Collation.FOLDED:
        canonical_code = F.min("promotion_code").alias("promotion_code")
        combinations = (
            collation.prepare(combinations)
            .groupBy(*collation.compared)
            .agg(canonical_code)
        )
        if existing is not None:
            current_flags = collation.prepare(scd2.current_rows(existing))
            combinations = lookup(
                combinations, current_flags, collation.compared, "anti", null_safe=True
            )
    return junk.new_junk_rows(
        existing, combinations.select(*FLAGS.attributes), FLAGS, load_time
    )


def advance_load_time(change: Transaction, name: str, load_time: datetime) -> None:
    """Record a dimension's load time. Reject an earlier time, which would close versions before their start date."""
    mark_key = f"{name}.loaded_at"
    if mark_key in change.marks and load_time < datetime.fromisoformat(
        change.marks[mark_key]
    ):
        raise ValueError(
            f"{name} was loaded at {change.marks[mark_key]}, which is after {load_time}"
        )
    change.marks[mark_key] = str(load_time)


def list_changes(before: Snapshot, after: Snapshot, load_time: datetime) -> DataFrame:
    """Return one row for each dimension row closed or added by the load between two snapshots."""
    null_key = F.lit(None).cast("long")
    changes = []
    for dimension in (PRODUCT, STATE, FLAGS):
        old_rows = before.read(dimension.name) if dimension.name in before else None
        new_rows = after.read(dimension.name)
        rows_by_action = {"added": scd2.added_rows(old_rows, new_rows, dimension.key)}
        if old_rows is not None and dimension is not FLAGS:
            rows_by_action["closed"] = scd2.closed_rows(
                old_rows, new_rows, dimension.key, load_time
            )
        changes += [
            df.select(
                F.lit(dimension.name).alias("dim"),
                F.lit(action).alias("action"),
                (
                    null_key if dimension is FLAGS else F.col(dimension.natural_key)
                ).alias("member_id"),
                (F.col(dimension.key) if action == "closed" else null_key).alias(
                    "closed_key"
                ),
                (F.col(dimension.key) if action == "added" else null_key).alias(
                    "added_key"
                ),
                "hash_diff",
            )
            for action, df in rows_by_action.items()
        ]
    return reduce(DataFrame.unionByName, changes)
