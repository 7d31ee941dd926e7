"""Point-in-time recovery from bad loads, using only the history stored in the dimensions."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators.calendar import DateRange, build_calendar
from starmart.operators.scd2 import OPEN_END
from starmart.plans.dimensions import DIMENSIONS
from starmart.plans.facts import load_facts, load_facts_as_of, recorded_before
from starmart.sources.catalog import Sources
from starmart.sources.schemas import SALES
from starmart.sources.warehouse import Draft, Warehouse
from starmart.star import DIM_DATE, FACT_SALES_AS_OF, FACT_TABLES, LIVE_FACTS, TABLES


def rollback_action(restore_time: datetime) -> Column:
    """Classify a dimension row as 'removed', 'reopened' or 'kept' by a rollback to `restore_time`."""
    restore_point = time_literal(restore_time)
    end_date = F.col("end_date")
    was_expired_later = (end_date > restore_point) & (end_date < time_literal(OPEN_END))
    return (
        F.when(F.col("start_date") > restore_point, "removed")
        .when(was_expired_later, "reopened")
        .otherwise("kept")
    )


def roll_back(
    sources: Sources,
    warehouse: Warehouse,
    restore_time: datetime,
    date_range: DateRange,
) -> None:
    """Undo all loads after `restore_time`, rebuild facts from the sales recorded by then, and publish atomically.

    Invalid history is not repaired. Streamed facts are dropped too; incremental loads resume from the
    restore time and reload those sales. An existing date dimension is kept. A warehouse with only
    imported dimensions gets a date dimension covering `date_range`.
    """
    cutoff = restore_time + timedelta(microseconds=1)
    sources = replace(
        sources,
        bindings={SALES: sources.read_verified(SALES).where(recorded_before(cutoff))},
    )
    draft = Draft(warehouse, f"roll back to {restore_time}", [*TABLES, *FACT_TABLES])
    with draft.transaction() as txn:
        txn.replace_all(
            {name: _roll_back_rows(txn.read(name), restore_time) for name in DIMENSIONS}
        )
        if DIM_DATE not in txn:
            txn.replace(DIM_DATE, build_calendar(warehouse.spark, date_range))
        txn.forget(LIVE_FACTS)
        for watermark_key in txn.marks.keys() & {
            f"{name}.loaded_at" for name in DIMENSIONS
        }:
            txn.marks[watermark_key] = min(txn.marks[watermark_key], str(restore_time))
    load_facts(sources, draft, cutoff)
    if FACT_SALES_AS_OF in txn:
        load_facts_as_of(
            sources,
            draft,
            DateRange(*draft.read(DIM_DATE).agg(F.min("date"), F.max("date")).first()),
        )
    draft.publish()


def _roll_back_rows(versions: DataFrame, restore_time: datetime) -> DataFrame:
    action = rollback_action(restore_time)
    reopened_values = {"end_date": time_literal(OPEN_END), "is_current": F.lit(True)}
    return versions.where(action != "removed").withColumns(
        {
            name: F.when(action == "reopened", value).otherwise(F.col(name))
            for name, value in reopened_values.items()
        }
    )
