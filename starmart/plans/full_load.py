"""Run a full warehouse load: calendar and dimensions, then facts, published atomically."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from starmart.operators.calendar import DateRange
from starmart.plans.calendar import load_calendar
from starmart.plans.dimensions import validate_sources, refresh_dimension
from starmart.plans.facts import load_facts
from starmart.runtime import run_in_parallel
from starmart.sources import schemas
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Draft, Warehouse
from starmart.star import COLLATION_MARK, DIM_DATE, FACT_SALES, TABLES, Collation

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepReport:
    """Result of a load step. `resumed` is true if an earlier attempt had already completed it."""

    table: str
    seconds: float
    resumed: bool


@dataclass(frozen=True)
class LoadReport:
    """Step results, publication status and duration of a load."""

    steps: list[StepReport]
    published: bool
    seconds: float


def load_warehouse(
    sources: Sources,
    warehouse: Warehouse,
    calendar: DateRange,
    load_time: datetime,
    *,
    cutoff: datetime | None = None,
    stop_after: str | None = None,
    collation: Collation | None = None,
) -> LoadReport:
    """Load an empty or existing warehouse. Dimensions keep their history; calendar and facts are rebuilt.

    Each step commits to a draft, and readers see no changes until all five tables are published
    atomically. After a crash or an early exit via `stop_after`, the same call resumes the draft and
    skips completed steps. Load from a landing snapshot if the sources may change between attempts.
    A `cutoff` limits the facts to sales recorded before it; incremental loads resume from there.
    A `collation` applies to this load and all later ones; if omitted, the warehouse's current one is used.
    """
    start_time = time.monotonic()
    tables_to_load = TABLES[: TABLES.index(stop_after) + 1] if stop_after else TABLES
    log.info("Load of %s started", load_time)
    sources = validate_sources(sources, schemas.OPERATIONAL_TABLES)
    draft = Draft(
        warehouse,
        f"load {calendar} at {load_time} up to {cutoff} as {collation}",
        TABLES,
    )
    if collation:
        with draft.transaction() as collation_txn:
            collation_txn.marks[COLLATION_MARK] = Collation(collation).value
    finished_tables = draft.finished_tables()

    def write_table(table: str) -> None:
        if table == DIM_DATE:
            load_calendar(draft, calendar)
        elif table == FACT_SALES:
            load_facts(sources, draft, cutoff)
        else:
            with draft.transaction() as txn:
                refresh_dimension(sources, txn, load_time, table)

    steps = {
        table: partial(_run_step, table, write_table, done=table in finished_tables)
        for table in tables_to_load
    }
    facts_step = steps.pop(FACT_SALES, None)
    reports = run_in_parallel(warehouse.spark, steps.values())
    if facts_step:
        reports.append(facts_step())
    if not stop_after:
        draft.publish()

    report = LoadReport(
        reports, published=not stop_after, seconds=time.monotonic() - start_time
    )
    log.info(
        "Load of %s %s after %.1f s",
        load_time,
        "published" if report.published else "stopped",
        report.seconds,
    )
    return report


def _run_step(table: str, write: Callable[[str], None], done: bool) -> StepReport:
    start_time = time.monotonic()
    if not done:
        write(table)
    report = StepReport(table, time.monotonic() - start_time, resumed=done)
    log.info(
        "%s %s in %.1f s",
        table,
        "kept from the last attempt" if done else "written",
        report.seconds,
    )
    return report
