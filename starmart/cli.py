"""Command-line interface that exposes the functions in `commands` as subcommands and injects their arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from starmart import commands
from starmart.dataset import CALENDAR
from starmart.functions.dates import utc_now
from starmart.ingest import snapshot
from starmart.operators.calendar import DateRange
from starmart.plans.compaction import TARGET_FILE_BYTES
from starmart.plans.dimensions import DIMENSIONS
from starmart.registry import all_queries, public_functions
from starmart.runtime import build_session
from starmart.sources.catalog import Sources
from starmart.sources.warehouse import Warehouse
from starmart.star import FACT_SALES, TABLES, Collation


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


# Maps each supported command parameter to its argparse argument definitions.
_ARGUMENTS = {
    "spark": {},
    "sources": {
        "--sources": {
            "required": True,
            "help": "a folder of tables, a landing area or a JSON file",
        }
    },
    "warehouse": {
        "--warehouse": {"required": True, "help": "the root folder of the warehouse"}
    },
    "days": {
        "--first-day": {
            "type": date.fromisoformat,
            "default": CALENDAR.first,
            "help": "default: %(default)s",
        },
        "--last-day": {
            "type": date.fromisoformat,
            "default": CALENDAR.last,
            "help": "default: %(default)s",
        },
    },
    "load_time": {
        "--load-time": {
            "type": _utc_time,
            "help": "in UTC; default: now. Repeat it to resume a load",
        }
    },
    "cutoff": {
        "--cutoff": {
            "type": _utc_time,
            "help": "load only the sales recorded before this time",
        }
    },
    "stop_after": {
        "--stop-after": {
            "choices": TABLES,
            "help": "stop after this table and publish nothing",
        }
    },
    "collation": {
        "--collation": {
            "choices": list(Collation),
            "help": "'folded' ignores case and trailing spaces",
        }
    },
    "products": {
        "--products": {"required": True, "help": "the product dimension, as Parquet"}
    },
    "states": {
        "--states": {"required": True, "help": "the state dimension, as Parquet"}
    },
    "flags": {"--flags": {"required": True, "help": "the flag dimension, as Parquet"}},
    "only": {"--only": {"choices": DIMENSIONS, "nargs": "+", "default": DIMENSIONS}},
    "files": {
        "--files": {"required": True, "help": "the folder in which files arrive"}
    },
    "changes": {
        "--changes": {
            "required": True,
            "help": "the folder in which product changes arrive",
        }
    },
    "every": {
        "--every": {
            "help": "keep running at an interval such as '1 minute'; default: catch up and stop"
        }
    },
    "target": {"--target": {"required": True, "help": "the root folder of the copy"}},
    "share": {
        "--share": {"type": float, "default": 0.05, "help": "default: %(default)s"}
    },
    "table": {"--table": {"default": FACT_SALES, "help": "default: %(default)s"}},
    "file_bytes": {
        "--file-bytes": {
            "type": int,
            "default": TARGET_FILE_BYTES,
            "help": "default: %(default)s",
        }
    },
    "restore_time": {
        "--restore-time": {
            "type": _utc_time,
            "required": True,
            "help": "the last moment to keep",
        }
    },
    "name": {
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    },
    "data_dir": {"data_dir": {"help": "a folder of tables"}},
    "statement": {
        "statement": {"help": "for example 'SELECT count(*) FROM fact_sales'"}
    },
    "output": {
        "--output": {
            "help": "a new folder for the result as Parquet; default: show its first rows"
        }
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = build_session()
    builders = {
        "spark": lambda: spark,
        "sources": lambda: _load_sources(spark, args.sources),
        "warehouse": lambda: Warehouse(spark, args.warehouse),
        "days": lambda: DateRange(args.first_day, args.last_day),
        "load_time": lambda: args.load_time or utc_now(),
    }
    parameters = inspect.signature(args.command).parameters
    args.command(
        *(
            builders[name]() if name in builders else getattr(args, name)
            for name in parameters
        )
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Build and maintain a sales star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            for flag, options in _ARGUMENTS[parameter].items():
                subparser.add_argument(flag, **options)
    return parser


def _load_sources(spark: SparkSession, location: str) -> Sources:
    if location.endswith(".json"):
        return Sources.from_config(
            spark, json.loads(Path(location).read_text(encoding="utf-8"))
        )
    landing = Warehouse(spark, location)
    if snapshot.SNAPSHOT_MANIFEST in landing.snapshot():
        return snapshot.load_snapshot_sources(landing)
    return Sources.in_folder(spark, location)
