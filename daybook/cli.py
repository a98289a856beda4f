"""Command-line interface. Arguments are validated before Spark starts."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from daybook.commands import COMMANDS, STREAMS
from daybook.errors import ConcurrentWriteError, DataQualityError, SettingsError
from daybook.queries import all_queries
from daybook.session import build_session
from daybook.sources.scratch import discarding_intermediates

_DATE = {"type": date.fromisoformat, "metavar": "DATE"}
_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}

# Keyword arguments for add_argument, keyed by command parameter name.
OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": sorted(STREAMS), "help": "the streaming job"},
    "data": {
        "help": "folder with the input tables, each as NAME.parquet; or catalog:NAMESPACE"
    },
    "events_table": {"help": "catalog table with the event log, as namespace.table"},
    "versions_table": {
        "help": "catalog table with the user dimension to start from, as namespace.table"
    },
    "staging_table": {
        "help": "catalog table with the staging batch, as namespace.table"
    },
    "output": {"help": "folder of the stored result"},
    "dimension": {"help": "folder of the stored user dimension"},
    "lake": {"help": "folder of the rate lake"},
    "quarantine": {"help": "folder for records that cannot be loaded"},
    "key_map": {"help": "folder of the map from dropped surrogate keys to kept ones"},
    "landing": {
        "help": "folder to add the raw answers to, as rate_responses (default: inside the lake)"
    },
    "inbox": {"help": "folder in which Parquet files arrive"},
    "namespace": {"help": "catalog namespace for the tables"},
    "table": {"help": "catalog table to define over the result, as namespace.table"},
    "now": {
        **_TIME,
        "help": "time of the hours report in UTC; if optional, the real time by default",
    },
    "load_time": {
        **_TIME,
        "help": "time of the dimension load in UTC; if optional, the real time by default",
    },
    "restore_time": {**_TIME, "help": "time to go back to"},
    "day": {**_DATE, "help": "logical date of the rates"},
    "first_day": {**_DATE, "help": "first date, included"},
    "last_day": {**_DATE, "help": "last date, included; if optional, today by default"},
    "start_date": {
        **_DATE,
        "help": "first date that is due for the bases named here (default %(default)s)",
    },
    "cutoff": {
        **_TIME,
        "help": "users whose versions all ended before this time are erased",
    },
    "days": {"type": int, "help": "calendar dates in a report (default %(default)s)"},
    "whole_seconds": {
        "action": "store_true",
        "help": "cut each session to whole seconds",
    },
    "null_safe": {
        "action": "store_true",
        "help": "take changes to and from null as changes",
    },
    "base": {"metavar": "CODE", "help": "base currency"},
    "bases": {
        "nargs": "+",
        "metavar": "CODE",
        "help": "base currencies (default: those in rate_bases)",
    },
    "service_url": {
        "help": "address of the rate service, which answers GET /DATE?base=CODE"
    },
    "connections": {"type": int, "help": "most calls at a time (default %(default)s)"},
    "retries": {
        "type": int,
        "help": "further tries after the first (default %(default)s)",
    },
    "delay": {"type": float, "help": "seconds between tries (default %(default)s)"},
    "timeout": {
        "type": float,
        "help": "seconds to wait for an answer (default %(default)s)",
    },
    "interval": {
        "help": "keep watching at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "max_files": {"type": int, "help": "most files in one micro-batch"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per command and one option per parameter. Options without a default are required."""
    parser = argparse.ArgumentParser(
        prog="daybook", description="Daily warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    spark = build_session(f"daybook {command.__name__}")
    try:
        with discarding_intermediates(spark):
            command(spark, **options)
    except (
        SettingsError,
        DataQualityError,
        ConcurrentWriteError,
        FileNotFoundError,
    ) as exc:
        print(f"daybook: {exc}", file=sys.stderr)
        return 1
    return 0
