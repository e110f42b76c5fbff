"""Command-line interface: ``python -m holdbook <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from datetime import date
from typing import Any

from holdbook.catalog import JOBS
from holdbook.operators.performance import DividendTreatment
from holdbook.operators.selection import Selection
from holdbook.session import build_session

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_LIST = {"nargs": "*", "metavar": "NAME"}
_SWITCH = {"action": argparse.BooleanOptionalAction}

# argparse settings for each job parameter. Omitted options fall back to the job's default.
_OPTIONS: dict[str, dict[str, Any]] = {
    "warehouse_dir": {
        "help": "the warehouse; without it, writes go to a scratch folder"
    },
    "landing_dir": {
        "help": "the folder for fetched files, or with the lists' workbooks"
    },
    "as_of": {**_DATE, "required": True, "help": "the last day to cover"},
    "run_date": {
        **_DATE,
        "required": True,
        "help": "the day on which the exports are loaded",
    },
    "run_dates": {
        **_DATE,
        "nargs": "+",
        "required": True,
        "help": "the days of the runs",
    },
    "run_ends": {**_DATE, "nargs": "*", "help": "the days on which recorded runs end"},
    "arrived_by": {**_DATE, "help": "the last day whose deliveries are loaded"},
    "start": {**_DATE, "help": "the first day of the range"},
    "end": {**_DATE, "help": "the last day of the range"},
    "dividends": {
        "type": DividendTreatment,
        "choices": [mode.value for mode in DividendTreatment],
    },
    "annual_rate": {"type": float, "help": "the yearly storage fee, as a fraction"},
    "address_template": {"help": "an address with {ticker} and {feed} in it"},
    "connections": {"type": int, "help": "how many requests run at a time"},
    "seconds_per_call": {"type": float, "help": "the time between any two calls"},
    "attempts": {"type": int, "help": "how often a request is tried"},
    "batches": {"type": int, "help": "in how many deliveries the input is replayed"},
    "count": {"type": int},
    "index": {"metavar": "TICKER"},
    **dict.fromkeys(
        ("compound_splits", "fill_from_held_days", "extend_histories"), _SWITCH
    ),
    **dict.fromkeys(("with_workbooks", "with_json"), _SWITCH),
    **dict.fromkeys(
        ("institutions", "currencies", "countries", "sectors", "industries"), _LIST
    ),
    **dict.fromkeys(
        ("securities", "benchmarks", "symbols", "series_names", "charted"), _LIST
    ),
}
_SELECTION_FIELDS = [field.name for field in dataclasses.fields(Selection)]


def _parameters(job_name: str) -> list[str]:
    return list(inspect.signature(JOBS[job_name]).parameters)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="holdbook", description="Run one job or report."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "data_dir", help="the folder of landed input or stored tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; otherwise it is shown"
        )
        parameters = _parameters(name)
        if "selection" in parameters:
            parameters += _SELECTION_FIELDS
        for parameter in filter(_OPTIONS.__contains__, parameters):
            flag = parameter.removesuffix("_dir").replace("_", "-")
            subparser.add_argument(f"--{flag}", dest=parameter, **_OPTIONS[parameter])
    return parser


def _build_selection_options(options: dict[str, Any]) -> dict[str, Any]:
    """Combine the filter options into a ``Selection``, defaulting to the dashboard's date range."""
    filters = {name: options[name] for name in _SELECTION_FIELDS if name in options}
    if not filters:
        return options
    default = Selection.recent(filters.get("end") or options["as_of"])
    other_options = {
        name: value for name, value in options.items() if name not in filters
    }
    return {**other_options, "selection": dataclasses.replace(default, **filters)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or show its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output", None)
    if "selection" in _parameters(job_name):
        options = _build_selection_options(options)
    result_df = JOBS[job_name](build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)
