"""Registry of all jobs and reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdbook.plans import (
    companies,
    dashboard,
    fetching,
    ledger,
    market,
    performance,
    positions,
    refresh,
    returns,
)
from holdbook.streaming import companies as company_streams
from holdbook.streaming import ledger as ledger_streams
from holdbook.streaming import market as market_streams

_MODULES = (
    refresh,
    fetching,
    ledger,
    market,
    companies,
    positions,
    performance,
    returns,
    dashboard,
    market_streams,
    ledger_streams,
    company_streams,
)

# A job is any public function in these modules whose first parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
