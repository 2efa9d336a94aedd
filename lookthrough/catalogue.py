"""Registry of built-in queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module

from lookthrough import queries
from lookthrough.streaming import holdings, monitors

# Discover all public query functions that take (spark, data_dir), excluding input readers.
QUERIES = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and not name.startswith(("_", "read_"))
}
QUERY_SQL = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}

# Jobs that consume the change feed, each with the register tables it requires.
FEED_JOBS = {
    "current_holdings": (holdings.current_holdings_job, []),
    "closure": (holdings.closure_job, ["relations"]),
    "beneficial_owners": (holdings.beneficial_owner_job, ["relations", "parties"]),
    "threshold_alerts": (monitors.threshold_alert_job, ["relations"]),
    "filing_windows": (monitors.filing_window_job, ["parties"]),
    "restructurings": (monitors.restructuring_job, []),
    "transfers": (monitors.transfer_job, []),
    "watchlist_hits": (monitors.watchlist_job, ["relations", "watchlist"]),
}
