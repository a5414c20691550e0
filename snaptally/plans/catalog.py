"""Registry of reports by name, with their sort order for display."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.plans import (
    activity,
    dashboards,
    execution_plans,
    inventory,
    load,
    statements,
    storage,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        storage,
        inventory,
        activity,
        load,
        statements,
        execution_plans,
        dashboards,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_CHART_ORDER = ["server", "time", "-top_event_sessions", "wait_class"]

# A leading minus means descending. Unlisted reports are sorted by all columns, left to right.
DISPLAY_ORDER = {
    "activity_by_wait_class": _CHART_ORDER,
    "activity_by_wait_class_literal": _CHART_ORDER,
    "execution_rate": ["server", "time", "exec_per_s", "command_name"],
    "top_statements": ["server", "display_order"],
    "top_statements_literal": ["server", "display_order"],
    "statement_history": ["server", "sql_id", "recency"],
    "statement_text_pieces": ["server", "sql_id", "position"],
    "statement_plans": ["server", "sql_id", "-last_active_time", "plan_hash_value"],
    "uptime": ["server", "-startup_time"],
    "uptime_literal": ["server", "-startup_time"],
}


def sort_for_display(name: str, report: DataFrame) -> DataFrame:
    """Sort a report for display. Reports are returned unsorted, as downstream jobs ignore order."""
    sort_keys = DISPLAY_ORDER.get(name, report.columns)
    return report.orderBy(
        [F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in sort_keys]
    )
