"""Execution plans as text. Each plan is formatted once, however many statements share it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptally.functions.text import concat_parts, coalesce_text
from snaptally.model import FULL_SCAN, PLAN_KEY, STATEMENT_KEY
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.sources.fleet import Fleet

STATEMENT_PLAN_KEY = [*STATEMENT_KEY, "plan_hash_value"]

# Outline hint names for each access path and join method.
ACCESS_HINTS = {FULL_SCAN: "FULL", "INDEX SCAN": "INDEX"}
JOIN_HINTS = {"HASH JOIN": "USE_HASH", "MERGE JOIN": "USE_MERGE", "LOOP JOIN": "USE_NL"}

# Plan report columns and the padding functions that align their cells.
_REPORT_COLUMNS = {"Id": F.lpad, "Operation": F.rpad, "Name": F.rpad, "Cost": F.lpad}


def _ordered_steps(fleet: Fleet, *fields: Column | str) -> DataFrame:
    """Return one row per plan, with its distinct ``steps`` in an array sorted by ``step_id``."""
    steps = F.sort_array(F.collect_set(F.struct("step_id", *fields)))
    return fleet.raw("plan_steps").groupBy(*PLAN_KEY).agg(steps.alias("steps"))


def _indented_operation(indent: str) -> Column:
    levels = F.greatest("depth", F.lit(0)).cast("int")
    return F.concat(F.repeat(F.lit(indent), levels), coalesce_text("operation", ""))


def plan_text(fleet: Fleet) -> DataFrame:
    """Format each stored plan as an indented listing with one line per step."""
    line = F.concat(
        _indented_operation("  "),
        coalesce_text(concat_parts(" ", F.col("object_name")), ""),
        coalesce_text(concat_parts(" (cost=", F.col("cost"), ")"), ""),
    )
    return _ordered_steps(fleet, line.alias("line")).select(
        *PLAN_KEY,
        F.size("steps").cast("long").alias("steps"),
        F.array_join("steps.line", "\n").alias("plan"),
    )


def used_plans(fleet: Fleet) -> DataFrame:
    """Return each plan that a statement used, with the local time of its last use."""
    last_active_time = F.max("last_active_time").alias("last_active_time")
    return fleet.raw("plan_usage").groupBy(*STATEMENT_PLAN_KEY).agg(last_active_time)


def statement_plans(fleet: Fleet) -> DataFrame:
    """Return :func:`used_plans` with their plan text, or null if the server stores no steps."""
    joined_df = join_skewed_aggregate(
        used_plans(fleet), plan_text(fleet), PLAN_KEY, "left"
    )
    return joined_df.select(*STATEMENT_PLAN_KEY, "last_active_time", "plan")


def plan_lines(plans_df: DataFrame) -> DataFrame:
    """Explode the text of each statement's plans into one row per line."""
    lines_df = plans_df.select(
        "*", F.posexplode(F.split("plan", "\n")).alias("index", "line")
    )
    return lines_df.select(
        *STATEMENT_PLAN_KEY,
        (F.col("index") + 1).alias("line_no"),
        F.col("line").alias("plan_table_output"),
        "last_active_time",
    )


def native_plan_report(fleet: Fleet) -> DataFrame:
    """Return :func:`used_plans` with a full ``report`` in the database's native layout.

    A report has an ASCII table of the steps followed by an outline, and omits predicates. The
    source tables store no hints, so the outline only restates the steps' access order, access paths
    and join methods in hint syntax. It is marked as derived and cannot be used to pin a plan.
    """
    steps_df = _ordered_steps(
        fleet,
        "parent_id",
        F.col("step_id").cast("string").alias("Id"),
        _indented_operation(" ").alias("Operation"),
        coalesce_text("object_name", "").alias("Name"),
        coalesce_text(F.col("cost").cast("string"), "").alias("Cost"),
        _quoted_object().alias("object"),
        _step_hint().alias("hint"),
    )
    widths = {
        f"{title}_width": F.greatest(
            F.array_max(F.transform(f"steps.{title}", F.length)), F.lit(len(title))
        )
        for title in _REPORT_COLUMNS
    }
    bodies_df = steps_df.withColumns(widths).select(
        *PLAN_KEY,
        F.concat_ws(
            "\n\n",
            _format_step_table(),
            _format_outline(),
            _format_missing_steps_note(),
        ).alias("body"),
    )
    report = concat_parts(
        "SQL_ID ",
        F.col("sql_id"),
        "\nPlan hash value: ",
        F.col("plan_hash_value"),
        "\n\n",
        coalesce_text("body", "No steps are stored for this plan."),
    )
    joined_df = join_skewed_aggregate(used_plans(fleet), bodies_df, PLAN_KEY, "left")
    return joined_df.select(
        *STATEMENT_PLAN_KEY, "last_active_time", report.alias("report")
    )


def _quoted_object() -> Column:
    return concat_parts('"', F.col("object_name"), '"')


def _step_hint() -> Column:
    operation = F.col("operation")
    access_hints = [
        F.when(operation == name, concat_parts(hint, "(", _quoted_object(), ")"))
        for name, hint in ACCESS_HINTS.items()
    ]
    join_hints = [
        F.when(operation == name, concat_parts(hint, "(@", F.col("step_id"), ")"))
        for name, hint in JOIN_HINTS.items()
    ]
    return F.coalesce(*access_hints, *join_hints)


def _format_step_table() -> Column:
    def format_row(cells: Column | dict[str, Column]) -> Column:
        padded = [
            pad(cells[title], F.col(f"{title}_width"), " ")
            for title, pad in _REPORT_COLUMNS.items()
        ]
        return concat_parts("| ", F.concat_ws(" | ", *padded), " |")

    header = format_row({title: F.lit(title) for title in _REPORT_COLUMNS})
    border = F.repeat(F.lit("-"), F.length(header))
    return F.concat_ws(
        "\n", border, header, border, F.transform("steps", format_row), border
    )


def _format_outline() -> Column:
    objects = F.array_distinct(F.array_compact("steps.object"))
    leading_hint = F.when(
        F.size(objects) > 1, concat_parts("LEADING(", F.array_join(objects, " "), ")")
    )
    title = "Outline (derived from the steps, not stored by the database)"
    return F.concat_ws(
        "\n  ", F.lit(f"{title}\n{'-' * len(title)}"), leading_hint, "steps.hint"
    )


def _format_missing_steps_note() -> Column:
    missing_ids = F.sort_array(
        F.array_except(F.array_compact("steps.parent_id"), "steps.step_id")
    )
    ids_text = F.array_join(missing_ids.cast("array<string>"), ", ")
    return F.when(
        F.size(missing_ids) > 0,
        concat_parts("Note\n----\n  - steps not stored: ", ids_text),
    )
