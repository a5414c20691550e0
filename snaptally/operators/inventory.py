"""Fleet inventory: servers, instances and instance runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snaptally.functions.clock import (
    days_between,
    timestamp_ntz_literal,
    seconds_between,
    to_utc,
)
from snaptally.functions.text import coalesce_text
from snaptally.model import INSTANCE_KEY, RUN_KEY
from snaptally.operators.components import connected_components
from snaptally.operators.intervals import with_time_zone
from snaptally.operators.joins import join_skewed_aggregate
from snaptally.operators.ranking import latest_per_group
from snaptally.operators.unions import row_counts_for_servers
from snaptally.sources.fleet import Fleet
from snaptally.sources.schemas import SERVER_TABLES


def _run_order_window() -> WindowSpec:
    return Window.partitionBy(*INSTANCE_KEY).orderBy("startup_time")


def server_registry(fleet: Fleet) -> DataFrame:
    """Return each registered ``server`` and its ``error_message``, empty for readable servers."""
    return fleet.table("servers").select(
        "server", coalesce_text("error_message", "").alias("error_message")
    )


def is_readable() -> Column:
    """Check whether the last connection to a server in :func:`server_registry` succeeded."""
    return F.col("error_message") == ""


def instance_history(fleet: Fleet) -> DataFrame:
    """Return all runs of each server's connected instance."""
    runs = fleet.table("instances").join(
        fleet.table("current_instance"), INSTANCE_KEY, "left_semi"
    )
    return runs.select(
        *RUN_KEY, "version", "platform_name", "instance_name", "db_name", "host_name"
    )


def all_instances(fleet: Fleet) -> DataFrame:
    """Return every run of every instance, with its local startup time as ``time``."""
    return fleet.table("instances").select(
        *INSTANCE_KEY,
        F.col("startup_time").alias("time"),
        "db_name",
        "host_name",
        "platform_name",
        "instance_name",
        "version",
    )


def server_status(fleet: Fleet) -> DataFrame:
    """Return each registered server's latest run, or only its error if it is unreadable."""
    latest_runs = latest_per_group(
        instance_history(fleet), ["server"], ["startup_time"]
    )
    runs_with_empty_error = latest_runs.withColumn("error_message", F.lit(""))
    return (
        server_registry(fleet)
        .join(runs_with_empty_error, ["server", "error_message"], "left")
        .select(
            "server",
            "version",
            F.col("platform_name").alias("platform"),
            "instance_name",
            "db_name",
            "host_name",
            "startup_time",
            "error_message",
        )
    )


def _unpivot_tags(status: DataFrame) -> DataFrame:
    return status.unpivot("server", ["version", "platform"], "kind", "tag").dropna(
        subset="tag"
    )


def server_tags(status: DataFrame) -> DataFrame:
    """Return the distinct versions and platforms currently in use."""
    return _unpivot_tags(status).select("kind", "tag").distinct()


def servers_by_tag(status: DataFrame, tag: str | None = None) -> DataFrame:
    """Return the servers for each version or platform tag, optionally filtered to one ``tag``."""
    tagged_servers = _unpivot_tags(status).select("tag", "server").distinct()
    return tagged_servers if tag is None else tagged_servers.filter(F.col("tag") == tag)


def server_datasets(fleet: Fleet, tables: Sequence[str] = SERVER_TABLES) -> DataFrame:
    """Report whether each registered server has any rows in each raw table."""
    counts = row_counts_for_servers(
        server_registry(fleet), {name: fleet.raw(name) for name in tables}
    )
    return counts.select(
        "server", "dataset", (F.col("row_count") > 0).alias("supplied")
    )


def uptime(fleet: Fleet, as_of: datetime) -> DataFrame:
    """Compute days from each startup of a connected instance to the next, or to ``as_of`` in UTC.

    Shutdowns are not recorded, so the downtime before the next startup is included.
    """
    next_start = F.lead("time").over(_run_order_window())
    return (
        with_time_zone(instance_history(fleet), fleet)
        .withColumn("time", to_utc("startup_time"))
        .select(
            "server",
            "startup_time",
            "time",
            days_between(
                "time", F.coalesce(next_start, timestamp_ntz_literal(as_of))
            ).alias("uptime_days"),
            next_start.isNull().alias("is_current"),
        )
    )


def uptime_literal(fleet: Fleet, as_of: datetime) -> DataFrame:
    """Compute :func:`uptime` in whole days between local calendar dates."""
    next_date = F.coalesce(
        F.lead("startup_date").over(_run_order_window()), F.lit(as_of.date())
    )
    return (
        instance_history(fleet)
        .withColumn("startup_date", F.col("startup_time").cast("date"))
        .select(
            "server",
            "startup_time",
            "startup_date",
            F.datediff(next_date, "startup_date").cast("double").alias("uptime_days"),
        )
    )


def version_history(fleet: Fleet) -> DataFrame:
    """Collapse an instance's consecutive runs with the same version, platform and host into ranges."""
    run_order_window = _run_order_window()
    tracked_attributes = F.struct("version", "platform_name", "host_name")
    remaining_runs = (
        F.row_number()
        .over(run_order_window.orderBy(F.desc("startup_time")))
        .cast("long")
    )
    change_points = (
        fleet.table("instances")
        .withColumn("runs_to_come", remaining_runs)
        .withColumn(
            "changed",
            ~tracked_attributes.eqNullSafe(
                F.lag(tracked_attributes).over(run_order_window)
            ),
        )
        .filter("changed")
    )
    return change_points.select(
        *INSTANCE_KEY,
        F.col("startup_time").alias("valid_from"),
        F.lead("startup_time").over(run_order_window).alias("valid_to"),
        "version",
        "platform_name",
        "host_name",
        (
            F.col("runs_to_come")
            - F.lead("runs_to_come", default=0).over(run_order_window)
        ).alias("runs"),
    )


def restart_downtime(fleet: Fleet) -> DataFrame:
    """Compute an upper bound on each restart's downtime: the time since the last snapshot."""
    restarts = (
        fleet.table("instances")
        .select(
            *RUN_KEY,
            F.lag("startup_time").over(_run_order_window()).alias("previous_startup"),
        )
        .dropna(subset="previous_startup")
    )
    last_snapshots = (
        fleet.raw("snapshots")
        .groupBy(*INSTANCE_KEY, F.col("startup_time").alias("previous_startup"))
        .agg(F.max("snap_time").alias("last_seen"))
    )
    with_last_seen = restarts.join(
        last_snapshots, [*INSTANCE_KEY, "previous_startup"], "left"
    )
    return with_time_zone(with_last_seen, fleet).select(
        *RUN_KEY,
        "previous_startup",
        "last_seen",
        seconds_between(to_utc("last_seen"), to_utc("startup_time")).alias(
            "max_downtime_s"
        ),
    )


def shared_host_groups(fleet: Fleet) -> DataFrame:
    """Group servers that have ever shared a host, directly or transitively."""
    server_hosts = fleet.raw("instances").select("server", "host_name")
    groups = connected_components(server_hosts, [], member="server", link="host_name")
    host_counts = (
        server_hosts.join(groups, "server")
        .groupBy("group_name")
        .agg(F.count_distinct("host_name").alias("hosts"))
    )
    return join_skewed_aggregate(groups, host_counts, ["group_name"]).select(
        "server", "group_name", F.col("group_size").alias("servers"), "hosts"
    )
