"""Tests for server inventory, instance run history and unions of server exports."""

import pytest
from pyspark.sql.types import StructType

from snaptally.operators import inventory
from snaptally.operators.unions import fleet_union
from tests.builders import at, make_df, make_fleet
from tests.compare import rows


@pytest.fixture
def status(spark):
    runs = [("a", 1, "v1"), ("a", 2, "v2"), ("b", 1, "v2"), ("c", 1, "v3")]
    fleet = make_fleet(
        spark,
        servers=[{}, {"server": "b"}, {"server": "c", "error_message": "unreachable"}],
        current_instance=[{"server": server} for server in "abc"],
        instances=[
            {
                "server": name,
                "startup_time": at(hour),
                "version": version,
                "platform_name": "linux",
            }
            for name, hour, version in runs
        ],
    )
    return inventory.server_status(fleet)


def test_failed_server_reports_only_error_message(status):
    assert rows(status, "server", "version", "startup_time", "error_message") == [
        ("a", "v2", at(2), ""),
        ("b", "v2", at(1), ""),
        ("c", None, None, "unreachable"),
    ]


def test_tags_use_only_latest_runs(status):
    assert rows(inventory.server_tags(status)) == [
        ("platform", "linux"),
        ("version", "v2"),
    ]
    assert rows(inventory.servers_by_tag(status, "linux"), "server") == [("a",), ("b",)]
    assert rows(inventory.servers_by_tag(status, "v1")) == []


@pytest.mark.parametrize(
    "uptime, days",
    [(inventory.uptime, [2.5, 1.25]), (inventory.uptime_literal, [2.0, 2.0])],
)
def test_uptime_is_measured_between_consecutive_startups(spark, uptime, days):
    startups = [at(6), at(66)]
    fleet = make_fleet(spark, instances=[{"startup_time": time} for time in startups])
    assert rows(uptime(fleet, at(96)), "startup_time", "uptime_days") == list(
        zip(startups, days)
    )


def test_version_rollback_starts_new_validity_interval(spark):
    versions = [None, None, "v2", None]
    runs = [
        {"startup_time": at(hour), "version": version}
        for hour, version in enumerate(versions)
    ]
    history_df = inventory.version_history(make_fleet(spark, instances=runs))
    assert rows(history_df, "valid_from", "valid_to", "version", "runs") == [
        (at(0), at(2), None, 2),
        (at(2), at(3), "v2", 1),
        (at(3), None, None, 1),
    ]


def test_for_servers_filters_by_exact_name(spark):
    fleet = make_fleet(
        spark, instances=[{"server": name} for name in ("db", "DB", "db ")]
    )

    assert rows(inventory.all_instances(fleet.for_servers(["db"])), "server") == [
        ("db",)
    ]
    assert rows(inventory.all_instances(fleet.for_servers([]))) == []
    with pytest.raises(TypeError):
        fleet.for_servers("db")


def test_union_adds_server_column_aligns_by_name_and_fills_with_nulls(spark):
    exports = {"b": make_df(spark, x=[3], z=[4]), "a": make_df(spark, x=[1], y=["two"])}
    combined_df = fleet_union(exports)

    assert combined_df.columns == ["server", "x", "y", "z"]
    assert rows(combined_df) == [("a", 1, "two", None), ("b", 3, None, 4)]


def test_union_with_explicit_schema_adds_missing_columns(spark):
    exports = [make_df(spark, x=[1], server=["a"]), make_df(spark, server=["b"], x=[2])]
    combined_df = fleet_union(
        exports, StructType.fromDDL("server string, x long, y string")
    )
    assert rows(combined_df) == [("a", 1, None), ("b", 2, None)]
