"""End-to-end CLI tests, from raw input files to printed and written reports."""

import pyarrow.parquet as pq
import pytest

from snaptally.cli import build_parser, main, utc_time
from tests.builders import (
    make_arrow_table,
    at,
    make_series,
    make_snapshots,
    write_fleet,
)
from tests.compare import rows

LOAD_COUNTER_ROWS = make_series("value", [0, 360_000, 2_160_000])


@pytest.fixture
def source(tmp_path) -> str:
    instances = [{"startup_time": at(-16)}, {}]
    tables = {
        "instances": instances,
        "snapshots": make_snapshots(10, 11, 12),
        "stat_counters": LOAD_COUNTER_ROWS,
    }
    return write_fleet(tmp_path / "source", **tables)


def test_report_on_store_filters_by_period(spark, source, store, tmp_path):
    output = str(tmp_path / "chart")
    main(
        [
            "register_server",
            "--source",
            source,
            "--store",
            store.location,
            "--server",
            "a",
        ],
        spark,
    )
    period_args = ["--end", "2024-01-10T12:30+01:00"]
    main(
        [
            "activity_by_wait_class",
            "--store",
            store.location,
            *period_args,
            "--output",
            output,
        ],
        spark,
    )
    assert rows(spark.read.parquet(output)) == [("a", at(11), "CPU", 1.0, 1.0)]


def test_printed_report_rows_are_sorted(spark, source, capsys):
    main(
        ["uptime", "--source", source, "--as-of", "2024-01-10T20:00", "--servers", "a"],
        spark,
    )
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|a")
    ]
    assert [line.split("|")[4].strip() for line in lines] == ["0.5", "1.0"]


def test_plans_are_printed_line_by_line(spark, tmp_path, capsys):
    steps = [
        {"step_id": n, "depth": n, "operation": op}
        for n, op in enumerate(["SORT", "SCAN"])
    ]
    source = write_fleet(tmp_path, plan_steps=steps)
    main(["plan_text", "--source", source], spark)
    assert "steps=2\n    SORT\n      SCAN\n" in capsys.readouterr().out


def test_user_errors_exit_with_message(spark, source, store):
    with pytest.raises(SystemExit, match="no server named 'typo'"):
        main(
            ["register_server", "--source", source, "--server", "typo", "--store", "x"],
            spark,
        )
    with pytest.raises(SystemExit, match="there is no table"):
        main(["uptime", "--store", store.location], spark)


def test_follow_inbox_then_compact_store(spark, source, store, tmp_path, capsys):
    table_dir = tmp_path / "inbox" / "stat_counters"
    table_dir.mkdir(parents=True)
    for index, samples in enumerate([LOAD_COUNTER_ROWS[:2], LOAD_COUNTER_ROWS[1:]]):
        pq.write_table(
            make_arrow_table("stat_counters", samples), table_dir / f"{index}.parquet"
        )
    path_args = [
        "--inbox",
        str(table_dir.parent),
        "--source",
        source,
        "--store",
        store.location,
    ]
    main(["follow", "load_alerts", *path_args, "--files-per-batch", "1"], spark)
    main(["compact", "--store", store.location], spark)

    assert rows(store.read_dataset("load_alerts"), "time", "state") == [
        (at(12), "raised")
    ]
    assert f"{store.location}/datasets/load_alerts/replaced/" in capsys.readouterr().out


def test_poll_ingests_from_connected_server(spark, source, store):
    query_args = ["--query", "snapshots", "SELECT * FROM snapshots WHERE snap_id > 1"]
    main(["connect", "hr", source, "--store", store.location, *query_args], spark)
    main(["poll", "--store", store.location, "--tables", "snapshots"], spark)
    assert rows(store.raw("snapshots").read(), "server", "snap_id") == [
        ("hr", 2),
        ("hr", 3),
    ]


@pytest.mark.parametrize(
    "argv",
    [["uptime"], ["nothing"]],
)
def test_invalid_commands_exit_with_usage_error(argv):
    with pytest.raises(SystemExit, match="^2$"):
        main(argv)


def test_help_lists_reports():
    assert "top_statements" in build_parser().format_help()
    assert utc_time("now").tzinfo is None
