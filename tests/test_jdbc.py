"""Tests for JDBC reads using Spark's bundled in-memory Derby database, which opens no port."""

import os
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaptally.sources.connections import Connection, MappedSource
from snaptally.sources.jdbc import Database
from snaptally.sources.polling import ingest_sources, poll, register_source
from snaptally.sources.remote_plans import last_plan_use
from snaptally.sources.schemas import SchemaError
from snaptally.streaming.arrivals import CountersJob
from snaptally.streaming.job import read_streams
from tests.builders import at, make_raw_df, make_snapshots
from tests.compare import assert_tables_equal, rows
from tests.stops import stopped_before_commit_to

URL = "jdbc:derby:memory:monitored"

# Dummy credential used only in tests.
PASSWORD = "not-a-real-password"

SOURCE_TABLES = {
    "snapshots": make_snapshots(*range(40)),
    "wait_counters": [],
    "stat_counters": [
        {"snap_id": None, "name": " Ünï 😀 ", "value": 2**63 - 1},
        {
            "snap_id": -5,
            "name": "",
            "value": None,
            "collected_at": datetime(2024, 3, 10, 2, 30),
        },
        {"snap_id": 2**40},
    ],
    "event_names": [{}],
    "plan_usage": [
        {"sql_id": "q", "last_active_time": at(10)},
        {"sql_id": "q", "last_active_time": at(47.9)},
        {"sql_id": "q ", "last_active_time": None},
        {"sql_id": "Q", "plan_hash_value": 2**40, "last_active_time": at(0)},
    ],
}


@pytest.fixture(scope="module")
def database(spark) -> Database:
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    for name, records in SOURCE_TABLES.items():
        df = make_raw_df(spark, name, records)
        df = df.toDF(*map(str.upper, df.columns))
        column_types = ", ".join(
            f"{column} VARCHAR(99)" for column, dtype in df.dtypes if dtype == "string"
        )
        df.write.option("createTableColumnTypes", column_types).jdbc(
            f"{URL};create=true", name.upper()
        )
    return Database(URL, connections=4)


def test_reads_allowlisted_tables_unchanged_with_lowercase_names(spark, database):
    tables = database.read_tables(spark)

    assert set(tables) == set(SOURCE_TABLES) - {"plan_usage"}
    for name, df in tables.items():
        assert_tables_equal(df, make_raw_df(spark, name, SOURCE_TABLES[name]))
    assert tables["snapshots"].rdd.getNumPartitions() == 4


@pytest.mark.parametrize(
    "table, key, others",
    [
        ("stat_counters", "snap_id", "dbid, instance_number, 'x' name, 1 value"),
        ("stat_counters", '"snap_id"', "dbid, instance_number, 'x' name, 1 value"),
        ("text_pieces", "piece", "'q' sql_id, 'x' sql_text, 1 last_snap_id"),
        (
            "plan_steps",
            "plan_hash_value",
            "1 step_id, 0 parent_id, 1 depth, 'x' operation, 'y' object_name, 1 cost",
        ),
    ],
)
def test_full_read_of_mapped_table_is_range_partitioned(
    spark, database, table, key, others
):
    connection = Connection(
        URL, queries={table: f"SELECT snap_id {key}, {others} FROM snapshots"}
    )
    actual_df = MappedSource(connection, make_raw_df(spark, "servers", []), "a").read(
        table
    )

    assert rows(actual_df, key.strip('"')) == rows(
        database.read_table(spark, "snapshots"), "snap_id"
    )
    assert (
        len(set(rows(actual_df.select(F.spark_partition_id()))))
        == connection.open().connections
    )


def test_mapped_read_returns_all_rows_for_edge_case_partition_keys(spark, database):
    string_key_query = (
        "SELECT dbid, instance_number, CAST(snap_id AS CHAR(9)) snap_id, snap_time, startup_time, "
        "collected_at FROM snapshots"
    )
    connection = Connection(URL, queries={"snapshots": string_key_query})
    source = MappedSource(connection, make_raw_df(spark, "servers", []), "a")
    for name, records in SOURCE_TABLES.items():
        assert_tables_equal(source.read(name), make_raw_df(spark, name, records))


def test_plan_usage_aggregate_pushdown_compares_strings_exactly(spark, database):
    assert rows(last_plan_use(spark, database)) == [
        ("a", "Q", 2**40, date(2024, 1, 10)),
        ("a", "q", 7, date(2024, 1, 11)),
        ("a", "q ", 7, None),
    ]


def test_timestamp_ntz_ignores_jvm_time_zone(spark, database):
    query = "SELECT TIMESTAMP('2024-01-10 10:00:00') AS seen FROM event_names"
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Asia/Kolkata"))
    try:
        actual = rows(
            database.read_query(spark, query, StructType.fromDDL("seen timestamp_ntz"))
        )
    finally:
        time_zone_cls.setDefault(original_zone)
    assert actual == [(at(10),)]


def test_read_query_raises_schema_error_for_missing_column(spark, database):
    schema = StructType.fromDDL("server string, cost long")
    with pytest.raises(SchemaError, match="lacks the declared columns cost"):
        database.read_query(spark, "SELECT server FROM plan_usage", schema)


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError):
        database.read_table(spark, "snapshots; DROP TABLE snapshots")


@pytest.mark.parametrize(
    "url", [f"jdbc:x://h?password={PASSWORD}&y=1", f"jdbc:x:me/{PASSWORD}@h"]
)
def test_passwords_are_redacted_from_messages(url):
    for database in (Database(url), Database("jdbc:x", "me", PASSWORD)):
        assert PASSWORD not in repr(database) + database.redact(
            f"{url} refused {PASSWORD}"
        )


def test_poll_logs_failed_servers_and_ingests_healthy_ones(
    store, database, monkeypatch
):
    monkeypatch.setenv("MADE_UP_PASSWORD", PASSWORD)
    register_source(
        store,
        "unreachable",
        Connection("jdbc:derby:memory:gone", "me", "MADE_UP_PASSWORD"),
    )
    register_source(store, "healthy", Connection(URL), "Europe/Lisbon")
    register_source(
        store,
        "half",
        Connection(URL, queries={"event_names": "SELECT * FROM snapshots"}),
    )
    for _ in range(2):
        log_df = poll(store, ["snapshots", "event_names"])

    assert rows(log_df, "server", "new_rows", "stored_rows", "failed") == [
        *[("half", 0, 0, True)] * 2,
        *[("healthy", 0, 1, False), ("healthy", 0, 40, False)],
        *[("unreachable", 0, 0, True)] * 2,
    ]
    assert (
        "lacks the declared columns event_id"
        in log_df.filter("server = 'half'").first().error_message
    )
    assert not any(PASSWORD in str(rows(table.read())) for table in store.tables())


def test_poll_completes_when_all_servers_fail(store):
    register_source(store, "a", Connection("jdbc:nothing"))
    assert rows(poll(store, ["snapshots"]), "server", "stored_rows") == [("a", 0)]


def test_connection_rejects_password_in_url():
    with pytest.raises(ValueError, match="password_variable"):
        Connection(f"jdbc:x://h?password={PASSWORD}")


def test_ingest_raises_schema_error_when_mapped_source_lacks_column(store, database):
    register_source(
        store, "a", Connection(URL, queries={"event_names": "SELECT * FROM snapshots"})
    )
    with pytest.raises(SchemaError, match="event_names lacks the declared columns"):
        ingest_sources(store, ["event_names"])


def test_incremental_poll_of_mapped_source_fetches_only_changed_snapshots(
    spark, store, database, tmp_path
):
    statement = spark._jvm.java.sql.DriverManager.getConnection(URL).createStatement()
    statement.execute(
        "CREATE TABLE totals (snap DECIMAL(20), label VARCHAR(9), amount DECIMAL(20))"
    )
    for snap_id in range(50):
        statement.execute(f"INSERT INTO totals VALUES ({snap_id}, 'x', {snap_id})")
    query = "SELECT 1 dbid, 1 instance_number, snap snap_id, label name, amount value FROM totals"
    register_source(store, "a", Connection(URL, queries={"stat_counters": query}))
    inbox = str(tmp_path / "inbox")
    poll(store, ["stat_counters", "wait_counters"], inbox)

    # Simulate a source purge, a new snapshot, and late-arriving rows for two old snapshots.
    statement.execute("DELETE FROM totals WHERE snap < 10")
    statement.execute(
        "INSERT INTO totals VALUES (50, 'x', 50), (20, 'late', 1), (3, 'late', 3)"
    )
    with stopped_before_commit_to("raw/stat_counters"):
        poll(store, ["stat_counters"], inbox)
    fetched_dfs = []
    query_snapshots = Database.query_snapshots
    with patch.object(
        Database,
        "query_snapshots",
        lambda *args: fetched_dfs.append(query_snapshots(*args)) or fetched_dfs[-1],
    ):
        log_df = poll(store, ["stat_counters"], inbox)

    assert rows(log_df, "poll", "new_rows", "stored_rows") == [(2, 3, 53)]
    assert rows(fetched_dfs[0], "snap_id") == [(3,), (20,), (20,), (50,)]
    job = CountersJob(store)
    job.drain(read_streams(spark, inbox, job.streamed, files_per_batch=1))
    assert job.result().count() == 53
