"""Tests that task size stays stable as the fleet grows and rows are shuffled only when needed."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from snaptally import partitioning
from snaptally.model import CURSOR_SAMPLE_KEY
from snaptally.operators import joins
from snaptally.plans import statements
from snaptally.sources import table as tables
from snaptally.sources.fleet import Fleet
from snaptally.streaming import statements as jobs
from tests.builders import (
    WHOLE_DAY,
    make_raw_df,
    make_series,
    make_snapshots,
    write_fleet,
)
from tests.compare import rows

SESSION_PARTITIONS = 2


def find_shuffle_exchanges(df: DataFrame, column: str) -> list:
    """Return the shuffle exchanges that include the column, excluding those inside cached plans."""

    def find_exchanges(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from find_exchanges(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from find_exchanges(node.plan())
        elif (
            node.nodeName() == "Exchange"
            and node.schema().getFieldIndex(column).isDefined()
        ):
            yield node
        for i in range(node.children().size()):
            yield from find_exchanges(node.children().apply(i))

    return list(find_exchanges(df._jdf.queryExecution().executedPlan()))


def shuffle_partition_counts(df: DataFrame, column: str) -> list[int]:
    return [
        node.outputPartitioning().numPartitions()
        for node in find_shuffle_exchanges(df, column)
    ]


def write_cursor_fleet(folder, num_cursors: int) -> str:
    """Write a fleet in which every cursor has execution deltas of 2 and 7.

    Only the first cursor has a matching row in command_names.
    """
    samples = [
        {**sample, "elapsed_time": sample["executions"] * (i + 1), "command_type": i}
        for i in range(num_cursors)
        for sample in make_series("executions", [1, 3, 10], sql_id=f"q{i}")
    ]
    commands = [{"command_type": 0, "command_name": "SELECT"}]
    snapshots = make_snapshots(10, 11, 12)
    return write_fleet(
        folder, snapshots=snapshots, sql_counters=samples, command_names=commands
    )


@pytest.fixture(autouse=True)
def small_cluster(monkeypatch, set_conf):
    """Disable automatic broadcast joins and size each task to a few hundred values."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", SESSION_PARTITIONS)
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "VALUES_PER_TASK", 400)


@pytest.fixture
def written(monkeypatch):
    """Return a function that tracks shuffles of a column during Parquet writes.

    It returns a getter for the partition count of each shuffle in the writes to a folder.
    """

    def track_shuffles(column: str):
        counts_by_path = defaultdict(list)
        original_write = DataFrameWriter.parquet

        def write_spy(writer, path, **options):
            counts_by_path[path] += shuffle_partition_counts(
                writer._df.select("*"), column
            )
            original_write(writer, path, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        return lambda folder: [
            n
            for path, counts in counts_by_path.items()
            if folder in path
            for n in counts
        ]

    return track_shuffles


def test_delta_partition_count_scales_with_samples_processed(
    spark, store, tmp_path, written
):
    fleet = Fleet.from_folder(spark, write_cursor_fleet(tmp_path / "source", 20))
    partition_counts = []

    class SpyJob(jobs.StatementDeltasJob):
        def revise(self, samples, first_day, batch):
            partition_counts.append(samples.rdd.getNumPartitions())
            super().revise(samples, first_day, batch)

    job = SpyJob(store, fleet)
    shuffle_partitions = written("text_subset")
    for batch_id, predicate in enumerate(["snap_id <> 2", "snap_id = 2"], 1):
        job.deliver(
            batch_id, {"sql_counters": fleet.raw("sql_counters").filter(predicate)}
        )

    assert SESSION_PARTITIONS < partition_counts[0] < partition_counts[1]
    assert shuffle_partitions("datasets/statement_deltas/rows") == []
    assert rows(job.result().groupBy("command_name", "executions").count()) == [
        ("SELECT", 2, 1),
        ("SELECT", 7, 1),
        ("unknown", 2, 19),
        ("unknown", 7, 19),
    ]


@pytest.mark.parametrize("groups, shuffled", [(joins.INSTANCE_GROUPS, 10), (1, 20)])
def test_read_shuffles_only_rows_near_upserted_keys(
    spark, store, monkeypatch, groups, shuffled
):
    monkeypatch.setattr(tables, "FEW_KEYS_BYTES", 0)
    monkeypatch.setattr(partitioning, "VALUES_PER_TASK", 4)
    monkeypatch.setattr(joins, "INSTANCE_GROUPS", groups)
    samples = [
        row
        for server in "ab"
        for row in make_series("executions", [1] * 100, server=server)
    ]
    corrections = [{"snap_id": snap_id, "executions": 5} for snap_id in (91, 99)]
    table = store.dataset("samples", None)
    table.append(make_raw_df(spark, "sql_counters", samples))
    table.upsert(make_raw_df(spark, "sql_counters", corrections), CURSOR_SAMPLE_KEY)

    result = table.read()
    assert sorted(
        (row.server, row.snap_id, row.executions) for row in result.collect()
    ) == [
        (server, i, 5 if server == "a" and i in (91, 99) else 1)
        for server in "ab"
        for i in range(1, 101)
    ]
    (exchange,) = find_shuffle_exchanges(result, "executions")
    assert exchange.metrics().apply("shuffleRecordsWritten").value() == shuffled
    assert shuffle_partition_counts(result, "executions") == [4]


def test_stored_samples_are_sorted_by_series_and_zstd_compressed(spark, store):
    samples = [
        row
        for sql_id in "pq"
        for row in make_series("executions", [1, 2], sql_id=sql_id)
    ]
    table = store.dataset("samples", None)
    table.append(make_raw_df(spark, "sql_counters", samples))

    (file,) = [
        pq.ParquetFile(uri.removeprefix("file://")) for uri in table.read().inputFiles()
    ]
    assert file.read()["sql_id"].to_pylist() == ["p", "p", "q", "q"]
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_top_statements_job_shuffles_daily_totals_not_deltas(
    spark, store, tmp_path, written
):
    fleet = Fleet.from_folder(spark, write_cursor_fleet(tmp_path / "source", 2))
    job = jobs.TopStatementsJob(store, fleet)
    shuffle_partitions = written("elapsed_time")
    job.deliver(1, {"sql_counters": fleet.raw("sql_counters")})

    assert rows(job.result(), "rank", "sql_id", "elapsed_us") == [
        (1, "q1", 18),
        (2, "q0", 9),
    ]
    assert shuffle_partitions("datasets/top_statements/rows") == []


def test_rollup_partition_count_scales_linearly_with_samples(spark, tmp_path, written):
    shuffle_partitions = written("text_subset")
    for num_cursors in (20, 40):
        source = write_cursor_fleet(tmp_path / str(num_cursors), num_cursors)
        rollup = statements.daily_statement_rollup(spark, source)
        assert rows(rollup, "samples", "executions") == [(2, 9)] * num_cursors
    assert shuffle_partitions("daily_statement_rollup") == [5, 10]


def test_daily_aggregation_initial_partition_count_grows_with_fleet_size(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(partitioning, "INPUT_BYTES_PER_PART", 2**10)
    shuffle_partitions = written("day")
    for num_cursors in (20, 400):
        source = write_cursor_fleet(tmp_path / str(num_cursors), num_cursors)
        rollup = statements.daily_statement_rollup(spark, source)
        assert (
            rows(rollup, "samples", "cursors", "executions")
            == [(2, 1, 9)] * num_cursors
        )
    small_fleet_partitions, large_fleet_partitions = shuffle_partitions(
        "daily_statement_rollup"
    )
    assert SESSION_PARTITIONS < small_fleet_partitions < large_fleet_partitions


def test_rollup_fully_aggregates_skewed_statement_and_counts_distinct_addresses(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    samples = [
        sample
        for i in range(40)
        for sample in make_series(
            "executions", [1, 3, 10], old_hash_value=i, address=f"x{i % 3}"
        )
    ]
    source = write_fleet(
        tmp_path, snapshots=make_snapshots(10, 11, 12), sql_counters=samples
    )
    rollup = statements.daily_statement_rollup(spark, source)
    assert rows(rollup, "samples", "cursors", "executions", "sorts") == [
        (80, 3, 360, None)
    ]


def test_large_history_is_ranked_in_more_partitions_than_session_default(
    spark, tmp_path
):
    history = statements.statement_history(
        spark, write_cursor_fleet(tmp_path, 60), period=WHOLE_DAY
    )
    assert shuffle_partition_counts(history, "fetches") == [4]
    assert rows(history, "recency", "executions") == [(1, 7)] * 60 + [(2, 2)] * 60
