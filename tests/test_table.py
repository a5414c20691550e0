"""Tests that StoredTable writes are atomic, apply exactly once and never modify existing files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snaptally.sources import table as table_module
from snaptally.sources.folders import Folder
from snaptally.sources.schemas import SchemaError
from snaptally.sources.table import Batch, StoredTable
from tests.builders import make_df
from tests.compare import rows


@pytest.fixture
def entries(spark):
    return lambda *records: make_df(
        spark, **dict(zip(("server", "id", "note"), zip(*records)))
    )


@pytest.fixture(params=["note", None], ids=["partitioned", "flat"])
def table(request, spark, tmp_path, entries):
    table = StoredTable(spark, str(tmp_path / "a table"), request.param)
    table.append(entries(("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old")))
    return table


def read_table_files(table: StoredTable) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(table.location).rglob("*")
        if path.is_file()
    }


def test_changes_apply_in_order_without_modifying_existing_files(spark, table, entries):
    original_df = table.read()
    original_files = read_table_files(table)
    table.upsert(entries(("a", 2, "new"), ("c", 1, "new")), ["server", "id"])
    table.delete(make_df(spark, server=["b", "nobody"]))
    table.append(entries(("b", 5, "back")))
    table.replace(make_df(spark, server=["c"]), entries(("c", 9, "007")))

    assert rows(table.read()) == [
        ("a", 1, "old"),
        ("a", 2, "new"),
        ("b", 5, "back"),
        ("c", 9, "007"),
    ]
    assert rows(original_df) == [("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old")]
    assert original_files.items() <= read_table_files(table).items()


def test_batch_append_is_idempotent_after_compaction(table, entries):
    table.append(entries(("c", 1, "first")), Batch("feed", 0))
    table.compact()
    table.append(entries(("c", 1, "again")), Batch("feed", 0))
    table.append(entries(("c", 2, "other")), Batch("other feed", 0))

    assert rows(table.read().filter("server = 'c'"), "note") == [("first",), ("other",)]
    assert not table.has(Batch("feed", 1))


def test_failed_write_leaves_table_unchanged(spark, table, entries):
    original_rows = rows(table.read())
    failing_keys = make_df(spark, id=[1]).select(
        F.raise_error("stop").cast("string").alias("server")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_keys, entries(("a", 1, "half done")))

    assert rows(table.read()) == original_rows
    assert len(table.unused_folders()) == 1


def test_repeated_upserts_trigger_compaction(table, entries, monkeypatch):
    monkeypatch.setattr(table_module, "CHANGES_BETWEEN_COMPACTIONS", 3)
    for note in ("second", "third"):
        table.upsert(entries(("a", 1, note)), ["server", "id"])

    assert rows(table.read()) == [("a", 1, "third"), ("a", 2, "old"), ("b", 1, "old")]
    assert not any("/replaced/" in file for file in table.read().inputFiles())


def test_compaction_rewrites_only_dirty_partitions_and_marks_old_files_unused(
    spark, tmp_path, entries
):
    table = StoredTable(spark, str(tmp_path), "note")
    notes = ["tidy", "in pieces", "hit: 100%/+", "hit: 100%/+", "emptied"]
    table.append(entries(*[("a", row_id, note) for row_id, note in enumerate(notes)]))
    table.append(entries(("a", 5, "in pieces")))
    table.delete(make_df(spark, id=[3, 4]))
    expected = rows(table.read())
    original_files = set(table.read().inputFiles())

    table.compact()
    (unchanged_file,) = original_files.intersection(table.read().inputFiles())
    assert "note=tidy" in unchanged_file
    assert rows(table.read()) == expected

    def is_unused(path: Path) -> bool:
        return any(path.is_relative_to(folder) for folder in table.unused_folders())

    active_files = [path for path in tmp_path.rglob("*.parquet") if not is_unused(path)]
    assert sorted(pq.read_table(active_files, columns=["id"])["id"].to_pylist()) == [
        0,
        1,
        2,
        5,
    ]


def test_empty_overwrite_preserves_schema(table):
    table.overwrite(table.read().limit(0))
    assert table.read().dtypes == [
        ("server", "string"),
        ("id", "bigint"),
        ("note", "string"),
    ]
    assert rows(table.read()) == []


def test_append_rejects_schema_mismatch(table, entries):
    with pytest.raises(SchemaError, match="id is string, not bigint"):
        table.append(entries(("a", "one", "new")))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "fïrst")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "fïrst"
