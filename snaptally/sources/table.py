"""Parquet tables with atomic commits and immutable data files.

Overwriting Parquet in place deletes before it writes, so a failure in between loses rows. Here
every change is written to new folders and committed by publishing a manifest that lists them::

    rows/write=<id>/[<partition>/]    the rows added by one commit
    replaced/write=<id>/              delete keys: the commit supersedes earlier rows matching them
    manifests/<n>.json                the active folders, and the batches applied so far

A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snaptally.model import CURSOR_KEY, INSTANCE_KEY, SNAPSHOT_KEY
from snaptally.operators.joins import with_snap_id_lower_bound
from snaptally.partitioning import (
    input_bytes,
    repartition_for_join,
    task_count_for_values,
)
from snaptally.scratch import COMPRESSION
from snaptally.sources.folders import Folder
from snaptally.sources.schemas import check_schema

# Rows are sorted by whichever of these columns they have, so a filter on server skips most files.
# Partitioning by server would do the same but create far too many small files.
# Samples of the same series are stored together because their similar values compress well.
SORT_ORDER = [*INSTANCE_KEY, *CURSOR_KEY, "event", "name", "plan_hash_value", "snap_id"]

# Counter values rarely repeat, so dictionary encoding only adds overhead. It stays enabled for
# sql_id, where it lets scans skip row groups.
PARQUET_OPTIONS = {
    "compression": COMPRESSION,
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#sql_id": "true",
}

# Sample keys compress so well that above this on-disk size there are too many to broadcast.
FEW_KEYS_BYTES = 256 * 2**10

# Reads slow down as small folders and delete keys accumulate.
CHANGES_BETWEEN_COMPACTIONS = 100


class Batch(NamedTuple):
    """A batch ID whose number increases within its feed. A table applies each at most once."""

    feed: str
    number: int


@dataclass
class Manifest:
    """Metadata for one version of a table."""

    partition_by: str | None
    version: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    replaced_keys: dict[str, list[str]] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    def has(self, batch: Batch | None) -> bool:
        return (
            batch is not None and self.last_batches.get(batch.feed, -1) >= batch.number
        )

    def columns(self, names: Sequence[str] = ()) -> StructType:
        schema = StructType.fromJson(self.schema)
        return StructType([schema[name] for name in names or schema.names])


class StoredTable:
    """A table at ``location``, created on first write and partitioned by ``partition_by``.

    Writes shuffle rows to cluster each server into a few files. Pass ``grouped`` to skip the
    shuffle when rows are already clustered by server or instance.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self._partition_by = partition_by
        self._manifests = Folder(spark, f"{location}/manifests")

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self._manifests.has("1.json")

    def has(self, batch: Batch) -> bool:
        """Return whether the given batch has been applied."""
        return self.manifest().has(batch)

    def has_feed(self) -> bool:
        """Return whether any batch has been applied."""
        return bool(self.manifest().last_batches)

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table in {self.location}")
        return self._live_rows(self.manifest())

    def append(
        self, df: DataFrame, batch: Batch | None = None, grouped: bool = False
    ) -> None:
        """Append ``df`` to the table."""
        self._change(self.manifest(), df, batch=batch, grouped=grouped)

    def overwrite(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        empty_manifest = replace(
            self.manifest(), schema={}, folders=[], replaced_keys={}
        )
        self._change(empty_manifest, df, grouped=grouped)

    def replace(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        batch: Batch | None = None,
        grouped: bool = False,
    ) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns, and append ``df``."""
        self._change(self.manifest(), df, keys_df.columns, keys_df, batch, grouped)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        batch: Batch | None = None,
        grouped: bool = False,
    ) -> None:
        """Insert rows, replacing stored rows with the same key. Key columns must not be null."""
        self._change(self.manifest(), df, key, batch=batch, grouped=grouped)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` on all of its columns."""
        if self.exists():
            self._change(self.manifest(), None, keys_df.columns, keys_df)

    def compact(self) -> None:
        """Rewrite only the partitions that span multiple folders or contain deleted rows."""
        manifest = self.manifest()
        partitions = {folder: folder.partition("/")[2] for folder in manifest.folders}
        to_compact = {
            partition for partition, n in Counter(partitions.values()).items() if n > 1
        }
        to_compact.update(self._partitions_with_deleted_rows(manifest))
        to_rewrite = [
            folder for folder in partitions if partitions[folder] in to_compact
        ]
        unchanged = [
            folder for folder in partitions if partitions[folder] not in to_compact
        ]
        df = (
            self._live_rows(replace(manifest, folders=to_rewrite))
            if to_rewrite
            else None
        )
        self._change(replace(manifest, folders=unchanged, replaced_keys={}), df)

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by compactions and interrupted writes.

        The owner of the store may remove these once no job is reading or writing the table.
        """
        manifest = self.manifest()
        data_dirs = {
            leaf
            for write_dir in self._list("rows")
            for leaf in self._leaves(write_dir, manifest)
        }
        key_dirs = set(self._list("replaced"))
        unused = [f"rows/{folder}" for folder in data_dirs.difference(manifest.folders)]
        unused += [
            f"replaced/{folder}"
            for folder in key_dirs.difference(manifest.replaced_keys)
        ]
        return sorted(f"{self.location}/{folder}" for folder in unused)

    def manifest(self) -> Manifest:
        """Load the latest manifest.

        Streaming creates too many manifests to list. Versions are consecutive, so an exponential
        search finds the latest.
        """

        def is_missing(version: int) -> bool:
            return not self._manifests.has(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return Manifest(self._partition_by)
        return Manifest(
            **json.loads(self._manifests.read_text(f"{latest_version}.json"))
        )

    def _list(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.location}/{folder}").names()
        return [name for name in names if "=" in name]

    def _leaves(self, write_dir: str, manifest: Manifest) -> list[str]:
        if not manifest.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{partition}" for partition in self._list(f"rows/{write_dir}")
        ]

    def _scan(
        self, subdir: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        base = f"{self.location}/{subdir}"
        reader = self.spark.read.schema(schema.add("write", "string")).option(
            "basePath", base
        )
        return reader.parquet(*[f"{base}/{folder}" for folder in folders])

    def _replacements(self, manifest: Manifest) -> Iterator[DataFrame]:
        """Yield the delete keys for each set of key columns, tagged with their ``write`` ID."""
        for key in sorted({tuple(key) for key in manifest.replaced_keys.values()}):
            write_dirs = [
                write_dir
                for write_dir, cols in manifest.replaced_keys.items()
                if tuple(cols) == key
            ]
            yield self._scan("replaced", write_dirs, manifest.columns(key))

    def _live_rows(self, manifest: Manifest) -> DataFrame:
        """Read the manifest's rows, excluding superseded ones.

        Rows written in or after the last replacement cannot be superseded and skip the anti join.
        """
        last_replacement = max(manifest.replaced_keys, default="")
        newer_folders = [
            folder for folder in manifest.folders if folder >= last_replacement
        ]
        live_df = self._scan("rows", newer_folders, manifest.columns())
        if older_folders := [
            folder for folder in manifest.folders if folder < last_replacement
        ]:
            older_df = self._scan("rows", older_folders, manifest.columns())
            for keys_df in self._replacements(manifest):
                older_df = _drop_superseded_rows(older_df, keys_df)
            live_df = live_df.unionByName(older_df) if newer_folders else older_df
        return live_df.select(manifest.columns().names)

    def _partitions_with_deleted_rows(self, manifest: Manifest) -> Iterator[str]:
        partition = F.regexp_extract(
            "_metadata.file_path", r"/write=[^/]+/(?:([^/]+)/)?[^/]+$", 1
        )
        stored_df = self._scan("rows", manifest.folders, manifest.columns())
        stored_df = stored_df.withColumn("partition", partition)
        for keys_df in self._replacements(manifest):
            deleted_df = stored_df.join(
                keys_df, _supersede_conditions(stored_df, keys_df), "left_semi"
            )
            partitions_df = deleted_df.select("partition").distinct()
            yield from (unquote(name) for (name,) in partitions_df.collect())

    def _write_rows(
        self, df: DataFrame, write_dir: str, partition_by: str | None, grouped: bool
    ) -> None:
        """Write sorted Parquet files, rebalancing first unless ``grouped`` is set.

        Rebalancing splits skewed servers and avoids the sampling pass of a range sort.
        """
        partition_cols = [partition_by] if partition_by else []
        sort_cols = [
            *partition_cols,
            *[name for name in SORT_ORDER if name in df.columns],
        ]
        df = df if grouped else df.hint("rebalance", *partition_cols, "server")
        writer = df.sortWithinPartitions(*sort_cols).write.partitionBy(partition_cols)
        writer.options(**PARQUET_OPTIONS).parquet(f"{self.location}/rows/{write_dir}")

    def _change(
        self,
        manifest: Manifest,
        df: DataFrame | None,
        key: Sequence[str] = (),
        keys_df: DataFrame | None = None,
        batch: Batch | None = None,
        grouped: bool = False,
    ) -> None:
        """Write the rows and delete keys (by default, the keys of ``df``), then commit both."""
        if manifest.has(batch):
            return
        manifest.version += 1
        write_dir = f"write={manifest.version:010d}-{uuid.uuid4().hex[:8]}"
        new_folders = []
        if df is not None:
            manifest.schema = manifest.schema or df.schema.toNullable().jsonValue()
            check_schema(df.schema, manifest.columns(), f"a change to {self.location}")
            self._write_rows(df, write_dir, manifest.partition_by, grouped)
            new_folders = self._leaves(write_dir, manifest)
        if key and manifest.folders:
            keys_df = (
                self._scan("rows", new_folders, manifest.columns())
                if keys_df is None
                else keys_df
            )
            writer = keys_df.to(manifest.columns(key)).write.options(**PARQUET_OPTIONS)
            writer.parquet(f"{self.location}/replaced/{write_dir}")
            manifest.replaced_keys[write_dir] = list(key)
        manifest.folders += new_folders
        if batch:
            manifest.last_batches[batch.feed] = batch.number
        self._manifests.publish_text(
            f"{manifest.version}.json", json.dumps(asdict(manifest))
        )

        if manifest.version % CHANGES_BETWEEN_COMPACTIONS == 0:
            self.compact()


def _supersede_conditions(df: DataFrame, keys_df: DataFrame) -> list[Column]:
    """Build the join conditions that match a row to a delete key from a later write."""
    key_conditions = [
        df[name] == keys_df[name] for name in keys_df.columns if name != "write"
    ]
    return [df["write"] < keys_df["write"], *key_conditions]


def _drop_superseded_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows that a later write has replaced or deleted.

    A large set of sample keys requires a shuffle, which is limited to rows at or after the lowest
    replaced ``snap_id`` of their instance. Rows are shuffled in buckets of 32 snapshots per series,
    which compress better than scattered rows. A shuffle hash join, with its task count sized to
    the keys, avoids sorting the rows.
    """
    key = [name for name in keys_df.columns if name != "write"]
    if not set(SNAPSHOT_KEY) <= set(key) or input_bytes(keys_df) <= FEW_KEYS_BYTES:
        return df.join(keys_df, _supersede_conditions(df, keys_df), "left_anti")

    def build_shuffle_key(alias: str) -> list[Column]:
        series_cols = [F.col(f"{alias}.{name}") for name in key if name != "snap_id"]
        return [*series_cols, F.shiftright(f"{alias}.snap_id", 5)]

    with_bound_df = with_snap_id_lower_bound(df, keys_df)
    is_candidate = F.coalesce(F.col("snap_id") >= F.col("floor"), F.lit(False))
    candidate_df = with_bound_df.filter(is_candidate).drop("floor")
    unaffected_df = with_bound_df.filter(~is_candidate).drop("floor")
    num_tasks = task_count_for_values(keys_df.count() * len(keys_df.columns))
    delete_keys_df = repartition_for_join(
        keys_df.alias("gone"), build_shuffle_key("gone"), num_tasks
    ).hint("shuffle_hash")
    join_conditions = [
        *[
            left == right
            for left, right in zip(build_shuffle_key("kept"), build_shuffle_key("gone"))
        ],
        # Compare with XOR because a plain equality would add snap_id to the shuffle key.
        F.col("kept.snap_id").bitwiseXOR(F.col("gone.snap_id")) == 0,
        F.col("kept.write") < F.col("gone.write"),
    ]
    return unaffected_df.unionByName(
        candidate_df.alias("kept").join(delete_keys_df, join_conditions, "left_anti")
    )
