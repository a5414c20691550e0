"""Union many DataFrames, such as per-server exports or the datasets of a fleet."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The unions form a balanced tree, which keeps query analysis fast for thousands of inputs.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to combine")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_by_name(dfs[:middle])
    right = union_by_name(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def fleet_union(
    exports: Iterable[DataFrame] | Mapping[str, DataFrame],
    schema: StructType | None = None,
) -> DataFrame:
    """Union exports of one dataset whose schemas differ between servers.

    Exports either have a ``server`` column or are keyed by server name. With ``schema``, the
    result has exactly its columns. Otherwise it has ``server`` followed by every exported column,
    ordered by its earliest position in any export.
    """
    if isinstance(exports, Mapping):
        exports = [df.withColumn("server", F.lit(name)) for name, df in exports.items()]
    exports = list(exports)
    combined = union_by_name(exports)
    if schema is not None:
        return combined.to(schema)
    column_positions = [
        (position, name)
        for df in exports
        for position, name in enumerate(df.drop("server").columns)
        if name in combined.columns
    ]
    return combined.select(
        "server", *dict.fromkeys(name for _, name in sorted(column_positions))
    )


def union_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union several datasets, labelling each row with its ``dataset`` name."""
    return union_by_name(
        df.withColumn("dataset", F.lit(name)) for name, df in datasets.items()
    )


def row_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` per ``server`` and ``dataset``, omitting empty combinations."""
    servers = union_datasets(
        {name: df.select("server") for name, df in datasets.items()}
    )
    return servers.groupBy("server", "dataset").agg(F.count("*").alias("row_count"))


def row_counts_for_servers(
    servers: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each row of ``servers`` once per ``dataset``, with ``row_count`` defaulting to 0."""
    server_datasets = servers.withColumn("dataset", F.explode(F.lit(list(datasets))))
    counts = server_datasets.join(row_counts(datasets), ["server", "dataset"], "left")
    return counts.fillna({"row_count": 0})
