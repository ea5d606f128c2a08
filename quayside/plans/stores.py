"""Keyed tables that jobs upsert into: offset stores, compacted key-value tables, result tables.

A store is a folder of immutable versions (``v=0``, ``v=1``, ...); an upsert
writes the next version from the current one and the updates, and a version is
visible once its ``_SUCCESS`` marker exists. A failed or repeated run therefore
never leaves a half-written table behind, and readers always see a whole version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    _, hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order; none if it doesn't exist. Hidden ones are left out."""
    _, hadoop_path, fs = _fs(spark, path)
    found = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = [status.getPath().getName() for status in found if status.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest complete version of the store, or None when it has none."""
    jvm, root, fs = _fs(spark, table)
    if not fs.exists(root):
        return None
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[2:]))
    return max(versions) if versions else None


def read_latest(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    version = latest_version(spark, table)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{table}/v={version}")


def upsert(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    newest_first: Sequence[Column] | None = None,
    deleted: Column | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Write the next version: current rows, replaced by ``updates`` on ``keys``.

    With ``newest_first`` the surviving row per key is the one ranking highest by
    those columns among the current and the updated rows (so replaying older
    updates changes nothing); otherwise an update always wins. Rows for which
    ``deleted`` holds are dropped after the merge, deleting their key.
    Returns the path of the new version.
    """
    keys = list(keys)
    current_version = latest_version(spark, table)
    current = None if current_version is None else spark.read.parquet(f"{table}/v={current_version}")
    columns = updates.columns
    if current is None:
        merged = updates
    elif newest_first is None:
        merged = current.select(*columns).join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    else:
        merged = current.select(*columns).unionByName(updates)
    if newest_first is not None:
        best = F.max_by(F.struct(*[F.col(c) for c in columns if c not in keys]), F.struct(*newest_first))
        merged = merged.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*").select(*columns)
    if deleted is not None:
        merged = merged.where(~F.coalesce(deleted, F.lit(False)))
    path = f"{table}/v={0 if current_version is None else current_version + 1}"
    # The next version number was never committed (no _SUCCESS marker): anything at that path
    # is the leftover of a failed attempt, and overwriting it is safe.
    writer = merged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
