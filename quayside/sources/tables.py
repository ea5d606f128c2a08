"""Stored tables: one Parquet dataset per table name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import configure


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` after applying the session settings the transforms need."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one task per core.

    A large table already arrives in many splits and is returned as it is; a
    table stored as fewer splits than the cluster has cores (one row group, say)
    is spread round-robin first.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
