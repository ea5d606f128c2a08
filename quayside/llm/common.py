"""Shared steps of the corpus operators: stored intermediate tables, connected groups, free column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation of what came before)
    and gives Spark the table's real size, so a later join broadcasts it only when it is
    small enough. The folder is left in place, since the caller's result still reads it.
    """
    folder = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: columns ``node`` and ``component``.

    ``links`` holds two bigint columns, one undirected link a row; ids without links and the
    smallest id of each group are left out. Each pass moves links towards the smallest
    neighbour (alternating large-star and small-star steps) and halves the distances, so a
    few passes suffice. No step gathers a group's members in one row or task: minima are
    combined before the shuffle, and the joins can be split where one id has many links.
    """
    a, b = (F.col(name) for name in links.columns)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).filter("node > low").distinct()
    before = None
    while True:
        pairs = stored(pairs, "links")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before or now[0] == 0:
            return pairs.withColumnRenamed("low", "component")
        before = now
        nearest = (
            pairs.union(pairs.select("low", "node"))
            .groupBy("node")
            .agg(F.min("low").alias("nearest"))
            .select(F.col("node").alias("low"), F.least("node", "nearest").alias("nearest"))
        )
        pairs = pairs.join(nearest, "low").select("node", F.col("nearest").alias("low")).distinct()
        lowest = pairs.groupBy("node").agg(F.min("low").alias("lowest"))
        rest = pairs.join(lowest, "node").filter("low > lowest").select(F.col("low").alias("node"), "lowest")
        pairs = lowest.union(rest).toDF("node", "low").distinct()
