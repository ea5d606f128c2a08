"""Order-dependent operators on records within a topic partition, split so no partition is one task.

A hot message key makes its topic partition hot, so a window partitioned by
(topic, partition) alone could put a third of all records into a single sort.
``with_previous`` instead cuts each partition's offsets into fixed-size blocks:
a window over (topic, partition, block) finds each record's predecessor inside
its block, and the last record of the previous non-empty block (one summary row
per block, a small table) supplies the predecessor of each block's first record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str,
    carry: list[str],
    *,
    block_size: int = DEFAULT_BLOCK,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` for each carried column: the values of the row with the
    next smaller ``order`` within ``keys`` (null for the first row). ``order`` must be unique within keys."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    in_block = Window.partitionBy(*keys, "_block").orderBy(order)
    local = blocked
    for c in [order, *carry]:
        local = local.withColumn(f"{prefix}{c}", F.lag(c).over(in_block))

    last = F.max_by(F.struct(*[F.col(c) for c in [order, *carry]]), F.col(order))
    tails = blocked.groupBy(*keys, "_block").agg(last.alias("_tail"))
    between_blocks = Window.partitionBy(*keys).orderBy("_block")
    block = [*keys, "_block"]
    tails = tails.select(*(F.col(c).alias(f"_of_{c}") for c in block), F.lag("_tail").over(between_blocks).alias("_before"))
    # Null-safe, so that Spark adds no filter to one side only: both sides then share one read and shuffle.
    same_block = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in block]
    joined = local.join(tails, on=same_block, how="left").drop(*(f"_of_{c}" for c in block))
    out = joined.withColumn("_first", F.col(f"{prefix}{order}").isNull())
    first_in_block = F.col("_first")
    for c in [order, *carry]:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(first_in_block, F.col("_before")[c]).otherwise(F.col(f"{prefix}{c}")),
        )
    return out.drop("_block", "_before", "_first")
