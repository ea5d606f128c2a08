"""Place rows in a tree of regions, racks and shards by weighted hash draws.

At each level every child draws a number from the row's key and its own name, scaled by its
weight, and the smallest draw wins. A child's chance is its share of the weight, and a change
of one weight moves rows only into or out of that child: rows whose winner is unaffected
stay. A row's place depends on its key and the tree alone, so any task can compute it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import let, stored


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def _winner(key: Column, children: dict[str, float]) -> Column:
    """Name of the child with the smallest draw; a single child wins without one."""
    if len(children) == 1:
        return F.lit(next(iter(children)))

    def draw(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name"))

    return F.array_min(F.array(*(draw(*child) for child in children.items())))["name"]


def place(key: Column, shards: Sequence[Shard]) -> Column:
    """Shard number for a key: the draws choose a region, then one of its racks, then a shard there."""
    tree: dict[str, dict[str, dict[str, float]]] = {}
    for shard in shards:
        if shard.weight > 0:
            tree.setdefault(shard.region, {}).setdefault(shard.rack, {})[str(shard.number)] = shard.weight
    if not tree:
        raise ValueError("no shard has a positive weight")

    def weight(node: dict | float) -> float:
        return sum(map(weight, node.values())) if isinstance(node, dict) else node

    def descend(node: dict, path: str) -> Column:
        names = {f"{path}/{name}": (name, child) for name, child in node.items()}
        won = _winner(key, {full: weight(child) for full, (_, child) in names.items()})
        below = {
            full: descend(child, full) if isinstance(child, dict) else F.lit(int(name))
            for full, (name, child) in names.items()
        }
        if len(below) == 1:
            return next(iter(below.values()))

        def pick(name: Column) -> Column:
            out = None
            for full, column in below.items():
                out = F.when(name == full, column) if out is None else out.when(name == full, column)
            return out

        return let(won, pick)

    return descend(tree, "").cast("int")


def even_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> list[Shard]:
    """A tree of equal weights, numbered from 0."""
    return [
        Shard(f"region-{r}", f"rack-{k}", (r * racks + k) * shards + s)
        for r in range(regions)
        for k in range(racks)
        for s in range(shards)
    ]


def with_new_region(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that rows move only into the new shard."""
    number = max(shard.number for shard in shards) + 1
    return [*shards, Shard(f"region-of-{number}", "rack-0", number, weight)]


def shard_documents(
    docs: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard], rows_per_block: int = 250_000
) -> DataFrame:
    """Shard, gapless position in the shard, and the shard in the grown tree, for each document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard``. A null text counts as empty; a null ``doc_id`` is a key like any other, and
    rows with equal ids share a shard but not a slot. Other columns are not read.

    The text is read once and never shuffled. Slots are counted within hashed blocks of about
    ``rows_per_block`` rows and shifted by the size of the blocks before, so no shard is ever
    numbered by a single task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            place(F.col("doc_id"), shards).alias("shard"),
            place(F.col("doc_id"), grown).alias("grown_shard"),
        ),
        "shards",
    )
    blocks = max(1, placed.count() // (rows_per_block * len(shards)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard"
        )
    )
