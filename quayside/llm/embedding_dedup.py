"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again by random directions; vectors close to a cut go
to both sides. Vectors are compared only within leaves, exactly and in double precision, so
every reported link is real; a pair that one tree separates is likely to share a leaf of
another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import connected, stored
from quayside.llm.simhash import merge_roots


def _unit(vectors: pd.Series) -> np.ndarray:
    stack = np.array(vectors.tolist(), dtype=np.float64)
    stack /= np.abs(stack).max(axis=1, keepdims=True)  # squares of tiny or huge components stay finite
    return stack / np.linalg.norm(stack, axis=1, keepdims=True)


class Forest:
    """Random-projection trees, fitted on sample vectors of length one; leaves are numbered over all trees.

    Vectors less than ``reach`` from a cut go to both sides. Along a direction of normal components
    two vectors lie about as far apart as in space, so a reach of half the distance of linked
    vectors seldom parts them, however many cuts there are. A node is split only where that saves
    comparisons: a dense group, which would go to both sides almost whole, stays in one leaf.
    """

    def __init__(self, sample: np.ndarray, trees: int, leaf_rows: float, reach: float, seed: int):
        self.leaves, self.leaf_rows, self.reach, random = 0, max(16, leaf_rows), reach, np.random.default_rng(seed)
        self.roots = [self._grow(sample, random)]
        while len(self.roots) < trees and not isinstance(self.roots[0], int):  # a single leaf has all pairs
            self.roots.append(self._grow(sample, random))

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple | int:
        best = None
        if len(rows) > self.leaf_rows:
            for direction in random.standard_normal((8, rows.shape[1])):
                along = np.sort(rows @ direction)
                cuts = np.quantile(along, np.linspace(0.3, 0.7, 9))
                left = np.searchsorted(along, cuts + self.reach, "right") / len(rows)
                right = 1 - np.searchsorted(along, cuts - self.reach, "right") / len(rows)
                work = left**2 + right**2
                at = work.argmin()
                if work[at] < (0.9 if best is None else best[0]):
                    best = work[at], direction, cuts[at] - self.reach, cuts[at] + self.reach
        if best is None:
            self.leaves += 1
            return self.leaves - 1
        _, direction, low, high = best
        along = rows @ direction
        return direction, low, high, self._grow(rows[along <= high], random), self._grow(rows[along > low], random)

    def place(self, rows: np.ndarray) -> list[list[int]]:
        """Leaves of each vector, ascending; one or more from every tree."""
        out: list[list[int]] = [[] for _ in rows]

        def descend(node: tuple | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                for i in at:
                    out[i].append(node)
            elif len(at):
                direction, low, high, left, right = node
                along = rows[at] @ direction
                descend(left, at[along <= high])
                descend(right, at[along > low])

        for root in self.roots:
            descend(root, np.arange(len(rows)))
        return out


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    trees: int = 6,
    leaf_rows: int = 1_000,
    sample_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors with cosine ``threshold`` or more are linked; ``n_links`` counts the other rows linked
    directly, and the component is the smallest id reachable. Vectors that are null, empty, zero
    or have null or non-finite components link with nothing; vectors of another length link only
    among themselves. Rows with equal ids are vectors of their own. Other columns are not read.

    Equal vectors are compared once and counted as often as they occur. The trees' directions
    and cuts come from at most ``sample_rows`` vectors; every vector is placed. Leaves that still
    exceed ``leaf_rows`` are compared block by block, whole, so a task's memory is bounded. Of a
    pair that shares several leaves only the first counts, so no list of pairs is ever made.
    """
    given = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    largest = F.array_max(F.transform("embedding", F.abs))
    usable = F.coalesce(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)) & (largest > 0) & (largest < float("inf")), F.lit(False)
    ) & F.col("vec_id").isNotNull()
    distinct = stored(
        given.filter(usable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("embedding")),
        "distinct-vectors",
    )
    placed = None
    for width, count in distinct.groupBy("width").count().collect():
        own = distinct.filter(F.col("width") == width)
        share = min(1.0, sample_rows / count)
        sample = own.filter(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
        fitted = sample.select("embedding").limit(2 * sample_rows).toPandas()["embedding"]
        reach = np.sqrt(max(0.0, 2 - 2 * threshold)) / 2
        forest = Forest(_unit(fitted) if len(fitted) else np.zeros((0, width)), trees, leaf_rows * len(fitted) / count, reach, seed)
        part = own.withColumn("leaves", _placer(forest)("embedding"))
        placed = part if placed is None else placed.union(part)
    if placed is None:
        return given.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))

    placed = placed.withColumn("leaf", F.explode("leaves"))
    blocks = placed.groupBy("width", "leaf").agg(F.ceil(F.count("*") / (2 * leaf_rows)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        placed.join(blocks, ["width", "leaf"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, leaf = group["id"].to_numpy(), group["leaf"].iat[0]
        unit = _unit(group["embedding"])
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        if group["low"].iat[0] != group["high"].iat[0]:
            side = (group["block"] == group["low"]).to_numpy()
            near &= side[:, None] != side
        # Pairs that also share an earlier leaf were counted there.
        linked = np.flatnonzero(near.any(axis=1))
        earlier = [(i, x) for i, leaves in enumerate(group["leaves"].iloc[linked]) for x in leaves if x < leaf]
        if earlier:
            row, value = np.array(earlier).T
            _, column, members = np.unique(value, return_inverse=True, return_counts=True)
            shared = members > 1
            row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
            member = np.zeros((len(linked), shared.sum()), dtype=np.float32)
            member[row, column] = 1
            near[np.ix_(linked, linked)] &= member @ member.T == 0
        left, right = np.nonzero(near)
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(ids))
        roots = ids[order][merge_roots(np.arange(len(ids)), rank[left], rank[right])][rank]
        links = near @ group["copies"].to_numpy()
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some], "root": roots[some]})

    compared = stored(
        dealt.groupBy("width", "leaf", "low", "high").applyInPandas(compare, "id bigint, links bigint, root bigint"), "vector-links"
    )
    degree = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(compared.select("id", "root"))
    named = (
        distinct.join(degree, "id", "left")
        .join(groups, distinct["id"] == groups["node"], "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    matched = given.filter(usable).join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = given.filter(~usable).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return matched.union(alone)


def _placer(forest: Forest):
    @F.pandas_udf("array<int>")
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(forest.place(_unit(batch)) if len(batch) else [], dtype=object)

    return leaves
