"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

Equal fingerprints are joined first. The distinct ones are laid out in tiles of one population
count each; two fingerprints within r bits differ by at most r in population count, so most
pairs of tiles are never opened. The others are compared whole, with exclusive-or and bit
counts over arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import connected, free_name, stored

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, repeats counted; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-size])).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def merge_roots(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest linked position of each position, after links between ``left`` and ``right`` join those in ``parent``."""
    while True:
        a, b = parent[left], parent[right]
        if (a == b).all():
            return parent
        low, high = np.minimum(a, b), np.maximum(a, b)
        np.minimum.at(parent, high, low)
        while (parent != (up := parent[parent])).any():
            parent = up


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs within ``radius`` bits.

    Each array holds one population count and is sorted by the count of its lower half. If the
    whole counts differ by d, the lower halves' counts differ by (d - radius) / 2 to
    (d + radius) / 2, so runs of ``b`` outside that are skipped as whole tiles are.
    """
    rows, columns, lower = 64, 1024, np.uint64(0xFFFFFFFF)
    if not len(a) or not len(b):
        return
    low_a, low_b = np.bitwise_count(a & lower).astype(int), np.bitwise_count(b & lower).astype(int)
    apart = int(np.bitwise_count(b[0])) - int(np.bitwise_count(a[0]))
    for at in range(0, len(a), rows):
        own = low_a[at : at + rows]
        first = np.searchsorted(low_b, own[0] + (apart - radius) / 2, "left")
        last = np.searchsorted(low_b, own[-1] + (apart + radius) / 2, "right")
        for start in range(first, last, columns):
            part = b[start : min(start + columns, last)]
            hit = np.bitwise_count(a[at : at + rows, None] ^ part) <= radius
            if hit.any():
                x, y = np.nonzero(hit)
                yield x + at, y + start


def near_fingerprints(prints: DataFrame, radius: int, tile: int = 65_536) -> DataFrame:
    """Links (``a``, ``b``) between ids that connect all fingerprints within ``radius`` bits.

    ``prints`` has ``id`` and ``fingerprint`` (both bigint), each fingerprint once. Every pair is
    compared; of the links inside a pair of tiles a spanning set is returned, at most one a
    fingerprint, which connects the same ids. Memory is bounded by ``tile``; comparisons grow
    with the square of the number of distinct fingerprints.
    """
    counted = prints.withColumn("bits", F.bit_count("fingerprint"))
    sizes = {row["bits"]: row["count"] for row in counted.groupBy("bits").count().collect()}  # at most 65 rows
    chunks = F.array(*(F.lit(-(-sizes.get(bits, 0) // tile)) for bits in range(65)))

    def tile_id(bits, chunk):
        return (F.shiftleft(bits.cast("bigint"), 40) + chunk).alias("tile")

    def others(bits):
        return F.transform(F.sequence(F.lit(1), F.get(chunks, bits)), lambda chunk: tile_id(bits, chunk - 1))

    partners = F.flatten(
        F.transform(
            F.filter(
                F.sequence(F.greatest(F.col("bits") - radius, F.lit(0)), F.least(F.col("bits") + radius, F.lit(64))),
                lambda bits: F.get(chunks, bits) > 0,
            ),
            others,
        )
    )
    own = tile_id(F.col("bits"), F.pmod(F.xxhash64("fingerprint"), F.get(chunks, F.col("bits"))))
    dealt = counted.select("id", "fingerprint", own, F.explode(partners).alias("other")).select(
        "id", "fingerprint", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        values = pair["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(values & np.uint64(0xFFFFFFFF)), kind="stable")
        values, ids, first = values[order], pair["id"].to_numpy()[order], (pair["tile"] == pair["low"]).to_numpy()[order]
        a = np.flatnonzero(first)
        b = a if pair["low"].iat[0] == pair["high"].iat[0] else np.flatnonzero(~first)
        roots, left, right, waiting = np.arange(len(ids)), [], [], 0
        for x, y in _near(values[a], values[b], radius):
            left.append(a[x])
            right.append(b[y])
            waiting += len(x)
            if waiting >= 1_000_000:
                roots = merge_roots(roots, np.concatenate(left), np.concatenate(right))
                left, right, waiting = [], [], 0
        if waiting:
            roots = merge_roots(roots, np.concatenate(left), np.concatenate(right))
        linked = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})

    return dealt.groupBy("low", "high").applyInPandas(compare, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; a document's
    component is the smallest ``doc_id`` reachable by links, itself included. ASCII letters are
    lower-cased, words end at ASCII white space, and fewer words than a shingle make one shingle.
    Null, empty and blank texts have fingerprint 0 and are linked like others. Rows with equal
    ids are one document each; a null id takes the component of its equals. Other columns are
    not read.
    """

    @F.pandas_udf("bigint")
    def prints_of(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    prints = stored(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), prints_of("text").alias("fingerprint")), "fingerprints"
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected(near_fingerprints(distinct.filter("id is not null"), radius))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each near-duplicate group, its columns as they were: the one with the smallest id.

    Of rows with equal ids one is chosen, and a null id comes after all others. Rows are told apart
    by a key of their own, so repeated rows count as copies and a shared id drops nothing else.
    """
    key = free_name(docs, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash_groups(keyed.select(F.col(key).alias("doc_id"), "text"), shingle, radius)
    ids = keyed.select(F.col(key).alias("row"), F.col("doc_id").cast("bigint").alias("own_id"))
    members = stored(groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row"), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "row"))["row"].alias("kept"))
    copies = stored(members.join(first, "component_id").filter("row != kept").select(F.col("row").alias(key)), "copies")
    return keyed.join(copies, key, "left_anti").select(*docs.columns)
