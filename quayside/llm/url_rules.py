"""Judge URLs by allow and block rules on host and path prefix, with one sorted sweep.

A reversed host (``org.example.www``) turns "this host and all its subdomains" into a prefix,
and so into an interval of sorted keys. URLs and rules are sorted by that key and read once,
keeping a stack of the rule hosts whose intervals are open: those are exactly the hosts that
cover the URL at hand.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))


def url_parts(df: DataFrame) -> DataFrame:
    """``page_id``, ``host`` (ASCII lower case) and ``path`` of each ``url``; both are empty without a ``://``."""
    rest = _after_scheme(F.col("url"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return df.select(
        "page_id",
        F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )


def _key(host: Column) -> Column:
    """Labels from the top-level domain down, each closed by a character below all others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


class _OpenHost:
    """Path rules of one host whose subdomain interval is open; ``inner`` points from a path to the longest one it extends."""

    def __init__(self, key: str):
        self.key, self.paths, self.rules, self.inner = key, [], [], []

    def add(self, path: str, rule: str, verdict: str) -> None:
        if self.paths and self.paths[-1] == path:
            return
        self.inner.append(self._longest(path))
        self.paths.append(path)
        self.rules.append((len(rule), rule, verdict))

    def _longest(self, path: str) -> int:
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.inner[at]
        return at

    def match(self, path: str) -> tuple[int, str, str] | None:
        at = self._longest(path)
        return self.rules[at] if at >= 0 else None


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lane, stack = None, []
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.lane != lane:
                lane, stack = row.lane, []
            while stack and not row.key.startswith(stack[-1].key):
                stack.pop()
            if row.verdict is not None:
                if not stack or stack[-1].key != row.key:
                    stack.append(_OpenHost(row.key))
                stack[-1].add(row.path, row.host + row.path, row.verdict)
                continue
            found = [rule for rule in (host.match(row.path) for host in stack) if rule]
            # Of two rules of equal length, the one on the longer host (opened later) wins.
            _, rule, verdict = max(reversed(found), key=lambda rule: rule[0]) if found else (0, None, None)
            out.append((row.page_id, row.host, row.path, rule, verdict))
        yield pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", lanes: int | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path`` (a prefix, such as
    ``/en/``) and ``verdict``. A rule covers its host and all subdomains; of the rules that fit,
    the longest wins, and a URL that none fits gets ``default`` and a null rule. A null URL has
    an empty host and path. Of rules repeated for one host and path, the smallest verdict in
    alphabetical order holds; rules with a null part are ignored. Rows come back one for one.

    URLs are dealt into lanes by a hash of the page, so a hot host or URL never meets in one
    task. Each lane gets its own copy of the rules, streamed in order: a task keeps only the
    rules of the open hosts. The copies cost (rules x lanes) short rows.
    """
    spark = pages.sparkSession
    lanes = lanes or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host = F.translate("host", ASCII_UPPER, ASCII_LOWER)
    rule_rows = (
        rules.filter("host is not null and path is not null and verdict is not null")
        .groupBy(host.alias("host"), "path")
        .agg(F.min("verdict").alias("verdict"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
            _key(F.col("host")).alias("key"),
            F.lit(0).alias("kind"),
            "path",
            "host",
            "verdict",
            F.lit(None).cast("string").alias("page_id"),
        )
    )
    urls = url_parts(pages).select(
        F.pmod(F.xxhash64("page_id", "path"), F.lit(lanes)).cast("int").alias("lane"),
        _key(F.col("host")).alias("key"),
        F.lit(1).alias("kind"),
        "path",
        "host",
        F.lit(None).cast("string").alias("verdict"),
        F.col("page_id").cast("string").alias("page_id"),  # pandas would round large integers beside nulls
    )
    judged = (
        rule_rows.union(urls)
        .repartition(lanes, "lane")
        .sortWithinPartitions("lane", "key", "kind", "path")
        .mapInPandas(_sweep, "page_id string, host string, path string, rule string, verdict string")
    )
    return judged.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )
