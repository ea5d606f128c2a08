"""Find benchmark questions and answers inside training documents.

One Aho-Corasick automaton holds the normalised benchmark text, so each document is read
once however many items there are. Two words side by side in a document's own spelling
count as adjacent whatever punctuation lies between them; hits are reported both as words
and as character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import free_name

#: ASCII letters and digits and everything beyond ASCII make up words; all else separates them.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(128)
) + bytes(range(128, 256))

RESULT = "n_words bigint, n_hit bigint, items array<bigint>, spans array<struct<start:int,end:int>>"


def words_text(text: str | None) -> str:
    """The words of a text, ASCII letters lower-cased, one space around each.

    UTF-8 bytes are kept as single characters, which makes the work a few fast passes over
    bytes and leaves equality of words as it is.
    """
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    return " " + b" ".join(words).decode("latin-1") + " " if words else " "


class BenchmarkIndex:
    """Automaton over benchmark items that finds every run of ``window`` consecutive item words.

    Only blocks of half a window, laid end to end, are in the automaton: every window covers
    one of them whole. A block found in a document is extended word by word in both
    directions, and counts if the common run reaches a window. Items shorter than a window
    count if they occur whole. So the automaton grows with the items' length alone.
    """

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.window, self.items, places = window, [], {}
        block = (window + 1) // 2
        for item_id, text in items:
            words = words_text(text).split(" ")[1:-1]
            if not words:
                continue
            size = block if len(words) >= window else len(words)
            for start in range(0, len(words) - size + 1, size):
                places.setdefault(" " + " ".join(words[start : start + size]) + " ", []).append((len(self.items), start))
            self.items.append((item_id, words))
        self.automaton = ahocorasick.Automaton()
        for text, where in places.items():
            self.automaton.add_word(text, (text.count(" ") - 1, where))
        if places:
            self.automaton.make_automaton()
        self.empty = not places

    def find(self, text: str) -> tuple[list[tuple[int, int]], set[int]]:
        """Runs of hit words (first, last) in a text of ``words_text``, and the ids of the items found."""
        found = [] if self.empty else list(self.automaton.iter(text))
        if not found:
            return [], set()
        words, runs, items = text.split(" ")[1:-1], [], set()
        reached: dict[tuple[int, int], int] = {}
        at = seen = 0
        for end, (size, where) in found:
            at += text.count(" ", seen, end + 1)
            seen = end + 1
            first = at - 1 - size
            for index, start in where:
                item_id, own = self.items[index]
                if reached.get((index, first - start), -1) >= first:
                    continue
                low, high = first, first + size
                shift = start - first
                while low and low + shift and words[low - 1] == own[low + shift - 1]:
                    low -= 1
                while high < len(words) and high + shift < len(own) and words[high] == own[high + shift]:
                    high += 1
                reached[index, first - start] = high - 1
                if high - low >= min(self.window, len(own)):
                    runs.append((low, high - 1))
                    items.add(item_id)
        return runs, items


def _merged(runs: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for low, high in sorted(runs):
        if out and low <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return out


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_benchmark_bytes: int = 256 << 20
) -> DataFrame:
    """``docs`` (any columns, with ``text``) plus one struct column ``hits`` for benchmark passages.

    ``hits`` holds ``n_words``, ``n_hit`` (words inside an occurrence of ``window`` consecutive
    words of an item), ``items`` (ids found, ascending) and ``spans`` (character offsets of the
    hit passages in the original text, end exclusive). A column ``hits`` that ``docs`` already
    has is kept; the new one then gets an underscore and comes last. Null and empty texts have no words; null,
    empty or repeated items are harmless, and items with a null id report under no id.

    No shuffle: the benchmark, whose size is checked against ``max_benchmark_bytes``, goes to
    every task. A larger collection has to be passed in parts, one call each.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark holds {size} bytes, over max_benchmark_bytes; pass it in parts")
    rows = benchmark.filter("text is not null").select(F.col("item_id").cast("bigint"), "text").collect()
    sent = docs.sparkSession.sparkContext.broadcast([(row[0], row[1]) for row in rows])
    indexes: list[BenchmarkIndex] = []

    def hits(text: str | None, index: BenchmarkIndex) -> tuple:
        plain = words_text(text)
        runs, items = index.find(plain)
        if not runs:
            return plain.count(" ") - 1, 0, [], []
        places = [m.span() for m in WORD.finditer(text)]
        merged = _merged(runs)
        spans = [(places[low][0], places[high][1]) for low, high in merged]
        return len(places), sum(high - low + 1 for low, high in merged), sorted(i for i in items if i is not None), spans

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not indexes:
            indexes.append(BenchmarkIndex(sent.value, window))
        for texts in batches:
            yield pd.DataFrame([hits(text, indexes[0]) for text in texts], columns=["n_words", "n_hit", "items", "spans"])

    return docs.withColumn(free_name(docs, "hits"), scan("text"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they were."""
    found = benchmark_hits(docs, benchmark, window)
    return found.filter(F.col(found.columns[-1])["n_hit"] == 0).select(*docs.columns)
