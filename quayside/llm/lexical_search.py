"""Ranked search: for each query, the documents that score highest for its terms.

Documents are read once into an index of the terms that queries ask for. Each task then scores
its documents a term at a time, the rarest first. A document gets an accumulator when one of its
terms is met. Once the terms still to come cannot lift a new document to the k-th best partial
score, no more accumulators are made, and those that exist are still summed to the end. Only the
best k documents of each query leave a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import stored

#: ASCII letters in lower case, digits and all bytes of other characters; anything else parts terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Stands for a missing document id: it sorts first, as a null does.
_NO_ID = -(2**63)


def terms_of(text: str | None) -> list[bytes]:
    """Terms in order, repeats included: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Documents with at least one term: their term count ``n``, and number and count of each known term."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = known.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                terms = terms_of(text)
                if terms:
                    held = Counter(map(number, terms))
                    held.pop(None, None)
                    rows.append((doc_id, len(terms), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    ids = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInPandas(read, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Block:
    """Documents of one batch, with their occurrences sorted by term."""

    def __init__(self, batch: pd.DataFrame, total_docs: int, total_terms: int):
        self.ids = batch["doc_id"].to_numpy()
        sizes = batch["terms"].map(len).to_numpy()
        terms = np.concatenate([np.zeros(0, np.int64), *batch["terms"]]).astype(np.int64)
        counts = np.concatenate([np.zeros(0, np.int64), *batch["counts"]]).astype(np.int64)
        length = np.array([10 + 90 * int(n) * total_docs // total_terms for n in batch["n"]], dtype=np.int64)
        docs = np.repeat(np.arange(len(self.ids)), sizes)
        order = np.argsort(terms, kind="stable")
        self.docs = docs[order]
        self.gains = (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))[order]
        held, first = np.unique(terms[order], return_index=True)
        bounds = [*first.tolist(), len(order)]
        self.span = {term: (a, b) for term, a, b in zip(held.tolist(), bounds, bounds[1:], strict=False)}

    def best(self, query: list[tuple[int, int]], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that may be among the best ``k``; lower scores than ``floor`` don't matter.

        ``query`` holds (term, weight), the rarest term first.
        """
        lists = [(w, *self.span[term]) for term, w in query if term in self.span]
        bounds = [w * int(self.gains[a:b].max()) for w, a, b in lists]
        rest, scores, growing = sum(bounds), np.zeros(len(self.ids), np.int64), True
        for (weight, a, b), bound in zip(lists, bounds, strict=True):
            if growing and rest < max(floor, int(scores.max())):
                growing = rest >= max(floor, _kth(scores, k))
            docs, gains = self.docs[a:b], self.gains[a:b]
            if not growing:
                held = scores[docs] > 0
                docs, gains = docs[held], gains[held]
            scores[docs] += weight * gains
            rest -= bound
        found = np.flatnonzero(scores >= max(1, floor, _kth(scores, k)))
        return self.ids[found], scores[found]


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest of ``scores``, 0 if there are fewer."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _search(docs: DataFrame, queries: list[tuple[int, str | None]], k: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of each task's best documents."""
    asked = {number: set(terms_of(text)) for number, text in queries}
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    index = stored(_index(docs, numbers), "search-index")
    total_docs, total_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row a query term
    weight = {term: math.floor(1000 * math.log((2 * total_docs + 2) / (2 * df + 1))) for term, df in held_by.items()}
    plans = {}
    for number, terms in asked.items():
        found = sorted((numbers[term] for term in terms if numbers[term] in weight), key=lambda t: (held_by[t], t))
        plans[number] = [(term, weight[term]) for term in found]
    shared = docs.sparkSession.sparkContext.broadcast(plans)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best = dict.fromkeys(shared.value, nothing)
        for batch in batches:
            if len(batch):
                block = Block(batch, total_docs, total_terms)
                for number, query in shared.value.items():
                    ids, scores = best[number]
                    floor = int(scores[k - 1]) if len(scores) >= k else 0
                    ids, scores = (np.concatenate(pair) for pair in zip(best[number], block.best(query, k, floor), strict=True))
                    order = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[order], scores[order]
        for number, (ids, scores) in best.items():
            yield pd.DataFrame({"query": number, "doc_id": ids, "score": scores})

    return index.mapInPandas(rank, "query bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 20_000_000) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    not read. Each distinct term of an item counts once, by how rare it is among documents, how
    often the document holds it and how long the document is, all in whole numbers. Documents that
    share no term with an item are left out, so an item may have fewer rows, or none. Equal scores
    rank by ascending ``doc_id``, a null first. Null texts have no terms. Rows that repeat an id are
    documents or items of their own.

    Items are the queries: they are sent to every task in blocks of about ``block_chars`` characters,
    and each block reads the documents once.
    """
    numbered = stored(items.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    chars = numbered.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // block_chars
    found = None
    for block in range(blocks):
        part = numbered.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        hits = _search(docs, [(row["query"], row["text"]) for row in part.select("query", "text").collect()], k)
        found = hits if found is None else found.union(hits)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", place).filter(F.col("rank") <= k)
    return top.join(numbered.select("query", "item_id"), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )
