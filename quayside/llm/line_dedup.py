"""Drop lines that many documents repeat, keeping them in one document.

Two Bloom filters, for lines seen once and lines seen twice, are built in one pass. Only
lines that the second filter knows are looked at again: their digests, not their texts, are
shuffled to count documents exactly and to choose the one that keeps the line. A filter that
is too full lets more lines through to the exact count and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import free_name, stored

_SPACE = " \t\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bits of one filter segment; a line sets two bits, both in one segment.
_SEGMENT = 1 << 20


def line_key(line: str, min_chars: int) -> bytes | None:
    """What makes two lines equal: no ASCII white space at the ends, ASCII lower case. None for short lines."""
    line = line.strip(_SPACE)
    return line.encode("utf-8", "replace").translate(_LOWER) if len(line) >= min_chars else None


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in (text or "").split("\n") if len(line) >= min_chars}
    keys.discard(None)
    return keys


def _bits(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment and two bit positions of each hash."""
    mask = np.uint64(_SEGMENT - 1)
    return (hashes >> np.uint64(40)) % np.uint64(segments), hashes & mask, (hashes >> np.uint64(20)) & mask


def _twice_seen(docs: DataFrame, min_chars: int, segments: int) -> np.ndarray:
    """The filter of lines seen at least twice: one row of bytes a segment, one byte for eight bits."""

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [xxhash.xxh3_64_intdigest(key) for text in batch["text"] for key in _keys(text, min_chars)]
            hashes, counts = np.unique(np.array(found, dtype=np.uint64), return_counts=True)
            hashes = np.concatenate((hashes, hashes[counts > 1]))  # a line given twice is seen twice
            where, _, _ = _bits(hashes, segments)
            order = np.argsort(where, kind="stable")
            names, starts = np.unique(where[order], return_index=True)
            parts = np.split(hashes[order], starts[1:]) if len(names) else []
            packed = [(part & np.uint64((1 << 40) - 1)).tobytes() for part in parts]
            yield pd.DataFrame({"segment": names.astype(np.int32), "lines": packed})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment, once, twice = None, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.segment != segment:
                    if segment is not None:
                        yield pd.DataFrame({"segment": [segment], "twice": [np.packbits(twice).tobytes()]})
                    segment, once, twice = row.segment, np.zeros(_SEGMENT, bool), np.zeros(_SEGMENT, bool)
                lines = np.frombuffer(row.lines, dtype=np.uint64)
                unique, counts = np.unique(lines, return_counts=True)
                _, a, b = _bits(unique, 1)
                repeat = (once[a] & once[b]) | (counts > 1)
                twice[a[repeat]] = twice[b[repeat]] = True
                once[a] = once[b] = True
        if segment is not None:
            yield pd.DataFrame({"segment": [segment], "twice": [np.packbits(twice).tobytes()]})

    rows = (
        docs.select("text")
        .mapInPandas(seen, "segment int, lines binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInPandas(merged, "segment int, twice binary")
        .collect()
    )
    twice = np.zeros((segments, _SEGMENT // 8), dtype=np.uint8)
    for row in rows:
        twice[row["segment"]] = np.frombuffer(row["twice"], dtype=np.uint8)
    return twice


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int, max_filter_bytes: int) -> DataFrame:
    """``id`` and ``lines``: for each document that loses lines, the digests of those lines."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # 64 bytes of text for each filter byte leave a dozen bits or more for a line of usual length.
    segments = max(1, min(size // 64, max_filter_bytes) * 8 // _SEGMENT)
    sent = docs.sparkSession.sparkContext.broadcast(_twice_seen(docs, min_chars, segments))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = sent.value
        for batch in batches:
            keys = [_keys(text, min_chars) for text in batch["text"]]
            flat = [key for own in keys for key in own]
            where, a, b = _bits(np.array([xxhash.xxh3_64_intdigest(key) for key in flat], dtype=np.uint64), segments)
            hit = np.ones(len(flat), dtype=bool)
            for bit in (a, b):
                hit &= (twice[where, bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
            ids = np.repeat(batch["id"].to_numpy(), [len(own) for own in keys])
            yield pd.DataFrame({"id": ids[hit], "line": [xxhash.xxh3_128_digest(flat[i]) for i in np.flatnonzero(hit)]})

    named = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("id"), "text")
    found = stored(named.mapInPandas(suspects, "id bigint, line binary"), "suspected-lines")
    kept_in = found.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
    return (
        found.join(kept_in.filter(F.col("docs") >= min_docs), "line")
        .filter("id < keeper")
        .groupBy("id")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, max_filter_bytes: int = 64 << 20
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and one more struct column ``lines``.

    Lines of at least ``min_chars`` characters that occur in at least ``min_docs`` documents stay
    only in the document with the largest ``doc_id`` (with all their occurrences there). Lines
    are compared without ASCII white space at their ends and with ASCII letters in lower case.
    ``lines`` holds ``total`` (before dropping) and ``dropped``. A null text counts as empty, one
    empty line, and comes back empty. Rows with a null ``doc_id`` are neither counted nor cut;
    rows that share an id count one each and are cut alike. A column ``lines`` that ``docs``
    already has is kept; the new one then gets an underscore and comes last.

    Digests are 128 bits long. ``max_filter_bytes`` bounds what each task holds; beyond it the
    filter only gets less selective.
    """
    repeated = stored(repeated_lines(docs, min_chars, min_docs, max_filter_bytes), "repeated-lines")

    @F.pandas_udf("kept string, dropped bigint")
    def cut(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, lines, strict=True):
            if drop is None:
                out.append((None, 0))
                continue
            drop, all_lines = {bytes(x) for x in drop}, text.split("\n")
            keys = (line_key(line, min_chars) for line in all_lines)
            kept = [x for x, key in zip(all_lines, keys, strict=True) if key is None or xxhash.xxh3_128_digest(key) not in drop]
            out.append(("\n".join(kept), len(all_lines) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "dropped"])

    key, drops, result, name = (free_name(docs, x) for x in ("_id", "_drops", "_result", "lines"))
    text = F.coalesce(F.col("text"), F.lit(""))
    # Always a merge: the lists of lines grow with the corpus and don't belong in every task.
    joined = docs.join(repeated.toDF(key, drops).hint("merge"), docs["doc_id"] == F.col(key), "left")
    affected = F.when(F.col(drops).isNotNull(), F.col("text"))
    done = joined.withColumn(result, cut(affected, F.col(drops)))
    total = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return done.select(
        *(F.coalesce(F.col(result)["kept"], text).alias(c) if c == "text" else F.col(c) for c in docs.columns),
        F.struct(
            total.cast("bigint").alias("total"), F.coalesce(F.col(result)["dropped"], F.lit(0)).cast("bigint").alias("dropped")
        ).alias(name),
    )
