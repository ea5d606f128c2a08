"""Pack tokenised documents into training sequences without padding, by powers of two.

A document of n tokens is cut into full sequences and then along the binary digits of the
rest: 2,700 tokens become 1024 + 1024 + 512 + 128 + 8 + 4. Every piece is a sequence of its
own and its length is a power of two, so sequences of equal length form batches without
padding and no sequence mixes documents.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Pre-tokenisation of byte-level BPE: contractions, words and numbers with their leading space, other signs, white space.
#: The possessive form finds the same words as the usual pattern, in less time.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space so long that the search for its end would use up the pattern's stack; all white space of Unicode.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Token ids of texts under a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The ids are those of ``Tokenizer.encode``, which itself only handles texts that spell out a
    special token; the others take a path several times as fast.
    """

    def __init__(self, definition: str):
        content, letters = json.loads(definition), _byte_letters()
        special = [token["content"] for token in content["added_tokens"]]
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in content["model"]["vocab"].items()
            if token not in special
        }
        self.special, self.definition = special, definition
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Made when first needed, since few texts need it and it takes some 40 MB."""
        return Tokenizer.from_str(self.definition)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = [i for part in self._parts(text) for i in self.encoding.encode_ordinary(part)]
        return array("I", ids).tobytes()

    @staticmethod
    def _parts(text: str) -> Iterator[str]:
        """``text`` cut around long white space, where its words end anyway: the last space belongs to what follows."""
        start = 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            yield text[start : space.start()]
            yield text[space.start() : end]
            start = end
        yield text[start:]


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Full sequences first, then the powers of two that make up the rest, largest first."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    with_ids: bool = True,
    blocks: int = 1024,
) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``, ``ids``.

    ``capacity`` is a power of two. Each document's ids are followed by ``end_id``; a null or
    empty text is that id alone. ``ids_crc32`` is taken over little-endian unsigned 32-bit ids.
    Rows with equal ``doc_id`` are documents of their own. Other columns are not read.
    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.

    Sequences are bucketed by length and numbered within hashed blocks of each bucket, so that
    neither a long bucket nor a long document is one task's work; ids ascend but have gaps.
    ``with_ids=False`` leaves out the token ids and keeps their checksums.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    encoders: list[TextEncoder] = []
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not encoders:
            encoders.append(TextEncoder(definition.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids, start = encoders[0].encode(text or "") + end, 0
                for length in piece_lengths(len(ids) // 4, capacity):
                    piece = ids[start * 4 : (start + length) * 4]
                    row = (doc_id, start, length, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, np.frombuffer(piece, dtype="<i4")) if with_ids else row)
                    start += length
                if len(rows) >= 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids array<int>" * with_ids
    cut = docs.select("doc_id", "text").mapInPandas(pieces, schema)
    bucket = F.log2("length").cast("bigint") * blocks + F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks))
    inside = Window.partitionBy("bucket").orderBy("doc_id", "start", "ids_crc32")
    return cut.withColumn("bucket", bucket).select(
        *columns[:5],
        (F.shiftleft("bucket", 40) + F.row_number().over(inside)).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        *columns[5:],
    )
