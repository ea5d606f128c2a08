"""Repair the order of roles in damaged conversations by the cheapest edits.

A sound conversation may open with a system turn and then alternates between user and assistant,
the assistant last. Each turn becomes two letters, its role and its fault, and a conversation a
string of them. Many conversations share parts of such strings, so they are compressed together:
the commonest pair of neighbours becomes a rule, again and again. Every rule has one matrix with
the cheapest way through its turns between any two states of the role order. Rules are combined
from smaller ones, so a stretch that many conversations share is solved once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import stored

_SPACE = " \t\n\x0b\x0c\r"
#: Fault letters: none, blank, seen before, cut off before its end.
SOUND, BLANK, REPEATED, CUT = ".", "b", "d", "t"

#: States of the role order: nothing yet, after the system turn, after a user, after an assistant.
_STATES = range(4)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role that an inserted or changed turn gets in each state, and what completes a conversation there.
_WANTED = "uuau"
_ENDING = ("", "II", "I", "")
INSERT, CHANGE, DELETE, UNFINISHED = 5, 1, 2, 5
_NAMES = {"u": "user", "a": "assistant"}

#: For each start and end state: cost, order among the edits from the same start, and how it is made
#: (the edits themselves for one turn, the state in the middle for a rule); None if there is no way.
Matrix = list[list[tuple[int, int, str | int] | None]]


def _ranked(row: list[tuple[int, tuple, str | int] | None]) -> list[tuple[int, int, str | int] | None]:
    order = {key: rank for rank, key in enumerate(sorted(way[1] for way in row if way))}
    return [way and (way[0], order[way[1]], way[2]) for way in row]


def _turn_matrix(role: str, fault: str) -> Matrix:
    """The ways through one turn: up to two insertions, then keep, change or delete it."""
    matrix = []
    for start in _STATES:
        best: list[tuple[int, tuple, str | int] | None] = [None] * 4
        state, inserted = start, ""
        for _ in range(3):
            ways = [(DELETE, "D", state)]
            if fault in (SOUND, CUT):
                more = UNFINISHED * (fault == CUT)
                ways.append((CHANGE + more, "R", _NEXT[state, _WANTED[state]]))
                if (state, role) in _NEXT:
                    ways.append((more, "K", _NEXT[state, role]))
            for cost, edit, end in ways:
                way = (cost + INSERT * len(inserted), (inserted + edit,), inserted + edit)
                best[end] = min(filter(None, (best[end], way)))
            state, inserted = _NEXT[state, _WANTED[state]], inserted + "I"
        matrix.append(_ranked(best))
    return matrix


def _combined(left: Matrix, right: Matrix) -> Matrix:
    """The ways through two stretches in turn.

    Edits decide the state they lead to, and each stretch ends with the edit of a turn. So edits from
    one state to two others always differ before either ends, and the left part alone orders them.
    """
    matrix = []
    for row in left:
        best: list[tuple[int, tuple, str | int] | None] = []
        for end in _STATES:
            ways = (
                (way[0] + on[0], (way[1], on[1]), middle)
                for middle, way in enumerate(row)
                if way and (on := right[middle][end])
            )
            best.append(min(ways, default=None))
        matrix.append(_ranked(best))
    return matrix


class SharedRules:
    """Rules for pairs of neighbours in ``texts`` (two letters a turn), with a matrix for each."""

    def __init__(self, texts: list[str]):
        self.turns = sorted({text[i : i + 2] for text in texts for i in range(0, len(text), 2)})
        number = {turn: i for i, turn in enumerate(self.turns)}
        self.matrices = [_turn_matrix(*turn) for turn in self.turns]
        self.parts: list[tuple[int, int]] = []
        symbols = np.array([n for t in texts for n in (-1, *(number[t[i : i + 2]] for i in range(0, len(t), 2)))] + [-1])
        # A rule has to stand for a thousandth of all turns, which bounds the passes over a very long text.
        least = max(2, len(symbols) // 1000)
        while (pair := self._commonest(symbols, least)) is not None:
            at = np.flatnonzero((symbols[:-1] == pair[0]) & (symbols[1:] == pair[1]))
            if pair[0] == pair[1]:  # of overlapping pairs, every second one
                run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = len(self.matrices)
            symbols = np.delete(symbols, at + 1)
            self.matrices.append(_combined(self.matrices[pair[0]], self.matrices[pair[1]]))
            self.parts.append(pair)
        bounds = np.flatnonzero(symbols < 0)
        self.compressed = {t: symbols[a + 1 : b].tolist() for t, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)}

    @staticmethod
    def _commonest(symbols: np.ndarray, least: int) -> tuple[int, int] | None:
        inside = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        pairs, counts = np.unique(symbols[:-1][inside] << 32 | symbols[1:][inside], return_counts=True)
        if not len(pairs) or counts.max() < least:
            return None
        pair = int(pairs[counts.argmax()])
        return pair >> 32, pair & 0xFFFFFFFF

    def _edits(self, symbol: int, start: int, end: int) -> str:
        """The edits of one way, put together from the rules below it."""
        edits, waiting = [], [(symbol, start, end)]
        while waiting:
            symbol, start, end = waiting.pop()
            made = self.matrices[symbol][start][end][2]
            if symbol < len(self.turns):
                edits.append(made)
            else:
                left, right = self.parts[symbol - len(self.turns)]
                waiting += [(right, made, end), (left, start, made)]
        return "".join(edits)

    def cheapest(self, text: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; of equally cheap ones, the first in ASCII order."""
        ways: list = [(0, 0, None), None, None, None]
        for symbol in self.compressed[text]:
            row = []
            for end in _STATES:
                steps = (
                    (way[0] + on[0], (way[1], on[1]), start)
                    for start, way in enumerate(ways)
                    if way and (on := self.matrices[symbol][start][end])
                )
                row.append(min(steps, default=None))
            ways = [way and (way[0], way[1], (ways[way[2]][2], symbol, way[2], end)) for end, way in enumerate(_ranked(row))]
        cost, _, end = min((way[0] + INSERT * len(_ENDING[end]), way[1], end) for end, way in enumerate(ways) if way)
        edits, made = [_ENDING[end]], ways[end][2]
        while made:
            made, *way = made
            edits.append(self._edits(*way))
        return cost, "".join(reversed(edits))


def _repair(marks: pd.Series) -> pd.DataFrame:
    texts = marks.unique().tolist()
    rules = SharedRules(texts)
    solved = {}
    for text in texts:
        roles = text[::2]
        legal = sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        solved[text] = (*rules.cheapest(text), max(len(roles) - 1, 0) - legal)
    return pd.DataFrame([solved[text] for text in marks], columns=["cost", "audit", "illegal"])


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the columns that put them in order: by turn, nulls first, then by what they say."""
    return turns.select(
        "conv_id",
        F.col("turn").isNotNull().alias("known"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"),
        F.xxhash64("role", "text").alias("h1"),
        F.xxhash64("text", "role", F.lit(1)).alias("h2"),
        "role",
        "text",
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns are
    taken by ``turn``, nulls first; the order of different turns with one number is fixed but arbitrary.
    A turn's first fault counts: blank, duplicate (role and text seen before in the conversation), or
    truncated (its last character isn't one of ``.!?``). ``gaps`` counts the numbers missing between the
    first and the last turn, ``illegal`` the neighbours whose roles may not follow each other.

    ``audit`` has one letter an edit: K keeps a turn, R gives it the role user or assistant (cost 1), D
    deletes it (2; required for blank and duplicate turns), I inserts an empty one (5). Truncated turns
    that stay cost 5 more. Null roles and texts count as a space. Null ids are one conversation.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = _ordered(turns.select("conv_id", "turn", role.alias("role"), text.alias("text")))
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    seen = F.row_number().over(Window.partitionBy("conv_id", "h1", "h2").orderBy("known", "turn")) > 1
    light = rows.select(
        "conv_id", "known", "turn", "h1", "h2",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(CUT).alias("fault"),
    )
    fault = F.when((F.col("fault") != BLANK) & F.col("seen"), REPEATED).otherwise(F.col("fault"))
    marked = light.withColumn("seen", seen).withColumn("mark", F.concat("initial", fault))
    block = F.shiftright("turn", 16).alias("block")
    own = F.array_sort(F.collect_list(F.struct("turn", "h1", "h2", "seen", "mark")))
    blocks = marked.groupBy("conv_id", "known", block).agg(own.alias("rows")).select(
        "conv_id",
        F.struct("known", "block", F.array_join(F.transform("rows", lambda r: r["mark"]), "").alias("marks")).alias("part"),
        F.when(F.col("known"), F.size(F.array_distinct(F.transform("rows", lambda r: r["turn"])))).alias("numbers"),
        F.when(F.col("known"), F.col("rows")[0]["turn"]).alias("first"),
        F.when(F.col("known"), F.element_at("rows", -1)["turn"]).alias("last"),
    )
    whole = blocks.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda part: part["marks"]), "").alias("marks"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    count = lambda letter: F.length("marks") - F.length(F.translate("marks", letter, ""))
    solve = F.pandas_udf(_repair, "cost bigint, audit string, illegal bigint")
    return whole.withColumn("repair", solve("marks")).select(
        "conv_id",
        "gaps",
        *(count(letter).cast("bigint").alias(name) for letter, name in ((BLANK, "blank"), (REPEATED, "duplicate"), (CUT, "truncated"))),
        "repair.illegal",
        "repair.cost",
        "repair.audit",
    )


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits to its turns, which follow the row that holds the edits."""
    conversation, edits, state, position = None, iter(""), 0, 0

    def placed(role: str, text: str) -> tuple:
        nonlocal state, position
        state, position = _NEXT[state, role[0]], position + 1
        return conversation, position - 1, role, text

    for conv_id, role, text, audit in chain(rows, [(None, None, None, "")]):
        if audit is not None:
            for _ in edits:  # what is left for the conversation before: turns inserted at its end
                yield placed(_NAMES[_WANTED[state]], "")
            conversation, edits, state, position = conv_id, iter(audit), 0, 0
            continue
        while (edit := next(edits)) == "I":
            yield placed(_NAMES[_WANTED[state]], "")
        if edit != "D":
            yield placed(role if edit == "K" else _NAMES[_WANTED[state]], text)


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_type = pa.null()

    def rows() -> Iterator[tuple]:
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field(0).type
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    edited = _edited(rows())
    while out := list(islice(edited, 10_000)):
        yield _table(out, id_type)


def _table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = (id_type, pa.int64(), pa.string(), pa.string())
    names = ["conv_id", "position", "role", "text"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`plan_repairs`: ``conv_id``, ``position``, ``role``, ``text``.

    A conversation's turns follow each other in one partition, in order. They pass through a task one
    by one, so a very long conversation needs no more memory than a short one. Conversations of which
    nothing is left have no rows.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = _ordered(turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("conv_id", "audit")
    order = ["known", "turn", "h1", "h2"]
    both = edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    dealt = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *order).select("conv_id", "role", "text", "audit")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return dealt.mapInArrow(_edit_batches, f"conv_id {id_type}, position bigint, role string, text string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan of each conversation and the repaired turns; see :func:`plan_repairs` and :func:`repaired_turns`."""
    plans = stored(plan_repairs(turns), "repair-plans")
    return plans, repaired_turns(turns, plans)


def checksums(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the SHA-256 of ``role:text`` lines, of :func:`repaired_turns`.

    Read turn by turn, as they stand in their partitions, so that no conversation is gathered.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, conversation = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if position == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    digest, conversation = hashlib.sha256(), conv_id
                digest.update(("\n" * (position > 0) + f"{role}:{text}").encode("utf-8", "replace"))
            id_type = batch.schema.field(0).type
            yield _digests(done, id_type)
        if digest:
            yield _digests([(conversation, digest.hexdigest())], id_type)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "position", "role", "text").mapInArrow(hashed, f"conv_id {id_type}, repaired_sha256 string")


def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    arrays = [pa.array([row[0] for row in rows], id_type), pa.array([row[1] for row in rows], pa.string())]
    return pa.RecordBatch.from_arrays(arrays, ["conv_id", "repaired_sha256"])
