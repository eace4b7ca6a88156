"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Each turn is kept, given another role or deleted, and
missing turns are inserted, at the least total cost. A Viterbi search follows, for
each role that the repaired conversation may end with, the cheapest edits so far.
Their histories form a tree of back pointers in which a node lives as long as others
refer to it. Once all survivors share an ancestor, the edits up to it are final and
leave the tree, so a conversation of any length is repaired while it streams by.
Of equally cheap edits, those whose initials come first in ASCII order win; the
comparison takes in everything since the two histories parted.

Faults of a turn, the first that applies: *blank* (white space only), *duplicate*
(role and text were seen earlier in the conversation), *truncated* (does not end in
``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted.

Defined results: turns are taken in the order of ``turn`` (null first), then role and
text; null roles and texts count as empty; rows with a null conversation id form one
conversation; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelscope.llm.common import WHITE_SPACE
from fuelscope.session import ship_package

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# What the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
LEGAL_NEIGHBOURS = {"su", "ua", "au"}


class Edit:
    """A node of the back-pointer tree: one edit after those of ``before``."""

    __slots__ = ("before", "letter", "turn", "role", "text", "length", "after")

    def __init__(self, before: Edit | None, letter: str = "", turn: int | None = None,
                 role: str = "", text: str = "") -> None:
        self.before, self.letter, self.turn, self.role, self.text = before, letter, turn, role, text
        self.length = before.length + 1 if before else 0
        self.after: list[Edit] = []  # the nodes that refer to this one


def precedes(one: tuple[Edit, str], other: tuple[Edit, str]) -> bool:
    """Whether the first history, a node and the initial that follows it, comes first in ASCII order.

    Histories of equal cost over the same turns are never the beginning of one another.
    """
    (left, a), (right, b) = one, other
    first, second = [a], [b]
    while left is not right:
        step_left, step_right = left.length >= right.length, right.length >= left.length
        if step_left:
            first.append(left.letter)
            left = left.before
        if step_right:
            second.append(right.letter)
            right = right.before
    return first[::-1] < second[::-1]


class Repair:
    """The search over one conversation. ``add`` and ``finish`` return edits that have become final."""

    def __init__(self) -> None:
        self.root = Edit(None)
        self.survivors: list[tuple[int, Edit] | None] = [(0, self.root), None, None, None]
        self.cost = 0
        self._with_inserted()

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[Edit]:
        options: list[tuple | None] = [None] * 4

        def offer(state: int, cost: int, before: Edit, letter: str, new_role: str) -> None:
            known = options[state]
            if known is None or cost < known[0] or cost == known[0] and precedes((before, letter), known[1:3]):
                options[state] = (cost, before, letter, new_role)

        kept_cost = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, survivor in enumerate(self.survivors):
            if survivor is None:
                continue
            cost, before = survivor
            offer(state, cost + DELETE_COST, before, "D", role)
            if fault in (BLANK, DUPLICATE):
                continue
            if state == NOTHING and role[:1] == "s":
                offer(SYSTEM, cost + kept_cost, before, "K", role)
            wanted, then = ("assistant", ASSISTANT) if state == USER else ("user", USER)
            if role[:1] == wanted[0]:
                offer(then, cost + kept_cost, before, "K", role)
            else:
                offer(then, cost + kept_cost + REROLE_COST, before, "R", wanted)
        self._replace([o and (o[0], self._node(o[1], o[2], turn, o[3], text)) for o in options])
        return self._final()

    def finish(self) -> list[Edit]:
        """The edits left of the cheapest repair; its cost is then in ``cost``."""
        best, empty = self.survivors[ASSISTANT], self.survivors[NOTHING]
        if empty and (empty[0] < best[0] or empty[0] == best[0] and precedes((empty[1], ""), (best[1], ""))):
            best = empty
        self.cost, node = best
        edits = []
        while node is not self.root:
            edits.append(node)
            node = node.before
        return edits[::-1]

    def _node(self, before: Edit, *edit) -> Edit:
        node = Edit(before, *edit)
        before.after.append(node)
        return node

    def _with_inserted(self) -> None:
        """Let inserted turns lead from one state to another where that is cheaper."""
        for state, sources, role in ((USER, (NOTHING, SYSTEM, ASSISTANT), "user"), (ASSISTANT, (USER,), "assistant")):
            for source in filter(None, [self.survivors[s] for s in sources]):
                cost, known = source[0] + INSERT_COST, self.survivors[state]
                if (known is None or cost < known[0] or cost == known[0]
                        and precedes((source[1], "I"), (known[1].before, known[1].letter))):
                    self.survivors[state] = (cost, self._node(source[1], "I", None, role, ""))
                    if known:
                        self._release(known[1])

    def _replace(self, survivors: list[tuple[int, Edit] | None]) -> None:
        old, self.survivors = self.survivors, survivors
        self._with_inserted()
        # From an assistant turn everything can follow that can follow the other
        # states, at no more than the cost of deleting a system turn.
        limit = self.survivors[ASSISTANT][0]
        for state, more in ((NOTHING, DELETE_COST), (SYSTEM, 0)):
            known = self.survivors[state]
            if known and known[0] > limit + more:
                self.survivors[state] = None
                old.append(known)
        for survivor in filter(None, old):
            self._release(survivor[1])

    def _release(self, node: Edit) -> None:
        """Drop ``node``, and what only it referred to, unless a survivor or another node needs it."""
        while (node is not self.root and node.before and not node.after
               and not any(s and s[1] is node for s in self.survivors)):
            before = node.before
            if node in before.after:
                before.after.remove(node)
            node = before

    def _final(self) -> list[Edit]:
        edits = []
        while len(self.root.after) == 1 and not any(s and s[1] is self.root for s in self.survivors):
            self.root = self.root.after[0]
            self.root.before = None
            edits.append(self.root)
        return edits


def fault_of(text: str, repeated: bool) -> str | None:
    words = text.rstrip(WHITE_SPACE)
    if not words:
        return BLANK
    if repeated:
        return DUPLICATE
    return None if words[-1] in ".!?" else TRUNCATED


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in order, each turn marked if its role and text came before."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    # Spark finds the repeats: the texts of a long conversation need not fit in a worker.
    marked = rows.withColumn("repeated", F.row_number().over(same) > 1)
    return (marked.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated"))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, int | None, tuple]]:
    """``(begins, conv_id, (turn, role, text, repeated))`` of every row."""
    last, begins = None, True
    for batch in batches:
        for conv_id, *turn in zip(*[c.to_pylist() for c in batch.columns]):
            yield begins or conv_id != last, conv_id, tuple(turn)
            last, begins = conv_id, False


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation.

    Returns ``conv_id, position`` (from 0), ``turn`` (null if inserted), ``edit``
    (``K`` kept, ``R`` given another role, ``I`` inserted), ``role`` and ``text``.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()),
                        ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        repair, current, position = None, None, 0

        def put(edits: list[Edit]) -> None:
            nonlocal position
            for e in edits:
                if e.letter != "D":
                    out.append((current, position, e.turn, e.letter, e.role, e.text))
                    position += 1

        for begins, conv_id, (turn, role, text, repeated) in _conversations(batches):
            if begins:
                put(repair.finish() if repair else [])
                repair, current, position = Repair(), conv_id, 0
            put(repair.add(turn, role, text, fault_of(text, repeated)))
            if len(out) >= 5000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)
                out.clear()
        put(repair.finish() if repair else [])
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    return _in_order(turns).mapInArrow(run, "conv_id long, position long, turn long, edit string, role string, text string")


class Report:
    """Running figures of one conversation and its repair."""

    NAMES = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.repair = conv_id, Repair()
        self.faults = dict.fromkeys([BLANK, DUPLICATE, TRUNCATED], 0)
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.initial: str | None = None
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.initial = role[:1]
        fault = fault_of(text, repeated)
        if fault:
            self.faults[fault] += 1
        self._take(self.repair.add(turn, role, text, fault))

    def _take(self, edits: list[Edit]) -> None:
        for e in edits:
            self.audit.append(e.letter)
            if e.letter != "D":
                self.digest.update(f"{self.joint}{e.role}:{e.text}".encode())
                self.joint = "\n"

    def row(self) -> tuple:
        self._take(self.repair.finish())
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.repair.cost,
                "".join(self.audit), self.digest.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation and how it is repaired.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the first and the
    last); turns that are ``blank``, ``duplicate`` or ``truncated``; ``illegal``
    (neighbours whose roles do not follow each other); ``cost`` of the repair; its
    ``audit`` (initials of keep, rerole, delete and insert, in order) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.
    """
    ship_package(turns.sparkSession)
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], Report.NAMES)

        report, rows = None, []
        for begins, conv_id, turn in _conversations(batches):
            if begins:
                rows += [report.row()] if report else []
                report = Report(conv_id)
                if len(rows) >= 5000:
                    yield packed(rows)
                    rows = []
            report.add(*turn)
        yield packed(rows + ([report.row()] if report else []))

    return _in_order(turns).mapInArrow(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                            "illegal long, cost long, audit string, repaired_sha256 string")
