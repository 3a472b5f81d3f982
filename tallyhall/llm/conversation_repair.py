"""Repair of conversations by their cheapest edits.

A conversation is in order if nothing is in it, or an optional system message and
then pairs of user and assistant messages. Messages may be kept, given another role,
deleted or inserted. The cheapest edits are found by dynamic programming over the
messages in order: each path ends in the role that came last, and of two paths that
end alike only the better one goes on.

A worker meets few different sets of paths, so each step from one set to the next is
worked out once and has a number from then on. That number is all that is kept for a
message until its conversation ends; then the steps are followed back. A conversation
passes through one task in order, and what it leaves in memory is bounded: numbers and
messages of long ones wait in temporary files of the task.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}  # keep, rerole, delete, insert
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
CLOSING = {"": "", "a": "", "u": "I", "s": "II"}
FURTHEST = 5  # an insertion and a deletion let any path go on like any other
HELD_STEPS = 1 << 20
HELD_CHARS = 8 << 20
BATCH_ROWS = 5000

Paths = tuple[tuple[str, int], ...]


class LongList:
    """A list that moves to a temporary file whenever its newest part reaches ``most``."""

    def __init__(self, most: int):
        self.most, self.size, self.newest = most, 0, []
        self.file, self.parts = None, []

    def append(self, item, size: int = 1) -> None:
        self.newest.append(item)
        self.size += size
        if self.size >= self.most:
            self.file = self.file or TemporaryFile()
            self.parts.append(self.file.seek(0, 2))
            pickle.dump(self.newest, self.file)
            self.newest, self.size = [], 0

    def _part(self, start: int) -> list:
        self.file.seek(start)
        return pickle.load(self.file)

    def __iter__(self) -> Iterator:
        for start in self.parts:
            yield from self._part(start)
        yield from self.newest

    def __reversed__(self) -> Iterator:
        yield from reversed(self.newest)
        for start in reversed(self.parts):
            yield from reversed(self._part(start))


def next_role(last: str) -> str:
    """Initial of the role that may be inserted after ``last``."""
    return "a" if last == "u" else "u"


def choices(last: str, role: str, fault: str | None) -> Iterator[tuple[str, str, int]]:
    """Edits for a message after ``last``, the role that then came last, and their cost."""
    yield "D", last, COSTS["D"]
    if fault in ("blank", "duplicate"):
        return
    extra = int(fault == "truncated")
    for before, at in ("", last), ("I", next_role(last)):
        cost = len(before) * COSTS["I"] + extra
        if (at, role) in FOLLOWS:
            yield before + "K", role, cost + COSTS["K"]
        if next_role(at) != role:
            yield before + "R", next_role(at), cost + COSTS["R"]


class Steps:
    """Steps from one set of paths to the next, each worked out once.

    Paths are pairs of the last role and the cost beyond the cheapest path, in the
    alphabetical order of their edits. Of equally cheap edits the first in that order
    win: no path's edits begin with another's, as all end with the same message.
    """

    START: Paths = (("", 0),)

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.steps: list[tuple[Paths, int, tuple]] = []

    def number(self, paths: Paths, role: str, fault: str | None) -> int:
        key = paths, role, fault
        if key not in self.numbers:
            self.numbers[key] = len(self.steps)
            self.steps.append(self._step(*key))
        return self.numbers[key]

    def _step(self, paths: Paths, role: str, fault: str | None) -> tuple[Paths, int, tuple]:
        """The next paths, what the cheapest one adds, and for each the path it came from and its edits."""
        best: dict[str, tuple] = {}
        for place, (last, cost) in enumerate(paths):
            for edits, new, more in choices(last, role, fault):
                best[new] = min(best.get(new, (cost + more, place, edits)), (cost + more, place, edits))
        least = min(cost for cost, _, _ in best.values())
        kept = sorted((place, edits, new, cost - least) for new, (cost, place, edits) in best.items() if cost - least <= FURTHEST)
        return tuple((new, cost) for _, _, new, cost in kept), least, tuple((place, edits) for place, edits, _, _ in kept)


def cheapest_edits(messages: LongList, steps: Steps) -> LongList:
    """The edits of each message, last message first, after those that close the conversation."""
    paths, passed = steps.START, LongList(HELD_STEPS)
    for _, role, _, fault in messages:
        number = steps.number(paths, role[:1] if role[:1] in ("s", "u", "a") else "", fault)
        paths = steps.steps[number][0]
        passed.append(number)
    _, place = min((cost + COSTS["I"] * len(CLOSING[last]), place) for place, (last, cost) in enumerate(paths))
    found = LongList(HELD_STEPS)
    found.append(CLOSING[paths[place][0]])
    for number in reversed(passed):
        place, edits = steps.steps[number][2][place]
        found.append(edits)
    return found


def edited(conversation: str | None, messages: LongList, steps: Steps) -> Iterator[tuple]:
    """One row for each edit, in order."""
    edits = reversed(cheapest_edits(messages, steps))
    last, number = "", 0

    def inserted(count: int) -> Iterator[tuple]:
        nonlocal last, number
        for _ in range(count):
            last, number = next_role(last), number + 1
            yield conversation, number, "insert", None, None, None, ROLES[last], "", COSTS["I"]

    for (turn, found_role, text, fault), edit in zip(messages, edits):
        yield from inserted(len(edit) - 1)
        number += 1
        kind, role = edit[-1], found_role
        cost = COSTS[kind] + int(fault == "truncated" and kind != "D")
        if kind == "D":
            yield conversation, number, "delete", turn, found_role, fault, None, None, cost
            continue
        last = next_role(last) if kind == "R" else role[:1]
        role = ROLES[last] if kind == "R" else role
        yield conversation, number, "rerole" if kind == "R" else "keep", turn, found_role, fault, role, text, cost
    yield from inserted(len(next(edits)))


EDITS = "conv_id string, step long, edit string, turn string, found_role string, fault string, role string, text string, cost long"
REPORT = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _frames(rows: Iterable[tuple], schema: str, text_at: int) -> Iterator[pd.DataFrame]:
    """The rows in tables of bounded length and text."""
    names = [c.split()[0] for c in schema.split(", ")]
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at] or "")
        if len(held) >= BATCH_ROWS or chars >= HELD_CHARS:
            yield pd.DataFrame(held, columns=names)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def _rows(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of all tables; missing values are None."""
    for frame in frames:
        yield from zip(*(frame[c].astype(object).where(frame[c].notna(), None).tolist() for c in frame.columns))


def _repair(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    steps = Steps()

    def rows() -> Iterator[tuple]:
        current, messages = None, None
        for conversation, *message in _rows(frames):
            if messages is not None and conversation != current:
                yield from edited(current, messages, steps)
                messages = None
            if messages is None:
                current, messages = conversation, LongList(HELD_CHARS)
            messages.append(tuple(message), 100 + len(message[2]))
        if messages is not None:
            yield from edited(current, messages, steps)

    return _frames(rows(), EDITS, 7)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The cheapest edits that bring each conversation in order, one row for each edit.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Messages go by turn,
    missing turns first, then by role and text; a missing role or text counts as one
    space. A message's ``fault`` is ``blank``, else ``duplicate`` if an earlier one has its
    role and text, else ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``. Blank and
    repeated messages are deleted. Of equally cheap edits, the first by their initials
    are taken.

    ``role`` and ``text`` are the repaired message's, null if it is deleted; ``found_role``
    is what it had. A conversation's edits follow each other, by ``step``. Other columns
    are left out; messages without a conversation's id form one conversation.
    """
    types = dict(messages.dtypes)
    space = F.lit(" ")
    whole = messages.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # One shuffle serves both orders: by content to find repeats, then by turn.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = whole.repartition("conv_id").withColumn("occurrence", F.row_number().over(alike))
    visible = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("occurrence") > 1, "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")
    )
    ordered = numbered.sortWithinPartitions("conv_id", "turn", "role", "text", "occurrence").select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", fault.alias("fault")
    )
    edits = ordered.mapInPandas(_repair, EDITS)
    return edits.withColumns({name: F.col(name).cast(types[name]) for name in ("conv_id", "turn")})


class Report:
    """What was found in one conversation and done to it."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.illegal, self.cost, self.last_role = 0, 0, None
        self.audit, self.repaired, self.begun = bytearray(), hashlib.sha256(), False

    def add(self, edit, turn, found_role, fault, role, text, cost) -> None:
        self.audit += edit[0].upper().encode()
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "insert":
            if self.last_role is not None:
                self.illegal += self.last_role[:1] + found_role[:1] not in ("su", "ua", "au")
            self.last_role = found_role
            if turn is not None and turn != self.last_turn:
                self.turns, self.last_turn = self.turns + 1, turn
                self.first_turn = turn if self.first_turn is None else self.first_turn
        if edit != "delete":
            self.repaired.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.begun = True

    def row(self, conversation) -> tuple:
        gaps = int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0
        return conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.repaired.hexdigest()


def _report(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        current, report = None, None
        for conversation, *edit in _rows(frames):
            if report is None or conversation != current:
                if report is not None:
                    yield report.row(current)
                current, report = conversation, Report()
            report.add(*edit)
        if report is not None:
            yield report.row(current)

    return _frames(rows(), REPORT, 7)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose rows must not have been shuffled since.

    ``gaps`` counts the whole numbers missing between its turns, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` the neighbours whose roles don't follow each other.
    ``audit`` has the edits' initials in order, ``cost`` what they cost together, and
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    """
    kind = dict(edits.dtypes)["conv_id"]
    rows = edits.select(
        F.col("conv_id").cast("string"), "edit", F.col("turn").cast("string"), "found_role", "fault", "role", "text", "cost"
    )
    return rows.mapInPandas(_report, REPORT).withColumn("conv_id", F.col("conv_id").cast(kind))
