"""Repair the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by one or more pairs of
a user and an assistant turn. Turns can be kept, deleted, given the other speaker's role, or
inserted, at a cost each. The cheapest edits are a shortest path over the turns. Each path is one
whole number: its high digits are the cost, its low digits the letters of its edits from left to
right, with zeros behind the last. The smaller number is the better path, so ties need no rule of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridcast.session import ship_package

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order of their letters
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1  # more for a turn that stays although its text breaks off
_LETTERS = {letter: k for k, letter in enumerate("DIKR", 1)}
_BITS = 3
# What may follow each state; the states are the initial of the last role, empty at the start.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_DETOUR = 5  # no state is worth more than this over another: two edits lead from one to the other
_BLANKS = " \t\n\v\f\r"


def _spoken_next(state: str) -> str:
    return _FOLLOWS[state][-1]


@dataclass
class Turn:
    turn: int | None
    role: str
    text: str
    fault: str | None


@dataclass
class Edit:
    """One edit, the turn it was made to (none if inserted) and the role it ends with."""

    letter: str
    turn: Turn | None
    role: str | None


@dataclass
class Repair:
    """Finds the cheapest edits of one conversation while its turns come in.

    Edits that all paths still open have in common are settled and given out, so what is held
    does not grow with the conversation.
    """

    width: int = 96  # letters that the low digits hold
    paths: dict[str, tuple[int, int]] = field(default_factory=lambda: {"": (0, 0)})
    waiting: list[Turn] = field(default_factory=list)
    at: str = ""  # state after the settled edits

    def _edited(self, path: tuple[int, int], letter: str, more: int = 0) -> tuple[int, int]:
        weight, n = path
        return (weight + ((COST[letter] + more) << self.width * _BITS)
                + (_LETTERS[letter] << (self.width - n - 1) * _BITS), n + 1)

    def _insert(self) -> None:
        """Paths that go on with one or two inserted turns."""
        made = self.paths
        for _ in range(2):
            made = _least((_spoken_next(s), self._edited(p, INSERT)) for s, p in made.items())
            self.paths = _least([*self.paths.items(), *made.items()])

    def _steps(self, turn: Turn) -> Iterator[tuple[str, tuple[int, int]]]:
        more = CUT_OFF if turn.fault == "truncated" else 0
        for state, path in self.paths.items():
            yield state, self._edited(path, DELETE)
            if turn.fault not in ("blank", "duplicate"):
                if (first := turn.role[:1]) and first in _FOLLOWS[state]:
                    yield first, self._edited(path, KEEP, more)
                yield _spoken_next(state), self._edited(path, REROLE, more)

    def add(self, turn: Turn) -> list[Edit]:
        """Take the next turn; returns edits that are now certain."""
        settled = []
        if max(n for _, n in self.paths.values()) + 5 > self.width:
            settled = self._settle(self.paths)
        self.waiting.append(turn)
        self._insert()
        self.paths = _least(self._steps(turn))
        most = min(self.paths.values())[0] + (_DETOUR + 1 << self.width * _BITS)
        self.paths = {s: p for s, p in self.paths.items() if p[0] < most}
        return settled

    def finish(self) -> list[Edit]:
        """The remaining edits of the best whole conversation."""
        self._insert()
        best = min(p for s, p in self.paths.items() if s in ("", "a"))
        return self._settle({"a": best})

    def _settle(self, paths: dict[str, tuple[int, int]]) -> list[Edit]:
        """Give out the letters that ``paths`` share; if there is none, make room for more."""
        size = self.width * _BITS
        low = [(w & (1 << size) - 1, n) for w, n in paths.values()]
        differ = max(d ^ low[0][0] for d, _ in low)
        shared = min([(size - differ.bit_length()) // _BITS, *[n for _, n in low]])
        digits, width = low[0][0], self.width if shared else 2 * self.width
        edits = [self._apply("DIKR"[(digits >> (self.width - k - 1) * _BITS & 7) - 1])
                 for k in range(shared)]
        least = min(w for w, _ in paths.values()) >> size
        moved = (width - self.width + shared) * _BITS
        self.paths = {
            s: (((w >> size) - least << width * _BITS)
                + ((w & (1 << size) - 1) << moved & (1 << width * _BITS) - 1), n - shared)
            for s, (w, n) in paths.items()}
        self.width = width
        return edits

    def _apply(self, letter: str) -> Edit:
        turn = None if letter == INSERT else self.waiting.pop(0)
        if letter == DELETE:
            return Edit(letter, turn, None)
        self.at = turn.role[:1] if letter == KEEP else _spoken_next(self.at)
        return Edit(letter, turn, turn.role if letter == KEEP else _NAMES[self.at])


def _least(paths) -> dict[str, tuple[int, int]]:
    """The smallest number of each state."""
    found: dict[str, tuple[int, int]] = {}
    for state, path in paths:
        if state not in found or path < found[state]:
            found[state] = path
    return found


def _fault(text: str, seen: bool) -> str | None:
    last = text.rstrip(_BLANKS)[-1:]
    if not last:
        return "blank"
    return "duplicate" if seen else None if last in ".!?" else "truncated"


EDITS_DDL = ("edit string, fault string, turn bigint, old_role string, role string, text string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` well-formed, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns
    are taken by ``turn`` (nulls first), then role and text. Null roles and texts count as empty;
    rows without ``conv_id`` form one conversation. A turn's ``fault`` is the first that holds:
    ``blank``, ``duplicate`` (role and text came before in the conversation) or ``truncated`` (its
    text doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted.

    One row for each edit: ``conv_id``, ``edit`` (D, I, K or R for delete, insert, keep and change
    role), ``fault``, ``turn``, ``old_role``, and the ``role`` and ``text`` that the turn has
    afterwards, both null if deleted. The rows of a conversation lie together and in order.

    A conversation is read as a sorted stream, never held as a whole.
    """
    ship_package(turns.sparkSession)
    columns = [F.col("conv_id"), F.col("turn").cast("bigint"),
               *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]]
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = (turns.select(*columns).repartition("conv_id")
            .withColumn("seen", F.row_number().over(earlier) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))
    schema = StructType([StructField("conv_id", rows.schema["conv_id"].dataType),
                         *StructType.fromDDL(EDITS_DDL).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, repair = None, None
        for batch in batches:
            kind, found = batch.schema.field("conv_id").type, []
            for conv, number, role, text, seen in zip(*[c.to_pylist() for c in batch.columns],
                                                      strict=True):
                if repair is None or conv != now:
                    if repair:
                        found += [(now, e) for e in repair.finish()]
                    now, repair = conv, Repair()
                turn = Turn(number, role, text, _fault(text, seen))
                found += [(now, e) for e in repair.add(turn)]
            yield _edit_rows(found, kind)
        if repair:
            yield _edit_rows([(now, e) for e in repair.finish()], kind)

    def _edit_rows(found: list[tuple[object, Edit]], kind: pa.DataType) -> pa.RecordBatch:
        ids, edits = [c for c, _ in found], [e for _, e in found]
        old = [e.turn for e in edits]
        text = [None if e.role is None else e.turn.text if e.turn else "" for e in edits]
        values = [[e.letter for e in edits], [t and t.fault for t in old],
                  [t and t.turn for t in old], [t and t.role for t in old],
                  [e.role for e in edits], text]
        kinds = [pa.string(), pa.string(), pa.int64(), *[pa.string()] * 3]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), *map(pa.array, values, kinds)], names=schema.names)

    return rows.mapInArrow(run, schema)


SUMMARY_DDL = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
               "cost bigint, audit string, repaired_sha256 string")


class _Summary:
    """Counts over the edits of one conversation, and a digest of what it is afterwards."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.distinct = self.illegal = self.cost = 0
        self.letters: list[str] = []
        self.digest, self.begun = sha256(), False

    def add(self, edit: str, fault: str | None, turn: int | None, old: str | None,
            role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += COST[edit] + (CUT_OFF if fault == "truncated" and edit != DELETE else 0)
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if self.role is not None:
                self.illegal += self.role[:1] + old[:1] not in ("su", "ua", "au")
            self.role = old
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
        if role is not None:
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.distinct
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters),
                self.digest.hexdigest())


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repaired_turns`, whose order it relies on.

    ``gaps`` counts turn numbers that are missing between the first and the last. ``blank``,
    ``duplicate`` and ``truncated`` count faulty turns, and ``illegal`` neighbours whose roles
    may not follow each other. ``cost`` is that of all edits and ``audit`` their letters.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(SUMMARY_DDL).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, summary = None, None
        for batch in batches:
            kind, found = batch.schema.field("conv_id").type, []
            for conv, *edit in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if summary is None or conv != now:
                    if summary:
                        found.append((now, *summary.row()))
                    now, summary = conv, _Summary()
                summary.add(*edit)
            if found:
                yield _rows(found, kind)
        if summary:
            yield _rows([(now, *summary.row())], kind)

    def _rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays(
            list(map(pa.array, zip(*found, strict=True), kinds)), names=schema.names)

    return edits.mapInArrow(run, schema)
