"""Cheapest repair of broken conversations.

A good conversation is empty, or has turns of user and assistant in alternation, with a
system turn before them or not. A Viterbi search over the turns finds the cheapest edits:
keep a turn, give it the other role, delete it, or insert an empty one. For every role that
may have been written last it keeps one survivor, the best edits so far. Survivors share
their early steps in a tree of back pointers; a step that only one branch still uses is
decided and leaves the tree, so memory holds the open end of a conversation and no texts.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradelens.llm.tables import record_batches

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
SPACE = " \t\n\x0b\f\r"

# What was written last, with what each run of inserted turns makes of it.
INSERTS = {
    "": {"": "", "u": "I", "a": "II"},
    "s": {"s": "", "u": "I", "a": "II"},
    "u": {"u": "", "a": "I"},
    "a": {"a": "", "u": "I"},
}
FOLLOWS = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
# From any survivor, what another can still become costs at most this much: an inserted turn and a deleted one.
REACH = INSERT + DELETE


def _moves(initial: str, fault: str | None) -> list[tuple[str, str, str, int]]:
    """Every way to treat a turn: what was written last before and after, the edits and their cost."""
    moves = []
    for before, inserted in INSERTS.items():
        for last, edits in inserted.items():
            cost = INSERT * len(edits)
            moves.append((before, last, edits + "D", cost + DELETE))
            if fault not in (BLANK, DUPLICATE):
                cost += CUT_SHORT if fault == TRUNCATED else 0
                moves += [(before, new, edits + "K", cost) for new in FOLLOWS if new == initial and last in FOLLOWS[new]]
                moves += [(before, new, edits + "R", cost + REROLE) for new in "ua" if last in FOLLOWS[new]]
    return moves


class _Step:
    """The edits of one turn, after those of an earlier step; ``uses`` counts the steps and survivors behind it."""

    __slots__ = ("before", "edits", "uses", "rivals")

    def __init__(self, before: _Step | None, edits: str, rivals: list[_Step]) -> None:
        self.before, self.edits, self.rivals, self.uses = before, edits, rivals, 0
        if before:
            before.uses += 1
        rivals.append(self)


def _drop_unused(step: _Step | None) -> None:
    while step and not step.uses:
        step.rivals.remove(step)
        step = step.before
        if step:
            step.uses -= 1


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> Iterator[str]:
    """Edits for each turn, given by role initial and fault, as soon as they are decided.

    Each turn gets K (keep), R (other role) or D (delete), behind an I for every turn inserted
    before it; the last one also has those inserted after it. Of equally cheap edits the first in
    ASCII order win. Two survivors differ at some turn in the past, and that order never changes:
    a rank among survivors replaces comparing their edits from the start.
    """
    known: dict[tuple[str, str | None], list[tuple[str, str, str, int]]] = {}
    survivors: dict[str, tuple[int, int, _Step | None]] = {"": (0, 0, None)}  # cost, rank, last step
    open_turns: deque[list[_Step]] = deque()  # the steps still in use, for each undecided turn
    for key in turns:
        if key not in known:
            known[key] = _moves(*key)
        best: dict[str, tuple[int, int, str, str]] = {}
        for before, last, edits, cost in known[key]:
            if before in survivors:
                so_far, rank, _ = survivors[before]
                found = (so_far + cost, rank, edits, before)
                if last not in best or found < best[last]:
                    best[last] = found
        bound = min(cost for cost, *_ in best.values()) + REACH
        order = sorted((rank, edits, last) for last, (cost, rank, edits, _) in best.items() if cost <= bound)
        rivals: list[_Step] = []
        ahead = {last: (best[last][0], place, _Step(survivors[best[last][3]][2], edits, rivals)) for place, (_, edits, last) in enumerate(order)}
        for *_, step in ahead.values():
            step.uses += 1
        for *_, step in survivors.values():
            if step:
                step.uses -= 1
                _drop_unused(step)
        survivors = ahead
        open_turns.append(rivals)
        while len(open_turns) > 1 and len(open_turns[0]) == 1:
            decided = open_turns.popleft()[0]
            yield decided.edits
            for later in open_turns[0]:
                later.before = None
    if open_turns:
        ends = ((cost + INSERT * len(INSERTS[last][end]), rank, INSERTS[last][end], step)
                for last, (cost, rank, step) in survivors.items() for end in ("", "a") if end in INSERTS[last])
        *_, inserted, step = min(ends, key=itemgetter(0, 1, 2))
        path = []
        while step:
            path.append(step.edits)
            step = step.before
        path[0] += inserted
        yield from reversed(path)


EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("mark", pa.string()), ("copy", pa.int32()),
                   ("fault", pa.string()), ("edits", pa.string())])
LOG = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("fault", pa.string()), ("edit", pa.string()), ("found_role", pa.string()),
                 ("role", pa.string()), ("text", pa.string())])


def _rows(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in schema.names))


def _decided(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The marked turns with their edits; undecided ones wait without their texts."""
    for _, turns in groupby(_rows(batches, EDITS), key=itemgetter(0)):
        waiting: deque[tuple] = deque()

        def described() -> Iterator[tuple[str, str | None]]:
            for turn in turns:
                waiting.append(turn)
                yield turn[2][:1], turn[5]

        for edits in cheapest_edits(described()):
            yield *waiting.popleft()[:-1], edits


def _applied(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The edit log, from each turn's edits and its text, which follows them."""
    for conv_id, turns in groupby(_rows(batches, pa.schema([*EDITS, ("text", pa.string())])), key=itemgetter(0)):
        last, planned = "", deque()
        for _, turn, role, _, _, fault, edits, text in turns:
            if edits:
                planned.append((fault, edits))
                continue
            fault, edits = planned.popleft()
            for edit in edits:
                expected = "assistant" if last == "u" else "user"
                if edit == "I":
                    yield conv_id, None, None, edit, None, expected, ""
                elif edit == "D":
                    yield conv_id, turn, fault, edit, role, None, None
                    continue
                else:
                    yield conv_id, turn, fault, edit, role, role if edit == "K" else expected, text
                last = (role if edit == "K" else expected)[:1]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation, one row per edit.

    ``turns`` has ``conv_id``, ``turn`` (long), ``role`` and ``text``; other columns are left out. A
    turn may have a ``fault``: ``blank`` without text, ``duplicate`` if an earlier turn of the
    conversation has its role and text, or ``truncated`` if its text does not end with ``.``, ``!`` or
    ``?``. Blank and duplicate turns are deleted. Otherwise deleting costs 4, a new role 3, an
    inserted empty turn 3 and leaving a truncated text 3; keeping a turn is free.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted), ``found_role`` the role before,
    and ``role`` and ``text`` are the repaired turn, null if deleted. Of equally cheap repairs the one
    whose edits come first in ASCII order is taken. The rows of a conversation stand together in one
    partition, in order.

    Turns are taken in order of ``turn``, nulls first, ties by role and a checksum of the text. Null roles
    and texts count as empty, a null ``conv_id`` as a conversation of its own. The search sees only
    roles, faults and checksums; texts are shuffled once, to meet their edits.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    marked = turns.select("conv_id", "turn", role.alias("role"), F.md5(text.cast("binary")).alias("mark"), text.alias("text"))
    end = F.rtrim("text", F.lit(SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy("turn"))
    own = F.when(end == "", BLANK).when(~F.substring(end, -1, 1).isin(*".!?"), TRUNCATED)
    found = marked.select("conv_id", "turn", "role", "mark", own.alias("own")).repartition("conv_id").withColumn("copy", copy)
    fault = F.when((F.col("copy") > 1) & ~F.col("own").eqNullSafe(BLANK), DUPLICATE).otherwise(F.col("own"))
    found = found.select("conv_id", "turn", "role", "mark", "copy", fault.alias("fault"), F.lit(None).cast("string").alias("edits"))
    edits = found.sortWithinPartitions("conv_id", "turn", "role", "mark", "copy").mapInArrow(
        lambda batches: record_batches(_decided(batches), EDITS), from_arrow_schema(EDITS))
    both = edits.unionByName(marked, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "mark", F.col("edits").isNull(), "copy")
    return both.mapInArrow(lambda batches: record_batches(_applied(batches), LOG), from_arrow_schema(LOG))


REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summed_up(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, log in groupby(_rows(batches, LOG), key=itemgetter(0)):
        faults, digest, audit = {None: 0, BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, hashlib.sha256(), []
        low = high = before = None
        distinct = illegal = cost = written = 0
        for _, turn, fault, edit, found_role, role, text in log:
            audit.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_SHORT if fault == TRUNCATED and edit != "D" else 0)
            if edit != "I":
                faults[fault] += 1
                illegal += before is not None and before + found_role[:1] not in ("su", "ua", "au")
                before = found_role[:1]
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
            if edit != "D":
                digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                written += 1
        gaps = high - low + 1 - distinct if distinct else 0
        yield (conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit), digest.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits, their cost and a checksum of the repaired turns for each of ``conversations``.

    ``gaps`` counts turn numbers missing between the lowest and the highest, ``illegal`` the
    neighbours whose roles can't follow each other. ``conversations`` names the conversations to
    report on by ``conv_id``; one without turns has zeros and no edits.
    """
    report = repair_conversations(turns).mapInArrow(lambda batches: record_batches(_summed_up(batches), REPORT), from_arrow_schema(REPORT))
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()
    joined = wanted.join(report, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
    counts = [F.coalesce(field.name, F.lit(0)).cast("long").alias(field.name) for field in REPORT if field.name != "conv_id" and field.type == pa.int64()]
    return joined.select(F.col("wanted").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
