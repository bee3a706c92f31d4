"""Repair of damaged conversations: the cheapest edits after which the roles alternate again.

A conversation is well formed if an optional system turn is followed by pairs of a user's and an
assistant's turn, or if it is empty. Its turns may be kept, given another role or deleted, and empty
turns may be inserted. The states of a repair (turns read, last role written) form a lattice whose
edges are these edits. A bidirectional Dijkstra search finds the cheapest way through it; of equally
cheap ways, the one with the least string of edits is taken.

Turns are sorted over the whole cluster, so a conversation may reach over any number of tasks. One
that lies in a single piece of a bounded size is repaired at once. Of the others, only one letter per
turn comes together for the search, and the pieces are then repaired each by itself.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.staging import staged

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; the last one is for leaving a truncated turn in
PIECE_TURNS, PIECE_CHARS = 10_000, 8_000_000  # of one conversation, held by a task at a time

_SPACES = " \t\n\x0b\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # the last role written
_WRITES = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEEPS = {(_START, "s"): _SYSTEM} | {(state, "ua"[to == _ASSISTANT]): to for state, to in _WRITES.items()}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_FAR = 1 << 60


def _edits(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: the edit's letter, its cost and the state after it."""
    yield "D", DELETE, state
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if (state, initial) in _KEEPS:
            yield "K", extra, _KEEPS[state, initial]
        yield "R", RELABEL + extra, _WRITES[state]


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest repair, by bidirectional search.

    ``initials`` has the first letter of each turn's role, ``faults`` one of ``b`` (blank), ``d``
    (duplicate), ``t`` (truncated) and ``.``. Letters: Keep, Relabel, Delete, Insert.
    """
    turns = len(initials)
    ahead, behind = (array("q", [_FAR]) * (4 * turns + 4) for _ in range(2))  # costs from the start, to the end

    def onwards(at: int) -> Iterator[tuple[str, int, int]]:
        turn, state = divmod(at, 4)
        if turn < turns:
            for letter, cost, to in _edits(state, initials[turn], faults[turn]):
                yield letter, cost, 4 * turn + 4 + to
        yield "I", INSERT, 4 * turn + _WRITES[state]

    def backwards(at: int) -> Iterator[tuple[int, int]]:
        turn, state = divmod(at, 4)
        for before in range(4):
            if turn:
                for _, cost, to in _edits(before, initials[turn - 1], faults[turn - 1]):
                    if to == state:
                        yield cost, 4 * turn - 4 + before
            if _WRITES[before] == state:
                yield INSERT, 4 * turn + before

    ends = [4 * turns + _START, 4 * turns + _ASSISTANT]
    ahead[_START] = behind[ends[0]] = behind[ends[1]] = 0
    best = 0 if not turns else _FAR
    from_start, from_end = [(0, _START)], [(0, -end) for end in ends]
    heapq.heapify(from_end)
    settled = []
    # Both heaps take the turn nearer to their own side first, so edits without a cost keep their order.
    while from_start and from_end and from_start[0][0] + from_end[0][0] <= best:
        if from_start[0][0] <= from_end[0][0]:
            spent, at = heapq.heappop(from_start)
            if spent > ahead[at]:
                continue
            settled.append(at)
            for _, cost, to in onwards(at):
                if spent + cost < ahead[to]:
                    ahead[to] = spent + cost
                    heapq.heappush(from_start, (spent + cost, to))
                best = min(best, spent + cost + behind[to])
        else:
            spent, at = heapq.heappop(from_end)
            at = -at
            if spent > behind[at]:
                continue
            for cost, to in backwards(at):
                if spent + cost < behind[to]:
                    behind[to] = spent + cost
                    heapq.heappush(from_end, (spent + cost, -to))
                best = min(best, spent + cost + ahead[to])
    # From all places where the searches met, carry the costs to the end back to the start.
    for at in reversed(settled):
        behind[at] = min(behind[at], min(cost + behind[to] for _, cost, to in onwards(at)))
    audit, at, spent = [], _START, 0
    while at not in ends:
        letter, cost, at = min(step for step in onwards(at) if spent + step[1] + behind[step[2]] == best)
        spent += cost
        audit.append(letter)
    return best, "".join(audit)


_edits_of_short = lru_cache(maxsize=100_000)(cheapest_edits)


def _search(initials: str, faults: str) -> tuple[int, str]:
    return (_edits_of_short if len(initials) <= 64 else cheapest_edits)(initials, faults)


def apply_edits(roles: list[str], texts: list[str], audit: str, state: int = _START) -> tuple[list[dict], int]:
    """The turns after the edits, and the state that they end in."""
    out, turn = [], 0
    for letter in audit:
        if letter == "K":
            state = _KEEPS[state, roles[turn][:1]]
            out.append({"role": roles[turn], "text": texts[turn]})
        elif letter != "D":
            state = _WRITES[state]
            out.append({"role": _ROLES[state], "text": texts[turn] if letter == "R" else ""})
        turn += letter != "I"
    return out, state


def _fault(text: str) -> str:
    text = text.rstrip(_SPACES)
    return "b" if not text else "." if text[-1] in ".!?" else "t"


def _digest(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


def _illegal(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


_TURN_LIST = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SUMMARY = {name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string()}
_SUMMARY_DDL = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_TURNS_DDL = "turns array<struct<role: string, text: string>>"


def _summary(initials: str, faults: str, turns: list[int]) -> dict:
    """``turns`` holds the least and the greatest turn number and how many there are."""
    cost, audit = _search(initials, faults)
    return {
        "gaps": turns[1] - turns[0] + 1 - turns[2] if turns else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": _illegal(initials), "cost": cost, "audit": audit,
    }


def _turn_span(numbers: list[int | None]) -> list[int]:
    known = {n for n in numbers if n is not None}
    return [min(known), max(known), len(known)] if known else []


_PIECE = pa.schema(
    {"conv_id": pa.int64(), "piece": pa.int64()} | _SUMMARY | {
        "turns": _TURN_LIST, "initials": pa.string(), "faults": pa.string(),
        "digests": pa.list_(pa.binary()), "span": pa.list_(pa.int64()),
    }
)
_PIECE_DDL = (
    f"conv_id bigint, piece bigint, {_SUMMARY_DDL}, {_TURNS_DDL}, initials string, faults string,"
    " digests array<binary>, span array<bigint>"
)


def _cut(batches: Iterator[pa.RecordBatch], piece_turns: int, piece_chars: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns as pieces of one conversation; whole conversations are repaired already.

    A task can't tell whether its first and last conversation go on in another task.
    """
    piece = TaskContext.get().partitionId() << 33

    def packed(conv_id, numbers, roles, texts, whole) -> dict:
        nonlocal piece
        piece += 1
        initials = "".join(r[:1] or "-" for r in roles)
        faults, digests = [_fault(t) for t in texts], [_digest(r, t) for r, t in zip(roles, texts)]
        row = {"conv_id": conv_id, "piece": piece}
        if not whole:
            return row | {
                "turns": [{"role": r, "text": t} for r, t in zip(roles, texts)],
                "initials": initials, "faults": "".join(faults), "digests": digests, "span": _turn_span(numbers),
            }
        seen = set()
        for i, digest in enumerate(digests):
            if digest in seen and faults[i] != "b":
                faults[i] = "d"
            seen.add(digest)
        row |= _summary(initials, "".join(faults), _turn_span(numbers))
        return row | {"turns": apply_edits(roles, texts, row["audit"])[0]}

    conv_id, numbers, roles, texts, chars, whole, any_turn = None, [], [], [], 0, False, False
    for batch in batches:
        out = []
        for conv, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if any_turn and (conv != conv_id or len(texts) >= piece_turns or chars >= piece_chars):
                out.append(packed(conv_id, numbers, roles, texts, whole and conv != conv_id))
                whole, numbers, roles, texts, chars = conv != conv_id, [], [], [], 0
            any_turn, conv_id = True, conv
            numbers.append(number)
            roles.append(role)
            texts.append(text)
            chars += len(text)
        yield pa.RecordBatch.from_pylist(out, schema=_PIECE)
    if any_turn:
        yield pa.RecordBatch.from_pylist([packed(conv_id, numbers, roles, texts, False)], schema=_PIECE)


def _search_pieces(table: pa.Table) -> pa.Table:
    """The edits of one conversation, dealt to its pieces; ``first`` has the turns seen for the first time."""
    rows = sorted(table.to_pylist(), key=lambda r: r["piece"])
    faults, span = [], []
    for r in rows:
        first = set(r["first"] or ())
        faults.append("".join(f if f == "b" or i in first else "d" for i, f in enumerate(r["faults"])))
        if r["span"]:
            low, high, known = r["span"]
            span = [span[0], high, span[2] + known - (low == span[1])] if span else r["span"]
    initials = "".join(r["initials"] for r in rows)
    summary = _summary(initials, "".join(faults), span)
    audit, at, turn, state, out = summary["audit"], 0, 0, _START, []
    for part, r in enumerate(rows):
        begin, entered, last = at, state, turn + len(r["initials"])
        while at < len(audit) and (turn < last or part == len(rows) - 1):
            if audit[at] == "K":
                state = _KEEPS[state, initials[turn]]
            elif audit[at] != "D":
                state = _WRITES[state]
            turn += audit[at] != "I"
            at += 1
        dealt = {"piece": r["piece"], "part": part, "parts": len(rows), "state": entered, "edits": audit[begin:at]}
        out.append(dealt | (summary if part == 0 else {}))
    return pa.Table.from_pylist(out, schema=_DEALT)


_DEALT = pa.schema(
    {"piece": pa.int64(), "part": pa.int64(), "parts": pa.int64(), "state": pa.int64(), "edits": pa.string()} | _SUMMARY
)
_DEALT_DDL = f"piece bigint, part bigint, parts bigint, state bigint, edits string, {_SUMMARY_DDL}"


def _edited(turns: pa.Array, edits: pa.Array, state: pa.Array) -> pa.Array:
    out = []
    for piece, audit, entered in zip(turns.to_pylist(), edits.to_pylist(), state.to_pylist()):
        out.append(apply_edits([t["role"] for t in piece], [t["text"] for t in piece], audit, entered)[0])
    return pa.array(out, _TURN_LIST)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Repair the conversations in ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns are taken by number, NULL first; those with one number by role, then text. A NULL role or
    text counts as one space, and rows without a ``conv_id`` form a conversation of their own. Blank
    turns and repeats of an earlier role and text are deleted.

    Returns ``conv_id``, ``part`` and ``parts``, what was found (``gaps`` in the numbers, ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` turns), ``cost`` and ``audit`` of the repair, and the
    repaired ``turns``. Nearly all conversations have one part. Those in several have a row for each,
    and what was found stands in part 0 alone.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    # The start of the text parts turns that share a number without sending whole texts to the driver.
    ordered = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    pieces = staged(ordered.mapInArrow(lambda b: _cut(b, piece_turns, piece_chars), _PIECE_DDL), "conversations")
    summary = list(_SUMMARY)
    whole = pieces.where("audit IS NOT NULL").select(
        "conv_id", F.lit(0).cast("bigint").alias("part"), F.lit(1).cast("bigint").alias("parts"), *summary, "turns"
    )
    cut = pieces.where("audit IS NULL")
    first = (
        cut.select("conv_id", "piece", F.posexplode("digests").alias("at", "digest"))
        .groupBy("conv_id", "digest").agg(F.min(F.struct("piece", "at")).alias("first"))
        .groupBy("first.piece").agg(F.collect_list("first.at").alias("first"))
    )
    dealt = (
        cut.select("conv_id", "piece", "initials", "faults", "span").join(first, "piece", "left")
        .groupBy("conv_id").applyInArrow(_search_pieces, _DEALT_DDL)
    )
    edited = F.arrow_udf(_edited, "array<struct<role: string, text: string>>")
    parted = cut.select("conv_id", "piece", "turns").join(dealt, "piece").select(
        "conv_id", "part", "parts", *summary, edited("turns", "edits", "state").alias("turns")
    )
    return whole.unionByName(parted)


_DIGEST = pa.schema({"conv_id": pa.int64()} | _SUMMARY | {"repaired_sha256": pa.string()})


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its lines in the order of their parts; only one part is held at a time."""
    row, running, empty = None, None, True
    for batch in batches:
        out = []
        for part in batch.to_pylist():
            if part["part"] == 0:
                if row is not None:
                    out.append(row | {"repaired_sha256": running.hexdigest()})
                row, running, empty = {k: part[k] for k in ("conv_id", *_SUMMARY)}, hashlib.sha256(), True
            if part["lines"] is not None:
                running.update((b"" if empty else b"\n") + part["lines"].encode())
                empty = False
        yield pa.RecordBatch.from_pylist(out, schema=_DIGEST)
    if row is not None:
        yield pa.RecordBatch.from_pylist([row | {"repaired_sha256": running.hexdigest()}], schema=_DIGEST)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: what was found, the edits and a hash of the repaired text.

    The repaired text has a line ``role:text`` for each turn. Conversations without turns get an empty repair.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = repair_conversations(turns)
    columns = ["conv_id", *_SUMMARY]
    whole = repaired.where("parts = 1").select(*columns, F.sha2(lines, 256).alias("repaired_sha256"))
    parted = (
        repaired.where("parts > 1")
        .select(*columns, "part", F.when(F.size("turns") > 0, lines).alias("lines"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_parts, f"conv_id bigint, {_SUMMARY_DDL}, repaired_sha256 string")
    )
    found = whole.unionByName(parted).withColumnRenamed("conv_id", "found")
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    empty = {name: F.lit("") if name == "audit" else F.lit(0).cast("bigint") for name in _SUMMARY}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").select(
        "conv_id", *[F.coalesce(name, value).alias(name) for name, value in empty.items()],
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
