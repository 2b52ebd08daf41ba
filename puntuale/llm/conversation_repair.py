"""Repair of conversations whose turns are missing, blank, repeated, cut off or under a wrong role.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each edit of a turn has a cost, and the states of a
conversation (turns read so far, role expected next) with the edits between
them form a lattice. Dijkstra's search runs over it from both ends. When the
two fronts have met, the search goes on until no crossing of the same cost is
open; of the cheapest repairs, the one with the least sequence of edit initials
is taken.

Each conversation passes its task twice, first as one code per turn and then
with its texts. So a task holds about a hundred bytes per turn of one
conversation, however long the texts are.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
WHITE = r"\x20\x09-\x0D"
#: Edits that leave nothing of a turn, or add one.
DELETE, INSERT, KEEP, RELABEL = "D", "I", "K", "R"
#: What the repaired turns so far end with; a repair may end at NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
#: Code of a turn that has to go; other turns have the initial of their role, in upper case if cut off.
UNUSABLE = "-"
REPAIRED = ("conv_id long, step int, edit string, turn long, old_role string, role string, text string, "
            "fault string, cost int")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def after(state: int) -> int:
    """State after the user or assistant turn that may follow ``state``."""
    return ASSISTANT if state == USER else USER


def before(state: int) -> tuple[int, ...]:
    """States that a user or assistant turn can lead from to ``state``."""
    return {USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}.get(state, ())


def edits_of(code: str, state: int, following: int) -> Iterator[tuple[str, int]]:
    """Edits (initial, cost) of a turn that lead from one state to the other."""
    if state == following:
        yield DELETE, DELETE_COST
    if code == UNUSABLE:
        return
    extra = TRUNCATED_COST if code.isupper() else 0
    role = code.lower()
    if following == after(state):
        yield RELABEL, RELABEL_COST + extra
        if role == {USER: "u", ASSISTANT: "a"}[following]:
            yield KEEP, extra
    elif role == "s" and state == NOTHING and following == SYSTEM:
        yield KEEP, extra


def onward(codes: str, place: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edits (initial, cost, next place) that lead away from a place of the lattice."""
    read, state = place
    yield INSERT, INSERT_COST, (read, after(state))
    if read < len(codes):
        for following in {state, after(state), SYSTEM if state == NOTHING else state}:
            for edit, cost in edits_of(codes[read], state, following):
                yield edit, cost, (read + 1, following)


def backward(codes: str, place: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edits (initial, cost, previous place) that lead to a place of the lattice."""
    read, state = place
    for previous in before(state):
        yield INSERT, INSERT_COST, (read, previous)
    if read:
        for previous in {state, *before(state), NOTHING if state == SYSTEM else state}:
            for edit, cost in edits_of(codes[read - 1], previous, state):
                yield edit, cost, (read - 1, previous)


def cheapest_edits(codes: str) -> str:
    """The least sequence of edit initials among the cheapest repairs of a conversation with these turn codes."""
    start = (0, NOTHING)
    ends = [(len(codes), NOTHING), (len(codes), ASSISTANT)]
    steps = (onward, backward)
    cost = ({start: 0}, dict.fromkeys(ends, 0))
    heaps = ([(0, start)], [(0, end) for end in ends])
    settled: tuple[set, set] = (set(), set())
    best = inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        spent, place = heapq.heappop(heaps[side])
        if place in settled[side]:
            continue
        settled[side].add(place)
        best = min(best, spent + cost[1 - side].get(place, inf))
        for _, price, there in steps[side](codes, place):
            if spent + price < cost[side].get(there, inf):
                cost[side][there] = spent + price
                heapq.heappush(heaps[side], (spent + price, there))

    # Costs from a place to the end: the reverse search knows them behind the crossings; before
    # them, they are found by going back over the cheapest ways.
    rest = dict(cost[1])
    crossings = [place for place in settled[0] if cost[0][place] + rest.get(place, inf) == best or any(
        cost[0][place] + price + rest.get(there, inf) == best for _, price, there in onward(codes, place))]
    reached = set()
    while crossings:
        place = crossings.pop()
        if place not in reached:
            reached.add(place)
            rest[place] = best - cost[0][place]
            crossings.extend(there for _, price, there in backward(codes, place)
                             if there in settled[0] and cost[0][there] + price == cost[0][place])
    audit, place = [], start
    while place not in ends or rest[place]:
        edit, place = min((edit, there) for edit, price, there in onward(codes, place)
                          if price + rest.get(there, inf) == rest[place])
        audit.append(edit)
    return "".join(audit)


@lru_cache(maxsize=1 << 14)
def remembered_edits(codes: str) -> str:
    """As ``cheapest_edits``, for short conversations, many of which are alike."""
    return cheapest_edits(codes)


def has_no_word(text: Column) -> Column:
    return ~text.rlike(f"[^{WHITE}]")


def is_cut_off(text: Column) -> Column:
    """True for texts whose last visible character ends no sentence."""
    return ~text.rlike(rf"[.!?][{WHITE}]*\z")


def turn_digest(role: Column, text: Column) -> Column:
    """Equal for two turns when both their roles and their texts are equal."""
    return F.md5(F.concat_ws(":", F.length(role), role, text))


def in_turn_order(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts as empty ones, and the columns that order them within a conversation.

    Turns with the same number, or none, come by role and text; of the text,
    the first 64 characters and then a digest count.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.substring(text, 1, 64).alias("opening"),
                        turn_digest(role, text).alias("digest"))


ORDER = ("turn", "role", "opening", "digest")


def repair(turns: DataFrame) -> DataFrame:
    """The edits of the cheapest repair of each conversation, in order: its turns and those inserted.

    ``turns`` has ``conv_id, turn, role, text``. ``edit`` is K (kept), R (given
    the ``role`` user or assistant), D (deleted: no ``role``) or I (inserted:
    no ``turn`` and ``old_role``, empty text). ``fault`` is the turn's first of
    blank, duplicate (same role and text as an earlier turn) and truncated.
    Blank and duplicate turns are deleted. Null roles and texts count as empty;
    turns without a number come first; an empty table gives no rows. The rows
    of a conversation follow each other in one partition.
    """
    ordered = in_turn_order(turns)
    codes = ordered.withColumn("text", F.when(has_no_word(F.col("text")), "blank").when(is_cut_off(F.col("text")), "cut"))
    both = codes.withColumn("reading", F.lit(0)).unionByName(ordered.withColumn("reading", F.lit(1)))
    placed = both.repartition("conv_id").sortWithinPartitions("conv_id", "reading", *ORDER)
    names = [part.split()[0] for part in REPAIRED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32()}.get(k, pa.string()))
                            for n, k in (part.split() for part in REPAIRED.split(", "))])
        current: object = run
        codes, faults, seen, audit, step, read, state = [], [], set(), None, 0, 0, NOTHING
        rows: list[tuple] = []

        def insert_turns() -> None:
            nonlocal step, state
            while step < len(audit) and audit[step] == INSERT:
                state = after(state)
                rows.append((current, step, INSERT, None, None, ROLE_OF[state], "", None, INSERT_COST))
                step += 1

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("conv_id", "reading", "turn", "role", "text", "digest")]
            for conv_id, reading, turn, role, text, digest in zip(*columns):
                if conv_id != current:
                    current = conv_id
                    codes, faults, seen, audit, step, read, state = [], [], set(), None, 0, 0, NOTHING
                if reading == 0:
                    fault = "blank" if text == "blank" else "duplicate" if digest in seen else text and "truncated"
                    seen.add(digest)
                    initial = role[:1] if role[:1] in {"s", "u", "a"} else "o"
                    codes.append(UNUSABLE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
                    faults.append(fault)
                    continue
                if audit is None:
                    found = "".join(codes)
                    audit = remembered_edits(found) if len(found) <= 64 else cheapest_edits(found)
                    insert_turns()
                edit, fault = audit[step], faults[read]
                cost = {DELETE: DELETE_COST, KEEP: 0, RELABEL: RELABEL_COST}[edit]
                cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
                new_role = None if edit == DELETE else role
                if edit != DELETE:
                    state = SYSTEM if edit == KEEP and role[:1] == "s" else after(state)
                    new_role = role if edit == KEEP else ROLE_OF[state]
                rows.append((current, step, edit, turn, role, new_role, text, fault, cost))
                step, read = step + 1, read + 1
                insert_turns()
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names)
                rows = []

    return placed.mapInArrow(run, REPAIRED)


def summarise(repairs: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and its repair: one row per conversation of ``repair``'s result.

    ``gaps`` are turn numbers missing between the first and the last one;
    ``illegal`` counts neighbouring turns, before the repair, whose roles may not
    follow each other; ``audit`` has the initials of the edits;
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text``
    lines. The rows are read as ``repair`` leaves them, without another shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SUMMARY.split(", ")]
        done: list[tuple] = []
        open_row: dict | None = None

        def close() -> None:
            turns = open_row["span"]
            gaps = turns[1] - turns[0] + 1 - open_row["numbers"] if turns else 0
            counts = open_row["faults"]
            done.append((open_row["conv_id"], gaps, counts["blank"], counts["duplicate"], counts["truncated"],
                         open_row["illegal"], open_row["cost"], "".join(open_row["audit"]), open_row["hash"].hexdigest()))

        for batch in batches:
            columns = [batch.column(n).to_pylist()
                       for n in ("conv_id", "step", "edit", "turn", "old_role", "role", "text", "fault", "cost")]
            for conv_id, step, edit, turn, old_role, role, text, fault, cost in zip(*columns):
                if step == 0:
                    if open_row:
                        close()
                    open_row = {"conv_id": conv_id, "span": None, "numbers": 0, "illegal": 0, "cost": 0, "audit": [],
                                "faults": {"blank": 0, "duplicate": 0, "truncated": 0}, "last_role": None,
                                "hash": hashlib.sha256(), "line": ""}
                if turn is not None:
                    first, last = open_row["span"] or (turn, None)
                    open_row["numbers"] += turn != last
                    open_row["span"] = (first, turn)
                if fault:
                    open_row["faults"][fault] += 1
                if edit != INSERT:
                    if open_row["last_role"] is not None:
                        open_row["illegal"] += open_row["last_role"][:1] + old_role[:1] not in ("su", "ua", "au")
                    open_row["last_role"] = old_role
                if edit != DELETE:
                    open_row["hash"].update(f"{open_row['line']}{role}:{text}".encode())
                    open_row["line"] = "\n"
                open_row["cost"] += cost
                open_row["audit"].append(edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if open_row:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)

    return repairs.mapInArrow(run, SUMMARY)
