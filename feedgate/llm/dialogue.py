"""Repair the structure of conversations with the fewest edits, however long they are.

A well-formed conversation may begin with a system row; user and assistant then take turns, and the
assistant has the last word. The cheapest way to get there is a shortest path through four states.
Conversations are cut into segments that are searched in parallel: each segment first assumes
what the rest of its conversation costs, and is searched again while that turns out to be wrong.
Only the differences between the four costs matter, and a few rows are mostly enough to settle them.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.common import saved

SPACE = " \t\n\x0b\x0c\r"
SEGMENT_ROWS = 1 << 16
# Faults of a row, of which the first that applies counts.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
INITIALS = "sua"
# After no row yet, a system row, a user row, an assistant row: the states of a well-formed conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The state that an inserted or renamed row leads to, from each state.
FOLLOWS = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, RENAME = 3, 2, 2
# What it costs to end a conversation in each state, by inserting what is missing.
END = (0, 2 * INSERT, INSERT, 0)
ANY = (0, 0, 0, 0)

Costs = tuple[int, int, int, int]


def _parts(kind: int) -> tuple[str, int]:
    """The role initial ('x' for any other) and fault of a row, from its letter's place after 'A'."""
    return (INITIALS + "x")[kind // 4], kind % 4


@lru_cache(maxsize=100_000)
def costs_before(after: Costs, kind: int) -> Costs:
    """The least costs from each state before a row, given those after it."""
    initial, fault = _parts(kind)
    costs = []
    for state in range(4):
        least = DELETE + after[state]
        if fault <= TRUNCATED:
            least = min(least, RENAME + fault + after[FOLLOWS[state]])
            if (state, initial) in NEXT:
                least = min(least, fault + after[NEXT[state, initial]])
        costs.append(least)
    costs[USER], costs[ASSISTANT] = (min(costs[USER], INSERT + costs[ASSISTANT]),
                                     min(costs[ASSISTANT], INSERT + costs[USER]))
    return min(costs[START], INSERT + costs[USER]), min(costs[SYSTEM], INSERT + costs[USER]), *costs[2:]


@lru_cache(maxsize=100_000)
def level(costs: Costs) -> Costs:
    """Costs as differences from the least of them."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=100_000)
def edit(after: Costs, kind: int, state: int) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits for one row, and the state after it.

    D deletes the row and K keeps it; U and A make it a user or assistant row; u and a insert one before it.
    """
    initial, fault = _parts(kind)
    before, done = costs_before(after, kind), ""
    while True:
        if DELETE + after[state] == before[state]:
            return done + "D", state
        if INSERT + before[FOLLOWS[state]] == before[state]:
            state = FOLLOWS[state]
            done += "  ua"[state]
        elif (state, initial) in NEXT and fault + after[NEXT[state, initial]] == before[state]:
            return done + "K", NEXT[state, initial]
        else:
            return done + "  UA"[FOLLOWS[state]], FOLLOWS[state]


def first_costs(kinds: bytes, end: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """Costs at the start of a segment, given those at its end.

    ``known`` are the end and start of an earlier search. Once both searches agree, so do their starts.
    """
    costs, old = end, known[0] if known else None
    for kind in reversed(kinds):
        if costs == old:
            return known[1]
        costs = level(costs_before(costs, kind - 65))
        old = level(costs_before(old, kind - 65)) if known else None
    return costs


def walk(kinds: bytes, end: Costs, states: list[int]) -> list[tuple[list[str], int]]:
    """The edits of each row of a segment and the state after it, for each state it may be entered in."""
    after = [end]
    if not states:
        return []
    for kind in reversed(kinds):
        after.append(level(costs_before(after[-1], kind - 65)))
    found = []
    for state in states:
        edits = []
        for i, kind in enumerate(kinds):
            done, state = edit(after[len(kinds) - 1 - i], kind - 65, state)
            edits.append(done)
        found.append((edits, state))
    return found


def _with(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    kept = [c for c in batch.schema.names if c not in columns]
    return pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns.values()], [*kept, *columns])


def _search(batches):
    """``start`` costs of every segment whose ``end`` has changed since it was last searched (``old``)."""
    for batch in batches:
        starts = []
        for kinds, end, old, start in zip(*(batch.column(c).to_pylist() for c in ("kinds", "end", "old", "start"))):
            known = (tuple(old), tuple(start)) if start else None
            starts.append(start if known and end == old else first_costs(kinds.encode(), tuple(end), known))
        yield _with(batch, start=pa.array(starts, pa.list_(pa.int32())))


def _exits(batches):
    """``exits``: the state after each segment but the last, for each of the four states before it."""
    for batch in batches:
        found = [[state for _, state in walk(kinds.encode(), tuple(end), [] if final else [0, 1, 2, 3])]
                 for kinds, end, final in zip(*(batch.column(c).to_pylist() for c in ("kinds", "end", "final")))]
        yield _with(batch, exits=pa.array(found, pa.list_(pa.int32())))


def _enter(batches):
    """``state``: the state in which each segment is entered; segments come in order of their conversation."""
    last, state = object(), START
    for batch in batches:
        states = []
        for conversation, exits in zip(batch.column("conv_id").to_pylist(), batch.column("exits").to_pylist()):
            state = state if conversation == last else START
            states.append(state)
            last, state = conversation, exits[state] if exits else START
        yield _with(batch, state=pa.array(states, pa.int32()))


def _trace(batches):
    """``edits`` of each row of every segment, and those that ``close`` the conversation after its last one."""
    for batch in batches:
        edits, closing = [], []
        for kinds, end, state, final in zip(*(batch.column(c).to_pylist() for c in ("kinds", "end", "state", "final"))):
            [(done, state)] = walk(kinds.encode(), tuple(end), [state])
            edits.append(done)
            closing.append(("", "ua", "a", "")[state] if final else "")
        yield _with(batch, edits=pa.array(edits, pa.list_(pa.string())), closing=pa.array(closing, pa.string()))


def _mapped(df: DataFrame, work, **added: str) -> DataFrame:
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema if f.name not in added)
    return df.mapInArrow(work, kept + "".join(f", {c} {t}" for c, t in added.items()))


def in_order(conversations: DataFrame) -> DataFrame:
    """All rows with their place ``at`` in the order of conversation and turn, and a ``fault`` but for duplicates.

    Rows are dealt out by range, so a long conversation takes several tasks. Rows of equal turn
    are ordered by role and a hash of their text.
    """
    text = F.coalesce("text", F.lit(""))
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                                F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
                                fault.alias("fault"), F.monotonically_increasing_id().alias("copy"))
    order = ["conv_id", "turn", "role", "h1", "h2", "copy"]
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return saved(placed.drop("copy").withColumn("at", F.monotonically_increasing_id()), "turns")


def segments(rows: DataFrame, size: int) -> DataFrame:
    """Conversations in pieces of up to ``size`` rows: ``kinds`` has one letter for the role and fault of each row."""
    firsts = rows.groupBy("conv_id", "role", "h1", "h2").agg(F.min("at").alias("at")).select("at", F.lit(1).alias("new"))
    fault = F.when((F.col("fault") != BLANK) & F.col("new").isNull(), DUPLICATE).otherwise(F.col("fault"))
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    place = F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(len(INITIALS))
    marked = rows.join(firsts, "at", "left").select(
        "conv_id", "turn", "at", F.floor(F.col("at") / size).alias("segment"),
        F.char(F.lit(65) + place * 4 + fault).alias("kind"))
    return marked.groupBy("conv_id", "segment").agg(
        F.min("at").alias("first_at"), F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "kind"))), lambda x: x["kind"]), "")
        .alias("kinds"))


def _letters(*faults: int) -> str:
    return "[" + "".join(chr(65 + i * 4 + f) for i in range(4) for f in faults) + "]"


def edited_segments(rows: DataFrame, size: int = SEGMENT_ROWS) -> DataFrame:
    """The cheapest edits of every row of :func:`in_order`, one row for each segment of a conversation.

    Blank and duplicate rows can only go, whatever is around them. A segment of nothing else
    takes no part in the search, so that costs reach past it at once.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("segment")
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(Window.unboundedPreceding, -1)
    open_ = F.col("kinds").rlike(_letters(SOUND, TRUNCATED))
    costs = lambda c: F.array(*map(F.lit, c)).cast("array<int>")
    pieces = segments(rows, size).withColumns({
        "before": F.lag(F.right("kinds", F.lit(1))).over(by_turn),
        "turn_before": F.lag("last_turn").over(by_turn),
        "final": F.lead("segment").over(by_turn).isNull()})
    state = pieces.withColumns({
        "end": F.when(F.count_if(open_).over(later) > 0, costs(ANY)).otherwise(costs(END)),
        "old": F.lit(None).cast("array<int>"), "start": F.lit(None).cast("array<int>")})
    while True:
        state = saved(_mapped(state, _search, start="array<int>"), "segment-costs")
        found = F.last(F.when(open_, F.col("start")), ignorenulls=True).over(later)
        state = state.withColumn("old", F.col("end")).withColumn("end", F.coalesce(found, costs(END)))
        if state.where("end != old").isEmpty():
            break
    ready = saved(_mapped(state.drop("old", "start"), _exits, exits="array<int>"), "segment-exits")
    entered = _mapped(ready.repartition("conv_id").sortWithinPartitions("conv_id", "segment"), _enter, state="int")
    return saved(_mapped(entered.repartition("conv_id", "segment"), _trace, edits="array<string>", closing="string"),
                 "edits")


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations, in order of ``conv_id``, ``at`` and ``part``: ``role`` and ``text``."""
    each = edits.select("first_at", F.posexplode("edits").alias("i", "edit")).where("edit != 'D'") \
        .select((F.col("first_at") + F.col("i")).alias("at"), F.split("edit", "").alias("edit"))
    role = F.when(F.lower("e") == "u", "user").when(F.lower("e") == "a", "assistant")
    own = F.col("e").isin("K", "U", "A")
    kept = rows.select("conv_id", "at", "role", "text").join(each, "at").select(
        "conv_id", "at", "role", "text", F.posexplode("edit").alias("part", "e")).select(
        "conv_id", "at", "part", F.coalesce(role, "role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))
    closing = edits.where("closing != ''").select(
        "conv_id", F.lit((1 << 63) - 1).alias("at"), F.posexplode(F.split("closing", "")).alias("part", "e")).select(
        "conv_id", "at", "part", role.alias("role"), F.lit("").alias("text"))
    return kept.union(closing)


def faults_and_costs(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs.

    ``gaps`` counts the turns missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` rows by their first fault, and ``illegal`` the neighbours whose roles can't follow
    each other. ``audit`` has one letter for each edit: K keep, D delete, I insert, R give another role.
    """
    def having(*faults: int) -> Column:
        return F.regexp_count("kinds", F.lit(_letters(*faults)))

    roles = F.translate(F.concat(F.coalesce("before", F.lit("")), "kinds"), "ABCDEFGHIJKLMNOP", "ssssuuuuaaaaxxxx")
    legal = F.regexp_count(roles, F.lit("[sa](?=u)|u(?=a)"))
    done = F.concat(F.array_join("edits", ""), "closing")
    cut = F.size(F.filter(F.split("kinds", ""), lambda k, i: k.rlike(_letters(TRUNCATED)) & (F.get("edits", i) != "D")))
    cost = F.regexp_count(done, F.lit("D")) * DELETE + F.regexp_count(done, F.lit("[ua]")) * INSERT \
        + F.regexp_count(done, F.lit("[UA]")) * RENAME + cut
    seen = F.col("turns") - F.coalesce(F.col("turn_before") == F.col("first_turn"), F.lit(False)).cast("int")
    parts = edits.select("conv_id", "segment", "first_turn", "last_turn", seen.alias("turns"),
                         having(BLANK).alias("blank"), having(DUPLICATE).alias("duplicate"),
                         having(TRUNCATED).alias("truncated"),
                         (F.char_length(roles) - 1 - legal).alias("illegal"), cost.alias("cost"),
                         F.translate(done, "uaUA", "IIRR").alias("audit"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("segment", "audit"))), lambda x: x["audit"]), "")
    return parts.groupBy("conv_id").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        whole.alias("audit"))


def _digests(batches):
    """SHA-256 of the ``role:text`` lines of each conversation; rows come in order."""
    last, digest, out = None, None, []
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conversation != last:
                if digest:
                    out.append((last, digest.hexdigest()))
                last, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        kind = batch.column("conv_id").type
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], kind), pa.array([o[1] for o in out])],
                                             ["id", "repaired_sha256"])
            out = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([digest.hexdigest()])],
                                         ["id", "repaired_sha256"])


def repair_report(conversations: DataFrame, ids: DataFrame | None = None, size: int = SEGMENT_ROWS) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired rows of each conversation.

    ``conversations`` has ``conv_id, turn, role, text``; other columns don't matter. Rows count by
    turn, those without one first. NULL texts are blank, and a NULL role is none of the known ones.
    Rows without ``conv_id`` are one conversation. Repeated rows are duplicates. ``ids`` may name
    conversations that have no rows: all their counts are 0. ``size`` is how many rows are searched
    in one piece. See :func:`faults_and_costs` for the other columns.
    """
    rows = in_order(conversations)
    edits = edited_segments(rows, size)
    turns = repaired_turns(rows, edits).repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = turns.select("conv_id", "role", "text").mapInArrow(_digests, f"id {kind}, repaired_sha256 string")
    report = faults_and_costs(edits)
    ids = (report if ids is None else ids).select(F.col("conv_id").alias("wanted")).distinct()
    found = ids.join(report, F.col("wanted").eqNullSafe(F.col("conv_id")), "left") \
        .join(digests, F.col("wanted").eqNullSafe(F.col("id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(F.col("wanted").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
