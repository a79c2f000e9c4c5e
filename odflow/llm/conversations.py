"""Repair the structure of conversations at the lowest cost.

A conversation should be empty, or alternate user and assistant turns that end with the
assistant, after at most one system turn. Blank and repeated turns must go. The cheapest
way there may keep, delete or relabel turns and insert empty ones.

What lies behind a turn matters only through a cost vector: for each state that the turns
so far can leave behind, what the rest still costs. Less its smallest cost, a vector is
one of a few. So tables worked out in advance say how any block of four turns changes each
vector, and conversations are processed backward by one lookup a block. The blocks are
then expanded, also backward, into the vector behind each turn. With these a forward walk
picks the first of all cheapest ways in alphabetical order.

Turns are ordered by Spark. A conversation that holds a large share of all turns is cut
into stretches. Each stretch is first reduced to what it does to every vector and state,
and these small tables then tell where each stretch begins and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.llm.tables import stored
from odflow.operators.sequences import BUCKET, POS, RN, range_buckets, with_previous

DELETE, RELABEL, INSERT, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn is free
BLOCK = 4
SPACE = " \t\n\x0b\f\r"

# States by the last turn so far: none, system, user, assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_MADE = [(_USER, "u"), (_USER, "u"), (_ASSISTANT, "a"), (_USER, "u")]  # the turn that may be made in each state
_KEPT = {(_NONE, 0): _SYSTEM, (_NONE, 1): _USER, (_SYSTEM, 1): _USER, (_USER, 2): _ASSISTANT, (_ASSISTANT, 1): _USER}
_END = (0, 2 * INSERT, INSERT, 0)

# Symbols of turns: 0 to 3 for system, user, assistant and other roles, 4 more if truncated;
# one that must be deleted; and one that stands for no turn and fills up blocks.
_MUST_GO, _NO_TURN, _SYMBOLS = 8, 9, 10


def _options(rest: tuple[int, ...], symbol: int, state: int) -> list[tuple[int, str, int, str]]:
    """(cost of the turn and all behind it, edit, state after it, resulting role) for each edit of one turn; = keeps the role."""
    found = [(DELETE + rest[state], "D", state, "-")]
    if symbol != _MUST_GO:
        extra, role = TRUNCATED * (symbol // 4), symbol % 4
        after, made = _MADE[state]
        found.append((RELABEL + extra + rest[after], "R", after, made))
        if (state, role) in _KEPT:
            found.append((extra + rest[_KEPT[state, role]], "K", _KEPT[state, role], "="))
    return found


def _before(rest: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """What a turn and all behind it cost in each state, where rest is the cost of what lies behind."""
    if symbol == _NO_TURN:
        return rest
    cost = [min(_options(rest, symbol, state))[0] for state in range(4)]
    for _ in range(2):  # more insertions in a row lead back to the same state
        cost = [min(cost[state], INSERT + cost[_MADE[state][0]]) for state in range(4)]
    return tuple(cost)


@dataclass(frozen=True)
class Tables:
    """One row per normalised cost vector; vector 0 is that of a conversation's end."""

    before: np.ndarray  # (vector behind, symbol) -> vector in front
    jump: np.ndarray  # (vector behind, block of symbols) -> vector in front
    through: np.ndarray  # (vector behind, block of symbols, state in front) -> state behind
    after: np.ndarray  # (vector behind, symbol, state) -> next state
    way: np.ndarray  # (vector behind, symbol, state) -> number of the way in ``ways``
    ways: list[tuple[str, str, int]]  # edits, resulting roles, cost


@lru_cache(maxsize=1)
def tables() -> Tables:
    vectors = {_END: 0}
    queue, before = [_END], []
    for rest in queue:  # grows until no symbol leads to a new vector
        row = []
        for symbol in range(_SYMBOLS):
            cost = _before(rest, symbol)
            cost = tuple(c - min(cost) for c in cost)
            if cost not in vectors:
                vectors[cost] = len(queue)
                queue.append(cost)
            row.append(vectors[cost])
        before.append(row)
    before = np.array(before, np.int16)
    ways, numbers = {}, {}
    for v, rest in enumerate(queue):
        for symbol in range(_NO_TURN):
            cost = _before(rest, symbol)
            for start in range(4):
                state, edits, roles, paid = start, "", "", 0
                while not edits or edits[-1] == "I":
                    after, made = _MADE[state]
                    options = [*_options(rest, symbol, state), (INSERT + cost[after], "I", after, made)]
                    total, edit, following, role = min((o for o in options if o[0] == cost[state]), key=lambda o: o[1])
                    paid += total - (cost if edit == "I" else rest)[following]
                    state, edits, roles = following, edits + edit, roles + role
                numbers[v, symbol, start] = state, ways.setdefault((edits, roles, paid), len(ways))
    shape = len(queue), _SYMBOLS, 4
    after, way = np.tile(np.arange(4, dtype=np.int8), (*shape[:2], 1)), np.zeros(shape, np.int16)
    for place, (state, number) in numbers.items():
        after[place], way[place] = state, number
    jump, through = np.arange(len(queue), dtype=np.int16)[:, None], np.tile(np.arange(4, dtype=np.int8), (len(queue), 1, 1))
    for _ in range(BLOCK):  # blocks with one more symbol in front
        longer = [np.take_along_axis(through, after[jump, symbol].astype(np.int64), 2) for symbol in range(_SYMBOLS)]
        through = np.stack(longer, 1).reshape(len(queue), -1, 4)
        jump = np.stack([before[jump, symbol] for symbol in range(_SYMBOLS)], 1).reshape(len(queue), -1)
    # the last turn of a conversation may also need insertions behind it
    closed = [(edits + "I" * len(roles), own + roles, paid + INSERT * len(roles)) for roles in ("", "a", "ua") for edits, own, paid in ways]
    return Tables(before, jump, through, after, way, closed)


def _codes(symbols: np.ndarray) -> np.ndarray:
    """Numbers of the blocks in which whole blocks of symbols stand."""
    return symbols.reshape(-1, BLOCK) @ _SYMBOLS ** np.arange(BLOCK - 1, -1, -1)


def trace(symbols: np.ndarray, sizes: np.ndarray, vectors: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each turn's way in the tables, and the state after each stretch.

    symbols holds stretches of turns one after another, of the given sizes; vectors are
    what lies behind each stretch, states what comes in front of it.
    """
    t = tables()
    order = np.argsort(-sizes, kind="stable")  # at each step, the stretches still open come first
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    # blocks end where their stretch ends; the first one is filled up in front
    place = np.arange(len(symbols)) + np.repeat(ends * BLOCK - np.cumsum(sizes), sizes)
    filled = np.full(blocks.sum() * BLOCK, _NO_TURN)
    filled[place] = symbols
    codes = _codes(filled)
    behind, vector = np.zeros(len(codes), np.int16), vectors[order]
    for k, n in enumerate(np.searchsorted(-blocks[order], -np.arange(blocks.max(initial=0)), "left").tolist()):
        at = ends[order[:n]] - 1 - k
        behind[at] = vector[:n]
        vector[:n] = t.jump[vector[:n], codes[at]]
    filled = filled.reshape(-1, BLOCK)
    each = np.zeros(filled.shape, np.int16)
    for k in range(BLOCK - 1, -1, -1):
        each[:, k] = behind
        behind = t.before[behind, filled[:, k]]
    each = each.ravel()[place]
    ways, state, begins = np.zeros(len(symbols), np.int16), states[order], (np.cumsum(sizes) - sizes)[order]
    for k, n in enumerate(np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left").tolist()):
        at = begins[:n] + k
        ways[at] = t.way[each[at], symbols[at], state[:n]]
        state[:n] = t.after[each[at], symbols[at], state[:n]]
    found = np.zeros(len(sizes), np.int8)
    found[order] = state
    return ways, found


def reduce_stretch(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector behind a stretch, the vector in front of it; and for each state in front as well, the state behind."""
    t = tables()
    vector, ends = np.arange(len(t.before), dtype=np.int16), np.tile(np.arange(4, dtype=np.int8), (len(t.before), 1))
    for code in _codes(np.concatenate([np.full(-len(symbols) % BLOCK, _NO_TURN), symbols]))[::-1].tolist():
        ends = np.take_along_axis(ends, t.through[vector, code].astype(np.int64), 1)
        vector = t.jump[vector, code]
    return vector, ends


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole stretches, each beginning with a row numbered 1; a stretch is held as a few bytes a turn."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 1 << 20:
            table = pa.Table.from_batches(held).combine_chunks()
            last = int(np.flatnonzero(table.column(RN).to_numpy() == 1)[-1])
            if last:
                yield table.slice(0, last)
            held, rows = table.slice(last).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _in_order(symbols: DataFrame) -> DataFrame:
    """Whole stretches in one partition each, for a function that reads them in order; no join may follow, as it could drop the order."""
    return symbols.repartition("_key", BUCKET).sortWithinPartitions("_key", BUCKET, RN)


def _edges(symbols: DataFrame) -> DataFrame:
    """(key, bucket, vector, state, closing) for the stretches of conversations that have several."""
    n = len(tables().before)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _stretches(batches):
            begins = np.flatnonzero(table.column(RN).to_numpy() == 1)
            parts = [reduce_stretch(part) for part in np.split(table.column("symbol").to_numpy().astype(np.int64), begins[1:])]
            columns = table.select(["_key", BUCKET]).take(pa.array(begins))
            yield from columns.append_column("vector", pa.array([v.tolist() for v, _ in parts])).append_column("ends", pa.array([e.ravel().tolist() for _, e in parts])).to_batches()

    def join_up(table: pa.Table) -> pa.Table:
        table = table.sort_by(BUCKET)
        fronts, ends = table.column("vector").to_pylist(), np.array(table.column("ends").to_pylist()).reshape(-1, n, 4)
        vectors, states = [0], [0]
        for front in fronts[:0:-1]:
            vectors.append(front[vectors[-1]])
        vectors.reverse()
        for vector, end in zip(vectors[:-1], ends):
            states.append(int(end[vector, states[-1]]))
        closing = [False] * (len(vectors) - 1) + [True]
        return pa.table({"_key": table.column("_key"), BUCKET: table.column(BUCKET), "vector": pa.array(vectors, pa.int32()), "state": pa.array(states, pa.int32()), "closing": closing})

    reduced = symbols.mapInArrow(reduce, f"_key string, {BUCKET} int, vector array<long>, ends array<long>")
    return reduced.groupBy("_key").applyInArrow(join_up, f"_key string, {BUCKET} int, vector int, state int, closing boolean")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Find the cheapest edits of every turn (columns conv_id, turn, role, text).

    Returns conv_id, turn, role, text and

    - place: increases in the order of the conversation, which is that of turn, nulls
      first; turns with equal numbers are ordered by role and then by a hash of the text
    - fault: the first that holds of blank, duplicate (an earlier turn has the same role
      and text) and truncated (the last visible character is not one of ``.!?``), or null
    - illegal: whether the roles of this and the previous turn may not follow each other
    - new_turn: whether turn is a number that no earlier row has
    - edits: a letter for each edit, first those of turns inserted in front: D deletes, I
      inserts, K keeps, R relabels; of equally cheap ways the conversation gets the first
      in alphabetical order
    - roles: for each edit, u or a for the role it gives, = for the turn's own
    - cost: of these edits, with that of a truncated turn left in

    Only roles that begin with s, u or a can be kept. Null roles and texts count as empty,
    and rows without conv_id as one conversation. Other columns are ignored. No rows give
    no rows. A conversation of any length may be cut into stretches, and no task holds
    more than a few bytes for each turn of a stretch.
    """
    text = {"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))}
    rows = turns.select("conv_id", "turn", "role", "text").withColumns(text | {"_key": F.coalesce(F.col("conv_id").cast("string"), F.lit(""))})
    rows = rows.withColumns({"_hash": F.xxhash64("text"), "_other": F.xxhash64(F.lit(1), "role", "text"), "initial": F.left("role", F.lit(1))})
    rows = with_previous(range_buckets(rows, "_key", ["turn", "role", "_hash"]), "_key", ["initial", "turn"])
    seen = F.rtrim("text", F.lit(SPACE))
    fault = F.when(seen == "", "blank").when(~F.right(seen, F.lit(1)).isin(*".!?"), "truncated")
    follows = F.concat("prev_initial", "initial").isin("su", "ua", "au")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("prev_turn"))
    rows = stored(rows.withColumns({"fault": fault, "illegal": ~F.col("_first") & ~follows, "new_turn": new_turn}), "turns")

    repeats = rows.where("fault is distinct from 'blank'").groupBy("_key", "role", "_hash", "_other").agg(F.min(POS).alias("_least"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    light = rows.select("_key", BUCKET, RN, POS, "role", "initial", "fault", "_hash", "_other").join(repeats, ["_key", "role", "_hash", "_other"], "left")
    light = light.withColumn("fault", F.when((F.col("fault").isNull() | (F.col("fault") == "truncated")) & (F.col(POS) > F.col("_least")), "duplicate").otherwise(F.col("fault")))
    role = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).otherwise(role + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    light = light.select("_key", BUCKET, RN, POS, "fault", symbol.cast("tinyint").alias("symbol"))
    light = stored(light, "symbols")
    edges = F.broadcast(_edges(_in_order(light.where(F.col(BUCKET) > 0))))  # a row for each stretch of the few conversations that have several

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = tables().ways
        names = [pa.array([way[k] for way in ways]) for k in range(3)]
        for table in _stretches(batches):
            begins = np.flatnonzero(table.column(RN).to_numpy() == 1)
            vector, state, closing = (table.column(name).to_numpy()[begins] for name in ("vector", "state", "closing"))
            sizes = np.diff(np.append(begins, table.num_rows))
            found, ends = trace(table.column("symbol").to_numpy().astype(np.int64), sizes, vector.astype(np.int16), state.astype(np.int8))
            missing = np.array([0, 2, 1, 0])[ends]
            found[begins + sizes - 1] += np.where(closing, missing * (len(ways) // 3), 0).astype(np.int16)
            columns = [table.column(name).combine_chunks() for name in ("_key", POS, "fault")] + [x.take(pa.array(found)) for x in names]
            yield from pa.table(columns, ["_key", POS, "fault", "edits", "roles", "cost"]).to_batches()

    edge = {"vector": F.coalesce("vector", F.lit(0)), "state": F.coalesce("state", F.lit(0)), "closing": F.coalesce("closing", F.lit(True))}
    light = light.join(edges, ["_key", BUCKET], "left").withColumns(edge)
    solved = _in_order(light).mapInArrow(solve, f"_key string, {POS} long, fault string, edits string, roles string, cost long")
    return rows.drop("fault").join(solved, ["_key", POS]).select("conv_id", F.col(POS).alias("place"), "turn", "role", "text", "fault", "illegal", "new_turn", "edits", "roles", "cost")


def _outcome() -> Column:
    """The turns that a planned row leaves, in order."""
    edit, role = (lambda k: F.substring(F.col("edits"), k, F.lit(1))), (lambda k: F.substring(F.col("roles"), k, F.lit(1)))
    left = F.filter(F.sequence(F.lit(1), F.length("edits")), lambda k: edit(k) != "D")
    new_role = lambda k: F.when(role(k) == "=", F.col("role")).when(role(k) == "u", "user").otherwise("assistant")
    return F.transform(left, lambda k: F.struct(new_role(k).alias("role"), F.when(edit(k) == "I", "").otherwise(F.col("text")).alias("text")))


def apply_repairs(planned: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, part, role and text, in the order of place and part."""
    return planned.select("conv_id", "place", F.posexplode(_outcome()).alias("part", "_turn")).select("conv_id", "place", "part", "_turn.role", "_turn.text")


def _digests(planned: DataFrame) -> DataFrame:
    """(key, audit, repaired_sha256): a conversation's edits in order, and the hash of its repaired turns.

    Turns are read in order and hashed as they come, so none of them is held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, audit, digest, first = None, [], None, True

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"_key": [key], "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})

        for batch in batches:
            done = []
            rows = zip(*(batch.column(name).to_pylist() for name in ("_key", "edits", "lines")))
            for name, group in groupby(rows, key=lambda row: row[0]):
                if name != key:
                    if digest:
                        done.append(closed())
                    key, audit, digest, first = name, [], hashlib.sha256(), True
                for _, edits, lines in group:
                    audit.append(edits)
                    if lines is not None:
                        digest.update((lines if first else "\n" + lines).encode())
                        first = False
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else ()
        if digest:
            yield closed()

    lines = F.array_join(F.transform(_outcome(), lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    rows = planned.select("_key", "place", "edits", F.when(F.size(_outcome()) > 0, lines).alias("lines"))
    return rows.repartition("_key").sortWithinPartitions("_key", "place").mapInArrow(run, "_key string, audit string, repaired_sha256 string")


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: what is wrong with its turns and how they are repaired.

    gaps is how many numbers are missing between the lowest and the highest turn; blank,
    duplicate and truncated count turns by their first fault, illegal the neighbours whose
    roles may not follow each other. cost, audit (the letters of the edits) and
    repaired_sha256 (of the repaired ``role:text`` lines) describe the repair. Without any
    turn the counts are 0 and the texts those of an empty conversation.
    """
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_key")
    planned = stored(plan_repairs(turns).select("*", key), "repairs")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0))
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = planned.groupBy("_key").agg(gaps.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    found = conversations.select("conv_id", key).distinct().join(counts.join(_digests(planned), "_key"), "_key", "left")
    zeros = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
