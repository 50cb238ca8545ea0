"""Conversation structure repair: the cheapest edits that make a chat alternate again.

A sound conversation has an optional system message, then pairs of user and assistant
messages. Rows that are blank or repeat an earlier message must go; others may be kept, get
another role, or go as well, and empty messages may be put in. :func:`best_edits` finds the
cheapest edits by depth-first branch and bound, ties going to the least edit string.

Faults need only a few narrow columns, which shrink to one letter for each row. Long
conversations are searched in stretches whose results are joined by the same comparison, and
equal stretches are searched once. Texts are then edited as a stream, in order, so memory does
not depend on a conversation's length.

Rows count in order of ``turn`` (nulls first), those of one turn by role, by the text's first
characters, then by its hash. A null text is blank, a null or unknown role never fits and repeated
rows are repeated messages. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.session import materialize, ship_package

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# What has been said last, and what may follow it: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
# The role that an empty or reassigned message takes in each state.
FITTING = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}

# Letters of sound rows by their role's initial (x: any other), of truncated ones, and of ones that must go.
SOUND, CUT_OFF, UNFIT = "suax", "SUAX", "0123"
ORDERLY = {"su", "ua", "au"}
# Rows searched at once, and turns whose letters are put together at once.
STRETCH, TURNS = 12, 256


@lru_cache(maxsize=100_000)
def best_edits(rows: str, state: int) -> dict[int, tuple[int, str]]:
    """For each state that editing ``rows`` can end in, the least ``(cost, edits)`` from ``state``.

    A node is a number of rows done, a state, and the cost and edits so far. It is dropped if
    another way there was better, or if even the cheapest edits of all rows left can't beat the
    incumbents. (Once a user has spoken, only a user or an assistant can come last.)
    """
    least = [0] * (len(rows) + 1)
    for at in reversed(range(len(rows))):
        least[at] = least[at + 1] + (KEEP if rows[at] in SOUND else min(DELETE, TRUNCATED))
    found: dict[int, tuple[int, str]] = {}
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, state, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if (cost, edits) >= reached.get((at, state), (cost + 1, "")):
            continue
        if state in (USER, ASSISTANT) and found.keys() >= {USER, ASSISTANT} and cost + least[at] > max(found[USER], found[ASSISTANT])[0]:
            continue
        reached[at, state] = cost, edits
        if at == len(rows):
            found[state] = cost, edits
        # The most promising edit is pushed last and followed first.
        fitted = NEXT[state][FITTING[state]]
        stack.append((at, fitted, cost + INSERT, edits + "I"))
        if at == len(rows):
            continue
        stack.append((at + 1, state, cost + DELETE, edits + "D"))
        if rows[at] in UNFIT:
            continue
        extra = TRUNCATED if rows[at] in CUT_OFF else 0
        stack.append((at + 1, fitted, cost + REROLE + extra, edits + "R"))
        if (role := rows[at].lower()) in NEXT[state]:
            stack.append((at + 1, NEXT[state][role], cost + KEEP + extra, edits + "K"))
    return found


def _ways(rows: str, states: tuple[int, ...]) -> dict[tuple[int, int], tuple[int, str]]:
    """The least ``(cost, edits)`` between any two states, by halves for long conversations."""
    if len(rows) <= STRETCH:
        return {(start, end): best for start in states for end, best in best_edits(rows, start).items()}
    # Halves are cut at multiples of a stretch, so that equal parts of conversations meet again.
    middle = -(-len(rows) // STRETCH) // 2 * STRETCH
    left = _ways(rows[:middle], states)
    right, joined = _ways(rows[middle:], tuple({end for _, end in left})), {}
    for (start, between), (cost, edits) in left.items():
        for end in NEXT:
            if (between, end) in right:
                more, others = right[between, end]
                way = cost + more, edits + others
                joined[start, end] = min(joined.get((start, end), way), way)
    return joined


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and edits (K, R, D and I in order) that make a conversation of these letters sound."""
    ways = _ways(rows, (START,))
    return min(ways[START, end] for end in COMPLETE if (START, end) in ways)


PLAN = T.StructType([T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()),
                     T.StructField("edits", T.StringType())])


@F.arrow_udf(PLAN)
def edit_plan(conversations: pa.Array) -> pa.Array:
    """Neighbouring roles out of order, and the cheapest edits, for each string of row letters."""
    plans = []
    for rows in conversations.to_pylist():
        roles = rows.lower().translate(str.maketrans(UNFIT, SOUND))
        cost, edits = cheapest_edits(rows)
        plans.append({"illegal": sum(a + b not in ORDERLY for a, b in zip(roles, roles[1:])), "cost": cost, "edits": edits})
    return pa.array(plans, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("edits", pa.string())]))


def _order() -> list[Column]:
    """Columns that put the rows of a conversation in order."""
    text = F.coalesce("text", F.lit(""))
    return [F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
            F.substring(text, 1, 16).alias("opening"), F.md5(text).alias("hash")]


def find_faults(conversations: DataFrame) -> DataFrame:
    """Per conversation its missing turns, faulty rows and ``rows``, a letter for each row in order.

    A row's first fault counts: blank, a duplicate of an earlier row, or truncated (it doesn't end
    a sentence). Letters are put together for some turns at a time before conversations meet.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = conversations.select("conv_id", *_order(), text.rlike(r"[^\x20\x09-\x0D]").alias("filled"),
                                  text.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"))
    # Equal rows of one turn become one with a count: only the first of them can be new.
    rows = narrow.groupBy("conv_id", "turn", "role", "opening", "hash").agg(
        F.count(F.lit(1)).alias("copies"), F.first("filled").alias("filled"), F.first("ended").alias("ended"))
    firsts = rows.groupBy("conv_id", "role", "hash").agg(
        F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = rows.join(firsts, ["conv_id", "role", "hash"], "left")
    repeated = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    initial = F.substring("role", 1, 1)
    sound = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    unfit = F.translate(sound, SOUND, UNFIT)
    first_letter = (F.when(~F.col("filled") | repeated, unfit).when(F.col("ended"), sound).otherwise(F.upper(sound)))
    letters = F.concat(first_letter, F.repeat(unfit, F.col("copies").cast("int") - 1))

    def total(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    parts = rows.groupBy("conv_id", F.floor(F.col("turn") / TURNS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "opening", "hash", letters.alias("letters")))),
                                 lambda row: row["letters"]), "").alias("rows"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
        total(~F.col("filled"), F.col("copies")).alias("blank"),
        total(F.col("filled"), F.col("copies") - F.when(repeated, 0).otherwise(1)).alias("duplicate"),
        total(F.col("filled") & ~repeated & ~F.col("ended"), F.lit(1)).alias("truncated"))
    return parts.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "rows"))), lambda part: part["rows"]), "").alias("rows"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the ``cost`` of the cheapest repair, and its ``edits``."""
    ship_package(conversations.sparkSession)
    return (find_faults(conversations).withColumn("plan", edit_plan("rows"))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "plan.illegal", "plan.cost", "plan.edits"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, str, str]]:
    """``(conv_id, first, role, text)`` of every message after the edits; a conversation's edits come before its rows.

    Each conversation starts with a row without role, which stands for no message.
    """
    conversation, edits, at, state = None, "", 0, START

    def inserted() -> Iterator[tuple[int, bool, str, str]]:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            role, at = FITTING[state], at + 1
            state = NEXT[state][role]
            yield conversation, False, ROLES[role], ""

    for batch in batches:
        for conv_id, plan, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if plan is not None:
                conversation, edits, at, state = conv_id, plan, 0, START
                yield conversation, True, None, None
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = NEXT[state][role[0]]
                elif edit == "R":
                    role, state = ROLES[FITTING[state]], NEXT[state][FITTING[state]]
                if edit != "D":
                    yield conversation, False, role, text
            yield from inserted()


def _in_order(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The edits of each conversation followed by its rows, all in one task and in order."""
    rows = conversations.select("conv_id", *_order(), F.lit(None).cast("string").alias("edits"),
                                F.coalesce("text", F.lit("")).alias("text"))
    heads = plans.select("conv_id", "edits")
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("edits").isNull(), "turn", "role", "opening", "hash")
            .select("conv_id", "edits", "role", "text"))


def repair(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of all repaired conversations, turns counted anew from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turn = [], 0
        for conv_id, first, role, text in _edited(batches):
            if first:
                turn = 0
                continue
            rows.append((conv_id, turn, role, text))
            turn += 1
            if len(rows) == 1000:
                yield _batch(rows, ["conv_id", "turn", "role", "text"])
                rows = []
        if rows:
            yield _batch(rows, ["conv_id", "turn", "role", "text"])

    return _in_order(conversations, plans).mapInArrow(run, "conv_id long, turn long, role string, text string")


def digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, sha256)``: a hash of each repaired conversation's ``role:text`` lines, made as they pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, conversation, digest, line = [], None, None, b""
        for conv_id, first, role, text in _edited(batches):
            if first:
                if digest:
                    rows.append((conversation, digest.hexdigest()))
                if len(rows) == 1000:
                    yield _batch(rows, ["conv_id", "sha256"])
                    rows = []
                conversation, digest, line = conv_id, hashlib.sha256(), b""
            else:
                digest.update(line + f"{role}:{text}".encode())
                line = b"\n"
        if digest:
            yield _batch([*rows, (conversation, digest.hexdigest())], ["conv_id", "sha256"])

    return _in_order(conversations, plans).mapInArrow(run, "conv_id long, sha256 string")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64() if name in ("conv_id", "turn") else pa.string() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair, and a hash of the repaired messages."""
    plans = materialize(plan_repairs(conversations), "repair-plans")
    return plans.join(digests(conversations, plans), "conv_id")
