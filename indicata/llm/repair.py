"""Repair of conversations whose turns were lost, repeated, emptied or given to the wrong role.

A repaired conversation has an optional system turn and then pairs of a user and an assistant
turn, or no turn at all. Edits cost: keeping a turn 0, giving it to the user or the assistant 1,
deleting it 2, inserting an empty one 5; a truncated turn that stays costs 5 more. Blank and
duplicate turns must go. The cheapest edits are the lightest derivation of a hypergraph: the item
(i, role) says that the turns from i on can be repaired if the last role before them was ``role``.
It follows from an edit of turn i together with a later item. Its value is (cost, turns covered, first
edit). As an edit and a role leave one way to go on, comparing first edits picks, of equally cheap
repairs, the one whose edits D, I, K, R read first in the alphabet.

Deciding needs a few bytes per turn. Texts are only streamed in order past their edits, so no
task holds a conversation's texts, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from indicata.llm.derivations import lightest_derivation

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
FINE, BLANK, DUPLICATE, TRUNCATED = ".", "b", "d", "t"
NAMES = {"u": "user", "a": "assistant"}
# Which roles' initials may follow which; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
BLANKS = " \t\n\x0b\x0c\r"
# Turns of equal number are read by role and text. Both passes over the turns use this order.
ORDER = ["turn", "role", "beginning", "h1", "h2"]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits, in order, for turns given by their roles' initials and their faults."""
    n = len(roles)

    def deduce(item: tuple[int, str], value: tuple) -> Iterator[tuple]:
        (at, role), cost, covered = item, value[0], n - item[0]
        before = [last for last, nexts in FOLLOWS.items() if role and role in nexts]
        how = lambda edit, fault=FINE: (cost + COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED else 0), covered + (edit != INSERT), edit)
        if role in NAMES:
            for last in before:
                yield (at, last), how(INSERT), (INSERT, role)
        if at == 0:
            return
        fault = faults[at - 1]
        yield (at - 1, role), how(DELETE), (DELETE, role)
        if fault in (BLANK, DUPLICATE):
            return
        for last in before:
            if roles[at - 1] == role:
                yield (at - 1, last), how(KEEP, fault), (KEEP, role)
            if role in NAMES:
                yield (at - 1, last), how(REROLE, fault), (REROLE, role)

    value, final = lightest_derivation([((n, last), (0, 0, ""), None) for last in ("", "a")], deduce, (0, ""))
    edits, at, last = [], 0, ""
    while (step := final[at, last]) is not None:
        edit, last = step
        at += edit != INSERT
        edits.append(edit)
    return value[0], "".join(edits)


def _prepared(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text (NULL role or text: one space), how the text begins, and two
    hashes of role and text."""
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), space("role").alias("role"), space("text").alias("text"))
    return rows.select("*", F.left("text", F.lit(100)).alias("beginning"), F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "role", "text").alias("h2"))


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    kept: list[tuple] = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in kept], schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in kept], schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): what is wrong with it and
    how it is repaired most cheaply.

    gaps counts the missing turn numbers between the smallest and the largest; blank, duplicate
    and truncated count turns by their first fault; illegal counts neighbours whose roles may not
    follow each other; cost and audit are those of the edits. Turns are read in the order of their
    numbers, those without one first. A NULL role or text is one space. Other columns are ignored.
    """
    bare = F.btrim("text", F.lit(BLANKS))
    judged = _prepared(turns).select(
        "conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), (bare == "").alias("blank"), F.substring(bare, -1, 1).isin(".", "!", "?").alias("ended")
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def judge(turn_rows: Iterator[tuple], edits: Callable[[str, str], tuple[int, str]]) -> tuple:
        numbers, low, high, last = 0, None, None, None
        seen: set[tuple[int, int]] = set()
        roles, faults = [], []
        for _, turn, h1, h2, initial, blank, ended in turn_rows:
            if turn is not None:
                low, high = (turn if low is None else low), turn
                numbers += turn != last
                last = turn
            faults.append(BLANK if blank else DUPLICATE if (h1, h2) in seen else FINE if ended else TRUNCATED)
            seen.add((h1, h2))
            roles.append(initial or " ")
        gaps = high - low + 1 - numbers if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        return gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *edits("".join(roles), "".join(faults))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, "conv_id", "turn", "h1", "h2", "initial", "blank", "ended")
        edits = lru_cache(20_000)(cheapest_edits)  # most conversations look like another one
        yield from _batched(((conv, *judge(own, edits)) for conv, own in groupby(rows, itemgetter(0))), to_arrow_schema(plan_type))

    plan_type = T.StructType.fromDDL(f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return judged.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).mapInArrow(run, plan_type)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """The turns (role, text, edit) of one repaired conversation. Its first row has the edits, the
    others its turns in order."""
    last = ""
    for edit in next(rows)[1] or "":
        role, text = ("", "") if edit == INSERT else next(rows)[2:4]
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NAMES["a" if last == "u" else "u"]
        last = role[:1]
        yield role, text, edit


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's edits followed by its turns in order."""
    heads = plans.select("conv_id", F.lit(0).alias("kind"), "audit")
    rows = _prepared(turns).withColumn("kind", F.lit(1))
    return heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), role, text and edit.
    ``plans`` comes from :func:`plan_repairs` on the same turns."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    out = T.StructType.fromDDL(f"conv_id {id_type}, place long, role string, text string, edit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches, "conv_id", "audit", "role", "text"), itemgetter(0))
        yield from _batched(((conv, place, *turn) for conv, own in groups for place, turn in enumerate(_edited(own))), to_arrow_schema(out))

    return _with_plans(turns, plans).mapInArrow(run, out)


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256: the hash of each repaired conversation, written as one
    ``role:text`` after the other with a newline between."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    out = T.StructType.fromDDL(f"conv_id {id_type}, repaired_sha256 string")

    def digest(rows: Iterator[tuple]) -> str:
        own = hashlib.sha256()
        for place, (role, text, _) in enumerate(_edited(rows)):
            own.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        return own.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches, "conv_id", "audit", "role", "text"), itemgetter(0))
        yield from _batched(((conv, digest(own)) for conv, own in groups), to_arrow_schema(out))

    return _with_plans(turns, plans).mapInArrow(run, out)
