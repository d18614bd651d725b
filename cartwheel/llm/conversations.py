"""Find faults in chat conversations and repair their order of roles with the cheapest edits.

Turns are sorted over all tasks, so a long conversation lies in several parts.
A part is planned as a string of one character per turn; where a conversation
has several, each part says what it makes of every state it could meet, and
only these short summaries are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored
from cartwheel.llm.turn_edits import ASSISTANT, CLOSING, NEXT, NOTHING, USER, VECTORS, Turns

SPOKEN = r"[^\x20\x09-\x0D]"
CLOSED = r"[.!?][\x20\x09-\x0D]*\z"
TRUNCATED_ROLES = str.maketrans("sua?", "SUA!")


@dataclass(frozen=True)
class Repair:
    """conversations: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.
    turns: conv_id, place and step (their order), edit, role and text of what is left or new."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Check the turns (conv_id, turn, role, text) of conversations and repair their order.

    A conversation is read by turn, nulls first, then by role and text. A turn
    has one fault at most: blank (only white space), duplicate (role and text
    occurred earlier), or truncated (does not end in `.`, `!` or `?`). `gaps`
    counts turn numbers that are missing between the first and the last, and
    `illegal` pairs of neighbours other than system-user, user-assistant and
    assistant-user. Roles count by their first letter.

    After the repair a system turn may come first, then users and assistants
    alternate, an assistant last; or nothing is left. Blank and duplicate turns
    are deleted. `cost` is the least that this takes and `audit` has the edits
    in order: Keep 0, Rerole 2, Delete 3, Insert 2, and 1 for each truncated
    turn that stays; of equally cheap ones, the first in ASCII order. A null
    role or text counts as empty. Other columns are ignored.
    """
    place = F.monotonically_increasing_id()
    ordered = stored(turns.selectExpr("conv_id", "cast(turn as long) turn", "coalesce(role, '') role", "coalesce(text, '') text")
                     .withColumn("row", place).orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text", "row").drop("row")
                     .withColumn("place", place), "turns")
    checked = stored(_faults(ordered), "faults")
    # monotonically_increasing_id has the number of the part in its upper bits and counts by one within it.
    letters = F.concat(F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?"), "fault")
    whole = Window.partitionBy("conv_id").orderBy("part")
    parts = stored(checked.groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.min("place").alias("start"), F.sort_array(F.collect_list(F.struct("place", letters.alias("x")))).alias("xs"))
        .select("conv_id", "part", "start", F.array_join("xs.x", "").alias("letters"))
        .withColumns({"before": F.lag(F.left(F.right("letters", F.lit(2)), F.lit(1)), 1, "").over(whole),
                      "is_last": F.lead("part").over(whole).isNull()}), "parts")
    planned = stored(_with_borders(parts).mapInArrow(_plan, PLAN_DDL), "edits")
    joined = F.sort_array(F.collect_list(F.struct("part", F.array_join("edits", "").alias("x"))))
    report = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated"))).join(
        planned.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                       F.array_join(joined["x"], "").alias("audit")), "conv_id")
    edits = planned.select("start", F.posexplode(F.arrays_zip("edits", "roles")).alias("i", "x")).select(
        (F.col("start") + F.col("i")).alias("place"), F.posexplode(F.split("x.edits", "")).alias("step", "edit"),
        F.col("x.roles").alias("roles")).where("edit <> 'D'")
    role = F.substring("roles", F.col("step") + 1, F.lit(1))
    return Repair(report, edits.join(ordered, "place").select(
        "conv_id", "place", "step", "edit",
        F.when(role == "u", "user").when(role == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of its `role:text` lines, for turns as `repair_conversations` returns them.

    Lines stream through the hash, so a conversation may be longer than memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, current, running = [], [], None, None
        for batch in batches:
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if running is None or conv_id != current:
                    if running:
                        ids.append(current)
                        found.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(found, pa.string())], ["conv_id", "sha256"])
            ids, found = [], []
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch["conv_id"].type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line").mapInArrow(
        digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _faults(ordered: DataFrame) -> DataFrame:
    """Turns without their texts, and fault: the first letter of its name, or a hyphen."""
    marked = ordered.select("conv_id", "turn", "role", "place", F.sha2("text", 256).alias("said"),
                            F.col("text").rlike(SPOKEN).alias("spoken"), F.col("text").rlike(CLOSED).alias("closed"))
    repeated = marked.where("spoken").groupBy("conv_id", "role", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return marked.join(repeated, ["conv_id", "role", "said"], "left").select(
        "conv_id", "turn", "role", "place",
        F.when(~F.col("spoken"), "b").when(F.col("place") > F.col("first"), "d").when(~F.col("closed"), "t").otherwise("-").alias("fault"))


def _symbols(letters: str) -> str:
    """One of turn_edits.SYMBOLS for each pair of role and fault."""
    return "".join("-" if fault in "bd" else role.translate(TRUNCATED_ROLES) if fault == "t" else role
                   for role, fault in zip(letters[::2], letters[1::2]))


def _with_borders(parts: DataFrame) -> DataFrame:
    """`parts` with after, the vector of costs behind each, and state, what comes last before it."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for letters in batch["letters"].to_pylist():
                turns = Turns(_symbols(letters))
                read = [turns.read_back(after) for after in range(len(VECTORS))]
                found.append([x for before, _, ends in read for x in (before, *(turns.edits(ends, state)[1] for state in range(4)))])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(found, pa.list_(pa.int32()))], ["conv_id", "part", "summary"])

    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        summaries, afters, states = table["summary"].to_pylist(), [0], [NOTHING]
        for summary in summaries[:0:-1]:
            afters.append(summary[5 * afters[-1]])
        afters.reverse()
        for summary, after in zip(summaries[:-1], afters):
            states.append(summary[5 * after + 1 + states[-1]])
        return pa.table({"conv_id": table["conv_id"], "part": table["part"], "after": pa.array(afters, pa.int32()), "state": pa.array(states, pa.int32())})

    conv_id = f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, part long"
    borders = parts.where("before <> '' or not is_last").select("conv_id", "part", "letters").mapInArrow(
        summarise, f"{conv_id}, summary array<int>").groupBy("conv_id").applyInArrow(chain, f"{conv_id}, after int, state int")
    return parts.join(borders, ["conv_id", "part"], "left").fillna(0, ["after", "state"]).selectExpr(
        "conv_id", "part", "start", "letters", "before", "is_last", "after", "state")


PLAN_DDL = "conv_id long, part long, start long, illegal long, cost long, edits array<string>, roles array<string>"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn of a part, with what is inserted around it, and the new roles: u, a or a dot where none changes."""
    for batch in batches:
        rows = []
        for r in batch.select(["letters", "before", "is_last", "after", "state"]).to_pylist():
            turns, roles = Turns(_symbols(r["letters"])), r["before"] + r["letters"][::2]
            vector, cost, ends = turns.read_back(r["after"])
            edits, last = turns.edits(ends, r["state"])
            if r["is_last"]:
                edits[-1] += CLOSING[last]
            if not r["before"]:
                cost += VECTORS[vector][NOTHING]
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
            rows.append((illegal, cost, edits, _new_roles(edits, r["letters"][::2], r["state"])))
        illegal, cost, edits, roles = zip(*rows) if rows else [()] * 4
        texts = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["part"], batch["start"], pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(edits, texts), pa.array(roles, texts)],
            ["conv_id", "part", "start", "illegal", "cost", "edits", "roles"])


def _new_roles(edits: list[str], roles: str, state: int) -> list[str]:
    found = []
    for edit, role in zip(edits, roles):
        new = ""
        for letter in edit:
            if letter == "D":
                new += "."
            elif letter == "K":
                new += "."
                state = {"u": USER, "a": ASSISTANT}.get(role, 1)
            else:
                state = NEXT[state]
                new += "u" if state == USER else "a"
        found.append(new)
    return found
