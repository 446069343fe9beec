"""Faults in the structure of conversations, and their cheapest repair.

A repaired conversation is empty, or has an optional system turn and then user
and assistant in turn, ending with the assistant.  Each row is kept, given
another role or deleted, and empty turns can be inserted.  The choice is a
shortest path from the last row to the first.  The value of a way is one
integer: its high digits are the cost, its low digits the initials of its edits,
the first one highest, with zeros after the last.  So the smaller of two integers
is the cheaper way or, at equal cost, the one whose initials sort first.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.llm.batches import add_columns

BLANKS = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
LEGAL = {"su", "ua", "au"}  # initials of roles that may follow each other

# States of a conversation, by the initial of its last turn, and what each leads to.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = {"", "a"}
ROLES = {"u": "user", "a": "assistant"}

EDITS = "DIKR"  # delete, insert, keep, rerole: ascending, so digits sort like letters
DIGIT = 3  # bits


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # a row that stays though its text breaks off


def fault(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    """The first fault of a row; ``seen`` has the rows before it."""
    body = text.rstrip(BLANKS)
    if not body:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if body.endswith(ENDINGS) else "truncated"


def cheapest_edits(initials: list[str], faults: list[str | None], costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, given each row's role initial and fault."""
    longest = len(initials) * (1 + costs.delete / costs.insert) + 2
    width = DIGIT * (int(longest) + 1)
    low = (1 << width) - 1
    letters = {edit: EDITS.index(edit) + 1 << width - DIGIT for edit in EDITS}

    def before(edit: str, cost: int, way: int | None) -> int | None:
        """The way that starts with an edit and goes on as ``way``."""
        return None if way is None else ((way >> width) + cost << width) | letters[edit] | (way & low) >> DIGIT

    def least(*ways: int | None) -> int | None:
        return min((way for way in ways if way is not None), default=None)

    def with_inserts(ways: dict[str, int | None]) -> dict[str, int | None]:
        """Ways that may insert turns first; more than two in a row never pay."""
        insert = lambda way: before("I", costs.insert, way)
        after_user, after_assistant = least(ways["u"], insert(ways["a"])), least(ways["a"], insert(ways["u"]))
        return {
            "": least(ways[""], insert(after_user)), "s": least(ways["s"], insert(after_user)),
            "u": after_user, "a": after_assistant,
        }

    ways = with_inserts({state: 0 if state in ENDS else None for state in NEXT})
    for initial, found in zip(reversed(initials), reversed(faults)):
        left = {}
        extra = costs.truncated if found == "truncated" else 0
        for state, following in NEXT.items():
            options = [before("D", costs.delete, ways[state])]
            if found not in ("blank", "duplicate"):
                if initial in following:
                    options.append(before("K", extra, ways[following[initial]]))
                options += [before("R", costs.rerole + extra, ways[to]) for to in following if to in ROLES]
            left[state] = least(*options)
        ways = with_inserts(left)
    digits, audit = ways[""] & low, []
    for shift in range(width - DIGIT, -1, -DIGIT):
        digit = digits >> shift & (1 << DIGIT) - 1
        if not digit:
            break
        audit.append(EDITS[digit - 1])
    return ways[""] >> width, "".join(audit)


def edited(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns (role, text) that remain after the edits."""
    turns, state, left = [], "", iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[to] for to in NEXT[state] if to in ROLES)
        state = role[:1]
        turns.append({"role": role, "text": text})
    return turns


def repair(rows: list[dict], costs: Costs = Costs()) -> dict:
    """Faults and repair of one conversation, whose rows (turn, role, text) are in order."""
    turns = {row["turn"] for row in rows} - {None}
    told = [(row["role"] or "", row["text"] or "") for row in rows]
    seen: set[tuple[str, str]] = set()
    faults = []
    for row in told:
        faults.append(fault(*row, seen))
        seen.add(row)
    initials = [role[:1] for role, _ in told]
    cost, audit = cheapest_edits(initials, faults, costs)
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{kind: faults.count(kind) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": edited(told, audit),
    }


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    costs: Costs = Costs(),
) -> DataFrame:
    """One row for each conversation: its id, counts of faults, cost, audit and repaired turns.

    Rows are ordered by turn, null first, and rows of equal turn by role and text.
    A row's first fault counts: ``blank`` (no text), ``duplicate`` (role and text
    stood before) or ``truncated`` (doesn't end with a full stop, exclamation or
    question mark).  ``gaps`` are missing turn numbers, ``illegal`` pairs of rows
    whose roles may not follow each other.  ``audit`` has the initials of the
    edits in order (keep, rerole, delete, insert), and ``repaired`` the resulting
    roles and texts.  Blank and duplicate rows are always deleted.

    A null role or text is an empty one.  Rows with a null id are one
    conversation; other columns are left out.  A conversation is one row of the
    result, so it has to fit into one.
    """
    told = df.groupBy(F.col(conversation).alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
        ))).alias("rows")
    )
    said = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    fields = [
        *[T.StructField(name, T.LongType()) for name in COUNTS],
        T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(said)),
    ]
    types = {"audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}

    def compute(conversations: pa.Array) -> list[pa.Array]:
        results = [repair(rows, costs) for rows in conversations.to_pylist()]
        return [pa.array([r[f.name] for r in results], types.get(f.name, pa.int64())) for f in fields]

    return add_columns(told, "rows", fields, compute, keep_source=False).withColumnRenamed("id", conversation)
