"""Structure repair: the cheapest edits that make a conversation take turns again.

A sound conversation is empty, or an optional system message followed by
one or more pairs of a user's and an assistant's message.  A depth-first
branch and bound looks for the edits: an explicit stack of partial repairs, a lower bound for the
messages still to come, the best full repair so far, and a table of the best way to
each node, which ends every worse or equal way to it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What a conversation has had so far: nothing, a system message, up to a user's message, up to an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker that is due in each state, and the state after them.
DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (START, ASSISTANT)

_FILLED = re.compile(r"[^ \t\n\x0b\f\r]")
_END = re.compile(r"[.!?][ \t\n\x0b\f\r]*\Z")


def faults(messages: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): no text, said before by the same role, or no end of a sentence."""
    seen, found = set(), []
    for message in messages:
        text = message[1]
        found.append(BLANK if not _FILLED.search(text) else DUPLICATE if message in seen else None if _END.search(text) else TRUNCATED)
        seen.add(message)
    return found


def illegal_neighbours(roles: list[str]) -> int:
    """Neighbouring roles whose initials are not system-user, user-assistant or assistant-user."""
    return sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _ways(role: str, fault: str | None, state: int) -> list[tuple[int, str, int]]:
    """What may be done with a message in ``state``: cost, edit and the state after it."""
    due, after = DUE[state]
    ways = [(DELETE_COST, DELETE, state)]
    if fault in (None, TRUNCATED):
        stays, initial = TRUNCATED_COST if fault else 0, role[:1]
        ways.append((stays, KEEP, after) if initial == due[0] else (stays + REROLE_COST, REROLE, after))
        if initial == "s" and state == START:
            ways.append((stays, KEEP, SYSTEM))
    return ways


def _least_costs(roles: list[str], found: list[str | None]) -> list[dict[int, int]]:
    """For each place and state, a cost that no repair of the messages from there on can undercut."""

    def with_insertions(least: dict[int, int]) -> dict[int, int]:
        for state in (USER, ASSISTANT, USER, START, SYSTEM):
            least[state] = min(least[state], INSERT_COST + least[DUE[state][1]])
        return least

    never = INSERT_COST * (len(roles) + 2)
    bounds = [with_insertions({state: 0 if state in COMPLETE else never for state in DUE})]
    for role, fault in zip(reversed(roles), reversed(found)):
        bounds.append(with_insertions({state: min(cost + bounds[-1][after] for cost, _, after in _ways(role, fault, state)) for state in DUE}))
    return bounds[::-1]


def cheapest_edits(roles: list[str], found: list[str | None]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, in order; of equally cheap ones the least in ASCII order.

    Messages are kept (free), given the role that is due (1) or deleted (2),
    and a message without text may be inserted anywhere (5).  Blank and
    duplicate messages must go; a truncated one that stays costs 5 more.
    """
    bounds = _least_costs(roles, found)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, START)]
    while stack:
        cost, edits, at, state = stack.pop()
        if best and (cost + bounds[at][state], edits) > (best[0], best[1][: len(edits)]):
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(roles) and state in COMPLETE:
            best = min(best or (cost, edits), (cost, edits))
            continue
        ways = [(cost + INSERT_COST, edits + INSERT, at, DUE[state][1])]
        if at < len(roles):
            ways += [(cost + more, edits + edit, at + 1, after) for more, edit, after in _ways(roles[at], found[at], state)]
        # The most promising way is taken first, so a good full repair soon ends the others.
        stack.extend(sorted(ways, key=lambda way: (way[0] + bounds[way[2]][way[3]], way[1]), reverse=True))
    return best


def repaired_messages(messages: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) that ``edits`` leave and insert."""
    left, state, rest = [], START, iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit == KEEP and state == START and role[:1] == "s":
            state = SYSTEM
        else:
            due, state = DUE[state]
            role = role if edit == KEEP else due
        left.append((role, text))
    return left


def _repair(batches):
    """One conversation a row: its messages in order, each with turn, role and text."""
    for batch in batches:
        rows = []
        for conv_id, conversation in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            items = conversation.as_py()
            turns = [m["turn"] for m in items if m["turn"] is not None]
            messages = [(m["role"], m["text"]) for m in items]
            found, roles = faults(messages), [role for role, _ in messages]
            cost, edits = cheapest_edits(roles, found)
            rows.append(
                {
                    "conv_id": conv_id,
                    "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
                    **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
                    "illegal": illegal_neighbours(roles),
                    "cost": cost,
                    "audit": edits,
                    "repaired": [{"role": role, "text": text} for role, text in repaired_messages(messages, edits)],
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_REPAIRED)


_MESSAGE = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
_REPAIRED = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()), ("repaired", pa.list_(_MESSAGE))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired messages of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and truncated
    (messages by their first fault), illegal (neighbours out of turn), cost, audit
    (the initials of the edits Keep, Rerole, Delete and Insert) and repaired (role and text of each message left).

    Messages go by turn, nulls first; those of equal turn by role, then text.  A null role or text counts as one
    space, so it is no speaker and a blank text.  Equal rows are duplicates of each other; rows without a conv_id form one conversation.
    A conversation is one row of the result, so its messages are brought together in one task;
    different conversations never are held at the same time beyond a batch.
    """
    message = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return conversations.mapInArrow(_repair, f"conv_id long, {counts}, audit string, repaired array<struct<role:string,text:string>>")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cost of the cheapest repair for every conv_id of ``conversations``, with a digest of the repaired messages.

    A conversation of which ``turns`` has no message is empty: it has no fault and needs no edit.
    """
    lines = F.array_join(F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    found = repair_conversations(turns).select(F.col("conv_id").alias("found_id"), *_COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in _COUNTS], F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
