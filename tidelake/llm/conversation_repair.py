"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has user and assistant turns in alternation, from a user to an assistant
turn, after at most one system turn. Rows are partitioned by conversation and sorted by turn, and two passes
stream through them, carrying their state from one Arrow batch to the next:

* backwards, the cost of finishing the conversation from each state. It leaves the best edit from each state
  beside every row, in four letters.
* forwards, from the start, following these letters.

Between the passes Spark sorts the rows within their partition, so the letters of a conversation of any length
spill to disk with its rows, and no pass holds more than one batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States are named by the role of the last turn; NEXT is the user or assistant turn that may follow each.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

SOUND_PAIRS = {"su", "ua", "au"}
EDITED = ["conv_id", "edit", "place", "role", "text", "turn", "old_role", "fault"]


@cache
def best_edits(after: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], str]:
    """One backward step over a row: from the costs of finishing after it, the costs of finishing before it and
    the first edit to make in each state. Of equally cheap edits the first letter in the alphabet is taken, which
    gives the least of all cheapest edit strings. Costs are relative to the smallest one."""
    options = []
    for state, follower in enumerate(NEXT):
        costs = {DELETE: COSTS[DELETE] + after[state]}
        if fault not in (BLANK, DUPLICATE):
            kept = TRUNCATED_COST if fault == TRUNCATED else 0
            role = STATE_OF.get(initial)
            if role == follower or (role == SYSTEM and state == START):
                costs[KEEP] = kept + after[role]
            costs[REROLE] = COSTS[REROLE] + kept + after[follower]
        options.append(costs)
    least = [min(costs.values()) for costs in options]
    for _ in range(2):  # two inserted turns lead from any state to any that can be reached
        for state, follower in enumerate(NEXT):
            options[state][INSERT] = COSTS[INSERT] + least[follower]
            least[state] = min(least[state], options[state][INSERT])
    edits = "".join(min(costs, key=lambda edit: (costs[edit], edit)) for costs in options)
    return tuple(cost - min(least) for cost in least), edits


def look_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The backward pass, over rows from the last to the first of each conversation."""
    conversation, costs, left = None, AT_END, 0
    for batch in batches:
        edits, places = [], []
        for own, role, fault in zip(batch["conversation"], batch["old_role"], batch["fault"]):
            if own != conversation:
                conversation, costs, left = own, AT_END, 0
            costs, best = best_edits(costs, role[:1], fault)
            left += 1
            edits.append(best)
            places.append(left)
        yield batch.assign(edits=edits, rows_left=places)


def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forward pass, over rows from the first to the last of each conversation: one row per edit."""
    conversation, state, place = None, START, 0

    def insert() -> tuple:
        nonlocal state, place
        state, place = NEXT[state], place + 1
        return conversation, INSERT, place, ROLES[state], "", "", None, None

    for batch in batches:
        out = []
        for own, turn, role, text, fault, edits in zip(*(batch[c] for c in ("conversation", "turn", "old_role", "text", "fault", "edits"))):
            if own != conversation:
                while AT_END[state]:
                    out.append(insert())
                conversation, state, place = own, START, 0
            while edits[state] == INSERT:
                out.append(insert())
            edit = edits[state]
            if edit == DELETE:
                out.append((own, edit, None, None, text, turn, role, fault))
                continue
            state, place = STATE_OF[role[0]] if edit == KEEP else NEXT[state], place + 1
            out.append((own, edit, place, role if edit == KEEP else ROLES[state], text, turn, role, fault))
        yield _frame(out)
    out = []
    while AT_END[state]:
        out.append(insert())
    yield _frame(out)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=EDITED).astype({"place": "Int32"})


def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its edits in order."""
    summary = None
    for batch in batches:
        done = []
        for own, edit, _, role, text, turn, old_role, fault in zip(*(batch[c] for c in EDITED)):
            if summary is None or summary.conversation != own:
                done += [summary.row()] if summary else []
                summary = _Summary(own)
            summary.add(edit, role, text, turn, old_role, fault)
        yield pd.DataFrame(done, columns=_Summary.COLUMNS)
    yield pd.DataFrame([summary.row()] if summary else [], columns=_Summary.COLUMNS)


class _Summary:
    COLUMNS = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self, conversation: str) -> None:
        self.conversation, self.audit, self.cost, self.illegal = conversation, bytearray(), 0, 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns, self.repaired, self.any_kept = 0, hashlib.sha256(), False

    def add(self, edit: str, role: str | None, text: str, turn: str, old_role: str | None, fault: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COSTS[edit]
        if edit != DELETE:
            self.repaired.update(("\n" * self.any_kept + f"{role}:{text}").encode("utf-8", "replace"))
            self.any_kept = True
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
        self.illegal += self.last_initial is not None and self.last_initial + old_role[:1] not in SOUND_PAIRS
        self.last_initial = old_role[:1]
        if turn and int(turn) != self.last_turn:
            self.last_turn = int(turn)
            self.first_turn = self.last_turn if self.first_turn is None else self.first_turn
            self.turns += 1

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.repaired.hexdigest())


def _streamed(conversations: DataFrame, forward: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run a forward pass over all conversations, after faults and the backward pass."""
    texts = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("string").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("old_role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conversation", "old_role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise("")
    judged = texts.repartition("conversation").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    # integers with nulls would turn into floats in pandas, so turns travel as text
    backwards = judged.sortWithinPartitions(*[F.col(c).desc() for c in ("conversation", "turn", "old_role", "text", "copy")]) \
        .select("conversation", F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn"), "old_role", "text", "fault")
    planned = backwards.mapInPandas(look_ahead, "conversation string, turn string, old_role string, text string, "
                                                "fault string, edits string, rows_left long")
    forwards = planned.sortWithinPartitions("conversation", F.col("rows_left").desc()).drop("rows_left")
    kind = conversations.schema["conv_id"].dataType
    return forwards.mapInPandas(forward, schema).withColumn("conv_id", F.col("conv_id").cast(kind))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows go by
    turn, nulls first, then by role and text. A row's fault is ``blank`` (no text but white space; so is a null
    text), ``duplicate`` (an earlier row has the same role and text, as a repeated row does) or ``truncated`` (the
    text does not end in ``.``, ``!`` or ``?``), the first that holds. Blank and duplicate rows are deleted.
    A role counts by its first letter; a null role fits nowhere and is replaced. Rows without ``conv_id`` belong
    to no conversation and are left out. An empty table gives no rows.

    One row per edit: conv_id, edit (Keep, Rerole, Delete, Insert by first letter), place (in the repaired
    conversation, from 1; NULL if deleted), role and text after the repair, and the row's turn, old_role and
    fault (NULL for inserted turns).
    """
    schema = "conv_id string, edit string, place int, role string, text string, turn string, old_role string, fault string"
    edits = _streamed(conversations, follow, schema)
    return edits.withColumn("turn", F.nullif("turn", F.lit("")).cast("long")).withColumn("fault", F.nullif("fault", F.lit("")))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and repair of each conversation (see :func:`repair_conversations`), one row per conv_id.

    gaps (turn numbers missing between the first and the last), rows by fault, illegal (neighbours whose roles
    may not follow each other), cost, audit (the edits' letters in order) and repaired_sha256 (of the repaired
    ``role:text`` lines).
    """
    counts = ", ".join(f"{c} long" for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"))
    return _streamed(conversations, lambda batches: summarise(follow(batches)),
                     f"conv_id string, {counts}, audit string, repaired_sha256 string")
