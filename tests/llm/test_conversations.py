import hashlib
import re
from collections import defaultdict
from functools import cache

from tidelake.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


@cache
def cheapest(rows, i=0, state="", inserted=0):
    """Cost, edit letters and lines of the best repair of rows[i:], by trying every edit."""
    found = [(0, "", [])] if i == len(rows) and state in ("", "a") else []
    if inserted < 2:
        for role in ("user", "assistant"):
            if role[0] in FOLLOWERS[state]:
                cost, edits, lines = cheapest(rows, i, role[0], inserted + 1)
                found.append((cost + 5, "I" + edits, [f"{role}:", *lines]))
    if i < len(rows):
        own, text, fault = rows[i]
        cost, edits, lines = cheapest(rows, i + 1, state)
        found.append((cost + 2, "D" + edits, lines))
        if fault in ("", "truncated"):
            for edit, role, price in (("K", own, 0), ("R", "user", 1), ("R", "assistant", 1)):
                if role[:1] and role[0] in FOLLOWERS[state]:
                    cost, edits, lines = cheapest(rows, i + 1, role[0])
                    found.append((cost + price + 5 * bool(fault), edit + edits, [f"{role}:{text}", *lines]))
    return min(found) if found else (10**9, "", [])


def expected_report(conversations):
    """Reports of rows (conv_id, turn, role, text) by brute force."""
    grouped, reports = defaultdict(list), set()
    for conv, turn, role, text in conversations:
        grouped[conv].append((turn, role or "", text or ""))
    for conv, own in grouped.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        judged = []
        for n, (_, role, text) in enumerate(own):
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            seen = any((role, text) == r[1:] for r in own[:n])
            judged.append((role, text, "blank" if not visible else "duplicate" if seen else "" if visible[-1] in ".!?" else "truncated"))
        cost, edits, lines = cheapest(tuple(judged))
        turns = {t for t, _, _ in own if t is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        faults = [sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")]
        reports.add((conv, gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return reports


# The chat turns below are made up for the tests, faults included.
ROLES = ["user", "assistant", "system", None, "tool", "user", "assistant"]
TEXTS = ["One.", "Two!", None, "cut off", " \t", "Three?", "One.", "é ü.\n", "Four.", ""]


def chats():
    rows = [(c, t if (c + t) % 11 else None, ROLES[(c * t + c // 7) % 7], TEXTS[(c * 3 + t * t) % 10]) for c in range(60) for t in range(c % 7)]
    return [*rows, *rows[:9], (2**60 + 1, 2**59 + 1, "user", "Far apart."), (2**60 + 1, 2**59 + 3, "assistant", "Indeed.")]


def test_repairs_match_brute_force(spark):
    rows = chats()
    got = repair_report(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert {tuple(r) for r in got} == expected_report(rows)


def test_repaired_turns_alternate(spark):
    df = spark.createDataFrame([(*r, "x", 1) for r in chats()] + [(None, 1, "user", "Nobody's.", "x", 1)], SCHEMA)
    placed = defaultdict(dict)
    for r in repair_conversations(df).where("edit != 'D'").collect():
        placed[r["conv_id"]][r["place"]] = r["role"]
    assert placed and None not in placed
    for turns in placed.values():
        initials = "".join(turns[i + 1][0] for i in range(len(turns)))
        assert re.fullmatch("s?(ua)+", initials)


def test_state_is_carried_over_batches(spark):
    turns = [(1, t, "user" if t % 2 else "system", f"Turn {t}.") for t in range(500)]
    whole = repair_report(spark.createDataFrame([(*r, "x", 1) for r in turns], SCHEMA)).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert repair_report(spark.createDataFrame([(*r, "x", 1) for r in turns], SCHEMA)).collect() == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert whole[0]["audit"].startswith("KK") and len(whole[0]["audit"]) == 500


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0 and repair_conversations(empty).count() == 0
