"""Repair of conversations against a search through all edits.  All turns are made up for the tests."""

import itertools
import random

import pytest

from trailpulse.llm.repair import repair_conversations, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"
SPACE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.strip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, letters and remaining ``role:text`` of the best repair, by trying every letter for every turn and every number of insertions."""
    found = faults(turns)
    best = None
    for letters in itertools.product("KRD", repeat=len(turns)):
        for new in itertools.product(range(3), repeat=len(turns) + 1):
            audit, initials, rows, cost = "", [], [], 3 * sum(new)
            for k, letter in enumerate((*letters, "")):
                audit += "I" * new[k] + letter
                initials += ["?"] * new[k]
                rows += [None] * new[k]
                if not letter:
                    break
                cost += {"K": 0, "R": 3, "D": 4}[letter]
                if letter != "D":
                    cost += 3 * (found[k] == "truncated") + 1000 * (found[k] in ("blank", "duplicate"))
                    initials.append(turns[k][1][:1] or "-" if letter == "K" else "?")
                    rows.append((letter, turns[k]))
            if cost >= 1000 or (best and (cost, audit) >= best[:2]):
                continue
            system = initials[:1] == ["s"]
            want = ["s"] * system + ["ua"[k % 2] for k in range(len(initials) - system)]
            whole = len(want) == 0 or ((len(want) - system) % 2 == 0 and len(want) > system)
            if whole and all(a in ("?", b) for a, b in zip(initials, want)):
                names = {"u": "user", "a": "assistant"}
                said = [f"{names[w]}:" if r is None else f"{names[w] if r[0] == 'R' else r[1][1]}:{r[1][2]}" for r, w in zip(rows, want)]
                best = (cost, audit, said)
    return best


@pytest.mark.parametrize("parts", [3, 40])
def test_equals_a_search_through_all_edits(spark, parts):
    """With many ranges the turns of one conversation lie in several tasks."""
    draw = random.Random(parts)
    texts = ["Yes.", "No!", "well", "", " \n", "Why? ", "So.", "é", "x.y", "Go."]
    talks = {}
    for conv in range(40):
        roles = draw.choice([["user", "assistant"], ["user"], ["assistant"], ["system", "user", "assistant"], ["system", "tool", "", "user", "assistant"]])
        talks[conv] = sorted({(k, draw.choice(roles), draw.choice(texts)) for k in range(draw.randrange(1, 6))})
    rows = [(conv, *turn, "p", 1) for conv, own in talks.items() for turn in own]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
        found = {}
        for e in edits.orderBy("conv_id", "place", "step").collect():
            found.setdefault(e.conv_id, []).append(e)
        summary = {r.conv_id: r for r in repair_summary(edits).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for conv, own in talks.items():
        cost, audit, said = cheapest(own)
        assert "".join(e.edit for e in found[conv]) == summary[conv].audit == audit, (own, audit)
        assert [f"{e.role}:{e.text}" for e in found[conv] if e.edit != "D"] == said
        assert summary[conv].cost == cost
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert summary[conv].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert [summary[conv][f] for f in ("blank", "duplicate", "truncated")] == [faults(own).count(f) for f in ("blank", "duplicate", "truncated")]


def test_a_long_conversation_in_many_tasks_equals_one_in_a_single_task(spark):
    """Users only: the open edits never agree before the end."""
    rows = [(7, k, "user", f"Turn {k}.", "p", 1) for k in range(3001)] + [(7, 5, "user", "Turn 5.", "p", 1)]
    results = []
    for parts in ("1", "30"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(repair_summary(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]
    assert results[0][0].audit[:8] == "KIKRKRKD" and results[0][0].cost == 3 * 1501 + 4


def test_odd_turns(spark):
    rows = [(1, None, None, None, "p", 1), (1, None, "user", "Hi.", "p", 1), (1, 9, "user", "Hi.", "p", 1), (1, 6, "assistant", "Yes.", "p", 1), (None, 1, "user", "Hi.", "p", 1)]
    found = repair_summary(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.duplicate, r.audit) for r in found] == [(1, 2, 1, 1, "DKKD")]
    assert repair_summary(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
