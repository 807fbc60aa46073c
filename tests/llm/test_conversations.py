"""Conversation repair against trying every edit."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from rankflow.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
WHOLE = re.compile("(s?(ua)+)?")
WHITE = " \t\n\v\f\r"


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        said = text.rstrip(WHITE)
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, audit and text of the best repair, found by trying all of them with up to two insertions at each place."""
    best = None
    ways = []
    for (_, role, text), fault in zip(turns, faults_of(turns), strict=True):
        extra = 3 * (fault == "truncated")
        own = [(4, "D", None)]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", (role, text)), *((3 + extra, "R", (r, text)) for r in ("user", "assistant"))]
        ways.append(own)
    gaps = [[*itertools.product(("user", "assistant"), repeat=n)] for n in range(3)]
    inserts = [g for gap in gaps for g in gap]
    for chosen in itertools.product(*ways):
        for added in itertools.product(inserts, repeat=len(turns) + 1) if len(turns) < 3 else itertools.product(inserts[:3], repeat=len(turns) + 1):
            audit, rows, cost = "", [], 0
            for i, new in enumerate(added):
                audit, cost, rows = audit + "I" * len(new), cost + 3 * len(new), rows + [(r, "") for r in new]
                if i < len(chosen):
                    price, letter, row = chosen[i]
                    audit, cost, rows = audit + letter, cost + price, rows + ([row] if row else [])
            if WHOLE.fullmatch("".join(r[:1] or "-" for r, _ in rows)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in rows))
    return best


def expected(turns):
    turns = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    found, numbers = faults_of(turns), [n for n, _, _ in turns if n is not None]
    cost, audit, text = cheapest(turns)
    roles = [r[:1] for _, r, _ in turns]
    return {
        "turns": len(turns), "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        "blank": found.count("blank"), "duplicate": found.count("duplicate"), "truncated": found.count("truncated"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
    }


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["Yes.", "No!  ", "cut off", "", None, "\n", "Why?"]
    made_up = {c: [(rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 2, 3, 3, 4]))] for c in range(120)}
    rows = [(c, *turn) for c, turns in made_up.items() for turn in turns]
    rng.shuffle(rows)
    got = {r["id"]: r.asDict() for r in conversations.summaries(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key, turns in made_up.items():
        assert {k: v for k, v in got[key].items() if k != "id"} == expected(turns), turns
    assert len(got) == len(made_up)


def test_a_long_conversation_is_repaired_across_batches(spark):
    turns = [(7, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(30_001)]
    turns[12_345] = (7, 12_345, "assistant", "")
    docs = spark.createDataFrame([*turns, (8, 0, "user", "Alone.")], SCHEMA).repartition(5)
    got = {r["id"]: r for r in conversations.summaries(docs).collect()}
    # Without the blank turn two user turns meet, and the last one has no answer.
    assert got[7]["cost"] == 4 + 3 + 3 and got[7]["turns"] == 30_001
    assert len(got[7]["audit"]) == 30_003 and got[8]["audit"] == "KI"
    kept = conversations.repaired(docs).where("id = 7 and edit <> 'D'").orderBy("place").collect()
    assert [r["role"] for r in kept] == ["user", "assistant"] * (len(kept) // 2)
    text = "\n".join(f"{r['role']}:{r['text']}" for r in kept)
    assert hashlib.sha256(text.encode()).hexdigest() == got[7]["repaired_sha256"]


def test_odd_tables(spark):
    assert conversations.summaries(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame(
        [("x", 1, "user", "Hi.", "a", 1), ("x", 1, "user", "Hi.", "a", 1), (None, None, None, None, None, None)],
        "conv_id string, turn int, role string, text string, id string, place int",  # extra columns named as those of the result
    )
    got = {r["id"]: r["audit"] for r in conversations.summaries(docs).collect()}
    assert got == {"x": "KDI", None: "D"}
    long_text = spark.createDataFrame([(1, 0, "user", "a b " * 500_000 + "."), (1, 1, "assistant", "Yes.")], SCHEMA)
    assert conversations.summaries(long_text).first()["cost"] == 0
