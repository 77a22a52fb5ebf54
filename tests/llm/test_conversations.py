import functools
import hashlib
import random
import sys
from collections import defaultdict

import pytest

from salescope.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part int, kind string"
SPACE = " \t\n\x0b\x0c\r"


def brute_force(rows):
    """The report of one conversation, by trying all edits from the front."""
    rows = sorted(((r[1], r[2] or "", r[3] or "") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @functools.cache
    def best(at, before, inserts=0):
        """Cheapest edits from a turn on, ``before`` being the last two initials of the repaired roles."""
        ways = [(0, "", "")] if at == len(rows) and before in ("", "ua") else []
        call = "a" if before[-1:] == "u" else "u"
        name = {"u": "user", "a": "assistant"}[call]
        steps = [("I", call, 5, f"{name}:\n", at)] if inserts < 3 else []
        if at < len(rows):
            _, role, text = rows[at]
            steps.append(("D", "", 2, "", at + 1))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                steps.append(("R", call, 1 + extra, f"{name}:{text}\n", at + 1))
                if role[:1] == call or (role[:1] == "s" and not before):
                    steps.append(("K", role[0], extra, f"{role}:{text}\n", at + 1))
        for edit, initial, price, line, after in steps:
            if rest := best(after, (before + initial)[-2:], inserts + 1 if edit == "I" else 0):
                ways.append((price + rest[0], edit + rest[1], line + rest[2]))
        return min(ways, default=None)

    sys.setrecursionlimit(10_000)
    cost, edits, out = best(0, "")
    known = [r[0] for r in rows if r[0] is not None]
    initials = [r[1][:1] for r in rows]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256(out[:-1].encode()).hexdigest())


def invented(rng, conv_id, length):
    """Made-up turns with every kind of fault."""
    texts = ["Yes.", "No!", "Why?", "", " \t", None, "cut off", "Done.  ", "über…", "ok.\n"]
    roles = ["user", "assistant", "system", "tool", None, "unknown"]
    rows = []
    for turn in range(length):
        number = None if rng.random() < 0.05 else turn + rng.randrange(3)
        role = ["user", "assistant"][turn % 2] if rng.random() < 0.7 else rng.choice(roles)
        text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.randrange(1000)}" + rng.choice([".", "", "?"])
        rows += [(conv_id, number, role, text, 1, "x")] * rng.choice([1, 1, 1, 1, 2])
    return rows


def test_against_all_edits_with_a_conversation_over_many_partitions(spark):
    rng = random.Random(5)
    rows = [row for c in range(120) for row in invented(rng, c, rng.randrange(0, 9))]
    rows += invented(rng, 1000, 300) + invented(rng, None, 7)
    rng.shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in conversations.conversation_repairs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    by = defaultdict(list)
    for row in rows:
        by[row[0]].append(row)
    assert set(got) == set(by)
    for conv_id, own in by.items():
        assert got[conv_id] == brute_force(own), own


def test_parts_agree_with_the_whole():
    rng = random.Random(6)
    for _ in range(300):
        kinds = [rng.choice("suax") + rng.choice("---bdt") for _ in range(rng.randrange(1, 40))]
        edits, cost, _ = conversations.cheapest_edits(kinds)
        vector, total = conversations.costs_before(kinds, conversations._END)
        assert vector[0] + total == cost
        cut = rng.randrange(len(kinds) + 1)
        behind, _ = conversations.costs_before(kinds[cut:], conversations._END)
        first = conversations.cheapest_edits(kinds[:cut], 0, behind, False)
        second = conversations.cheapest_edits(kinds[cut:], first[2])
        assert (first[0] + second[0], first[1] + second[1]) == (edits, cost)


def test_repaired_turns_alternate(spark):
    rng = random.Random(7)
    rows = [row for c in range(20) for row in invented(rng, c, 12)]
    frame = spark.createDataFrame(rows, SCHEMA)
    by = defaultdict(list)
    for r in conversations.repaired_turns(frame).orderBy("conv_id", "part", "place").collect():
        by[r["conv_id"]].append((r["role"], r["text"]))
    reports = {r["conv_id"]: r["repaired_sha256"] for r in conversations.conversation_repairs(frame).collect()}
    for conv_id, turns in by.items():
        initials = "".join(role[0] for role, _ in turns).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)
        assert reports[conv_id] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, 0, None)] * 3])
def test_nothing_to_keep(spark, rows):
    got = conversations.conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 0, 3, 0, 0, 2, 6, "DDD", hashlib.sha256(b"").hexdigest())] * bool(rows)
