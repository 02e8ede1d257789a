"""Repairs against a search through all edits, one conversation at a time.  All turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from geoenrich.llm.conversation_repair import mark_faults, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, copy string"
GOOD = re.compile("(s?(ua)+)?")


def plain_repair(turns):
    """The least (cost, audit, repaired turns) of one conversation of (role, text, fault): edits grown, cheapest first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(turns) and GOOD.fullmatch(roles):
            return cost, audit, out
        if (i, roles[-1:], len(roles) == 0) in seen:
            continue
        seen.add((i, roles[-1:], len(roles) == 0))

        def go(extra, edit, to, role=None, text=""):
            after = roles if role is None else roles + (role[:1] or "?")
            if role is None or any(GOOD.fullmatch(after + end) for end in ("", "a", "ua")):
                heapq.heappush(heap, (cost + extra, audit + edit, to, after, out if role is None else (*out, (role, text))))

        for role in ("user", "assistant"):
            go(2, "I", i, role)
        if i < len(turns):
            role, text, fault = turns[i]
            go(3, "D", i + 1)
            if fault not in ("blank", "duplicate"):
                own = int(fault == "truncated")
                go(own, "K", i + 1, role, text)
                for other in ("user", "assistant"):
                    go(2 + own, "R", i + 1, other, text)


def plain_report(rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    turns, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, out = plain_repair(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    faults = [sum(f == k for *_, f in turns) for k in ("blank", "duplicate", "truncated")]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *faults, illegal, cost, audit, digest)


def made_up(seed, conversations, longest, roles):
    rng = random.Random(seed)
    talks = {}
    for conv in range(conversations):
        talks[conv] = [
            (rng.choice([i, i, i, i + 1]) * 3 + 1, rng.choice(roles), rng.choice(["Yes.", "No!", " \t", "", f"so {i}", f"well {i}. ", f"is {i}?\n"]) + "")
            for i in range(rng.randrange(1, longest))
        ]
        # Turns of the same number have no order of their own but by role.
        talks[conv] = list({(t, r): (t, r, x) for t, r, x in talks[conv]}.values())
    return talks


def report(spark, talks, piece):
    rows = [(c, t, r, x, "other") for c, talk in talks.items() for t, r, x in talk]
    random.Random(1).shuffle(rows)
    found = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3), piece).collect()
    return {r[0]: tuple(r[1:]) for r in found}


@pytest.mark.parametrize("piece", [3, 10_000])
def test_repairs_are_the_cheapest_and_least(spark, piece):
    talks = made_up(3, 150, 14, ["user", "assistant", "user", "assistant", "system", "tool", None])
    talks[None] = [(1, "user", "Hello."), (2, "user", "Hello."), (None, None, None)]
    got = report(spark, talks, piece)
    assert got == {c: plain_report(t) for c, t in talks.items()}


@pytest.mark.parametrize("roles", [["user", "assistant"], ["tool"], ["system"]])
def test_one_long_conversation_in_many_pieces(spark, roles):
    talks = {7: [(i, roles[i % len(roles)], f"{i}.") for i in range(700)], 8: [(i, "user", "Same.") for i in range(300)]}
    assert report(spark, talks, 5) == {c: plain_report(t) for c, t in talks.items()}


def test_repaired_turns(spark):
    rows = [(1, 1, "system", "Be kind.", None), (1, 2, "assistant", "Hi.", None), (1, 3, "user", "Bye", None)]
    found = repair_conversations(mark_faults(spark.createDataFrame(rows, SCHEMA))).first()
    assert [tuple(t) for t in found.turns] == [("system", "Be kind."), ("user", ""), ("assistant", "Hi.")]
    assert (found.audit, found.cost) == ("KIKD", 5)


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
