import random
import re
from collections import defaultdict
from itertools import product

from indicata.llm.repair import BLANK, DUPLICATE, FINE, TRUNCATED, cheapest_edits, plan_repairs, repaired_digests, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, cost string, audit string"


def all_repairs(roles, faults, inserts):
    """Every allowed edit sequence with up to ``inserts`` insertions before each turn and at the end."""
    steps = []
    for role, fault in zip(roles, faults):
        extra = 5 * (fault == TRUNCATED)
        own = [(2, "D", "")]
        if fault not in (BLANK, DUPLICATE):
            own += [(extra, "K", role), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        steps.append(own)
    new = [[(5, "I", r) for r in rs] for k in range(inserts + 1) for rs in product("ua", repeat=k)]
    for edits in product(*[x for step in steps for x in (new, [[s] for s in step])], new):
        flat = [e for part in edits for e in part]
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in flat)):
            yield sum(e[0] for e in flat), "".join(e[1] for e in flat)


def test_edits_are_the_cheapest_and_least_of_all(spark):
    for n in range(4):
        for roles in product("suax", repeat=n):
            for faults in product(FINE + TRUNCATED + BLANK, repeat=n) if n < 3 else [(FINE, TRUNCATED, FINE), (FINE,) * 3]:
                assert cheapest_edits("".join(roles), "".join(faults)) == min(all_repairs(roles, faults, 1)), (roles, faults)


def test_a_very_long_conversation_is_repaired():
    assert cheapest_edits("ua" * 20_000 + "u", FINE * 40_001) == (2, "K" * 40_000 + "D")


def test_repairs_of_damaged_conversations(spark):
    # Made-up turns for the test, with lost, repeated, emptied and misattributed ones.
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(0, 7)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", None, ""])
            text = rng.choice(["Well.", "Well.", "é?", "cut off", " \t", "", None, f"No {turn}! \n"])
            rows += [(conv, turn if rng.random() < 0.9 else None, role, text, "x", "y")] * rng.choice([1, 1, 1, 2])
    rows += [(90, 2, "user", "Hello there.", None, None), (90, 5, "assistant", "Hi.", None, None)]
    turns = spark.createDataFrame(rows, TURNS)
    plans = plan_repairs(turns)
    got = {r["conv_id"]: r for r in plans.collect()}
    assert (got[90]["gaps"], got[90]["cost"], got[90]["audit"]) == (2, 0, "KK")
    given, repaired = defaultdict(list), defaultdict(list)
    space = lambda v: " " if v is None else v
    for conv, turn, role, text, *_ in rows:
        given[conv].append((turn is not None, turn or 0, space(role), space(text)))
    for r in repaired_turns(turns, plans).collect():
        repaired[r["conv_id"]].append((r["place"], r["role"], r["text"], r["edit"]))
    assert set(got) == set(given)
    for conv, own in given.items():
        own.sort()
        seen, faults = set(), ""
        for turn in own:
            bare = turn[3].strip(" \t\n\x0b\x0c\r")
            faults += BLANK if not bare else DUPLICATE if turn[2:] in seen else FINE if bare[-1] in ".!?" else TRUNCATED
            seen.add(turn[2:])
        plan = got[conv]
        roles = "".join(t[2][:1] or " " for t in own)
        assert (plan["blank"], plan["duplicate"], plan["truncated"]) == tuple(map(faults.count, (BLANK, DUPLICATE, TRUNCATED)))
        assert plan["illegal"] == sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        assert (plan["cost"], plan["audit"]) == cheapest_edits(roles, faults)
        left = sorted(repaired[conv])
        assert re.fullmatch("(s?(ua)+)?", "".join(r[1][0] for r in left))
        assert [r[3] for r in left] == [e for e in plan["audit"] if e != "D"]
        texts = iter([t[3] for t, e in zip(own, plan["audit"].replace("I", "")) if e != "D"])
        assert [r[2] for r in left] == ["" if r[3] == "I" else next(texts) for r in left]
    assert repaired_digests(turns, plans).count() == len(given)
    assert plan_repairs(turns.limit(0)).count() == 0
