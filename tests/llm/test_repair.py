"""The conversations here are made up for the tests, with faults put in on purpose."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from tabulae.llm.repair import _code, cheapest_edits, repair_turns, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(turns):
    """All edits up to the least cost, tried one by one: (cost, audit, repaired turns)."""

    @lru_cache(maxsize=None)
    def rest(at, roles):
        options = []
        if SOUND.fullmatch(roles) and at == len(turns):
            options.append((0, "", ()))
        if len(roles) < 2 * len(turns) + 3:
            for new in ("user", "assistant"):
                if roles[-1:] != new[0]:
                    cost, audit, kept = rest(at, roles + new[0])
                    options.append((2 + cost, "I" + audit, ((new, ""), *kept)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, audit, kept = rest(at + 1, roles)
            options.append((3 + cost, "D" + audit, kept))
            if fault not in ("blank", "duplicate"):
                for edit, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    cost, audit, kept = rest(at + 1, roles + (new[:1] or "?"))
                    options.append((price + (fault == "truncated") + cost, edit + audit, ((new, text), *kept)))
        return min(options, default=(99, "", ()))

    return rest(0, "")


def faults_of(turns):
    out, seen = [], set()
    for role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def made_up(rng, n):
    texts = ["yes.", "no", "so?", "", "\n ", "that is it!  "]
    return [(rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(texts)) for _ in range(n)]


def test_edits_equal_trying_all():
    rng = random.Random(2)
    for _ in range(150):
        turns = faults_of(made_up(rng, rng.randrange(5)))
        assert "".join(e for e, _ in cheapest_edits(bytes(_code(r, f) for r, _, f in turns))) == brute_force(tuple(turns))[1]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 8, 9, 10, 99, 100, 20_000])
def test_long_conversations_come_out_sound(n):
    rng = random.Random(n)
    codes = bytes(rng.randrange(9) for _ in range(n))
    edits = list(cheapest_edits(codes))
    assert sum(edit != "I" for edit, _ in edits) == n
    assert SOUND.fullmatch("".join("?sua"[role] for edit, role in edits if edit != "D"))


def test_reports_equal_a_repair_by_hand(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for conv in range(40):
        turns = faults_of(made_up(rng, rng.randrange(1, 5)))
        numbers = sorted(rng.sample(range(9), len(turns)))
        rows += [(conv, n, r, t) for n, (r, t, _) in zip(numbers, turns, strict=True)]
        cost, audit, kept = brute_force(tuple(turns))
        count = [sum(f == fault for _, _, f in turns) for fault in ("blank", "duplicate", "truncated")]
        initials = [r[:1] for r, _, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        want[conv] = (numbers[-1] - numbers[0] + 1 - len(numbers), *count, illegal, cost, audit, digest)
    rng.shuffle(rows)
    got = report_repairs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == want


def test_edits_tell_what_became_of_each_turn(spark):
    rows = [(1, 3, "assistant", "Fine."), (1, None, "system", "Be kind."), (1, 5, "bot", "and"), (1, 3, "assistant", "Fine."), (1, 4, "user", None)]
    edits = repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(e.edit, e.turn, e.old_role, e.role, e.text, e.fault, e.cost) for e in edits] == [
        ("K", None, "system", "system", "Be kind.", None, 0),
        ("I", None, None, "user", "", None, 2),
        ("K", 3, "assistant", "assistant", "Fine.", None, 0),
        ("D", 3, "assistant", None, "Fine.", "duplicate", 3),
        ("D", 4, "user", None, "", "blank", 3),
        ("D", 5, "bot", None, "and", "truncated", 3),
    ]


def test_odd_tables(spark):
    assert report_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, 1), (7, 1, "user", "é" * 300_000 + "?", 2), (7, 2, "assistant", "a.", 3)]
    got = {r.conv_id: r for r in report_repairs(spark.createDataFrame(rows, SCHEMA + ", place long")).collect()}
    assert (got[None].audit, got[None].gaps, got[7].audit, got[7].cost) == ("D", 0, "KK", 0)
