"""Shared beginnings and repairs of conversations against plain Python, on small made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lathe.llm import turn_repair
from lathe.llm.prefix_tree import prefix_tree
from lathe.llm.turn_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, position long, depth string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _sequences(rows) -> dict[int, list[tuple]]:
    """Conversations as role and text, in the order that the library states; the last row fields clash on purpose."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(v)] for c, v in turns.items()}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["a.", "b!", "cut", " ", None, "long text? \n", "é."]
    rows = [(c, r.choice([k, k, None, k * 700]), r.choice(roles), r.choice(texts), 0, "x") for c in range(60) for k in range(r.randint(1, 7))]
    # One long conversation and one that repeats a shorter one, then goes on.
    rows += [(100, k, r.choice(roles[:3]), f"{k % 1500} {r.choice(['.', '', '!'])}", 0, "x") for k in range(3000)]
    rows += [(101, k, role, text, 0, "x") for k, (role, text) in enumerate(_sequences(rows)[100][:900])]
    return [*rows, rows[5], (None, 1, "user", "no conversation", 0, "x")]


def test_tree_matches_plain_python(spark, rows):
    conversations = _sequences(rows) | {500: [], 7_000_000: []}
    nodes, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    # A beginning is named by its digest, since those of the long conversation are long.
    above, last, depth = {}, {"": ""}, {"": 0}
    for c, turns in sorted(conversations.items()):
        name = ""
        nodes[name].append(c)
        for turn in turns:
            name, before = _sha(f"{name}{turn}"), name
            above[name], last[name], depth[name] = before, turn[1], depth[before] + 1
            nodes[name].append(c)
    for name in above:
        children[above[name]].append(name)
    for name in sorted(nodes, key=depth.get, reverse=True):
        leaves[name] = sum(leaves[k] for k in children[name]) or 1
        saved[name] = (len(nodes[name]) - 1) * len(last[name]) + sum(saved[k] for k in children[name])
    want = [(m[0], depth[k], nodes[above[k]][0] if k else None, len(m), len(children[k]), leaves[k], saved[k],
             _sha(",".join(str(c) for c in m if len(conversations[c]) == depth[k]))) for k, m in nodes.items()]
    extra = spark.createDataFrame([(500,), (7_000_000,), (None,), (3,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA), extra).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _best(turns: list[tuple[str, str, bool, int]]) -> tuple[int, str, tuple]:
    """Least cost, first list of edits and result, by trying every edit of every turn in sequence."""
    def follows(state: str, role: str) -> bool:
        return role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[state]

    def insert(ways: dict) -> dict:
        for _ in range(3):
            for state, (cost, edits, out) in list(ways.items()):
                for role in ("user", "assistant"):
                    way = (cost + 2, edits + "I", (*out, (role, "")))
                    if follows(state, role) and (role[0] not in ways or way[:2] < ways[role[0]][:2]):
                        ways[role[0]] = way
        return ways

    ways = insert({"": (0, "", ())})
    for role, text, must_go, truncated in turns:
        after: dict = {}
        for state, (cost, edits, out) in ways.items():
            tries = [(state, (cost + 3, edits + "D", out))]
            if not must_go:
                tries += [(new[:1], (cost + price + truncated, edits + name, (*out, (new, text))))
                          for new, price, name in ((role, 0, "K"), ("user", 2, "R"), ("assistant", 2, "R")) if new and follows(state, new)]
            for to, way in tries:
                if to not in after or way[:2] < after[to][:2]:
                    after[to] = way
        ways = insert(after)
    return min(ways[k] for k in ("", "a") if k in ways)


@pytest.mark.parametrize("block", [256, 3])
def test_repairs_match_plain_python(spark, rows, monkeypatch, block):
    """With short blocks, most conversations cross several."""
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rows = [r for r in rows if r[0] != 100 or r[1] < 1200]
    want = {}
    for c, turns in _sequences(rows).items():
        seen, marked, faults = set(), [], []
        for role, text in turns:
            core = text.rstrip(turn_repair.WHITE_SPACE)
            faults.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
            seen.add((role, text))
            marked.append((role, text, faults[-1] in ("blank", "duplicate"), int(faults[-1] == "truncated")))
        cost, edits, out = _best(marked)
        numbers = {r[1] for r in rows if r[0] == c and r[1] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns[:-1], turns[1:], strict=True))
        want[c] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
                   _sha("\n".join(f"{a}:{b}" for a, b in out)))
    want[900] = (0, 0, 0, 0, 0, 0, "", _sha(""))
    ids = spark.createDataFrame([(c,) for c in (*want, 900, None)], "conv_id long")
    got = repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(none).count() == repaired_turns(none).count() == repair_report(none).count() == 0
