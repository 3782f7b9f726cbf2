"""Preference pairs against a plain rendering (all turns are made up)."""

from __future__ import annotations

import random

from monthstar.llm.preferences import TURN, format_pairs, gather_turns


def pair_plainly(a, b):
    a, b, n = a or [], b or [], 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    show = lambda t: f"<|im_start|>{t[0] or ''}\n{t[1] or ''}<|im_end|>\n"
    rest = lambda turns: [(show(t), t[0] == "assistant") for t in turns[n:]]
    return n, "".join(map(show, a[:n])), rest(a), rest(b)


def test_same_as_a_plain_rendering(spark):
    rng = random.Random(6)
    turns = [("user", "hi"), ("assistant", "hello"), ("assistant", None), (None, "hi"), ("user", ""), ("system", "be kind")]
    some = lambda: None if rng.random() < 0.1 else [rng.choice(turns) for _ in range(rng.randint(0, 5))]
    rows = []
    for i in range(200):
        a = some()
        b = (a or [])[:rng.randint(0, 5)] + (some() or []) if rng.random() < 0.7 else some()
        rows.append((i, a, b, "x"))
    rows.append((200, rows[0][1], rows[0][1], "x"))
    pairs = spark.createDataFrame(rows, f"pair_id long, chosen {TURN}, rejected {TURN}, prompt string")
    found = {r.pair_id: (r.prompt_turns, r.prompt, [tuple(t) for t in r.chosen], [tuple(t) for t in r.rejected])
             for r in format_pairs(pairs).collect()}
    assert found == {i: pair_plainly(a, b) for i, a, b, _ in rows}
    assert format_pairs(pairs.limit(0)).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "user", "c"), (1, 0, "user", "a"), (1, None, None, None), (1, 2, "user", "c"), (2, 0, "user", "z")],
                                 "conv_id long, turn long, role string, text string")
    found = {r.conv_id: [t.text for t in r.turns] for r in gather_turns(rows).collect()}
    assert found == {1: [None, "a", "c", "c"], 2: ["z"]}
