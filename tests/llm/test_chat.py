"""All chat turns here are made up for the tests."""

import random

from thermoguard.llm.chat import format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, copies string"


def say(conv, *turns):
    return [(conv, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(turns)]


def test_snapshots_collapse_into_the_longest(frame):
    rows = say(1, "hi") + say(2, "hi", "hello") + say(3, "hi", "hello", "how?") + say(4, "hi", "no") + say(5, "hi", "hello", "how?") + say(6, "hello")
    got = {r["conv_id"]: r for r in format_conversations(frame(rows, SCHEMA)).collect()}
    assert sorted(got) == [3, 4, 6]
    assert got[3]["copies"] == 2 and got[3]["n_turns"] == 3
    assert got[4]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>"


def test_equals_plain_version(frame):
    rng = random.Random(2)
    talks = {i: tuple(rng.choice("ab") for _ in range(rng.randint(1, 5))) for i in range(80)}
    want = {i for i, t in talks.items() if not any(len(u) > len(t) and u[: len(t)] == t or u == t and j < i for j, u in talks.items())}
    rows = [r for i, t in talks.items() for r in say(i, *t)]
    rng.shuffle(rows)
    assert {r["conv_id"] for r in format_conversations(frame(rows, SCHEMA)).collect()} == want


def test_odd_rows(frame):
    rows = say(1, "a", "b") * 3 + [(2, None, None, None, None), (None, 0, "user", "lost", "x"), (3, 0, "user", "a<|im_end|>b", "x"), (4, 0, "user", "z" * 100_000, None), (5, 1, "user", "two", None), (5, 1, "user", "one", None)]
    got = {r["conv_id"]: r for r in format_conversations(frame(rows, SCHEMA)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5] and got[1]["n_turns"] == 2 and got[5]["n_turns"] == 2
    assert got[2]["text"] == "<|im_start|>unknown\n<|im_end|>"
    assert got[3]["text"].count("<|im_end|>") == 1 and len(got[4]["text"]) > 100_000
    assert format_conversations(frame(rows, SCHEMA).where("false")).count() == 0
