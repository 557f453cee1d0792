import random
import re

from thermoguard.llm.licenses import find_notices

NOTICES = [("short", "one two three four five"), ("long", "a b c d e f g h i j k l m n o p q r s t"), ("twice", "go go now or go later on")]
PHRASES = {"red fox": "fox", "red red hen": "hen"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text, share=0.8):
    """Compare every block with every notice, and every place with every phrase."""
    words = WORD.findall((text or "").translate(LOWER))
    labels, best = set(), 0.0
    for label, notice in NOTICES:
        own = set(notice.split())
        half = 8
        while half < len(notice.split()):
            half *= 2
        for at in range(0, len(words), half):
            held = len(own & set(words[at : at + 2 * half])) / len(own)
            if held >= share:
                labels.add(label)
                best = max(best, held)
    places = {(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()}
    named = {label for _, label in places}
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(named), sorted(named | labels), 1.0 if named else best)


def found(docs):
    rows = find_notices(docs, NOTICES, PHRASES, containment=0.8).collect()
    return [(r["doc_id"], tuple(r)[1:]) for r in rows]


def test_equals_comparing_all_blocks(frame):
    r = random.Random(4)
    pool = " ".join([*(n for _, n in NOTICES), *PHRASES, "red the of É"]).split()
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(r.randint(0, 6)):
            parts += [r.choice(pool) for _ in range(r.randint(0, 12))]
            own = r.choice([*(n for _, n in NOTICES), *PHRASES]).split()
            parts += [w for w in own if r.random() > 0.1]
        texts.append("".join(w.upper() + r.choice([" ", "\n", ", ", "-"]) if r.random() < 0.3 else w + " " for w in parts))
    texts += [None, "", "...", "red", "É red foxK", "red fox " * 40_000, "red\nred-red HEN"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = dict(found(frame(rows, "doc_id long, text string, words int")))
    assert got == {i: plain(t) for i, t, _ in rows}


def test_repeated_rows_missing_ids_and_empty_tables(frame):
    docs = frame([(1, "a red fox"), (1, "a red fox"), (1, "red fox, red fox"), (None, "red fox"), (None, None)], "doc_id long, text string")
    got = sorted(((i or 0, row[1]) for i, row in found(docs)))
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 2)]
    assert found(docs.where("false")) == []


def test_known_notices(frame):
    texts = {
        1: "Intro.\nReleased under the MIT License.",
        2: "Licensed under CC BY-NC 4.0.",
        3: "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met:",
        4: "The driver lost his license under the bridge.",
    }
    got = {r["doc_id"]: r["labels"] for r in find_notices(frame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: ["mit"], 2: ["creative-commons", "non-commercial"], 3: ["bsd"], 4: []}
