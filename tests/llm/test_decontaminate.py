import random
import re

from pyspark.sql import functions as F

from thermoguard.llm.decontaminate import find_passages, hit_words, remove_passages


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text, items, window):
    """Every window of every item compared at every place."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(name)
    return len(own), len(hit), sorted(str(x) for x in found if x is not None)


def test_equals_plain_search(frame):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["a", "b", "É", "c1"]) + rng.choice(["", ",", "!"]) for _ in range(n))
    items = [(i, say(rng.choice([0, 1, 3, 5, 6, 12, 20]) if i else 9)) for i in range(14) if i != 1] + [(20, None), (None, say(7)), (0, say(8))]
    items = [x for x in items if len(words(x[1])) != 1]
    docs = [(i, say(rng.choice([0, 4, 30, 200]))) for i in range(60)] + [(99, None), (98, ""), (97, say(3000) + " " + items[0][1])]
    for most in (200_000, 30):
        found = find_passages(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string"), window=5, words_per_automaton=most)
        got = {r[0]: tuple(r[1:]) for r in found.select("doc_id", "n_words", hit_words(), "hit_items").collect()}
        assert got == {i: plain(t, items, 5) for i, t in docs}


def test_copies_and_long_items(frame):
    """Many items of one text, and one that is far longer than an automaton takes."""
    rng = random.Random(5)
    long = " ".join(f"w{rng.randrange(400)}" for _ in range(900))
    items = [(i, "One, two three four FIVE six" if i % 2 else "one two three four five six") for i in range(300)] + [(300, long), (301, "w1 w2")]
    cut = long.split()
    docs = [(i, " ".join(["x", *cut[i * 9 : i * 9 + 7], "y"])) for i in range(99)] + [(99, "zero one two three four five six"), (100, long)]
    found = find_passages(frame(docs, "doc_id long, text string"), frame(items, "item_id long, text string"), window=5, words_per_automaton=400)
    got = {r[0]: tuple(r[1:]) for r in found.select("doc_id", "n_words", hit_words(), "hit_items").collect()}
    assert got == {i: plain(t, items, 5) for i, t in docs}


def test_no_items_and_no_documents(frame):
    docs, items = frame([(1, "a b c")], "doc_id long, text string"), frame([(1, "a b c")], "item_id long, text string")
    assert find_passages(docs, items.where(F.lit(False))).first()["hit_items"] == []
    assert find_passages(docs.where(F.lit(False)), items).count() == 0


def test_passages_are_cut_out(frame):
    passage = " ".join(f"q{i}" for i in range(12))
    kept = " ".join(f"own{i}" for i in range(30))
    docs = frame([(1, f"{kept}. {passage}! End é", 5, "x"), (2, kept, None, "y"), (3, passage, 7, "z"), (4, None, 8, None), (5, "", 9, None)], "doc_id long, text string, n_words long, hit_items string")
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_passages(docs, frame([("i", passage)], "item_id string, text string")).collect()}
    assert got == {1: (f"{kept}. ! End é", 5, "x"), 2: (kept, None, "y"), 4: (None, 8, None), 5: ("", 9, None)}
