import random
import re
from collections import Counter

import pytest

from thermoguard.llm import phrases
from thermoguard.llm.phrases import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, top, least, inside):
    """Count every phrase of every length."""
    out = []
    for lang in {d[0] or "und" for d in docs}:
        f = Counter()
        for own, text in docs:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
                    w = re.findall(r"[^\x20\x09]+", piece)
                    f.update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
        n = sum(a for p, a in f.items() if len(p) == 1)
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = set()
        for p, a in kept.items():
            for k in range(2, len(p)):
                dropped |= {p[i : i + k] for i in range(len(p) - k + 1) if 100 * a >= inside * f[p[i : i + k]]}
        rows = []
        for p in kept.keys() - dropped:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def made(seed):
    r = random.Random(seed)
    fixed = ["New York city hall", "once upon a time", "of the", "é x ÀB", "a a a a a"]
    words = [*"abcdefgh", "the", "of", "hall", "York", "time"]
    say = lambda: "".join(r.choice([r.choice(fixed), r.choice(words), r.choice(words)]) + r.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(r.randint(0, 40)))
    return [(r.choice(["en", "en", "de", None]), say()) for _ in range(250)] + [("fr", None), ("fr", ""), ("en", "a b " * 3000)]


@pytest.mark.parametrize(("top", "per_pass"), [(5, 500_000), (12, 60), (1000, 500_000)])
def test_equals_counting_everything(frame, monkeypatch, top, per_pass):
    monkeypatch.setattr(phrases, "PHRASES_PER_PASS", per_pass)
    docs = made(top)
    rows = mine_phrases(frame([(*d, 1) for d in docs], "lang string, text string, phrase int"), top=top, least=8, inside_percent=80).collect()
    assert sorted(tuple(r) for r in rows) == plain(docs, top, 8, 80) != []


def test_hopeless_phrases_are_never_extended(frame, monkeypatch):
    extended, original = [], phrases._extensions

    def watched(coded, picked, *rest):
        extended.append(picked.count())
        return original(coded, picked, *rest)

    monkeypatch.setattr(phrases, "_extensions", watched)
    monkeypatch.setattr(phrases, "PHRASES_PER_PASS", 10)
    common = [("en", f"w{i} v{j} w{i}") for i in range(12) for j in range(12)] * 3
    mine_phrases(frame([*common, *[("en", "holy grail")] * 40], "lang string, text string"), top=1, least=3).collect()
    assert extended == [10]


def test_no_documents(frame):
    assert mine_phrases(frame([("en", "a")], "lang string, text string").where("false")).count() == 0
