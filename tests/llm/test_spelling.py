import random

from thermoguard.llm.spelling import document_spellings, group_spellings, near_words, pivot_places, words_in


def is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[start + 1 :] == b[start + 1 :]
    return a[start + 1 :] == b[start:] if len(a) > len(b) else a[start:] == b[start + 1 :]


def made(letters, shortest, count, seed):
    """Random words, with edits of each other."""
    r = random.Random(seed)
    words = {"".join(r.choice(letters) for _ in range(r.randint(shortest, shortest + 8))) for _ in range(count)}
    for w in sorted(words):
        i = r.randint(0, len(w))
        words |= {w[:i] + r.choice(letters) + w[i:], w[:i] + r.choice(letters) + w[i + 1 :], w[:i] + w[i + 1 :]}
    return sorted(w for w in words if len(w) >= shortest)


def test_near_words_equal_all_pairs(frame):
    words = [*made("abé", 5, 60, 1), *made("lmnopqrst", 5, 120, 2), "x" * 4000, "x" * 4001, "xyx" * 900]
    rows = near_words(frame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    want = {(a, b) for a in words for b in words if is_near(a, b)}
    assert {(r["word"], r["near"]) for r in rows} == want and len(want) > 500
    assert all((words[r["n"]], words[r["near_n"]]) == (r["word"], r["near"]) for r in rows)


def test_pivots_are_the_cheapest_pair():
    r = random.Random(3)
    for _ in range(300):
        word = "".join(r.choice("abcd") for _ in range(12))
        costs = {a + b: r.randint(1, 9) for a in "abcd" for b in "abcd"}
        places = sorted(r.sample(range(11), r.randint(3, 6)))
        i, j = pivot_places(word, places, costs)
        price = lambda i, j: costs[word[i : i + 2]] + costs[word[j : j + 2]]
        assert j - i >= 2 and price(i, j) == min(price(a, b) for a in places for b in places if b - a >= 2)


def test_forms_and_roots_equal_a_plain_version(frame):
    r = random.Random(7)
    counts = {w: r.choice([1, 2, 3, 4, 6, 9, 13, 40]) for w in [*made("abc", 4, 30, 5), "lonely"]}
    counts |= {"house": 100, "housé": 50, "housés": 25, "mousés": 3, "moused": 6}
    occurrences = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    kept = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    form, want = {}, {}
    for w, n in kept.items():
        near = sorted((-kept[v], v) for v in kept if is_near(w, v))
        if near and -near[0][0] >= 2 * n:
            form[w] = near[0][1]
        want[w] = [form.get(w), None, n, len(near), kept.get(form.get(w))]
    for w in kept:
        root = w
        while root in form:
            root = form[root]
        want[w][1] = root
    got = {x["word"]: list(x)[1:] for x in group_spellings(frame(occurrences, "word string")).collect()}
    assert got == want and want["mousés"][1] == "house"


def test_words_of_texts(spark, frame, tmp_path):
    texts = ["The CAFÉ-cafÉ's Ñandú", None, "", "x1y", "house " * 6 + "houses " * 3]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: r[1] for r in docs.select("doc_id", words_in(docs["text"])).collect()}
    assert got[0] == ["the", "cafÉ", "cafÉ", "s", "Ñandú"] and got[1] == got[2] == [] and got[3] == ["x", "y"]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(tuple(r) for r in document_spellings(spark, str(tmp_path)).collect()) == [("house", None, "house", 6, 1, None), ("houses", "house", "house", 3, 1, 6)]
    assert group_spellings(frame([("a",)], "word string")).count() == 0
