import random

import pytest

from thermoguard.llm import repeats
from thermoguard.llm.repeats import remove_repeats


def plain(docs, length):
    """Compare every string of the given length at every place."""
    seen, out = set(), {}
    for i, t in sorted(docs):
        t = (t or "").encode()
        own = [t[p : p + length] for p in range(len(t) - length + 1)]
        gone = {q for p, s in enumerate(own) if s in seen for q in range(p, p + length)}
        runs = [q for q in sorted(gone) if q - 1 not in gone]
        out[i] = (len(t), len(runs), bytes(c for q, c in enumerate(t) if q not in gone))
        seen.update(own)
    return out


def made(seed, count=120):
    r = random.Random(seed)
    say = lambda n: "".join(r.choice(["th", "e ", "ing", "é", "a", " of "]) for _ in range(n))
    common = [say(r.choice([8, 20, 60])) for _ in range(6)] + ["ab" * 80, "x" * 300]
    docs = []
    for i in range(count):
        t = "".join(r.choice([say(r.randint(0, 30)), r.choice(common), r.choice(common)[r.randint(0, 9) :]]) for _ in range(r.randint(0, 6)))
        docs.append((i * 3, r.choice(docs)[1] if docs and r.random() < 0.1 else t))
    return [*docs, (1, None), (2, ""), (4, "é" * 30_000), (100_000, "é" * 25)]


@pytest.mark.parametrize("most", [4000, 3])
def test_equals_plain_search(frame, monkeypatch, most):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_KEY", most)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5000)
    docs = made(most)
    for length in (50, 17):
        found = remove_repeats(frame([(*d, 7) for d in docs], "doc_id long, text string, n int"), length=length)
        got = {r["doc_id"]: (r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in found.collect()}
        assert got == plain(docs, length)


def test_passages_alike_in_half_of_their_hash(frame):
    start = "The committee met on Tuesday to talk about the old bridge ov"
    docs = [(1, start + "060860"), (2, start + "069004")]  # chosen so that the upper 32 bits are equal
    (second,) = remove_repeats(frame(docs, "doc_id long, text string")).where("doc_id = 2").collect()
    assert bytes(second["kept"]) == b"9004"


def test_one_long_document_is_dealt_to_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_KEY", 100)
    rows = spark.range(2000).selectExpr("7L AS key", "1L AS doc_id", "CAST(id * 50 AS int) AS pos", "9 AS n")
    sizes = [r["count"] for r in repeats._dealt(rows, 1000).groupBy("block").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 300, sizes


def test_no_documents_and_no_id(frame):
    docs = frame([(None, "a" * 99), (1, "a" * 60)], "doc_id long, text string")
    assert {r["doc_id"]: len(r["kept"]) for r in remove_repeats(docs).collect()} == {None: 99, 1: 60}
    assert remove_repeats(docs.where("false")).count() == 0
