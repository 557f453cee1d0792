import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from thermoguard.llm.components import connected_components
from thermoguard.llm.simhash import covering_masks, linked_fingerprints, near_duplicates, simhash


def plain_fingerprint(text, width=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_fingerprint_equals_plain_version():
    texts = ["", " \n", "One", "one TWO", "a b c a b c a b c", "É É é x y z\x1fw", "w " * 9000 + "end"]
    for t in texts:
        assert simhash(t.encode(), 3) % 2**64 == plain_fingerprint(t), t
    assert simhash(None, 3) == 0


def test_every_close_pair_shares_a_masked_value():
    for distance in (2, 4):
        masks = covering_masks(distance)
        assert all(m.bit_count() < 48 for m in masks)
        for bits in combinations(range(64), distance if distance == 2 else 3):
            flipped = sum(1 << b for b in bits)
            assert any(not flipped & m for m in masks)


def test_links_equal_all_pairs(frame):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(12):
            values.add(x)
            for b in rng.sample(range(64), rng.choice([1, 2, 3])):
                x ^= 1 << b
    ids = dict(enumerate(sorted(values)))
    rows = [(i, v - 2**64 if v >> 63 else v) for i, v in ids.items()]
    want = classes(ids, [(a, b) for a, b in combinations(ids, 2) if (ids[a] ^ ids[b]).bit_count() <= 2])
    edges = linked_fingerprints(frame(rows, "id long, fingerprint long"), 2)
    got = {i: i for i in ids} | {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == want


def test_components_of_a_path_a_star_and_odd_edges(frame):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (3, None), (5, 4)]
    got = {r["node"]: r["component"] for r in connected_components(frame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_documents(frame):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "a"), (3, base.upper(), "b"), (9, base + " more", "c"), (7, None, None), (2, "", "d"), (8, "other text here", "e"), (None, base, "f")]
    docs = frame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    fingerprints = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = classes([5, 3, 9, 7, 2, 8], [(a, b) for a, b in combinations([5, 3, 9, 7, 2, 8], 2) if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2])
    assert {i: got[i]["component_id"] for i in want} == want
    assert got[None]["component_id"] == want[5] == 3 and want[7] == 2
    assert near_duplicates(docs.where(F.lit(False))).count() == 0
