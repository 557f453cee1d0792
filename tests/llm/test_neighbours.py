import numpy as np
import pandas as pd
import pytest

from thermoguard.llm import neighbours
from thermoguard.llm.neighbours import embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    out = {}
    for q, v in rows:
        if q % 20 == 0:
            near = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, w in rows if i != q)
            out[q] = [i for _, i in near[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_exact_when_everything_is_opened_with_copies_and_odd_rows(frame):
    rng = np.random.default_rng(1)
    base = rng.integers(-3, 4, (30, 6))
    base[base.sum(axis=1) == 0, 0] += 1
    rows = [(i, [float(x) for x in base[0 if i % 3 else i % 30]]) for i in range(1, 400)]
    rows = [r for r in rows if any(r[1])]
    odd = [(1000, None), (1020, []), (1040, [0.0] * 6), (1060, [1.0, None, 1, 1, 1, 1]), (1080, [float("nan")] * 6), (1100, [float("inf")] * 6), (None, [1.0] * 6), (1120, [1.0] * 5)]
    odd = [(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in odd]
    docs = frame([(*r, "x") for r in rows + odd], SCHEMA)
    got = found(nearest_neighbours(docs, docs.where("vec_id % 20 = 0"), k=7, pivots=8, posted=1, probed=8, share=1.0))
    assert got == brute(rows, 7)


def test_few_rows(frame):
    docs = frame([(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x")], SCHEMA)
    assert found(nearest_neighbours(docs, docs.where("vec_id = 0"))) == {0: [1]}
    assert found(nearest_neighbours(docs.where("false"), docs.where("false"))) == {}


@pytest.mark.parametrize("name", ["sf0.1", "sf0.01", "odd"])
def test_recall(spark, data_root, name):
    folder = f"{data_root}/{name}"
    usable = lambda v: v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v) and any(v)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if usable(r["embedding"])]
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float64)
    got = found(embedding_neighbours(spark, folder))
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for at in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[at]
        scores[at] = -np.inf
        hits += len(set(ids[np.argsort(-scores)[:20]].tolist()) & set(got[int(ids[at])]))
    assert hits / (20 * len(got)) >= 0.9, hits / (20 * len(got))


def test_queries_of_other_lengths_take_no_part(frame):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(1, 9)]
    asked = [(100, [1.0, 2.0]), (101, [2.0, 1.0]), (3, rows[2][1])]
    schema = "vec_id long, embedding array<double>"
    got = nearest_neighbours(frame(rows, schema), frame(asked, schema), k=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == {(3, 1, 8), (3, 2, 7)}


@pytest.mark.parametrize(("pivots", "place"), [(16, np.uint8), (256, np.uint8), (400, np.uint16)])
def test_a_file_is_searched_into_one_frame(monkeypatch, pivots, place):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (60, 4)).astype(float)
    places = [np.arange(pivots), np.arange(pivots)[::-1], *(rng.permutation(pivots) for _ in vectors[2:])]
    posted = pd.DataFrame({"vec_id": rng.permutation(60), "embedding": list(vectors), "places": [p.astype(place).tobytes() for p in places]})
    asked = posted.head(9).rename(columns={"vec_id": "query"})
    want = []
    for query, vector, own in zip(asked["query"], vectors, places, strict=False):
        far = [int(np.abs(p - own).sum()) for p in places]
        near = [i for i in range(60) if far[i] <= sorted(far)[14]]
        best = sorted((-float(vectors[i] @ vector), int(posted["vec_id"][i])) for i in near)[:5]
        want += [(query, vec_id, -score) for score, vec_id in best]
    made, frame = [], pd.DataFrame
    monkeypatch.setattr(neighbours.pd, "DataFrame", lambda *a, **k: made.append(1) or frame(*a, **k))
    got = neighbours._search(asked, posted, 5, 0.25, place)
    assert [*got.itertuples(index=False, name=None)] == want and len(made) == 1
    for a, b in ((asked.head(0), posted), (asked, posted.head(0))):
        assert len(neighbours._search(a, b, 5, 0.25, place)) == 0


def test_places_travel_as_bytes(spark, frame, monkeypatch):
    sizes, search = spark.sparkContext.accumulator(0), neighbours._search

    def measured(asked, posted, k, share, place):
        sizes.add(sum(map(len, posted["places"])))
        return search(asked, posted, k, share, place)

    monkeypatch.setattr(neighbours, "_search", measured)
    docs = frame([(i, [float(i % 7), float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    assert nearest_neighbours(docs, docs, k=3, pivots=10, posted=2, probed=10).count() == 120
    assert sizes.value == 40 * 2 * 10


def test_equal_vectors_are_sorted_by_hash_and_posted_a_few_times(spark, frame, monkeypatch, capsys):
    posted_rows, search = spark.sparkContext.accumulator(0), neighbours._search

    def measured(asked, posted, k, share, place):
        posted_rows.add(len(posted))
        return search(asked, posted, k, share, place)

    monkeypatch.setattr(neighbours, "_search", measured)
    # Zero and minus zero are equal.
    docs = frame([(i, [0.0 if i % 2 else -0.0, 1.0]) for i in range(10)], "vec_id long, embedding array<double>")
    result = nearest_neighbours(docs, docs.where("vec_id = 7"), k=2, pivots=1, posted=1, probed=1)
    assert [(r["rank"], r["vec_id"]) for r in result.orderBy("rank").collect()] == [(1, 0), (2, 1)]
    assert posted_rows.value == 3
    result.explain()
    sort = capsys.readouterr().out.split("Window [row_number()")[1]
    assert "xxhash64(embedding" in sort
