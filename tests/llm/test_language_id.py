import math
import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from thermoguard.llm.language_id import BUCKETS, document_languages, fit_language_model, identify_language, ngram_counts


def grams(text):
    t = f" {text} "
    return [t[i : i + k] for k in (2, 3) for i in range(len(t) - k + 1)]


def ngram_counts_of(gram):
    """The bucket of one n-gram: what a longer text has more with it than without."""
    c = np.frombuffer(gram.encode("utf-32-le"), dtype=np.uint32)
    pair = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA6B)
    h = pair if len(c) == 2 else pair[:1] * np.uint32(5) + c[2:] * np.uint32(0xC2B2AE35)
    return np.bincount((h ^ (h >> 15)) & (BUCKETS - 1), minlength=BUCKETS)


EN = ["the house is on the hill and the road goes there", "this is what they have said about the weather"]
DE = ["das haus steht auf dem berg und die strasse geht dorthin", "sie haben gesagt dass das wetter schlecht wird"]


def test_languages_odd_rows_and_clashing_names(frame):
    rows = [(i, t, lang, "x") for lang, ts in (("en", EN), ("de", DE)) for i, t in enumerate(ts * 5)]
    rows += [(90, "12 .", "fr", "x"), (91, None, "en", "x"), (92, "no label", None, "x")]
    model = fit_language_model(frame(rows, "doc_id long, text string, lang string, score string"))
    assert set(model.languages) == {"de", "en"}
    asked = [(1, "what is on the road", "q"), (2, "das wetter geht", "q"), (3, None, "q"), (4, "", "q"), (5, "12 %", None), (6, "Ωψξ ζθ", "q"), (7, EN[0] * 5000, "q")]
    found = identify_language(frame(asked, "doc_id long, text string, score string"), model)
    got = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in found.collect()}
    assert got[1] == got[7] == ("en", False) and got[2] == ("de", False)
    assert got[3] == got[4] == got[5] == ("und", True)
    assert got[6][1] and got[6][0] in model.languages
    assert all(0 <= r["score"] <= 1 for r in found.collect())
    numbers = [(i, x, "q") for i, x in enumerate(["²", "½ 5", "① 7", "Ⅷ", "_"])]
    assert {tuple(r)[3:] for r in identify_language(frame(numbers, "doc_id long, text string, q string"), model).collect()} == {("und", 0.0, True)}


def test_short_texts_and_the_label_und_are_kept(frame):
    rows = [(i, t, lang) for i, (lang, t) in enumerate([*[("en", t) for t in EN], *[("und", t) for t in DE]] * 5)]
    model = fit_language_model(frame(rows, "doc_id long, text string, lang string"))
    asked = frame([(i, t) for i, t in enumerate(["the", "on", "hill.", DE[0], "das", "zhgkqx wvjjpq xxzqk vqqpz"])], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in identify_language(asked, model).collect()}
    assert not any(got[i][1] for i in range(5)) and got[3] == ("und", False) and got[5][1]


def test_equals_comparing_with_every_centroid(frame):
    r = random.Random(6)
    words = {"en": " ".join(EN).split(), "de": " ".join(DE).split()}
    docs = [(i, " ".join(r.choice(words[lang]) for _ in range(r.randint(1, 30))), lang) for i, lang in enumerate(["en", "de"] * 60)]
    model = fit_language_model(frame(docs, "doc_id long, text string, lang string"), centroids_per_language=3)
    seen = [set(grams(t)) for _, t, _ in docs]
    idf = lambda g: math.log((1 + len(docs)) / (1 + sum(g in s for s in seen))) + 1
    places = {g: i for g in set().union(*seen) for i in [int(np.flatnonzero(ngram_counts_of(g))[0])]}
    known = {g: idf(g) for g in places}
    assert len(set(places.values())) > 0.95 * len(places)  # few n-grams share a bucket
    right = 0
    for r_ in identify_language(frame(docs, "doc_id long, text string, lang string"), model).collect():
        weights = {g: math.log1p(n) * known[g] for g, n in Counter(grams(r_["text"])).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        cosines = [(sum(w * float(c[places[g]]) for g, w in weights.items()) / norm, lang) for lang, c in zip(model.languages, model.centroids)]
        assert abs(max(cosines)[0] - r_["score"]) < 0.05
        right += max(cosines)[1] == r_["lang_pred"]
    assert right >= 0.98 * len(docs)


def test_only_letters_count():
    assert (ngram_counts("  ²a½ ①\n1É_٣Ⅷ\U0001f642ß ") == ngram_counts("a é ß")).all()
    assert ngram_counts("² ½ _ ٣ 1") is None and ngram_counts("梦") is not None


def test_counting_costs_no_more_than_finding_the_words():
    text, words = " ".join(EN + DE) * 5000, re.compile(r"[\W\d_]+")

    def seconds(f):
        times = []
        for _ in range(3):
            start = time.process_time()
            f()
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(lambda: ngram_counts(text)) < 3 * seconds(lambda: words.sub(" ", text))


def test_nothing_to_learn_from(frame):
    docs = frame([(1, "a text", "en")], "doc_id long, text string, lang string")
    model = fit_language_model(docs.where(F.lit(False)))
    assert identify_language(docs, model).first()["lang_pred"] == "und"
    assert identify_language(docs.where(F.lit(False)), model).count() == 0


def test_held_out_accuracy(spark, small_dir):
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) > 40").select("doc_id", "lang")
    found = document_languages(spark, small_dir).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
