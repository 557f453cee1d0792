from itertools import product

import numpy as np
import pytest

from thermoguard.llm.layouts import MAIN, made_up_page
from thermoguard.llm.page_text import PageTree, fit_page_model, kept_nodes, main_texts


@pytest.fixture(scope="module")
def model(spark):
    return fit_page_model(spark)


def test_choice_of_nodes_is_the_best_without_contradictions():
    rng = np.random.default_rng(3)
    for _ in range(30):
        parent = [-1] + [int(rng.integers(0, i)) for i in range(1, 9)]
        odds = rng.normal(0, 2, 9)
        allowed = [c for c in product([0, 1], repeat=9) if all(c[parent[i]] >= c[i] for i in range(1, 9))]
        best = max(allowed, key=lambda c: np.dot(c, odds))
        assert kept_nodes(parent, odds).astype(int).tolist() == list(best)


def test_unseen_layouts(model, frame):
    pages = {i: made_up_page(i) for i in range(10**6, 10**6 + 200)}
    docs = frame([(i, h, "x") for i, h in pages.items()], "page_id long, html string, text string")
    right = wrong = missed = 0
    for r in main_texts(docs, model).collect():
        want = [t for t in PageTree(pages[r["page_id"]]).text if MAIN in t]
        got = r["text"].split("\n\n") if r["text"] else []
        hits = sum(len(t) for t in got if MAIN in t)
        right, wrong, missed = right + hits, wrong + sum(map(len, got)) - hits, missed + max(0, sum(map(len, want)) - hits)
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.95, (right, wrong, missed)


def test_pages_and_odd_rows(model, frame):
    menu = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
    story = " ".join(["It was a long and quiet day in the town, and nobody came."] * 6)
    page = f"""<html><head><title>T</title><script>var t="</p>";</script></head><body>{menu}<div class="ad">Buy now.</div>
    <article><h1>A &amp;  B</h1><p><b>First<br>line<p>{story}</p><p>Short one.</p></article>
    <div class="comments"><h3>Comments</h3><div class="comment"><p>{story}</p></div></div><footer>&copy; me</footer></body></html>"""
    rows = [(1, page, 5), (2, None, 5), (3, "", None), (4, menu, 5), (5, "<p>" * 3000, 5), (6, "<article>" + f"<p>{story}</p>" * 500, 5), (7, "<<>>&#x;<p", 5)]
    got = {r["page_id"]: r["text"] for r in main_texts(frame(rows, "page_id long, html string, text int"), model).collect()}
    assert got[1] == f"A & B\n\nFirst line\n\n{story}\n\nShort one."
    assert got[2] == got[3] == got[4] == got[5] == ""
    assert got[6] == "\n\n".join([story] * 500)


def test_head_without_end_tag():
    heads = ["<title>A <b> c</title>", "<meta charset=utf-8><noscript><img src=x><p>no</p></noscript><title>T</title>", "<title>T</title><script>var a = '<p>';</script>\n<link href=x>", "<template><p>no</p></template>"]
    for head in heads:
        for after in ("</head><body>", "<body>", "</head>", "", "<noscript>no<body>"):
            tree = PageTree(f"<html><head>{head}{after}<p>One.</p><div>Two.</div></body></html>")
            assert list(filter(None, tree.text)) == ["One.", "Two."], (head, after)
    assert "Plain text." in PageTree("<head><title>T</title>Plain text.<p>More.").text


def test_given_pages(model, spark, small_dir):
    pages = main_texts(spark.read.parquet(f"{small_dir}/pages.parquet"), model).collect()
    for r in pages:
        tree = PageTree(r["html"].split("<article>")[1].split("</article>")[0])
        assert r["text"] == "\n\n".join(filter(None, (" ".join(t.split()) for t in tree.text))), r["page_id"]
