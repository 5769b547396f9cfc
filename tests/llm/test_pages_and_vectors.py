"""Main-text extraction and exact vector search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stationcast.llm import main_text
from stationcast.llm.vector_search import scaled_vectors, top_inner_products

PAGES = "page_id long, url string, html string, text int"


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.fit_main_text(spark.createDataFrame([], PAGES))


def test_article_is_kept_and_the_rest_left_out(spark, trees):
    # Made-up pages: broken markup, scripts, an advert and comments in the article.
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
            "<article><h1>A &amp; B</h1><p><b>First  line.<br><p>The second paragraph is\n longer, "
            "and has an end.</p><div class='ad'>Buy this now.</div><script>var x = '</p>';</script>"
            "<p>The last paragraph of the article ends here.</p></article>"
            "<footer>&copy; someone</footer>")
    rows = [(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (1, "u", page, 0), (4, "u", "<", 0)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, PAGES), trees).collect()
    text = ("A & B\nFirst line.\nThe second paragraph is longer, and has an end.\n"
            "The last paragraph of the article ends here.")
    assert sorted((r.page_id, r.text, r.n_chars) for r in found if r.page_id != 4) == [
        (1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0)]


@pytest.mark.parametrize("mark", ["<![ endif]>", "<![foo[x]]>", "<![if !IE]>", "<![CDATA[ x ]]>", "<!>", "<!x y>", "<?x>"])
def test_unknown_marks_are_left_out(trees, mark):
    article = f"<p>The first paragraph has an end.</p>{mark}<p>The second {mark}paragraph has one too.</p>"
    text = main_text.extract(f"<html><body>{mark}<article>{article}</article></body></html>", trees)
    assert text == "The first paragraph has an end.\nThe second paragraph has one too."


def test_pages_cut_anywhere_are_read(trees):
    draw = random.Random(3)
    for _ in range(300):
        page = main_text.compose_page(draw)
        start, end = sorted(draw.randrange(len(page)) for _ in range(2))
        marks = draw.choice(["<![ x", "<![", "<!--", "</", "<!d", "&#x;", "<a b='"])
        main_text.extract(page[:start] + marks + page[end:], trees)


def test_held_out_layouts_are_labelled_right(trees):
    draw, right = random.Random(99), 0
    for _ in range(100):
        page = main_text._Page(main_text.compose_page(draw))
        inside = main_text._label_page(page, trees.log_odds(main_text.node_features(page)))
        right += (inside == main_text._labels(page)).mean()
    assert right >= 98


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_search_matches_all_products(spark, scale):
    draw = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x * scale)) for x in draw.normal(size=8)]) for i in range(700)]
    rows[5] = (5, rows[4][1])  # a tie
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8),
           (None, rows[0][1]), (2020, [1.0, 2.0])]
    vectors = scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = top_inner_products(vectors, lambda vec_id: vec_id % 100 == 0, k=7, query_block=3, shard_rows=90)
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
    expected = []
    for query, q in whole[::100]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole if i != query)[:7]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in found.collect()) == expected


def test_large_components_keep_exact_scores(spark):
    rows = [(0, [1.0, 2.0**-6, 0.0]), (1, [2.0**40, 3.0, 0.0]), (2, [2.0**40, 5.0, 1.0]), (3, [2.0**26, 0.0, 0.0]),
            (4, [2.0**100, 0.0, 0.0]), (5, [-2.0**100, 0.0, 0.0])]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_inner_products(vectors, lambda vec_id: vec_id == 0, k=5).orderBy("rank").collect()
    most = 2**63 - 1
    assert [(r.vec_id, r.score) for r in found] == [
        (4, most), (2, 2**52 + 320), (1, 2**52 + 192), (3, 2**38), (5, -most)]
