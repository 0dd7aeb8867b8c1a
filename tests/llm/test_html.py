"""Main text of pages, exact messages on a small tree, and held-out labelled pages."""

import itertools
import math
import os
import re
from html import unescape

import pytest
from minekit.llm import html
from minekit.llm.labelled_pages import labelled_pages

# Made-up text of an article.
LONG = "The river rose again in the night, and by the morning the lower fields had gone under water."


@pytest.fixture(scope="module")
def model():
    return html.train(labelled_pages())


def test_messages_equal_a_sum_over_all_states(model):
    nodes = html.page_tree("<body><nav>a</nav><div class=ad><p>b</div><article><p>c<p>d")[:12]
    found, _ = html.marginals(nodes, model)
    total, main = 0.0, [0.0] * len(nodes)
    for states in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(s * sum(model.weights.get(f, 0) for f in n.features) for s, n in zip(states, nodes, strict=True))
        weight = math.exp(score + sum(model.pairs[states[n.parent]][s] for s, n in list(zip(states, nodes, strict=True))[1:]))
        total += weight
        main = [m + s * weight for m, s in zip(main, states, strict=True)]
    assert found == pytest.approx([m / total for m in main])


def test_held_out_pages(model):
    right = total = 0
    for page in labelled_pages(200, seed=77):
        nodes = html.page_tree(page)
        for node, likely in zip(nodes, html.marginals(nodes, model)[0], strict=True):
            if node.text is not None:
                total += 1
                right += (likely >= 0.5) == node.main
    assert right / total > 0.97, right / total


def test_articles_of_real_pages(spark, data_root):
    """In the test pages the main text is that of the article element."""
    rows = html.extract_text(spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).selectExpr("page_id", "html", "html AS page")).collect()
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", r.page, re.S)[1]
        blocks = [" ".join(unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", x))).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(x for x in blocks if x)


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), (" \n", ""), ("<script>x</script>", ""),
    ("<article><p>a <b>b</b>c<br>d\n e</p>&amp;&lt;p&gt;<div class='ad'>buy</div><p>f", "a bc d e\n&<p>\nf"),
    ("<main><h1>T</h1><p>one</p><section class='comments'><p>nice</p></section></main><footer>c</footer>", "T\none"),
    (f"<body><div><p>{LONG}</p></div></body>", LONG),
    (f"<div><div><p>{LONG}</p><p>{LONG}</p></div></div>", f"{LONG}\n{LONG}"),
    (f'<div class=page><div class=wrap><nav><a href=/>Home</a></nav><h1>Title</h1><p>{LONG}</p><div class=footer>c</div></div></div>', f"Title\n{LONG}"),
    (f"<article><div><div>{LONG}", LONG),
    (f"<table><tr><td><a href=/a>Home</a> <a href=/b>News</a></td><td><h1>Title</h1><p>{LONG}</p></td></tr></table>", f"Title\n{LONG}"),
    (f"<body><ul><li><a href=/>Home</a></li></ul><div><h1>Title</h1><p>{LONG}</p><p>Short one.</p></div></body>", f"Title\n{LONG}\nShort one."),
    (f"<article><p>{LONG} <span class=ad>Buy <b>now</b></span>and <span class=term>then</span>.</p></article>", f"{LONG} and then."),
    ("<article><p>a<b>b<i>c</b>d</i> <span class=x>e</span> <a class=y>f</a>g", "abcd e fg"),
    ("<body><div id=cookie-notice>ok?</div><form>Name <input></form><aside>more</aside><article>Text</article>", "Text"),
])
def test_odd_pages(model, page, text):
    assert html.main_text(page, model) == text


def test_deep_and_empty_tables(spark, model):
    assert html.main_text("<article>" + "<div>" * 20_000 + "deep", model) == "deep"
    docs = spark.createDataFrame([(1, None, "clash")], "page_id long, html string, text string")
    assert [tuple(r) for r in html.extract_text(docs).collect()] == [(1, "")]
    assert html.extract_text(docs.limit(0)).collect() == []
