import time

import pytest

from exprlab.llm.boosting import fit_boosted_trees
from exprlab.llm.main_text import (consistent_choice, extract_main_text, fit_page_model, main_texts, read_tree,
                                   training_nodes)

# A made-up page with implied end tags, references, comments and furniture around and inside the article.
PAGE = """<!doctype html><html><head><title>No</title><style>p>a{}</style></head><body>
<header><a href=/>Site</a></header><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>
<div class="cookie notice"><p>We use cookies.</p></div>
<article><h1>Caf&eacute; &amp;
 more</h1><!-- <p>hidden</p> --><p>First <b>bold</b>&nbsp;words, long enough to look like text of an article.<p>a < b<br>next line of the
 same block, which also goes on for a while.<script>var x = "</p>";</script>
<div class="ad"><a href=3>Buy now</a></div><p>Last one, with a <a href=4>link</a> in the middle of it.</p></article>
<section class="comments"><h3>Comments</h3><article class="comment"><p>I disagree with all of this.</p></article></section>
<aside><ul><li><a href=5>Related</a></ul></aside><form>Search<input></form><footer>&copy; Site</footer>"""


def test_article_without_its_surroundings():
    assert main_texts([PAGE, None, "", "<"], fit_page_model()) == ["\n\n".join([
        "Café & more", "First bold words, long enough to look like text of an article.",
        "a < b next line of the same block, which also goes on for a while.",
        "Last one, with a link in the middle of it."]), "", "", ""]


# Made-up sentences of an article.
LONG = ["The river rose again last night, and the lower town woke to water in its streets, as it had twice before this year.",
        "By noon the council had opened the school to everyone who had to leave home, and neighbours brought food and blankets."]
ARTICLE = f"<article><h1>High water</h1><p>{LONG[0]}</p><p>{LONG[1]}</p></article>"
MENU = "<nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>"


@pytest.mark.parametrize("page, text", [
    # Text directly in the body.
    (f"<html><head><title>No</title></head><body>{MENU}{LONG[0]}<p>{LONG[1]}</p></body></html>", LONG),
    (f"<body>{LONG[0]} <b>{LONG[1]}</b></body>", [" ".join(LONG)]),
    # A head that is never closed.
    (f"<html><head><title>No</title><meta charset=utf-8><body>{MENU}{ARTICLE}</body></html>", ["High water", *LONG]),
    (f"<head><title>No</title>{MENU}{ARTICLE}", ["High water", *LONG]),
    # A form around the whole page; its controls are no text.
    (f"<body><form id=f1>{MENU}<select><option>One</select>{ARTICLE}<button>Send</button></form></body>", ["High water", *LONG]),
])
def test_text_is_found_wherever_it_stands(page, text):
    assert main_texts([page], fit_page_model()) == ["\n\n".join(text)]


@pytest.mark.parametrize("name", ["post has-comments", "post comment-open", "post single-tags", "no-sidebar",
                                  "page has-header", "hentry tag-social category-news"])
def test_names_of_a_state_do_not_hide_an_article(name):
    article = ARTICLE.replace("<article>", f'<article class="{name}">')
    assert main_texts([f"<body>{MENU}{article}<footer>Site</footer>"], fit_page_model()) == ["\n\n".join(["High water", *LONG])]


def test_an_article_keeps_its_header_and_sources():
    side = '<div class="sidebar"><ul><li><a href=3>Old news</a></ul></div>'
    article = (f'<article><header class="entry-header"><h1>High water</h1></header><p>{LONG[0]}</p><p>{LONG[1]}</p>'
               "<h2>Sources</h2><ul><li><a href=1>City report on the flood</a><li><a href=2>Weather service</a></ul></article>")
    assert main_texts([f'<body>{MENU}<div class="has-sidebar">{article}{side}</div>'], fit_page_model()) == ["\n\n".join(
        ["High water", *LONG, "Sources", "City report on the flood", "Weather service"])]


def test_held_out_pages():
    rows, keep = training_nodes(200, seed=1234)
    assert ((fit_page_model().log_odds(rows) > 0) == keep).mean() > 0.98


def test_choices_do_not_contradict():
    root = read_tree("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    first, second = root.children
    nodes = [root, first, *first.children, second, *second.children]
    # The first div is weak but its paragraphs outweigh it; the second outweighs its paragraph.
    kept = consistent_choice(nodes, [0.0, -1.0, 3.0, -2.0, -5.0, 2.0])
    assert kept == {id(root), id(first), id(first.children[0])}


# Made-up broken pages: tags, quotes, comments and elements that are never closed, and end tags of nothing.
@pytest.mark.parametrize("part", ["x<b ", "<!x", "<a b='\">", "<p>", "<p x", "</p>", "<script>", "</script "])
def test_time_grows_with_the_length_of_broken_pages(part):
    model = fit_page_model()
    for page in (part * (80_000 // len(part)), "<div>" * 8000 + part * 8000, "<a href='" + part * 8000):
        start = time.process_time()
        assert isinstance(main_texts([page], model)[0], str)
        assert time.process_time() - start < 3


def test_odd_tables(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x")], "page_id long, url string, html string, text string")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()] == [(1, "", 0)] * 2
    assert extract_main_text(pages.limit(0)).count() == 0


def test_one_class_is_learnt():
    import numpy as np
    assert (fit_boosted_trees(np.zeros((5, 2)), np.ones(5), trees=1).log_odds(np.zeros((3, 2))) > 0).all()
