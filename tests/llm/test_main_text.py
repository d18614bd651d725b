"""Main text of web pages: held-out blocks, pages of the corpus and odd pages made up for the test."""

import html
import re

import pytest

from cartwheel.llm.labelled_pages import PAGES
from cartwheel.llm.main_text import default_tree, extract_main_text, is_main, labelled_blocks, learn_tree, main_text, without_marks
from cartwheel.llm.page_blocks import page_blocks
from cartwheel.llm.tables import read_table


@pytest.mark.parametrize("marked", [True, False])
def test_blocks_of_pages_left_out_of_training(marked):
    """Accuracy on pages that mark their article, and on the same ones without these marks."""
    pages, right, total = PAGES.strip("\n").split("\n\n"), 0, 0
    for left_out, page in enumerate(pages):
        if marked and page == without_marks(page):
            continue
        tree = learn_tree("\n\n".join(p for i, p in enumerate(pages) if i != left_out))
        rows, labels = labelled_blocks(page if marked else without_marks(page))
        right += sum(is_main(tree, r) == bool(x) for r, x in zip(rows, labels))
        total += len(labels)
    assert right / total > (0.98 if marked else 0.85)


def used(tree):
    return {tree[0]} | used(tree[2]) | used(tree[3]) if isinstance(tree, tuple) else set()


def test_neighbours_decide_too():
    assert used(default_tree()) & set(range(5, 13))


COMMENTS = ["I have read this twice and still think that the writer has never been there, since the station lies on the other side.",
            "We went there last summer with three children and a dog, and all of us would go again if the train were not so slow.",
            "Does anybody know whether the path along the lake is open again, or do we have to take the road through the wood?"] * 2
STORY = ["A day at the lake", "The water was cold.", "We stayed until the evening, when the wind turned and the boats came back one after the other."]


@pytest.mark.parametrize("article, around", [
    ("<article>{}<div class='comments'>{}</div></article>", "<p>{}</p>"),
    ("<article>{}</article><section id='comments'>{}</section>", "<article><p>{}</p></article>"),
    ("<article>{}</article>{}", "<article class='comment'><p>{}</p></article>"),
    ("<div class='post'>{}</div><div class='comments'>{}</div>", "<p>{}</p>"),
    ("<div class='page with-comments'><div>{}</div><div class='comment-list'>{}</div></div>", "<div>{}</div>"),
    ("<div>{}</div><div class='sidebar'>{}</div>", "<p>{}</p>"),
    ("<div class='sidebar-left'><main>{}</main><aside>{}</aside></div>", "<p>{}</p>"),
])
def test_surroundings_longer_than_the_text(article, around):
    story = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{x}</p>" for x in STORY[1:])
    page = "<body><nav><a>Home</a></nav>" + article.format(story, "".join(around.format(x) for x in COMMENTS))
    assert main_text(page, default_tree()) == "\n".join(STORY)


def test_corpus(spark, sf_mid):
    """These pages mark their article, and within it only paragraphs and headings end a block."""
    pages = read_table(spark, sf_mid, "pages")
    source = {r.page_id: r.html for r in pages.collect()}
    for r in extract_main_text(pages).collect():
        article = re.search("<article>(.*?)(</article>|$)", source[r.page_id], re.S)
        parts = re.split("</?(?:p|h1)>", article[1] if article else "")
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in parts]
        assert r.text == "\n".join(p for p in parts if p)


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain", "<p>", "<article>a &lt;b&gt;&nbsp; c<br>d <i>e</i>f<script>x='</p>'</script> g", "<!-- <p>no</p> -->",
             "<article><p>one<p>two <ul><li>three<li>four</article><nav>no</nav>", "<article>" + "<div>" * 3000 + "deep", "</p></article>",
             "<article><p>cut &am", "<p" * 50, "<article>" + "long " * 200_000]
    frame = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(pages)] + [(5, "u", pages[5], "y")],
                                  "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url): r.text for r in extract_main_text(frame).collect()}
    assert len(got) == len(pages) + 1 and [got[i, None] for i in (0, 1, 2, 4, 6, 9)] == [""] * 6
    assert got[5, None] == got[5, "u"] == "a <b> c d ef g"
    assert got[7, None] == "one\ntwo\nthree\nfour" and got[8, None] == "deep" and got[10, None] == "cut &am"
    assert got[12, None] == ("long " * 200_000).strip()
    assert extract_main_text(frame.limit(0)).count() == 0


def test_marks_and_links():
    found = page_blocks('<div id="main"><p>a <a>b c</a></p></div><div class="x side-menu">d</div>')
    assert [(b.text, b.words, b.link_density, b.around, b.inside) for b in found] == [
        ("a b c", 3, 2 / 3, False, True), ("d", 1, 0.0, True, False)]
    assert main_text("<article><style>p{}</style><p>x</p><form>y</form></article>", default_tree()) == "x"


def test_end_tags_left_out():
    rest = "<div>the rest of the page, which is longer than all that stands before it</div>"
    text = lambda html: [(b.text, b.around) for b in page_blocks(html + rest)][:-1]
    assert text("<html><head><title>x</title><meta name=a><body><p>one<p>two") == [("one", False), ("two", False)]
    assert text("<head><title>x</title>one") == [("one", False)]
    assert text('<p class="share">a<p>b<div>c</div>') == [("a", True), ("b", False), ("c", False)]
    assert text('<ul><li class="ad">a<ul><li>b</ul><li>c</ul>') == [("a", True), ("b", True), ("c", False)]
    assert text('<dl><dt class="ad">a<dd>b</dl><table><tr class="ad"><td>c<tr><td class="ad">d<td>e</table>') == [
        ("a", True), ("b", False), ("c", True), ("d", True), ("e", False)]


def test_wrappers_named_after_a_sidebar():
    page = ('<div class="content {}"><div class="sidebar">other news</div>'
            "<article><p>Snow fell on the pass all night, and the first bus could only leave at noon.</p><p>It was full.</p></article></div>")
    for name in ("no-sidebar", "with-sidebar"):
        assert [b.around for b in page_blocks(page.format(name))] == [True, False, False]
        assert main_text(page.format(name), default_tree()).count("\n") == 1
