"""Main text: the tree on blocks outside its table, and whole pages made up for the tests."""

import itertools
import time

from vendorlens.llm.decision_tree import decide, train_tree
from vendorlens.llm.html_text import LABELLED, TREE_DEPTH, extract_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="site"><h1>The Site</h1><p>Every day something new for all of our readers all over the world</p></header>
<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><header><h1>Head &amp; line</h1></header><p>First   <b>bold<br>text</b> &lt;here&gt;.</p><p>Er.<p><a href="/x">A linked line</a></p>
<div class="ad">Buy now, a long advert with many words that reads like prose and never seems to end at all.</div>
<aside>By the way</aside><ul><li>Point</li></ul></article>
<section id="comments"><p>I have read this and must say that it is the very best article that I have ever read.</p></section>
<form><label>Search</label><input></form><footer>&copy; 2024</footer>"""


def test_tree_holds_outside_its_table(spark):
    tree = train_tree(spark, LABELLED, TREE_DEPTH)
    assert all(decide(tree, x) == y for y, x in LABELLED)
    sizes = [(0, 0.0), (1, 1.0), (2, 0.0), (15, 0.3), (40, 0.0), (5000, 0.05)]
    for own, before, after in itertools.product(sizes[1:], sizes, sizes):
        assert decide(tree, (*own, *before, *after, 2)) == 1
        if own == after == before == (1, 1.0):
            assert decide(tree, (*own, *before, *after, 0)) == decide(tree, (*own, *before, *after, 1)) == 0
        if own in sizes[-2:] and before[1] + after[1] < 0.5:
            assert decide(tree, (*own, *before, *after, 0)) == decide(tree, (*own, *before, *after, 1)) == 1


PROSE = "".join(f"<p>{' '.join(f'{w}{i}' for i in range(120))}</p>" for w in "abc")
TEXT = PROSE[3:-4].replace("</p><p>", "\n")
LINKS = "".join(f"<li><a href=/{i}>See also number {i}</a></li>" for i in range(6))
OTHERS = PROSE.replace("a", "x").replace("b", "y")


PAGES = [
    f'<div class="content-sidebar-wrap"><article>{PROSE}</article><div class="sidebar">{OTHERS}</div></div>',
    f'<article class="post has-sidebar tag-cookies">{PROSE}</article>',
    f'<div class="sidebar"><main>{PROSE}</main></div>',
    f'<form action="/page"><div class="entry-content">{PROSE}</div></form>',
    f'<div>{PROSE}</div><form>{OTHERS[:900]}</form>',
    f'<div class="ad">Unclosed<article>{PROSE}</article>',
    f'<article>{PROSE}</article><div id="comments"><article class="comment-body">{OTHERS}</article></div>',
    *(f'<div class="page"><article>{PROSE}</article><section class="{name}">{OTHERS}</section></div>' for name in (
        "comments", "comment-list", "readerComments", "site-footer", "ad-slot", "cookie-notice", "sidebar", "widget sidebar_right",
        "related-posts", "footer-wrapper", "article-comments-wrapper"))]


def test_only_the_article_stays(spark):
    pages = spark.createDataFrame([(i, "u", page) for i, page in enumerate(PAGES)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [PAGES[i] for i, text in got.items() if text != TEXT] == [] and len(got) == len(PAGES)


def test_lists_of_links_in_an_article_stay(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{PROSE}<ul>{LINKS}</ul></article><ul>{LINKS}</ul>")],
                                  "page_id long, url string, html string")
    assert extract_text(pages).first().text == "\n".join([TEXT, *(f"See also number {i}" for i in range(6))])


def test_unclosed_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        assert text_blocks("<article>" + "<b>" * n + "</i>" * n + "word")[0][0] == "word"
        return time.process_time() - start
    assert seconds(80_000) < 40 * max(0.01, seconds(8_000))


def test_pages(spark):
    prose = "It is a long paragraph of plain text without any markup that could tell where it belongs in the page."
    rows = [(1, PAGE), (2, None), (3, ""), (4, f"<div><a href=x>Home</a></div><div>{prose}</div><div>{prose}</div>"),
            (5, "<article>" + "<p>w&nbsp;é</p>" * 20_000), (6, "<nav>a"), (6, "<nav>a")]
    pages = spark.createDataFrame([(i, "u", h, "x") for i, h in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[1] == "Head & line\nFirst bold text <here>.\nEr.\nA linked line\nPoint"
    assert got[2] == got[3] == got[6] == ""
    assert got[4] == f"{prose}\n{prose}"
    assert got[5] == "\n".join(["w é"] * 20_000)
    assert extract_text(pages).count() == len(rows)
    assert extract_text(pages.limit(0)).count() == 0
