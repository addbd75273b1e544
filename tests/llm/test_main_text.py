"""Main text of made-up pages whose article is known."""

import html
import random

import pytest

from tidemark.llm import main_text

TREE = main_text.learn()
LONG = " ".join(f"word{i}" for i in range(40)) + "."


def text_of(page):
    return main_text.article_text(page, TREE)


@pytest.mark.parametrize(("page", "expected"), [
    ("<article><h1>Title</h1><p>One.</p></article>", ["Title", "One."]),
    (f"<div id=header><a href=/>Home</a> My site</div><div id=content><h1>Title</h1><p>{LONG}<p>Short.</div><div class='sideBar'><p>{LONG}</p></div>", ["Title", LONG, "Short."]),
    (f"<div><a href=/>Home</a></div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>Copyright</div>", ["Title", LONG, "Short.", LONG]),
    (f"<main><article><p>a b c</p></article><section id=comments><article class=comment><p>{LONG}</p></article></section></main>", ["a b c"]),
    (f"<form id=page><nav>x y</nav><main><p>{LONG}</p><p>last</p></main></form>", [LONG, "last"]),
    ("<nav>n</nav><article><p><a href=x>Only a link</a></p><p>text</p><p><a href=y>End</a></p></article><footer>f</footer>", ["Only a link", "text", "End"]),
    ("<header>Site</header><article><header><h1>A</h1></header><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></article>", ["A", "one", "two", "a b", "c"]),
    ("<article class='post tag-news category-ads'><div class='entry-content'><p>k</p><div class='social'>Share</div><p>end</p></div></article>", ["k", "end"]),
    ("<article>a<br>b &lt;b&gt; &amp&eacute; &#x4e2d;\n\t&nbsp; c<!-- x > y --><script>var t='</p><p>no';</script><b>d</b>e</article>", ["a b <b> &é 中 cde"]),
    ("<article><p title='1 > 0'>a < b</p><p hidden>no</p><p don't>c</p><!-- open <p>never", ["a < b", "c"]),
    ("<title>t</title>", []), ("", []), ("<", []), ("</div></p><article>x</div>y</section></article>", ["x", "y"]),
])
def test_articles_are_told_from_their_surroundings(page, expected):
    assert text_of(page) == "\n\n".join(expected)


def test_whatever_the_article_holds_is_kept():
    rng = random.Random(8)
    for _ in range(100):
        paragraphs = [" ".join(rng.choice(["a", "Wort", "&", "<i>", "é", "x&amp;y", "12"]) for _ in range(rng.choice([1, 3, 60]))) for _ in range(rng.randrange(1, 9))]
        tag = lambda p: rng.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<div class=x>{}</div>", "<p><a href=x>{}</a></p>", "<p><b>{}<br></p>"]).format(html.escape(p))
        page = f"<nav><a href=/>{LONG}</a></nav><div class=ad>{LONG}</div><article>{''.join(map(tag, paragraphs))}</article><footer>{LONG}"
        assert text_of(page) == "\n\n".join(paragraphs)


def test_every_row_gets_a_text(spark):
    page = f"<article><p>{'long ' * 300_000}</p></article>"
    rows = [(1, "u", "<article>a</article>", "x", 1), (1, "u", "<article>a</article>", "x", 1), (None, None, None, None, None), (2, None, "", "x", 1), (3, "v", page, "x", 1)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, n_chars int")
    got = sorted(((r["page_id"] or 0, r["n_chars"], r["text"][:5]) for r in main_text.extract(table).collect()))
    assert got == [(0, 0, ""), (1, 1, "a"), (1, 1, "a"), (2, 0, ""), (3, 1_499_999, "long ")]
    assert main_text.extract(table.limit(0)).count() == 0
