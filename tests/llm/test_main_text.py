"""All pages are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tweetlens.llm.main_text import Page, extract_main_text, host_templates, main_blocks

SCHEMA = "page_id bigint, url string, html string, text string, host string, template int"


def blocks(source, template=None):
    return main_blocks(Page(source), template or {})


@pytest.mark.parametrize("source, wanted", [
    ("<article><h1>A &amp; B</h1><p>one\n two<br>three <b>f</b>our</article>", ["A & B", "one two three four"]),
    ("<nav>x</nav><p>a<p>b &lt;c&gt; &#233;&nbsp;!<ul><li>d<li>e</ul>", ["a", "b <c> é !", "d", "e"]),
    ("<title>t</title><script>var t='<p>x</p>';</script><style>p{}</style><!-- <p>x --><p>a < b && c", ["a < b && c"]),
    ("<header><h1>Site</h1></header><main><header><h1>T</h1></header>x<section class='post-comments'><article>no</article></section></main>y", ["T", "x"]),
    ('<div class="sideBar">no</div><div id=cookie-notice>no</div><div class="ads" title=">">no</div><div>yes</div><form>no</form>', ["yes"]),
    ("<p>a <a href='/x'>link</a></p><ul><li><a href=/a>menu</a><li><a href=/b>menu</a></ul><aside>x", ["a link"]),
    ("<p>whole</p><p title='>open quote</p><p tit", ["whole", "open quote"]),
    ("<body class='has-sidebar'><p>text <span class=ad>no</span></p></footer></b>end", ["text", "end"]),
    ("", []), ("plain", ["plain"]), ("<", ["<"]), ("<p", []), ("<script>never closed", []),
])
def test_markup(source, wanted):
    assert blocks(source) == wanted


def site(rng, host, marked, copies=0):
    """Pages with a constant notice, a menu and, between them, an article."""
    words = [f"w{n}" for n in range(300)]
    bodies = [[" ".join(rng.choice(words) for _ in range(rng.randrange(5, 60))) for _ in range(rng.randrange(1, 6))] for _ in range(30)]
    bodies += [bodies[0]] * copies
    for n, body in enumerate(bodies):
        inner = "".join(f"<p>{p}</p>" for p in body)
        inner = f"<article>{inner}</article>" if marked else f"<div class=c>{inner}</div>"
        source = (f"<html><body><div>Welcome to {host}</div><div class=x1>Open daily from nine to five.</div><ul><li><a href=/{n}>{rng.choice(words)}</a></ul>"
                  f"{inner}<div class=x2>All prices without tax.</div><footer>{rng.choice(words)}</footer>")
        yield (f"https://{host}/{n}", source, "\n".join(body))


def test_template_text_is_left_out(spark):
    rng = random.Random(6)
    made = [*site(rng, "Plain.example", False, copies=50), *site(rng, "marked.example", True, copies=90)]
    pages = spark.createDataFrame([(n, u, s, "x", "y", n) for n, (u, s, _) in enumerate(made)], SCHEMA).repartition(4)
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found == {n: text for n, (_, _, text) in enumerate(made)}


def test_copies_make_no_template(spark):
    body = "".join(f"<p>paragraph {n} of the same text</p>" for n in range(9))
    pages = spark.createDataFrame([("h", f"<div>{body}</div>")] * 40, "host string, html string")
    assert host_templates(pages).count() == 0


def test_odd_and_missing_rows(spark):
    rows = [(1, None, None, None, None, None), (1, None, None, None, None, None), (None, "", "", None, None, None),
            (2, "no address", "<p>a", None, None, None), (2, "http://h/x", "<p>b</p>" + "<div>" * 3000 + "deep", None, None, None),
            (3, "http://h", "<p>" + "long " * 300_000, None, None, None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = [(r.page_id, r.url, len(r.text)) for r in extract_main_text(pages).collect()]
    assert sorted(found, key=str) == sorted([(1, None, 0), (1, None, 0), (None, "", 0), (2, "no address", 1), (2, "http://h/x", 6), (3, "http://h", 1_499_999)], key=str)
    assert extract_main_text(pages.where(F.lit(False))).count() == 0
