"""Main text of made-up web pages."""

import pytest

from facturo.llm.page_text import Page, page_texts

SCHEMA = "page_id long, url string, html string, text string, host string"


def page(number, body):
    return (number, f"https://Site.example/{number}", body, "clash", "clash")


def texts(spark, rows):
    return {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("no markup &amp; a\n  b", "no markup & a b"),
        ("<article><h1>T</h1><p>one<br>two<p>th<b>re</b>e&nbsp;x</article> outside", "T one two three x"),
        ("<p><b>open<br><p>next<ul><li>a<li>b</ul>", "open next a b"),
        ('<nav>m</nav><script>"<p>x</p>"</script><style>p{}</style><!-- <p>y --><p>t</p><footer>f', "t"),
        ('<body class="has-sidebar"><form><article><p>t</p></article></form><div id="sidebar">s</div>', "t"),
        ("<header>logo</header><article><header><h1>T</h1>by me</header><p>t</p></article>", "T t"),
        ('<article><p>t</p><div class="comments"><article class="comment">first</article></div></article>', "t"),
        ("<table><tr><td>1<td>2<tr><td>3</table>a &lt; b <", "1 2 3 a < b <"),
        ("<p title='a > b'>t</p", "t"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_text_of_one_page(source, text):
    assert Page(source).text(set()) == text


def test_subtrees_on_many_pages_of_a_host_are_templates(spark):
    shared = "<div>All our <i>offers</i></div>"
    rows = [page(i, f"<div><p>story {i}</p></div>{shared}") for i in range(6)]
    rows.append((6, "https://other.example/6", f"<div><p>story 6</p></div>{shared}", None, None))
    found = texts(spark, rows)
    assert [found[i] for i in range(6)] == [f"story {i}" for i in range(6)]
    assert found[6] == "story 6 All our offers"


def test_copied_pages_and_quoted_paragraphs_stay(spark):
    copies = [page(i, "<div><p>one story</p></div>") for i in range(8)]
    quotes = [page(i, f"<article><p>story {i}</p><p>a quote</p></article>") for i in range(10, 18)]
    found = texts(spark, copies + quotes)
    assert {found[i] for i in range(8)} == {"one story"}
    assert all(found[i] == f"story {i} a quote" for i in range(10, 18))


def test_odd_pages_give_one_row_each(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "x", "", None, None), page(2, "t " * 50_000)]
    found = sorted(map(tuple, page_texts(spark.createDataFrame(rows, SCHEMA)).select("page_id", "n_chars").collect()), key=str)
    assert found == [(1, 0), (1, 0), (2, 99_999), (None, 0)]
    assert page_texts(spark.createDataFrame([], SCHEMA)).columns == ["page_id", "url", "text", "n_chars"]
