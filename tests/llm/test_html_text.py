"""Main texts of invented pages with several templates and damaged markup."""

from __future__ import annotations

from cardledger.llm import html_text

MENU = "<nav><ul><li><a href='/'>Home<li><a href='/b'>Sports</ul></nav>"
LONG = "A sentence of the article, long enough to stand out from all that lies around it. "


def _text(html: str) -> str:
    page = html_text.Page(html)
    return page.text([page.best()])


def test_templates():
    assert _text(f"<title>T</title><body>{MENU}<div class=ad>Buy <b>now</b></div><article><h1>Head&amp;line</h1><p><b>One\n two<br>three<p>{LONG}</article><footer>&copy; x") == f"Head&line\nOne two three\n{LONG.strip()}"
    blog = f"""<html><head><script>var x="</p>"</script></head><body class="has-sidebar"><header><h1>My site</h1></header>
      <div id=page><div class="post-12"><div class="post-header"><h1>Title</h1></div><div class="body"><p>{LONG}</p><ul><li>one<li>two</ul><blockquote>{LONG}</blockquote>
      <form><input name=q><p>Search here</p></form></div></div>
      <div class="sidebar"><p>{LONG}</p></div><div id="comments"><p>{LONG * 3}</p></div></div><div class="cookie-notice">We use cookies</div></body></html>"""
    assert _text(blog) == "\n".join(["Title", LONG.strip(), "one", "two", LONG.strip()])
    assert _text("<p>no container &amp") == "no container &"
    assert _text("") == _text("<div>") == _text("<!-- <p>x</p> -->") == ""


def test_deep_and_damaged_markup():
    assert _text("<div>" * 20_000 + f"<p>{LONG}" + "</div></b></td>" * 20_000) == LONG.strip()
    for end in ("<!-- menu <p>Home", "<a href='/next", "</artic", "<?php"):
        assert _text(f"<article><p>{LONG}</p>{end}") == LONG.strip()
    assert _text(f"<article><p>{LONG}</p><p>a <b") == f"{LONG.strip()}\na" and _text("a < b") == "a < b"
    assert _text(f"<table><tr><td>a<td>b<tr><td>{LONG}</table></p></p>") == f"a\nb\n{LONG.strip()}"


def test_pages_of_a_host_agree(spark):
    """On one page the discussion is longer than the article; the other pages show where the article is."""
    def page(number: int, article: str, talk: str) -> str:
        return f"<body>{MENU}<div class='story-{number}'><p>{article}</p></div><div class='x{number}'><p>{talk}</p></div></body>"

    rows = [(i, f"https://Site.example:80/{i}", page(i, LONG * 3, "Short reply."), "x") for i in range(8)]
    rows += [(8, "//site.example", page(8, "A short article.", LONG * 5), "x"), (9, None, page(9, "A short article.", LONG * 5), "x")]
    rows += [(10, "https://site.example/other", f"<main><p>{LONG}</p></main>", None), (11, "https://site.example/", None, None), (None, "", "", None), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, `paths.host` string").repartition(3)
    got = sorted(((r.page_id, r.text) for r in html_text.extract(pages).collect()), key=str)
    story = (LONG * 3).strip()
    want = [*((i, story) for i in range(8)), (8, "A short article."), (9, (LONG * 5).strip()), (10, LONG.strip()), (11, ""), (None, ""), (0, story)]
    assert got == sorted(want, key=str)
    assert html_text.extract(pages.limit(0)).count() == 0


def test_winning_paths(spark):
    """A fifth of the votes wins; a host whose pages all differ has no winner."""
    counted = [("a", "main", 5), ("a", "div", 5), ("a", "td", 3), ("a", "body", 2), *(("b", f"div.x{chr(97 + i)}", 1) for i in range(9))]
    won = html_text.winning_paths(spark.createDataFrame(counted, "host string, path string, n long")).collect()
    assert [(r.host, r.paths) for r in won] == [("a", ["div", "main", "td"])]
