"""Main texts against the article element of the given pages, and layouts made up for the test."""

import re
from html import unescape

import pytest

from gearwatch.llm.main_text import Page, extract_main_text, page_texts


def article(html):
    """The given pages keep their text in one article, in headings and paragraphs."""
    inner = re.search("<article>(.*)</article>", html or "", re.S)
    blocks = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", inner[1])) if inner else []
    return "\n".join(t for b in blocks if (t := " ".join(unescape(b).split())))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_pages(spark, data_dir, folder):
    pages = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet")
    want = sorted((r["page_id"], r["url"] or "", article(r["html"])) for r in pages.collect())
    got = page_texts(spark, f"{data_dir}/{folder}").collect()
    assert sorted((r["page_id"], r["url"] or "", r["text"]) for r in got) == want
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def layout(body, menu="Home"):
    return (f"<html><body class='has-sidebar'><header><h1>Site</h1></header><div id=topMenu><a href='/'>{menu}</a></div><div class='post post-12'>"
            f"<h2>Title</h2>{body}<div class='comments'><p>I disagree with all of this, at length.</p></div></div>"
            "<div class=cookie-notice>We use cookies.</div><form>Your name <input></form><footer>Imprint</footer></body></html>")


def test_short_pages_follow_their_host(spark):
    long = "<p>One &amp; two,   <i>three</i>&nbsp;four &lt;five&gt;.<p title='a > b'>Six<br>seven</p>" * 4
    rows = [(i, "https://a.example/x", layout(long)) for i in range(5)]
    # Most of this page's text lies outside the article, where no class name tells it apart.
    rows.append((9, "https://A.example?y", layout("<p>Short.</p>").replace("<footer>", f"<div>{'Unmarked filler. ' * 30}</div><footer>")))
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").selectExpr("*", "1 AS text", "2 AS host", "3 AS path")
    got = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert got[0]["text"] == "Title\n" + "\n".join(["One & two, three four <five>.", "Six seven"] * 4)
    assert got[9]["text"] == "Title\nShort."
    assert got[9]["host"] == 2 and got[9]["path"] == 3 and "html" not in got[9].asDict()


def test_odd_pages(spark):
    odd = [None, "", "plain text", "<", "<p>a < b", "<!-- never ends", "<script>x", "<p>a<p class=", "</div></p>x", "&#0;&bogus; &amp", "<div>" * 3000 + "deep"]
    pages = spark.createDataFrame([(h,) for h in odd], "html string").selectExpr("html", "string(null) AS url", "string(html) AS page_id")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert [got[h] for h in odd] == ["", "", "plain text", "<", "a < b", "", "", "a", "x", "\ufffd&bogus; &", "deep"]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_hostile_pages_take_linear_time():
    for part in ("<b>", "<p><b>", "<div>", "</b>", "<a href='", "<!--", "< ", "&amp;", "<ul><li>x", "<table><tr><td>"):
        Page(part * 200_000).text([])
