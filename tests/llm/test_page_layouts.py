"""Main text of made-up pages whose layout puts the article or its surroundings in unusual places."""

from __future__ import annotations

import pytest

from deedflow.llm import wrappers

TEXT = "Title\n\nA first paragraph.\n\nA second one."
BODY = "<h1>Title</h1><p>A first paragraph.</p><p>A second one.</p>"
COMMENT = f"<p>{'A long reader comment. ' * 20}</p>"


@pytest.mark.parametrize("page", [
    f"<body><form id=page><div class=nav><a>Home</a></div>{BODY}<input name=q></form></body>",
    f"<body><form><nav>Home</nav><article>{BODY}</article></form></body>",
    f"<body>{BODY}<form>Your mail <input></form></body>",
    f"<body><div class='widget'>{BODY}</div></body>",
    "<body><article><h1><svg width='1' />Title</h1><p>A first <svg/>paragraph.</p><p>A second one.</p></article></body>",
    f"<body><article>{BODY}</article><ol class='comment-list'><li class='comment'><article class='comment-body'>{COMMENT}</article></li></ol></body>",
    f"<body><div>{BODY}</div><section id='comments'><article>{COMMENT}</article></section></body>",
    "<body><h1>Title</h1><p title=it's>A first paragraph.</p><p>A second one.</p></body>",
    "<body><h1>Title</h1><p>A first paragraph.<a class=share></p><p>A second one.</p></body>",
    f"<body><div class='content with-sidebar'>{BODY}</div><div class='sidebar-left'>Other news</div></body>",
])
def test_only_the_article_comes_out(page):
    assert wrappers.main_text(page, None, None) == TEXT


def test_a_mark_within_a_longer_name_drops_nothing():
    page = f"<body><article>{BODY}<div class='legal notice-period'>Three months.</div><div class='ad-slot'>Buy</div></article></body>"
    assert wrappers.main_text(page, None, None) == f"{TEXT}\n\nThree months."


def test_empty_table_and_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, 5), (2, "http://a.b/c", "", 5), (2, "http://a.b/c", "", 5), (None, "x", "<p>One</p>", 5)], "page_id long, url string, html string, text int")
    assert sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in wrappers.extract_main_text(df).collect()) == [(0, "One", 3), (1, "", 0), (2, "", 0), (2, "", 0)]
    assert wrappers.extract_main_text(df.where("false")).collect() == []


def page(i: int, paragraphs: int, extra: str = "") -> str:
    text = "".join(f"<p>Paragraph {k} of page {i}.</p>" for k in range(paragraphs))
    return f"<body><div class=top>The Daily Paper</div><div class=story{i}><h1>Title {i}</h1>{text}{extra}</div><div class=end>All rights reserved</div></body>"


def want(i: int, paragraphs: int) -> str:
    return "\n\n".join([f"Title {i}", *(f"Paragraph {k} of page {i}." for k in range(paragraphs))])


def test_what_all_pages_share_is_template(spark):
    pages = [(i, f"http://a.example/{i}", page(i, 2 + i % 5, "<ul><li>One</li></ul>" * (i == 3))) for i in range(40)]
    found = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: want(i, 2 + i % 5) + "\n\nOne" * (i == 3) for i in range(40)}


def test_pages_that_are_alike_keep_their_text(spark):
    same = page(1, 5)
    pages = [(i, f"http://a.example/{i}", same if i % 2 else same.replace("Daily", f"Daily {i}")) for i in range(6)]
    assert all(want(1, 5) in r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect())


def test_partial_wrappers_give_the_same_slots_in_any_grouping():
    pages = [page(i, i % 4, "<h2>More</h2><p>And more.</p>" * (i % 3)) for i in range(12)]
    one = wrappers.infer_wrapper(pages)
    halves = [wrappers.align_pages(map(wrappers.page_wrapper, some)) for some in (pages[7:], pages[:7])]
    other = wrappers.Wrapper(wrappers.align_pages(halves))
    assert (one.pages, one.root, sorted(one.fixed)) == (other.pages, other.root, sorted(other.fixed)) and len(one.fixed) == 2


@pytest.mark.parametrize("pages, expression", [
    (["<p>a</p>", "<p>b</p><p>c</p>"], "html (p #text /p)+ /html"),
    (["<h1>a</h1><p>b</p>", "<p>c</p>"], "html (h1 #text /h1)? p #text /p /html"),
    (["<h2>a</h2><p>b</p><h2>c</h2><p>d</p>", "<h2>e</h2>"], "html ((h2 #text /h2)? (p #text /p)?)+ /html"),
    (["<ul><li>a<li>b</ul><pre>c</pre>", "<pre>d</pre><ul><li>e</ul>"], "html ((ul (li #text /li)+ /ul)? (pre #text /pre)?)+ /html"),
    (["a<table><tr><td>1<td>2</table>", "b"], "html #text (table tr (td #text /td)+ /tr /table)? /html"),
])
def test_differences_become_optional_or_repeated(pages, expression):
    assert wrappers.infer_wrapper(pages).expression == expression


def test_long_and_broken_pages():
    assert wrappers.main_text("<div>" * 5000 + "Deep" + "<p>" * 5000 + "x <b" + "</i></div>" * 9000) == "Deep\n\nx"
    assert wrappers.page_wrapper("<section>" * 5000 + "Deep").pages == 1
    assert wrappers.main_text("<p>1 < 2 &lt; 3<!-- > --> and <svg><p>four</p>") == "1 < 2 < 3 and\n\nfour"
    assert wrappers.main_text("".join(f"<p>{k}</p>" for k in range(100_000))).count("\n\n") == 99_999
