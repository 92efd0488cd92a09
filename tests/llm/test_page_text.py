"""Main text of made-up pages: what stays, what goes, and what a host's pages agree on."""

from __future__ import annotations

import time

from warehouse_kit.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>Site | Title</title><style>p{{}}</style><script>var t="</p><article>";</script></head>
<body class="home"><header>Logo</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies. {noise}</div><div class="post post-{n}"><h1>Head &amp; line</h1><p><b>First
  paragraph&nbsp;here<br>goes on.<p>Second &lt;one&gt;</p><form>Mail <input value=">"></form><blockquote>Quote</blockquote>
<ul><li>Item one<li>Item two</ul></div><section id="comments"><p>Nice post! {noise}</p></section><aside>Side</aside>
<footer>&copy; 2018</footer></body></html>"""
TEXT = "Head & line\nFirst paragraph here goes on.\nSecond <one>\nQuote\nItem one\nItem two"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_article_without_its_surroundings(spark):
    rows = [(i, f"https://blog.example.invalid/{i}", PAGE.format(n=i, noise="noise " * 300)) for i in range(4)]
    out = {r.page_id: r for r in page_text.extract_pages(pages(spark, rows)).collect()}
    assert {r.text for r in out.values()} == {TEXT}
    assert out[2].url == "https://blog.example.invalid/2"


def test_pages_follow_the_majority_of_their_host(spark):
    page = "<body><div class=story><p>{}</p></div><div class=extra><p>{}</p></div>"
    rows = [(i, "http://n.example.invalid/x", page.format("long story " * 9, "short")) for i in range(5)]
    rows += [(9, "http://n.example.invalid/y", page.format("brief", "a long list of other things " * 9))]
    rows += [(10, "http://other.example.invalid/", page.format("brief", "main text " * 9))]
    out = {r.page_id: r.text for r in page_text.extract_pages(pages(spark, rows)).collect()}
    assert out[9] == "brief"
    assert out[10] == ("main text " * 9).strip()


def test_layout_words_do_not_hide_the_article(spark):
    inside = "<div class=sidebar>Side</div><p>the article</p>"
    bodies = [
        f'<body class="single has-sidebar">{inside}', f'<body><main class="content with-sidebar">{inside}</main>',
        f'<body><article id="post-comments" class="post sidebar">{inside}</article>', f'<body><div class="page no-sidebar hasComments">{inside}</div>',
    ]
    rows = [(i, f"http://host{i}.example.invalid/", page) for i, page in enumerate(bodies)]
    assert [r.text for r in page_text.extract_pages(pages(spark, rows)).orderBy("page_id").collect()] == ["the article"] * 4


def test_heading_and_lead_stay_with_a_long_inner_block(spark):
    start, body = "<h1>Heading</h1><p>Lead</p>", f"<div class=body><p>{'long text ' * 100}</p></div>"
    bodies = [
        f"<article>{start}{body}</article>", f"<main><div>{start}</div><article>{body}</article></main>",
        f"<div class=post>{start}{body}</div><div>More</div>", f"{start}{body}",
        f"<div class=post><div class=top>{start}</div>{body}</div><div>More</div>",
    ]
    rows = [(10 * i + k, f"http://host{i}.example.invalid/{k}", f"<body>Skip{page}") for i, page in enumerate(bodies) for k in range(3)]
    for r in page_text.extract_pages(pages(spark, rows)).collect():
        skip = "Skip\n" if r.page_id // 10 == 3 else ""  # the body itself is the article
        assert r.text == f"{skip}Heading\nLead\n{('long text ' * 100).strip()}", r.page_id


def test_only_adverts_and_notices_go_whatever_their_element():
    text = lambda page: page_text.text_inside(page_text.page_blocks(page), None)
    page = """<article><h1>Head</h1><p>Lead</p><section id="related-work"><p>Earlier work</p></section>
      <div class="share-price">12.50</div><p class="advert">Buy <b>this</b> now</p>after<p class="cookie-notice">Cookies</p>
      <div class="share-buttons">Share</div><h2 class="ad">Advert</h2><p class="notice-period">Three months</p>
      <div class="related-posts">More</div><p hidden>Hidden</p><p>End</p></article>"""
    assert text(page) == "Head\nLead\nEarlier work\n12.50\nafter\nThree months\nEnd"


def test_elements_without_closing_tags_do_not_nest():
    started = time.monotonic()
    blocks = page_text.page_blocks("<article><ul>" + "<li>item" * 20_000 + "</ul></article>")
    assert page_text.text_inside(blocks, None) == "\n".join(["item"] * 20_000)
    assert time.monotonic() - started < 2
    rows = page_text.page_blocks("<table><tr><td>a<td><ul><li>b<li>c</ul>d<tr><th>e</table><dl><dt>f<dd>g<dt>h</dl>")
    assert [path.count("/") for path, _, _ in rows] == [3, 5, 5, 3, 3, 2, 2, 2]


def test_broken_empty_and_plain_pages(spark):
    rows = [
        (1, None, None), (2, "", ""), (3, "no address", "just text &amp"), (4, "http://c.example.invalid", "<p>open <b>bold"),
        (5, "http://d.example.invalid", "<script>never closed"), (6, "http://e.example.invalid", "<article><p>cut <a href='x"),
        (7, "http://f.example.invalid", "<div>" * 3000 + "deep"), (8, None, "<p>a</p>" * 20_000),
    ]
    out = {r.page_id: r.text for r in page_text.extract_pages(pages(spark, rows)).collect()}
    assert [out[i] for i in range(1, 8)] == ["", "", "just text &", "open bold", "", "cut", "deep"]
    assert out[8] == "\n".join(["a"] * 20_000)
    assert page_text.extract_pages(pages(spark, [])).count() == 0
