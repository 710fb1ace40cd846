"""All pages here are made up for the tests."""

import time

from tallyho.llm import wrappers as w

PAGES = "page_id bigint, url string, html string"


def article(i, paragraphs):
    body = "".join(f"<p>Paragraph {k} of <b>page</b>&nbsp;{i} &amp; <a href=x>more</a>.\n  It ends" for k in range(paragraphs))
    return f"<h1>Title {i}</h1>{body}"


def expected(i, paragraphs):
    return " ".join([f"Title {i}", *(f"Paragraph {k} of page {i} & more. It ends" for k in range(paragraphs))])


def with_article(i, n):
    return f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
        <header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
        <article class=post>{article(i, n)}<script>var a = "</p>";</script><form>Mail <input></form>
        <div id='comments'><p>Nice!</p><article class="comment">I agree</article></div></article>
        <aside>Other</aside><div class="ad">Buy</div><footer>&copy; us"""


def without_article(i, n):
    links = "".join(f"<li><a href=/{k}>Topic {i + k}</a></li>" for k in range(8))
    extra = "<div><ul><li>Only sometimes</li></ul></div>" if i % 2 else ""
    return f"<html><body><div><ul>{links}</ul></div>{extra}<section><p>Read this every day</p><div>{article(i, n)}</div></section><table><tr><td>Imprint</table></body></html>"


def test_articles_of_two_templates(spark):
    rows = [(i, f"https://One.example/{i}", with_article(i, i % 4)) for i in range(20)]
    rows += [(100 + i, f"http://two.example/a?b={i}", without_article(i, 2 + i % 3)) for i in range(20)]
    got = {r.page_id: r.main_text for r in w.main_text(spark.createDataFrame(rows, PAGES).repartition(5)).collect()}
    assert got == {i: expected(i, i % 4) for i in range(20)} | {100 + i: expected(i, 2 + i % 3) for i in range(20)}


def test_wrapper_has_repeated_and_optional_groups():
    pages = ["<div><h1>a</h1><p>b</p></div>", "<div><h1>c</h1><p>d</p><p>e</p></div>", "<div><h1>f</h1><ul><li>g</ul><p>b</p></div>"]
    whole = w.page_wrapper(pages[0])
    for page in pages[1:]:
        whole = w.align(whole, w.page_wrapper(page))
    assert w.expression(whole[2][0]) == "<div><h1>#</h1>(<ul><li>#</li></ul>)?(<p>#</p>)+</div>"


def test_odd_pages(spark):
    rows = [(1, None, None), (2, None, ""), (3, "not a url", "plain &lt;text&gt; < 3"), (4, "http://x.example/", "<script>x"), (5, None, "<p>a<br>b<i>c</i></p>d"),
            (5, None, "<p>a<br>b<i>c</i></p>d")]
    df = spark.createDataFrame(rows, PAGES).selectExpr("*", "'h' as host", "1 as main_text", "2 as places")
    out = w.main_text(df)
    assert out.columns == ["page_id", "url", "html", "host", "places", "main_text"]
    assert sorted((r.page_id, r.main_text) for r in out.collect()) == [(1, ""), (2, ""), (3, "plain <text> < 3"), (4, ""), (5, "a bc d"), (5, "a bc d")]
    assert w.main_text(df.limit(0)).count() == 0


def test_identical_pages_keep_their_text(spark):
    rows = [(i, "http://x.example/", "<div><p>The same text</p><p>on every page</p></div>") for i in range(9)]
    assert {r.main_text for r in w.main_text(spark.createDataFrame(rows, PAGES)).collect()} == {"The same text on every page"}


def test_broken_markup_takes_linear_time():
    began = time.process_time()
    for piece in ("<p>", "<", "<a ", "<div>", "<!--", "<script>", '"<a href="', "</p>", "<div><p>x</div>"):
        html = piece * 30_000
        w.extract(html, w.article_places(w.page_wrapper(html)))
    assert time.process_time() - began < 60


def read_all(pages):
    whole = w.page_wrapper(pages[0])
    for page in pages[1:]:
        whole = w.align(whole, w.page_wrapper(page))
    return [w.extract(page, w.article_places(whole)) for page in pages]


def test_titles_and_introductions_beside_the_longest_element():
    body = [f"Paragraph of page {i}. " * 20 for i in range(8)]
    menu = "<ul><li><a href=/>Start</a></ul><section><p>Our motto</p><p>and our address</p></section>"
    pages = [f"<body>{menu}<div><h1>Title {i}</h1><p>{t}</p></div>" for i, t in enumerate(body)]
    assert read_all(pages) == [f"Title {i} {t.strip()}" for i, t in enumerate(body)]
    pages = [f"<body>{menu}<main-part><p>Introduction {i}</p><div><p>{t}</p><p>End</p></div></main-part>" for i, t in enumerate(body)]
    assert read_all(pages) == [f"Introduction {i} {t.strip()} End" for i, t in enumerate(body)]


def test_copies_and_repeats_within_a_page_are_not_the_template():
    page = "<div><h1>Heading</h1><p>One paragraph</p><p>and another</p></div>"
    assert read_all([page] * 7) == ["Heading One paragraph and another"] * 7
    table = "<table>" + "<tr><td>yes</td><th>no</th></tr>" * 6 + "</table>"
    pages = [f"<div><h1>Heading {i}</h1>{table}<p>Text {i}</p></div>" for i in range(2)]
    assert read_all(pages) == [f"Heading {i}" + " yes no" * 6 + f" Text {i}" for i in range(2)]
    for n in (4, 5, 30):  # what pages share inside the article is part of it
        pages = [f"<div><h1>Heading {i}</h1><h2>Ingredients</h2><p>Text {i}</p></div>" for i in range(n)]
        assert read_all(pages) == [f"Heading {i} Ingredients Text {i}" for i in range(n)]


def test_words_for_a_layout_do_not_hide_the_article():
    text = "The article itself. " * 5
    rest = '<div class="sidebar"><p>Elsewhere</p></div><div id="comments"><p>Nice!</p><article>I agree</article></div>'
    for around in ('<div class="layout with-sidebar">{}</div>', '<div id="page" class="no-sidebar">{}</div>', '<body class="comments-open">{}', "{}"):
        for article in (f"<article>{text}</article>", f"<main><div class=has-menu>{text}</div></main>", f"<div class=text>{text}</div>"):
            page = around.format(article + rest)
            assert read_all([page]) == [text.strip()], page
    long = f'<article>Short</article><div class="comments"><article>{text * 9}</article></div><div class="sidebar"><article>No</article></div>'
    assert read_all([long]) == ["Short"]


def test_headings_of_an_article_stay_whatever_their_class():
    body = """<body><header class="site-header"><h1>Site</h1></header><div class="header">Site again</div>
        <{0}><header class="entry-header"><h1>Title {1}</h1></header><div class="section-header"><h2 class="section-header">Part</h2></div>
        <p>Text of page {1}.</p><div class="advert">Buy</div></{0}>"""
    for name in ("article", "main"):
        assert read_all([body.format(name, i) for i in range(7)]) == [f"Title {i} Part Text of page {i}." for i in range(7)]


def test_a_teaser_in_an_article_is_not_the_page():
    pages = [f"<body><article>Teaser</article><div>{''.join(f'<p>Sentence {k} of page {i}.</p>' for k in range(30))}</div>" for i in range(6)]
    for text, i in zip(read_all(pages), range(6)):
        assert " ".join(f"Sentence {k} of page {i}." for k in range(30)) in text


def test_a_large_host_is_learned_from_some_of_its_pages(spark, monkeypatch):
    monkeypatch.setattr(w, "MOST_IN_ORDER", 10)
    tags = "section div ul ol dl table blockquote figure".split()
    rows = []
    for i in range(400):  # every page has elements of its own
        inner = "".join(f"<{tags[i >> 2 * k & 7]}><p>Piece {k} of {i}</p></{tags[i >> 2 * k & 7]}>" for k in range(4))
        rows.append((i, "http://x.example/", f"<body><ul><li><a href=/>Home</a></ul><article><h1>T{i}</h1>{inner}</article>"))
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as _places", "2 as hash", "3 as n", "4 as _host").repartition(6)
    got = {r.page_id: r.main_text for r in w.main_text(pages).collect()}
    assert got == {i: " ".join([f"T{i}", *(f"Piece {k} of {i}" for k in range(4))]) for i in range(400)}


def test_what_few_pages_of_a_large_host_have_is_learned_too(spark):
    intro = {i: f"<section><p>Introduction {i}</p></section>" for i in (70, 1234)}
    body = "A sentence. " * 5
    rows = [(i, "http://x.example/", f"<body><ul><li><a href=/>Start</a></ul>{intro.get(i, '')}<div><h1>Title {i}</h1><p>{body}</p></div>") for i in range(3000)]
    got = {r.page_id: r.main_text for r in w.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Introduction {i} " * (i in intro) + f"Title {i} {body.strip()}" for i in range(3000)}


def test_a_wrapper_does_not_grow_with_the_number_of_pages():
    tags, sizes, whole = "section div ul ol dl table blockquote figure".split(), [], None
    for i in range(1200):
        inner = "".join(f"<{tags[i * k % 8]}><p>Piece {k} of {i}</p></{tags[i * k % 8]}>" for k in range(i % 30))
        page = w.page_wrapper(f"<body><article><h1>T{i}</h1>{inner}</article>")
        whole = w.align(whole, page) if whole else page
        sizes.append(len(w.expression(whole)))
    assert max(sizes[600:]) <= 1.1 * max(sizes[:600]) < 10_000
