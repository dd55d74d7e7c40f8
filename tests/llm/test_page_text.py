"""Article text of small pages made up for the test."""

import time

from merchantlens.llm.html_text import article_span, main_text, main_text_column

LONG = "A sentence that is long enough to be the body of an article, more or less."


def page(body, extra=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            f"<div class=\"ad\">Buy</div>{body}{extra}<footer>&copy; me</footer></body></html>")


def test_article_is_kept_whole():
    body = f"<article><h1>Short</h1><p><b>{LONG}<br><p>Hm.</p><p>x &amp; y\n &lt;z&gt;&#x27;</p><script>var t='</p><p>no</p>';</script><aside>Related</aside><p>End.</article>"
    comments = "<section id='comments'><p>" + LONG * 3 + "</p></section><form><p>" + LONG + "</p></form>"
    assert main_text(page(body, comments)) == f"Short\n\n{LONG}\n\nHm.\n\nx & y <z>'\n\nEnd."


def test_layout_names_do_not_hide_the_article():
    comments = f"<div id='comments'><article class='comment-body'>{LONG * 9}</article></div>"
    for tag, teaser, extra in (("article", "article", comments), ("main", "article", comments), ("div", "p", "")):
        side = f"<div class='sidebar'><{teaser}>Teaser</{teaser}><p>{LONG}</p></div>"
        body = f"<div class='content-sidebar-wrap'><{tag}><p>{LONG * 2}</p><p>End.</p></{tag}>{side}</div>"
        assert main_text(page(body, extra)) == f"{LONG * 2}\n\nEnd."


def test_parts_around_an_advert_are_kept():
    aside = "<aside><p>a</p><p>b</p><p>c</p><p>d</p></aside>"
    body = f"<div><section><p>{LONG * 2}</p></section>{aside}<p>Hm.</p>{aside}<section><p>{LONG}</p><p>End.</p></section></div>"
    assert main_text(page(body)) == f"{LONG * 2}\n\nHm.\n\n{LONG}\n\nEnd."


def test_less_than_signs_are_text():
    body = f"<article><p>x < 5, it's so. {LONG}</p><p title='a>b'>I <3 it, that's all.</p><?x it's?><p>1 <= 2</p></article>"
    assert main_text(page(body)) == f"x < 5, it's so. {LONG}\n\nI <3 it, that's all.\n\n1 <= 2"


def test_pages_without_an_article(spark):
    for text in (None, "", "<p></p>", page(""), "<!-- open", "<script>never closed"):
        assert main_text(text) == ""
    assert main_text("just text") == "just text"
    assert main_text("<div class='post has-sidebar'><p>a</p><div class='post-comment'>b</div></div>") == "a"
    assert main_text("<div><p>a<p>b</div>") == "a\n\nb"
    assert main_text("<p>" * 3000 + LONG) == LONG
    rows = spark.createDataFrame([(None, 1), ("<p>hi", 2)], "html string, text int").select(main_text_column("html").alias("t")).collect()
    assert [r.t for r in rows] == ["", "hi"]


def test_region_between_surge_and_dive():
    assert article_span([5, 0, 0, 0, 90, 2, 80, 0, 0, 0, 70]) == (4, 7)
    assert article_span([0, 3, 0, 4]) == (1, 4) and article_span([]) == (0, 0)


def test_forms_marked_words_and_sections_are_kept():
    assert main_text(f"<body><form><div><h1>T</h1><p>{LONG}</p><p>End.</p></div><input></form></body>") == f"T\n\n{LONG}\n\nEnd."
    body = (f"<article><p>{LONG} The <span class='search-term'>copper price</span> rose.</p><pre><i class='comment'># x</i> = 1</pre>"
            f"<section id='related-work'><h2>Before</h2><p>{LONG}</p></section><div class='related-posts'><p>{LONG}</p></div></article>")
    assert main_text(page(body)) == f"{LONG} The copper price rose.\n\n# x = 1\n\nBefore\n\n{LONG}"


def test_unnamed_menus_and_copyright_lines_go():
    menu = "<ul>" + "".join(f"<li><a href='/{n}'>A longer title of page {n}</a></li>" for n in range(9)) + "</ul>"
    assert main_text(f"<body>{menu}<h1>Title</h1><p>{LONG}</p><p>See <a href='/'>this</a>.</p>{menu}<p>&copy; me</p></body>") == f"Title\n\n{LONG}\n\nSee this."


def test_work_grows_with_the_page():
    took = []
    for n in (20_000, 40_000):
        start = time.process_time()
        assert main_text("<div>x " * n + LONG).endswith(LONG)
        took.append(time.process_time() - start)
    assert took[1] < 4 * took[0]
