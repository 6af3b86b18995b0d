import time

from wearcast.llm.html_text import extract_main_text, main_text

PROSE = "This is a sentence of the article, and it goes on for a while. "


def test_article_without_page_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="home">
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookie-notice">We use cookies, and we like them. Do you?</div>
    <script>var t = "</p><p>not text";</script>
    <article><header><h1>A &amp; B</h1></header><p><b>First<br>part.<p>{PROSE}<p>ok<ul><li>one<li>two &lt;3</ul>
    <aside>Read more</aside><form><p>Your mail</p></form><p class="ad">Buy.</p><section class="comments"><p>{PROSE * 9}</p></section>
    </article><footer>&copy; us</footer>"""
    assert main_text(page) == f"A & B\nFirst part.\n{PROSE.strip()}\nok\none\ntwo <3"


def test_prose_without_an_article_element():
    page = (f'<body><div class="links"><p>x</p><p>y</p></div><div class="post"><h2>Title</h2><p>{PROSE * 3}</p><p>{PROSE * 2}</p>'
            "</div><div class='box'>Tel 1</div></body>")
    assert main_text(page) == f"Title\n{(PROSE * 3).strip()}\n{(PROSE * 2).strip()}"


def test_prose_directly_in_the_body():
    page = f"<html><body><nav>Home</nav><p>{PROSE * 3}</p><ul><li>one<li>two</ul><p>{PROSE * 2}</p><table><tr><td>3</td></tr></table></body></html>"
    assert main_text(page) == f"{(PROSE * 3).strip()}\none\ntwo\n{(PROSE * 2).strip()}\n3"


def test_names_do_not_hide_parts_of_the_article():
    prose = PROSE.strip()
    assert main_text(f'<body><div class="widget-area"><article><p>{prose}</p></article></div><div class="footer"><p>{prose}</p></div>') == prose
    page = f"""<article><p>{prose}</p><section id="related-work"><h2>Related work</h2><p>{prose}</p></section>
    <table class="share-prices"><tr><td>ABC</td><td>3</td></tr></table><pre>x = 1 <span class="comment"># one</span></pre>
    <div class="share-buttons"><a href="/s">Share this</a></div><ul class="related-posts"><li><a href="/1">{prose}</a></li></ul>
    <div class="comment-list"><article class="comment-body"><p>{prose}</p></article></div></article>
    <div class="related"><article><p>{prose}</p></article></div>"""
    assert main_text(page) == f"{prose}\nRelated work\n{prose}\nABC\n3\nx = 1 # one"


def test_many_open_elements_take_little_time():
    start = time.process_time()
    for tag in ("<b>", "<div>", "<div><b>", "<p><b>", "<li></i>"):
        assert main_text("<article>" + f"{tag}word " * 16_000).count("word") == 16_000
    assert time.process_time() - start < 5


def test_pages_without_text():
    assert [main_text(p) for p in (None, "", "<p>", "<html><body><nav>a</nav></body>")] == [""] * 4


def test_broken_markup_is_read_to_its_end():
    assert main_text(f"<article><p>{PROSE}</div></b><p>a < b &am") == f"{PROSE.strip()}\na < b &am"


def test_odd_rows(spark):
    long = "<article>" + f"<p>{PROSE}</p>" * 20_000
    pages = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (2, "", "old"), (3, long, None)],
                                  "page_id bigint, html string, text string")
    out = sorted((r.page_id, len(r.text)) for r in extract_main_text(pages).collect())
    assert out == [(1, 0), (2, 0), (2, 0), (3, 20_000 * len(PROSE) - 1)]
    assert extract_main_text(pages.limit(0)).count() == 0
