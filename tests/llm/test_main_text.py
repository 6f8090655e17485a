"""Main text of pages with and without telling markup."""

from martspark.llm.main_text import extract_main_text

SCHEMA = "page_id long, url string, html string"


def _texts(spark, pages):
    rows = [(i, u, h) for i, (u, h) in enumerate(pages)]
    return [r["text"] for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_markup_settles_most(spark):
    html = """<html><head><title>T</title><script>if (a < b) {}</script></head><body><nav><a>Home</a></nav>
    <header>Site</header><article><h1>Fish &amp; chips</h1><p>One\n  two<br>three</p><aside>Advert</aside><!-- no -->
    <p>caf&#233;</p></article><div class="comments"><p>First!</p></div><footer>(c)</footer></body></html>"""
    assert _texts(spark, [("http://a.org/1", html)]) == ["Fish & chips\n\nOne two three\n\ncafé"]


def test_comments_of_readers_go_in_any_form(spark):
    # Made-up comments.
    pages = ['<article><p>Story</p></article><ol><li class="comment"><article class="comment-body"><p>First!</p></article></li></ol>',
             '<article>Story<article class="comment">First!</article><p>ends here</p></article>',
             '<div class="comments"><article><p>First!</p></article><article>Second!</article></div><main><p>Story</p></main>',
             '<main><p>Story</p><section id="comments-area"><article>First!</article><p>Reply</p></section></main>']
    assert _texts(spark, [("http://a.org/x", p) for p in pages]) == ["Story", "Story\n\nends here", "Story", "Story"]


def test_attributes_that_only_look_telling(spark):
    html = """<article><p title="the hidden door">One</p><p data-id="share">two</p><section id="related-work"><h2>three</h2></section>
    <p data-style="display:none" class=hiddenness>four</p><div class="share-buttons">Share!</div><p hidden>no</p><p style="display: none">no</p>
    <p CLASS='Sidebar'>no</p><p>five</p></article>"""
    assert _texts(spark, [("http://a.org/1", html)]) == ["One\n\ntwo\n\nthree\n\nfour\n\nfive"]


def test_repeated_text_of_a_host_goes(spark):
    notice = "This site belongs to the friends of the old harbour"
    own = ["The first page tells of boats and their many owners", "A second page lists all the winds of the year"]
    pages = [("http://a.org/x", f"<body><div>{notice}</div><div>{t}</div></body>") for t in own]
    assert _texts(spark, pages + [("http://b.org/", f"<div>{notice}</div>")]) == own + [notice]


def test_odd_pages(spark):
    pages = [(None, None), ("", ""), ("http://a.org", "plain"), ("http://a.org", "plain"), ("x", "<p>open <b"), ("x", "<script>")]
    texts = _texts(spark, pages)
    assert texts[:4] == ["", "", "plain", "plain"] and texts[5] == ""
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unique_paragraph_with_a_common_phrase_stays(spark):
    phrase = "as we have said many times before"
    own = [f"The old harbour {phrase} was built by nine fishermen who had sold their boats to the town",
           f"Nobody counts the winds {phrase} though a list of them hangs in the mill behind the church"]
    footer = "All texts on these pages belong to the town archive"
    pages = [("http://a.org/x", f"<body><div>{t}</div><div>{footer}</div></body>") for t in own]
    assert _texts(spark, pages) == own


def test_notice_inside_the_articles_of_a_host_goes(spark):
    notice = "Reprints of this text need the written consent of our office"
    own = [f"Chapter {k} tells how {who} came home late" for k, who in enumerate(("a miller", "two cooks", "the smith", "Anna"))]
    pages = [("http://a.org/x", f"<main><p>{t}</p><p>{notice}</p></main>") for t in own]
    assert _texts(spark, pages) == own


def test_near_copies_of_an_article_keep_their_text(spark):
    story = "<p>A long story of the sea that two pages tell in the same words</p>"
    pages = [("http://a.org/x", f"<article><h1>{t}</h1>{story}</article>") for t in ("First print", "Second print")]
    pages += [("http://a.org/y", f"<article>Other page number {k} of this host</article>") for k in range(3)]
    assert all("A long story" in t for t in _texts(spark, pages)[:2])
