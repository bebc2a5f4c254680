"""Main texts of small pages."""

from fleetlake.llm import pages


def extract(spark, *rows):
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    return {r.page_id: r.text for r in pages.extract_pages(frame).collect()}


def test_articles_without_their_frame(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>"
        "<script>if (a<b) x='<p>no</p>'</script><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'><div>We use</div> cookies</div>"
        "<article class='post'><header>Top</header><h1>Head &amp; <b>sho</b>ulders</h1>"
        "<p>One\n  two<br>three &eacute;<aside>Side</aside><form><input>Name</form><!-- <p>no -->"
        "<p>Shared line</p><section id=comments><p>Me too</p></section></article><footer>F</footer>"
    )
    other = "<article><p>Shared line</p></article>"
    got = extract(spark, ("http://a.b/x/1", page), ("http://a.b/x/2", other), ("http://a.b/x/1", page))
    assert got == {0: (want := "Head & shoulders One two three é Shared line"), 1: "Shared line", 2: want}


def test_articles_stay_whatever_surrounds_them():
    def text(page):
        return pages.main_text(pages.page_lines(page), [])

    story = "<article><p>A story of some length</p></article>"
    for start in (
        "<body class='home no-sidebar'>",
        "<html class='search'><body id=header>",
        "<body><div class='with-sidebar'>",
        "<body><div class='search'><p>Find</p><div class=header>",
        "<form id=aspnetForm>",
    ):
        assert text(start + story) == text(start + story.replace("article", "main")) == "A story of some length"
    teaser = "<aside><article>Teaser</article></aside><div class='related-posts'><article>More</article></div>"
    assert text(f"<p>A story of some length</p>{teaser}") == text(story + teaser) == "A story of some length"
    comment = "<div id='comments'><article class='comment-body'>A comment longer than the story</article></div>"
    assert text(f"<main>Story{comment}</main>") == text(f"<p>Story</p>{comment}") == "Story"


def test_quotes_inside_values_swallow_no_text():
    page = "<p>One <a title=don't>two</a></p><p>that is three</p><p>it's four</p><p title = 'a > b' id=\"x>\">five"
    assert pages.main_text(pages.page_lines(page), []) == "One two that is three it's four five"


def test_lines_shared_with_the_nearest_page_are_the_frame(spark):
    pages_ = [
        (f"http://a.b/{path}", f"<div>Menu {path[0]}</div><div>Text {path}</div><div>End</div>")
        for path in ("n/1", "n/2", "o/1", "o/2")
    ]
    got = extract(spark, *pages_, ("http://c.d/", "<div>Alone</div>"), (None, "<p>No url"), ("http://e.f", None))
    assert got == {0: "Text n/1", 1: "Text n/2", 2: "Text o/1", 3: "Text o/2", 4: "Alone", 5: "No url", 6: ""}


def test_common_lines_is_a_longest_subsequence():
    a, b = "abcbdab", "bdcaba"
    found = [a[i] for i in sorted(pages.common_lines(list(a), list(b)))]
    rest = iter(b)
    assert len(found) == 4 and all(x in rest for x in found)
    assert pages.common_lines([], ["a"]) == set()


def test_empty_table(spark):
    assert pages.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
