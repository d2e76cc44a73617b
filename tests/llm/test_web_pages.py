"""Main text of web pages: made-up pages whose article is known."""

import random

from tableprep.llm import web_pages


def texts(spark, pages, host="h.example"):
    rows = [(n, f"http://{host}/{n}", html, "extra", 1) for n, html in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string, text string, host int")
    return [r.text for r in web_pages.extract_text(df).orderBy("page_id").collect()]


def body(html):
    return f"<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav>{html}<footer>End</footer></body></html>"


def test_layout_names_do_not_remove_the_article(spark):
    pages = [body(f"<form id=all><div class='has-menu'><article class='post with-sidebar'><h1>Title {n}</h1><p>Words {n}</p></article></div></form>")
             for n in (1, 2)]
    assert texts(spark, pages) == ["Title 1\nWords 1", "Title 2\nWords 2"]


def test_hosts_may_mix_pages_with_and_without_an_article(spark):
    pages = [body("<div>Our shop</div><article><p>First story</p></article>"), body("<div>Our shop</div><div><p>Second story</p></div>")]
    assert texts(spark, pages) == ["First story", "Second story"]


def test_notices_that_all_pages_share_are_left_out_of_articles(spark):
    pages = [body(f"<article><h1>News</h1><p>Story {n}</p><p>Write to <b>us</b> for more.</p></article>") for n in range(9)]
    assert texts(spark, pages) == [f"News\nStory {n}" for n in range(9)]


def test_copies_of_an_article_keep_their_text(spark):
    rng = random.Random(1)
    shared = ["".join(rng.choices("abcde", k=5)) + " word" * 20 for _ in range(6)]
    pages = [body("<article>" + "".join(f"<p>{p}" for p in [*shared, f"Edition {n}"]) + "</article>") for n in (1, 2)]
    assert texts(spark, pages + pages[:1]) == ["\n".join([*shared, f"Edition {n}"]) for n in (1, 2, 1)]


def test_menus_without_telling_names_are_left_out(spark):
    menu = lambda n: "<ul>" + "".join(f"<li><a href='/{i}'>Topic {i * n}</a></li>" for i in range(5)) + "</ul>"
    assert texts(spark, [f"<body>{menu(n)}<p>Text {n} with a <a href='/'>link</a></p></body>" for n in (1, 2)]) == [
        "Text 1 with a link", "Text 2 with a link"]


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "<p>deep</p>" + "</div>" * 5000
    long = "<article>" + "<p>some words</p><h2>more</h2>" * 20_000 + "</article>"
    found = texts(spark, [None, "", deep, long, "<p>a &amp; b\n c<br>d<script>x</script><", "plain"], host="")
    assert found[:3] == ["", "", "deep"] and found[3].count("\n") == 39_999 and found[4:] == ["a & b c d<", "plain"]
    assert texts(spark, []) == []
