"""Page text against pages written for the tests, and archives by round trip."""

import hashlib
import os
import random

import pytest

from fleetlens.llm import html_text, warc

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body class="home">
<header><a href="/">Home</a> Our site</header><nav><ul><li><a href="/a">News</a><li><a>Sport</a></ul></nav>
<div class="cookie-notice">We use cookies, please accept them all before you read on.</div>
<%s><h1>Title &amp; more</h1><p>First  paragraph with <a href="x">a link</a> and
several other words in it.<p>Second paragraph&nbsp;here, also with quite a few words to read.
<script>var a = "<p>no</p>";</script><!-- <p>no</p> --><p>Short.</p>
<form>Mail <input name=m> <button>Send</button></form></%s>
<section id="comments"><p>I am a reader and I wrote this rather long comment about it.</p></section>
<aside><p>Sidebar text that runs on for a while, to look like real text.</p></aside><footer>&copy; Us</footer>"""
TEXT = ("Title & more\nFirst paragraph with a link and several other words in it.\n"
        "Second paragraph here, also with quite a few words to read.\nShort.")


def test_main_text():
    assert html_text.main_text(PAGE % ("article", "article")) == TEXT
    assert html_text.main_text(PAGE % ('div class="post content"', "div")) == TEXT
    assert html_text.main_text("") == html_text.main_text("<p") == ""


def test_pages_without_landmarks():
    prose = "This is a long paragraph of ordinary prose that carries the content of the page. " * 3
    page = f'<ul><li><a href=a>One</a><li><a href=b>Two</a></ul><p>{prose}<p>{prose}<div><a href=c>Next page</a></div>'
    assert html_text.main_text(page) == "\n".join([" ".join(prose.split())] * 2)


PARAGRAPH = "Plain words of an article that nobody should lose, whatever stands around it. " * 3
SHORT = ["One short paragraph has only about fifteen words, which is still enough for a page.",
         "Another one follows it and has sixteen words, so that the page has some text at all."]


@pytest.mark.parametrize("page,texts", [
    ('<div class="right-sidebar"><article><p>%s</p></article></div>', [PARAGRAPH]),
    ('<div class="content has-sidebar"><p>%s</p></div>', [PARAGRAPH]),
    ('<div class="widget"><article><p>%s</p></article></div>', [PARAGRAPH]),
    ('<main><svg width="1"/><p>%s</p></main>', [PARAGRAPH]),
    ('<article><div class="entry-header"><h1>%s</h1></div><p>%s</p></article>', ["A heading", PARAGRAPH]),
    ("<body><p>%s</p><p>%s</p></body>", SHORT)])
def test_common_layouts_keep_their_article(page, texts):
    assert html_text.main_text(page % tuple(texts)) == "\n".join(" ".join(t.split()) for t in texts)


def test_pages_made_from_known_articles():
    """Pages made up for the test: any layout around any article gives back the article."""
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["stone", "river", "the", "of", "grey", "bridge"]) for _ in range(n))
    before = ["", "<nav><a href=a>Home</a> <a href=b>News</a></nav>", '<div class="site-header"><p>%s</p></div>' % prose(12),
              '<ul class="menu"><li><a href=a>One</a></li></ul>', '<div class="cookie-banner">%s</div>' % prose(20)]
    around = ["<article>%s</article>", "<main>%s</main>", '<div class="post">%s</div>', '<div id="content" class="no-sidebar">%s</div>',
              '<div class="sidebar-left"><main>%s</main></div>']
    after = ["", "<aside><p>%s</p></aside>" % prose(30), "<footer>%s</footer>" % prose(9),
             '<div class="comments"><p>%s</p></div>' % prose(40), "<script>if (a < b) { c }</script>"]
    for _ in range(300):
        blocks = [prose(rng.randint(2, 60)) for _ in range(rng.randint(1, 8))]
        body = "".join(f"<{tag}>{block}</{tag}>" for block in blocks for tag in [rng.choice(["p", "h2", "blockquote", "li"])])
        page = rng.choice(before) + rng.choice(before) + rng.choice(around) % body + rng.choice(after) + rng.choice(after)
        assert html_text.main_text(page) == "\n".join(blocks)


def test_extract_odd_rows(spark):
    rows = [(1, "u", PAGE % ("main", "main"), "x"), (1, "u", None, None), (None, None, "", None),
            (2, "v", "<article>" + "<p>word word</p>" * 20_000, None)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert [(r.page_id, r.text) for r in got.collect()] == [
        (1, TEXT), (1, ""), (None, ""), (2, "\n".join(["word word"] * 20_000))]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def write(spark, tmp_path, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int").repartition(2)
    return warc.write_archives(pages, f"file://{tmp_path}/warc", archive_bytes=3000)


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 700
    rows = [(i, f"http://a/{i}\r\nX: 1", f"page {i} " * (i * 40), None) for i in range(30)]
    rows += [(100, None, long, 1), (101, "u", long, 1), (102, "u", long, 1), (103, "u", "same", 1),
             (104, "u", "same", 1), (105, "u", None, 1), (106, "u", "WARC/1.1\r\n\r\nnot a record", 1)]
    archives = write(spark, tmp_path, rows)
    assert archives.count() > 2
    got = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(rows) and not any(r.problem for r in got.values())
    for page_id, _, html, _ in rows:
        r, data = got[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (100, 101)
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == ("<urn:page:102>" if revisit else None)
        assert revisit or bytes(r.payload) == data
    assert warc.read_archives(write(spark, tmp_path, rows[:0])).count() == 0


def test_archive_report(spark, tmp_path):
    long = "x" * 1200
    rows = [(1, "u", long), (2, None, "short"), (3, "u", long), (4, "u", None), (5, "u", "short"), (None, "u", "no id")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(map(tuple, warc.archive_report(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([
        (i, len(html or ""), hashlib.sha1((html or "").encode()).hexdigest(),
         "revisit" if i == 1 else "response", 3 if i == 1 else None) for i, _, html in rows], key=str)


def test_lost_records_are_reported(spark, tmp_path):
    """One archive is damaged on purpose."""
    archives = write(spark, tmp_path, [(i, "u", f"page {i}", None) for i in range(20)])
    assert warc.all_records(archives, warc.read_archives(archives)).count() == 20
    path = archives.filter("records > 1").first().path.removeprefix("file://")
    with open(path, "r+b") as file:
        file.write(b"\0" * 50)
    found = warc.read_archives(archives)
    assert found.filter("problem is null").count() == 19
    with pytest.raises(RuntimeError, match="read 19 of 20 records; gaps: .*bytes 0 to"):
        warc.all_records(archives, found)


def test_salvage_of_damaged_archives():
    """The archives are made up and damaged on purpose."""
    plain = [warc.record(i, "u", os.urandom(300), "", 300, None, "now") for i in range(6)]
    for records in (plain, [__import__("gzip").compress(r) for r in plain]):
        places = [sum(map(len, records[:i])) for i in range(7)]
        data = bytearray(b"".join(records))
        data[places[1] + 90] ^= 0xFF
        data[places[1] + 300] ^= 0xFF
        data[places[3]:places[3] + 4] = b"\0\0\0\0"
        found = list(warc.salvage(bytes(data[:-9])))
        assert [(a, b) for a, b, _ in found][:5] == list(zip(places, places[1:]))[:5]
        assert [isinstance(r, str) for *_, r in found] == [False, True, False, True, False, True]
        assert found[-1][:2] == (places[5], places[6] - 9)
