"""Web archives by round trip, and main text of made-up pages."""

import base64
import gzip
import hashlib
import time

import pytest

from ledgerline.llm.main_text import Page, extract_main_text
from ledgerline.llm.warc_archives import parse_archive, read_archives, write_archives

PAGES = [
    (5, "http://a.example/5", "<p>same</p>"), (2, "http://a.example/2", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "u", None), (4, "u", ""),
    (7, "http://b.example/\r\nx", "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\né😀"), (8, "u", "x" * 300_000), (None, "u", "<p>same</p>"),
]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(*page, "clash") for page in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    write_archives(pages, f"{tmp_path}/warc")
    found = {row.id: row for row in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[None if page_id is None else str(page_id)]
        assert row.payload_bytes == len(payload)
        assert row.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = min((one for one, _, other in PAGES if one is not None and (other or "") == (html or "")), default=None)
        revisit = page_id is not None and page_id != original
        assert (row.record_type, row.refers_to) == (("revisit", str(original)) if revisit else ("response", None))


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/warc", smallest_revisit=1000)
    assert {row.record_type for row in read_archives(spark, f"{tmp_path}/warc").collect()} == {"response"}
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").collect() == []


def test_archives_are_standard_records(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/warc")
    (file,) = (tmp_path / "warc").glob("part-*")
    records = list(parse_archive(file.read_bytes()))
    assert {headers["warc-record-id"] for headers, _ in records} >= {"<urn:page:5>", "<urn:page:2>"}
    assert dict((headers["warc-record-id"], payload) for headers, payload in records)["<urn:page:7>"] == PAGES[5][2].encode()


ARTICLE = "<article><header><h1>Title</h1></header><p>First &amp; <b>bold<br>text\n here.<p>Second&nbsp;part<div class='comments'><p>Nice!</div></article>"
ODD = [
    (f"<html><head><title>t</title></head><body><header>Site</header><nav><ul><li><a href='/'>Home</a></ul></nav><!-- <p>no</p> -->{ARTICLE}"
     "<aside><p>Side</p></aside><form>Name <input></form><script>var a = '<p>x</p>';</script><footer>(c)</footer></body></html>",
     "Title\nFirst & bold text here.\nSecond part"),
    ("<body><div class='menu'><p>Menu</p></div><div id=content12><h2>Head</h2><ul><li>one<li>two</ul>tail</div><p class=ad>Buy</body>", "Head\none\ntwo\ntail"),
    ("just text, 1 < 2", "just text, 1 < 2"), ("", ""), (None, ""), ("<p>open <a href='x", "open <a href='x"), ("<div></div></p></b>", ""),
    ("<article><p class='notice'>We moved<p>Body text</article>", "Body text"),
]


def test_main_text_of_odd_pages(spark):
    rows = [(number, f"https://h{number}.example/x", html, "clash") for number, (html, _) in enumerate(ODD)] + [(None, None, "<p>x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(2)
    found = {row.id: row.text for row in extract_main_text(pages).collect()}
    assert found == {**{number: text for number, (_, text) in enumerate(ODD)}, None: "x"}
    assert extract_main_text(pages.limit(0)).collect() == []


STORY = "The story of the river is long and has many turns. " * 8
REPLY = "I do not agree with this at all, and here is why. " * 30


@pytest.mark.parametrize(
    "html",
    [
        "<div class='site has-sidebar'><article><p>{0}</article><div class=sidebar><p>Side</div></div>",
        "<main class='no-comments'><p>{0}</main><div class=comments><p>{1}</div>",
        "<article class='post tag-social'><p>{0}</article>",
        "<div class='widget-area'><article><p>{0}</article></div><div class=comments><article class=comment><p>Nice!</article></div>",
        "<main><div class='form-page'><article><p>{0}</article></div></main>",
        "<p>Site<div class='elementor-widget'><p>{0}</div>",
        "<article><div class='text no-share'><p>{0}</div><div class=comments><p>{1}</div></article>",
        "<div class=post><p>{0}</div><div class=comments><p>{1}</div>",
        "<main><p>{0}</p><div class=comments><article class=comment><p>Nice!</article></div></main>",
        "<article><p>{0}</p><article class=comment><p>Nice!</article></article>",
    ],
)
def test_names_of_a_layout_do_not_hide_the_article(html):
    page = Page(f"<body>{html.format(STORY, REPLY)}</body>")
    assert page.text(page.best()) == STORY.strip()


@pytest.mark.parametrize("broken", ["<div ", "<a href='", "<!x ", "<div>", "<article class=ad>", '<a b="c" ', "<p"])
def test_broken_markup_takes_no_longer_than_its_length(broken):
    started = time.perf_counter()
    for page in (Page(broken * 20_000), Page(f"<p>{STORY}</p>{broken * 20_000}<p>end</p>")):
        page.text(page.best())
    assert time.perf_counter() - started < 10


def test_revisits_without_their_response_are_read(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES[:3], "page_id long, url string, html string").repartition(3, "page_id"), f"{tmp_path}/warc")
    files = [str(file) for file in (tmp_path / "warc").glob("part-*") if b"WARC-Type: revisit" in gzip.decompress(file.read_bytes())]
    (tmp_path / "some").mkdir()
    for file in files:
        records = gzip.decompress(open(file, "rb").read()).split(b"\r\n\r\nWARC/1.1")
        kept = [record.removeprefix(b"WARC/1.1") for record in records if b"WARC-Type: revisit" in record]
        (tmp_path / "some" / file.rpartition("/")[2]).write_bytes(gzip.compress(b"".join(b"WARC/1.1" + record.rstrip() + b"\r\n\r\n\r\n\r\n" for record in kept)))
    found = read_archives(spark, f"{tmp_path}/some").collect()
    assert {(row.id, row.refers_to, row.payload_bytes) for row in found} == {("5", "2", None), ("9", "2", None)}


def test_a_host_agrees_on_one_container(spark):
    usual = "<div class=story><p>Story number {0} tells a lot about things.</div><div class=more><p>{1}</div>"
    rows = [(n, "http://h.example/", usual.format(n, "More.")) for n in range(5)]
    rows.append((9, "http://h.example/9", usual.format(9, "A page whose other part is far longer than its story. " * 9)))
    found = {row.id: row.text for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[9] == "Story number 9 tells a lot about things."
    assert Page(rows[-1][2]).best() != "div.story"
