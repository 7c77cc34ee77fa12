"""Archives read back as written, and main texts of made-up pages."""

import hashlib
import random
import zlib

import pytest

from lendlake.llm import warc_archives
from lendlake.llm.main_text import extracted, main_text

LONG = "<p>" + "ü\r\n\r\nWARC/1.1 " * 20


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/b c\nd", LONG), (3, None, LONG), (9, "u", LONG), (4, "u", "short"), (2, "u", "short"),
            (7, "u", None), (8, "u", ""), (None, "u", "lost"), (11, "u", "x" * 3_000_000), (12, "u", "same" * 25), (12, "u", "same" * 25)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, first string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted((tuple(r) for r in warc_archives.archived_pages(spark, str(tmp_path)).collect()), key=str)
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = 3 if html is LONG and page_id != 3 else None
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    assert got == sorted(want, key=str)


def test_members_can_be_read_alone(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", f"page {k} " * k) for k in range(50)], "page_id long, url string, html string")
    warc_archives.write_archives(pages, str(tmp_path / "in"))
    index = warc_archives.normalised(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert len(index) == 50
    for place in index:
        with open(place.archive.removeprefix("file:"), "rb") as file:
            file.seek(place.member_offset)
            record = zlib.decompress(file.read(place.member_bytes), 31)
        assert f"WARC-Record-ID: {place.record_id}\r\n".encode() in record and record.startswith(b"WARC/1.1")


def test_main_text_leaves_out_everything_around(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="no-sidebar">
      <div id="cookie-notice"><p>We store, as you know, cookies.</p></div><header><h1>Site</h1></header>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="wrap"><div class="content"><h2>Head &amp; more</h2>
      <p>First text, with commas, that goes on for a while.<p>Second <b>bo</b>ld&nbsp;text, again &#8212; long enough.</p>
      <form>Mail <button>Go</button></form><ul><li>one<li>two</ul><table><tr><td>1<td>2</table></div>
      <div class="sidebar"><p>Popular, posts, here.</p></div></div>
      <section class="comments"><article><p>Readers, too, write, with, commas.</p></article></section><footer>(c)</footer>"""
    assert main_text(page) == ("Head & more First text, with commas, that goes on for a while. "
                               "Second bold text, again — long enough. one two 1 2")
    assert main_text("<article><h1>T</h1><p><b>T.<br><p>a<p>b") == "T T. a b"
    assert [main_text(t) for t in (None, "", "<p>", "<!-- open", "plain")] == ["", "", "", "", "plain"]
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>a<p>b", "x")],
                                  "page_id long, url string, html string, text string")
    assert {tuple(r) for r in extracted(pages).collect()} == {(1, None, ""), (None, "u", "a b")}


def test_labels_are_read_as_a_whole():
    long = "<p>" + "Some words, then more. " * 20 + "</p>"
    page = f"""<article><div class="article-header"><h1>Title</h1></div>{long}<h2 id="related-work">Related work</h2><p>A.</p>
      <section id="social-impact"><p>B.</p></section><div class="related-posts">C</div><div id="socialShare">D</div></article>"""
    assert main_text(page) == "Title " + ("Some words, then more. " * 20) + "Related work A. B."


SIDES = ["<nav><a href=/>Home</a> text</nav>", "<div class='ad slot-3'>Buy, now, cheap.</div>", "<aside><p>Other, things.</p></aside>",
         "<div id=cookie-notice><p>We store, as you know, cookies.</p></div>", "<form><p>Mail</p><input></form>",
         "<ul><li><a href=/a>More of this</a><li><a href=/b>And of that</a></ul>", "<script>var a = '<p>x</p>'</script>",
         "<section class='post comments'><p>Readers, too, write, with, commas.</p></section>", "<!-- <p>gone</p> -->"]


@pytest.mark.parametrize("around", ["article", "main", "div", "div class=content"])
def test_made_up_articles_come_back_whole(around):
    pick = random.Random(around)
    for _ in range(300):
        texts, body = [], ""
        for n in range(pick.randrange(1, 6)):
            part = ""
            for tag in pick.choices(["p", "p", "p", "h2", "blockquote", "pre"], k=pick.randrange(1, 8)):
                text = " ".join(pick.choices(["word", "two,", "more.", "üß", "7", "related", "comments"], k=pick.choice([1, 5, 80])))
                texts.append(text)
                part += f"<{tag}>{text}</{tag}>\n"
            body += part if pick.random() < 0.3 else f"<section id=part-{n}>{part}</section>"
        before, after = (" ".join(pick.sample(SIDES, 3)) for _ in "ab")
        page = f"<html><body>{before}<{around}>{body}</{around.split()[0]}>{after}<footer>(c)</footer></body></html>"
        assert main_text(page) == " ".join(texts)
