"""Text extraction and archives of web pages."""

from __future__ import annotations

import hashlib
import random
import time

from shoplake.llm import warc
from shoplake.llm.extraction import Slot, Wrapper, extract_text, parse
from shoplake.llm.warc import quarantine_gaps, read_archive, salvage, write_archive

LONG = " words on the events of the day, told at some length" * 2
PAGES = "page_id BIGINT, url STRING, html STRING, text STRING"


def _page(i: int, body: str) -> str:
    """A made-up page with the usual furniture around its content."""
    return (
        f"<!DOCTYPE html><html><head><title>Story {i}</title><script>var t='</p>';</script></head><body>"
        f"<header>My site</header><nav><ul><li><a href='/'>Home</a><li><a href='/{i}'>More</a></ul></nav>"
        f"<div class='cookie-notice'>We use cookies {i}</div><div class=content><h2>Story {i}</h2>{body}"
        f"<p>All rights reserved by the publisher</p></div>"
        f"<div id=comments><p>Reader {i} says no</p></div><form>Mail <input></form><footer>&copy; {i}</footer></body></html>"
    )


def test_template_text_is_told_from_content(spark):
    rows = [(i, f"https://News.example.org/{i}", _page(i, f"<p>Caf&eacute; &amp;\n number <b>{i}</b>.<br>End<p>More {i * 7}{LONG}"), "x") for i in range(12)]
    found = {r["page_id"]: r for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    for i in range(12):
        assert found[i]["text"] == f"Story {i} Café & number {i}. End More {i * 7}{LONG}"
        assert found[i]["n_chars"] == len(found[i]["text"])


def test_template_text_may_lack_on_some_pages(spark):
    notice = "<p>All rights reserved by the publisher</p>"
    rows = []
    for i in range(40):
        page = _page(i, "".join(f"<p>Part {k} of {i}{LONG}</p>" for k in range(20)))
        rows.append((i, f"https://news.example.org/{i}", page.replace(notice, "") if i % 10 == 3 else page, "x"))
    for r in extract_text(spark.createDataFrame(rows, PAGES)).collect():
        i = r["page_id"]
        assert r["text"] == " ".join([f"Story {i}", *(f"Part {k} of {i}{LONG}" for k in range(20))])


def test_main_parts_are_content_whatever_their_names():
    html = (
        "<body class='no-sidebar'><form><div class='widget'><main id='share'><article class='post comments-open'><p>Story</p>"
        "</article><div id=comments><article class=comment>Reader</article></div></main></div></form>"
        "<aside><article>Teaser</article></aside></body>"
    )
    assert Wrapper(Slot("html", [parse(html)[0]]).outline()).text(html) == "Story"


def _alone(html):
    """The text of a page whose host has no other."""
    return Wrapper(Slot("html", [parse(html)[0]]).outline()).text(html)


def test_deeply_nested_pages():
    deep = "<div>" * 5000 + "in<nav>menu</nav><p>ner" + "</div>" * 2500 + "mid" + "</div>" * 2500 + "<p>end"
    assert _alone(deep) == "in ner mid end"
    assert _alone("<div>a" * 300 + "</div>b" * 300) == " ".join("a" * 300 + "b" * 300)


def test_names_are_matched_whole():
    page = "<article><p>Story</p><section class='share-prices'>Up 2%</section><div id='related-work'>Others</div><div class='{}'>Buy</div></article>"
    assert _alone(page.format("x")) == "Story Up 2% Others Buy"
    for name in ("ad", "big ad-slot-3", "related-posts", "cookie_notice", "comments"):
        assert _alone(page.format(name)) == "Story Up 2% Others"


def test_links_are_judged_block_by_block():
    html = "<div><p><a href=x>Home page</a></p><p>Plain text</p><p><a href=y>Next page</a> ></p><p>See <a href=z>it</a> here</p></div>"
    assert _alone(html) == "Plain text See it here"


def test_extraction_of_odd_pages(spark):
    rows = [
        (1, None, None, None), (2, "not a url", "", None), (3, "http://a/x", "<p>plain &lt;text", None), (3, "http://a/x", "<p>plain &lt;text", None),
        (None, "http://b/", "<article><p>one</p><p>two</article><div class=ad>buy", None), (5, "http://c/", "<li>a<li>b" * 3000, None),
    ]
    found = extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r["page_id"] or 0, r["text"][:11]) for r in found) == [
        (0, "one two"), (1, ""), (2, ""), (3, "plain <text"), (3, "plain <text"), (5, "a b a b a b")
    ]
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def _pages(spark):
    rnd = random.Random(2)
    long_a, long_b = ("".join(rnd.choice("abcdé \n<>") for _ in range(n)) for n in (1500, 90_000))
    texts = [long_a, "short", "short", long_a, None, "", long_b, long_a, long_b + "!"]
    rows = [(i, f"http://x.example/{i} é" if i else None, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, "no id", None)], PAGES), dict(enumerate(texts))


def test_archive_round_trip(spark, tmp_path):
    pages, texts = _pages(spark)
    write_archive(pages, str(tmp_path / "a"))
    found = {r["page_id"]: r for r in read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(texts) + 1
    for i, text in texts.items():
        data = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i]["refers_to"] == (7 if i in (0, 3) else None)
        assert bytes(found[i]["payload"]) == (b"" if i in (0, 3) else data)


def test_damaged_archives_lose_only_damaged_records(spark, tmp_path):
    pages, _ = _pages(spark)
    write_archive(pages.coalesce(1), str(tmp_path / "a"))
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "a").glob("part-*")))
    sound = list(salvage(data))
    assert len(sound) == 10 and all(fields for _, _, fields, _ in sound)
    # Deliberately corrupted for this test: bytes flipped inside one record, junk in
    # front of another, and the end cut off.
    start, end = sound[2][:2]
    broken = bytearray(data)
    broken[start + 40 : start + 60] = bytes(20)
    broken[end:end] = b"junk \x1f\x8b\x08 junk"
    found = list(salvage(bytes(broken[:-5])))
    kept = [f["warc-record-id"] for _, _, f, _ in found if f]
    assert kept == [f["warc-record-id"] for i, (_, _, f, _) in enumerate(sound) if i not in (2, 9)]
    gaps = [(a, b) for a, b, f, _ in found if f is None]
    assert gaps[0] == (start, end + 13) and gaps[-1][1] == len(broken) - 5


def test_plain_records_are_read_too():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    found = list(salvage(record + b"noise" + record))
    assert [(f is not None, block) for _, _, f, block in found] == [(True, b"body"), (False, b""), (True, b"body")]
    assert list(salvage(b"")) == []


def test_reading_takes_time_in_proportion():
    # Made up: every block is full of false starts of records.
    block = b"WARC/1.0\r\nno field\r\n" * 500
    record = b"WARC/1.0\r\nFolded: a\r\n b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    begun = time.process_time()
    found = list(salvage(record * 8000 + record[:-1]))
    assert time.process_time() - begun < 20
    assert len(found) == 8001 and found[0][2]["folded"] == "a b"
    assert [(end - start, fields) for start, end, fields, _ in found[-1:]] == [(len(record) - 1, None)]


def test_gaps_are_listed_in_a_table(spark, tmp_path):
    pages, texts = _pages(spark)
    write_archive(pages.coalesce(1), str(tmp_path / "a"))
    (part,) = (tmp_path / "a").glob("part-*")
    data = bytearray(part.read_bytes())
    start, end = list(salvage(bytes(data)))[4][:2]
    # Deliberately corrupted for this test.
    data[start + 30 : start + 40] = bytes(10)
    (tmp_path / "damaged").write_bytes(data)
    sound = quarantine_gaps(read_archive(spark, str(tmp_path / "damaged")), str(tmp_path / "gaps"))
    assert sound.count() == len(texts)
    assert [(r["start"], r["end"]) for r in spark.read.parquet(str(tmp_path / "gaps")).collect()] == [(start, end)]


def test_archives_are_split_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "GROUP_BYTES", 500)
    monkeypatch.setattr(warc, "GROUPS_PER_FILE", 2)
    pages, texts = _pages(spark)
    write_archive(pages.coalesce(1), str(tmp_path / "a"))
    assert len(list((tmp_path / "a").glob("part-*"))) > 2
    assert read_archive(spark, str(tmp_path / "a")).where("record_type != 'gap'").count() == len(texts) + 1


def test_archive_of_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES), str(tmp_path / "a"))
    assert quarantine_gaps(read_archive(spark, str(tmp_path / "a")), str(tmp_path / "gaps")).count() == 0
