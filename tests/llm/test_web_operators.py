"""Page and vector operators against brute force and hand-made pages."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import archives, main_text, url_trust, voronoi_knn
from tarmac.session import scratch_path


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://A.com/x", "<p>one"), (2, "http://b.com/", "<p>one"), (3, None, None), (4, "no host", ""),
            (5, "http://c.org?q", "é" * 50_000), (6, "http://d.org/#a", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n"),
            (2, "http://b.com/", "<p>one"), (7, "http://e.org/\r\nx: y", "\r\n\r\n")]
    return spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, digest string")


def test_archives_give_back_every_payload(spark, pages):
    path = scratch_path(spark, "archive-test")
    archives.write_archives(pages, path, "2024-01-01T00:00:00Z")
    page = archives.metadata_field("page").cast("long").alias("page_id")
    got = sorted(archives.read_captures(spark, path).select(page, "response.*").collect(), key=lambda r: r["page_id"])
    rows = sorted(pages.collect(), key=lambda r: r["page_id"])
    assert len(got) == len(rows)
    first = {}
    for r in rows:
        first.setdefault(r["html"] or "", r["page_id"])
    for r, g in zip(rows, got):
        payload = (r["html"] or "").encode()
        assert g["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert g["payload_bytes"] == len(payload)
        stored = first[r["html"] or ""] == r["page_id"]
        assert g["record_type"] == ("response" if stored else "revisit")
        assert bytes(g["payload"]) == (payload if stored else b"")
    for r in archives.read_captures(spark, path).select("request", "response", "metadata").collect():
        assert r["request"]["target_uri"] == r["metadata"]["target_uri"] == r["response"]["target_uri"]
        assert r["request"]["http"].startswith("GET ")
    path = scratch_path(spark, "archive-test")
    archives.write_archives(spark.createDataFrame([(None, "u", "same"), (4, "u", "same"), (9, "u", "same")],
                                                  "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    same = archives.metadata_field("same-as-page").alias("same")
    assert Counter((r["record_type"], r["same"]) for r in archives.read_captures(spark, path).select(
        "response.record_type", same).collect()) == {("response", None): 1, ("revisit", "4"): 2}
    none = scratch_path(spark, "archive-test")
    archives.write_archives(pages.where("page_id < 0"), none, "2024-01-01T00:00:00Z")
    assert archives.read_captures(spark, none).count() == 0


def test_names_of_paragraphs_count_only_as_a_whole():
    names = ("share-price", "notice-period", "related-work", "social-history", "loginSteps")
    kept = "".join(f"<p class='{n}'>About {n}</p>" for n in names)
    page = (f"<article><p>First</p>{kept}<p class='ad'>Buy</p><li class='cookie-notice'>Cookies</li>"
            "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> <object data=a>holds</object></p>"
            "<div class='user-comments'><p>Nice</p></div></article>")
    assert main_text.extract(page).split("\n\n") == ["First", *(f"About {n}" for n in names), "So x=2 holds"]


def test_rules_then_trust(spark, pages):
    rules = [url_trust.rule("allow", "good.com/"), url_trust.rule("block", "bad.com/"), url_trust.rule("allow", "bad.com/fine/")]
    link = '<a class="x" href="http://{}/p">l</a>'.format
    rows = [(1, "http://www.good.com/a", link("friend.org")), (2, "http://friend.org/", ""), (3, "http://BAD.com/x?y", ""),
            (4, "http://spam.org/", link("bad.com")), (5, "http://bad.com/fine/1", None), (6, "http://notbad.com/", ""),
            (7, None, None), (8, "nothing", None)]
    got = {r["page_id"]: r for r in url_trust.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i: r["verdict"] for i, r in got.items()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}
    assert (got[3]["host"], got[3]["path"], got[3]["rule"]) == ("bad.com", "/x", "bad.com/")
    assert got[5]["rule"] == "bad.com/fine/" and got[2]["trust"] > 0 and got[4]["distrust"] > 0
    assert (got[7]["host"], got[7]["path"], got[8]["host"]) == ("", "", "")
    assert url_trust.judge(pages.where("page_id < 0"), rules).count() == 0


@pytest.mark.parametrize("copies", [1, 20])
def test_a_blocked_section_leaves_the_rest_of_its_host(spark, copies):
    rules = [url_trust.rule("block", "net/es/"), url_trust.rule("block", "bad.org/"), url_trust.rule("allow", "good.com/")]
    link = '<a href="http://{}/p">l</a>'.format
    rows = []
    for i in range(copies):
        rows += [(1, f"http://a{i}.net/es/1", ""), (2, f"http://a{i}.net/en/1", ""), (3, f"http://a{i}.net/de/1", ""),
                 (4, f"http://bad.org/{i}", ""), (5, f"http://spam{i}.org/", link("bad.org")), (6, f"http://good.com/{i}", ""),
                 (7, f"http://fan{i}.org/", link(f"a{i}.net") + link("good.com") * 9)]
    got = url_trust.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {(r["page_id"], r["verdict"]) for r in got} == {
        (1, "block"), (2, "allow"), (3, "allow"), (4, "block"), (5, "block"), (6, "allow"), (7, "allow")}
    assert all(abs(r["distrust"] - 1 / 3) < 1e-9 for r in got if r["page_id"] == 2)


def test_links_without_a_scheme_count(spark):
    html = """<a href="//Other.org/x">1</a><a href=//other.org>2</a><a href='https://third.org/?u=//x'>3</a><a href="/own//x">4</a>"""
    links = url_trust.host_links(spark.createDataFrame([("a.org", html)], "host string, html string")).collect()
    assert {(r["target"], r["n"]) for r in links} == {("other.org", 2.0), ("third.org", 1.0)}


@pytest.mark.parametrize("vectors", ["spread", "one vector", "huge"])
def test_search_equals_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(voronoi_knn, "QUERY_BLOCK", 3)
    monkeypatch.setattr(voronoi_knn, "DATA_BLOCK", 100)
    rng = np.random.default_rng(2)
    data = rng.normal(size=(500, 8))
    if vectors == "one vector":
        data[100:400] = data[0]
    if vectors == "huge":
        data *= 1e7
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(600, None), (650, [None] * 8), (700, [float("nan")] * 8), (None, [1e3] * 8)]
    frame = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    whole = frame.select("vec_id", voronoi_knn.whole_numbers(F.col("embedding")).alias("vector"))
    got = sorted(map(tuple, voronoi_knn.search(whole, F.col("vec_id") % 50 == 0, 5).collect()))
    exact = np.floor(256 * data).astype(np.int64)
    want = []
    for q in range(0, 500, 50):
        scores = exact @ exact[q]
        best = sorted((i for i in range(500) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert got == want
    assert voronoi_knn.search(whole.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_main_text_leaves_out_what_surrounds_it(pages):
    page = """<html><head><title>T</title></head><body><header>Site</header><div id=cookie-notice>We, use, cookies</div>
      <div class="wrap"><div class="sidebar"><p>Side, text, with, many, commas, in, it</p></div><div class="post"><h2>Fish &amp; chips</h2>
      <p>First, part <a href=x>with a link</a>  goes on.<p>Second &eacute; part<br>ends<script>var t="</p>"</script></p>
      <div class="comments"><p>nice, post, this</p></div><form><p>mail</p></form></div></div><footer>f</footer>"""
    assert main_text.extract(page) == "Fish & chips\n\nFirst, part with a link goes on.\n\nSecond é part ends"
    assert main_text.extract("<div>" * 5000 + "deep") == "deep"
    assert main_text.extract("<div><p>Text</p><span class=ad><div>Buy</div></span></div>") == "Text"
    assert [main_text.extract(x) for x in (None, "", "<div", "<!-- x")] == [""] * 4
    got = {r["page_id"]: r["digest"] for r in main_text.extract_pages(pages, "digest").collect()}
    assert got[1] == "one" and got[3] == "" and len(got[5]) == 50_000


def test_main_text_keeps_the_whole_article():
    long = "A long paragraph, with commas, that tells most of the story. " * 5
    body = f"<div><p>{long}</p><p>{long}</p></div>"
    want = ["Title", "By someone", long.strip(), long.strip(), "Short end."]
    inside = f"<h1>Title</h1><p>By someone</p>{body}<section><p>Short end.</p></section><ul><li><a href=x>Other story</a></ul>"
    for page in (f"<article>{inside}</article>", f"<main><div>{inside}</div></main>", f"<body><div>{inside}</div></body>",
                 f"<main><h1><a href=x>Title</a></h1>By someone<article>{body}</article><p>Short end.</p></main>",
                 f"<div><h2>Title</h2>By someone{body}<p>Short end.</p></div>"):
        assert main_text.extract(page).split("\n\n") == want


@pytest.mark.parametrize("name", ["layout has-sidebar", "comments-open", "no-banner"])
def test_main_text_survives_the_names_of_its_wrappers(name):
    text, other = "<p>Some text, and more of it.</p>", "<p>Quite another thing, and far longer than the text. It goes on.</p>"
    for page in (f"<div class='{name}'><article>{text}</article></div>", f"<main><div id='{name}'>{text}</div></main>",
                 f"<div class='{name}'><div>{text}</div></div>",
                 f"<div class='{name}'><article>{text}</article><div class=sidebar>{other}</div></div>",
                 f"<div class='{name}'><div>{text}</div><div class=comments>{other}</div></div>",
                 f"<main class='{name}'><article>{text}</article><div class=comments><article>{other}</article></div></main>"):
        assert main_text.extract(page) == "Some text, and more of it."
