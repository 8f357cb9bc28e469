"""Operators on web pages, on made-up pages that include null urls and html."""

import gzip
import io
import json

from billscope.llm import warc
from billscope.llm.url_filters import filter_urls, propagate
from billscope.llm.wrappers import TreeBuilder, extract_main_text, main_text, merge, slot, without_rare
from billscope.sinks.tables import fresh_folder

SCHEMA = "page_id long, url string, html string, host int, text int"


def pages(spark, rows):
    """Pages with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, url, html, 1, 1) for i, (url, html) in enumerate(rows)], SCHEMA)


def test_article_text_without_the_rest(spark):
    html = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>one"
            "\n two<br>three<p>four <b>five</b><div class='share'>Tweet</div><form>Go</form></article>"
            "<section id=comments><p>Great!</p></section><footer>(c)</footer>")
    found = {r.page_id: r.text for r in extract_main_text(pages(spark, [
        ("http://a.org/1", html), ("http://a.org/2", None), (None, html), ("http://a.org/3", ""), ("x", "<p>&lt;open")])).collect()}
    text = "A & B\none two three\nfour five"
    assert found == {0: text, 1: "", 2: text, 3: "", 4: "<open"}


def test_slots_that_vary_are_content(spark):
    rows = [(f"http://b.org/{i}", f"<div><h2>The Site</h2></div><div><p>Story {i}</p><p>ends {i * 3}</p></div><p>All rights</p>")
            for i in range(8)]
    found = {r.page_id: r.text for r in extract_main_text(pages(spark, rows).repartition(3)).collect()}
    assert found == {i: f"Story {i}\nends {i * 3}" for i in range(8)}


def test_text_that_most_articles_share_is_no_content(spark):
    # Stories made up for this test; the last ones are versions of one story.
    def page(host, i, *story):
        paragraphs = "".join(f"<p>{x}</p>" for x in story)
        return f"http://{host}/{i}", f"<article><h1>Story {i}</h1>{paragraphs}<div><p>Tell your friends</p></div></article>"

    rows = [page("c.org", i, *(f"part {k} of the long story {i}" for k in range(i % 3 + 1))) for i in range(6)]
    rows += [page("d.org", i, "the same long first paragraph", f"edited {i}") for i in range(6)]
    found = {r.page_id: r.text for r in extract_main_text(pages(spark, rows).repartition(4)).collect()}
    for i in range(6):
        assert found[i].split("\n") == [f"Story {i}", *(f"part {k} of the long story {i}" for k in range(i % 3 + 1))]
        assert found[6 + i].split("\n") == [f"Story {i}", "the same long first paragraph", f"edited {i}", "Tell your friends"]


def test_archives_round_trip_over_any_ranges(spark):
    rows = [("http://a.org/1", "same"), ("http://a.org/2", "same"), (None, None), ("http://a.org/é", "é" * 50_000),
            ("http://a.org/4", "".join(map(chr, range(32, 127))) * 50), ("http://a.org/5", "same")]
    written = warc.write_archives(pages(spark, rows), fresh_folder(spark, "warc")).cache()
    assert sum(r.records for r in written.collect()) == len(rows)
    for size in (64, 1000, 1 << 20):
        found = {r.page_id: r for r in warc.read_archives(written, size).collect()}
        assert len(found) == len(rows)
        assert [found[i].refers_to for i in range(6)] == [5, 5, None, None, None, None]
        for i, (_, html) in enumerate(rows):
            payload = (html or "").encode()
            assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), warc.payload_digest(payload))
            assert bytes(found[i].payload) == (b"" if found[i].refers_to else payload)


def test_magic_inside_a_record_is_no_record():
    member = warc.record_bytes(1, "u", b"x", None)
    stored = io.BytesIO()
    with gzip.GzipFile(fileobj=stored, mode="wb", compresslevel=0) as out:  # keeps the inner magic as it is
        out.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n\x1f\x8b\x08ab\r\n\r\n")
    data = stored.getvalue() + member
    found = list(warc.read_range(io.BytesIO(data), 0, len(data)))
    assert [p for _, p in found] == [b"\x1f\x8b\x08ab", b"x"]
    assert [p for _, p in warc.read_range(io.BytesIO(data), 5, len(data))] == [b"x"]


def test_archives_of_other_writers(spark, scratch):
    # Records made up for this test, with the headers that crawlers write.
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    records = [("warcinfo", "application/warc-fields", "", b"software: crawler\r\n"),
               ("request", "application/http; msgtype=request", "WARC-Target-URI: http://a.org/\r\n", b"GET / HTTP/1.1\r\n\r\n"),
               ("response", "application/http; msgtype=response", "warc-target-uri:http://a.org/\r\n", http + b"<p>one\r\n\r\ntwo"),
               ("revisit", "application/http; msgtype=response", "WARC-Target-URI: http://a.org/2\r\nWARC-Refers-To: <urn:uuid:2>\r\n", http)]
    data = b"".join(gzip.compress(
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Type: {form}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        .encode() + block + b"\r\n\r\n") for i, (kind, form, more, block) in enumerate(records))
    with open(f"{scratch}/crawl.warc.gz", "wb") as out:
        out.write(data)
    archives = spark.createDataFrame([(f"{scratch}/crawl.warc.gz", len(data))], "path string, bytes long")
    for size in (50, 300, 1 << 20):
        found = {r.record_id: r for r in warc.read_archives(archives, size).collect()}
        assert [found[f"urn:uuid:{i}"].record_type for i in range(4)] == [kind for kind, *_ in records]
        assert [found[f"urn:uuid:{i}"].url for i in range(4)] == [None, "http://a.org/", "http://a.org/", "http://a.org/2"]
        page, again = found["urn:uuid:2"], found["urn:uuid:3"]
        assert bytes(page.payload) == b"<p>one\r\n\r\ntwo" and page.payload_bytes == 13
        assert page.payload_digest == warc.payload_digest(b"<p>one\r\n\r\ntwo")
        assert (bytes(again.payload), again.payload_bytes, again.payload_digest, again.page_id) == (b"", None, None, None)


def test_rules_first_then_the_hosts_company(spark):
    link = '<a href="https://{}/x">see</a>'
    rows = [("http://good.org/", link.format("Friend.net")), ("http://friend.net/a", ""), ("http://bad.com/de/1", ""),
            ("http://fan.net/a", link.format("bad.com")), ("http://alone.net/", None), (None, None), ("HTTP://X.GOOD.org/p?q#r", "")]
    found = {r.page_id: r for r in filter_urls(pages(spark, rows), {"org/": "allow", "com/de/": "block", "good.org/p": "block"}).collect()}
    assert [found[i].verdict for i in range(7)] == ["allow", "allow", "block", "block", "allow", "allow", "block"]
    assert [found[i].rule for i in range(7)] == ["org/", None, "com/de/", None, None, None, "good.org/p"]
    assert (found[6].host, found[6].path, found[5].host) == ("x.good.org", "/p", "")


def test_company_reaches_hosts_whose_parent_has_no_pages(spark):
    rows = [("http://bets.net/de/1", ""), ("http://m.win.bets.net/a", ""), ("http://fan.org/", '<a href="http://a.b.bets.net/">go</a>'),
            ("http://10.0.3.4/de/1", ""), ("http://10.9.3.4:80/a", ""), ("http://10.9.3.4/a", "")]
    found = {r.page_id: r.verdict for r in filter_urls(pages(spark, rows), {"net/de/": "block", "10.0.3.4/": "block"}).collect()}
    assert found == {0: "block", 1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [("http://h0.com/de/1", "")] + [(f"http://h{i}.com/", f'<a href="http://h{i - 1}.com/">next</a>') for i in range(1, 12)]
    found = {r.page_id: r.verdict for r in filter_urls(pages(spark, rows), {"com/de/": "block"}).collect()}
    assert found == dict.fromkeys(range(12), "block")


def test_propagation_matches_the_power_method(spark):
    links = [("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 2.0)]
    found = {r.host: r.trust for r in propagate(
        spark.createDataFrame(links, "source string, target string, weight double"),
        spark.createDataFrame([("a", 1.0, 0.0)], "host string, trust double, distrust double"), 0.5, 4).collect()}
    out = {h: sum(w for s, _, w in links if s == h) for h in "abc"}
    score = {"a": 0.5}
    for _ in range(4):
        score = {h: (0.5 if h == "a" else 0) + sum(0.5 * score.get(s, 0) * w / out[s] for s, t, w in links if t == h) for h in "abc"}
    assert all(abs(found.get(h, 0) - score[h]) < 1e-9 for h in "abc")


def test_odd_markup_and_deep_nesting_lose_no_text():
    # Malformed pages made up for this test.
    assert main_text(TreeBuilder("<article><p>a<![foo[ y ]]>b<![CDATA[x]]><![if ie]>c</p></article>").root, None) == "abc"
    deep = "<article>" + "".join(f"<div>in{i} " for i in range(3000)) + "core" + "".join(f"</div>out{i} " for i in range(3000)) + "</article>"
    found = main_text(TreeBuilder(deep).root, None).split()
    assert found == [*(f"in{i}" for i in range(3000)), "core", *(f"out{i}" for i in range(3000))]
    own = slot(TreeBuilder(deep.replace("article", "section")).root)
    assert json.loads(json.dumps(merge(own, own)))[1] == 2
    hidden = "<article>" + "<div>" * 500 + "seen<nav>menu<b>gone</b></nav>" + "</div>" * 500 + "</article>"
    assert main_text(TreeBuilder(hidden).root, None) == "seen"


def test_templates_do_not_grow_with_pages():
    total = slot(TreeBuilder("<nav></nav><p>same</p>").root)
    for i in range(5000):
        rare = f"<h{i % 6 + 1}>once {i}</h{i % 6 + 1}>" if i % 1000 == 0 else ""
        total = merge(total, slot(TreeBuilder(f"<p>same</p>{rare}").root))
    assert len(without_rare(total, total[1])[4]) == 1


def test_neighbours_under_a_shared_domain_are_strangers(spark):
    # Hosts made up for this test.
    rows = [(f"http://{h}/{p}", "") for h in ("bad.co.uk", "www.bad.co.uk", "flowers.co.uk", "bad.github.io", "kind.github.io") for p in ("a", "b")]
    found = filter_urls(pages(spark, rows), {"bad.co.uk/a": "block", "bad.github.io/": "block"}).collect()
    verdicts = {(r.host, r.path): r.verdict for r in found}
    assert verdicts["www.bad.co.uk", "/b"] == verdicts["bad.co.uk", "/b"] == "block"
    assert verdicts["flowers.co.uk", "/a"] == verdicts["kind.github.io", "/b"] == "allow"
