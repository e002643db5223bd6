"""Page, url, secret and personal data operators on small made-up rows."""

from __future__ import annotations

import gzip

import random
import re

from pyspark.sql import functions as F

from riskloom.llm.main_text import ChainField, extract_main_text, main_text, page_main_text, train_on
from riskloom.llm.personal_data import BASE_KINDS, KINDS, find_spans, luhn, personal_spans
from riskloom.llm.secret_ownership import find_secrets, redacted
from riskloom.llm.url_reputation import host_reputation, judge_urls
from riskloom.llm.web_archive import assemble_captures, parse_records, read_records, write_archives


def plain_personal_data(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] * all(int(x) <= 255 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        found += [(m.start(), 2, m.end())] * (14 <= len(digits) <= 19 and luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (10 <= len(re.sub(r"\D", "", m[0])) <= 15)
    return sorted(found)


def test_base_personal_data_equals_patterns():
    pick = random.Random(1)
    parts = ["1", "0", "23", "255", ".", ".", " ", "-", "+", "@", "a", "b.c", "é", "(", ")", "4111111111111111", "://", "+1"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(4, 30)))
        assert [x for x in find_spans(text) if x[1] < len(BASE_KINDS)] == plain_personal_data(text), text


def test_further_personal_data(spark):
    # Made up for the test: no account, login or number here belongs to anyone.
    text = "é IBAN DE89 3704 0044 0532 0130 00, 078-05-1120, ftp://bob:pw@host.example joe [at] mail [dot] example tel: 030 1234567"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "Clean text, 12 of 30.")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.s] for r in docs.select("doc_id", personal_spans("text").alias("s")).collect()}
    assert [found[i] for i in (2, 3, 4)] == [[], [], []]
    assert ("iban", "DE89 3704 0044 0532 0130 00") in found[1] and ("ssn", "078-05-1120") in found[1]
    assert ("login", "ftp://bob:pw@host.example") in found[1] and ("account", "030 1234567") in found[1]
    assert ("hidden_email", "joe [at] mail [dot] example") in found[1] and {k for k, _ in found[1]} <= set(KINDS)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1000
    rows = [(1, "http://A.example/x?q", long), (2, None, long), (9, "no scheme", long), (4, "http://b.example", "short"), (5, "http://b.example\r\nX: y", "short"), (6, "u", None), (None, "u", ""), (4, "http://b.example", "short")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, type string")
    write_archives(pages, str(tmp_path / "warc"))
    captures = assemble_captures(read_records(spark, str(tmp_path / "warc"))).collect()
    found = [(c.metadata.fields, c.response.type, c.response.payload_bytes, c.response.payload) for c in captures]
    assert len(captures) == len(rows) and all(c.request for c in captures)
    assert sorted(f[0] for f in found) == sorted(f"page_id: {r[0]}" if r[0] is not None else "" for r in rows)
    payloads = {f[0]: f for f in found}
    assert payloads["page_id: 9"][1:] == ("response", len(long.encode()), long.encode())
    first = next(c.capture_id for c in captures if c.metadata.fields == "page_id: 9")
    assert {c.response.refers_to for c in captures if c.response.type == "revisit"} == {first}
    assert {p for p, f in payloads.items() if f[1] == "revisit"} == {"page_id: 1", "page_id: 2"}
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_records(spark, str(tmp_path / "none")).count() == 0


def test_gzipped_records():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\na\nb\r\n\r\n"
    assert [b for _, b in parse_records(gzip.compress(record) + gzip.compress(record))] == [b"a\nb"] * 2


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header class="site"><a href=/>Home</a></header>
<div id="cookie-notice">We use cookies, please accept all of them now.</div><div class="sidebar"><ul><li><a href=x>Link</a></ul></div>
<div class="post-content"><header><h1>The title</h1></header><p>First &amp; <b>bold</b>,<br>more.<script>var t="</p>"</script><ul><li>An item<li>Other</ul>
<aside>Buy now, it is cheap and good.</aside><form><label>Mail</label></form></div>
<section id="comments"><p>I think that this is a very good article, thanks for it.</p></section><footer>&copy; 2020</footer>"""


def test_main_text_of_an_unseen_layout(spark, sf001):
    expected = "The title\n\nFirst & bold, more.\n\nAn item\n\nOther"
    trained = train_on(spark.read.parquet(f"{sf001}/pages.parquet"))
    assert main_text(PAGE, trained) == main_text(PAGE, ChainField.prior()) == expected
    pages = spark.createDataFrame([(1, PAGE, 7), (2, None, 7), (3, "", 7), (4, "<", 7)], "page_id long, html string, text int")
    assert {r.page_id: r.text for r in extract_main_text(pages, trained).collect()} == {1: expected, 2: "", 3: "", 4: "<"} | {4: main_text("<", trained)}
    assert extract_main_text(pages.limit(0), train_on(pages.limit(0))).count() == 0


def test_topics_in_class_names_do_not_hide_an_article():
    text = "This is a long paragraph of the article, with more than twenty words in it, so that it looks like running text to any reader."
    comment = "<ol class='comment-list'><li class=comment><article class='comment-body'><p>Thanks, I agree.</p></article></li></ol>"
    for names in ("post category-legal", "post tag-search", "header"):
        page = f"<div class='with-sidebar'><nav><a href=/>Home</a></nav><article class='{names}'><h1>Title</h1><p>{text}</p></article>{comment}</div>"
        assert main_text(page, ChainField.prior()) == f"Title\n\n{text}"


def test_text_features_are_learned_from_marked_pages(spark):
    # Made up for the test: a site whose articles are table cells and whose asides are paragraphs.
    cells = "".join(f"<tr><td>Value {i} of the list</td></tr>" for i in range(6))
    asides = "".join(f"<p>Buy number {i} now.</p>" for i in range(6))
    marked = f"<article><table>{cells}</table></article><aside>{asides}</aside>"
    trained = train_on(spark.createDataFrame([(i, marked) for i in range(40)], "page_id long, html string"))
    found = main_text(f"<div><table>{cells}</table></div><div>{asides}</div>", trained)
    assert found == "\n\n".join(f"Value {i} of the list" for i in range(6))


def test_main_text_of_stored_pages(spark, sf001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in page_main_text(spark, sf001).collect():
        article = re.search(r"<article>(.*?)</article>", html[r.page_id], re.S)[1]
        assert r.text.count("\n\n") + 1 == len([x for x in re.split(r"</?(?:p|h1)>", article) if re.sub("<[^>]*>", "", x).strip()])
        assert r.n_chars == len(r.text)


def test_url_rules_and_reputation(spark):
    urls = ["HTTP://Sub.Example.NET/en/a?x", "x://example.net/de", "x://notexample.net/en/", "http://a.example.com/de/#f", None, "no scheme", "s://h?q://other/", "http://spam.example.com/a", "http://org/fr/", "s://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [("http://spam.example.com/1", True)] * 60 + [(f"http://h{i % 9}.example.com/", i % 10 == 0) for i in range(300)] + [(None, True), ("http://x.org/", None)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(outcomes, "url string, poor boolean")).collect()}
    assert found == {
        0: ("sub.example.net", "/en/a", "example.net/en/", "allow"),
        1: ("example.net", "/de", "net/", "block"),
        2: ("notexample.net", "/en/", "net/", "block"),
        3: ("a.example.com", "/de/", "example.com/de/", "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("h", "", None, "allow"),
        7: ("spam.example.com", "/a", None, "block"),
        8: ("org", "/fr/", "org/fr/", "allow"),
        9: ("", "", None, "allow"),
    }
    assert host_reputation(spark.createDataFrame([], "host string, poor boolean")).count() == 0


def test_unlabelled_hosts_have_the_reputation_of_the_nearest_level(spark):
    outcomes = [(f"http://h{i % 20}.poor.shop/", True) for i in range(200)] + [(f"http://h{i}.fine{i % 40}.shop/", False) for i in range(600)]
    outcomes += [(f"http://h{i}.site{i % 40}.junk/", True) for i in range(100)] + [(f"http://h{i}.site{i % 40}.info/", False) for i in range(400)]
    urls = ["http://new.poor.shop/", "http://new.fine1.shop/", "http://new.shop/", "http://new.junk/", "http://new.other/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(outcomes, "url string, poor boolean")).collect()}
    assert [found[i].verdict for i in range(len(urls))] == ["block", "allow", "allow", "block", "allow", "allow"]
    assert abs(found[4].reputation - 301 / 1302) < 1e-9 and found[5].reputation is None


def test_secret_ownership(spark):
    # Made up for the test: none of these credentials opens anything.
    shared, own = "AKIA" + "Q" * 16, "token = 'abcDEF123'"
    text = f"é🎉 {own} {shared} secret:token: abcdef"
    docs = [(i, f"see {shared}", f"owner{i}") for i in range(4)] + [(7, text, None), (8, None, "o"), (9, "", "o")]
    found = {r.doc_id: r.secrets for r in find_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert [(s.kind, text[s.start : s.end], s.owners, s.live) for s in found[7]] == [("assign", own[:-1], 0, True), ("access", shared, 4, False)]
    assert found[8] == found[9] == [] and [s.repositories for s in found[0]] == [5]
    spans = spark.createDataFrame([("0123456789", [(2, 4), (3, 6), (8, 10)]), ("ab", []), (None, [])], "t string, s array<struct<start:long,end:long>>")
    assert [r[0] for r in spans.select(redacted(F.col("t"), F.col("s"), "#")).collect()] == ["01#67#", "ab", None]

