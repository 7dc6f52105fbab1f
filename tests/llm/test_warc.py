"""Web archives written and read back, on pages made up for these tests."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from cinerank.llm import warc

PAGES = [
    (5, "https://www.Example.org/a?x=1#top", "<p>same</p>"),
    (2, "http://user@example.org:8080", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (3, "https://www.example.org/a?x=1", "é\r\n\r\nWARC/1.1\r\n"),
    (4, "no address\r\nat all", None),
    (6, "https://b.example.org/", ""),
    (None, "https://www.example.org/none", "<p>same</p>"),
    (7, "https://www.example.org/long", "x" * 300_000),
    (7, "https://www.example.org/long", "x" * 300_000),
]


def _pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)


def test_keys_begin_with_the_reversed_host():
    assert warc.url_key("https://User@WWW.Example.org:80/Path?q#f") == "org,example,www:80)/Path?q"
    assert warc.url_key("http://example.org") == "org,example)/"
    assert warc.url_key(None) == "-" and " " not in warc.url_key("a b\nc")


def test_pages_survive_the_archive(spark, tmp_path):
    for least in (0, 5):
        archive = warc.write_archive(spark, _pages(spark), str(tmp_path / f"archive-{least}"), revisit_bytes=least, archive_bytes=2000, block_lines=2)
        got = sorted((r["id"] or "", r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in warc.archived_payloads(spark, archive).collect())
        refers = {5: "2", 9: "2"} | ({6: "4"} if not least else {})
        sha1 = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
        want = [(str(i or ""), "revisit" if i in refers else "response", refers.get(i), len((t or "").encode()), sha1(t or "")) for i, _, t in PAGES]
        assert got == sorted(want)
    # Any gzip reader opens the files, and the records name their pages.
    plain = b"".join(gzip.open(f).read() for f in (tmp_path / "archive-0").glob("*.warc.gz"))
    assert plain.count(b"WARC-Type: revisit\r\n") == 3 and plain.count(b"WARC-Record-ID: <urn:page:7>") == 2


def test_index_finds_captures_by_address_and_by_site(spark, tmp_path):
    rows = spark.range(2500).select(
        F.col("id").alias("page_id"), F.format_string("http://h%s.example.org/%s", F.col("id") % 7, F.col("id") % 600).alias("url"), F.concat(F.lit("page "), "id").alias("html")
    )
    archive = warc.write_archive(spark, rows, str(tmp_path / "archive"), block_lines=50)
    assert spark.read.parquet(archive.directory).count() >= 50
    urls = [f"http://h{k % 7}.example.org/{k % 600}" for k in (0, 1, 599, 2499)] + ["http://h1.example.org/9999"]
    asked = spark.createDataFrame([(warc.url_key(u) + " ",) for u in urls] + [(None,), ("",), ("org,example,h3)",)], "prefix string")
    got = sorted((r["prefix"], r["payload"].decode()) for r in warc.look_up(archive, asked).collect())
    address = lambda i: warc.url_key(f"http://h{i % 7}.example.org/{i % 600}") + " "
    want = [(address(i), f"page {i}") for i in range(2500) if address(i) in {warc.url_key(u) + " " for u in urls}]
    want += [("org,example,h3)", f"page {i}") for i in range(2500) if i % 7 == 3]
    assert got == sorted(want)


def test_an_archive_of_no_pages_is_empty(spark, tmp_path):
    archive = warc.write_archive(spark, _pages(spark).limit(0), str(tmp_path / "none"))
    assert warc.archived_payloads(spark, archive).count() == 0
