"""Tests for boilerplate removal against a brute-force reference. Pages and URLs are synthetic."""

import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from isotherm.llm import queries
from isotherm.llm.line_dedup import remove_boilerplate
from isotherm.llm.web_pages import extract_host, extract_visible_text


class Reader(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text = ""
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs=None):
        self.text += "" if tag in ("a", "b") else "\n"

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.text += "" if self.cdata_elem else re.sub(r"[ \t-\r]", " ", data)

    def lines(self):
        lines = re.sub(" +", " ", self.text).split("\n")
        return [line.strip(" ") for line in lines if line.strip()]


def test_boilerplate_removal_matches_brute_force(spark, sample_dir):
    pages = {
        page["page_id"]: (urlsplit(page["url"]).hostname, Reader(page["html"]).lines())
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    }
    pages_per_host = Counter(host for host, _ in pages.values())
    pages_per_line = Counter(
        (host, line) for host, lines in pages.values() for line in set(lines)
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if count >= 3 and count / pages_per_host[key[0]] > 0.1
    }
    expected = {
        page_id: "\n".join(line for line in lines if (host, line) not in boilerplate)
        for page_id, (host, lines) in pages.items()
    }
    result = queries.pages_without_boilerplate(spark, sample_dir).collect()
    assert boilerplate and {row.page_id: row.text for row in result} == expected


def test_detects_boilerplate_per_host(spark):
    cases = [
        (
            "http://a.test/1",
            "menu\nhalf\n\nonce\nonce\nonce\nmenu",
            "half\n\nonce\nonce\nonce",
            2,
        ),
        ("https://A.test:8080/2", "  menu\t\r\nhalf\n", "half\n", 1),
        ("//user@a.test?3", "menu", "", 1),
        ("http://a.test/4", None, "", 0),
        ("http://b.test/1", "menu\nalone on its host", "menu\nalone on its host", 0),
        *[(None, "menu", "menu", 0), ("no address", "menu", "menu", 0)] * 2,
        *[("http://c.test/1", "a repeated row", "", 1)] * 2,
    ]
    pages = spark.createDataFrame(
        cases, "url string, text string, wanted string, cuts long"
    )
    result = remove_boilerplate(pages, max_share=0.5, min_pages=2).collect()
    assert len(result) == len(cases)
    assert [(r.text, r.n_dropped) for r in result] == [
        (r.wanted, r.cuts) for r in result
    ]


def test_removes_boilerplate_from_very_long_pages(spark):
    template = "\n".join(f"line {line_number}" for line_number in range(60_000))
    pages = spark.createDataFrame(
        [("http://a.test", f"{template}\nown {n}") for n in range(3)]
    )
    result = remove_boilerplate(pages.toDF("url", "text")).collect()
    assert sorted(row.text for row in result) == ["own 0", "own 1", "own 2"]


def test_extracts_visible_text(spark):
    cases = {
        "<P class='a>b'>one <b>t</b>wo\n three</P><br/>four<pre>x</pre>": "one two three\nfour\nx",
        "a<script>if (1<2) '</p>'</SCRIPT>b<!-- <p> -->c<style>never closed": "abc",
        "&amp;lt; &copy; &#39; &#x1F600;": "&lt; © ' 😀",
        "lt; &#xD800; &#0; &no; R&D &&": "lt; &#xD800; &#0; &no; R&D &&",
        "1 < 2 > 0 <param>and <a": "1 < 2 > 0 and <a",
        "<a " * 50_000: "<a " * 49_999 + "<a",
        "": "",
        None: None,
    }
    pages = spark.createDataFrame([(html,) for html in cases], "html string")
    assert (
        dict(pages.select("html", extract_visible_text(col("html"))).collect()) == cases
    )


def test_extracts_host_from_url(spark):
    cases = {
        "HTTP://u:p@Ex.Test:1/a b@c": "ex.test",
        "ftp://[::1]:21": "[::1]",
        "/a//b": None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", extract_host(col("url"))).collect()) == cases
