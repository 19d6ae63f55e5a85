"""Anchors whose markup a plain search for tags would misread."""

from __future__ import annotations

from crease.sources import links

# Invented page.
PAGE = """
<a href="/d/space.zip">JSON&nbsp;</a>
<a href="/d/number.zip">J&#83;O&#x4E;</a>
<a title="x > y" href="/d/quoted.zip">JSON</a>
<a href="/d/query.json?a=1&amp;b=/c.json"><b title='1 > 0'>JSON</b></a>
<a href="/d/kept.zip">J&bogus;SON</a>
<script>document.write('<a href="/d/script.zip">JSON</a>')</script>
<style>/* <a href="/d/style.zip">JSON</a> */</style>
<!-- <a href="/d/comment.zip">JSON</a> -->
"""


def test_references_quotes_and_hidden_parts(spark):
    pages = spark.createDataFrame([(1, "https://h.example/m/", PAGE), (2, "https://h.example/m/", None)], "page_id long, url string, html string")
    found = {row.file_name: row.url for row in links.extract_links(pages).collect()}
    assert found == {
        "space.zip": "https://h.example/d/space.zip",
        "number.zip": "https://h.example/d/number.zip",
        "quoted.zip": "https://h.example/d/quoted.zip",
        "c.json": "https://h.example/d/query.json?a=1&b=/c.json",
    }
