from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skydesk.llm import url_filter
from skydesk.llm.storage import table

RULES = {"org/": "allow", "shop.org/": "block", "shop.org/help/": "allow", "net/ads/": "block"}
ODD = [
    (None, "", "", None), ("", "", "", None), ("no scheme/path", "", "", None), ("HTTP://A.Org", "a.org", "", None),
    ("http://A.ORG/x?y#z", "a.org", "/x", "org/"), ("x://shop.org/a://net/ads/", "shop.org", "/a://net/ads/", "shop.org/"),
    ("https://www.Shop.org/help/1", "www.shop.org", "/help/1", "shop.org/help/"), ("http://myshop.org/", "myshop.org", "/", "org/"),
    ("http://a.net/ads", "a.net", "/ads", None), ("http://a.net/ads/\n2?q", "a.net", "/ads/\n2", "net/ads/"),
    ("http://?a/b", "", "", None), ("http://Ä.org/é", "Ä.org", "/é", "org/"), ("http://a.org/" + "b/" * 50_000, "a.org", "/" + "b/" * 50_000, "org/"),
]


def test_hosts_paths_and_rules(spark):
    rows = [(i, url, "x", "y") for i, (url, *_) in enumerate(ODD)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    found = url_filter.judged(pages, RULES, None).orderBy("page_id").collect()
    assert [tuple(r)[1:4] for r in found] == [want[1:] for want in ODD for _ in range(2)]
    assert all(r.verdict == RULES.get(r.rule, "allow") for r in found)


def test_features(spark):
    url = "http://ab-c.d.org/x1/y?p=1&q=2&#f?z&"
    row = url_filter.with_form(spark.createDataFrame([(url, "ab-c.d.org", "/x1/y")], "url string, host string, path string")).first()
    bits = -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    assert [row[c] for c in url_filter.FORM] == pytest.approx([len(url), 10, 2, 3, 1, len(re.findall("[0-9]", url)) / len(url), bits, 2])
    assert (row.suffix, row.folder) == ("org", "x1")


def test_held_out_accuracy(spark, data_dir):
    """Learn from half of the hosts which pages a made-up policy blocks; judge those of the others."""
    pages = table(spark, f"{data_dir}/sf0.1", "pages").select("page_id", "url")
    blocked = (F.col("url").rlike("[.]net/") & ~F.col("url").contains("/en/")) | F.col("url").contains("page=")
    pages = pages.withColumns({"blocked": blocked, "held_out": F.crc32(url_filter.host(F.col("url")).cast("binary")) % 2 == 0})
    model = url_filter.learn(pages.where("not held_out"))
    found = url_filter.judged(pages.where("held_out"), {}, model).join(pages, "page_id")
    right = found.agg(F.avg(((F.col("verdict") == "block") == F.col("blocked")).cast("double")), F.avg(F.col("blocked").cast("double"))).first()
    assert right[0] > 0.95 and 0.2 < right[1] < 0.8


def test_little_to_learn_from(spark):
    schema = "page_id long, url string"
    none = spark.createDataFrame([], schema)
    assert url_filter.filter_urls(none, RULES).collect() == []
    alone = spark.createDataFrame([(1, "http://a.com/"), (2, None)], schema)
    assert [r.verdict for r in url_filter.filter_urls(alone, RULES).collect()] == ["allow"] * 2
    taught = alone.union(spark.createDataFrame([(3, "http://a.net/ads/1")], schema))
    assert url_filter.filter_urls(taught, RULES).count() == 3
