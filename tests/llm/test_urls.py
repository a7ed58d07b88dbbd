"""Tests for URL rules, canonicalization and the block list. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    extra_columns_preserved,
    collect_sorted_dicts,
    with_extra_columns,
)
from tests.support import get_physical_plan, table
from tillroll.llm.urls import Rule, build_block_list, canonical_url, filter_urls


def pages(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def test_applies_longest_matching_rule_and_falls_back_to_block_list(spark):
    rules = [
        Rule("allow", "test"),
        Rule("block", "a.test", "/es/"),
        Rule("allow", "b.test", "/x"),
        Rule("block", "b.test", "/x"),
    ]
    expected_by_url = {
        "HTTP://WWW.A.test/es/Été?x=/y#z": (
            "www.a.test",
            "/es/Été",
            "a.test/es/",
            "block",
        ),
        "http://a.test/ES/": ("a.test", "/ES/", "test/", "allow"),
        "http://nota.test/es/": ("nota.test", "/es/", "test/", "allow"),
        "http://b.test/xyz": ("b.test", "/xyz", "b.test/x", "block"),
        "http://a.test?to=http://b.test/x": ("a.test", "", None, "allow"),
        "http://listed.test/1": ("listed.test", "/1", "test/", "allow"),
        "https://www.listed.invalid/1/#top": (
            "www.listed.invalid",
            "/1/",
            None,
            "block",
        ),
        "http://listed.invalid/12": ("listed.invalid", "/12", None, "allow"),
        "http://É.invalid:8/\n": ("É.invalid:8", "/\n", None, "allow"),
        "http://a.test/"
        + "x" * 100_000: ("a.test", "/" + "x" * 100_000, "test/", "allow"),
        "a.test/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    block_list_urls = [
        "http://listed.test/1",
        *["http://listed.invalid/1"] * 2,
        "a.test/es/",
        "",
        None,
    ]
    pages_df = with_extra_columns(
        pages(spark, expected_by_url), "host", "canonical", "block", "salt", "page"
    )
    rows = collect_sorted_dicts(
        filter_urls(pages_df, build_block_list(pages(spark, block_list_urls)), rules),
        "page_id",
    )
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(
        expected_by_url.values()
    )
    assert all(
        extra_columns_preserved(row, "canonical", "block", "salt", "page")
        for row in rows
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    expected_by_url = {
        "https://me@WWW.A.test.:443/p/?b=2&utm_source=x&a=1&ref=y#top": "a.test/p?a=1&b=2",
        "http://a.test/p?a=1&&b=2": "a.test/p?a=1&b=2",
        "http://a.test:8080/P?refs=1": "a.test:8080/P?refs=1",
        "http://a.test/#x?y": "a.test",
        "file:///p": None,
    }
    actual = pages(spark, expected_by_url).withColumn("url", canonical_url(col("url")))
    assert [row["url"] for row in collect_sorted_dicts(actual, "page_id")] == list(
        expected_by_url.values()
    )


@pytest.mark.parametrize(
    "max_bytes, false_hits", [(1 << 20, range(30)), (64, range(3000, 4001))]
)
def test_filter_false_positives_are_not_blocked(
    spark, either_size, max_bytes, false_hits
):
    urls = [f"http://h{n % 7}.test/{n}" for n in range(6000)]
    block_list = build_block_list(pages(spark, urls[::3]), max_filter_bytes=max_bytes)
    canonical = pages(spark, urls).select(canonical_url(col("url")).alias("canonical"))
    assert block_list.probe(canonical).filter("possible").count() - 2000 in false_hits

    result = filter_urls(pages(spark, urls + urls[:1] * 3000), block_list)
    blocked = [
        row["verdict"] == "block" for row in collect_sorted_dicts(result, "page_id")
    ]
    assert blocked == [True, False, False] * 2000 + [True] * 3000
    assert "Python" not in get_physical_plan(result)


def test_empty_block_list_allows_all_urls_and_keeps_duplicate_rows(spark):
    empty_block_list = build_block_list(pages(spark, []))
    duplicate_pages = table(
        spark, "page_id long, url string", [(None, "http://a.test/")] * 2
    )
    rows = collect_sorted_dicts(
        filter_urls(duplicate_pages, empty_block_list), "page_id"
    )
    assert [row["verdict"] for row in rows] == ["allow"] * 2
    assert (
        collect_sorted_dicts(filter_urls(pages(spark, []), empty_block_list), "page_id")
        == []
    )


def test_rule_rejects_invalid_action():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "test")
