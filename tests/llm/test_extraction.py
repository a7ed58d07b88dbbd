"""Tests for main-text extraction on synthetic sites and the sample pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    extra_columns_preserved,
    generate_random_words,
    collect_sorted_dicts,
    with_extra_columns,
)
from tests.support import table
from tillroll.llm.corpus import Corpus
from tillroll.llm.extraction import (
    extract_main_text,
    html_extraction_query,
    build_site_style_tree,
)
from tillroll.llm.markup import PAGE_TREE_SCHEMA, read_page

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <tr> <svg> </svg> <script> <!-- --> <![ < > & &# x"
)


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return table(spark, "page_id long, url string, html string", rows_with_ids)


def extract_texts(spark, rows, **options) -> list[str]:
    extracted = extract_main_text(pages(spark, rows), **options)
    return [row["text"] for row in collect_sorted_dicts(extracted, "page_id")]


def words(seed: int, count: int) -> str:
    return " ".join(generate_random_words(seed, count))


def test_entropy_alone_removes_template_longer_than_article(spark, either_size):
    def build_page(index: int) -> str:
        return (
            f"<div>Shop {words(1, 80)}</div><div><a href=/>{words(index + 50, 9)}</a></div>"
            f"<div><div class=t>Title {index}</div><div class=x><p>{words(index + 10, 30)}"
            f"<p>Thanks for reading.<div class=y>Tell a friend</div></div></div>"
            f"<div><p>{words(2 + index % 2, 20)}</p><div>Served in {index} ms</div></div>"
        )

    rows = [(f"http://a.test/{index}", build_page(index)) for index in range(12)]
    assert extract_texts(spark, rows, use_hints=False) == [
        f"Title {index} {words(index + 10, 30)} Thanks for reading."
        for index in range(12)
    ]


def test_templates_are_detected_per_host(spark):
    def build_page(first_seed: int, second_seed: int) -> str:
        return f"<div>{words(first_seed, 9)}</div><div>{words(second_seed, 9)}</div>"

    rows = [(f"http://{'aA'[n % 2]}.test/{n}", build_page(0, n + 1)) for n in range(3)]
    rows += [(f"http://b.test/{n}", build_page(n, 9)) for n in range(3)]
    assert extract_texts(spark, rows) == [words(seed, 9) for seed in (1, 2, 3, 0, 1, 2)]


def test_site_style_tree_computes_presentation_and_content_entropy(spark):
    sources = [
        "<div><p>a</div>",
        "<div><p>a</div>",
        "<div><p>b</div>",
        "<div><p>c<p>d</div>",
    ]
    trees = [read_page(source, "host") for source in sources]
    trees_df = table(
        spark, f"tree {PAGE_TREE_SCHEMA}", [(tree,) for tree in trees]
    ).select("tree.*")
    nodes_by_path = {
        row["path"]: row
        for row in collect_sorted_dicts(build_site_style_tree(trees_df), "path")
    }
    root, div, paragraph = (nodes_by_path[node["path"]] for node in trees[0]["nodes"])
    assert (root["pages"], root["styles"], root["presentation"]) == (4, 1, 0)
    entropy = -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4)
    assert div["styles"] == 2 and div["presentation"] == pytest.approx(entropy)
    assert paragraph["content"] == pytest.approx(1 - 2 / 5 * math.log(2, 4))


def test_markup_hints_remove_boilerplate_when_entropy_is_inconclusive(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script><style>p{}</style>"
        "<body class=has-sidebar><header>Site</header><nav><li><a href=/>Home</a></nav>"
        "<div id=cookieNotice>We use cookies</div><div class='wrap with-comments'><main><article>"
        "<header><h1>Fish &amp; chips</h1></header><p>One\n  <b>tw</b>o<br>three &#233;&lt;"
        "<div class=ad-slot>Buy</div><ul><li>A<li><a href=/b>B</a></ul><p hidden>secret</p>"
        "<form><label>Mail</label></form><!-- note --><p>End<button>Like</button></article>"
        f"<section class=comments><article><p>{words(1, 200)}</article></section></main>"
        "<div>Also today</div><aside>Side</aside></div><footer>&copy; Us"
    )
    expected = "Fish & chips One two three é< A B End"
    rows = [(f"http://{host}.test/", page) for host in ("alone", "copies", "copies")]
    assert extract_texts(spark, rows) == [expected] * 3


def test_title_distinguishes_article_from_longer_unlabeled_comments(spark):
    def build_page(index: int) -> str:
        comments = "".join(
            f"<div class=c><p>{words(10 * index + n, 30)}</div>" for n in range(3)
        )
        article = (
            f"<div class=b><h1>Title {index}</h1></div><p>{words(index + 100, 40)}"
        )
        return f"<h1>Our site</h1><div><div class=a>{article}</div><div>{comments}</div></div>"

    rows = [(f"http://a.test/{index}", build_page(index)) for index in range(4)]
    assert extract_texts(spark, rows) == [
        f"Title {n} {words(n + 100, 40)}" for n in range(4)
    ]


def test_keeps_article_inside_containers_with_boilerplate_like_names(spark):
    sidebar = "<div class=sidebar><p>{other}</div>"
    comments = "<div id=comments><article>{other}</div>"
    templates = [
        "<form id=page><nav>Menu</nav><article><h1>{title}</h1><p>{body}</article>"
        + sidebar,
        "<div class='layout sidebar-left'><div><h1>{title}</h1><p>{body}</div>"
        + sidebar
        + comments,
        "<main class=content-with-sidebar><h1>{title}</h1><p>{body}</main>" + comments,
        "<div class='widget blog'><div class=post><h1>{title}</h1><p>{body}</div></div>"
        + comments,
        "<main><article class=share-enabled><header><h1>{title}</h1></header><p>{body}</article>",
        "<header>Us</header><div class=post><header><h1>{title}</h1></header><p>{body}</div>",
        "<article><h1>{title}</h1><p>{body}<span class=ad><span>Buy</span> now</span></article>",
        "<div><h2>{title}</h2><p>{body}</div>" + sidebar + comments,
        "<div><h1>{title}</h1><p>{body}</div><div class=widget><article><h1>{other}</h1></div>",
    ]
    rows, expected = [], []
    for site, template in enumerate(templates):
        for index in range(3):
            fields = {"title": f"Title {index}", "body": words(index, 40)}
            page = template.format(**fields, other=words(index + 9, 60))
            rows += [
                (f"http://{host}.test/", page)
                for host in (site, f"alone{site}-{index}")
            ]
            expected += [" ".join(fields.values())] * 2
    assert extract_texts(spark, rows) == expected


def test_extracts_exact_article_text_from_sample_pages(spark, sample_shop):
    def extract_article(source: str) -> str:
        inner_html = re.search(r"<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    expected = [
        extract_article(row["html"])
        for row in collect_sorted_dicts(Corpus(spark, sample_shop).pages, "page_id")
    ]
    actual = collect_sorted_dicts(html_extraction_query(spark, sample_shop), "page_id")
    assert list(actual[0]) == ["page_id", "url", "text", "n_chars"]
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (t, len(t)) for t in expected
    ]


def test_handles_null_malformed_and_large_pages_and_column_collisions(spark):
    long_text = words(1, 100_000)
    expected_by_html = {
        None: "",
        "": "",
        "<nav>menu</nav><article></article>": "",
        "bare 😀": "bare 😀",
        "</p></div><p>cut <![odd]>short<a hre": "cut short",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
        "<p>&#" + "9" * 5000 + ";": "�",
    }
    rows = [
        (f"http://site{n}.test" if n else None, source)
        for n, source in enumerate(expected_by_html)
    ]
    pages_df = with_extra_columns(pages(spark, rows), "text", "page", "layout", "nodes")
    actual = collect_sorted_dicts(extract_main_text(pages_df), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in expected_by_html.values()
    ]
    assert all(
        extra_columns_preserved(row, "page", "layout", "nodes") for row in actual
    )
    assert extract_texts(spark, []) == []


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_malformed_html_parses_to_well_formed_tree(fragments):
    tree = read_page("".join(fragments), "host")
    assert all(
        node["parent"] < index for index, node in enumerate(tree["nodes"]) if index
    )
    assert all(node < len(tree["nodes"]) and text for node, text, _ in tree["blocks"])
