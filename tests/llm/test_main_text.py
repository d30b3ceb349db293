"""Tests for main-text extraction from synthetic web pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from airledger.llm import queries
from airledger.llm.html_blocks import FURNITURE, read_blocks
from airledger.llm.main_text import (
    TemplateSearchConfig,
    extract_main_text,
    build_suffix_array,
)
from tests.llm.samples import random_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string, html string")
    )


def make_plain_div_page(*blocks: str) -> str:
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_array_is_sorted_to_requested_depth(depth):
    tokens = np.random.default_rng(depth).integers(0, 2, 300)
    prefixes = sorted(
        (tokens[start : start + depth].tolist(), start) for start in range(300)
    )
    suffixes, is_new_prefix = build_suffix_array(tokens, depth)
    assert suffixes.tolist() == [start for _, start in prefixes]
    assert is_new_prefix.tolist() == [
        n == 0 or prefixes[n][0] != prefixes[n - 1][0] for n in range(300)
    ]


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<P>a &amp;lt; <b>b</b>c&#233;\n d<br>e<p>1 < 2", ["a &lt; bcé d e", "1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a > b">text</i><style>p{',
            ["text"],
        ),
        (
            "<ul><li class='ad'>buy<li>a</ul><p class=cookie-notice>ok?<p>b <button>no</button>c",
            ["a", "b c"],
        ),
        (
            '<div class="has-sidebar read" title="not hidden">shown</div><div hidden>not</div>',
            ["shown"],
        ),
        (
            "<header>site</header><form><main><article><header>head</header></article></main></form>",
            ["head"],
        ),
        ("<div>" * 50_000 + "deep" + "<a <" * 50_000, ["deep"]),
    ],
    ids=["text", "raw", "furniture", "names", "headers", "hostile"],
)
def test_read_blocks_decodes_text_and_detects_boilerplate(markup, expected):
    assert [
        block.text for block in read_blocks(markup) if block.zone != FURNITURE
    ] == expected


def test_detects_host_template_from_repetition_alone_across_shards(spark):
    header = random_text("welcome", 12)
    footer = random_text("legal", 30)
    articles = {
        n: [random_text(n, 40), "Read on.", random_text(-n, 25)] for n in range(1, 121)
    }
    rows = [
        (
            n,
            f"https://user@Big.example.org:{n}/{n}",
            make_plain_div_page(header, *article, f"{footer} page {n}"),
        )
        for n, article in articles.items()
    ]
    rows.append((200, "http://other.example.org/", make_plain_div_page(header, footer)))
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, rows), TemplateSearchConfig(shard_bytes=20_000))
    )
    assert [row[2:] for row in actual[:-1]] == [
        (text, len(text), 2, 0) for text in map("\n\n".join, articles.values())
    ]
    assert actual[-1][2] == f"{header}\n\n{footer}"


@pytest.mark.parametrize("shard_bytes", [300, 5_000, 60_000, 2 << 20])
def test_host_template_detection_is_independent_of_shard_size(spark, shard_bytes):
    promo = random_text("plea", 15)
    banner = random_text("banner", 20)
    quote = random_text("quote", 20)
    # Across 200 distinct pages, the banner just meets the template threshold and the quote is one page short.
    content = {n: [random_text(n, 60), *[quote] * (n < 9)] for n in range(200)}
    cases = [
        (
            "plain",
            make_plain_div_page(*content[n], *[banner] * (n >= 190)),
            content[n],
            int(n >= 190),
        )
        for n in content
    ]
    cases += [
        ("plain", f"<!-- copy {n} -->{make_plain_div_page(*content[0])}", content[0], 0)
        for n in range(30)
    ]
    cases += [
        (
            "news",
            f"<article>{make_plain_div_page(*content[n], promo)}</article>",
            content[n],
            1,
        )
        for n in range(12)
    ]
    cases += [
        ("unique", make_plain_div_page(*content[n]), content[n], 0)
        for n in range(20, 24)
    ] + [("blank", None, [], 0)] * 5
    rows = [
        (n, f"//{host}.example/{n}", body) for n, (host, body, *_) in enumerate(cases)
    ]
    extracted_df = extract_main_text(
        pages(spark, rows), TemplateSearchConfig(shard_bytes=shard_bytes)
    )
    expected = [
        (n, "\n\n".join(content_blocks), n_repeated)
        for n, (*_, content_blocks, n_repeated) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_repeated_blocks")
        == expected
    )


def test_removes_article_blocks_only_when_shared_by_nearly_all_articles(spark):
    promo = random_text("plea", 15)
    quote = random_text("quote", 20)
    articles = [[random_text(n, 30), *[quote] * (n < 5)] for n in range(10)]
    comment = "<section id='comments'><article>First!</article></section>"
    bodies = [
        f"<article>{make_plain_div_page(*article, promo)}</article>{comment}"
        for article in articles
    ]
    extracted_df = extract_main_text(
        pages(spark, [(n, "//a.example/", body) for n, body in enumerate(bodies)])
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == list(
        enumerate(map("\n\n".join, articles))
    )


def test_preserves_duplicate_page_text_and_handles_edge_cases(spark):
    text = random_text(1, 50)
    long_text = random_text("long", 200_000)
    rows = [
        (page_id, "http://a.example/", body)
        for page_id, body in [(1, text), (1, text), (2, f"<nav>x</nav>{text}")]
    ]
    rows += [
        (None, None, None),
        (3, "no address", ""),
        (4, "http://b.example/", "<p></p>"),
        (5, None, f"<p>{long_text}"),
    ]
    expected = [
        (None, ""),
        (1, text),
        (1, text),
        (2, text),
        (3, ""),
        (4, ""),
        (5, long_text),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


def test_page_main_texts_query_returns_exact_article_text(spark, medium_dir):
    def extract_article(page_html: str) -> str:
        paragraphs = re.search("<article>(.*)</article>", page_html, re.DOTALL)[
            1
        ].split("<p>")
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", p)).split())
                    for p in paragraphs
                ),
            )
        )

    input_pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in input_pages
    )
    assert (
        collect_sorted_rows(
            queries.page_main_texts(spark, medium_dir), "page_id", "url", "text"
        )
        == expected
    )
