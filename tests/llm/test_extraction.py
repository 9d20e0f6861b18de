from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.batches import sizes_to_bounds
from playmart.llm.extraction import (
    BoilerplateConfig,
    compute_token_support,
    extract_main_text,
    build_suffix_array,
)
from playmart.llm.html_blocks import parse_blocks
from tests.llm.support import (
    SCHEMAS,
    generate_unique_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, measure_shuffle_bytes, frame


def run_extraction(spark, pages, config=BoilerplateConfig()):
    df = frame(spark, SCHEMAS["pages"], pages).repartition(3)
    return extract_main_text(with_conflicting_columns(df), config)


def make_non_semantic_page(site: int, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish the article from the site's boilerplate."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f"<div><div>{generate_unique_text(-site, 12)}</div><div>Welcome</div></div><div>{body}"
        f"<p>{generate_unique_text(-site - 100, 9)}</p></div><div>{generate_unique_text(-site - 200, 90)}</div>"
    )


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 45))
def test_suffix_array_is_sorted_up_to_depth(tokens, depth):
    suffixes, ranks = build_suffix_array(np.array(tokens, np.uint64), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffixes]
    assert prefixes == sorted(prefixes) and sorted(suffixes) == list(range(len(tokens)))
    assert (
        len(set(zip(prefixes, ranks[suffixes])))
        == len(set(prefixes))
        == len(set(ranks))
    )


@settings(max_examples=200)
@given(
    st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_token_support_is_max_page_frequency_of_covering_ngrams(pages, size):
    def get_covering_ngrams(page: str, pos: int) -> list[str]:
        return [
            page[i : i + size]
            for i in range(len(page) - size + 1)
            if i <= pos < i + size
        ]

    expected = [
        max(
            [
                1,
                *(
                    sum(ngram in other for other in pages)
                    for ngram in get_covering_ngrams(page, pos)
                ),
            ]
        )
        for page in pages
        for pos in range(len(page))
    ]
    tokens = np.array(list("".join(pages).encode()), np.uint64)
    bounds = sizes_to_bounds([len(page) for page in pages])
    assert (
        compute_token_support(tokens, bounds, np.arange(len(pages)), size).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c\n  d<p>e<br>f</p>g", ["a bc d", "e f", "g"]),
        (
            "<P title='a>b'>1 &lt; 2 &amp;amp; &#233;&nbsp;x &am</P>",
            ["1 < 2 &amp; é x &am"],
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<nav><ul><li>a<li>b</ul></nav>c<aside>d</aside><form>e</form><footer>f",
            ["c"],
        ),
        (
            "<div class=top-ad><div>a</div>b</div><div id=userComments>c</div><p hidden>d<p>e",
            ["e"],
        ),
        ('<div class="has-sidebar shadow">a</div><header>b</header>', ["a"]),
        (
            "<article><header><h1>a</h1></header>b</article></div></span>c",
            ["a", "b", "c"],
        ),
        ("<form>a<main>b<aside><article>c</article></aside></main>d</form>", ["b"]),
        ("1 < 2 and <a href='x", ["1 < 2 and"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(10),
)
def test_parses_page_into_text_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "<a x=", '<a x="', "<!--", "<b></i>", "<", "<p><b>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    parse_blocks(piece * 100_000)


def test_extracts_article_from_each_sample_page(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    rows = read_corpus_rows(sample, "pages")
    pages = [(row["page_id"], row["url"], extract_article(row["html"])) for row in rows]
    assert_rows_equal(
        queries.extract_articles(spark, sample),
        [(*page, len(page[2])) for page in pages],
    )


def test_detects_boilerplate_by_repetition_alone_on_small_and_large_hosts(spark):
    sites = [1] * 3 + [2] * 12 + [3] * 700
    articles = [
        [generate_unique_text(2 * n + 1000, 30), generate_unique_text(2 * n + 1001, 8)]
        for n in range(len(sites))
    ]
    articles[5] = articles[4]
    articles[7] = [articles[6][0], generate_unique_text(5000, 8)]
    pages = [
        (
            n,
            f"https://user@SITE{site}.example:{n}/page",
            make_non_semantic_page(site, article),
        )
        for n, (site, article) in enumerate(zip(sites, articles))
    ]
    texts = dict(run_extraction(spark, pages).select("page_id", "text").collect())
    # Three pages are too few to remove boilerplate from inside the article's container.
    articles[:3] = [
        [*article, generate_unique_text(-101, 9)] for article in articles[:3]
    ]
    assert texts == {n: "\n".join(article) for n, article in enumerate(articles)}


def test_removes_article_text_only_if_repeated_on_nearly_all_pages(spark):
    notice = generate_unique_text(1, 10)
    quote = generate_unique_text(2, 40)
    articles = [
        [generate_unique_text(10 + n, 50), *([quote] if n % 2 else [])]
        for n in range(20)
    ]
    pages = [
        (
            n,
            "http://a.example/",
            f"<p>ad {n}<article><p>{'<p>'.join([*article, notice])}</article>",
        )
        for n, article in enumerate(articles)
    ]
    pages.append((20, "http://b.example/", f"<article>{notice}</article>"))
    expected = enumerate("\n".join(article) for article in [*articles, [notice]])
    assert_rows_equal(run_extraction(spark, pages).select("page_id", "text"), expected)


def test_removes_low_frequency_boilerplate_on_large_host(spark):
    articles = [generate_unique_text(1000 + n, 40) for n in range(640)]
    pages = [
        (
            n,
            f"http://a.example/{n}",
            f"<div>{article}</div><div>{generate_unique_text(n // 2, 10)}</div>",
        )
        for n, article in enumerate(articles)
    ]
    texts = dict(run_extraction(spark, pages).select("page_id", "text").collect())
    assert sum(texts[n] == article for n, article in enumerate(articles)) == 640


@pytest.mark.parametrize("group_pages", [3, 64, 10_000])
def test_boilerplate_ratio_counts_distinct_pages_per_host(spark, group_pages):
    template = generate_unique_text(1, 10)
    quote = generate_unique_text(2, 10)
    articles = [
        [generate_unique_text(1000 + n, 40), *[quote] * (n < 159)] for n in range(200)
    ]
    blocks = [[*[template] * (n >= 40), *article] for n, article in enumerate(articles)]
    cases = [
        (f"<article><p>{'<p>'.join(b)}", "\n".join(a)) for b, a in zip(blocks, articles)
    ]
    cases += [cases[0]] * 300 + [(None, "")] * 20
    pages = [(n, f"http://a.example/{n}", page) for n, (page, _) in enumerate(cases)]
    result = run_extraction(spark, pages, BoilerplateConfig(group_pages=group_pages))
    assert_rows_equal(
        result.select("page_id", "text"), enumerate(text for _, text in cases)
    )


def test_unique_ngrams_are_not_shuffled_as_full_hashes(spark):
    pages = [
        (n, f"http://a.example/{n}", f"<p>{generate_unique_text(n, 1_000)}")
        for n in range(400)
    ]
    num_words, bytes_per_hash = 400 * 1_000, 8
    df = frame(spark, SCHEMAS["pages"], pages)
    assert (
        measure_shuffle_bytes(spark, lambda: extract_main_text(df).count())
        < num_words * bytes_per_hash
    )


@pytest.mark.parametrize("run_tokens", [1, 6])
def test_hash_slot_collisions_do_not_change_output(spark, monkeypatch, run_tokens):
    monkeypatch.setattr("playmart.llm.extraction._SLOTS_PER_TOKEN", 1)
    bodies = [
        f"<div>{generate_unique_text(500 + n, 20)}</div><div>{generate_unique_text(n % 40, 5)}</div>"
        for n in range(60)
    ]
    pages = [
        (n, "http://a.example/", body)
        for n, body in enumerate([*bodies, "one", "two", None])
    ]
    unsharded, sharded = (
        run_extraction(spark, pages, BoilerplateConfig(run_tokens, group_pages=size))
        for size in (100, 1)
    )
    assert_rows_equal(sharded, unsharded.collect())


def test_handles_edge_case_pages(spark):
    long_text = generate_unique_text(1, 200_000)
    text = generate_unique_text(2, 30)
    cases = [(1, None, None, ""), (2, "", "", ""), (3, "no url", "<nav>a</nav>", "")]
    cases += [
        (None, None, "just text", "just text"),
        (4, "http://a.example/", f"<p>{long_text}", long_text),
    ]
    cases += [
        (5, "http://b.example/", f"<div>{text}</div><div>more</div>", f"{text}\nmore")
    ] * 6
    result = run_extraction(spark, [case[:3] for case in cases])
    assert_rows_equal(result, [(page_id, url, text) for page_id, url, _, text in cases])
