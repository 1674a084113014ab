"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.html_blocks import extract_blocks
from airshed.llm.main_text import extract_main_text
from airshed.llm.suffix_array import count_shared_runs, build_suffix_array
from tests.llm.support import (
    create_df,
    sort_rows,
    prose,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_paragraph(seed: int, n_words: int = 40) -> str:
    return " ".join(prose(seed, n_words).split())


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_array_and_shared_runs_match_brute_force(values, length):
    tokens = np.array(values, np.int64)
    stream_ids = np.arange(len(values)) // 10
    runs = [values[start : start + length] for start in range(len(values))]
    assert build_suffix_array(tokens, length)[0].tolist() == sorted(
        range(len(values)), key=runs.__getitem__
    )
    counts, is_first = count_shared_runs(tokens, stream_ids, length)
    assert counts.tolist() == [
        len({n // 10 for n, other in enumerate(runs) if other == run}) for run in runs
    ]
    assert is_first.tolist() == [runs.index(run) == n for n, run in enumerate(runs)]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "plain &amp; simple&nbsp;\n text &#x263A; a < b",
            ["plain & simple text ☺ a < b"],
        ),
        ("<p>un<b>bro</b>ken<br>next<P>last", ["unbroken", "next", "last"]),
        (
            "<title>t</title><script>x='</p><p>'</script><!-- <p>c --><p title='a>b'>kept<style>p{}",
            ["kept"],
        ),
        (
            "<p class=ad>buy<p>story<div id='user-comments'><p>first!</div><p hidden>x",
            ["story"],
        ),
        (
            "<div><a href=/a>One</a> <a href=/b/>Two</a></div><div>See <a href=/c>this</a> report</div>",
            ["See this report"],
        ),
        (
            "<header>site</header><article><header><h1>Title</h1>by me</header><p>Body</article><p>rest",
            ["Title", "Body"],
        ),
        ("<form><nav>menu</nav><article><p>Wrapped</p></article></form>", ["Wrapped"]),
        (
            "<div class='has-sidebar'><p>Text</p><aside><article>teaser</article></aside></div>",
            ["Text"],
        ),
        (
            "<div class='post tag-social'><p>The story</p></div><div class=x1>A remark</div>",
            ["The story"],
        ),
        ("</div></p><div>" * 3000 + "deep<a href='unclosed", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        (
            "<p>story<ol class=commentList><li>first!</ol><p ID=AD_SLOT>buy<p class=ad2>now",
            ["story"],
        ),
        (
            "<p class='css-3ad7f'>one<p class=leadParagraph>two<p STYLE='DISPLAY: NONE'>x",
            ["one", "two"],
        ),
    ],
    ids=range(13),
)
def test_extracts_visible_content_blocks_from_html(page, blocks):
    assert [
        block.text for block in extract_blocks(page) if not block.furniture
    ] == blocks


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 2000])
def test_removes_repeated_boilerplate_without_markup_hints(spark, chunk_bytes):
    rare_notice = make_paragraph(900, 12)
    quotation = make_paragraph(901, 12)
    rows, expected = [], []
    for n in range(40):
        article = [f"Headline {n}", make_paragraph(n), *[quotation] * (n in (3, 30))]
        template = [
            make_paragraph(902, 15),
            *[rare_notice] * (n in (1, 17, 33)),
            f"{make_paragraph(903, 20)} Visitor {n}",
        ]
        page = "".join(
            f"<div>{text}</div>" for text in (template[0], *article, *template[1:])
        )
        rows.append((n, f"https://Big.example/{n}", page))
        expected.append(
            (n, " ".join(article), sum(len(text.split()) for text in template))
        )
    rows.append(
        (
            40,
            "https://other.example/",
            f"<div>{rare_notice}</div><div>{quotation}</div>",
        )
    )
    expected.append((40, f"{rare_notice} {quotation}", 0))
    texts_df = extract_main_text(
        create_df(spark, rows, PAGE_SCHEMA), chunk_bytes=chunk_bytes
    )
    assert (
        collect_sorted_rows(texts_df, "page_id", "text", "n_repeated_words") == expected
    )


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 1500])
def test_preserves_shared_passages_and_duplicate_articles(spark, chunk_bytes):
    boilerplate = make_paragraph(900, 10)
    passage = make_paragraph(901)
    duplicate_article = make_paragraph(902)
    articles = [
        f"{make_paragraph(n)} {passage}" if n else make_paragraph(n) for n in range(12)
    ]
    rows = [
        (n, f"http://a.example/{n}", f"<article><p>{text}<p>{boilerplate}</article>")
        for n, text in enumerate(articles)
    ]
    rows += [
        (n, f"http://b.example/{n}", f"<article><p>{duplicate_article}</article>")
        for n in range(12, 20)
    ]
    rows += [
        (
            n,
            f"http://c.example/{n}",
            f"<div>{boilerplate}</div><div><p>{duplicate_article}</div>",
        )
        for n in range(20, 28)
    ]
    texts_df = extract_main_text(
        create_df(spark, rows, PAGE_SCHEMA), chunk_bytes=chunk_bytes
    )
    assert collect_sorted_rows(texts_df, "page_id", "text") == list(
        enumerate(articles + [duplicate_article] * 16)
    )


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 2000])
def test_strips_boilerplate_in_same_block_as_article(spark, chunk_bytes):
    header = make_paragraph(900)
    footer = make_paragraph(901)
    quotation = make_paragraph(902, 25)
    short_articles = [f"From{n} {make_paragraph(n, 25)} end{n}" for n in range(6)]
    articles_with_quote = [
        f"From{n} {make_paragraph(n, 90)} as{n} {quotation} so{n} {make_paragraph(-n, 90)} end{n}"
        for n in range(6, 12)
    ]
    rows = [
        (n, f"http://a.example/{n}", f"<td>{header} {text} {footer}")
        for n, text in enumerate(short_articles + articles_with_quote)
    ]
    texts_df = extract_main_text(
        create_df(spark, rows, PAGE_SCHEMA), chunk_bytes=chunk_bytes
    )
    expected = [
        (n, text, 80) for n, text in enumerate(short_articles + articles_with_quote)
    ]
    assert (
        collect_sorted_rows(texts_df, "page_id", "text", "n_repeated_words") == expected
    )


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 1500])
def test_removes_frequent_notice_despite_pages_without_it(spark, chunk_bytes):
    articles = [make_paragraph(n) for n in range(13)]
    pages = [
        f"<article><p>{text}<p>{make_paragraph(900, 10) * (n > 0)}</article>"
        for n, text in enumerate(articles)
    ]
    pages += [None, "", "<nav>Index</nav>"] * 5
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    texts_df = extract_main_text(
        create_df(spark, rows, PAGE_SCHEMA), chunk_bytes=chunk_bytes
    )
    assert collect_sorted_rows(texts_df, "page_id", "text") == list(
        enumerate(articles + [""] * 15)
    )


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 9000])
def test_removes_prose_only_if_in_over_half_of_articles_regardless_of_chunk_size(
    spark, chunk_bytes
):
    rows, expected = [], []
    for n in range(60):
        body = f"From{n} {make_paragraph(n, 100)} end{n}"
        quotation = [make_paragraph(900, 10)] * (n % 2)
        notices = [
            f"Notice{k} {make_paragraph(901 + k, 10)}"
            for k in range(4)
            if (n + 15 * k) % 60 < 31
        ]
        rows.append(
            (
                n,
                f"http://a.example/{n}",
                "<p>".join(["<article>", *quotation, body, *notices]),
            )
        )
        expected.append((n, " ".join([*quotation, body])))
    texts_df = extract_main_text(
        create_df(spark, [*rows, rows[1]], PAGE_SCHEMA), chunk_bytes=chunk_bytes
    )
    assert collect_sorted_rows(texts_df, "page_id", "text") == sorted(
        [*expected, expected[1]]
    )


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 4000])
def test_strips_frequent_ad_from_end_of_paragraph(spark, chunk_bytes):
    articles = [f"{make_paragraph(n, 60)} end{n}" for n in range(40)]
    pages = [
        f"<article><p>{text} {make_paragraph(900, 25) * (n > 0)}</article>"
        for n, text in enumerate(articles)
    ]
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate([*pages, None])]
    texts_df = extract_main_text(
        create_df(spark, rows, PAGE_SCHEMA), chunk_bytes=chunk_bytes
    )
    assert collect_sorted_rows(texts_df, "page_id", "text") == list(
        enumerate([*articles, ""])
    )


def test_returns_text_for_every_edge_case_row(spark):
    long_text = make_paragraph(0, 50_000)
    short_text = make_paragraph(1, 10)
    rows = [
        (None, None, None),
        (1, "no host", ""),
        (2, "http://a.example", long_text),
        *[(3, "http://b.example", short_text)] * 4,
    ]
    texts_df = extract_main_text(
        with_conflicting_columns(
            create_df(
                spark, [*rows, (4, "http://c.example", "<nav>only</nav>")], PAGE_SCHEMA
            )
        )
    )
    expected = [(page_id, url, page or "") for page_id, url, page in rows] + [
        (4, "http://c.example", "")
    ]
    assert collect_sorted_rows(texts_df, "page_id", "url", "text") == sort_rows(
        expected
    )


def test_extracts_articles_from_sample_crawl(spark):
    expected = []
    for page_id, url, page in read_sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(
        queries.page_texts(spark, get_sample_dir()), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)
