import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from churn_spark.llm.jobs import page_texts, read
from churn_spark.llm.main_text import (
    find_max_sum_region,
    fit_token_weights,
    extract_main_text,
    with_main_text,
)
from churn_spark.llm.markup import tokenize
from tests.llm.corpus import (
    extra_columns_preserved,
    generate_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

# All pages in this module are synthetic test data.
FIRST = " ".join(generate_words(1, 40))
SECOND = " ".join(generate_words(2, 30))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Title {FIRST} {SECOND} End."
NAV_LINKS_HTML = "<ul>" + "<li><a href='/a>b'>Some section</a>" * 8 + "</ul>"
FILLER_HTML = f"<p>{' '.join(generate_words(3, 300))}</p>"
PAGES = {
    "marked": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div>{SECOND}</div>",
    "named": f"<div id='header'>Site name</div><div>{ARTICLE_HTML}</div><div class='readerComments'>{FILLER_HTML}</div>",
    "anonymous": f"<div>{NAV_LINKS_HTML}</div><div><div>Buy now</div></div><div>{ARTICLE_HTML}</div><div>© Someone {NAV_LINKS_HTML}</div>",
    "interrupted": "<main>"
    + ARTICLE_HTML.replace(
        "<p>End", f"<aside>{NAV_LINKS_HTML}</aside><div class=ad>Buy</div><p>End"
    )
    + "</main>",
    "commented": f"<article>{ARTICLE_HTML}<section id=comments><article>{FILLER_HTML}</article></section></article>",
    "teased": f"<main><article><p>Other story</p></article><article>{ARTICLE_HTML}</article></main>",
    "wrapped": f"<body class=sidebar><form><div class='has-sidebar'>{ARTICLE_HTML}</div><footer>Foot</footer></form>",
    "scripted": f"<TITLE>T</TITLE><script>'</p><p>x'</script><style>a>b{{}}</style><!-- <p>x -->{ARTICLE_HTML}<p hidden>x",
    "boxed": f"<div><a>Home</a> | <a>News</a></div><div><div>Title {FIRST}</div><div>{SECOND} End.</div></div>",
    "linked": f"<article>{NAV_LINKS_HTML}{ARTICLE_HTML.replace('Title', '<a>Title</a>')}{NAV_LINKS_HTML}</article>",
    "misnamed": f"<a>Skip</a><div class=sidebar-layout><main>{ARTICLE_HTML}</main><div class=sidebar>{SECOND}</div></div>",
    "tabled": f"<table><tr><td class=menu>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td class=sidebar>{SECOND}</table>",
}


@pytest.fixture(scope="module")
def weights(spark, small):
    return fit_token_weights(read(spark, small, "pages"))


@pytest.fixture(scope="module")
def priors(spark):
    return fit_token_weights(create_df(spark, "html string", []))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_unseen_layouts(weights, priors, layout):
    assert (
        extract_main_text(PAGES[layout], weights)
        == extract_main_text(PAGES[layout], priors)
        == EXPECTED_TEXT
    )


def test_extracts_content_split_across_sibling_articles(weights, priors):
    page = f"<nav>{NAV_LINKS_HTML}</nav><article>{FILLER_HTML}</article><article>{ARTICLE_HTML}</article>"
    assert (
        extract_main_text(page, weights)
        == extract_main_text(page, priors)
        == f"{' '.join(generate_words(3, 300))} {EXPECTED_TEXT}"
    )


def test_prefers_content_in_plain_div_over_teaser_article(weights, priors):
    teaser = f"<div><div><div><article><p>{' '.join(generate_words(4, 16))}</p></article></div></div></div>"
    for page in (
        f"<div>{ARTICLE_HTML}</div>{teaser}",
        f"{teaser}<div>{ARTICLE_HTML}</div>",
    ):
        assert (
            extract_main_text(page, weights)
            == extract_main_text(page, priors)
            == EXPECTED_TEXT
        )


def test_decodes_entities_normalises_whitespace_and_separates_blocks(weights):
    page = f"<article><p>a&amp;amp;b &lt;i&gt; &#233;&#x21;\n\t un<b>bro</b>ken<br>line<p>1 < 2 &#{'0' * 5000}65;"
    assert extract_main_text(page, weights) == "a&amp;b <i> é! unbroken line 1 < 2 A"


def test_training_labels_override_priors(spark, priors):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        content = " ".join(generate_words(seed, 20))
        return f"<div>{content}</div>{FILLER_HTML}", content

    fitted_weights = fit_token_weights(
        create_df(
            spark, "html string, truth string", map(make_labelled_page, range(20))
        ),
        "truth",
    )
    unseen_page, content = make_labelled_page(99)
    assert (
        extract_main_text(unseen_page, fitted_weights)
        == content
        != extract_main_text(unseen_page, priors)
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_sum_region(scores)]) == max_sum


@given(
    st.lists(
        st.sampled_from(
            "< > </ /> <p <li> <a <!-- --> <script> <article> = ' \" &# x".split()
        )
    ).map("".join)
)
def test_tokenize_handles_malformed_markup(page):
    assert sum(len(token.text) for token in tokenize(page)) <= len(page)


def test_handles_null_empty_duplicate_and_large_pages(spark, weights):
    large_page = "<div>" * 20_000 + "<p>word " * 20_000 + "<a x='" * 20_000
    pages_df = create_df(
        spark,
        "html string",
        [(None,), ("",), ("<nav>menu</nav>",), ("plain",), ("plain",), (large_page,)],
    )
    result = with_main_text(
        add_conflicting_columns(pages_df, "text"), weights
    ).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "",
        "plain",
        "plain",
        " ".join(["word"] * 20_000),
    ]
    assert (
        extra_columns_preserved(result)
        and with_main_text(pages_df.limit(0), weights).collect() == []
    )


def test_extracts_article_text_from_sample_pages(spark, medium):
    expected = []
    for page_id, url, page in read(spark, medium, "pages").collect():
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, medium), expected)
