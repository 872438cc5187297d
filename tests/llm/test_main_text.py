"""Test leaf block parsing, linear-chain CRF inference against brute force, and extraction from unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import crf, main_text
from riskframe.llm.html_blocks import block_features, parse_leaf_blocks
from tests.comparison import assert_same_rows

# Fictional, handwritten pages whose layouts differ from the generated training pages.
TITLE = "Harbour bridge reopens"
ARTICLE_PARAGRAPHS = [
    "The harbour bridge reopened on Monday after two years of repairs, ending long detours for commuters.",
    "Engineers replaced all of its cables & most of the deck, and added a lane for cyclists on the eastern side.",
    "Tolls stay as they were.",
]
ARTICLE_HTML = "".join(
    f"<p>{html.escape(paragraph)}</p>" for paragraph in ARTICLE_PARAGRAPHS
)
READER_COMMENT = (
    "I have crossed that bridge every day for thirty years and I must say that the new deck is a disgrace. "
    * 4
)
NAV_LINKS = (
    '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/sport">Sport</a>'
)
HANDWRITTEN_PAGES = [
    f"""<header><h1>Daily Post</h1><nav>{NAV_LINKS}</nav></header><div id="cookieBanner">We use cookies here.</div>
    <main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}<div class="share-bar">Share this story</div></article>
    <section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
    <aside><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    f"""<body class="has-sidebar"><div class="topbar">{NAV_LINKS}</div>
    <div id="content"><div class="post tag-ads"><h2>{TITLE}</h2>
    {ARTICLE_HTML.replace("</p>", '</p><div class="ad-slot"><p>Buy two, get one free.</p></div>', 1)}</div>
    <ol class="comment-list"><li><p>{READER_COMMENT}<li><p>Agreed.</ol><form><p>Leave a message.</p></form></div>""",
    f"""<div><div>{NAV_LINKS}</div><div><h1>{TITLE}</h1>{ARTICLE_HTML}</div><div>&copy; 2020 Daily Post</div></div>""",
    f"""<TABLE><TR><TD>{NAV_LINKS}<TD><H1>{TITLE}</H1>{ARTICLE_HTML}<TR><TD>&copy; Daily Post</TABLE>""",
]


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return main_text.fit_extractor(
        main_text.generate_synthetic_pages(
            spark.read.parquet(f"{tiny_dir}/pages.parquet")
        )
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>b</b>c\n d<p>&lt;p&gt; &amp;amp; &#233;", ["a bc d", "<p> &amp; é"]),
        (
            "<title>t</title><script>'<p>x</p>'</SCRIPT ><style>p{}</style>a<!-- <p>b --> c",
            ["a c"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<p title="a>b">1 < 2</i></div><p hidden>x<p style="display: none">y<p>z<button>Go</button>',
            ["1 < 2", "z"],
        ),
        (
            "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<script>never closed",
            ["deep"],
        ),
        (
            f"&#{'0' * 5000}65; &#{'9' * 5000}; &#0; &#1114109;",
            ["A \ufffd \ufffd \U0010fffd"],
        ),
    ],
    ids=["inline", "raw", "breaks", "hidden", "deep", "references"],
)
def test_parses_leaf_blocks(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <a </a> <td> <tr> <svg> </svg> <br> <!-- = " &#0; &nbsp; x'.split()
        )
    )
)
def test_parses_malformed_html(fragments):
    blocks = parse_leaf_blocks("".join(fragments))
    assert len(block_features(blocks)) == len(blocks)
    assert all(block.text == block.text.strip() != "" for block in blocks)


@pytest.mark.parametrize("length", [1, 2, 6])
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=length)
    transitions = rng.normal(size=(2, 2, 2))
    edges = rng.integers(0, 2, length)
    paths = np.array(list(product([0, 1], repeat=length)))
    path_weights = np.exp(
        paths @ emissions
        + transitions[edges[1:], paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )

    model = crf.ChainModel(
        {str(pos): weight for pos, weight in enumerate(emissions.tolist())},
        transitions.tolist(),
    )
    assert (
        model.decode(crf.Chain([[str(pos)] for pos in range(length)], edges))
        == paths[path_weights.argmax()].tolist()
    )
    marginals, _ = crf.marginals(
        emissions, transitions[edges], [np.array([pos]) for pos in range(1, length)]
    )
    assert marginals == pytest.approx(path_weights @ paths / path_weights.sum())


@pytest.mark.parametrize(
    "page", HANDWRITTEN_PAGES, ids=["semantic", "named", "anonymous", "table"]
)
def test_extracts_main_text_from_handwritten_layouts(model, page):
    assert main_text.main_text(page, model).split("\n\n") == [
        TITLE,
        *ARTICLE_PARAGRAPHS,
    ]


def test_extracts_article_text_from_held_out_pages(spark, small_dir, model):
    def get_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = main_text.extract_main_text(pages, model).join(pages, "page_id").collect()
    assert (
        sum(row.text == get_article_text(row.html) for row in rows)
        >= 0.99 * pages.count()
    )


def test_handles_edge_case_pages(spark, model):
    paragraphs = [
        f"Paragraph {i} of a very long article, with an emoji 😀." for i in range(5000)
    ]
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS}</nav>"),
    ]
    rows.append((3, "u", "<p>".join(["<article>", *paragraphs])))
    schema = "page_id long, url string, html string, text string, draw int"
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], schema)
    texts = ["", "", "", "", "\n\n".join(paragraphs)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(main_text.extract_main_text(pages, model), expected)
    for subset in (pages.limit(0), pages.filter("html IS NULL")):
        subset_model = main_text.fit_extractor(
            main_text.generate_synthetic_pages(subset, n_pages=20)
        )
        assert (
            main_text.extract_main_text(subset, subset_model).count() == subset.count()
        )
