"""Tests for HTML text extraction. The pages defined here are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pytest

from lanewatch.llm import queries
from lanewatch.llm.decision_tree import Split, fit_tree
from lanewatch.llm.html_extraction import extract_text, main_text, train_block_tree
from lanewatch.llm.page_examples import generate_example_pages
from tests.compare import get_physical_plan, collect_records, values
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    read_sample_rows,
    create_corpus_df,
)

FIRST, SECOND, ASIDE = (
    " ".join(generate_prose(seed, num_words).split())
    for seed, num_words in ((1, 70), (2, 45), (3, 30))
)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "About us")
    )
    + "</ul>"
)
STORY = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
STORY_TEXT = f"A title\n{FIRST}\nYes.\n{SECOND}"

CASES = {
    "semantic tags": (
        f"<header><h1>Site</h1>{MENU}</header><main><article>{STORY}</article></main><aside><h3>About</h3>"
        f"<p>{ASIDE} {FIRST}</p></aside><form>Your address <input><button>Send</button></form><footer>{ASIDE}</footer>",
        STORY_TEXT,
    ),
    "class names": (
        f'<div id="cookieNotice">{ASIDE}</div><div class="top-nav">{MENU}</div><div class="entry-content">{STORY}'
        f'<div class="ad_slot">{ASIDE}</div></div><div class="comments"><p>{FIRST} {SECOND} {ASIDE}</p></div>',
        STORY_TEXT,
    ),
    "no hints": (
        f"<div>{MENU}</div><div>We use cookies. <a href='/'>Fine</a></div><div>{STORY}</div>"
        f"<div><div><a href='/u'>Sam</a><p>{ASIDE}</p></div><div><a href='/v'>Kim</a><p>Nice one</p></div></div>"
        "<div>All rights reserved</div>",
        STORY_TEXT,
    ),
    "a lead apart from the body": (
        f'<div class="box">{MENU}</div><div class="box"><h1>Brief</h1><p>{ASIDE}</p></div>'
        f'<div class="box"><p>{FIRST}</p></div><div class="box"><p>All rights reserved</p></div>',
        f"Brief\n{ASIDE}\n{FIRST}",
    ),
    "an unmarked article in parts": (
        f'<div>{MENU}</div><div><h1>T</h1><div class="x"><p>{ASIDE}</p></div>'
        f'<div class="x"><p>{FIRST}<p>Yes.</div></div>'
        "<div>All rights reserved</div>",
        f"T\n{ASIDE}\n{FIRST}\nYes.",
    ),
    "each paragraph wrapped": (
        f"<div>{MENU}</div><div><div><p>{FIRST}</p></div><div><p>{ASIDE}</p></div></div><div><p>Imprint</p></div>",
        f"{FIRST}\n{ASIDE}",
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td>{STORY}<tr><td>All rights reserved</table>",
        STORY_TEXT,
    ),
    "wrappers named like furniture": (
        f'<form><div class="has-sidebar">{STORY}<nav>{MENU}</nav></div></form>',
        STORY_TEXT,
    ),
    "sections and lists": (
        f"<nav>{MENU}</nav><article><header><h1>T</h1></header><section><p>{FIRST}</p></section>"
        "<section><h2>Steps</h2><ol><li>Mix<li>Bake</ol></section></article>",
        f"T\n{FIRST}\nSteps\nMix\nBake",
    ),
    "references and white space": (
        "<article><p>  Fish &amp;\n\tchips&nbsp;&#233;&#x1F600; <b>bo</b>ld &lt;p&gt; &amp;amp;"
        "<br>next <br> <br></article>",
        "Fish & chips é😀 bold <p> &amp;\nnext",
    ),
    "what is not shown": (
        '<title>T</title><style>p{}</style><article><p>a<script>x="</p>"</script><!-- c -->b<span hidden>h</span>'
        '<p style="display: none">h<p>c<noscript><p>n</p></noscript>d</article>',
        "ab\ncd",
    ),
    "broken markup": (
        '<![odd]><article></i><p><b>one<p>two</div></p><p>three <a href="cut',
        "one\ntwo\nthree",
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer>{ASIDE}</footer>", ""),
    "no markup": (FIRST, FIRST),
    "deep and long": (
        "<article>" + "<div>" * 5000 + f"<p>{ASIDE}" * 5000,
        "\n".join([ASIDE] * 5000),
    ),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(spark.createDataFrame(generate_example_pages()))


@pytest.fixture(scope="module")
def extracted(spark, tree) -> dict[str, str]:
    pages_df = create_corpus_df(
        spark, enumerate(page for page, _ in CASES.values()), ("page_id", "html")
    )
    return dict(values(pages_df.withColumn("text", main_text(tree)), "html", "text"))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    page, expected = CASES[name]
    assert extracted[page] == expected


def test_tree_splits_at_label_boundary():
    features = {"noise": np.arange(40.0) % 3, "words": np.arange(40.0)}
    assert fit_tree(features, features["words"] > 9) == Split("words", 9.5, False, True)
    assert fit_tree({"words": np.empty(0)}, np.empty(0, bool)) is True


def test_tree_generalizes_to_unseen_pages(spark, tree):
    pages_df = spark.createDataFrame(generate_example_pages(seed=1)).withColumn(
        "found", main_text(tree)
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in values(pages_df, "found", "text")
            ]
        )
        >= 0.9
    )


def test_custom_training_labels_change_extracted_text(spark):
    page = f"<nav>{MENU}</nav><article>{STORY}</article>"
    labelled_df = create_corpus_df(
        spark,
        [(page_id, page, "Home\nNews\nSport\nAbout us") for page_id in range(3)],
        ("page_id", "html", "text"),
    )
    assert set(values(extract_text(labelled_df, labelled_df), "text")) == {
        "Home\nNews\nSport\nAbout us"
    }


def test_handles_edge_case_rows_and_empty_table(spark):
    pages_df = create_corpus_df(spark, edge_case_rows(), ("page_id", "html"))
    result = extract_text(pages_df).toArrow()
    assert values(result, *pages_df.columns) == values(pages_df, *pages_df.columns)
    assert all(
        text == " ".join((page or "").split())
        for page, text in values(result, "html", "text")
    )
    assert collect_records(extract_text(pages_df.filter("page_id < 0"))) == []


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    result_df = queries.html_extraction(spark, sample_dir)
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert values(result_df, *result_df.columns) == sorted(
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    )
    assert "Exchange" not in get_physical_plan(result_df)
