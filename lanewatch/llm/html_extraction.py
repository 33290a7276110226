"""Extract the main text of web pages by classifying their blocks (Kohlschütter et al., 2010).

Each page is flattened into text blocks. Menus and link lists are identified by the word count and link density of
a block and its neighbours. Comments and notices resemble prose, so they are identified by their enclosing section.
A decision tree is trained on these features from labelled pages and evaluated as a column expression, with no shuffle.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.decision_tree import Tree, predict_tree, fit_tree
from lanewatch.llm.html_blocks import BLOCK_ARROW_TYPE, extract_text_blocks
from lanewatch.llm.page_examples import generate_example_pages
from lanewatch.llm.spans import let
from lanewatch.llm.texts import sanitize_text

_BLOCK_FEATURES = [name for name in BLOCK_ARROW_TYPE.names if name != "text"]
_NEIGHBOUR_FEATURES = ("words", "link_density", "section_share")
_MINOR_SECTION_SHARE = 0.1


def _build_block_features(
    blocks: Column, index: Column, max_hint: Column
) -> dict[str, Column]:
    features = {name: blocks[index][name] for name in _BLOCK_FEATURES}
    for side, neighbour in (
        ("previous", F.get(blocks, index - 1)),
        ("next", F.get(blocks, index + 1)),
    ):
        features |= {
            f"{side}_{name}": F.coalesce(neighbour[name], F.lit(0))
            for name in _NEIGHBOUR_FEATURES
        }
    features["outside_article"] = features["article_hint"] < max_hint
    return {name: value.cast("double") for name, value in features.items()}


def _max_article_hint(blocks: Column) -> Column:
    """Return the highest article hint among prose blocks only, since teasers and bylines can have hints too."""
    prose_blocks = F.filter(
        blocks,
        lambda b: ~b["in_furniture"] & (b["section_share"] > _MINOR_SECTION_SHARE),
    )
    return F.zeroifnull(F.array_max(prose_blocks["article_hint"]))


def train_block_tree(labelled_pages: DataFrame, max_blocks: int = 100_000) -> Tree:
    """Train a block classifier on pages (`html`) labelled with their main `text`.

    A block is a positive example if all of its lines appear in `text`. At most `max_blocks` blocks are sampled,
    ordered by page hash.
    """
    pages = labelled_pages.select(
        F.xxhash64("html").alias("order"),
        extract_text_blocks().alias("blocks"),
        F.split(sanitize_text(), "\n").alias("wanted"),
    )
    blocks = F.col("blocks")

    def build_example(block: Column, index: Column, max_hint: Column) -> Column:
        label = F.size(F.array_except(F.split(block["text"], "\n"), "wanted")) == 0
        features = _build_block_features(blocks, index, max_hint)
        return F.struct(
            label.alias("label"),
            *(value.alias(name) for name, value in features.items()),
        )

    examples = let(
        _max_article_hint(blocks),
        lambda hint: F.transform(blocks, lambda b, i: build_example(b, i, hint)),
    )
    table = (
        pages.select("order", F.inline(examples))
        .orderBy("order")
        .limit(max_blocks)
        .drop("order")
        .toArrow()
    )
    columns = {name: np.asarray(table[name]) for name in table.column_names}
    labels = columns.pop("label")
    return fit_tree(columns, labels)


def main_text(tree: Tree, column: str | Column = "html") -> Column:
    """Return the blocks that `tree` classifies as main text, joined with newlines in page order."""

    def filter_blocks(blocks: Column, max_hint: Column) -> Column:
        return F.filter(
            blocks["text"],
            lambda _, i: predict_tree(tree, _build_block_features(blocks, i, max_hint)),
        )

    main_blocks = let(
        extract_text_blocks(column),
        lambda blocks: let(_max_article_hint(blocks), partial(filter_blocks, blocks)),
    )
    return F.array_join(main_blocks, "\n")


def extract_text(
    pages: DataFrame, labelled_pages: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column containing the main text extracted from each row's full `html`.

    The classifier is trained on `labelled_pages`, or on `generate_example_pages` by default. Main text is the article
    and its headline, excluding menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments. Malformed HTML is parsed on a best-effort basis.

    Null pages and pages with no main text produce an empty string. All rows are preserved, regardless of id or
    URL. An existing `text` column is overwritten. Empty input returns no rows.
    """
    labelled_pages = (
        pages.sparkSession.createDataFrame(generate_example_pages()).coalesce(1)
        if labelled_pages is None
        else labelled_pages
    )
    return pages.withColumn("text", main_text(train_block_tree(labelled_pages)))
