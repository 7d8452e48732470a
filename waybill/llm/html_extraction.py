"""Extract the main text of web pages by classifying their text blocks (Kohlschütter et al., 2010).

A page is flattened into blocks. A decision tree classifies each by the word count and link density of the block and its
two neighbours, and by semantic hints in the enclosing markup. Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.literals import create_local_df
from waybill.llm.arrays import offsets, row_indices, build_struct_lists
from waybill.llm.decision_tree import Tree
from waybill.llm.frames import with_struct_fields, make_text_udf
from waybill.llm.html_blocks import FEATURES, extract_features, flatten
from waybill.llm.html_examples import example_pages

_LABELLED_SCHEMA = f"blocks array<struct<{', '.join(f'{name}: double' for name in FEATURES)}, is_content: boolean>>"


def label_blocks(
    pages: DataFrame, html_column: str = "html", main_text_column: str = "main_text"
) -> DataFrame:
    """Build training data from pages with known main text: one row per block, with its features and `is_content`.

    A block is labelled as content if its words appear contiguously in the main text. Nulls are treated as empty.
    """
    labelled = make_text_udf(_label, _LABELLED_SCHEMA)(
        named(html_column), named(main_text_column).cast("string")
    )
    return pages.select(F.inline(labelled["blocks"]))


def example_training_blocks(spark: SparkSession) -> DataFrame:
    """Return the labelled blocks of the built-in example pages."""
    return label_blocks(
        create_local_df(
            spark, example_pages(), "html string, main_text string"
        ).coalesce(1)
    )


def train_classifier(
    blocks: DataFrame,
    *,
    max_rows: int = 200_000,
    max_depth: int = 12,
    min_leaf: int = 3,
) -> Tree:
    """Fit a tree on up to `max_rows` random rows from `label_blocks`. With no training rows, it keeps every block.

    The root always splits on `in_article`. Short blocks carry a different signal inside an article, and a greedy tree
    would otherwise classify them using rules learned from short blocks elsewhere.
    """
    sample = (
        blocks.select(*FEATURES, "is_content")
        .dropna()
        .orderBy(F.rand(0))
        .limit(max_rows)
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES]).astype(
        float
    )
    labels = sample["is_content"].to_numpy()
    in_article = sample["in_article"].to_numpy() > 0.5
    subtrees = (
        Tree.fit(features[mask], labels[mask], max_depth, min_leaf)
        for mask in (~in_article, in_article)
    )
    return Tree(True, FEATURES.index("in_article"), 0.5, *subtrees)


def extract_main_text(
    pages: DataFrame, classifier: Tree, html_column: str = "html"
) -> DataFrame:
    """Add `text` (the content blocks in document order, joined by a space), `n_blocks` and `n_content_blocks`.

    Scripts, styles, comments and hidden elements are skipped. Character references are decoded, and whitespace
    within a block is collapsed to a single space.

    Pages that are null, empty or have no content yield ''. Long and malformed pages are parsed in full. Duplicate rows
    get identical results. Empty input gives empty output, and result columns replace same-named input columns.
    """
    extract_udf = make_text_udf(
        partial(_extract, classifier),
        "text string, n_blocks bigint, n_content_blocks bigint",
    )
    return with_struct_fields(pages, extract_udf(named(html_column)))


def _label(markup: pa.Array, main_texts: pa.Array) -> list[pa.Array]:
    pages = list(map(flatten, markup.to_pylist()))
    reference_texts = [
        f" {' '.join(text.split())} " for text in main_texts.fill_null("").to_pylist()
    ]
    labels = np.array(
        [
            f" {block.text} " in text
            for blocks, text in zip(pages, reference_texts)
            for block in blocks
        ],
        bool,
    )
    features = dict(zip(FEATURES, extract_features(pages).T))
    return [
        build_struct_lists(
            len(pages),
            row_indices(offsets(list(map(len, pages)))),
            **features,
            is_content=labels,
        )
    ]


def _extract(classifier: Tree, markup: pa.Array) -> list[list]:
    pages = list(map(flatten, markup.to_pylist()))
    block_counts = list(map(len, pages))
    predictions = np.split(
        classifier.predict(extract_features(pages)), offsets(block_counts)[1:-1]
    )
    content = [
        [block.text for block in compress(blocks, is_content)]
        for blocks, is_content in zip(pages, predictions)
    ]
    return [list(map(" ".join, content)), block_counts, list(map(len, content))]
