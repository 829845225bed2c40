"""Extract the main text of web pages with a decision tree over flat text blocks.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010): a block is
classified by its own and its neighbours' word count and link density. These cannot distinguish a one-line advert
from a one-line paragraph, so the tree also uses features of the enclosing markup. Extraction needs no shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.llm.decision_tree import DecisionTree
from arrbook.llm.html_blocks import split_blocks
from arrbook.llm.html_examples import generate_labelled_pages
from arrbook.llm.html_features import extract_block_features
from arrbook.llm.tasks import map_texts, sizes_to_offsets

MAX_TRAINING_PAGES = 1000

_MAX_TREE_DEPTH = 8
_MIN_LEAF_FRACTION = 0.001


def extract_main_text(
    pages: DataFrame,
    tree: DecisionTree | None = None,
    keep_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_cols``, the main ``text`` of ``html``, ``n_blocks`` and ``n_kept_blocks`` for each page.

    Content blocks are joined in page order with a single space, with character references decoded and whitespace
    collapsed. A null or empty page, or one without main text, yields an empty string. Duplicate rows are
    preserved, and other columns are ignored. The default tree is trained on the built-in labelled pages.
    """
    extract_fn = partial(_extract_batch, tree or default_tree())
    result_df = map_texts(
        pages,
        extract_fn,
        "text string, n_blocks long, n_kept_blocks long",
        keep_cols,
        column="html",
    )
    return result_df.select("row.*", "text", "n_blocks", "n_kept_blocks")


def fit_block_tree(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DecisionTree:
    """Train on at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash. Nulls are skipped.

    A block is labelled as content if its words appear contiguously in the main text.
    """
    pages = labelled_df.select("html", "main_text").dropna()
    return _fit_tree(pages.orderBy(F.xxhash64("html", "main_text")).take(max_pages))


@cache
def default_tree() -> DecisionTree:
    """Return the decision tree trained on the built-in labelled pages."""
    return _fit_tree(generate_labelled_pages())


def _fit_tree(pages: Iterable[tuple[str, str]]) -> DecisionTree:
    features = [extract_block_features([])]
    labels = []
    for page, main_text in pages:
        blocks, padded_text = split_blocks(page), f" {' '.join(main_text.split())} "
        features.append(extract_block_features(blocks))
        labels.extend(f" {block.text} " in padded_text for block in blocks)
    min_leaf = max(2, int(_MIN_LEAF_FRACTION * len(labels)))
    return DecisionTree.fit(
        np.concatenate(features), np.array(labels, bool), _MAX_TREE_DEPTH, min_leaf
    )


def _extract_batch(tree: DecisionTree, pages: pa.Array) -> list:
    page_blocks = [split_blocks(page) for page in pages.to_pylist()]
    n_blocks = np.array([len(blocks) for blocks in page_blocks])
    is_content = tree.predict(
        np.concatenate([extract_block_features(blocks) for blocks in page_blocks])
    )
    page_masks = np.split(is_content, sizes_to_offsets(n_blocks)[1:-1])
    content = [
        [block.text for block in compress(blocks, mask)]
        for blocks, mask in zip(page_blocks, page_masks)
    ]
    return [
        pa.array([" ".join(texts) for texts in content]),
        n_blocks,
        np.array([len(texts) for texts in content]),
    ]
