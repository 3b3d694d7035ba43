"""Extract the main text of web pages with a gradient-boosted DOM node classifier.

The model predicts the log-odds that each element and text run contains main text. The predictions
are then decoded jointly, so that no node is kept inside a dropped element. Each page is parsed,
scored and decoded in the task that reads it, so no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tallyhouse.llm.batches import map_texts, slice_by_bytes, sanitize_text
from tallyhouse.llm.extraction.boosting import BoostedTrees, fit_trees
from tallyhouse.llm.extraction.features import compute_node_features
from tallyhouse.llm.extraction.layouts import composed_page
from tallyhouse.llm.extraction.tree import Forest, parse_pages


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the page's main text to every row, including duplicates.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. The HTML may be malformed and of any
    length or depth. The text is empty if the page is null, is empty or has no article.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(extract_page_texts(html_batch.to_pylist(), model), pa.string())

    return pages_df.withColumn("text", map_texts(extract_batch, html_col, "string"))


def fit_extractor(
    train_df: DataFrame,
    max_nodes: int = 150_000,
    html_col: str = "html",
    text_col: str = "text",
) -> BoostedTrees:
    """Train the node classifier on pages labelled with their main text, one block per line.

    Features are computed on executors. At most `max_nodes` distinct nodes are sampled by hash and
    collected to the driver for training. Nulls count as empty, and an empty DataFrame is rejected.
    """
    df = train_df.select(
        sanitize_text(html_col).alias("html"), sanitize_text(text_col).alias("text")
    )
    nodes_df = df.mapInArrow(
        _extract_labelled_nodes, "features binary, label boolean"
    ).distinct()
    sample = nodes_df.orderBy(xxhash64("features", "label")).limit(max_nodes).toArrow()
    if not sample.num_rows:
        raise ValueError("There are no labelled pages to learn from")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return fit_trees(
        features.reshape(sample.num_rows, -1).T.copy(), sample["label"].to_numpy()
    )


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 2000) -> DataFrame:
    """Generate ``html`` and ``text`` training pages in common layouts, for when no labels exist."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = map(composed_page, batch["id"].to_pylist())
            yield pa.record_batch(
                [pa.array(column) for column in zip(*pages)], ["html", "text"]
            )

    return spark.range(num_pages).mapInArrow(
        generate_batches, "html string, text string"
    )


def extract_page_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each HTML page."""
    forest = parse_pages(pages)
    keep_mask = select_content_nodes(
        forest.parents.tolist(), model.log_odds(compute_node_features(forest)).tolist()
    )
    texts = [text if keep else "" for text, keep in zip(forest.texts, keep_mask)]
    page_ranges = pairwise([*forest.roots.tolist(), len(texts)])
    return ["\n".join(filter(None, texts[start:end])) for start, end in page_ranges]


def select_content_nodes(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the most likely keep mask that includes all roots and every kept node's parent.

    A bottom-up pass scores each node as its own log-odds plus its children's positive scores.
    A top-down pass then keeps each node whose score is positive and whose parent is kept.
    """
    scores = list(log_odds)
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    keep_mask = []
    for node, parent in enumerate(parents):
        keep_mask.append(parent == node or keep_mask[parent] and scores[node] > 0)
    return keep_mask


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["html"]):
            forest = parse_pages(batch["html"][chunk].to_pylist())
            features = [column.tobytes() for column in compute_node_features(forest).T]
            labels = _contains_main_text(forest, batch["text"][chunk].to_pylist())
            yield pa.record_batch(
                [pa.array(features), pa.array(labels)], ["features", "label"]
            )


def _contains_main_text(forest: Forest, articles: list[str]) -> np.ndarray:
    is_main = []
    for root, article in zip(forest.roots, articles):
        blocks = {" ".join(line.split()) for line in article.split("\n")} - {""}
        is_main += [text in blocks for text in forest.texts[root : forest.ends[root]]]
    prefix_sums = np.append(0, np.cumsum(is_main))
    return prefix_sums[forest.ends] > prefix_sums[:-1]
