"""Extract the main text of web pages by scoring every DOM node and rendering the best consistent set of nodes."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from ackledger.llm.arrays import slice_by_bytes, is_run_start
from ackledger.llm.pages.boosting import BoostedTrees, fit_trees
from ackledger.llm.pages.dom import Forest, parse_pages
from ackledger.llm.pages.features import node_features

BUNDLED_MODEL = "node_trees.jsonl"

_SLICE_BYTES = 2 * 1024 * 1024


def load_bundled_model() -> BoostedTrees:
    """Load the model trained on synthetic pages by ``python -m ackledger.llm.pages.layouts``."""
    return BoostedTrees.from_lines(
        (files(__package__) / BUNDLED_MODEL).read_text(encoding="utf-8")
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add or replace the ``text`` column with the main content of the full-page ``html``, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines. A ``br`` also ends a block. Null, empty and textless pages produce an empty string, and malformed or
    truncated markup is parsed on a best-effort basis. No shuffle is needed, duplicate rows are preserved, and empty
    input produces empty output.
    """
    model = model or load_bundled_model()

    @arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        text_chunks = (
            _render_text(
                forest,
                select_content_nodes(forest, model.log_odds(node_features(forest))),
            )
            for forest in _parse_in_batches(html)
        )
        return pa.chunked_array(text_chunks, pa.string()).combine_chunks()

    return pages.withColumn("text", extract_text("html"))


def fit_extractor(
    pages: DataFrame, trees: int = 150, max_nodes: int = 400_000
) -> BoostedTrees:
    """Train on pages whose ``html`` labels the article ``data-main="yes"`` and nested boilerplate ``data-main="no"``.

    A node is a positive example if it contains any main text. At most ``max_nodes`` examples, sampled by hash, are
    collected to the driver.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest in (
            forest for batch in batches for forest in _parse_in_batches(batch["html"])
        ):
            is_main = forest.has("marked main")[
                forest.nearest(forest.has("marked main", "marked other"))
            ]
            columns = [
                forest.subtree_sum(is_main & forest.has("text")) > 0,
                *node_features(forest).values(),
            ]
            rows = np.stack(columns, axis=1, dtype=np.uint8)[_contains_text(forest)]
            yield pa.record_batch(
                [pa.array(map(bytes, rows), pa.binary())], ["example"]
            )

    examples = (
        pages.select("html").mapInArrow(build_examples, "example binary").distinct()
    )
    sample = (
        examples.orderBy(xxhash64("example"))
        .limit(max_nodes)
        .toArrow()["example"]
        .to_pylist()
    )
    feature_names = list(node_features(parse_pages([""])))
    labels, *columns = (
        np.frombuffer(b"".join(sample), np.uint8)
        .reshape(-1, 1 + len(feature_names))
        .T.copy()
    )
    return fit_trees(dict(zip(feature_names, columns)), labels, trees)


def select_content_nodes(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely content mask in which a node is selected only if all its ancestors are.

    Bottom-up, a node's score is its own log-odds plus its children's positive scores. Top-down, a node is selected if
    its score is positive and its parent is selected.
    """
    scores = np.where(_contains_text(forest), log_odds, -np.inf)
    by_depth = np.argsort(-forest.depth)
    for level in np.split(
        by_depth, np.flatnonzero(is_run_start(forest.depth[by_depth]))
    )[1:-1]:
        np.add.at(scores, forest.parent[level], np.maximum(scores[level], 0))
    return scores[forest.nearest(scores <= 0)] > 0


def _contains_text(forest: Forest) -> np.ndarray:
    return forest.subtree_sum(forest.has("text")) > 0


def _parse_in_batches(pages: pa.Array) -> Iterator[Forest]:
    for batch_slice in slice_by_bytes(pages, _SLICE_BYTES):
        yield parse_pages(
            pages[batch_slice].fill_null("").to_numpy(zero_copy_only=False)
        )


def _render_text(forest: Forest, content_mask: np.ndarray) -> pa.Array:
    text_nodes = np.flatnonzero(forest.has("text"))
    page_idx = (np.searchsorted(forest.roots, text_nodes, "right") - 1).tolist()
    lines = [[] for _ in forest.roots]
    for _, group in groupby(
        np.flatnonzero(content_mask[text_nodes]).tolist(), forest.blocks.__getitem__
    ):
        text_idx = list(group)
        lines[page_idx[text_idx[0]]].append(
            " ".join("".join(map(forest.texts.__getitem__, text_idx)).split())
        )
    return pa.array(map("\n".join, lines), pa.string())
