"""Tests for main content extraction from HTML. The pages defined here are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from ackledger.llm.pages.dom import parse_pages
from ackledger.llm.pages.extraction import (
    load_bundled_model,
    select_content_nodes,
    extract_main_text,
    fit_extractor,
)
from ackledger.llm.pages.features import node_features, text_lengths
from ackledger.llm.pages.layouts import annotated_page
from ackledger.llm.queries import page_texts
from tests.llm.corpus import prose
from tests.support import collect_multiset, frame, collect_tuples

FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 20)
MENU = "<ul>" + '<li><a href="/x">Home</a>' * 5 + "</ul>"
ARTICLE = f"<h1>Fish &amp; chips</h1><p>\n {FIRST}\t<b>caf&#233;</b>s<p>{SECOND}</p>"
TEXT = f"Fish & chips\n{FIRST} cafés\n{SECOND}"

PAGES = {
    f"<nav>{MENU}</nav><article>{ARTICLE}<script>'</p>'</script></article><footer>{OTHER}</footer>": TEXT,
    f"<div id=menu>{MENU}</div><div class='post'>{ARTICLE}</div><div id=comments><p>{OTHER * 9}</p></div>": TEXT,
    f"<div class=cookie-notice>{OTHER}</div><main>{ARTICLE}<div class=ad>{OTHER}</div></main><aside>{OTHER}": TEXT,
    f"<div>{MENU}</div><div>{ARTICLE}</div><form><label>Name</label><input></form><!-- <p>cut": TEXT,
    f"<table><tr><td><a href=/>Home</a><br><a href=/news>News</a></td><td>{ARTICLE}</td></tr></table>": TEXT,
    f"<article>{ARTICLE}<div class=banner>{OTHER}</div></article><ins class=adsbygoogle>{OTHER}</ins>": TEXT,
    "<article>" + f"<p>{FIRST}" * 3000: "\n".join([FIRST] * 3000),
    "<div>" * 5000 + f"<article>{ARTICLE}": TEXT,
    "<style>p {}</style>": "",
    "": "",
    None: "",
}


def accuracy(model, seeds: range) -> float:
    """Return the fraction of characters in the generated pages correctly classified as content or boilerplate."""
    forest = parse_pages(map(annotated_page, seeds))
    is_main = forest.has("marked main")[
        forest.nearest(forest.has("marked main", "marked other"))
    ]
    predicted = select_content_nodes(forest, model.log_odds(node_features(forest)))
    return np.average(predicted == is_main, weights=text_lengths(forest))


def test_extracts_main_text_from_valid_malformed_and_empty_pages(spark):
    pages_df = frame(
        spark,
        [(page, "replaced", None) for page in PAGES] * 2,
        "html string, text string, url string",
    )
    assert collect_multiset(
        extract_main_text(pages_df).select("html", "text")
    ) == dict.fromkeys(PAGES.items(), 2)


def test_bundled_model_accuracy_on_held_out_layouts():
    assert accuracy(load_bundled_model(), range(10**6, 10**6 + 300)) >= 0.98


def test_fits_extractor_on_annotated_pages(spark):
    pages_df = frame(
        spark, [(annotated_page(seed),) for seed in range(200)], "html string"
    )
    assert accuracy(fit_extractor(pages_df, trees=20), range(1000, 1100)) >= 0.95


@pytest.mark.parametrize("seed", range(20))
def test_node_selection_maximizes_log_odds_under_parent_constraint(seed):
    forest = parse_pages(["<div><p>a<b>b</b></p><p>c</p></div>d"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.parent))
    masks = map(np.array, product([False, True], repeat=len(log_odds)))
    best_mask = max(
        (mask for mask in masks if (mask <= mask[forest.parent]).all()),
        key=lambda mask: log_odds @ mask,
    )
    assert select_content_nodes(forest, log_odds).tolist() == best_mask.tolist()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = Counter()
    for page_id, page in collect_tuples(
        pq.read_table(f"{sample_dir}/pages.parquet", columns=["page_id", "html"])
    ):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            page.partition("<article>")[2].partition("</article>")[0],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page_id, "\n".join(filter(None, lines))] += 1
    assert (
        collect_multiset(page_texts(spark, sample_dir).select("page_id", "text"))
        == expected
    )
