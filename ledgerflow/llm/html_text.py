"""Main text of web pages from a tree-structured graphical model.

Every block of a page is either part of the main text (or holds some of it) or
not. What a block looks like speaks for one or the other, and so does its
parent: an article's paragraphs belong together, and so do a menu's items. The
model is a conditional random field over the page's own tree. One pass of
messages from the leaves up and one back down give the exact probability of
each block, both for training and for extraction.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .html_blocks import Block, page_blocks

Weights = dict[str, float]


def block_features(block: Block, parent: Block | None) -> list[str]:
    """What speaks for or against one block."""
    density = block.link_chars / block.chars if block.chars else 0.0
    links = "many" if density > 0.5 else "some" if density > 0.2 else "few"
    if not block.tag:
        size = "long" if block.chars > 100 else "short"
        return ["text", f"{size} text {links} links", f"{size} text", f"text in {parent.tag}"]
    plain = "much" if block.chars - block.link_chars > 200 else "little"
    return ["block", f"<{block.tag}>", f"{links} links", f"{plain} plain text", *(f"named {name}" for name in dict.fromkeys(block.names))]


def edge_features(block: Block) -> list[str]:
    """What decides whether a block is wanted, given that its parent is."""
    return ["child", "child text" if not block.tag else f"child <{block.tag}>"]


def _softplus(x: float) -> float:
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x >= 0 else math.exp(x) / (1 + math.exp(x))


def marginals(parents: list[int], scores: list[float]) -> list[float]:
    """Probability that each block is wanted, by sum-product over the tree.

    ``scores`` are log-odds of a block under a wanted parent. Below an unwanted
    parent nothing is wanted, so a block's message to its parent has one free
    value: how much more its whole subtree weighs if the parent is wanted.
    """
    below = [0.0] * len(parents)
    for i in range(len(parents) - 1, 0, -1):
        below[parents[i]] += _softplus(scores[i] + below[i])
    result = [_sigmoid(scores[0] + below[0])] * len(parents)
    for i in range(1, len(parents)):
        result[i] = result[parents[i]] * _sigmoid(scores[i] + below[i])
    return result


def _page(html: str | None) -> tuple[list[Block], list[int], list[list[str]]]:
    blocks = page_blocks(html)
    features = [
        block_features(b, blocks[b.parent] if b.parent >= 0 else None) + (edge_features(b) if b.parent >= 0 else []) for b in blocks
    ]
    return blocks, [b.parent for b in blocks], features


def labels_of(blocks: list[Block]) -> list[bool]:
    """Wanted blocks of a labelled page, marked by ``data-wanted="yes"`` or ``"no"`` on the outermost element of a part."""
    marked = [False] * len(blocks)
    holds = [False] * len(blocks)
    for i, block in enumerate(blocks):
        marked[i] = block.wanted if block.wanted is not None else i > 0 and marked[block.parent]
    for i in range(len(blocks) - 1, -1, -1):
        holds[i] |= marked[i] and not blocks[i].tag
        if i:
            holds[blocks[i].parent] |= holds[i]
    return holds


def train(labelled_pages: Iterable[str], rounds: int = 150, rate: float = 0.5, decay: float = 0.002) -> Weights:
    """Weights that make the labels of the pages likely, by gradient ascent.

    The gradient of a feature is how often it occurs on wanted blocks less how
    often the model expects it to, both counted where the parent is wanted.
    """
    pages = []
    for html in labelled_pages:
        blocks, parents, features = _page(html)
        pages.append((parents, features, labels_of(blocks)))
    weights: Weights = defaultdict(float)
    squares: Weights = defaultdict(lambda: 1e-3)
    for _ in range(rounds):
        gradient: Weights = defaultdict(float)
        for parents, features, wanted in pages:
            expected = marginals(parents, [sum(weights[f] for f in own) for own in features])
            for own, label, p in zip(features, wanted, expected, strict=True):
                for f in own:
                    gradient[f] += label - p
        for f, g in gradient.items():
            g -= decay * weights[f] * len(pages)
            squares[f] += g * g
            weights[f] += rate * g / math.sqrt(squares[f])
    return dict(weights)


def main_text(html: str | None, weights: Weights) -> str:
    """The wanted blocks of a whole page in page order, with an empty line between them; empty if there are none."""
    blocks, parents, features = _page(html)
    probabilities = marginals(parents, [sum(weights.get(f, 0.0) for f in own) for own in features])
    return "\n\n".join(b.text for b, p in zip(blocks, probabilities, strict=True) if b.text and p >= 0.5)


def text_column(spark: SparkSession, html: Column | str, weights: Weights) -> Column:
    """Main text of every whole page; null and empty pages have an empty one."""
    shared = spark.sparkContext.broadcast(weights)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page, shared.value) for page in pages], dtype=object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(extract, "string")(html)
