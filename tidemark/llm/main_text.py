"""The main text of web pages, by belief propagation over the tree of elements.

Every element is content or not. Parent and child prefer the same state, and
by an amount that depends on the child's tag, and an element's names, links and amount
of text are evidence for its own. Both are counted on labelled pages. One pass up and one pass down the tree (sum-product
messages) give each element's exact probability of being content, given the
whole page; text in elements above one half is the article.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.labelled_pages import labelled_pages
from tidemark.llm.page_tree import HIDDEN, Node, names, read_page

#: Elements whose tag says little, so that their links and amount of text count.
PLAIN = frozenset("div section ul ol p".split())


class PageModel(NamedTuple):
    """Log potentials. evidence[feature] favours content when positive; links[tag][parent's state][own state], with
    an entry "" for tags never seen."""

    evidence: dict[str, float]
    links: dict[str, tuple[tuple[float, float], tuple[float, float]]]


def _features(nodes: list[Node], pieces: list[tuple[int, str]]) -> list[list[str]]:
    """What is seen of each element: names, and share of links and amount of text in its subtree."""
    own, linked = [0] * len(nodes), [0] * len(nodes)
    for k, text in pieces:
        own[k] += len(text.strip())
    inside = [False] * len(nodes)
    for k, node in enumerate(nodes):
        inside[k] = node.tag == "a" or (node.parent >= 0 and inside[node.parent])
        linked[k] = own[k] if inside[k] else 0
    for k in range(len(nodes) - 1, 0, -1):
        own[nodes[k].parent] += own[k]
        linked[nodes[k].parent] += linked[k]
    out = []
    for k, node in enumerate(nodes):
        found = [f"name {x}" for x in set(names(node))]
        if node.tag in PLAIN:
            share = linked[k] / own[k] if own[k] else 0
            found.append(f"{node.tag} links {'most' if share > 0.6 else 'some' if share > 0.25 else 'few'}")
            if node.tag != "p":
                found.append(f"{node.tag} text {min(4, int(math.log10(own[k] + 1) * 1.5))}")
        out.append(found)
    return out


def fit_page_model(pages: Iterable[str]) -> PageModel:
    """Count potentials on pages whose content elements carry the attribute ``data-main``.

    The root counts as content, so a page without any structure is all article.
    """
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    total = [1.0, 1.0]
    pairs: defaultdict = defaultdict(lambda: [[1.5, 0.5], [0.5, 0.5]])
    for page in pages:
        nodes, pieces = read_page(page)
        state = [1, *(int("data-main" in node.attributes) for node in nodes[1:])]
        for k, found in enumerate(_features(nodes, pieces)):
            seen[state[k]].update(found)
            total[state[k]] += 1
            if k:
                for tag in (nodes[k].tag, ""):
                    pairs[tag][state[nodes[k].parent]][state[k]] += 1
    evidence = {
        x: max(-4.0, min(4.0, math.log((seen[1][x] + 0.5) / total[1]) - math.log((seen[0][x] + 0.5) / total[0])))
        for x in seen[0] | seen[1]
    }
    links = {tag: tuple(tuple(math.log(x / sum(row)) for x in row) for row in rows) for tag, rows in pairs.items()}
    return PageModel(evidence, links)


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def content_probabilities(model: PageModel, nodes: list[Node], pieces: list[tuple[int, str]]) -> list[float]:
    """The marginal probability of being content, for each element."""
    links = [model.links.get(node.tag, model.links[""]) for node in nodes]
    up = [[0.0, sum(model.evidence.get(x, 0.0) for x in found)] for found in _features(nodes, pieces)]
    up[0][1] += 1.0  # text outside any element is content
    message = [(0.0, 0.0)] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):  # children come after their parents
        (a, b), (away, toward) = up[k], links[k]
        message[k] = _log_add(away[0] + a, away[1] + b), _log_add(toward[0] + a, toward[1] + b)
        above = up[nodes[k].parent]
        above[0] += message[k][0]
        above[1] += message[k][1]
    belief = [tuple(x) for x in up]
    for k in range(1, len(nodes)):
        (a, b), (away, toward) = belief[nodes[k].parent], links[k]
        a, b = a - message[k][0], b - message[k][1]
        belief[k] = up[k][0] + _log_add(a + away[0], b + toward[0]), up[k][1] + _log_add(a + away[1], b + toward[1])
    return [1 / (1 + math.exp(max(-700.0, min(700.0, a - b)))) for a, b in belief]


def extract_text(model: PageModel, markup: str | None) -> str:
    """The blocks of the article, one per line; white space inside a block is one space."""
    nodes, pieces = read_page(markup or "")
    probability = content_probabilities(model, nodes, pieces)
    hidden = [False] * len(nodes)
    for k, node in enumerate(nodes):
        hidden[k] = node.tag in HIDDEN or (node.parent >= 0 and hidden[node.parent])
    blocks, block = [], []
    for k, text in [*pieces, (0, "\n")]:
        if text == "\n":
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif not hidden[k] and probability[k] > 0.5:
            block.append(text)
    return "\n".join(blocks)


def main_text(markup: str | Column, model: PageModel | None = None) -> Column:
    """The article of each page; empty for a null or empty page, or one without any.

    Without a ``model`` one is fitted to ``labelled_pages``.
    """
    fitted = model or fit_page_model(labelled_pages())

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([extract_text(fitted, x.as_py()) for x in pages], pa.string())

    return F.arrow_udf(texts, "string")(markup)
