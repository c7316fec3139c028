"""A web page as a small tree of elements with their own text, read in one pass over its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:[\"'][^>]*)?(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([\w:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
#: Elements that never hold text of the page's body.
HIDDEN = frozenset("head script style title noscript template iframe svg math object canvas select button textarea".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: A start tag that ends open elements, which they are, and the elements it does not look beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
CLOSES |= {"tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Node(NamedTuple):
    parent: int
    tag: str
    attributes: str


def read_page(markup: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its pieces of text in page order.

    A piece is (element, text) with character references decoded; (element,
    "\\n") marks the edge of a block. Unclosed and misnested tags are repaired
    much as browsers do: a block ends an open paragraph, and an end tag closes
    everything opened after its start tag. A tag with a quote that never ends stops at its next ``>``.
    """
    nodes, pieces, stack = [Node(-1, "html", "")], [], [0]
    opened: Counter[str] = Counter()  # spares looking for tags that are not open
    at, end = 0, len(markup)

    def text(upto: int) -> None:
        if upto > at:
            pieces.append((stack[-1], html.unescape(markup[at:upto])))

    def close(depth: int) -> None:
        if any(nodes[k].tag in BLOCKS for k in stack[depth:]):
            pieces.append((stack[-1], "\n"))
        opened.subtract(nodes[k].tag for k in stack[depth:])
        del stack[depth:]

    while at < end:
        found = TOKEN.search(markup, at)
        if not found:
            text(end)
            break
        text(found.start())
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if not opened[tag]:
                continue
            depth = next((d for d in range(len(stack) - 1, 0, -1) if nodes[stack[d]].tag == tag), None)
            if depth:
                close(depth)
            continue
        if tag in BLOCKS and opened["p"]:
            paragraph = next((d for d in range(len(stack) - 1, 0, -1) if nodes[stack[d]].tag == "p"), None)
            if paragraph:
                close(paragraph)
        if tag in CLOSES:
            ended, beyond = CLOSES[tag]
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag in beyond:
                    break
                if nodes[stack[depth]].tag in ended:
                    close(depth)
                    break
        if tag == "br" or tag in ("td", "th"):
            pieces.append((stack[-1], " "))
        elif tag in BLOCKS:
            pieces.append((stack[-1], "\n"))
        if tag in VOID:
            continue
        nodes.append(Node(stack[-1], tag, found[3]))
        if tag in RAW:
            stop = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(markup, at)
            at = stop.end() if stop else end
        elif not found[3].endswith("/") or tag in BLOCKS:
            stack.append(len(nodes) - 1)
            opened[tag] += 1
    return nodes, pieces


def names(node: Node) -> list[str]:
    """Words of an element's class, id and role, lower case."""
    found = (m for m in ATTRIBUTE.finditer(node.attributes) if m[1].lower() in ("class", "id", "role"))
    values = re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(m[2] or m[3] or m[4] or "" for m in found))
    return [w for w in re.split(r"[^a-z]+", values.lower()) if w]
