"""Signature trees: find the pairs of sets that may be similar, without reading the sets.

A set is known by its size and a signature, a bitmap in which every member sets
one bit. A tree node holds the OR of the bitmaps below it and their range of
sizes. Walking two nodes down together, a pair of nodes is dropped as soon as
their bitmaps and sizes rule out the overlap that similar sets must have, or
when all sets below both are known to belong together already.

Two sets are similar when their overlap is at least ``SIMILARITY`` per cent of
their union.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SIMILARITY = 80
LEAF = 16
FANOUT = 8
SEEN = 256


def signature(members: np.ndarray, per_member: int) -> bytes:
    """A bitmap of at least ``per_member`` bits per member and 64 in all; its width is a power of two."""
    width = 1 << max(6, (per_member * len(members) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(members >> np.uint64(20)) & np.uint64(width - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


class Entry(NamedTuple):
    """A set: name, size, group it is known to belong to, bitmap and the bitmap's width."""

    name: int
    size: int
    group: int
    bits: int
    width: int


class Node(NamedTuple):
    least: int
    most: int
    group: int | None
    bits: int
    width: int
    spare: int
    children: list


def entry(name: int, size: int, group: int, bitmap: bytes) -> Entry:
    return Entry(name, size, group, int.from_bytes(bitmap, "little"), 8 * len(bitmap))


def _folded(bits: int, width: int, to: int) -> int:
    """The bitmap of the same set at a smaller width."""
    while width > to:
        width //= 2
        bits = (bits >> width) | (bits & ((1 << width) - 1))
    return bits


def _may_match(a: Entry, b: Entry) -> bool:
    """Whether sizes and bitmaps allow the overlap: a bit only ``a`` has stands for a member that ``b`` lacks."""
    if 100 * min(a.size, b.size) < SIMILARITY * max(a.size, b.size):
        return False
    width = min(a.width, b.width)
    x, y = _folded(a.bits, a.width, width), _folded(b.bits, b.width, width)
    overlap = min(a.size - (x & ~y).bit_count(), b.size - (y & ~x).bit_count())
    return (100 + SIMILARITY) * overlap >= SIMILARITY * (a.size + b.size)


def _parent(children: list) -> Node:
    """A node over entries or nodes; ``spare`` is the most members that share a bit with another member."""
    width = min(c.width for c in children)
    bits = 0
    for c in children:
        bits |= _folded(c.bits, c.width, width)
    groups = {c.group for c in children}
    if isinstance(children[0], Entry):
        sizes = [c.size for c in children]
        spare = max(c.size - _folded(c.bits, c.width, width).bit_count() for c in children)
        return Node(min(sizes), max(sizes), groups.pop() if len(groups) == 1 else None, bits, width, spare, children)
    spare = max(c.spare + (c.width - width) for c in children)
    group = groups.pop() if len(groups) == 1 else None
    return Node(min(c.least for c in children), max(c.most for c in children), group, bits, width, spare, children)


def build(entries: list[Entry]) -> Node:
    """A tree over ``entries``, neighbours in size and bitmap together."""
    level: list = sorted(entries, key=lambda e: (e.size, e.bits))
    level = [_parent(level[k : k + LEAF]) for k in range(0, len(level), LEAF)]
    while len(level) > 1:
        level = [_parent(level[k : k + FANOUT]) for k in range(0, len(level), FANOUT)]
    return level[0]


def most_central(entries: list[Entry]) -> Entry:
    """The entry whose bitmap agrees best with the majority's, among the first ``SEEN`` by name.

    In a group of edited copies that is the original or close to it.
    """
    entries = sorted(entries)[:SEEN]
    width = min(e.width for e in entries)
    raw = b"".join(_folded(e.bits, e.width, width).to_bytes(width // 8, "little") for e in entries)
    bits = np.unpackbits(np.frombuffer(raw, np.uint8).reshape(len(entries), -1), axis=1)
    agreed = (bits == (bits.mean(axis=0) > 0.5)).sum(axis=1)
    return entries[int(agreed.argmax())]


def _nodes_may_match(a: Node, b: Node) -> bool:
    if a.group is not None and a.group == b.group:
        return False
    if 100 * a.most < SIMILARITY * b.least or 100 * b.most < SIMILARITY * a.least:
        return False
    width = min(a.width, b.width)
    if width < max(a.width, b.width):
        return True
    overlap = (a.bits & b.bits).bit_count() + min(a.spare, b.spare)
    return (100 + SIMILARITY) * overlap >= SIMILARITY * (a.least + b.least)


def similar_candidates(a: Node, b: Node) -> Iterator[tuple[int, int]]:
    """Names of pairs, one from below each tree, of different groups and not ruled out; each pair once if a is b."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if not _nodes_may_match(a, b):
            continue
        if isinstance(a.children[0], Entry) and isinstance(b.children[0], Entry):
            for i, x in enumerate(a.children):
                for y in a.children[i + 1 :] if a is b else b.children:
                    if x.group != y.group and _may_match(x, y):
                        yield x.name, y.name
        elif a is b:
            stack += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif isinstance(a.children[0], Entry) or (not isinstance(b.children[0], Entry) and b.most - b.least > a.most - a.least):
            stack += [(a, y) for y in b.children]
        else:
            stack += [(x, b) for x in a.children]
