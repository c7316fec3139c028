"""Windows over token streams: least cost against trying every choice, and texts that come back whole. The texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm import windows

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def padding(length: int, size: int) -> int:
    return 0 if length.bit_count() == 1 else size - length


def least_cost(places, costs, size):
    """The least cost of all ways to cut, the last window also into powers of two."""
    @lru_cache(None)
    def upto(k):
        if k == 0:
            return 0
        best = []
        for i in range(k):
            length = places[k] - places[i]
            if length <= size:
                exact = length.bit_count() == 1 and (length >= windows.SHORTEST)
                best.append(upto(i) + (0 if exact else size - length) + costs[k])
                if k == len(places) - 1 and length < size:
                    best.append(upto(i) + windows.INSIDE_COST * (length.bit_count() - 1))
        return min(best)

    return upto(len(places) - 1)


def test_cuts_cost_least():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.choice([128, 256])
        places = [0]
        for _ in range(rng.randint(1, 25)):
            places.append(places[-1] + rng.choice([1, 3, 16, 32, 64, 65, 100, 128]))
        costs = [0] + [rng.choice([0, 8, 64]) for _ in places[2:]] + [0]
        ends = windows.choose_cuts(np.array(places), np.array(costs), size)
        assert ends[-1] == places[-1] and sorted(set(ends)) == ends
        cost = dict(zip(places, costs))
        paid = sum(padding(b - a, size) for a, b in zip([0, *ends], ends))
        inside = sum(cost.get(e, windows.INSIDE_COST) for e in ends)
        assert all(b - a <= size for a, b in zip([0, *ends], ends))
        least = least_cost(tuple(places), tuple(costs), size)
        # an end piece may happen to end at a cheaper place, or be an unpadded window shorter than those chosen for
        assert paid + inside <= least


def test_words_encoded_apart_have_the_tokens_of_the_whole():
    tokenizer, rng = Tokenizer.from_file(FILE), random.Random(4)
    marks = ["a", "The", "  ", " ", "\n", "\x0b", "\x1c", "\xa0", "é", "e\u0301", " \u0301", "日本", "'s", "...", "Σ", "<|endoftext|>", "<|EndOfText|>", "İ", "K", "x1"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    ids, lengths = windows.token_ids(tokenizer, pa.array(["before", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_every_token_is_packed_once_and_in_order(spark):
    tokenizer, rng = Tokenizer.from_file(FILE), random.Random(5)
    texts = [None, "", " \n", "One.", "Ünï ☃ 😀", "word " * 30_000, "x" * 20_000, "# " * 9_000]
    texts += [" ".join(rng.choice(["alpha", "beta.", "gamma", "delta!"]) for _ in range(rng.randint(1, 900))) for _ in range(150)]
    rows = [(k, t, 0, "s") for k, t in enumerate(texts)] + [(None, "no id", 0, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(2)
    pieces = windows.pack_in_order(df, FILE, end_id=2).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert len(documents) == len(rows)
    for doc_id, text, *_ in rows:
        parts = sorted(documents[doc_id], key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids)}
        assert [p.sequence_id for p in parts] == sorted(p.sequence_id for p in parts)
    padded = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        padded += padding(sum(p.length for p in parts), windows.SIZE)
    assert max(sum(p.length for p in parts) for parts in sequences.values()) <= windows.SIZE
    assert padded <= 0.01 * sum(p.length for p in pieces)


def test_empty_table_gives_no_pieces(spark):
    assert windows.pack_in_order(spark.createDataFrame([], "doc_id long, text string"), FILE, end_id=2).collect() == []
