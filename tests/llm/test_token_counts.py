"""Chunked token counts equal whole encodings. The texts are made up."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from tidemark.llm.token_counts import can_split, count_tokens, token_count

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunks_join_exactly():
    model, rng = SentencePieceProcessor(model_file=MODEL), random.Random(1)
    assert can_split(model)
    for _ in range(300):
        text = "".join(rng.choice(["a", "the", "  ", " ", "\n", "é", "日本", "x1", "▁", "...", "word ", "<s>", "ing"]) for _ in range(rng.randint(0, 300)))
        assert count_tokens(model, text, rng.choice([8, 20, 50]), rng.choice([1, 3, 10])) == len(model.encode(text))


def test_column_counts_any_text(spark):
    model = SentencePieceProcessor(model_file=MODEL)
    texts = [None, "", " ", "two words", "long text " * 20_000, "x" * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", token_count("text", MODEL).alias("n")).collect()
    assert [r.n for r in rows] == [len(model.encode(r.text or "")) for r in rows]
