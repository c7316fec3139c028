"""Exact token counts under a SentencePiece model, for texts of any length.

Short texts are encoded whole. A huge text is encoded in chunks that overlap,
with the offset of every token. Two neighbouring chunks are joined at a stable
boundary: a place inside their overlap where both encodings start a token and
a space follows another character. No piece of the vocabulary continues past
such a place, so no merge crosses it and the tokens on either side are those of
the whole text. If an overlap holds no such place, it is doubled, and after
that the chunk itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CHUNK = 1 << 16
OVERLAP = 1 << 10
SPACES = " ▁"


def can_split(model: SentencePieceProcessor) -> bool:
    """Whether no piece has a space after another character, so that texts may be joined at such places."""
    crossing = re.compile("[^▁]▁")
    return not any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size()))


def _token_starts(model: SentencePieceProcessor, text: str, start: int, end: int) -> list[int]:
    return [start + a for a, _ in model.encode_as_offset_mapping(text[start:end])["offsets"]]


def count_tokens(model: SentencePieceProcessor, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoded about ``chunk`` characters at a time.

    ``model`` must pass ``can_split``.
    """
    total, base, done, width = 0, 0, 0, overlap
    end = min(len(text), chunk)
    starts = _token_starts(model, text, base, end)
    while end < len(text):
        low = max(base, end - width)
        upto = min(len(text), max(low + chunk, end + width))
        following = _token_starts(model, text, low, upto)
        shared = set(starts) & set(following)
        stable = [x for x in shared if max(low, done) < x < end and text[x] in SPACES and text[x - 1] not in SPACES]
        if stable:
            cut = max(stable)
            total += sum(done <= x < cut for x in starts)
            base, done, width = low, cut, overlap
        elif low > base:
            width *= 2
            continue
        starts, end = following, upto
    return total + sum(x >= done for x in starts)


def token_count(text: str | Column, model_file: str) -> Column:
    """The number of tokens of each text under the SentencePiece model in ``model_file``.

    No begin, end or padding tokens are added and nothing is truncated. A null
    or empty text has none. The file is read here and sent to the executors.
    """
    with open(model_file, "rb") as f:
        proto = f.read()

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=proto)
        longest = CHUNK if can_split(model) else None
        for texts in batches:
            out = []
            for text in pc.fill_null(texts, ""):
                text = text.as_py()
                huge = longest is not None and len(text) > longest
                out.append(count_tokens(model, text) if huge else len(model.encode(text)))
            yield pa.array(out, pa.int64())

    return F.arrow_udf(counts, "long")(text)
