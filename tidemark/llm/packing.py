"""Pack documents into training sequences of several permitted lengths.

Length is counted in UTF-8 bytes, as byte-level models read them, plus one end
mark per document; documents beyond the longest sequence are cut into pieces.
Pieces are placed from the longest to the shortest, each into the open sequence
that it fills best. If it fits none, a new sequence of the length that costs least
per filled byte is opened: longer ones cost more for attention, and room that the
pieces still to come cannot fill is waste. At the end every sequence shrinks to the
shortest permitted length that holds its content.

Each task packs the documents it reads, batch by batch, so nothing is shuffled and
only the last sequences of a batch can stay part empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192, 16384)
#: The length at which attention costs as much as everything else.
EVEN_COST = 32768
PACKED = "sequence_id long, sequence_length long, place long, doc_id long, piece long, n_bytes long, text string"


def cut(text: bytes, most: int) -> list[bytes]:
    """``text`` in pieces of at most ``most`` bytes that end between characters."""
    pieces, at = [], 0
    while len(text) - at > most:
        end = at + most
        while text[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append(text[at:end])
        at = end
    return [*pieces, text[at:]]


def pack(lengths: np.ndarray, permitted: tuple[int, ...] = SEQUENCE_LENGTHS) -> tuple[np.ndarray, list[int]]:
    """The sequence of each piece, and the length of each sequence."""
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    left = np.append(np.cumsum(falling[::-1])[::-1], 0)
    cost = {c: c + c * c / EVEN_COST for c in permitted}
    room: list[tuple[int, int]] = []
    used: list[int] = []
    placed = np.zeros(len(lengths), np.int64)
    for k, item in enumerate(order):
        size = int(falling[k])
        best = bisect_left(room, (size, -1))
        if best < len(room):
            free, sequence = room.pop(best)
        else:
            def per_byte(c: int) -> float:
                gap = c - size
                coming = left[max(k + 1, int(np.searchsorted(-falling, -gap)))]
                return cost[c] / (c - max(0, gap - int(coming)))

            free, sequence = min((c for c in permitted if c >= size), key=per_byte), len(used)
            used.append(0)
        placed[item] = sequence
        used[sequence] += size
        if free > size:
            insort(room, (free - size, sequence))
    return placed, [min(c for c in permitted if c >= n) for n in used]


def pack_documents(documents: DataFrame, permitted: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """One row per piece: its sequence and place there, doc_id, number of the piece in its document, bytes and text.

    ``documents`` has doc_id and text. A null or empty text takes its end mark
    only; repeated rows are packed each. No content is dropped.
    """
    longest = max(permitted) - 1

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows += [(doc_id, k, piece) for k, piece in enumerate(cut((text or "").encode(), longest))]
            placed, lengths = pack(np.array([len(r[2]) + 1 for r in rows], np.int64), permitted)
            order = np.argsort(placed, kind="stable")
            place = np.arange(len(rows)) - np.searchsorted(placed[order], placed[order])
            doc_ids, pieces, texts = zip(*(rows[k] for k in order), strict=True) if rows else ((), (), ())
            columns = [
                pa.array(placed[order] + first),
                pa.array(np.array(lengths, np.int64)[placed[order]]),
                pa.array(place),
                pa.array(doc_ids, pa.int64()),
                pa.array(pieces, pa.int64()),
                pa.array([len(x) for x in texts], pa.int64()),
                pa.array([x.decode() for x in texts], pa.string()),
            ]
            first += len(lengths)
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PACKED.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(sequences, PACKED)
