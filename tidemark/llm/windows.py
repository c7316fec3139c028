"""Pack documents into training sequences in their order, cut where it hurts least.

The documents of a stretch, each followed by an end token, form one stream of tokens.
Dynamic programming over the places where it may be cut chooses windows with the least padding and
truncation: a cut between documents is free, one between sentences costs a little, one
inside a sentence more. A sequence is padded to the full size, so the best window that
ends at a place starts where the cost so far plus the start is least, among the starts in
reach; a monotone queue has that start at its head. A window as long as a power of two is not
padded, and what a stretch leaves at its end is cut into such windows if that costs less.

Each task packs the documents it reads, a stretch at a time, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Tokens in a full sequence.
SIZE = 4096
#: Costs in tokens of padding: of a cut between sentences, and of one inside a sentence.
SENTENCE_COST = 8
INSIDE_COST = 64
#: The shortest unpadded window before the end of a stretch.
SHORTEST = 64
#: Between places to cut that lie further apart than this, one is added every so many tokens.
SPACING = 256
#: About how many tokens make a stretch, how many bytes of text are searched for different words, and words encoded at once.
STRETCH = 1 << 20
PORTION = 1 << 25
WORDS = 1 << 14
SENTENCE_END = re.compile(r"""[^\w\s]*[.!?][)\]"'.!?]*</w>""")
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` one after the other, and how many each text has.

    White space divides tokens and is none itself, a letter and the punctuation after it are
    never in one token, and the vocabulary has lower case only. So each different word is
    encoded once; those that may hold a special token keep their case.
    """
    words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", r"\1 \2"))
    coded = words.flatten().dictionary_encode()
    lowered = pc.if_else(pc.match_substring(coded.dictionary, "<|"), coded.dictionary, pc.ascii_lower(coded.dictionary)).dictionary_encode()
    different, places = lowered.dictionary, lowered.indices.take(coded.indices)
    sizes, ids = [np.zeros(1, np.int64)], []
    for k in range(0, len(different), WORDS):
        encoded = [e.ids for e in tokenizer.encode_batch_fast(different[k : k + WORDS].to_pylist(), add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
    starts = np.cumsum(np.concatenate(sizes))
    listed = pa.LargeListArray.from_arrays(starts, pa.array(np.concatenate(ids) if ids else np.zeros(0, np.uint32)))
    upto = np.append(0, np.cumsum(np.diff(starts)[places.to_numpy()]))
    return listed.take(places).flatten().to_numpy(), np.diff(upto[words.offsets.to_numpy() - words.offsets[0].as_py()])


def parts(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes add up to about ``most``."""
    upto = np.cumsum(sizes)
    starts = np.unique(np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, most)))
    yield from pairwise([*starts.tolist(), len(sizes)])


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int = SIZE) -> list[int]:
    """Where windows end: some of ``places``, and powers of two after the last of them.

    ``places`` rise from 0 to the stream's length, at most ``size`` apart; ``costs`` are those of a cut there.
    """
    unpadded, length = defaultdict(list), SHORTEST
    while length < size:
        start = np.searchsorted(places, places - length)
        for end in np.flatnonzero(places[start] == places - length):
            unpadded[int(end)].append(int(start[end]))
        length *= 2
    at, cost = places.tolist(), costs.tolist()
    total, came = [0], [0]
    starts: deque[int] = deque()
    reach: deque[int] = deque()  # total + place of each start: rises from head to tail
    for k in range(1, len(at)):
        value = total[k - 1] + at[k - 1]
        while reach and reach[-1] > value:
            reach.pop()
            starts.pop()
        reach.append(value)
        starts.append(k - 1)
        while at[starts[0]] < at[k] - size:
            reach.popleft()
            starts.popleft()
        least, best = reach[0] + size - at[k], starts[0]
        for start in unpadded.get(k, ()):
            if total[start] < least:
                least, best = total[start], start
        total.append(least + cost[k])
        came.append(best)
    last, rest = len(at) - 1, 0
    for k in range(len(at) - 2, -1, -1):
        left = at[-1] - at[k]
        if left >= size:
            break
        if total[k] + INSIDE_COST * (left.bit_count() - 1) < total[-1]:
            total[-1], last, rest = total[k] + INSIDE_COST * (left.bit_count() - 1), k, left
    ends = []
    while last:
        ends.append(at[last])
        last = came[last]
    ends.reverse()
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            ends.append((ends[-1] if ends else 0) + (1 << bit))
    return ends


def window_ends(ids: np.ndarray, documents: np.ndarray, sentence_ends: np.ndarray, size: int = SIZE) -> list[int]:
    """The ends of all windows over a stream ``ids`` whose documents end at ``documents``.

    ``sentence_ends`` says for each id of the vocabulary whether a sentence may end with it.
    """
    sentences = np.flatnonzero(sentence_ends[ids]) + 1
    places = np.union1d(np.append(0, documents), sentences)
    spacing = min(SPACING, size)
    wide = np.flatnonzero(np.diff(places) > spacing)
    inside = [np.arange(places[k] + spacing, places[k + 1], spacing) for k in wide]
    added = np.concatenate(inside) if inside else np.zeros(0, np.int64)
    costs = np.where(np.isin(places, documents), 0, SENTENCE_COST)
    costs = np.concatenate((costs, np.full(len(added), INSIDE_COST)))
    places = np.concatenate((places, added))
    order = np.argsort(places)
    return choose_cuts(places[order], costs[order], size)


def pack_in_order(documents: DataFrame, tokenizer_file: str, end_id: int, size: int = SIZE) -> DataFrame:
    """One row for each piece of a document: where it starts and how long it is, its token ids, and its place in a sequence.

    ``documents`` has doc_id and text; other columns are ignored. ``tokenizer_file`` is read
    here and sent to the executors; special tokens are not added, but ``end_id`` follows every
    document. ``ids`` holds 4 bytes for each id, the lowest first. ``doc_tokens`` is the length of
    the whole document. A null or empty text is its end token alone, and repeated rows are packed each.
    Sequences hold at most ``size`` tokens, a power of two.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives this task one core
        tokenizer = Tokenizer.from_str(vocabulary)
        ends_sentence = np.zeros(max(tokenizer.get_vocab_size(), end_id + 1), bool)
        ends_sentence[[k for word, k in tokenizer.get_vocab().items() if SENTENCE_END.fullmatch(word)]] = True
        sequence = TaskContext.get().partitionId() << 33

        def packed(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
            ends = np.cumsum(lengths)
            windows = np.array(window_ends(ids, ends, ends_sentence, size))
            stops = np.union1d(ends, windows)
            starts = np.append(0, stops[:-1])
            document, window = np.searchsorted(ends, starts, "right"), np.searchsorted(windows, starts, "right")
            columns = [
                doc_ids.take(pa.array(document)),
                pa.array(starts - (ends - lengths)[document]),
                pa.array(stops - starts),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, stops, strict=True)], pa.binary()),
                pa.array(lengths[document]),
                pa.array(window + sequence),
                pa.array(starts - np.append(0, windows)[window]),
            ]
            return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            doc_ids, texts = batch.column(0), pc.fill_null(batch.column(1), "")
            for a, b in parts(pc.binary_length(texts).to_numpy() + 1, PORTION):
                ids, lengths = token_ids(tokenizer, texts[a:b])
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
                lengths = lengths + 1
                upto = np.append(0, np.cumsum(lengths))
                for c, d in parts(lengths, STRETCH):
                    yield packed(doc_ids[a + c : a + d], ids[upto[c] : upto[d]], lengths[c:d])
                    sequence += int(upto[d] - upto[c])  # no fewer than the stretch's sequences

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)
