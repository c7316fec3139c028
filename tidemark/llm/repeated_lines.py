"""Delete passages that repeat an earlier one, line by line.

A passage is a run of whole lines with at least ``PASSAGE_WORDS`` words. A line goes
if it stands in a passage that an earlier place has too. Texts are compared by winnowing:
every shortest passage is a window over the hashes of its lines, and the least of them is a
fingerprint of the text. Two texts with a common passage have a common fingerprint, and
there are far fewer of them than lines.

A fingerprint that only one text has is done with. The others are joined by position: a fingerprint and
the passages around it that it stands for, with the first place that has both. From there the match extends
both ways, to the ends of each passage, and matches that touch make up the repeated run. Any passage holds a
shortest one around each of its lines: the one that starts there, the one that ends there, or one that starts
before it. So the first place shares a whole passage, and the work grows with the number of lines, not with pairs of copies.
"""

from __future__ import annotations

from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.functions.bounded import small_side
from tidemark.llm.words import once_per_row
from tidemark.session import cut_lineage

PASSAGE_WORDS = 50
#: Tasks that share the places of one very common passage when the table of passages is too large to broadcast.
SPREAD = 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_lines(text: str) -> list[tuple[int, int, int]]:
    """(position, hash, number of words) of each line with a word; white space at its ends and its width do not matter."""
    found = ((at, line.split()) for at, line in enumerate(text.split("\n")))
    return [(at, _signed(xxh3_64_intdigest(" ".join(words))), len(words)) for at, words in found if words]


def shortest_passages(words: list[int]) -> list[tuple[int, int]]:
    """First and last line of the shortest passage that starts, and of the shortest that ends, with each line; ``words`` counts those of the lines."""
    total = list(accumulate(words, initial=0))
    found = set()
    end = 0
    for k in range(len(words)):
        while end < len(words) and total[end] - total[k] < PASSAGE_WORDS:
            end += 1
        if total[end] - total[k] < PASSAGE_WORDS:
            break
        found.add((k, end - 1))
    start = 0
    for k in range(len(words)):
        while total[k + 1] - total[start + 1] >= PASSAGE_WORDS:
            start += 1
        if total[k + 1] - total[start] >= PASSAGE_WORDS:
            found.add((start, k))
    return sorted(found)


def text_passages(text: str) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """The different shortest passages of a text and the lines of those that it had before.

    A passage is its fingerprint, its hash, and the positions of its first and last line.
    """
    lines = text_lines(text)
    hashes = array("q", [x[1] for x in lines])
    content = memoryview(hashes).cast("B")
    first: dict[int, tuple[int, int, int, int]] = {}
    again: set[int] = set()
    done = 0
    for start, end in shortest_passages([x[2] for x in lines]):
        passage = _signed(xxh3_64_intdigest(content[8 * start : 8 * end + 8]))
        if passage in first:
            again.update(lines[k][0] for k in range(max(start, done), end + 1))
            done = max(done, end + 1)
        else:
            first[passage] = min(hashes[start : end + 1]), passage, lines[start][0], lines[end][0]
    return list(first.values()), sorted(again)


PASSAGES = ["fingerprint", "passage", "start", "end"]


def _described(documents: DataFrame) -> DataFrame:
    """Per row with a text: doc_id, key (hash of the text), its passages as four arrays, and ``again``, the lines that repeat earlier ones of the text."""
    def describe(texts: pa.Array) -> pa.Array:
        columns, ends = [array(kind) for kind in "qqiii"], [array("i", [0]), array("i", [0])]
        for text in texts:  # flat numbers take far less memory than a batch of lists
            passages, again = text_passages(text.as_py())
            for column, values in zip(columns, zip(*passages), strict=False):
                column.extend(values)
            columns[-1].extend(again)
            ends[0].append(len(columns[0]))
            ends[1].append(len(columns[-1]))
        offsets = [pa.array(np.array(ends[k])) for k in (0, 0, 0, 0, 1)]
        lists = [pa.ListArray.from_arrays(at, pa.array(np.array(column))) for at, column in zip(offsets, columns, strict=True)]
        return pa.StructArray.from_arrays(lists, [*PASSAGES, "again"])

    kind = "struct<fingerprint: array<long>, passage: array<long>, start: array<int>, end: array<int>, again: array<int>>"
    described = once_per_row(describe, kind)("text")
    return documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("key"), described.alias("d")).select("doc_id", "key", "d.*")


def _joined(places: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """``places`` with the row of ``found`` that has their keys; a key that very many places have is spread over ``SPREAD`` tasks."""
    broadcast = small_side(found)
    if broadcast is not found:
        return places.join(broadcast, keys)
    spread = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return places.withColumn("salt", F.pmod(F.xxhash64("owner"), F.lit(SPREAD)).cast("int")).join(spread, [*keys, "salt"]).drop("salt")


def repeated_runs(documents: DataFrame) -> DataFrame:
    """The lines to delete: (doc_id, key, dropped), with the hash of the text and the positions of its lines, from 0.

    Texts are ordered by doc_id (null last) and hash of the text. Repeated rows are one document.
    """
    rows = cut_lineage(_described(documents).where("size(passage) > 0"))
    owner = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key").alias("owner")
    fingerprints = rows.select(F.explode(F.array_distinct("fingerprint")).alias("fingerprint")).groupBy("fingerprint").count()
    shared = cut_lineage(fingerprints.where("count > 1").select("fingerprint"))
    places = rows.select(owner, F.explode(F.arrays_zip(*PASSAGES)).alias("p")).select("owner", "p.*")
    places = cut_lineage(_joined(places, shared, ["fingerprint"]))
    first = places.groupBy("fingerprint", "passage").agg(F.min("owner").alias("first"), F.count("*").alias("n"))
    later = _joined(places, cut_lineage(first.where("n > 1").drop("n")), ["fingerprint", "passage"]).where(F.col("owner") > F.col("first"))
    runs = later.select("owner.doc_id", "owner.key", F.sequence("start", "end").alias("dropped"))
    runs = runs.unionByName(rows.where("size(again) > 0").select("doc_id", "key", F.col("again").alias("dropped")))
    return runs.groupBy("doc_id", "key").agg(F.array_distinct(F.flatten(F.collect_set("dropped"))).alias("dropped"))


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at the positions in ``dropped``; null texts stay."""
    kept = []
    for text, places in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        gone = set(places or ())
        kept.append(None if text is None else "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone))
    return pa.array(kept, pa.string())


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents``, all columns, with later copies of repeated passages cut out of ``text``.

    A document of which no words are left goes; one that had none stays as it is.
    """
    dropped = small_side(cut_lineage(repeated_runs(documents).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "dropped")))
    rows = documents.select(F.struct("*").alias("row"))
    rows = rows.join(dropped, (F.xxhash64("row.text") == F.col("_key")) & F.col("row.doc_id").eqNullSafe(F.col("_id")), "left")
    rows = rows.withColumn("cut", once_per_row(_without_lines, "string")(F.when(F.col("dropped").isNotNull(), F.col("row.text")), "dropped"))
    rows = rows.where(F.col("dropped").isNull() | F.col("cut").rlike(r"[^\x20\t\r\n\f\x0B]"))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.col("cut"))
    return rows.select(*(text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))
