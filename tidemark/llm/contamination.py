"""Find benchmark passages in training texts with a positional inverted index.

Every run of ``WINDOW`` words of a benchmark item is looked for (an item with
fewer words is one run), also reworded: with up to one word in ``WORDS_PER_CHANGE``
replaced, added or removed. A run is cut into one part more than that, so a
change in each of the others leaves one part whole. The index holds, for the words that
start a part, the texts and places where they stand together. A place says where the run
would start, and there it is compared word by word: all of them for an exact match,
and for a reworded one those that stand within ``SLOP`` words of their place. All of it
is Spark expressions; words are runs of a-z (A-Z folded), 0-9 and all characters outside ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import BROADCAST_ROWS, small_side
from tidemark.session import cut_lineage

WINDOW = 10
#: A reworded run may have one change for so many of its words.
WORDS_PER_CHANGE = 5
#: Most words of one entry of the index.
TERM_WORDS = 3
#: Most places by which the words of a reworded run may be out of step.
SLOP = 3
#: What stands between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """The words of a text, in order; none for a null text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(folded, BETWEEN), "")


def benchmark_runs(benchmark: DataFrame) -> DataFrame:
    """The runs to look for: (item_id as a string, phrase, run), where ``run`` holds the words of ``phrase``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - WINDOW + 1))
    runs = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, WINDOW))).alias("run"))
    return runs.select("item_id", F.array_join("run", " ").alias("phrase"), "run").distinct()


def _length(phrase: Column) -> Column:
    return F.size(F.split(phrase, " "))


def _changes(length: Column) -> Column:
    return F.floor(length / WORDS_PER_CHANGE).cast("int")


def part_terms(runs: DataFrame) -> DataFrame:
    """The first words of each part of each phrase: (term, size, phrase, place in the phrase), where ``term`` is the hash of ``size`` words."""
    parts = _changes(F.size("run")) + 1
    places = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.floor(k * F.size("run") / parts).cast("int"))
    size = F.least(F.lit(TERM_WORDS), F.floor(F.size("run") / parts)).cast("int")
    terms = runs.select("phrase", "run").distinct().select("phrase", "run", size.alias("size"), F.explode(places).alias("place"))
    hashes = [F.when(F.col("size") == n, _term("run", F.col("place"), n)) for n in range(1, TERM_WORDS + 1)]
    return terms.select(F.coalesce(*hashes).alias("term"), "size", "phrase", "place")


def _term(words: str, place: Column, size: int) -> Column:
    """Hash of the ``size`` words from ``place`` on."""
    return F.xxhash64(F.lit(size), *(F.get(F.col(words), place + k) for k in range(size)))


def _postings(texts: DataFrame, size: int) -> DataFrame:
    """``_term`` at every place of ``w``: (key, at, term); no row if there are fewer words."""
    # one row per place, then a hash of columns: Spark compiles that, but interprets functions on array elements
    group = F.arrays_zip(*(F.slice("w", k + 1, F.greatest(F.lit(0), F.size("w") - size + 1)).alias(f"w{k}") for k in range(size)))
    rows = texts.select("key", F.posexplode(group).alias("at", "group"))
    return rows.select("key", "at", F.xxhash64(F.lit(size), *(F.col(f"group.w{k}") for k in range(size))).alias("term"))


def phrase_starts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Where phrases may stand, exact or reworded: (key, phrase, start). ``texts`` has ``key`` and ``w``, the words."""
    sizes = sorted(r["size"] for r in terms.select("size").distinct().collect())
    index = small_side(terms.select("term", "phrase", "place"))
    listed = small_side(cut_lineage(terms.select("term").distinct()), 10 * BROADCAST_ROWS)
    found = None
    for n in sizes:
        postings = _postings(texts, n).join(listed, "term", "left_semi")
        found = postings if found is None else found.unionByName(postings)
    if found is None:
        return terms.select(F.lit(0).cast("long").alias("key"), "phrase", F.col("place").alias("start"))
    return found.join(index, "term").select("key", "phrase", (F.col("at") - F.col("place")).alias("start"))


def _in_place(words: str, phrase: Column, start: Column) -> Column:
    """How many words of ``phrase`` stand within ``SLOP`` words of their place if it starts at ``start``."""
    def near(word: Column, k: Column) -> Column:
        low = F.greatest(F.lit(1), start + k + 1 - SLOP)
        return F.array_contains(F.slice(words, low, F.greatest(F.lit(0), start + k + 2 + SLOP - low)), word)

    return F.size(F.filter(F.split(phrase, " "), near))


def _covered(found: Column) -> Column:
    """The number of words inside any of ``found`` (start, length), sorted by start."""
    def add(done: Column, x: Column) -> Column:
        end = x["start"] + x["length"]
        return F.struct((done["n"] + F.greatest(F.lit(0), end - F.greatest(x["start"], done["end"]))).alias("n"), F.greatest(done["end"], end).alias("end"))

    return F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add)["n"].cast("long")


def exact_hits(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The distinct texts with one of ``terms``: ``key`` (hash of the text), its words ``w``, the ``starts`` where a phrase may
    stand, and ``hits`` (start, length, phrase), those where it stands word for word."""
    texts = documents.select(F.xxhash64("text").alias("key"), words("text").alias("w"))
    starts = phrase_starts(texts, cut_lineage(terms))
    wanted = cut_lineage(starts.groupBy("key").agg(F.collect_set(F.struct("start", "phrase")).alias("starts")))
    whole = documents.select(F.xxhash64("text").alias("key"), "text").join(small_side(wanted), "key").dropDuplicates(["key"])
    whole = whole.select("key", words("text").alias("w"), F.array_sort("starts").alias("starts"))
    same = F.filter("starts", lambda h: (h["start"] >= 0) & (F.array_join(F.slice("w", F.greatest(F.lit(0), h["start"]) + 1, _length(h["phrase"])), " ") == h["phrase"]))
    return whole.select("key", "w", "starts", F.transform(same, lambda h: F.struct(h["start"].alias("start"), _length(h["phrase"]).alias("length"), h["phrase"].alias("phrase"))).alias("hits"))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each text with a match holds, one row per distinct text: ``key`` (its hash), ``hits`` (start, length, phrase),
    n_hit, the sorted ``items``, and near_phrases, the number of phrases it has only in reworded form."""
    runs = cut_lineage(benchmark_runs(benchmark))
    whole = exact_hits(documents, part_terms(runs))
    near = F.filter("starts", lambda h: _in_place("w", h["phrase"], h["start"]) >= _length(h["phrase"]) - _changes(_length(h["phrase"])))
    whole = whole.select("key", "hits", F.transform(near, lambda h: h["phrase"]).alias("near"))
    phrases = F.array_distinct(F.transform("hits", lambda h: h["phrase"]))
    whole = cut_lineage(whole.select("key", "hits", _covered(F.col("hits")).alias("n_hit"), F.size(F.array_except("near", phrases)).alias("near_phrases"), phrases.alias("phrases")))
    items = whole.select("key", F.explode("phrases").alias("phrase")).join(small_side(runs.select("phrase", "item_id")), "phrase")
    items = items.groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return whole.join(items, "key", "left").select("key", "hits", "n_hit", "near_phrases", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_words, n_hit (words inside a benchmark phrase), n_items,
    items_sha256 (digest of the items' ids, comma-joined), contaminated and near_phrases.

    Null and empty texts have no words and an empty benchmark matches nothing. Repeated rows stay.
    """
    matches = small_side(cut_lineage(benchmark_matches(documents, benchmark).drop("hits")))
    rows = documents.select("doc_id", F.xxhash64("text").alias("key"), F.size(words("text")).cast("long").alias("n_words"))
    rows = rows.join(matches, "key", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("near_phrases", F.lit(0)).cast("long").alias("near_phrases"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents``, all columns, without the texts that hold a benchmark phrase word for word.

    Such a phrase has all its parts in place, so the index needs only the first one.
    """
    terms = part_terms(cut_lineage(benchmark_runs(benchmark))).where("place = 0")
    dirty = cut_lineage(exact_hits(documents, terms).where(F.size("hits") > 0).select("key"))
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(small_side(dirty), F.xxhash64("row.text") == F.col("key"), "left_anti").select("row.*")
