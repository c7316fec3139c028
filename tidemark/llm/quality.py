"""Quality rules: does a text look like the languages of the corpus?

Two histograms describe a text: its bytes by character class, and its words by
a short list of common words. ``COMMON_WORDS`` has the lists of some languages;
for every other language that labels texts of the corpus, the list holds the words
that these texts use most. The references are the mean histograms of the corpus,
one for each language. A text is rejected when the Jensen-Shannon distance to the
nearest reference is too large; each test has a least length, below which a
histogram says too little and the test is left out. The test of words is also left
out where the label names no language that has a list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import SEPARATOR, hash_of_word, text_bytes, window_hashes, word_hashes

#: The most common words of running text, by language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from or an have not",
    "de": "der die und in den von zu das sich mit auf für des im ist dem ein nicht eine als auch es an werden",
    "fr": "de la le et les des en un du une que pour est qui dans sur par pas au avec ne se ce il",
    "es": "de la que el en y los se las del por un con una no para es su al lo como más o pero",
}
#: Labels that do not name one language, in lower case.
NO_LANGUAGE = ("", "und", "mul", "mis", "zxx", "unknown", "other")
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Least number of words for the word histogram to count.
MIN_WORDS_FOR_COMMON = 100
MAX_CHARACTER_DISTANCE = 0.27
#: Allowed word distance: this much, and for sampling noise NOISE over the root of the number of words.
MAX_WORD_DISTANCE = 0.2
NOISE = 0.7

_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[128:192] = 0
_CLASS[192:] = 1
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_CLASS[list(b".,;:!?'\"()-")] = 6
_CLASS[list(b"!?")] = 7
_CLASS[list(SYMBOLS)] = 8
CLASSES = 9

WORD_SLOTS = max(len(set(words.split())) for words in COMMON_WORDS.values()) + 1
#: Words whose hashes are held at a time when a corpus is counted.
COUNTED_AT_ONCE = 1 << 20


class Languages:
    """The languages of ``COMMON_WORDS`` and ``more``, which gives the hashes of a language's common words."""

    def __init__(self, more: dict[str, list[int]]):
        lists = [list(dict.fromkeys(words.split())) for words in COMMON_WORDS.values()]
        vocabulary = sorted(set().union(*lists))
        # The forms in lower case, capitalised and in capitals are one word.
        forms = {hash_of_word(form, False): k for k, w in enumerate(vocabulary) for form in (w.upper(), w.capitalize(), w)}
        places = [[vocabulary.index(w) for w in words] for words in lists]
        size = len(vocabulary)
        for hashes in more.values():
            for h in hashes:
                if h not in forms:
                    forms[h], size = size, size + 1
            places.append(list(dict.fromkeys(forms[h] for h in hashes)))
        self.names = [*COMMON_WORDS, *more]
        self.learned = {name: k for k, name in enumerate(self.names) if name in more}
        self.size = size
        #: By language and slot, the place in the vocabulary; an empty slot points at the one after the last word, which stays 0.
        self.places = np.array([x + [size] * (WORD_SLOTS - 1 - len(x)) for x in places])
        self.hashes = np.array(sorted(forms), np.uint64)
        self.form_places = np.array([forms[h] for h in sorted(forms)])


LISTED = Languages({})
#: Texts whose histograms are held and compared with all languages together.
COMPARED_AT_ONCE = 64

STATS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "character_distance double, word_distance double, kept boolean"
)


def _histograms(text: np.ndarray, words: np.ndarray, languages: Languages) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the character classes (continuation bytes left out) and, by language, of its common words."""
    classes = np.bincount(_CLASS[text], minlength=CLASSES)[1:].astype(float)
    at = np.minimum(np.searchsorted(languages.hashes, words), len(languages.hashes) - 1)
    counts = np.bincount(languages.form_places[at[languages.hashes[at] == words]], minlength=languages.size + 1)
    found = np.zeros((len(languages.names), WORD_SLOTS))
    found[:, :-1] = counts[languages.places]
    found[:, -1] = len(words) - found.sum(axis=1)
    return classes / max(1.0, classes.sum()), found / max(1, len(words))


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance over the last axis, 0 (the same) to 1 (nothing in common)."""
    m = np.maximum((p + q) / 2, 1e-12)
    total = p * np.log2(np.maximum(p, 1e-12) / m) + q * np.log2(np.maximum(q, 1e-12) / m)
    return np.sqrt(np.maximum(0.0, total.sum(axis=-1) / 2))


def _repeated_words(words: np.ndarray) -> int:
    """Words inside a three-word window that occurs at least twice."""
    windows = window_hashes(words, 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def corpus_languages(documents: DataFrame, text: str = "text", lang: str = "lang") -> Languages:
    """The listed languages and all others that ``lang`` names, with their most frequent words over all texts."""
    label = F.col(lang).cast("string")
    other = documents.where(~F.lower(label).isin(*NO_LANGUAGE) & ~label.isin(*COMMON_WORDS)).select(text, label.alias("lang"))

    def count(batches):
        for batch in batches:
            held, n = {}, 0
            for name, words in zip(batch.column(1).to_pylist(), word_hashes(batch.column(0), False), strict=True):
                held.setdefault(name, []).append(words)
                n += len(words)
                if n >= COUNTED_AT_ONCE:
                    yield from counted(held)
                    held, n = {}, 0
            yield from counted(held)

    def counted(held):
        for name, words in held.items():
            values, counts = np.unique(np.concatenate(words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)], ["lang", "word", "n"])

    words = other.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") < WORD_SLOTS)
    more: dict[str, list[int]] = {}
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        more.setdefault(r["lang"], []).append(r["word"] % (1 << 64))
    return Languages(more)


def language_references(documents: DataFrame, text: str = "text", languages: Languages = LISTED, lang: str | None = None) -> np.ndarray:
    """Mean histograms over all texts of at least ``MIN_WORDS`` words, one row per language.

    A text counts for the language that ``lang`` names if its list was learned, and
    otherwise for the listed one whose common words it uses most; one labelled with
    none of the languages does not count. Each task sums its texts; only those sums, of fixed size, are shuffled and collected. A language
    without texts gets the mean over all languages, and an empty table gives zeros.
    """
    size, listed = CLASSES - 1 + WORD_SLOTS, len(COMMON_WORDS)
    label = F.lit(next(iter(COMMON_WORDS))) if lang is None else F.col(lang).cast("string")

    def sums(batches):
        total = np.zeros((len(languages.names), size + 1))
        for batch in batches:
            data, at = text_bytes(batch.column(0))
            names = batch.column(1).to_pylist()
            for i, words in enumerate(word_hashes(batch.column(0), False)):
                if names[i] not in languages.names or len(words) < MIN_WORDS or 2 * _repeated_words(words) > len(words):
                    continue
                classes, found = _histograms(data[at[i] : at[i + 1]], words, languages)
                k = languages.learned.get(names[i], int(np.argmin(found[:listed, -1])))
                total[k] += np.concatenate((classes, found[k], [1.0]))
        slot = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.ravel())], ["slot", "total"])

    rows = documents.select(text, label).mapInArrow(sums, "slot long, total double").groupBy("slot").agg(F.sum("total").alias("total"))
    out = np.zeros((len(languages.names), size + 1))
    for slot, total in rows.collect():
        out.flat[slot] = total
    everything = out.sum(axis=0)
    out[out[:, -1] == 0] = everything
    return out[:, :-1] / np.maximum(out[:, -1:], 1)


def quality_rules(text: str | Column, references: np.ndarray, languages: Languages = LISTED, lang: str | Column | None = None) -> Column:
    """A struct of counts, distances and the verdict ``kept`` for each text.

    A null or empty text has no words and fails. ``references`` comes from
    ``language_references`` with the same ``languages``. ``lang`` labels the texts; without
    it, all are taken to be in one of the languages.
    """

    by_class, by_word = references[:, : CLASSES - 1], references[:, CLASSES - 1 :]

    def stats(texts: pa.Array, listed: pa.Array) -> pa.Array:
        data, at = text_bytes(texts)
        counts = np.zeros((5, len(texts)), np.int64)
        character, word = np.ones(len(texts)), np.ones(len(texts))
        classes = np.zeros((COMPARED_AT_ONCE, 1, CLASSES - 1))
        common = np.zeros((COMPARED_AT_ONCE, len(languages.names), WORD_SLOTS))
        for i, words in enumerate(word_hashes(texts, False)):
            raw = data[at[i] : at[i + 1]]
            kinds = np.bincount(raw, minlength=256)
            chars = len(raw) - kinds[128:192].sum() - kinds[SEPARATOR].sum()
            counts[:, i] = len(words), chars, kinds[list(SYMBOLS)].sum(), _repeated_lines(raw.tobytes()), _repeated_words(words)
            k = i % COMPARED_AT_ONCE
            classes[k, 0], common[k] = _histograms(raw, words, languages)
            if k == COMPARED_AT_ONCE - 1 or i == len(texts) - 1:
                character[i - k : i + 1] = _distance(classes[: k + 1], by_class).min(axis=1)
                word[i - k : i + 1] = _distance(common[: k + 1], by_word).min(axis=1)
        n, repeated = counts[0], counts[4]
        failed = (n < MIN_WORDS) | (100 * repeated > 100 * MAX_REPEATED * n)
        allowed = MAX_WORD_DISTANCE + NOISE / np.sqrt(np.maximum(n, 1))
        strange = (character > MAX_CHARACTER_DISTANCE) | (np.array(listed.to_pylist(), bool) & (n >= MIN_WORDS_FOR_COMMON) & (word > allowed))
        columns = [*counts, failed, character, word, ~failed & ~strange]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [x.split()[0] for x in STATS.split(", ")])

    label = F.col(lang) if isinstance(lang, str) else lang
    listed = F.lit(True) if label is None else F.coalesce(label.cast("string").isin(*languages.names), F.lit(False))
    return F.arrow_udf(stats, f"struct<{', '.join(x.replace(' ', ': ') for x in STATS.split(', '))}>")(text, listed)


def corpus_quality(documents: DataFrame) -> Column:
    """``quality_rules`` for the texts of ``documents`` (text, lang), by the languages of all of them."""
    languages = corpus_languages(documents)
    return quality_rules("text", language_references(documents, languages=languages, lang="lang"), languages, "lang")
