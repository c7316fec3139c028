"""Toxicity by a weighted lexicon, learned from labelled texts.

Texts are folded first: lower case, look-alike letters of other scripts and
digits used as letters become Latin letters, and everything else separates
words. The lexicon holds beginnings of words that are far more frequent in
toxic than in other texts, weighted by the log of that ratio. An Aho-Corasick
automaton finds all of them in one pass; terms inside an exception phrase do
not count. The sum of the weights, taken per length of the text, gives the score
through a logistic curve fitted to the same labels.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and signs that look like a Latin letter, each above the letter it stands for.
LOOKALIKES = "аеорсухіјѕԁһκοαενρτ" + "тнмвк" + "013457@$"
LETTERS = "aeopcyxijsdhkoaevpt" + "thmbk" + "oieastas"
#: Phrases in which an insulting word insults nobody.
EXCEPTIONS = ("idiot proof", "trash can", "trash bin", "clown fish", "sore loser", "pathetic fallacy")
#: Most labelled texts that the lexicon is learned from.
TRAINING_TEXTS = 20_000
#: A term begins at least this share of the toxic texts' vocabularies, and this many of them.
LEAST_SHARE = 0.015
LEAST_TEXTS = 4
LEAST_WEIGHT = 3.0

_FOLD = str.maketrans(LOOKALIKES, LETTERS)
_BREAK = re.compile(r"[\W_]+")
#: Accents apart from their letters, and characters without width.
_UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff]+")


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    offset: float


def fold(text: str | None) -> str:
    """Words of ``text`` in folded form, each with one space before it, and one at the end."""
    text = text or ""
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    return f" {_BREAK.sub(' ', text.lower().translate(_FOLD))} "


def _folded(text: str | Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array([fold(x) for x in texts.to_pylist()], pa.string()), "string")(text)


def _automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in model.weights.items():
        found.add_word(f" {term}", (len(term), weight))
    for phrase in model.exceptions:
        found.add_word(f"{fold(phrase)}", (len(fold(phrase)) - 1, 0.0))
    found.make_automaton()
    return found


def burden(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Log of the weight of lexicon terms per length of the text; 0 without any."""
    folded = fold(text)
    hits, excused = [], []
    for end, (length, weight) in automaton.iter(folded):
        if weight:
            hits.append((end - length + 1, weight))
        else:
            excused.append((end - length, end))
    excused.sort()
    starts = [start for start, _ in excused]
    ends = list(accumulate((end for _, end in excused), max))

    def insults(at: int) -> bool:
        before = bisect_right(starts, at)
        return not before or at >= ends[before - 1]

    total = sum(weight for at, weight in hits if insults(at))
    return math.log1p(1e4 * total / (folded.count(" ") + 100))


def _lexicon(training: DataFrame) -> dict[str, float]:
    """Weighted word beginnings; the candidates collected are bounded by ``LEAST_SHARE``, not by the data."""
    toxic, clean = (training.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first() or (0, 0))[:2]
    if not toxic or not clean:
        return {}
    words = training.select("toxic", F.explode(F.array_distinct(F.split(F.trim("folded"), " "))).alias("word"))
    words = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    starts = words.select("t", "c", F.explode(F.sequence(F.lit(3), F.lit(12))).alias("n"), "word").where("length(word) >= n")
    starts = starts.groupBy(F.expr("substring(word, 1, n)").alias("term")).agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    least = max(LEAST_TEXTS, LEAST_SHARE * toxic)
    rows = starts.withColumn("w", weight).where((F.col("t") >= least) & (F.col("w") >= LEAST_WEIGHT)).collect()
    found = {r.term: r for r in rows}
    longer: dict[str, list[str]] = {}
    for term in found:
        longer.setdefault(term[:-1], []).append(term)
    out = {}
    for term in found:
        if term[:-1] in found:
            continue
        while True:  # a longer beginning that covers nearly the same words says more exactly what is meant
            best = max(longer.get(term, []), key=lambda x: found[x].t, default=None)
            if best is None or found[best].t < 0.95 * found[term].t:
                break
            term = best
        out[term] = float(found[term].w)
    return out


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Regularised logistic regression on one feature, by Newton's method with step halving."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)

    def loss(b: np.ndarray) -> float:
        z = design @ b
        return float(np.logaddexp(0, z).sum() - y @ z + b @ b / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (p - y) + beta)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
    return float(beta[0]), float(beta[1])


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most ``TRAINING_TEXTS`` labelled documents, chosen by the hash of their id."""
    chosen = labels.select("doc_id", "toxic").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_TEXTS)
    return documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_toxicity(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn lexicon and curve from ``text`` and ``toxic`` (0 or 1) of the given rows.

    Repeated texts count once and rows with a null are left out. Without both
    labels every text scores just below a half.
    """
    training = labelled.where("text is not null and toxic in (0, 1)").groupBy(F.xxhash64("text").alias("hash"))
    training = training.agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    training = training.select(F.col("toxic").cast("long").alias("toxic"), "text", _folded("text").alias("folded")).persist()
    try:
        model = ToxicityModel(_lexicon(training), tuple(exceptions), 0.0, -0.1)
        if not model.weights:
            return model
        rows = training.select(_burden("text", model), "toxic").collect()
    finally:
        training.unpersist()
    x, y = np.array(rows, dtype=float).T
    return model._replace(**dict(zip(("slope", "offset"), _fit_curve(x, y), strict=True)))


def _burden(text: str | Column, model: ToxicityModel) -> Column:
    def burdens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(model) if model.weights else None
        for texts in batches:
            yield pa.array([burden(x.as_py(), automaton) if automaton else 0.0 for x in texts], pa.float64())

    return F.arrow_udf(burdens, "double")(text)


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1, higher for texts that are likelier toxic; a null text scores as an empty one."""
    return 1 / (1 + F.exp(-(F.lit(model.slope) * _burden(text, model) + F.lit(model.offset))))
