"""Personal data in texts, and the words that give it away.

Patterns find email addresses, IP addresses, card and phone numbers. Other
words can reveal them too: a word that appears almost only in texts with one address
identifies its owner when the address itself is gone. The corpus tells which
words do. With N different texts, n(e) of them with an entity e, and n(t) with a
term t outside of such data, the term reveals

    log2(n(t, e) * N / (n(t) * n(e)))    of the    log2(N / n(e))

bits that identify e. A term that reveals more than ``DISCLOSURE`` of them is
removed from every text that mentions e. All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounded import small_side
from tidemark.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "term")
_NAME = "[A-Za-z0-9._%+-]"
#: What each kind looks like. Possessive repeats and the looks behind keep matching linear in the length of the text.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Without a match of these a text has none of that kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
#: A term must stand with an entity in this many different texts.
LEAST_TEXTS = 3
DISCLOSURE = 0.9
WORD = r"[\p{L}\p{N}]+"
SPANS = "array<struct<start: int, place: int, end: int, kind: string, value: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = F.translate(digits, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(
        places, F.lit(0), lambda s, i: s + F.substr(F.when(i % 2 == 0, doubled).otherwise(digits), i, F.lit(1)).cast("int")
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str | Column) -> Column:
    """Spans (start, place, end, kind, value) of all matches of ``pattern``; offsets count code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    lengths = F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), x["value"].alias("value")
    ))

    def add(found: Column, x: Column) -> Column:
        start = found["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate(F.filter(lengths, lambda x: x["value"].isNotNull()), start, add)["spans"]
    return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(SPANS))


def personal_spans(text: str | Column) -> Column:
    """All personal data of a text by pattern, sorted by start, then by kind as listed in ``KINDS``; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def of_kind(kind: str) -> Column:
        spans = F.filter(_matches(text, kind, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPANS))

    return F.array_sort(F.concat(*map(of_kind, PATTERNS)))


def _blanked(text: str, spans: str) -> Column:
    """``text`` with spaces in place of its spans."""
    text = F.col(text)

    def add(done: Column, s: Column) -> Column:
        start, end = F.greatest(done["at"], s["start"]), F.greatest(done["at"], s["end"])
        between = F.substr(text, done["at"] + 1, start - done["at"])
        return F.struct(end.alias("at"), F.concat(done["text"], between, F.repeat(F.lit(" "), end - start)).alias("text"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add)
    return F.when(F.size(spans) > 0, F.concat(done["text"], F.substr(text, done["at"] + 1))).otherwise(text)


def revealing_terms(documents: DataFrame) -> DataFrame:
    """Terms that give an entity away: (entity, term).

    ``documents`` has text and spans. Copies of a text count once. Counts cover all documents.
    """
    def terms_of(text: str | Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))

    keyed = documents.select(F.xxhash64("text").alias("key"), "text", "spans")
    total = keyed.select("key").distinct().count()
    entities = F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))
    mentions = keyed.where(F.size("spans") > 0).select("key", entities.alias("entities"), terms_of(_blanked("text", "spans")).alias("terms"))
    mentions = cut_lineage(mentions.dropDuplicates(["key"]))

    def reveals(together: Column) -> Column:
        revealed = F.log2(together * F.lit(total) / (F.col("of_term") * F.col("of_entity")))
        return revealed > DISCLOSURE * F.log2(F.lit(total) / F.col("of_entity"))

    named = mentions.select("key", F.explode("entities").alias("entity"))
    of_entity = cut_lineage(named.groupBy("entity").agg(F.count("*").alias("of_entity")).where(F.col("of_entity") >= LEAST_TEXTS))
    most = of_entity.agg(F.max("of_entity")).first()[0] or 0
    named = named.join(small_side(of_entity), "entity")
    terms = mentions.select("key", F.explode("terms").alias("term"))
    # A term in more texts than this reveals too little of any entity, even if it stands in all texts with it.
    of_term = terms.groupBy("term").agg(F.count("*").alias("of_term")).where(F.col("of_term").between(LEAST_TEXTS, most**DISCLOSURE * total ** (1 - DISCLOSURE) + 1))
    terms = terms.join(small_side(cut_lineage(of_term)), "term")
    near = terms.join(named, "key").where(reveals(F.least("of_term", "of_entity")))
    near = near.groupBy("entity", "term", "of_entity", "of_term").agg(F.count("*").alias("together"))
    near = cut_lineage(near.where((F.col("together") >= LEAST_TEXTS) & reveals(F.col("together"))))  # texts without any entity can only lower what a term reveals
    candidates = small_side(near.select("term").distinct())
    others = keyed.select("key", "text").join(small_side(mentions.select("key")), "key", "left_anti")
    others = others.select("key", F.explode(terms_of("text")).alias("term")).join(candidates, "term", "left_semi").distinct()
    near = near.join(others.groupBy("term").agg(F.count("*").alias("others")), "term", "left")
    near = near.withColumn("of_term", F.col("of_term") + F.coalesce("others", F.lit(0)))
    return near.where(reveals(F.col("together"))).select("entity", "term")


def find_private_data(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, text, ``spans`` by pattern and ``all_spans``.

    ``all_spans`` adds the terms that reveal an entity the text mentions. A null
    text is empty; repeated rows stay.
    """
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.withColumn("spans", personal_spans("text"))
    terms = cut_lineage(revealing_terms(found).groupBy("entity").agg(F.collect_set("term").alias("terms")))
    keyed = F.xxhash64("text")
    named = found.where(F.size("spans") > 0).select(keyed.alias("key"), F.explode("spans.value").alias("entity"))
    named = named.select("key", F.lower("entity").alias("entity")).distinct().join(small_side(terms), "entity")
    named = named.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    found = found.join(small_side(cut_lineage(named)), F.when(F.size("spans") > 0, keyed) == F.col("key"), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    more = F.when(F.col("terms").isNotNull(), F.array_sort(F.concat("spans", _matches(_blanked("text", "spans"), "term", pattern))))
    return found.select("doc_id", "text", "spans", F.coalesce(more, "spans").alias("all_spans"))


def sanitise(text: str | Column, spans: str | Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of spans that overlap the first one names them."""
    text, spans = (F.col(x) if isinstance(x, str) else x for x in (text, spans))

    def add(done: Column, s: Column) -> Column:
        between = F.substr(text, done["at"] + 1, s["start"] - done["at"])
        put = F.concat(done["text"], between, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, put).otherwise(done["text"]).alias("text"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add)
    return F.concat(done["text"], F.substr(text, done["at"] + 1))


def private_data_report(documents: DataFrame) -> DataFrame:
    """Counts by kind and all places of personal data, per document.

    base_sha256 is the digest of the places found by pattern, written
    kind:start:end and joined by commas; ``spans`` lists all places the same way.
    """
    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_private_data(documents)
    return found.select("doc_id", *(count(k) for k in PATTERNS), F.sha2(places("spans"), 256).alias("base_sha256"), places("all_spans").alias("spans"))
