"""Text operators against plain Python on small tables. All texts, addresses, numbers and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, contamination, packing, private_data, quality, repeated_lines, similar_texts, toxicity
from tidemark.llm.labelled_pages import labelled_pages
from tidemark.llm.main_text import content_probabilities, extract_text, fit_page_model, main_text
from tidemark.llm.page_tree import read_page
from tidemark.llm.words import hash_of_word, word_hashes

WORDS = [f"w{k}" for k in range(400)]
ODD_TEXTS = [None, "", " \n\t ", "one", "Üñí ☃ 😀", "#" * 50, "x" * 300_000, "a b\n" * 3_000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (".\n" if rng.random() < 0.05 else "") for _ in range(n))


def documents(spark, texts, **extra):
    """A table with ids from 0, one null id, and columns whose names operators use inside."""
    rows = [(k if k != 3 else None, t, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, kept int")


def test_word_hashes_follow_words():
    texts = ["a  b\tc", "", None, "A b", "x" * 200_000 + " y", "end"] + ["tail word"] * 50_000
    hashes = list(word_hashes(pa.array(texts), True))
    assert [len(h) for h in hashes[:6]] == [3, 0, 0, 2, 2, 1]
    assert hashes[0][0] == hashes[3][0] == hash_of_word("a", False)
    assert all((h == hashes[6]).all() for h in hashes[6:])


def similar_by_hand(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((d, len(s), least.get(g)) for (d, _), s, g in zip(rows, sets, group)), key=str)


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = prose(rng, rng.randint(4, 160)).split(" ")
        for _ in range(rng.randint(1, 9)):  # edited copies, some of them only similar to each other
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    table = documents(spark, texts)
    table = table.union(table.where("doc_id in (9, 12)"))
    rows = [tuple(r) for r in table.select("doc_id", "text").collect()]
    want = similar_by_hand(rows)
    assert sorted((tuple(r) for r in similar_texts.similar_texts(table).collect()), key=str) == want
    kept = similar_texts.keep_one_of_similar(table)
    assert kept.columns == table.columns
    with_words = [w for w in want if w[1]]
    assert kept.where(r"text rlike '[^\\s]'").count() == len({w[2] for w in with_words})


def test_pairs_are_passed_on_once():
    pairs = similar_texts._different(similar_texts.array("q", [5, -2, -2, 5, 7, 8, 5, -2]))
    assert pairs.tolist() == [[-2, 5], [7, 8]]
    assert similar_texts._pair_batch(similar_texts._different(similar_texts.array("q"))).num_rows == 0


def test_contamination_equals_search(spark):
    rng = random.Random(5)
    items = [(k, prose(rng, rng.randint(3, 30))) for k in range(12)] + [(50, "only three words"), (51, "?"), (52, None), (0, "again the same id")]
    texts = list(ODD_TEXTS) + [prose(rng, 40) + " " + items[k % 13][1].upper() + "! " + prose(rng, 20) for k in range(15)]
    table = documents(spark, texts)
    found = contamination.contamination_report(table, spark.createDataFrame(items, "item_id long, text string")).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    want = []
    for r in table.collect():
        w, hit, held = words(r.text), set(), set()
        for item, text in items:
            v = words(text)
            size = min(10, len(v))
            runs = {tuple(v[k : k + size]) for k in range(len(v) - size + 1)} if v else set()
            for k in range(len(w) - size + 1):
                if runs and tuple(w[k : k + size]) in runs:
                    hit.update(range(k, k + size))
                    held.add(str(item))
        want.append((r.doc_id, len(w), len(hit), len(held), sha(",".join(sorted(held))), bool(hit)))
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(want, key=str)


def test_decontamination_finds_exact_passages_without_looking_for_reworded_ones(spark, monkeypatch):
    item = "Über den Wolken muss die Freiheit wohl grenzenlos SEIN sagte sie leise"  # made up for the test, as are the texts
    texts = [f"so: {item.upper()}!", f"x {item}", item.replace("muss", "soll"), "Über den Wolken", "", None, item.replace("Ü", "ü")]
    table, items = documents(spark, texts), spark.createDataFrame([(1, item), (2, "one two")], "item_id long, text string")
    report = {r.doc_id for r in contamination.contamination_report(table, items).collect() if not r.contaminated}
    monkeypatch.delattr(contamination, "_in_place")
    assert {r.doc_id for r in contamination.without_benchmark(table, items).collect()} == report
    assert len(report) < len(texts) - 1


def test_reworded_benchmark_passages_are_seen(spark):
    item = [f"item{k}" for k in range(40)]
    around = [f"other{k}" for k in range(20)]
    reworded = {
        "replaced": [w if k % 8 else f"new{k}" for k, w in enumerate(item)],
        "added": [x for k, w in enumerate(item) for x in ([w] if k % 8 else [w, f"new{k}"])],
        "removed": [w for k, w in enumerate(item) if k % 8],
        "same": item,
        "none": [w if k % 3 else f"new{k}" for k, w in enumerate(item)],
    }
    table = spark.createDataFrame([(k, " ".join(around + w + around)) for k, w in reworded.items()], "doc_id string, text string")
    found = contamination.contamination_report(table, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    near = {r.doc_id: (r.near_phrases, r.n_hit) for r in found.collect()}
    assert near == {"replaced": (31, 0), "added": (31, 0), "removed": (31, 0), "same": (0, 40), "none": (0, 0)}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(6)
    passage = "\n".join(prose(rng, 22).replace("\n", " ") for _ in range(4))
    line = prose(rng, 60).replace("\n", " ")
    short = "a short line that many share"
    texts = [f"start {k}\n{short}\n{passage}\nmiddle {k}\n{line}\nend {k}" for k in range(6)] + [*ODD_TEXTS, passage]
    table = documents(spark, texts)
    kept = repeated_lines.drop_repeated_lines(table)
    assert kept.columns == table.columns
    rows = {r.doc_id: r.text for r in kept.collect()}
    assert rows[0] == texts[0] and rows[1].split("\n") == ["start 1", "middle 1", "end 1"] or rows[1] == f"start 1\n{short}\nmiddle 1\nend 1"
    assert sum(passage in (t or "") for t in rows.values()) == 1 and sum(line in (t or "") for t in rows.values()) == 1
    assert len(texts) - 1 not in rows
    assert rows[6] is None and rows[7] == ""


@pytest.mark.parametrize("broadcast", [True, False])
def test_repeated_passages_equal_all_pairs(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(repeated_lines, "small_side", lambda df: df)
    rng = random.Random(12)
    lines = [prose(rng, n).replace("\n", " ") for n in [30] * 6 + [60, 5, 8, 12, 20, 45]]
    texts = [*lines[:6], "\n".join(lines[:6]), "new\n" + "\n".join(lines[:6])]
    texts += ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    split = [t.split("\n") for t in texts]
    want = {}
    for d, text in enumerate(split):
        gone = set()
        for e in range(d + 1):
            for shift in range(1 - len(split[e]), len(text)):
                if e == d and shift <= 0:
                    continue
                run = []
                for k in range(len(text) + 1):
                    if k < len(text) and 0 <= k - shift < len(split[e]) and text[k] == split[e][k - shift]:
                        run.append(k)
                        continue
                    if sum(len(text[j].split()) for j in run) >= repeated_lines.PASSAGE_WORDS:
                        gone.update(run)
                    run = []
        if len(gone) < len(text):
            want[d] = "\n".join(x for k, x in enumerate(text) if k not in gone)
    assert want[7] == "new"
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(table).collect()} == want


def test_private_data_equals_plain_patterns(spark):
    texts = list(ODD_TEXTS[:6]) + [
        "a@b.c_x@d.e 1.2.3.4.5.6.7.8 +1 (234) 567-8901. 4111 1111 1111 1111",
        "é€😀 me@x-y.com, 256.1.1.1 001.2.3.255 4111-1111-1111-1112 +12345678 4111111111111111",
        "x@y x@y.z. @a.b a@.b ++1234567890- 12 34 56 78 90 12 34 56 78 90 12",
        "z" * 100_000 + "@", "1" * 100_000,
    ]
    table = documents(spark, texts)

    def digits(value):
        return re.sub(r"\D", "", value)

    def luhn(value):
        return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits(value)))) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]{1,99}@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]{1,999999}(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(m)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    want = []
    for r in table.where("length(text) < 1000").collect():
        spans = sorted((m.start(), k, m.end(), n) for k, (n, p, ok) in enumerate(kinds) for m in re.finditer(p, r.text) if ok(m[0]))
        count = Counter(s[3] for s in spans)
        want.append((r.doc_id, *(count[k[0]] for k in kinds), sha(",".join(f"{s[3]}:{s[0]}:{s[2]}" for s in spans))))
    found = private_data.private_data_report(table)
    assert found.count() == len(texts)
    got = found.join(table.where("length(text) < 1000").select("doc_id"), "doc_id").select(*found.columns[:6])
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted((w for w in want if w[0] is not None), key=str)


def test_terms_near_one_address_are_removed(spark):
    rows = [(k, f"Filler{k} number{k}. Contact zanzibar office at boss@corp.example for details{k} please") for k in range(6)]
    rows += [(100 + k, f"please see thing{k} for details, mail user{k}@x.example or text") for k in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = private_data.find_private_data(table).select("doc_id", private_data.sanitise("text", "all_spans").alias("t"))
    texts = dict(tuple(r) for r in clean.collect())
    assert "zanzibar" not in texts[1] and "[EMAIL]" in texts[1] and "please" in texts[1]
    assert texts[100] == "please see thing0 for details, mail [EMAIL] or text"


def revealed(spark, texts):
    found = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("spans", private_data.personal_spans("text"))
    return {tuple(r) for r in private_data.revealing_terms(found).collect()}


def test_copies_do_not_hide_revealing_terms(spark):
    texts = [f"filler{k} words{k} zanzibar boss@corp.example" for k in range(5)]  # made up
    others = [f"thing{k} for user{k}@x.example" for k in range(100)]
    once = revealed(spark, texts + others)
    assert ("boss@corp.example", "zanzibar") in once
    assert revealed(spark, 9 * texts + others) == once


def test_names_inside_an_address_are_removed_beside_it(spark):
    texts = [f"note{k}: Smith, write to smith@corp.example about{k}" for k in range(5)]  # made up
    texts += [f"thing{k} for user{k}@x.example" for k in range(100)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = private_data.find_private_data(table).where("doc_id = 0").select(private_data.sanitise("text", "all_spans")).first()[0]
    assert "Smith" not in clean and clean.count("[EMAIL]") == 1


def test_revealing_terms_come_from_whole_texts(spark):
    rng = random.Random(13)
    sign = "-- \nBob Émile, third floor of the northern building, please ring twice before you come in and leave parcels below\nboss@corp.example"
    texts = [f"Ann\n{prose(rng, 100)}\n{sign}" for _ in range(5)]  # made up
    texts += [f"{prose(rng, 100)} user{k}@x.example" for k in range(100)]
    found = revealed(spark, texts)
    assert {("boss@corp.example", t) for t in ("ann", "bob", "émile")} <= found
    assert not any(term in WORDS for _, term in found)


def test_conversations_read_back(spark):
    rng = random.Random(7)
    parts = ["\\", "<", "#", ":", "\\b", "</turn>\n", "<more>", "### user: ", "\n", "word ", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "a:b"]), "".join(rng.choices(parts, k=6))) for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(90, None, None, None), (90, 1, "assistant", None), (None, 1, "user", "x"), (90, 1, "assistant", "twice"), (90, 1, "assistant", "twice")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for r in chat.conversation_digests(table).collect():
        want = [(role, text) for _, _, role, text in sorted(turns[r.conv_id])]
        loss = "".join(text for role, text in want if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(want), sha("".join(f"{a}\n{b}\n" for a, b in want)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_quality_counts_and_verdict(spark):
    rng = random.Random(8)
    common = quality.COMMON_WORDS["en"].split()
    rare = ["".join(rng.choices("etaoinshr", k=rng.randint(3, 9))) for _ in range(2000)]
    good = [" ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(200)) for _ in range(60)]
    texts = good + ["$$$ ### " * 100, "word " * 100, *ODD_TEXTS]
    table = documents(spark, texts)
    verdict = quality.quality_rules("text", quality.language_references(table))
    for r in table.select("text", verdict.alias("q")).collect():
        text, q = r.text or "", r.q
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        triples = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k, t in enumerate(zip(w, w[1:], w[2:])) if triples[t] > 1 for j in range(3)}
        assert (q.n_words, q.word_chars, q.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert q.base_failed == (len(w) < 50 or 2 * len(again) > len(w))
        assert q.kept == (r.text in good)
    empty = quality.language_references(table.limit(0))
    assert not np.isnan(empty).any()


def test_quality_keeps_languages_without_a_list(spark):
    rng = random.Random(11)

    def texts(common, letters, n):  # invented languages
        rare = ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(2000)]
        return [" ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(400)) for _ in range(n)]

    english = texts(quality.COMMON_WORDS["en"].split(), "etaoinshr", 60)
    other = texts([f"{a}{b}" for a in "kvzj" for b in "aeiouy"], "aeioukvzjtn", 21)
    junk = texts(["qq"], "etaoinshr", 1)[0].replace("qq ", "")  # made up: letters at random, without common words
    rows = [(t, "en") for t in english] + [(t, "xx") for t in other[:20]] + [(other[20], None), (junk, "en")]
    table = spark.createDataFrame(rows, "text string, lang string")
    kept = [r[0] for r in table.select(quality.corpus_quality(table)["kept"]).collect()]
    assert kept == [True] * 81 + [False]


def test_page_model_on_held_out_pages(spark):
    model = fit_page_model(labelled_pages())
    right = total = 0
    for page in labelled_pages(100, seed=99):
        nodes, pieces = read_page(page)
        likely = content_probabilities(model, nodes, pieces)
        for k, text in pieces:
            if text.strip():
                total += 1
                right += (likely[k] > 0.5) == ("data-main" in nodes[k].attributes)
    assert right > 0.97 * total
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One   two<br>three<p>Four</article><footer>&copy; x</footer>"
    assert extract_text(model, page) == "A & B\nOne two three\nFour"
    table = spark.createDataFrame([(page,), (None,), ("",), ("<",), ("<p" * 1000,)], "html string")
    assert [r[0] for r in table.select(main_text("html", model)).collect()][:3] == ["A & B\nOne two three\nFour", "", ""]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)

    def text(toxic):
        words = prose(rng, rng.randint(20, 200)).split(" ")
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "Grobn1ks", "vlurpy"]))  # invented insults
        return " ".join(words)

    rows = [(text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows[:300], (None, 1), ("x", None)], "text string, toxic int"))
    table = spark.createDataFrame([*rows[300:], (None, 0), ("", 0)], "text string, toxic int")
    scored = table.select("toxic", toxicity.toxicity_score("text", model).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) and 0 <= r.s <= 1 for r in scored)


@pytest.mark.parametrize("longest", [64, 1024])
def test_packing_keeps_every_byte(spark, longest):
    rng = random.Random(10)
    texts = [*ODD_TEXTS, *(prose(rng, rng.randint(1, 300)) for _ in range(200))]
    table = documents(spark, texts)
    rows = packing.pack_documents(table, (longest // 4, longest // 2, longest)).collect()
    used, length, found = Counter(), {}, defaultdict(list)
    for r in rows:
        used[r.sequence_id] += r.n_bytes + 1
        length[r.sequence_id] = r.sequence_length
        found[r.doc_id].append((r.piece, r.text))
    assert {d: "".join(t for _, t in sorted(p)) for d, p in found.items()} == {(k if k != 3 else None): t or "" for k, t in enumerate(texts)}
    assert all(used[s] <= length[s] for s in used)
    assert sum(used.values()) > 0.9 * sum(length.values())


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert similar_texts.similar_texts(none).count() == similar_texts.keep_one_of_similar(none).count() == 0
    assert contamination.contamination_report(none, items).count() == repeated_lines.drop_repeated_lines(none).count() == 0
    assert private_data.private_data_report(none).count() == packing.pack_documents(none).count() == 0
    assert contamination.without_benchmark(documents(spark, ["x y"]), items).count() == 1
    named = documents(spark, ["x y"]).selectExpr("*", "1 AS _dirty", "2 AS row")
    assert contamination.without_benchmark(named, items).columns == named.columns
    assert none.select(quality.quality_rules("text", quality.language_references(none))).agg(F.count("*")).first()[0] == 0


def test_a_quote_that_never_ends_leaves_no_markup():
    def pieces(page):
        return " ".join(text.strip() for _, text in read_page(page)[1] if text.strip())

    assert pieces('<p>One</p><p class="x>Two</p>') == "One Two"
    assert pieces("<p>One</p><p class='x") == "One"
    assert pieces("""<p title="it's > that">One</p><p title='"'>Two""") == "One Two"


def seconds(work, *sizes):
    """The least of three times for each size."""
    times = []
    for size in sizes:
        argument, best = work[0](size), float("inf")
        for _ in range(3):
            start = time.process_time()
            work[1](argument)
            best = min(best, time.process_time() - start)
        times.append(best)
    return times


def test_time_follows_the_length_of_a_text():
    automaton = toxicity._automaton(toxicity.ToxicityModel({"idiot": 4.0}, toxicity.EXCEPTIONS, 1.0, 0.0))
    cases = [
        (lambda n: "<div>x" * n, read_page),
        (lambda n: "<b>x</i><div>" * n, read_page),
        (lambda n: "idiot proof idiot " * n, lambda text: toxicity.burden(text, automaton)),
        (lambda n: "\n".join(f"line {k} " + "word " * 20 for k in range(n)), repeated_lines.text_passages),
    ]
    for case in cases:
        short, long = seconds(case, 4_000, 32_000)
        assert long < 24 * short  # 8 times as long


def test_exception_phrases_excuse_only_themselves():
    automaton = toxicity._automaton(toxicity.ToxicityModel({"idiot": 4.0}, ("idiot proof", "proof idiot proof"), 1.0, 0.0))
    assert toxicity.burden("an idiot proof lock, proof idiot proof", automaton) == 0
    assert toxicity.burden("an idiot proof lock for an idiot", automaton) > 0


def test_disguised_words_fold_to_plain_ones():
    assert {toxicity.fold(x) for x in ["idiot", "1d10t", "Ídïöt", "ｉｄｉｏｔ", "id\u200biot", "idіот", "idi\u00adot"]} == {" idiot "}
