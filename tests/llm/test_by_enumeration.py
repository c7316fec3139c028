"""Page marginals and packing against trying everything, and rules of whole jobs. Texts and labels are made up."""

from __future__ import annotations

import math
import random
import zlib
from itertools import product

import numpy as np

import corpus_pipeline
from tidemark.llm import packing, quality, queries
from tidemark.llm.labelled_pages import labelled_pages
from tidemark.llm.main_text import _features, content_probabilities, fit_page_model
from tidemark.llm.page_tree import read_page


def test_page_marginals_equal_enumeration():
    rng, model = random.Random(1), fit_page_model(labelled_pages(60))
    for _ in range(40):
        page = "".join(rng.choice(["<div class=menu>", "</div>", "<p>", "text " * 9, "<a href=x>go</a>", "<ul>", "<li>", "</ul>", "<nav>"]) for _ in range(12))
        nodes, pieces = read_page(page)
        if len(nodes) > 11:
            continue
        evidence = [sum(model.evidence.get(x, 0.0) for x in found) for found in _features(nodes, pieces)]
        total, content = 0.0, [0.0] * len(nodes)
        for states in product((0, 1), repeat=len(nodes)):
            score = states[0] + sum(e for e, s in zip(evidence, states) if s)
            for k in range(1, len(nodes)):
                score += model.links.get(nodes[k].tag, model.links[""])[states[nodes[k].parent]][states[k]]
            weight = math.exp(score)
            total += weight
            for k, s in enumerate(states):
                content[k] += s * weight
        assert np.allclose(content_probabilities(model, nodes, pieces), np.array(content) / total, atol=1e-9)


def packed_by_rule(lengths, permitted):
    """Each piece from the longest on into the fullest sequence with room, or a new one of the least cost per byte that can be filled."""
    order = sorted(range(len(lengths)), key=lambda k: -lengths[k])
    sizes, used, placed = [], [], {}
    for n, item in enumerate(order):
        size = lengths[item]
        room = [(c - u, s) for s, (c, u) in enumerate(zip(sizes, used)) if c - u >= size]
        if room:
            sequence = min(room)[1]
        else:
            def per_byte(c):
                fits = sum(lengths[k] for k in order[n + 1 :] if lengths[k] <= c - size)
                return (c + c * c / packing.EVEN_COST) / (size + min(c - size, fits))

            sequence = len(sizes)
            sizes.append(min((c for c in permitted if c >= size), key=per_byte))
            used.append(0)
        used[sequence] += size
        placed[item] = sequence
    return [placed[k] for k in range(len(lengths))], [min(c for c in permitted if c >= u) for u in used]


def test_packing_follows_its_rule():
    rng = random.Random(2)
    for _ in range(200):
        permitted = (16, 32, 64, 128)
        lengths = [rng.choice([1, 5, 16, 30, 33, 64, 100, 128, rng.randint(1, 128)]) for _ in range(rng.randint(1, 40))]
        placed, sizes = packing.pack(np.array(lengths), permitted)
        assert (placed.tolist(), sizes) == packed_by_rule(lengths, permitted)


def sentences(rng, words, n):
    common = quality.COMMON_WORDS["en"].split()
    return " ".join(rng.choice(common if rng.random() < 0.4 else words) for _ in range(n))


def rare_words(rng):
    return ["".join(rng.choices("etaoinshr", k=rng.randint(3, 9))) for _ in range(3000)]


def test_held_out_labels_teach_nothing(spark, tmp_path):
    rng = random.Random(3)
    words = rare_words(rng)
    rows = [(k, sentences(rng, words, 60) + " grobnik vlurpy" * (k % 3 == 0), int(k % 3 == 0)) for k in range(300)]
    scores = []
    for turned in (False, True):
        root = str(tmp_path / str(turned))
        labels = [(k, 1, 1 - t if turned and zlib.crc32(str(k).encode()) % 5 == 0 else t) for k, _, t in rows]
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        found = {r.doc_id: r for r in queries.toxic_documents(spark, root).collect()}
        assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in found.items())
        scores.append({k: r.score for k, r in found.items()})
    assert scores[0] == scores[1]
    held_out = [(scores[0][k] >= 0.5) == bool(t) for k, _, t in rows if zlib.crc32(str(k).encode()) % 5 == 0]
    assert sum(held_out) > 0.9 * len(held_out), (sum(held_out), len(held_out))


def test_documents_over_the_token_limit(spark, tmp_path):
    texts = [(1, "word " * 4096), (2, "word " * 4094), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.document_tokens(spark, str(tmp_path)).collect():
        assert r.over_limit == (r.n_tokens > 4096) == (r.doc_id == 1)


def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    rng = random.Random(4)
    words = rare_words(rng)
    clean = {k: sentences(rng, words, 200) for k in range(60)}
    notice = "\n".join(sentences(rng, words, 20) for _ in range(4))
    exam = sentences(rng, words, 30)
    texts = dict(clean)
    texts[100], texts[101] = clean[0], clean[1] + " end"
    texts[102] = "$$$ ### " * 200
    texts[103] = sentences(rng, words, 100) + " " + exam + " " + sentences(rng, words, 100)
    texts[104], texts[105] = (f"{sentences(rng, words, 150)}\n{notice}\n{sentences(rng, words, 150)}" for _ in range(2))
    rows = [(k, t, "en", "s", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        found[r.doc_id] = found.get(r.doc_id, "") + r.text
    assert len({0, 100} & set(found)) == len({1, 101} & set(found)) == 1
    assert set(range(2, 60)) | {104, 105} <= set(found) and not {102, 103} & set(found)
    assert all(found[k] == clean[k] for k in range(2, 60))
    assert notice in found[104] and notice not in found[105]
