"""Licence notices, ranked search and the filter audit against plain computations on built rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from swingtake.llm import filter_audit, license_scan, ranked_search

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_fixed_phrases_are_found_at_every_place(spark):
    r = random.Random(1)
    parts = ["cc", "BY", "all", "rights", "Reserved", "general", "public", "license", "é", "x1", "-", "cc by", "by\0"]
    texts = [None, "", "CC-BY cc by", *(" ".join(r.choices(parts, k=r.randint(1, 60))) for _ in range(300))]
    texts.append("all rights reserved " * 20000)
    docs = spark.createDataFrame([(t, i, 0) for i, t in enumerate(texts)], "text string, doc_id long, label int")
    for row in license_scan.scan_licenses(docs, PHRASES, notices=()).collect():
        found = _terms(texts[row["doc_id"]])
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(found))
                        if found[i:i + len(phrase.split())] == phrase.split())
        assert row["n_words"] == len(found)
        assert [(n["start"], n["label"]) for n in row["notices"]] == places


def test_notices_are_found_with_changed_words(spark):
    """Notices with a word more, less or changed; texts that only share their common words."""
    texts = {
        1: "Some text. Licensed under the Apache License, Version 2.0.", 2: "Released under the MIT License.",
        3: "licensed under CC BY-SA 4.0", 4: "Released under the terms of a license", 5: "the apache tribe had no license",
        6: "Permission is hereby granted, free of charge, to any other person who obtains a copy of this software and its "
           "associated documentation files", 7: "This work is licensed under the GNU General Public License, version 3."}
    rows = [(i, t) for i, t in texts.items()] + [(100 + i, "the work of a version under this text is here") for i in range(50)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), PHRASES).collect()
    labels = {r["doc_id"]: {n["label"] for n in r["notices"]} for r in found}
    assert [labels[i] for i in range(1, 8)] == [{"apache"}, {"mit"}, {"cc-by", "cc-by-sa"}, set(), set(), {"mit"}, {"gpl"}]
    assert all(not labels[100 + i] for i in range(50))
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string"), PHRASES).count() == 0


def _ranked(rows, items, k):
    docs = [(i, Counter(_terms(t)), len(_terms(t))) for i, t in rows]
    n_docs, n_terms = sum(n > 0 for *_, n in docs), sum(n for *_, n in docs)
    out = []
    for item, text in items:
        scores = []
        for i, held, n in docs:
            score = 0
            for term, repeats in Counter(_terms(text)).items():
                if held[term]:
                    df = sum(term in h for _, h, _ in docs)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    length = 25 + 75 * n * n_docs // n_terms
                    score += repeats * weight * (10**9 * held[term] // (1000 * held[term] + 8 * length))
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    """Small blocks, many copies of one text, ties, items without terms and a long text."""
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 300)
    monkeypatch.setattr(ranked_search, "AT_ONCE", 3)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 40)
    r = random.Random(2)
    vocabulary = ["the", "The", *(f"w{i}" for i in range(60)), "é", "...", "1"]
    def text(n):
        return " ".join(vocabulary[int(len(vocabulary) * r.random() ** 2)] for _ in range(n))

    rows = [(i, text(r.randint(1, 40))) for i in range(300)]
    rows += [(1000 - i, "w3 w4 w5 w5") for i in range(60)] + [(2000, None), (2001, ""), (2002, text(5000)), (None, "w1 w2")]
    r.shuffle(rows)
    items = [(i, text(r.randint(1, 15))) for i in range(20)] + [(50, "w3 w4 w5"), (51, "nowhere"), (52, "!"), (53, "w1 w1 w1")]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0], (54, None)], "item_id long, text string")
    for k in (1, 10):
        assert sorted(map(tuple, ranked_search.rank_documents(docs, asked, k).collect())) == _ranked(rows, items, k)
    assert ranked_search.rank_documents(docs.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_a_search_scores_few_documents():
    """Bounds over intervals leave most documents of a block out."""
    r = np.random.default_rng(3)
    n = 20000
    postings = np.concatenate([np.stack((np.full(n // 4, t), r.choice(n, n // 4, replace=False),
                                         r.pareto(1.5, n // 4).astype(int) + 1)) for t in range(5)], axis=1)
    block, best = ranked_search.PostingBlock([[i] for i in range(n)], postings, 5), ranked_search.Best(10)
    scored = block.search(np.arange(5), np.ones(5, int), best)
    total = np.bincount(postings[1], postings[2], n).astype(int)
    assert sorted(s for s, _ in best.heap) == sorted(total)[-10:] and scored < n / 20


def test_audit_equals_running_every_order(spark):
    r = random.Random(4)
    long = " ".join(f"w{i}" for i in range(250))
    pieces = [long, long + " #", "A B C", "a " * 300, "x | y", "", None, long + " END" * 80, "a " * 300 + "$"]
    rows = [(r.choice(pieces), i, r.choice(["en", "de", None])) for i in range(200)] + [("x | y", 3, "en"), ("x | y", None, "en")]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 200, 2)] + [(4, 1, 1), (None, 1, 1)]
    marks = {i: (any(q == 1 for j, q, _ in labels if j == i), any(t == 1 for j, _, t in labels if j == i)) for i in range(200)}
    first = {}
    for text, i, _ in rows:
        first[text or ""] = min(first.get(text or "", 999), 999 if i is None else i)
    parts = {}
    for text, i, lang in rows:
        text = text or ""
        words = text.split()
        fails = {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is None or i > first[text]}.items() if failed}
        parts.setdefault(lang or "", []).append((fails, *marks.get(i, (False, False))))
    expected = {}
    for part, docs in parts.items():
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), figures in expected.items():
            if p == part:
                figures.append(removed_by[order[step - 1]])
    docs = spark.createDataFrame(rows, "text string, doc_id long, lang string")
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marked).collect()
    assert len(found) == len(expected) == 600 * len(parts)
    assert {tuple(x[:3]): list(x[3:]) for x in found} == expected
    assert filter_audit.audit_filters(docs.limit(0), marked).count() == 0
