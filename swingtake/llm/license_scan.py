"""Licence notices in texts, found over a positional index of rare words.

The notices to look for are short templates.  Their words are weighted by how few
documents hold them.  The index has the places of each template's rarest words:
as many as it takes that a text holding the asked share of the template must hold
one of them in its place.  A text looks up its words there; each hit gives a
template and the relative position at which it would start.  The other words of
the template are looked for around that position, rarest first, and at last its
key phrases, which have to stand there word for word.

Fixed phrases are templates of which every word has to be in its place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingtake.llm.runtime import ship_package
from swingtake.llm.words import texts, words

SLACK = 2       # words that may have been put in or left out before a word of a notice


class Notice(NamedTuple):
    """A licence notice: its words, and the phrases it has to hold word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    share: float = 0.7      # of the weight of its words that has to be in place


# Notices of common licences: how texts name a licence, and how the licences' own grants begin.
NOTICES = (
    Notice("afl", "licensed under the academic free license version 3 0", ("academic free license",)),
    Notice("agpl", "gnu affero general public license", ("affero general public license",)),
    Notice("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
           ("except in compliance with the license",)),
    Notice("artistic", "under the terms of the artistic license", ("artistic license",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("bsd", "licensed under the bsd license", ("bsd license",)),
    Notice("bsl", "distributed under the boost software license version 1 0", ("boost software license",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           ("creative commons attribution",)),
    Notice("cc0", "released under the cc0 1 0 universal public domain dedication", ("cc0",)),
    Notice("epl", "under the terms of the eclipse public license", ("eclipse public license",)),
    Notice("gpl", "licensed under the gnu general public license version 3", ("gnu general public license",)),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation", ("gnu general public license",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted", ("with or without fee",)),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files", ("permission is hereby granted free of charge",)),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("proprietary", "unauthorized copying of this file via any medium is strictly prohibited",
           ("unauthorized copying", "strictly prohibited")),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           ("free and unencumbered software",)),
)


class _Template(NamedTuple):
    label: str
    fixed: bool
    words: list[bytes]
    order: list[int]            # places of its words, rarest first
    weights: list[float]        # by place
    needed: float
    key_phrases: list[list[bytes]]


def _word_weights(texts_column: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, float]:
    """Inverse document frequencies of the template words over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                held.update(vocabulary.intersection(words(text)))
                held[b""] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.binary()), "n": pa.array(held.values(), pa.int64())})

    counts = {bytes(word): n for word, n in
              texts_column.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()}
    total = counts.get(b"", 0)
    return {word: math.log(1 + (total + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}


def _prepared(notices: Sequence[Notice], weight: dict[bytes, float], fixed: bool) -> list[_Template]:
    found = []
    for notice in notices:
        own = words(notice.text.encode("utf-8"))
        weights = [weight[w] for w in own]
        found.append(_Template(notice.label, fixed, own, sorted(range(len(own)), key=lambda i: (-weights[i], i)), weights,
                               notice.share * sum(weights) - 1e-9,
                               [words(p.encode("utf-8")) for p in notice.key_phrases]))
    return found


def rare_word_index(templates: Sequence[_Template]) -> dict[bytes, list[tuple[int, int]]]:
    """(template, place) of the rarest words; without all of a template's the others weigh too little."""
    index = defaultdict(list)
    for number, template in enumerate(templates):
        left = sum(template.weights)
        for place in template.order:
            if left < template.needed:
                break
            index[template.words[place]].append((number, place))
            left -= template.weights[place]
    return dict(index)


def _in_place(template: _Template, start: int, where: dict[bytes, set[int]]) -> float:
    """Weight of the template's words around their places from ``start`` on, or 0 if it is too little."""
    left, shifts = sum(template.weights), (0,) if template.fixed else range(-SLACK, SLACK + 1)
    for place in template.order:
        found = where.get(template.words[place], ())
        if not any(start + place + shift in found for shift in shifts):
            left -= template.weights[place]
            if left < template.needed:
                return 0.0
    return left


def find_notices(found: list[bytes], templates: Sequence[_Template], index: dict[bytes, list[tuple[int, int]]],
                 vocabulary: frozenset[bytes]) -> list[tuple[str, int, int, float, bool]]:
    """(label, start, words, share, fixed) of every notice in the words of a text, by start.

    A fixed phrase counts at each place, also where places overlap; of overlapping
    places of another template the best one counts.
    """
    if index.keys().isdisjoint(found):
        return []
    where = defaultdict(set)
    for place, word in enumerate(found):
        if word in vocabulary:
            where[word].add(place)
    starts = {(number, place - offset) for word, entries in index.items() for place in where.get(word, ())
              for number, offset in entries}
    hits = defaultdict(list)
    for number, start in starts:
        template = templates[number]
        weight = _in_place(template, start, where)
        if not weight:
            continue
        low, high = max(0, start - SLACK), start + len(template.words) + SLACK
        if template.fixed or all(any(found[i:i + len(phrase)] == phrase for i in range(low, high - len(phrase) + 1))
                                 for phrase in template.key_phrases):
            hits[number].append((weight / sum(template.weights), start))
    notices = []
    for number, places in hits.items():
        template, taken = templates[number], set()
        size = len(template.words)
        for share, start in sorted(places, key=lambda x: (-x[0], x[1])):
            if template.fixed or taken.isdisjoint(range(start, start + size)):
                taken.update(range(start, start + size))
                notices.append((template.label, max(0, start), size, share, template.fixed))
    return sorted(notices, key=lambda x: (x[1], x[0]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str], notices: Sequence[Notice] = NOTICES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` of every row of ``docs``.

    ``phrases`` maps fixed phrases to labels; all their places are found.
    ``notices`` is an array of (label, start, words, share, fixed), with ``start``
    in words from 0 and ``share`` the part of the notice's weight that is in place.
    Null and empty texts have no words and no notices.  Repeated rows stay.
    """
    ship_package(docs.sparkSession)
    fixed = [Notice(label, phrase, (), 1.0) for phrase, label in phrases.items()]
    vocabulary = frozenset(w for n in (*fixed, *notices) for w in words(n.text.encode("utf-8")))
    weight = _word_weights(docs.select(text_column), vocabulary)
    templates = _prepared(fixed, weight, True) + _prepared(notices, weight, False)
    index = rare_word_index(templates)
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()),
                               ("share", pa.float64()), ("fixed", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [words(t) for t in texts(batch.column(1))]
            found = [[dict(zip(("label", "start", "words", "share", "fixed"), x))
                      for x in find_notices(own, templates, index, vocabulary)] for own in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, split), pa.int64()), pa.array(found, kind)],
                ["doc_id", "n_words", "notices"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, "
              "notices array<struct<label: string, start: long, words: long, share: double, fixed: boolean>>")
