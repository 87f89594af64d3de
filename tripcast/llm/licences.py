"""Find licences in texts through a positional index of rare licence words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.staging import in_small_batches

# A-Z in lower case; ASCII characters other than letters and digits part words.
WORDS = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORDS).split()


@dataclass(frozen=True)
class Template:
    """A licence wording, and the phrase in it that a text must have word for word."""

    label: str
    text: str
    key: str


# Names of licences, found wherever their words stand together.
NAMES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
# Opening sentences of public licence notices and short licence lines.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "you may not use this file except in compliance"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "is free software you can redistribute it"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc", "creative commons attribution", "creative commons attribution"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


class LicenceIndex:
    """Postings of each template's rarest words: word -> (template, its place there)."""

    def __init__(self, names=NAMES, notices=NOTICES, rare: int = 4):
        self.names = len(names)
        self.templates = [(t.label, words_of(t.text), words_of(t.key)) for t in (*names, *notices)]
        found_in = Counter(w for _, words, _ in self.templates for w in set(words))
        self.idf = {w: math.log(1 + len(self.templates) / n) for w, n in found_in.items()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for i, (_, words, key) in enumerate(self.templates):
            # A key phrase must be there anyway, so the rarest words are taken from it.
            at = next(p for p in range(len(words)) if words[p : p + len(key)] == key)
            places = sorted(range(at, at + len(key)), key=lambda p: (-self.idf[words[p]], p))[:rare]
            for p in places:
                self.postings[words[p]].append((i, p))
            self.needed.append(len(places))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, first word's place, share of its words that agree) of each licence in a text.

        The text's licence words vote for where a template would begin. A place
        on which all of its rare words agree is compared with the key phrase,
        then with the whole template.
        """
        if not self.postings.keys() & set(words):
            return []
        votes = Counter((t, i - p) for i, w in enumerate(words) if w in self.postings for t, p in self.postings[w])
        found = []
        for (t, start), n in votes.items():
            _, template, key = self.templates[t]
            if n < self.needed[t]:
                continue
            at = next(p for p in range(len(template)) if template[p : p + len(key)] == key)
            if words[start + at : start + at + len(key)] == key:
                agree = sum(0 <= start + p < len(words) and words[start + p] == w for p, w in enumerate(template))
                found.append((t, start, agree / len(template)))
        return found


FOUND = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licences(docs: DataFrame, index: LicenceIndex | None = None) -> DataFrame:
    """Look for licences in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns per row: ``doc_id``, ``n_words``, ``n_base`` (places where a licence
    is named), ``first_word`` and ``last_word`` (the first and last of those
    places, counted in words from 0, else null), ``base_labels`` (licences
    named), ``labels`` (also those whose notice is there) and ``score`` (share of
    the best template's words that agree, 0 if none). Labels are sorted and
    joined by commas, or empty. A null text is empty. Repeated rows get equal
    answers, an empty table gives no rows, and other columns aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index or LicenceIndex())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = words_of(text.as_py())
                found = known.find(words)
                places = [start for t, start, _ in found if t < known.names]
                labels = [sorted({known.templates[t][0] for t, _, _ in found if t < upto}) for upto in (known.names, len(known.templates))]
                rows.append((doc, len(words), len(places), min(places, default=None), max(places, default=None), *map(",".join, labels), max((s for _, _, s in found), default=0.0)))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            columns = list(zip(*rows)) or [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in FOUND.split(", ")])

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FOUND)
