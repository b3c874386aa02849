"""Licence notices in texts, found through a positional index of rare licence words.

Templates are short notices and names of licences.  How many documents use each of
their words is counted first.  A template's rarest words form its index entries
(word, template, position).  Every document looks up the rare words it has; each
hit says where the template would start, and hits that agree on the start are a
candidate.  There the template's key phrase must stand word for word, and the share
of its other words in place is the match's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.words import span_hashes, text_slices, word_spans

# Licence names: label and words.
NAMES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

# Notices as their licences word them: label, key phrase and text.
NOTICES = (
    ("apache", "apache license version 2 0",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("cc-by", "creative commons attribution 4 0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0 1 0", "licensed under cc0 1 0 universal"),
    ("gpl", "gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license",
     "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "free and unencumbered software",
     "this is free and unencumbered software released into the public domain"),
)
RARE_WORDS = 6
AGREEING = 2
UNKNOWN = -1


@dataclass
class Template:
    """Words (as numbers) of a notice or name, and which of them are its key phrase."""

    label: str
    is_name: bool
    words: np.ndarray
    key: np.ndarray


@lru_cache(maxsize=1)
def _word_bytes() -> np.ndarray:
    inside = np.ones(256, bool)
    inside[:128] = False
    inside[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
    return inside


def _hashes(words: list[str]) -> np.ndarray:
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    lengths = np.array([len(w.encode()) for w in words])
    begins = np.cumsum(lengths + 1) - lengths - 1
    return span_hashes(raw, begins, begins + lengths, fold=True)


class Index:
    """The templates, the numbers of their words and, once words were counted, the entries of their rare words."""

    def __init__(self, names: tuple = NAMES, notices: tuple = NOTICES):
        texts = [(label, True, name, name) for label, name in names]
        texts += [(label, False, phrase, text) for label, phrase, text in notices]
        words = sorted({w for *_, text in texts for w in text.split()})
        hashes = _hashes(words)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        number = {words[k]: i for i, k in enumerate(order.tolist())}
        self.templates = []
        for label, is_name, phrase, text in texts:
            listed, sought = text.split(), phrase.split()
            at = next(i for i in range(len(listed)) if listed[i:i + len(sought)] == sought)
            self.templates.append(Template(label, is_name, np.array([number[w] for w in listed]),
                                           np.arange(at, at + len(sought))))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or UNKNOWN if no template has it."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, UNKNOWN)

    def weigh(self, documents: int, having: np.ndarray) -> None:
        """Enter each template's words of highest inverse document frequency; a name has one entry, a notice several."""
        rarity = np.log((1 + documents) / (1 + having))
        entries = []
        for t, template in enumerate(self.templates):
            distinct, first = np.unique(template.words, return_index=True)
            rarest = np.lexsort([distinct, -rarity[distinct]])[:1 if template.is_name else RARE_WORDS]
            for word in distinct[rarest]:
                entries += [(word, t, place) for place in np.flatnonzero(template.words == word)]
        table = np.array(sorted(entries))
        self.entry_template, self.entry_place = table[:, 1], table[:, 2]
        self.entry_begin = np.searchsorted(table[:, 0], np.arange(len(self.hashes) + 1))

    def find(self, words: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(template, first words, scores) of all matches in texts that begin at the words ``before``."""
        at = np.flatnonzero(words != UNKNOWN)
        at = at[self.entry_begin[words[at] + 1] > self.entry_begin[words[at]]]
        begin, count = self.entry_begin[words[at]], self.entry_begin[words[at] + 1] - self.entry_begin[words[at]]
        entry = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        start, hit = np.repeat(at, count) - self.entry_place[entry], self.entry_template[entry]
        text = np.searchsorted(before, np.repeat(at, count), side="right") - 1
        for t, template in enumerate(self.templates):
            mine = hit == t
            starts, first, agree = np.unique(start[mine], return_index=True, return_counts=True)
            enough = agree >= (1 if template.is_name else AGREEING)
            starts, owner = starts[enough], text[mine][first][enough]
            places = starts[:, None] + np.arange(len(template.words))
            inside = (places >= before[owner][:, None]) & (places < before[owner + 1][:, None])
            placed = inside & (words[np.clip(places, 0, len(words) - 1)] == template.words)
            found = placed[:, template.key].all(1)
            yield t, starts[found], placed[found].mean(1)


def _slices(texts: pa.Array, index: Index) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word numbers, words before each text) for slices of a text column."""
    for row, stop, raw, ends in text_slices(texts):
        begins, stops = word_spans(_word_bytes()[raw], ends)
        yield row, stop, index.number(span_hashes(raw, begins, stops, fold=True)), np.searchsorted(begins, ends)


def count_words(docs: DataFrame, index: Index) -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them have each word of the templates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, having = 0, np.zeros(len(index.hashes), np.int64)
        for batch in batches:
            for row, stop, words, before in _slices(batch["text"], index):
                at = np.flatnonzero(words != UNKNOWN)
                text = np.searchsorted(before, at, side="right") - 1
                once = np.unique(text * len(having) + words[at])
                having += np.bincount(once % len(having), minlength=len(having))
                total += stop - row
        yield pa.RecordBatch.from_arrays([pa.array([UNKNOWN, *range(len(having))], pa.int32()),
                                          pa.array([total, *having.tolist()], pa.int64())], names=["word", "documents"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word int, documents long").groupBy("word").agg(
        F.sum("documents").alias("documents"))
    found = {r["word"]: r["documents"] for r in counts.collect()}
    return found.get(UNKNOWN, 0), np.array([found.get(w, 0) for w in range(len(index.hashes))])


def scan_licenses(docs: DataFrame, names: tuple = NAMES, notices: tuple = NOTICES) -> DataFrame:
    """Replace text by n_words and matches, every place where a licence is named or its notice stands.

    A match has label, is_name, start (its first word, from 0) and score, the
    share of the template's words in place.  Words are runs of digits, ASCII
    letters, with A-Z as a-z, and code points beyond ASCII.  A notice needs its
    key phrase word for word and some of its rare words where they belong, so it
    may be cut off or reworded around the phrase.

    Whole texts are read, however long.  A null or empty text has no words and no
    matches.  Repeated rows and other columns pass through, except columns named
    n_words or matches, which are replaced.  An empty table gives an empty result.
    """
    index = Index(names, notices)
    index.weigh(*count_words(docs, index))
    kept = [c for c in docs.columns if c not in ("text", "n_words", "matches")]
    labels = np.array([t.label for t in index.templates])
    is_name = np.array([t.is_name for t in index.templates])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, words, before in _slices(batch["text"], index):
                which, starts, scores = [], [], []
                for t, start, score in index.find(words, before):
                    which.append(np.full(len(start), t))
                    starts.append(start)
                    scores.append(score)
                which, starts, scores = map(np.concatenate, (which, starts, scores))
                order = np.lexsort([which, starts])
                which, starts, scores = which[order], starts[order], scores[order]
                text = np.searchsorted(before, starts, side="right") - 1
                matches = pa.StructArray.from_arrays(
                    [pa.array(labels[which], pa.string()), pa.array(is_name[which]),
                     pa.array(starts - before[text], pa.int64()), pa.array(scores, pa.float64())],
                    names=["label", "is_name", "start", "score"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, before), pa.int32()), matches)
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(np.diff(before), pa.int64()), lists],
                                                 names=[*kept, "n_words", "matches"])

    shape = docs.select(*kept, F.lit(None).cast("long").alias("n_words"), F.lit(None).cast(
        "array<struct<label: string, is_name: boolean, start: long, score: double>>").alias("matches")).schema
    return docs.select(*kept, F.col("text").cast("string")).mapInArrow(scan, shape)


def license_marks(docs: DataFrame) -> DataFrame:
    """Per document: how often licences are named and where, their labels, and the score of the best match.

    base_labels are those of names, labels those of names and notices; both are
    distinct, sorted and joined by commas, and empty without a match.
    """
    listed: Column = F.col("matches.label")
    named = F.filter("matches", lambda m: m["is_name"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (scan_licenses(docs.select("doc_id", "text")).withColumn("named", named)
            .select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
                    F.array_min("named.start").alias("first_word"), F.array_max("named.start").alias("last_word"),
                    joined(F.col("named.label")).alias("base_labels"), joined(listed).alias("labels"),
                    F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score")))
