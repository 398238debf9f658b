"""License and copyright notices, found by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words. A block matches a template when it
holds at least the template's share of its distinct words. Words are ordered from rare
to frequent over the whole corpus, which gives three exact filters: a match must
hold one of the template's few rarest words (prefix), enough template words at all
(length), and enough after the first common one (position). Templates that
are phrases must also stand word by word in the block; these places are counted.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import ascii_words, slices
from tracklake.session import prepare


@dataclass(frozen=True)
class Template:
    """A notice to find: its words, the least share of them a block must hold, and whether they must be consecutive.

    ``names`` are words that tell it from notices of other licenses; a block must hold them all.
    """

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False
    names: str = ""


PHRASES = [
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
]
#: Usual wordings of notices.
NOTICES = [
    Template("mit", "released under the MIT License", names="MIT License"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2.0", "licensed under the Apache License Version 2.0", names="Apache License"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", 1.0),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", 1.0),
    Template("gpl", "licensed under the GNU General Public License", names="GNU General Public License"),
    Template("mpl-2.0", "subject to the terms of the Mozilla Public License v 2.0", names="Mozilla Public License"),
]


@dataclass(frozen=True)
class Match:
    template: Template
    share: float
    starts: tuple[int, ...]


class TemplateJoin:
    """Finds all blocks of a text that contain enough of a template."""

    def __init__(self, templates: list[Template], frequency: dict[bytes, int]):
        self.templates = templates
        self.words = [ascii_words(t.text) for t in templates]
        vocabulary = sorted(set().union(*self.words), key=lambda w: (frequency.get(w, 0), w))
        self.order = {w: k for k, w in enumerate(vocabulary)}
        self.sorted = [sorted({self.order[w] for w in own}) for own in self.words]
        self.names = [{self.order[w] for w in ascii_words(t.names)} for t in templates]
        self.need = [math.ceil(t.share * len(own) - 1e-9) for t, own in zip(templates, self.sorted)]
        self.prefix: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (own, need) in enumerate(zip(self.sorted, self.need)):
            for at, token in enumerate(own[: len(own) - need + 1]):
                self.prefix[token].append((k, at))
        self.rare = {vocabulary[t] for t in self.prefix}
        self.step = max(map(len, self.words))

    def _blocks(self, words: list[bytes]) -> list[int]:
        """Numbers of the blocks with a prefix word; block k holds two steps of words from k steps on."""
        steps = {i // self.step for i, w in enumerate(words) if w in self.rare}
        return sorted(steps | {k - 1 for k in steps if k})

    def matches(self, words: list[bytes]) -> Iterator[Match]:
        for k in self._blocks(words):
            base = k * self.step
            block = words[base : base + 2 * self.step]
            tokens = sorted({self.order[w] for w in block if w in self.order})
            tried = set()
            for place, token in enumerate(tokens):
                for t, at in self.prefix.get(token, ()):
                    own, need = self.sorted[t], self.need[t]
                    if t in tried or len(tokens) < need:
                        continue
                    tried.add(t)
                    if min(len(own) - at, len(tokens) - place) < need:
                        continue
                    common = len(set(own).intersection(tokens))
                    if common >= need and self.names[t].issubset(tokens):
                        starts = self._places(self.words[t], block, base) if self.templates[t].phrase else ()
                        if starts or not self.templates[t].phrase:
                            yield Match(self.templates[t], common / len(own), starts)

    @staticmethod
    def _places(phrase: list[bytes], block: list[bytes], base: int) -> tuple[int, ...]:
        first, n = phrase[0], len(phrase)
        return tuple(base + i for i, w in enumerate(block) if w == first and block[i : i + n] == phrase)


def word_frequency(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a (small) vocabulary occurs in all texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    counts.update(filter(vocabulary.__contains__, ascii_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counted = docs.select(F.col("text").cast("string")).mapInArrow(work, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_notices(
    spark: SparkSession, docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES
) -> DataFrame:
    """One row for every row of ``docs`` with what its whole text holds.

    Columns: doc_id; n_words; n_base, the places of ``phrases``; first_word and last_word,
    the smallest and largest word number where one starts (null if none);
    base_labels and labels, sorted and comma-joined, without and with those of
    ``notices`` (empty if none); score, the largest share of a template found (0 if none). A null
    text counts as empty. Other columns than doc_id and text are not read.
    """
    prepare(spark)
    templates = [*phrases, *notices]
    frequency = word_frequency(docs, set().union(*[ascii_words(t.text) for t in templates]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join = TemplateJoin(templates, frequency)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [_summary(ascii_words(t), join) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)]], ["doc_id", *_NAMES]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


_NAMES = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
_TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]


def _summary(words: list[bytes], join: TemplateJoin) -> tuple:
    found = list(join.matches(words))
    places = {(m.template.label, m.template.text, s) for m in found for s in m.starts}
    starts = [s for _, _, s in places]
    base = {m.template.label for m in found if m.starts}
    return (
        len(words),
        len(places),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {m.template.label for m in found})),
        max((m.share for m in found), default=0.0),
    )
