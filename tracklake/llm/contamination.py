"""Benchmark items that leaked into training texts.

The test items form an inverted index with BM25 weights, each item's scaled so that the item
itself scores 1. Every passage of every text is a query. Block maxima first bound the score
that a passage can reach in each block of items; passages that may pass the
threshold then go through block-max WAND. What is retrieved is verified: the text
around the passage must hold the item's question and answer, word run by word run.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import ascii_words, slices
from tracklake.session import prepare

THRESHOLD = 0.5
SHINGLE_WORDS = 5
OVERLAP = 0.8
PART_OVERLAP = 0.5
BLOCK_ITEMS = 2
ITEMS_PER_INDEX = 512
ITEMS_PER_PASS = 16_384
K1, B = 1.2, 0.75


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words; of fewer words, the whole sequence."""
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words up to the last question mark and those after it; without one, two halves."""
    head, mark, tail = text.rpartition("?")
    question, answer = ascii_words(head + mark), ascii_words(tail)
    if not question or not answer:
        words = ascii_words(text)
        question, answer = words[: len(words) // 2], words[len(words) // 2 :]
    return question, answer


def passage_step(words: int) -> int:
    """Half the passage in which an item of so many words is looked for: 64 words, 256, 1024 and so on.

    It depends on the item alone, so that other items of the benchmark don't change where it is found.
    """
    step = 64
    while step < words:
        step *= 4
    return step


class ItemIndex:
    """BM25 postings of some test items, in blocks with the largest weight of each word."""

    def __init__(self, items: list[tuple[int, str]], frequency: dict[bytes, int], total: int, mean_words: float, step: int = 64):
        #: Words of half a passage, at least as many as any item has.
        self.step = step
        self.ids = [i for i, _ in items]
        self.words = [ascii_words(t) for _, t in items]
        self.parts = [tuple(map(shingles, question_and_answer(t))) for _, t in items]
        self.whole = [shingles(w) for w in self.words]
        self.term: dict[bytes, int] = {}
        postings: list[list[tuple[int, float]]] = []
        for at, words in enumerate(self.words):
            weights = {}
            for w in set(words):
                tf, df = words.count(w), frequency.get(w, 1)
                idf = math.log(1 + (total - df + 0.5) / (df + 0.5))
                weights[w] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean_words))
            scale = sum(weights.values())
            for w, weight in weights.items():
                t = self.term.setdefault(w, len(postings))
                if t == len(postings):
                    postings.append([])
                postings[t].append((at, weight / scale))
        self.items = [[i for i, _ in p] for p in postings]
        self.weights = [[w for _, w in p] for p in postings]
        #: Largest weight of each word in each block of items; the last row is for unknown words.
        self.block_max = np.zeros((len(postings) + 1, -(-len(items) // BLOCK_ITEMS)), dtype=np.float32)
        for t, p in enumerate(postings):
            for i, w in p:
                self.block_max[t, i // BLOCK_ITEMS] = max(self.block_max[t, i // BLOCK_ITEMS], w)
        self.most = self.block_max.max(axis=1, initial=0).tolist()

    def passages(self, terms: np.ndarray, starts: np.ndarray, threshold: float) -> np.ndarray:
        """Which passages may hold an item.

        ``terms`` are the word numbers of all steps of text, ``starts`` where each
        step begins; a passage is a step with the one after it.
        """
        step = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(terms))))
        distinct = np.unique(step * len(self.block_max) + terms)
        step, terms = np.divmod(distinct, len(self.block_max))
        bound = np.zeros((len(starts) + 1, self.block_max.shape[1]), dtype=np.float32)
        if len(step):
            first = np.flatnonzero(np.concatenate([[True], step[1:] != step[:-1]]))
            bound[step[first]] = np.add.reduceat(self.block_max[terms], first, axis=0)
        return (bound[:-1] + bound[1:]).max(axis=1, initial=0) >= threshold - 1e-4

    def search(self, words: list[bytes], threshold: float) -> list[tuple[int, float]]:
        """Items (by position) that score at least ``threshold`` for a passage, by block-max WAND."""
        lists = [[t, 0] for t in {self.term[w] for w in words if w in self.term}]
        found = []
        while lists:
            lists.sort(key=lambda x: self.items[x[0]][x[1]])
            reach, last = 0.0, None
            for k, (t, _) in enumerate(lists):
                reach += self.most[t]
                if reach >= threshold - 1e-4:
                    last = k
                    break
            if last is None:
                break
            pivot = self.items[lists[last][0]][lists[last][1]]
            while last + 1 < len(lists) and self.items[lists[last + 1][0]][lists[last + 1][1]] == pivot:
                last += 1
            block = pivot // BLOCK_ITEMS
            if sum(float(self.block_max[t, block]) for t, _ in lists[: last + 1]) < threshold - 1e-4:
                after = self.items[lists[last + 1][0]][lists[last + 1][1]] if last + 1 < len(lists) else math.inf
                to = min((block + 1) * BLOCK_ITEMS, after)
            elif self.items[lists[0][0]][lists[0][1]] == pivot:
                score = sum(self.weights[t][at] for t, at in lists[: last + 1])
                if score >= threshold - 1e-9:
                    found.append((pivot, score))
                to = pivot + 1
            else:
                to = pivot
            for own in lists[: last + 1]:
                own[1] = bisect_left(self.items[own[0]], to, own[1])
            lists = [x for x in lists if x[1] < len(self.items[x[0]])]
        return found

    def verify(self, item: int, words: list[bytes]) -> tuple[float, float, float]:
        """Shares of the item's, its question's and its answer's word runs that ``words`` holds."""
        runs = {n: shingles(words, n) for n in {len(r) for s in (self.whole[item], *self.parts[item]) for r in s}}
        def share(own: set) -> float:
            return sum(r in runs[len(r)] for r in own) / max(1, len(own))

        return share(self.whole[item]), *map(share, self.parts[item])


def _leaks(index: ItemIndex, texts: list[list[bytes]], threshold: float) -> Iterator[tuple[int, int, float, float, float, float]]:
    """(text, item id, score, overlap, question overlap, answer overlap) of everything that is verified."""
    size, unknown = index.step, len(index.block_max) - 1
    terms = np.fromiter((index.term.get(w, unknown) for words in texts for w in words), dtype=np.int64)
    steps = [(k, s) for k, words in enumerate(texts) for s in range(0, len(words), size)]
    begin = np.cumsum([0, *map(len, texts)])
    if not steps:
        return
    best: dict[tuple[int, int], tuple[float, ...]] = {}
    for p in np.flatnonzero(index.passages(terms, np.array([begin[k] + s for k, s in steps]), threshold)):
        k, s = steps[p]
        for item, score in index.search(texts[k][s : s + 2 * size], threshold):
            shares = index.verify(item, texts[k][max(0, s - size) : s + 3 * size])
            if shares[0] >= OVERLAP and min(shares[1:]) >= PART_OVERLAP:
                best[k, item] = max(best.get((k, item), (0.0,)), (score, *shares))
    for (k, item), values in best.items():
        yield k, index.ids[item], *values


def _frequency(items: DataFrame) -> DataFrame:
    """(word, n): in how many items each word occurs."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_distinct(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    return items.select(F.explode(words).alias("word")).filter("word <> ''").groupBy("word").agg(F.count("*").alias("n"))


def find_leaks(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """(doc_id, item_id, score, overlap, question_overlap, answer_overlap) of every text that holds a test item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item counts as
    leaked when a passage scores ``threshold`` of the item's own score, and at
    least 0.8 of its runs of five words, and half of those of its question and of its answer,
    stand there. Word numbers and counts of the index come from all items. Items
    are indexed in passes of at most about ``ITEMS_PER_PASS``, so a benchmark of
    any size is searched in full. Null texts, and items without words, match
    nothing. Repeated rows give repeated results. Other columns are not read.
    """
    prepare(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    total = items.count()
    frequency = _frequency(items)
    mean_words = (frequency.agg(F.sum("n")).first()[0] or 1) / max(1, total)
    passes = max(1, -(-total // ITEMS_PER_PASS))
    found = []
    for k in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = sorted((r["item_id"], r["text"]) for r in own.collect() if r["item_id"] is not None and ascii_words(r["text"]))
        counts = frequency if passes == 1 else frequency.join(_frequency(own).select("word"), "word", "left_semi")
        counted = {r["word"].encode(): r["n"] for r in counts.collect()}
        by_step: dict[int, list[tuple[int, str]]] = {}
        for row in rows:
            by_step.setdefault(passage_step(len(ascii_words(row[1]))), []).append(row)
        indexes = [
            ItemIndex(own[c : c + ITEMS_PER_INDEX], counted, total, mean_words, step)
            for step, own in sorted(by_step.items()) for c in range(0, len(own), ITEMS_PER_INDEX)
        ]
        found.append(_search_texts(spark, docs, indexes, threshold))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


_NAMES = ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"]


def _search_texts(spark: SparkSession, docs: DataFrame, indexes: list[ItemIndex], threshold: float) -> DataFrame:
    shared = spark.sparkContext.broadcast(indexes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_pylist()
                texts = [ascii_words(t) for t in part.column("text").to_pylist()]
                rows = [(ids[k], *rest) for index in shared.value for k, *rest in _leaks(index, texts, threshold)]
                if rows:
                    types = [pa.int64()] * 2 + [pa.float64()] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double"
    )
