"""Language identification: known words first, then ever shorter character n-grams.

The model holds the log frequency of words and of the n-grams inside them for
each language. A text's score is the sum over its words. A known word counts
with its own frequencies; an unseen one with the mean of its longest n-grams that
the model knows.

Some language always fits best, also for a text in one that was never learned. The share of known words
tells these apart.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import held_out, slices
from tracklake.session import prepare
from tracklake.sources.warehouse import snapshot

DOCS_PER_LANGUAGE = 3000
MAX_WORDS = 100_000
MAX_GRAMS = 60_000
LONGEST_GRAM = 4
UNKNOWN = "und"
_CACHE_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese letters: written without spaces, so that runs of them are rarely seen twice.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


@dataclass
class LanguageModel:
    """Log frequencies: one row for each known word or n-gram, one column for each language.

    ``seen`` tells which words occur in which language, and ``coverage`` which share of the letters of a new text
    in each language should belong to such words.
    """

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    seen: np.ndarray
    coverage: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def unseen(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of words the model doesn't know, from their longest known n-grams, and which of them count as seen all the same.

        These are runs of letters written without spaces, if the model knows two or more of them side by side.
        """
        found, counts, seen, known = [], [], [], self.grams.get
        for word in words:
            padded = f"_{word}_"
            own: list[int] = []
            for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
                own = [g for k in range(len(padded) - n + 1) if (g := known(padded[k : k + n])) is not None]
                if own:
                    break
            found.append(own)
            counts.append(len(own))
            seen.append(bool(own) and n > 1 and _UNSPACED.match(word) is not None)
        size = np.array(counts)
        out = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        some = np.flatnonzero(size)
        if len(some):
            flat = np.fromiter(itertools.chain.from_iterable(found), dtype=np.int64, count=int(size.sum()))
            starts = np.concatenate([[0], np.cumsum(size[some])[:-1]])
            out[some] = np.add.reduceat(self.gram_scores[flat], starts, axis=0) / size[some, None]
        return out, np.repeat(np.array(seen, dtype=bool)[:, None], len(self.languages), axis=1)


def _with_letters(words: Iterable[str], scores: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """For each word its scores, its letters in each language that has it, and its letters."""
    letters = np.array([len(w) for w in words], dtype=np.float32)[:, None]
    return np.concatenate([scores, seen * letters, letters], axis=1)


class Scorer:
    """Sums word scores over texts; remembers the scores of unseen words between batches."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.index = dict(self.model.words)
        self.scores = _with_letters(self.model.words, self.model.word_scores, self.model.seen)

    def totals(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language the sum of its words' log frequencies, and the share of known words.

        The share is that of their letters, relative to the model's ``coverage`` and at most 1.
        """
        words = [words_of(t) for t in texts]
        if len(self.index) > len(self.model.words) + _CACHE_WORDS:
            self._forget()
        new = sorted(set(itertools.chain.from_iterable(words)).difference(self.index))
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.scores = np.concatenate([self.scores, _with_letters(new, *self.model.unseen(new))])
        size = np.array([len(w) for w in words])
        out = np.zeros((len(words), self.scores.shape[1]))
        some = np.flatnonzero(size)
        if len(some):
            rows = map(self.index.__getitem__, itertools.chain.from_iterable(words))
            flat = np.fromiter(rows, dtype=np.int64, count=int(size.sum()))
            starts = np.concatenate([[0], np.cumsum(size[some])[:-1]])
            out[some] = np.add.reduceat(self.scores[flat], starts, axis=0, dtype=np.float64)
        languages = len(self.model.languages)
        expected = np.maximum(1, out[:, -1:]) * self.model.coverage
        return out[:, :languages], np.minimum(1, out[:, languages:-1] / expected)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts: Counter = Counter()
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                counts.update((lang, w) for w in words_of(text))
            rows = [(lang, w, n) for (lang, w), n in counts.items()]
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, types)], ["lang", "item", "n"]
            )


def _table(counts: DataFrame, most: int | None, languages: list[str]) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """The most frequent items (None: all), their smoothed log frequencies in each language, and how often they occur there."""
    names = [f"l{k}" for k in range(len(languages))]
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n"))).alias(c) for c, lang in zip(names, languages)]
    rows = counts.groupBy("item").agg(F.sum("n").alias("total"), *by_language)
    rows = rows if most is None else rows.orderBy(F.desc("total"), "item").limit(most)
    rows = rows.fillna(0, names).select("item", *names).toPandas()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    size = np.array([totals[lang] for lang in languages]) + 0.5 * max(1, len(rows))
    found = rows[names].to_numpy(dtype=np.float64)
    return {w: k for k, w in enumerate(rows["item"])}, np.log((found + 0.5) / size).astype(np.float32), found


def _coverage(words: DataFrame, known: dict[str, int], found: np.ndarray, languages: list[str]) -> np.ndarray:
    """For each language the expected share of known words in new texts, by letters.

    By Good and Turing's estimate, new words are as frequent as those seen once.
    """
    letters = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum(F.col("n") * F.length("item")).alias("n")).collect()}
    length = np.array([len(w) for w in known], dtype=np.float64)
    again = (np.where(found > 1, found, 0) * length[:, None]).sum(axis=0)
    return np.maximum(0.01, again / np.array([letters[lang] for lang in languages]))


def fit(
    spark: SparkSession,
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    most_words: int | None = MAX_WORDS,
    most_grams: int | None = MAX_GRAMS,
) -> LanguageModel:
    """A model of the languages in ``docs.lang``, learned from about ``docs_per_language`` documents of each.

    The documents are drawn by a hash of doc_id. The held-out fifth, and rows with
    a null text or lang, are never read. The model holds the ``most_words`` most frequent words
    and ``most_grams`` n-grams, or all of them if None; rarer words are scored by their n-grams.
    """
    prepare(spark)
    known = docs.select(F.col("doc_id"), F.col("lang").cast("string"), F.col("text").cast("string")).filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))
    )
    shares = known.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(snapshot(spark, shares, "language-shares"), "lang").filter(draw < F.col("share"))
    words = sample.select("lang", "text").mapInArrow(_count_words, "lang string, item string, n long")
    words = snapshot(spark, words.groupBy("lang", "item").agg(F.sum("n").alias("n")), "language-words")
    padded = words.withColumn("item", F.concat(F.lit("_"), "item", F.lit("_")))
    lengths = F.array(*[F.lit(n) for n in range(1, LONGEST_GRAM + 1)])
    grams = (
        padded.withColumn("size", F.explode(lengths))
        .filter("size <= length(item)")
        .select("lang", "n", F.explode(F.expr("transform(sequence(1, length(item) - size + 1), k -> substring(item, k, size))")).alias("item"))
        .groupBy("lang", "item")
        .agg(F.sum("n").alias("n"))
    )
    grams = snapshot(spark, grams, "language-grams")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    known, scores, found = _table(words, most_words, languages)
    coverage = _coverage(words, known, found, languages)
    return LanguageModel(languages, known, scores, found > 0, coverage, *_table(grams, most_grams, languages)[:2])


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, known) of every row of ``docs``, from its whole text.

    ``score`` is the predicted language's share of the likelihood over all
    languages. ``known`` is the share of its words that the predicted language has, relative to what a new text
    in that language should reach, from 0 to 1; it is low for texts in a language never learned. A null text, a text without letters, and any text under a model
    without languages get ``und`` and 0 in both. Equal likelihoods go to the first
    language in code point order. Other columns are not read.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, languages = Scorer(shared.value), shared.value.languages
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                if languages:
                    totals, shares = scorer.totals(texts)
                    best = totals.argmax(axis=1)
                    sure = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
                pred = [languages[best[k]] if languages and has_letter(t) else UNKNOWN for k, t in enumerate(texts)]
                score = [0.0 if p == UNKNOWN else float(sure[k]) for k, p in enumerate(pred)]
                known = [0.0 if p == UNKNOWN else float(shares[k, best[k]]) for k, p in enumerate(pred)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("held_out"), pa.array(pred, pa.string()),
                        pa.array(score, pa.float64()), pa.array(known, pa.float64()),
                    ],
                    ["doc_id", "held_out", "lang_pred", "score", "known"],
                )

    return docs.select(
        F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string")
    ).mapInArrow(work, "doc_id long, held_out boolean, lang_pred string, score double, known double")
