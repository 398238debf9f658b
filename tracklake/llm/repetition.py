"""Stretches of a text in which the same words come again and again.

The words of a text are appended one by one. Whenever a power-of-two block of words is complete,
its catcher looks for a square that ends there: the words before it, repeated at a distance
of one to two blocks. A caught square opens a run, and every further word is compared
with the word one period before it until one differs. As each run of four periods or more ends a block
after its third period, none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import slices
from tracklake.session import prepare

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Distance to the word's last place, for words that are new.
_NEW = 1 << 62


def nearest_repeat(words: list, size: int) -> int:
    """The smallest distance below ``size`` at which the last ``size`` words also stood before; 0 if there is none.

    Compares suffixes: ``same[d]`` is how many words before the end and before the end less ``d`` agree.
    """
    back = words[: -2 * size - 1 : -1]
    same = [0] * size
    left = right = 0
    for d in range(1, min(size, len(back) - size + 1)):
        k = min(same[d - left], right - d) if d < right else 0
        if d + k >= right:
            while d + k < len(back) and back[k] == back[d + k]:
                k += 1
            left, right = d, d + k
        if k >= size:
            return d
        same[d] = k
    return 0


class SquareCatcher:
    """All runs of a growing list of words: ``append`` every word, then ``finish``.

    ``runs`` holds (start, length, period) of every stretch with smallest period q that has at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods and can't be extended.
    """

    def __init__(self) -> None:
        self.words: list = []
        self.runs: list[tuple[int, int, int]] = []
        self._last: dict = {}
        self._open: dict[int, int] = {}
        self._before: list[int] = []
        self._latest: list[int] = []

    def append(self, word) -> None:
        words, at = self.words, len(self.words)
        if self._open:
            for period in [q for q in self._open if words[at - q] != word]:
                self._close(period, at)
        gap = at - self._last.get(word, at - _NEW)
        self._last[word] = at
        words.append(word)
        end, level = at + 1, 0
        while True:
            if level == len(self._latest):
                self._latest.append(_NEW)
                self._before.append(_NEW)
            before = self._before[level] = self._latest[level]
            self._latest[level] = gap
            gap = max(before, gap)
            if gap < 2 << level:
                self._catch(1 << level)
            if end & 1:
                break
            end >>= 1
            level += 1

    def _catch(self, block: int) -> None:
        """The catcher of a complete block: opens the run of a square with a period of one to two blocks that ends here.

        It is only asked when each of the last two blocks' words stood less than two blocks earlier.
        """
        words, end = self.words, len(self.words)
        if any(q < 2 * block and end - start >= 2 * block + q for q, start in self._open.items()):
            return
        period = nearest_repeat(words, 2 * block)
        if period < block or period in self._open:
            return
        start = end - 2 * block - period
        while start > 0 and words[start - 1] == words[start - 1 + period]:
            start -= 1
        self._open[period] = start

    def _close(self, period: int, end: int) -> None:
        length = end - self._open.pop(period, end)
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            self.runs.append((end - length, length, period))

    def finish(self) -> list[tuple[int, int, int]]:
        """Closes the runs that reach the end and returns all, by start, then period."""
        for period in list(self._open):
            self._close(period, len(self.words))
        self.runs.sort(key=lambda run: (run[0], run[2]))
        return self.runs


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``."""
    catcher = SquareCatcher()
    for word in words:
        catcher.append(word)
    return catcher.finish()


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of every run: a word that any run repeats is dropped."""
    kept, done = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:first]
        done = max(done, end)
    return kept + words[done:]


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most periods, compared exactly; the first one among equals."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` and its text with each run cut to its first period.

    Returns doc_id, ``runs`` (start, length and period in words, from 0), the strongest run's ``start``, ``length``,
    ``period`` and ``exponent_milli`` (a thousand times its number of periods), and ``collapsed``, the kept words
    joined by single spaces. Words are separated by ASCII white space. A null or empty
    text has no runs and an empty collapsed text; the strongest run's columns are then null. Each row is judged alone, so repeated
    rows and null ids are kept as they are, and other columns are not read.
    """
    prepare(spark)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, best, texts = [], [], []
                for text in part.column("text").to_pylist():
                    words = (text or "").encode().split()
                    runs = find_runs(words)
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    best.append(_strongest(runs) or (None, None, None))
                    texts.append(b" ".join(collapse(words, runs)).decode())
                start, length, period = (pa.array(c, pa.int64()) for c in zip(*best))
                milli = pa.array([r[1] * 1000 // r[2] if r[2] else None for r in best], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, kind), start, length, period, milli, pa.array(texts, pa.string())],
                    ["doc_id", "runs", "start", "length", "period", "exponent_milli", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work,
        "doc_id long, runs array<struct<start:long,length:long,period:long>>, start long, length long, period long, "
        "exponent_milli long, collapsed string",
    )
