"""Token counts under a byte-pair vocabulary, many words at a time.

Texts are cut into pre-tokens that no vocabulary entry spans. The distinct pre-tokens
of a batch lie one after another in numpy arrays of symbols, cut wherever two characters stand
side by side in no vocabulary entry. Every round finds each part's pair with the lowest rank and merges all of them at once,
until no pair is left; the surviving symbols are the tokens. The few parts that are still very long
would take too many rounds and are merged alone, in the same order, with a priority queue.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import slices
from tracklake.session import prepare

SPACE = "▁"
TOKEN_LIMIT = 4096
_CACHE_WORDS = 300_000
_WIDE_WORD, _LONG_PART = 64, 1000
_NO_PAIR = np.iinfo(np.int64).max
_PRETOKEN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PairMerger:
    """Counts the tokens of pre-tokens under the pieces and scores of a sentencepiece BPE model."""

    def __init__(self, pieces: list[tuple[str, float]]):
        scores = dict(pieces)
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in scores):
            raise ValueError("a piece of this vocabulary spans words, which these pre-tokens would cut")
        symbols = sorted(set(scores) | set(itertools.chain.from_iterable(scores)))
        self.ids = {s: k for k, s in enumerate(symbols)}
        levels = {v: k for k, v in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted(
            (self.ids[p[:k]] * len(symbols) + self.ids[p[k:]], levels[v], self.ids[p])
            for p, v in scores.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        )
        self.keys, self.levels, self.merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T.copy()
        self.known = np.array([s in scores for s in symbols])
        self.size = len(symbols)
        beside = {self.ids[a] * self.size + self.ids[b] for p in scores for a, b in itertools.pairwise(p)}
        self.beside = np.array(sorted(beside), dtype=np.int64)
        self.pairs: dict[int, tuple[int, int]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; the rank of a pair that doesn't merge is ``_NO_PAIR``."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return np.where(hit, self.levels[at], _NO_PAIR), self.merged[at]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each (non-empty) pre-token; a character outside the vocabulary counts its UTF-8 bytes."""
        sizes = np.array([len(w) for w in words])
        chars = "".join(words)
        symbol = np.fromiter((self.ids.get(c, -1) for c in chars), dtype=np.int64, count=len(chars))
        code = np.frombuffer(chars.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        width = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        owner = np.repeat(np.arange(len(words)), sizes)
        weight = np.where((symbol >= 0) & self.known[symbol], 1, width)
        joined = owner[1:] == owner[:-1]
        # Only words of many characters need cutting; others take few rounds as they are.
        wide = np.flatnonzero(joined & (np.repeat(sizes, sizes)[1:] > _WIDE_WORD)) if sizes.max(initial=0) > _WIDE_WORD else []
        if len(wide):
            joined[wide] = np.isin(symbol[wide] * self.size + symbol[wide + 1], self.beside)
        word = np.concatenate([[0], np.cumsum(~joined)]) if len(chars) else owner
        parts = np.flatnonzero(np.concatenate([[True], ~joined])) if len(chars) else owner
        of_part, lengths = owner[parts], np.diff(np.append(parts, len(chars)))
        total = np.zeros(len(parts), dtype=np.int64)
        long = np.flatnonzero(lengths > _LONG_PART)
        for k in long:
            at = slice(parts[k], parts[k] + lengths[k])
            total[k] = self._count_long(symbol[at].tolist(), weight[at].tolist())
        if len(long):
            short = np.repeat(lengths <= _LONG_PART, lengths)
            symbol, weight, word = symbol[short], weight[short], word[short]
        self._count_parts(symbol, weight, word, total)
        return np.bincount(of_part, total, len(words)).astype(np.int64)

    def _count_long(self, symbol: list[int], weight: list[int]) -> int:
        """Tokens of one part: always merges the pair with the lowest rank, the first one among equals."""
        if not self.pairs:
            for key, level, merged in zip(self.keys.tolist(), self.levels.tolist(), self.merged.tolist()):
                self.pairs.setdefault(key, (level, merged))
        end = len(symbol)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < end:
                key = symbol[at] * self.size + symbol[after[at]]
                if key in self.pairs:
                    queue.append((self.pairs[key][0], at, key))

        for at in range(end):
            offer(at)
        heapq.heapify(queue)
        while queue:
            _, at, key = heapq.heappop(queue)
            gone = after[at]
            if symbol[at] < 0 or gone >= end or symbol[at] * self.size + symbol[gone] != key:
                continue
            symbol[at], symbol[gone] = self.pairs[key][1], -1
            weight[at], weight[gone] = 1, 0
            after[at] = after[gone]
            if after[at] < end:
                before[after[at]] = at
            for place in (before[at], at):
                known = len(queue)
                offer(place)
                if len(queue) > known:
                    heapq.heappush(queue, queue.pop())
        return sum(weight)

    def _count_parts(self, symbol: np.ndarray, weight: np.ndarray, word: np.ndarray, total: np.ndarray) -> None:
        """Adds the tokens of every part to ``total``; ``word`` numbers the part of each symbol."""
        rank, merged = self._next(symbol, word)
        while len(word):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank, starts)
            live = best < _NO_PAIR
            lengths = np.diff(np.append(starts, len(word)))
            total[word[starts[~live]]] = np.add.reduceat(weight, starts)[~live]
            hit = np.flatnonzero((rank == np.repeat(best, lengths)) & np.repeat(live, lengths))
            hit = hit[np.concatenate([[True], word[hit][1:] != word[hit][:-1]])] if len(hit) else hit
            symbol[hit], weight[hit] = merged[hit], 1
            keep = np.repeat(live, lengths)
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            changed = place[hit]
            symbol, weight, word, rank, merged = (x[keep] for x in (symbol, weight, word, rank, merged))
            around = np.union1d(changed, np.maximum(changed - 1, 0))
            if len(around):
                rank[around], merged[around] = self._next(symbol, word, around)

    def _next(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging the symbols at ``at`` (default: all) with their successors in the same word."""
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, merged = self._rank(symbol[at], symbol[after])
        return np.where((after > at) & (word[after] == word[at]), rank, _NO_PAIR), merged


class TokenCounter:
    """Tokens of whole texts; remembers the counts of pre-tokens between batches."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.merger, self.seen = PairMerger(pieces), {}

    def count(self, texts: list[str | None]) -> list[int]:
        words = [_PRETOKEN.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.seen) > _CACHE_WORDS:
            self.seen = {}
        new = list(set(itertools.chain.from_iterable(words)).difference(self.seen))
        if new:
            self.seen.update(zip(new, self.merger.count(new).tolist()))
        return [sum(map(self.seen.__getitem__, w)) for w in words]


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores that may be merged in a sentencepiece BPE model with byte fallback.

    Raises ValueError for models whose texts need more than replacing spaces before merging.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    probe = "  ﬁ ½　é  x "
    plain = [SPACE + probe.replace(" ", SPACE)] == ["".join(model.encode(probe, out_type=str))]
    if not plain or any(map(model.is_unused, ids)) or not any(map(model.is_byte, ids)):
        raise ValueError(f"{model_file} normalizes texts, has unused pieces or no byte fallback")
    special = (model.is_byte, model.is_control, model.is_unknown)
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids if not any(f(i) for f in special)]


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs``, from its whole text.

    Tokens are those of the sentencepiece library for ``model_file`` (read on the
    driver), without begin and end tokens. A null or empty text has none.
    Other columns are not read.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(read_pieces(model_file))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = pa.array(counter.count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"]
                )

    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return (
        docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), text.alias("text"))
        .mapInArrow(work, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
