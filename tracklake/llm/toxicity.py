"""Toxic passages by a linear-chain conditional random field.

Labels mark whole documents, so token labels come first: a word of a toxic document is
labelled toxic if it, or a beginning of it, is far more frequent in toxic documents than in others.
The field learns from these labelled tokens to tag every word as toxic or clean, from the
word, its beginnings, and the words beside it. Its forward-backward marginals give the offending
places, and their sum over a document gives the document's score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import slices
from tracklake.session import prepare
from tracklake.sources.warehouse import snapshot

SAMPLE_DOCS = 6000
WINDOWS, WINDOW_WORDS = 6, 24
BUCKETS = 1 << 18
PREFIXES = (3, 4, 5, 6, 8)
OWN = len(PREFIXES) + 1
STEPS, BATCH_WINDOWS, LEARNING_RATE = 500, 512, 0.2
FLAG_SCORE = 0.3
#: A word beginning counts as toxic if its log-likelihood ratio and its ratio of document shares reach these.
LEAST_EVIDENCE, LEAST_RATIO = 15.0, 4.0

_WORD = re.compile(r"[^\W\d_]+")
SPANS = "array<struct<start:int,end:int,probability:double>>"


def held_out(doc_id: Column) -> Column:
    """The fixed quarter of all documents that the field never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def word_features(words: list[str]) -> np.ndarray:
    """Feature buckets of every word: its beginnings, the whole word, and the word as a left and a right neighbour."""
    out = np.empty((len(words), OWN + 2), dtype=np.int32)
    for k, word in enumerate(words):
        word = word.lower()
        keys = [word[:n] for n in PREFIXES] + [f"{word} ", f"<{word}", f">{word}"]
        out[k] = [zlib.crc32(key.encode("utf-8", "replace")) % BUCKETS for key in keys]
    return out


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of all texts in order, as numbers into the distinct words, and how many words every text has."""
    found = [_WORD.findall(text or "") for text in texts]
    coded = pa.array([w for words in found for w in words], pa.string()).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), np.array([len(w) for w in found], dtype=np.int64), coded.dictionary.to_pylist()


def _steps(emit: np.ndarray, first: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The 2 x 2 matrix of every word: from the state before it to its own, times its emission. A chain's first word forgets what was before."""
    step = move[None] * emit[:, None, :]
    step[first] = emit[first][:, None, :]
    return step


def forward(emit: np.ndarray, first: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Normalised forward messages over chains that lie end to end; ``first`` marks where each begins.

    The words are cut into equal blocks that advance side by side: once to get
    every block's product, then again from the true message at its start.
    """
    n = len(emit)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    steps = np.ones((blocks * length, 2, 2))
    steps[:n] = _steps(emit, first, move)
    steps = steps.reshape(blocks, length, 2, 2)
    product = np.broadcast_to(np.eye(2), (blocks, 2, 2))
    for k in range(length):
        product = product @ steps[:, k]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    enter = np.empty((blocks, 2))
    state = np.array([0.5, 0.5])
    for b in range(blocks):
        enter[b] = state
        state = state @ product[b]
        state = state / state.sum()
    out = np.empty((blocks, length, 2))
    for k in range(length):
        enter = (enter[:, None, :] @ steps[:, k])[:, 0]
        enter = enter / enter.sum(axis=1, keepdims=True)
        out[:, k] = enter
    return out.reshape(-1, 2)[:n]


def marginals(scores: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and of each pair of states of the word before it and itself.

    ``scores`` are the log odds each word has by itself, ``move`` the 2 x 2 weights from state to state. Pairs at
    a chain's first word are zero.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((0, 2, 2))
    toxic = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    emit = np.stack([1 - toxic, toxic], axis=1)
    last = np.roll(first, -1)
    last[-1] = True
    ahead = forward(emit, first, move)
    behind = forward(emit[::-1], last[::-1], move.T)[::-1] / emit
    single = ahead * behind
    pair = np.zeros((len(scores), 2, 2))
    pair[1:] = ahead[:-1, :, None] * move[None] * (emit * behind)[1:, None, :]
    pair[first] = 0
    total = pair.sum(axis=(1, 2), keepdims=True)
    return single[:, 1] / single.sum(axis=1), np.divide(pair, total, out=pair, where=total > 0)


def _chain_starts(sizes: np.ndarray) -> np.ndarray:
    first = np.zeros(int(sizes.sum()), dtype=bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return first


def _beside(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that have a left neighbour in their chain, and words that have a right one."""
    right = np.roll(~first, -1)
    right[-1:] = False
    return np.flatnonzero(~first), np.flatnonzero(right)


@dataclass
class ToxicField:
    """Weights of the field, and of the document score over its marginals."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS + 1, np.float32))
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def scores(self, features: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of every word by itself, from ``word_features`` of the distinct words."""
        own = self.weights[features[:, :OWN]].sum(axis=1, dtype=np.float64) + self.weights[BUCKETS]
        out = own[ids]
        left, right = _beside(first)
        out[left] += self.weights[features[:, OWN]][ids[left - 1]]
        out[right] += self.weights[features[:, OWN + 1]][ids[right + 1]]
        return out

    def fit(self, windows: list[np.ndarray], labels: list[np.ndarray], seed: int = 11) -> ToxicField:
        """Adagrad on the likelihood of labelled windows; a window holds the features of its words, a row each."""
        draw = np.random.default_rng(seed)
        seen, seen_move = np.full(BUCKETS + 1, 1e-9), np.full((2, 2), 1e-9)
        self.weights[BUCKETS] = -3
        for _ in range(STEPS):
            pick = draw.choice(len(windows), size=min(BATCH_WINDOWS, len(windows)), replace=False)
            features = np.concatenate([windows[k] for k in pick])
            y = np.concatenate([labels[k] for k in pick]).astype(np.int64)
            first = _chain_starts(np.array([len(windows[k]) for k in pick]))
            slope, slope_move = self.gradients(features, y, first)
            touched = np.flatnonzero(slope)
            seen[touched] += slope[touched] ** 2
            self.weights[touched] += (LEARNING_RATE * slope[touched] / np.sqrt(seen[touched])).astype(np.float32)
            seen_move += slope_move**2
            self.move += LEARNING_RATE * slope_move / np.sqrt(seen_move)
        return self

    def gradients(self, features: np.ndarray, y: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the mean log-likelihood of the states ``y``, by every weight and by ``move``."""
        toxic, pair = marginals(self.scores(features, np.arange(len(y)), first), first, np.exp(self.move))
        miss = (y - toxic) / len(y)
        left, right = _beside(first)
        at = np.concatenate([features[:, :OWN].ravel(), features[left - 1, OWN], features[right + 1, OWN + 1], np.full(len(y), BUCKETS)])
        by = np.concatenate([np.repeat(miss, OWN), miss[left], miss[right], miss])
        real = np.zeros((2, 2))
        np.add.at(real, (y[left - 1], y[left]), 1)
        return np.bincount(at, by, BUCKETS + 1), (real - pair.sum(axis=0)) / len(y)


def _summary(toxic: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What the document score looks at: how many toxic words are expected, the most certain one, and the length."""
    ends = np.cumsum(sizes)
    some = sizes > 0
    total, most = np.zeros(len(sizes)), np.zeros(len(sizes))
    if some.any():
        starts = (ends - sizes)[some]
        total[some], most[some] = np.add.reduceat(toxic, starts), np.maximum.reduceat(toxic, starts)
    return np.stack([np.ones(len(sizes)), np.log(total + 0.01), most, np.log1p(sizes)], axis=1)


def _tagged(model: ToxicField, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes, words = tokens(texts.to_pylist())
    first = _chain_starts(sizes)
    return marginals(model.scores(word_features(words), ids, first), first, np.exp(model.move))[0], sizes


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method with a slight pull to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w)
    return w


def _toxic_beginnings(sample: DataFrame, toxic_docs: int, clean_docs: int) -> np.ndarray:
    """Whether each feature bucket is a word or word beginning typical of toxic documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic, np.unique(word_features(list(set(_WORD.findall(text or ""))))[:, :OWN])] += 1
        used = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])], ["bucket", "toxic", "clean"])

    rows = (
        sample.mapInArrow(count, "bucket long, toxic long, clean long")
        .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 1").toPandas()
    )
    a, b = rows["toxic"].to_numpy(float), rows["clean"].to_numpy(float)
    n, m = max(1, toxic_docs), max(1, clean_docs)

    def fits(k: np.ndarray, total: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return k * np.log(share) + (total - k) * np.log(1 - share)

    both = (a + b) / (n + m)
    evidence = 2 * (fits(a, n, a / n) + fits(b, m, b / m) - fits(a, n, both) - fits(b, m, both))
    typical = np.zeros(BUCKETS, dtype=bool)
    typical[rows["bucket"].to_numpy(np.int64)[(evidence >= LEAST_EVIDENCE) & (a / n >= LEAST_RATIO * b / m)]] = True
    return typical


def _windows(typical: np.ndarray):
    """Labelled windows of every document: those around suspicious words first, then others spread over the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts, states = [], [], []
            for doc, text, toxic in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic"))):
                ids, _, words = tokens([text])
                if not len(ids):
                    continue
                features = word_features(words)
                suspect = typical[features[:, :OWN]].any(axis=1)[ids]
                held = np.unique(np.flatnonzero(suspect) // WINDOW_WORDS)
                spread = np.linspace(0, (len(ids) - 1) // WINDOW_WORDS, WINDOWS).astype(np.int64)
                held = held[np.linspace(0, len(held) - 1, min(len(held), WINDOWS - 2)).astype(np.int64)] if len(held) else held
                for k in dict.fromkeys([*held.tolist(), *spread.tolist()][:WINDOWS]):
                    at = slice(k * WINDOW_WORDS, (k + 1) * WINDOW_WORDS)
                    docs.append(doc)
                    parts.append(features[ids[at]].tobytes())
                    states.append((suspect[at] & bool(toxic)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(parts, pa.binary()), pa.array(states, pa.binary())], ["doc_id", "features", "states"]
            )

    return cut


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicField | None:
    """A field learned from about ``sample_docs`` documents that ``labels(doc_id, toxic)`` marks as 1 or 0.

    The documents are drawn by a hash of doc_id, never from the held-out quarter.
    At most six windows of 24 words of each reach the driver, whatever its length. Null ids and labels are
    left out. None if the labels don't hold both kinds.
    """
    prepare(spark)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))
    ).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample_docs / max(1, known.count())
    drawn = snapshot(spark, known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share), "toxicity-labels")
    sample = snapshot(spark, docs.select("doc_id", F.col("text").cast("string")).join(drawn, "doc_id"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    typical = _toxic_beginnings(sample, sizes[1], sizes[0])
    rows = sample.mapInArrow(_windows(typical), "doc_id long, features binary, states binary").toPandas().sort_values(["doc_id", "features"])
    if rows.empty:
        return None
    model = ToxicField().fit(
        [np.frombuffer(b, np.int32).reshape(-1, OWN + 2) for b in rows["features"]], [np.frombuffer(b, bool) for b in rows["states"]]
    )
    shared = spark.sparkContext.broadcast(model)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                seen = _summary(*_tagged(shared.value, part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), *(pa.array(c) for c in seen.T)], ["toxic", "a", "b", "c", "d"])

    seen = sample.select("toxic", "text").mapInArrow(summarize, "toxic int, a double, b double, c double, d double").toPandas()
    seen = seen.sort_values(list(seen.columns))
    model.document = _logistic(seen[["a", "b", "c", "d"]].to_numpy(), seen["toxic"].to_numpy(float))
    return model


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of words that are more likely toxic than not, as character offsets."""
    out: list[dict] = []
    before = False
    for word, p in zip(_WORD.finditer(text), toxic.tolist()):
        if p >= 0.5:
            if before:
                out[-1] = {"start": out[-1]["start"], "end": word.end(), "probability": max(p, out[-1]["probability"])}
            else:
                out.append({"start": word.start(), "end": word.end(), "probability": p})
        before = p >= 0.5
    return out


def score(spark: SparkSession, docs: DataFrame, model: ToxicField | None) -> DataFrame:
    """(doc_id, held_out, score, predicted, spans) of every row of ``docs``, from its whole text.

    ``predicted`` is 1 from a score of 0.3. ``spans`` are the toxic passages, in characters from 0, each with the
    probability of its most certain word. Null and empty texts hold no words: their score is that of
    a text without toxic words, and they have no spans. Without a model every score is 0. Other columns are not read,
    and repeated rows each get their own row.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found, spans = np.zeros(part.num_rows), [[] for _ in range(part.num_rows)]
                if own is not None:
                    toxic, sizes = _tagged(own, part.column("text"))
                    seen = _summary(toxic, sizes)
                    found = 1 / (1 + np.exp(-np.clip(seen @ own.document, -30, 30)))
                    starts = np.cumsum(sizes) - sizes
                    for k in np.flatnonzero(seen[:, 2] >= 0.5):
                        spans[k] = _spans(part.column("text")[int(k)].as_py(), toxic[starts[k] : starts[k] + sizes[k]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(found), pc.cast(pa.array(found >= FLAG_SCORE), pa.int32()), pa.array(spans, kind)],
                    ["doc_id", "held_out", "score", "predicted", "spans"],
                )

    return docs.select(
        F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string")
    ).mapInArrow(work, f"doc_id long, held_out boolean, score double, predicted int, spans {SPANS}")
