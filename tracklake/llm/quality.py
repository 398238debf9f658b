"""Text quality by attention over passages.

A document is a bag of passages, and only the document has a label. Every passage
is encoded from its byte and byte-pair frequencies, a gated attention layer learns how much
each passage matters, and the weighted passage representation gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.binary import binary_buffers
from tracklake.llm.texts import held_out, slices
from tracklake.session import prepare
from tracklake.sources.warehouse import snapshot

SAMPLE_DOCS = 6000
PASSAGE_BYTES = 1024
PAIR_BUCKETS = 256
FEATURES = 256 + PAIR_BUCKETS
HIDDEN, GATE = 32, 16
STEPS, BATCH_DOCS, LEARNING_RATE = 1000, 128, 3e-3
KEEP_SCORE = 0.3
#: Passages that a text gives to fitting. With ``SAMPLE_DOCS`` texts of ``PASSAGE_BYTES`` each they take at most 400 MB.
FIT_PASSAGES = 64
#: Passages encoded at once; a longer text is encoded piece by piece.
_PIECE_PASSAGES = 2048


def passage_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte and byte-pair counts of every passage (one row each), and the number of passages of every text.

    A passage is ``PASSAGE_BYTES`` of UTF-8, the last one what is left. A null or empty text is one empty passage.
    """
    data, offsets = binary_buffers(pc.fill_null(texts.cast(pa.binary()), b""))
    offsets = np.asarray(offsets, dtype=np.int64)
    data = np.asarray(data)[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(passages) - passages
    within = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    at = np.repeat(first, sizes) + within // PASSAGE_BYTES
    before = np.concatenate([[0], data[:-1]]).astype(np.int64) if len(data) else data.astype(np.int64)
    before[within % PASSAGE_BYTES == 0] = 0
    total = int(passages.sum())
    single = np.bincount(at * 256 + data, minlength=total * 256).reshape(total, 256)
    pair = (before * 31 + data) * 40503 % 65521 % PAIR_BUCKETS
    double = np.bincount(at * PAIR_BUCKETS + pair, minlength=total * PAIR_BUCKETS).reshape(total, PAIR_BUCKETS)
    return np.concatenate([single, double], axis=1), passages


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Several texts together, or a single one in runs of whole passages."""
    if len(texts) != 1:
        yield texts
        return
    text, size = texts.cast(pa.binary())[0].as_py() or b"", _PIECE_PASSAGES * PASSAGE_BYTES
    for start in range(0, max(1, len(text)), size):
        yield pa.array([text[start : start + size]], pa.binary())


def spread_passages(text: str | None, most: int) -> bytes:
    """The UTF-8 of a text of up to ``most`` passages, or of that many passages evenly spread over a longer one."""
    data = (text or "").encode()
    passages = -(-len(data) // PASSAGE_BYTES)
    if passages <= most:
        return data
    starts = np.linspace(0, passages - 1, most).astype(int) * PASSAGE_BYTES
    return b"".join(data[k : k + PASSAGE_BYTES] for k in starts.tolist())


def _scaled(counts: np.ndarray) -> np.ndarray:
    size = np.maximum(1, counts[:, :256].sum(axis=1, keepdims=True))
    return np.sqrt(counts / size, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Passage encoder, gated attention and scorer; all weights are arrays, fitted by Adam."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "tanh": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "out": (HIDDEN,)}
        self.w = {k: (draw.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        self.w |= {"encode_bias": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32)}

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.w["encode"] + self.w["encode_bias"])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of every text."""
        encoded, passages = [], []
        for piece in _pieces(texts):
            counts, number = passage_counts(piece)
            encoded.append(self.encode(_scaled(counts)))
            passages.append(number)
        number = passages[0] if len(passages) == 1 else np.sum(passages, axis=0)
        return self.attend(np.concatenate(encoded), number)["p"].astype(np.float64)

    def forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        return self.attend(self.encode(x), passages)

    def attend(self, h: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.w, np.cumsum(passages) - passages
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        s = (t * g) @ w["attend"]
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), passages))
        a = e / np.repeat(np.add.reduceat(e, starts), passages)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["out_bias"])}

    def gradients(self, x: np.ndarray, passages: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy with the document labels ``y``."""
        w, f, starts = self.w, self.forward(x, passages), np.cumsum(passages) - passages
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        d_logit = (f["p"] - y) / len(y)
        d_z = np.repeat(d_logit[:, None] * w["out"], passages, axis=0)
        d_a = (d_z * h).sum(axis=1)
        d_s = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), passages))
        d_tg = d_s[:, None] * w["attend"]
        d_t, d_g = d_tg * g * (1 - t**2), d_tg * t * g * (1 - g)
        d_h = (a[:, None] * d_z + d_t @ w["tanh"].T + d_g @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ d_h, "encode_bias": d_h.sum(axis=0), "tanh": h.T @ d_t, "gate": h.T @ d_g,
            "attend": (t * g).T @ d_s, "out": f["z"].T @ d_logit, "out_bias": d_logit.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, steps: int = STEPS, seed: int = 7) -> PassageModel:
        """Adam on random batches of documents; ``bags`` holds each document's ``passage_counts``."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = draw.choice(len(bags), size=min(BATCH_DOCS, len(bags)), replace=False)
            x = _scaled(np.concatenate([bags[k] for k in pick]))
            for k, d in self.gradients(x, np.array([len(bags[k]) for k in pick]), y[pick]).items():
                mean[k] += 0.1 * (d - mean[k])
                square[k] += 0.001 * (d**2 - square[k])
                rate = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                self.w[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        return self


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [spread_passages(t, FIT_PASSAGES) for t in part.column("text").to_pylist()]
            counts, passages = passage_counts(pa.array(texts, pa.binary()))
            rows = np.split(counts.astype(np.uint16), np.cumsum(passages)[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("quality"), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["doc_id", "quality", "bag"],
            )


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> PassageModel | None:
    """A model of ``labels(doc_id, quality)``, learned from about ``sample_docs`` labelled documents.

    The documents are drawn by a hash of doc_id, never from the held-out fifth.
    Each gives up to ``FIT_PASSAGES`` passages, evenly spread over its text. None if no labelled document is left.
    """
    prepare(spark)
    known = labels.select(F.col("doc_id"), F.col("quality").cast("int")).filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    share = sample_docs / max(1, known.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = snapshot(spark, known.filter(draw < share), "quality-sample")
    rows = (
        docs.select("doc_id", F.col("text").cast("string"))
        .join(sample, "doc_id")
        .select("doc_id", "quality", "text")
        .mapInArrow(_bags, "doc_id long, quality int, bag binary")
        .toPandas()
        .sort_values(["doc_id", "bag"])
    )
    if rows.empty:
        return None
    bags = [np.frombuffer(b, dtype=np.uint16).reshape(-1, FEATURES) for b in rows["bag"]]
    return PassageModel().fit(bags, rows["quality"].to_numpy(dtype=np.float32))


def score(spark: SparkSession, docs: DataFrame, model: PassageModel | None) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``, from its whole text.

    ``predicted`` is 1 from a score of 0.3. Null and empty texts are one empty
    passage and get that passage's score. Without a model every score is 0.5.
    Other columns are not read.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                if own is None:
                    found = np.full(part.num_rows, 0.5)
                else:
                    found = own.scores(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(found), pa.array((found >= KEEP_SCORE).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    return docs.select(
        F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string")
    ).mapInArrow(work, "doc_id long, held_out boolean, score double, predicted int")
