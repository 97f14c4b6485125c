"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from what its
characters and words look like, gated attention weighs the passages, and the
weighted mean is scored.  Only whole documents carry labels: the attention
weights are learned from them together with the rest.

Whole texts are scored, however long.  A null or empty text is one empty
passage and gets the score that the model gives to it.  An empty table gives no
rows.  Without labelled documents nothing can be learned: every text then scores
0.5 and is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.batches import text_slices
from skyhazard.llm.shingles import hash_words, words_of

# Words in a passage.
PASSAGE = 128
# Labelled documents used for training, at most.
TRAINING_ROWS = 16_000
# Labelled documents with more bytes of text are scored but not trained on, which bounds the driver's memory.
TRAINING_BYTES = 1 << 16
# From this score on a document counts as good.
ACCEPT = 0.3

# Character kinds: each ASCII mark is its own; letters, digits and bytes beyond ASCII are grouped.
_KIND = np.zeros(256, np.int64)
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = np.arange(5, 37)
_KIND[[*range(48, 58)]] = 1
_KIND[[*range(65, 91)]] = 2
_KIND[[*range(97, 123)]] = 3
_KIND[128:] = 4
KINDS = 37
WIDTH = KINDS + 4

Model = dict[str, np.ndarray]


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row of properties per passage, and where each text's passages begin (and the end)."""
    raw, first, starts = words_of([(t or "").encode() for t in texts])
    words = np.diff(starts)
    count = np.maximum(-(-words // PASSAGE), 1)
    edges = np.append(0, np.cumsum(count))
    owner = np.repeat(np.arange(len(texts)), words)
    passage = edges[owner] + (np.arange(len(first)) - starts[owner]) // PASSAGE
    n = edges[-1]
    x = np.zeros((n, WIDTH), np.float32)
    if len(first):
        of_byte = np.repeat(passage, np.diff(np.append(first, len(raw))))
        tail = raw[first[0]:]
        cells = np.bincount(of_byte * KINDS + _KIND[tail], minlength=n * KINDS).reshape(n, KINDS)
        size = np.maximum(cells.sum(1), 1)
        held = np.bincount(passage, minlength=n)
        h = hash_words(raw, first)
        key = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24)))
        new = np.append(True, key[1:] != key[:-1])
        distinct = np.bincount((key[new] >> np.uint64(40)).astype(np.int64), minlength=n)
        x[:, :KINDS] = np.sqrt(cells / size[:, None])
        x[:, KINDS] = distinct / np.maximum(held, 1)
        x[:, KINDS + 1] = np.minimum(size / np.maximum(held, 1) / 10, 5)
        x[:, KINDS + 2] = held / PASSAGE
    x[:, KINDS + 3] = 1
    return x, edges


def _forward(m: Model, x: np.ndarray, edges: np.ndarray):
    h = np.tanh(x @ m["encode"])
    t, g = np.tanh(h @ m["attend"]), 1 / (1 + np.exp(-(h @ m["gate"])))
    a = (t * g) @ m["weigh"]
    n = np.diff(edges)
    e = np.exp(a - np.repeat(np.maximum.reduceat(a, edges[:-1]), n))
    w = e / np.repeat(np.add.reduceat(e, edges[:-1]), n)
    z = np.add.reduceat(h * w[:, None], edges[:-1])
    y = 1 / (1 + np.exp(-np.clip(z @ m["score"][:-1] + m["score"][-1], -30, 30)))
    return h, t, g, w, z, y


def score(m: Model, texts: list[str | None]) -> np.ndarray:
    """How likely each text is a good one, from 0 to 1."""
    return _forward(m, *passages(texts))[-1].astype(float) if texts else np.zeros(0)


def fit(x: np.ndarray, edges: np.ndarray, good: np.ndarray, epochs: int = 40, hidden: int = 24,
        attention: int = 12, batch: int = 256, rate: float = 0.01, seed: int = 7) -> Model:
    """Train all weights together by gradient descent on the documents' labels."""
    rng = np.random.default_rng(seed)
    draw = lambda a, b: (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
    m: Model = {"encode": draw(WIDTH, hidden), "attend": draw(hidden, attention), "gate": draw(hidden, attention),
                "weigh": draw(attention, 1)[:, 0], "score": np.zeros(hidden + 1, np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in m.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(good))
        for k in range(0, len(order), batch):
            docs = order[k:k + batch]
            n = np.diff(edges)[docs]
            e = np.append(0, np.cumsum(n))
            rows = np.repeat(edges[docs] - e[:-1], n) + np.arange(e[-1])
            xs = x[rows]
            h, t, g, w, z, y = _forward(m, xs, e)
            dy = ((y - good[docs]) / len(docs)).astype(np.float32)
            dz = np.repeat(dy[:, None] * m["score"][None, :-1], n, 0)
            # Through the softmax: each passage's pull against the mean pull of its document.
            pull = (dz * h).sum(1)
            da = w * (pull - np.repeat(np.add.reduceat(pull * w, e[:-1]), n))
            dt, dg = da[:, None] * m["weigh"] * g * (1 - t * t), da[:, None] * m["weigh"] * t * g * (1 - g)
            dh = (dz * w[:, None] + dt @ m["attend"].T + dg @ m["gate"].T) * (1 - h * h)
            grad = {"encode": xs.T @ dh, "attend": h.T @ dt, "gate": h.T @ dg, "weigh": (t * g).T @ da,
                    "score": np.append(z.T @ dy, dy.sum())}
            step += 1
            r = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for name, d in grad.items():
                d = d + 1e-5 * m[name]
                first[name] += 0.1 * (d - first[name])
                second[name] += 0.001 * (d * d - second[name])
                m[name] = (m[name] - r * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return m


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all documents that is never trained on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          rows: int = TRAINING_ROWS, most_bytes: int = TRAINING_BYTES) -> Model:
    """A model from at most ``rows`` labelled documents that are not held out, of at most ``most_bytes`` each.

    ``labels`` has the id and ``quality``; rows with a null in either are not used.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("good"))
              .dropna().filter(~held_out("id")).orderBy(F.xxhash64("id"), "id").limit(rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, "text"):
            x, edges = passages(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), b.column("good"),
                 pa.array([x[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:])], pa.binary())],
                names=["id", "good", "x"])

    bags = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes)
            .join(F.broadcast(chosen), "id").select("id", "good", "text")
            .mapInArrow(encode, "id long, good int, x binary").toArrow().sort_by("id"))
    parts = [np.frombuffer(v, np.float32).reshape(-1, WIDTH) for v in bags.column("x").to_pylist()]
    edges = np.append(0, np.cumsum([len(p) for p in parts], dtype=np.int64))
    return fit(np.concatenate([np.zeros((0, WIDTH), np.float32), *parts]), edges, bags.column("good").to_numpy().astype(np.float32))


def _score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for b in text_slices(batches, "text"):
        y = score(model, b.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(y)], names=["id", "score"])


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every row."""
    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scored = narrow.mapInArrow(partial(_score_batches, model=model), "id long, score double")
    return scored.select(F.col("id").alias(id_column), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def _filter_batches(batches: Iterator[pa.RecordBatch], model: Model, column: str) -> Iterator[pa.RecordBatch]:
    for b in text_slices(batches, column):
        yield b.filter(pa.array(score(model, b.column(column).to_pylist()) >= ACCEPT))


def keep_good(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model accepts, with their columns unchanged."""
    return docs.mapInArrow(partial(_filter_batches, model=model, column=text_column), docs.schema)
