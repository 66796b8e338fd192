"""Quality classifier: a byte-level convolutional network in numpy.

A document's UTF-8 bytes are covered by overlapping chunks.  Each chunk is
described by how often each byte and each pair of neighbouring bytes occurs in
it, and how often a byte continues a passage that was there shortly before.  Learned filters slide over the
chunks; each filter's strongest answer in the whole document goes into one
probability.  Training takes a bounded sample of labelled documents where the
program runs; scoring runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRIDE = 128          # bytes from one chunk to the next
CHUNK_STRIDES = 4     # strides in a chunk
PAIR_CODES = 256      # pairs of neighbouring bytes are counted under so many codes
# Frequencies of bytes and pairs, share of recurring places, share of a chunk that is filled.
INPUTS = 256 + PAIR_CODES + 2
LOOK_BACK = 256       # bytes within which a passage recurs
# Bytes that are described at a time, which bounds a task's memory at any document length.
WINDOW = 1 << 20


def _recurring(text: np.ndarray) -> np.ndarray:
    """Where the six bytes from here occurred up to ``LOOK_BACK`` bytes before."""
    again = np.zeros(len(text), bool)
    if len(text) > 6:
        wide = text.astype(np.uint64)
        code = sum(wide[i:len(text) - 5 + i] << np.uint64(8 * i) for i in range(6))
        order = np.argsort(code, kind="stable")
        same = (code[order[1:]] == code[order[:-1]]) & (np.diff(order) <= LOOK_BACK)
        again[order[1:][same]] = True
    return again


def describe(text: bytes) -> np.ndarray:
    """One row of inputs for each chunk of ``text``; an empty text has one row of zeros."""
    parts = []
    for a in range(0, max(len(text), 1), WINDOW):
        data = np.frombuffer(text, np.uint8)[max(0, a - LOOK_BACK):a + WINDOW]
        lead = min(a, LOOK_BACK)
        # Each byte with the one before it; a text starts after a zero byte.
        before = np.concatenate([[0], data[:-1]]).astype(np.uint32)
        pairs = ((before * 0x9E3B + data * np.uint32(0x85EB)) >> 5) % PAIR_CODES
        again, data = _recurring(data)[lead:], data[lead:]
        steps = -(-len(data) // STRIDE) or 1
        at = np.arange(len(data)) // STRIDE
        counts = np.zeros((steps, INPUTS))
        counts[:, :256] = np.bincount(at * 256 + data, minlength=steps * 256).reshape(steps, 256)
        counts[:, 256:-2] = np.bincount(at * PAIR_CODES + pairs[lead:], minlength=steps * PAIR_CODES).reshape(
            steps, PAIR_CODES)
        counts[:, -2] = np.bincount(at, again, minlength=steps)
        counts[:, -1] = np.bincount(at, minlength=steps)
        parts.append(counts)
    counts = np.concatenate(parts)
    total = np.cumsum(np.vstack([np.zeros(INPUTS), counts]), axis=0)
    first = np.arange(max(1, len(counts) - CHUNK_STRIDES + 1))
    chunks = total[np.minimum(first + CHUNK_STRIDES, len(counts))] - total[first]
    size = chunks[:, -1:].copy()
    chunks /= np.maximum(size, 1)
    chunks[:, -1:] = size / (STRIDE * CHUNK_STRIDES)
    # Square roots keep rare bytes visible beside frequent ones.
    return np.sqrt(chunks).astype(np.float32)


class ByteNetwork:
    """Filters over chunks, a maximum over the document, and a logistic output."""

    def __init__(self, filters: int = 32, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {"filters": rng.normal(0, INPUTS ** -0.5, (INPUTS, filters)), "bias": np.zeros(filters),
                        "out": rng.normal(0, filters ** -0.5, filters), "out_bias": np.zeros(1)}

    def _forward(self, chunks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        answers = np.maximum(chunks @ w["filters"] + w["bias"], 0)
        strongest = np.maximum.reduceat(answers, starts, axis=0)
        return answers, strongest

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """The probability that each text is of good quality."""
        out = []
        for text in texts:
            strongest = self._forward(describe(text), np.zeros(1, np.int64))[1]
            out.append((strongest @ self.weights["out"] + self.weights["out_bias"])[0])
        return 1 / (1 + np.exp(-np.clip(np.array(out), -30, 30)))

    def fit(self, texts: list[bytes], labels: np.ndarray, passes: int = 20, batch: int = 64,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> ByteNetwork:
        """Minimise the log loss by Adam steps over small batches."""
        inputs, w = [describe(t) for t in texts], self.weights
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        step = 0
        for n_pass in range(passes):
            order = rng.permutation(len(inputs))
            for a in range(0, len(order), batch):
                own = order[a:a + batch]
                chunks = np.concatenate([inputs[i] for i in own])
                sizes = np.array([len(inputs[i]) for i in own])
                starts = np.cumsum(sizes) - sizes
                answers, strongest = self._forward(chunks, starts)
                logit = strongest @ w["out"] + w["out_bias"]
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[own]) / len(own)
                # The gradient of a maximum goes to the chunk that reached it first.
                back = np.zeros_like(answers)
                for i, (s, n) in enumerate(zip(starts, sizes)):
                    top = s + answers[s:s + n].argmax(axis=0)
                    back[top, np.arange(len(top))] = error[i] * w["out"] * (strongest[i] > 0)
                grads = {"filters": chunks.T @ back + decay * w["filters"], "bias": back.sum(axis=0),
                         "out": strongest.T @ error + decay * w["out"], "out_bias": error.sum(keepdims=True)}
                step += 1
                now = rate * (1 - n_pass / passes)
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w[k] -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 3000, max_chars: int = 8_000,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> ByteNetwork:
    """Fit a network on at most ``max_documents`` labelled documents.

    They are those with the smallest hashed ids, so the choice does not depend
    on the order of rows.  Of a text longer than ``max_chars``, 16 stretches
    that are spread evenly over it serve as the example.  Rows without a label
    are no examples.  Without any example every score is near one half.
    """
    marked = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropDuplicates(["_id"])
    chosen = marked.orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    text, stretch = F.coalesce(F.col(text_col), F.lit("")), max_chars // 16
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: F.substring(
        text, F.floor(i * (F.length(text) - stretch) / 15).cast("int") + 1, F.lit(stretch))), "")
    example = F.when(F.length(text) > max_chars, spread).otherwise(text)
    rows = (docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id"))
            .select("_id", "_label", example.alias("_text")).collect())
    rows.sort(key=lambda r: (r["_id"], r["_text"]))
    network = ByteNetwork()
    if rows:
        network.fit([r["_text"].encode("utf-8") for r in rows], np.array([r["_label"] for r in rows]))
    return network


def score_documents(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The probability that each text is of good quality: doc_id, score.

    Every byte of a text counts, however long it is.  Null and empty texts get
    the score of a text without bytes.  Repeated rows are scored alike; an
    empty table gives no rows; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((t.as_py() or "").encode("utf-8") for t in batch.column(1))
            yield pa.record_batch({"doc_id": batch.column(0), "score": network.score(texts)})

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, network: ByteNetwork, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((t.as_py() or "").encode("utf-8") for t in batch.column(text_col))
            yield batch.filter(pa.array(network.score(texts) >= least))

    return docs.mapInArrow(keep, docs.schema)
