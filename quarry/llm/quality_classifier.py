"""Document quality from raw bytes with a small convolutional network in NumPy.

Filters slide over the bytes of the whole document. Their responses are averaged over
chunks of 512 bytes that overlap by half, a hidden layer reads each chunk, and the
strongest response of every hidden unit over all chunks gives one probability. Bytes need
no tokeniser and no language, and a bad passage anywhere in a long document shows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import map_rows

WIDTH, STRIDE = 8, 4  # bytes that a filter sees, bytes between its places
HALF = 64  # filter places in half a chunk
SEGMENT = 256 * HALF * STRIDE  # bytes scored at once


def _byte_codes(size: int = 12) -> np.ndarray:
    """A fixed code for each byte and for padding: what kind it is, and a random part."""
    codes = np.random.default_rng(7).normal(0, 0.5, (257, size)).astype(np.float32)
    kinds = [str.isupper, str.islower, str.isdigit, str.isspace, lambda c: c.isascii() and not c.isalnum() and not c.isspace()]
    for k, kind in enumerate(kinds):
        codes[1:, k] = [kind(chr(b)) if b < 128 else 0 for b in range(256)]
    codes[0] = 0
    return codes


CODES = _byte_codes()


@dataclass
class ChunkNet:
    """Weights of the network: filters, hidden layer and output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, filters: int = 32, hidden: int = 24, seed: int = 11) -> ChunkNet:
        rng, size = np.random.default_rng(seed), WIDTH * CODES.shape[1]
        draw = lambda *shape: rng.normal(0, np.sqrt(2 / shape[0]), shape).astype(np.float32)
        zero = lambda n: np.zeros(n, np.float32)
        return cls({"f": draw(size, filters), "fb": zero(filters), "h": draw(filters, hidden), "hb": zero(hidden), "o": draw(hidden, 1)[:, 0], "ob": zero(1)})

    def forward(self, texts: list[bytes]) -> tuple[np.ndarray, tuple]:
        """The logit of each text, and what ``gradients`` needs."""
        w, places, valid, firsts, chunk_at = self.weights, [], [], [], []
        halves = 0
        for text in texts:
            n = max(1, -(-len(text) // (HALF * STRIDE)))
            padded = np.zeros(n * HALF * STRIDE + WIDTH - STRIDE, np.int16)
            padded[: len(text)] = np.frombuffer(text, np.uint8).astype(np.int16) + 1
            places.append(sliding_window_view(padded, WIDTH)[::STRIDE])
            valid.append(np.arange(n * HALF) * STRIDE < max(1, len(text)))
            firsts.append(sum(map(len, chunk_at)))
            chunk_at.append(halves + np.arange(max(1, n - 1)))
            halves += n
        x = CODES[np.concatenate(places)].reshape(-1, WIDTH * CODES.shape[1])
        seen = np.concatenate(valid).astype(np.float32)
        act = np.maximum(x @ w["f"] + w["fb"], 0) * seen[:, None]
        sums, counts = act.reshape(halves, HALF, -1).sum(1), seen.reshape(halves, HALF).sum(1)
        left = np.concatenate(chunk_at)
        right = np.minimum(left + 1, halves - 1)
        joined = np.concatenate([np.arange(len(c)) + 1 < len(c) + (len(p) > HALF) for c, p in zip(chunk_at, places)])
        total = counts[left] + counts[right] * joined
        chunks = (sums[left] + sums[right] * joined[:, None]) / total[:, None]
        hidden = np.maximum(chunks @ w["h"] + w["hb"], 0)
        best = np.maximum.reduceat(hidden, firsts, axis=0)
        return best @ w["o"] + w["ob"][0], (x, act, left, right, joined, total, chunks, hidden, best, firsts, seen)

    def gradients(self, state: tuple, d_logit: np.ndarray) -> dict[str, np.ndarray]:
        x, act, left, right, joined, total, chunks, hidden, best, firsts, seen = state
        w = self.weights
        owner = np.repeat(np.arange(len(firsts)), np.diff([*firsts, len(chunks)]))
        d_hidden = np.where((hidden == best[owner]) & (hidden > 0), (d_logit[:, None] * w["o"])[owner], 0)
        d_chunks = (d_hidden @ w["h"].T) / total[:, None]
        d_sums = np.zeros((len(seen) // HALF, act.shape[1]), np.float32)
        np.add.at(d_sums, left, d_chunks)
        np.add.at(d_sums, right, d_chunks * joined[:, None])
        d_act = np.repeat(d_sums, HALF, axis=0) * (act > 0)
        return {"f": x.T @ d_act, "fb": d_act.sum(0), "h": chunks.T @ d_hidden, "hb": d_hidden.sum(0), "o": best.T @ d_logit, "ob": d_logit.sum(keepdims=True)}

    def probability(self, text: str | None) -> float:
        """Of good quality. Long texts go through in segments that overlap by half a chunk."""
        coded = (text or "").encode("utf-8", "surrogatepass")
        step = SEGMENT - HALF * STRIDE
        best = None
        for start in range(0, max(1, len(coded) - HALF * STRIDE), step):
            found = self.forward([coded[start : start + SEGMENT]])[1][8][0]
            best = found if best is None else np.maximum(best, found)
        logit = float(best @ self.weights["o"] + self.weights["ob"][0])
        return 1 / (1 + np.exp(-max(-30.0, min(30.0, logit))))


def fit(texts: list[str], labels: list[int], weights: list[float], epochs: int = 10, batch: int = 24, rate: float = 3e-3) -> ChunkNet:
    """Adam on the weighted logistic loss. Without examples the network stays untrained."""
    net, rng, step = ChunkNet.new(), np.random.default_rng(5), 0
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    y, share = np.array(labels, np.float32), np.array(weights, np.float32)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    batches = max(1, -(-len(coded) // batch))
    for epoch in range(epochs if coded else 0):
        for rows in np.array_split(rng.permutation(len(coded)), batches):
            step += 1
            logit, state = net.forward([coded[i] for i in rows])
            p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            grads = net.gradients(state, ((p - y[rows]) * share[rows] / len(rows)).astype(np.float32))
            pace = rate * (1 - step / (epochs * batches + 1))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                net.weights[k] -= pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return net


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1000, longest: int = 20_000) -> ChunkNet:
    """Fit the network on a bounded sample of labelled documents.

    Takes up to ``per_class`` documents of each label, in the order of a hash of their id,
    from those that are not ``held_out`` and have at most ``longest`` characters, and
    weighs them so that both labels count as often as among all labelled documents. Rows
    with a null id or label are skipped.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sized = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= longest).select("doc_id").distinct().join(known, "doc_id")
    shares = {r.quality: r["count"] for r in sized.groupBy("quality").count().collect()}
    picked = [sized.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    # At most 2 * per_class ids and labels, so sending them to every task is safe.
    picked = F.broadcast(picked[0].unionByName(picked[1]))
    sample = docs.select("doc_id", "text").join(picked, "doc_id").dropDuplicates(["doc_id"]).collect()
    sample.sort(key=lambda r: r.doc_id)
    taken = {q: max(1, sum(r.quality == q for r in sample)) for q in (0, 1)}
    share = {q: shares.get(q, 0) / max(1, sum(shares.values())) * len(sample) / taken[q] for q in (0, 1)}
    return fit([r.text or "" for r in sample], [r.quality for r in sample], [share[r.quality] for r in sample])


def score_quality(docs: DataFrame, net: ChunkNet) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row of ``docs``.

    Only the text is read. Null and empty texts get the score of an empty text.
    """

    def score(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            yield doc_id, net.probability(text)

    return map_rows(docs.select("doc_id", "text"), score, "doc_id long, score double")
