"""Training sequences of neighbouring documents, packed along a Hilbert curve.

Each document's token counts are hashed and projected to a few dimensions. Its place on a
Hilbert curve through that space is the sort key, so documents near each other on the
curve have similar words. Sequences are cut from the documents in curve order, each id in
exactly one piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import map_rows
from quarry.llm.tokens import encoder, text_batches
from quarry.operators.ordering import running_totals
from quarry.session import materialize

DIMENSIONS, BITS = 4, 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) with ``bits`` bits a coordinate.

    Skilling's transform ("Programming the Hilbert curve", 2004) on all points at once.
    """
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        q, p = 1 << b, (1 << b) - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap if i else 0
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    keys = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> b & 1)
    return keys


def _directions(vocabulary: int) -> np.ndarray:
    """A fixed random direction for each hashed token id; the most frequent ids, which come
    first in a BPE vocabulary, say little about a document and count less."""
    rng = np.random.default_rng(17)
    weight = np.minimum(1, np.log2(2 + np.arange(vocabulary)) / 12)[:, None]
    return (rng.normal(0, 1, (vocabulary, DIMENSIONS)) * weight).astype(np.float32)


def curve_places(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """The Hilbert key of each non-empty array of token ids."""
    starts = np.cumsum([0, *map(len, documents)])[:-1]
    sums = np.add.reduceat(directions[np.concatenate(documents) % len(directions)], starts, axis=0)
    unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(((unit + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in sequences of ``length`` ids.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` in the sequence. Every sequence is full but the last one.

    Null texts are empty and hold only the end id. Documents with the same place on the
    curve, such as copies, follow each other by id. Repeated rows are packed repeatedly. Extra columns are ignored.
    """

    def encode(rows: Iterator[tuple]) -> Iterable[tuple]:
        tokens, directions = encoder(tokenizer_file), _directions(1 << 14)
        end = np.array([end_id], tokens.type)
        for some in text_batches(rows):
            ids = [np.concatenate([t, end]) for t in tokens.encode([text for _, _, text in some])]
            for (row, doc_id, _), own, key in zip(some, ids, curve_places(ids, directions).tolist(), strict=True):
                yield row, doc_id, key, len(own), own.astype(tokens.type).tobytes()

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    encoded = materialize(map_rows(numbered, encode, "row long, doc_id long, place long, doc_tokens long, ids binary"), "encoded-documents")
    order = running_totals(encoded.select("row", "doc_id", "place", "doc_tokens"), ["place", "doc_id", "row"], "doc_tokens", "before")

    def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, total, before, raw in rows:
            ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * total else "<u4").astype("<u4")
            start = 0
            while start < total:
                sequence, offset = divmod(before + start, length)
                stop = min(total, start + length - offset)
                yield doc_id, start, stop - start, ids[start:stop].tobytes(), total, sequence, offset
                start = stop

    placed = encoded.select("row", "doc_id", "doc_tokens", "ids").join(order.select("row", "before"), "row")
    pieces = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return map_rows(placed.select("doc_id", "doc_tokens", "before", "ids"), cut, pieces)
