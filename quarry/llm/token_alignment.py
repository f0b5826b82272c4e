"""How the tokens of two tokenizers correspond on the same texts.

Both token lists of a text cover the same bytes. A matrix says which token touches which
byte; the product of one tokenizer's matrix with the other's transpose holds, for every two
tokens that overlap, the number of bytes they share. Places where tokens of both end cut a
text into groups, and the product of two token-by-group matrices links all tokens of a group.

Most words occur again and again. Where neither tokenizer joins what lies on both sides of a
space, a text falls into pieces that can be aligned apart, and each distinct piece only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.sparse import Csr
from quarry.llm.tables import map_rows
from quarry.llm.tokens import Encoder, encoder, new_encoder, text_batches
from quarry.session import materialize

BATCH_CHARACTERS = 2_000_000  # text whose distinct pieces are aligned together
BLOCK_LINKS = 4_000_000  # links whose id pairs are counted together before they leave a task


@dataclass
class Alignment:
    """The tokens of some texts one after another, ``a`` and ``b``, and how they meet.

    ``a_bounds`` and ``b_bounds`` say where each text's tokens begin and end. ``a_last`` and
    ``b_last`` are the pairs of tokens that end together, in order; each closes a group.
    """

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    overlaps: Csr
    a_last: np.ndarray
    b_last: np.ndarray

    def groups(self) -> tuple[Csr, Csr]:
        """For both tokenizers, which token lies in which group."""
        found = []
        for tokens, last in ((self.a, self.a_last), (self.b, self.b_last)):
            group = np.searchsorted(last, np.arange(len(tokens)))
            found.append(Csr.incidence(np.arange(len(tokens) + 1), group, len(last)))
        return found[0], found[1]

    def group_links(self) -> Csr:
        """Every pair of tokens in the same group."""
        a, b = self.groups()
        return a @ b.transpose()


def _touched_bytes(edges: np.ndarray) -> Csr:
    return Csr.incidence(edges, np.arange(edges[-1]), int(edges[-1]))


def _align(spelled: list[str], first: Encoder, second: Encoder) -> Alignment:
    """Encode texts as they are and link the tokens; see ``align``."""
    sides = []
    wrong = np.zeros(len(spelled), bool)
    for side in (first, second):
        ids = side.encode(spelled)
        bounds = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int64)
        tokens = np.concatenate(ids).astype(np.int64) if ids else np.zeros(0, np.int64)
        pieces = side.spellings.take(pa.array(tokens))
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
        data = memoryview(pieces.buffers()[2] or b"").cast("B")
        places = ends[bounds].tolist()
        wrong |= np.array([data[x:y] != t.encode() for x, y, t in zip(places, places[1:], spelled, strict=False)], bool)
        sides.append((tokens, bounds, ends))
    if wrong.any():
        return _align(["" if w else t for w, t in zip(wrong, spelled, strict=True)], first, second)
    (a, a_bounds, a_ends), (b, b_bounds, b_ends) = sides
    overlaps = _touched_bytes(a_ends) @ _touched_bytes(b_ends).transpose()
    rows = overlaps.row_numbers()
    together = a_ends[rows + 1] == b_ends[overlaps.columns + 1]
    return Alignment(a, b, a_bounds, b_bounds, overlaps, rows[together], overlaps.columns[together])


def align(texts: list[str | None], first: Encoder, second: Encoder) -> Alignment:
    """Encode ``texts``, each with a space in front, and link the tokens.

    A text has no tokens if it is null or empty, or if the tokens of either side don't spell
    it out exactly, as when a tokenizer replaces a character.
    """
    return _align([" " + t if t else "" for t in texts], first, second)


def write_groups(found: Alignment, first: Encoder, second: Encoder) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3;``, with token ids in decimal."""
    a, b = found.a_last, found.b_last
    before_a = np.append(0, b + 1)[np.searchsorted(a, np.arange(len(found.a)))]  # tokens of b in earlier groups
    before_b = (a + 1)[np.searchsorted(b, np.arange(len(found.b)))]
    names = pa.concat_arrays([first.names("|"), second.names(";")])
    closing = np.zeros(len(found.a) + len(found.b), np.int64)
    token = np.zeros(len(closing), np.int64)
    place_a, place_b = np.arange(len(found.a)) + before_a, np.arange(len(found.b)) + before_b
    token[place_a], token[place_b] = 2 * found.a, 2 * found.b + 2 * first.size
    closing[place_a[a]] = closing[place_b[b]] = 1
    text = names.take(pa.array(token + closing))
    ends = np.frombuffer(text.buffers()[1], np.int64)[found.a_bounds + found.b_bounds] if len(text) else 0 * found.a_bounds
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), text.buffers()[2] or pa.py_buffer(b"")])


class PieceAligner:
    """Finds the same links as ``align``, but only once for each distinct piece of all texts.

    Pieces are numbered as they turn up. What is known of them lies in arrays, from which the
    figures of a text are put together. When ``remembered`` pieces are known, it starts afresh.
    """

    def __init__(self, first: Encoder, second: Encoder, remembered: int = 400_000) -> None:
        self.first, self.second, self.remembered = first, second, remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.figures = np.zeros((0, 5), np.int64)
        self.links, self.link_bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.written = pa.array([], pa.large_binary())

    def _learn(self, pieces: list[bytes]) -> None:
        found = _align([p.decode() for p in pieces], self.first, self.second)
        a_groups, b_groups = found.groups()
        shared = np.append(0, np.cumsum(a_groups.product_sizes(b_groups.transpose())))
        links = np.searchsorted(found.a_last, found.a_bounds)
        figures = [found.a_bounds, found.b_bounds, links, found.overlaps.edges[found.a_bounds], shared[found.a_bounds]]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.figures = np.concatenate([self.figures, np.diff(np.stack(figures), axis=1).T])
        self.link_bounds = np.concatenate([self.link_bounds, links[1:] + len(self.links)])
        self.links = np.concatenate([self.links, found.a[found.a_last] * self.second.size + found.b[found.b_last]])
        self.written = pa.concat_arrays([self.written, write_groups(found, self.first, self.second)])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """The figures of each text in rows (tokens of both sides, links, overlaps, pairs in the
        same group), the SHA-256 of its groups as written by ``write_groups`` without the last
        mark (empty without tokens), and all links as id pairs ``a * second.size + b``."""
        raw = [b" " + t.encode() if t else b"" for t in texts]
        ends = np.append(0, np.cumsum([len(r) for r in raw])).astype(np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = self.first.cuts(data) & self.second.cuts(data)
        cut[ends] = True
        edges = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > self.remembered:
            self._forget()
        self._learn([p for p in distinct if p not in self.known])
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        order, bounds = number[pieces.indices.to_numpy()], np.searchsorted(edges, ends)

        figures = self.figures[order]
        unspelled = np.append(0, np.cumsum(figures[:, 0] == 0))  # a piece has tokens unless it can't be spelled
        good = np.diff(unspelled[bounds]) == 0
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(figures, axis=0)])
        sums = np.diff(sums[bounds], axis=0) * good[:, None]
        order = order[np.repeat(good, np.diff(bounds))]
        bounds = np.append(0, np.cumsum(np.diff(bounds) * good))

        written = self.written.take(pa.array(order))
        places = np.frombuffer(written.buffers()[1], np.int64)[bounds].tolist() if len(order) else [0] * len(bounds)
        text = memoryview(written.buffers()[2] or b"").cast("B")
        digests = [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(places, places[1:], strict=False)]
        sizes = np.diff(self.link_bounds)[order]
        stops = np.append(0, np.cumsum(sizes))
        return sums, digests, self.links[np.repeat(self.link_bounds[order] - stops[:-1], sizes) + np.arange(stops[-1])]


@cache
def piece_aligner(first: str, second: str) -> PieceAligner:
    """One aligner for each worker process, so later tasks find pieces already known. Its
    encoders need not remember the pieces too."""
    return PieceAligner(*(new_encoder(file, plain=True, remembered=0) for file in (first, second)))


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The tokens of every document by two tokenizer files, and the links between them.

    Returns ``doc_id``, the ids ``a`` and ``b``, and three lists of pairs of token places:
    ``overlaps`` (with the number of shared bytes), ``ends`` (tokens that end together) and
    ``groups`` (tokens between the same two common ends). See ``align`` for texts without tokens.
    """

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        one, two = encoder(first, plain=True), encoder(second, plain=True)
        for doc_id, text in rows:
            found = align([text], one, two)
            pairs = lambda m: list(zip(m.row_numbers().tolist(), m.columns.tolist(), m.counts.tolist(), strict=True))
            ends = list(zip(found.a_last.tolist(), found.b_last.tolist(), [1] * len(found.a_last), strict=True))
            yield doc_id, found.a.tolist(), found.b.tolist(), pairs(found.overlaps), ends, pairs(found.group_links())

    kind = docs.schema["doc_id"].dataType.simpleString()
    link = "array<struct<a: int, b: int, n: int>>"
    schema = f"doc_id {kind}, a array<int>, b array<int>, overlaps {link}, ends {link}, groups {link}"
    return map_rows(docs.select("doc_id", "text"), run, schema, batch=16)


def _count_links(first: str, second: str, id_type: pa.DataType):
    """Counts and links of each document, then the distinct id pairs of each block of documents."""
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps", "n_shared"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = piece_aligner(first, second)
        block = TaskContext.get().partitionId() << 32
        rows: list[list] = []
        codes: list[np.ndarray] = []
        held = 0

        def finished() -> Iterator[pa.RecordBatch]:
            pairs, links, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
            often = np.argsort(-times, kind="stable")  # frequent pairs get small numbers, which take less room
            number = np.empty(len(often), np.uint32)
            number[often] = np.arange(len(often), dtype=np.uint32)
            links = np.split(number[links], np.cumsum([r[4] for r in rows])[:-1])
            packed = [part.view(np.uint8).reshape(-1, 4).T.tobytes() for part in links]
            columns = list(zip(*rows, strict=True))
            for start in range(0, len(rows), 2000):
                part = slice(start, start + 2000)
                size = len(packed[part])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * size),
                        pa.array(columns[0][part], id_type),
                        *[pa.array(c[part], pa.int64()) for c in columns[1:-1]],
                        pa.array(columns[-1][part], pa.string()),
                        pa.array(packed[part], pa.binary()),
                        pa.nulls(size, pa.list_(pa.int64())),
                        pa.nulls(size, pa.list_(pa.int64())),
                    ],
                    names=["block", "doc_id", *counts, "groups_sha256", "links", "pairs", "times"],
                )
            edges = pa.array([0, len(pairs)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    pa.nulls(1, id_type),
                    *[pa.nulls(1, pa.int64()) for _ in counts],
                    pa.nulls(1, pa.string()),
                    pa.nulls(1, pa.binary()),
                    pa.ListArray.from_arrays(edges, pa.array(pairs[often])),
                    pa.ListArray.from_arrays(edges, pa.array(times[often])),
                ],
                names=["block", "doc_id", *counts, "groups_sha256", "links", "pairs", "times"],
            )

        incoming = ((i, t) for batch in batches for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for some in text_batches(incoming, BATCH_CHARACTERS):
            figures, digests, links = aligner.align([text for _, text in some])
            for (doc_id, _), (n_a, n_b, n_links, n_overlaps, n_shared), digest in zip(some, figures.tolist(), digests, strict=True):
                rows.append([doc_id, n_a, n_b, n_links, n_links, n_overlaps, n_shared, digest])
            codes.append(links)
            held += len(links)
            if held > BLOCK_LINKS:
                yield from finished()
                block, rows, codes, held = block + 1, [], [], 0
        if rows:
            yield from finished()

    return run


def _score_links(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts behind each document's links."""
    total, best = (pairs["found"].combine_chunks().values.field(k).to_numpy(zero_copy_only=False) for k in (1, 2))
    scores = []
    for packed in documents["links"].to_pylist():
        links = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
        scores.append((int(best[links].sum()), int(total[links].sum())))
    documents = documents.drop_columns(["held", "links"])
    for place, name in enumerate(("n_best", "count_sum")):
        documents = documents.append_column(name, pa.array([s[place] for s in scores], pa.int64()))
    return documents


def summarize_alignment(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How well two tokenizers' cuts agree on every document, and how usual its links are.

    A link joins two tokens that end together. Its weight is the number of links in the whole
    corpus between the same two ids, and it is a best one if no other id of the first tokenizer
    has a greater number with that id of the second.

    Returns ``doc_id``; ``n_a``, ``n_b``, the numbers of tokens; ``n_groups``, ``n_links``;
    ``n_overlaps`` and ``n_shared``, the pairs of tokens that overlap or lie in one group;
    ``groups_sha256`` of the groups as written by ``write_groups``; ``n_best``; and
    ``count_sum``, the sum of all weights. Documents without tokens (see ``align``) have zeros
    and an empty digest. Repeated rows count as often as they occur, null ids are kept, other
    columns are ignored, and an empty table gives an empty result.

    Each block of documents is reduced to its distinct id pairs before anything is counted in
    the cluster, and gets back one number for each, so a frequent pair is one row a block.
    """
    kind = docs.schema["doc_id"].dataType
    name = kind.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, n_overlaps long, n_shared long, groups_sha256 string"
    schema = f"block long, doc_id {name}, {numbers}, links binary, pairs array<long>, times array<long>"
    counted = docs.select("doc_id", "text").mapInArrow(_count_links(first, second, to_arrow_type(kind)), schema)
    counted = materialize(counted, "token-links")
    pairs = counted.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.pairs", "pair.times")
    width = encoder(second, plain=True).size
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("total")).withColumn("b", F.col("pairs") % width)
    totals = materialize(totals, "token-pair-counts")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = pairs.join(totals, "pairs").groupBy("block")
    known = known.agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("found"))
    documents = counted.where("links is not null").drop("pairs", "times").withColumn("held", F.col("block")).drop("block").groupBy("held")
    return documents.cogroup(known.groupBy("block")).applyInArrow(_score_links, f"doc_id {name}, {numbers}, n_best long, count_sum long")
