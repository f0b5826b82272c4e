"""Benchmark passages in a corpus, found by latent semantic retrieval.

Documents are coded once as positions in the benchmark's vocabulary. A randomised SVD of
the TF-IDF matrix of all passages, summed up across the cluster, gives a latent space in
which every passage is compared with every benchmark item. Near passages are then aligned
word by word: the longest common subsequence decides, and for looser matches also whether
the item's answer, its last sentence, stands there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quarry.llm.tables import drop_documents, map_rows
from quarry.llm.tokens import text_batches
from quarry.session import materialize

CELL = 16  # words between the starts of passages; a passage spans two cells
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
HITS = "doc_id long, item_id long, cosine double, overlap double, has_answer boolean, first_word long, last_word long"


class Vocabulary:
    """Numbers, from 1, of the words of some items; 0 for all others. Case and punctuation
    around a word do not count."""

    def __init__(self, texts: Iterable[str]) -> None:
        self.words = pa.array(sorted({EDGES.sub("", w) for t in texts for w in t.lower().split()} - {""}), pa.large_string())

    def code(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's words; marks that stand alone are no words."""
        split = pc.utf8_split_whitespace(pa.array([(t or "").lower() for t in texts], pa.large_string()))
        bare = pc.utf8_trim(split.flatten(), _marks())
        found = pc.index_in(bare, self.words).fill_null(-1).to_numpy() + 1
        word = pc.binary_length(bare).to_numpy() > 0
        edges = np.append(0, np.cumsum(word))[split.offsets.to_numpy()]
        found = found[word]
        return [found[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


@cache
def _marks() -> str:
    """All characters that are neither letters nor digits."""
    characters = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    return re.sub(r"[^\W_]+", "", characters)


@dataclass
class Item:
    item_id: int
    words: list[int]
    answer: list[int]

    def __post_init__(self) -> None:
        self.distinct = set(self.words)

    def most(self, words: list[int]) -> int:
        """A quick upper bound of ``overlap``: words that occur nowhere cannot be aligned."""
        return len(self.words) - len(self.distinct.difference(words))

    def overlap(self, words: list[int]) -> int:
        """Length of the longest common subsequence, by bit-parallel dynamic programming."""
        places: dict[int, int] = {}
        for k, w in enumerate(self.words):
            places[w] = places.get(w, 0) | 1 << k
        full = row = (1 << len(self.words)) - 1
        for w in words:
            if m := places.get(w):
                both = row & m
                row = (row + both | row - both) & full
        return len(self.words) - row.bit_count()

    def answered(self, words: list[int]) -> bool:
        n = len(self.answer)
        return any(words[k : k + n] == self.answer for k in range(len(words) - n + 1))


def _items(block: list[Row], vocabulary: Vocabulary) -> list[Item]:
    answers = [[s for s in re.split(r"(?<=[.!?])\s+|\n", r.text) if EDGES.sub("", s)][-1] for r in block]
    coded = [c.tolist() for c in vocabulary.code([r.text for r in block] + answers)]
    return [Item(r.item_id, *c) for r, *c in zip(block, coded[: len(block)], coded[len(block) :], strict=True)]


def segment_sums(table: np.ndarray, picks: np.ndarray, starts: np.ndarray, longest: int = 16) -> np.ndarray:
    """Sums of the picked rows of ``table`` between each start and the next.

    The first rows of all segments are added at once, then the second ones and so on, which is
    far faster for many short segments than ``np.add.reduceat``. Segments over ``longest``
    rows are summed up in pieces.
    """
    sizes = np.diff(starts, append=len(picks))
    pieces = -(-sizes // longest)
    heads = np.cumsum(pieces) - pieces
    shift = (np.arange(pieces.sum()) - np.repeat(heads, pieces)) * longest
    firsts = np.repeat(starts, pieces) + shift
    lengths = np.minimum(longest, np.repeat(sizes, pieces) - shift)
    order = np.argsort(-lengths, kind="stable")
    firsts, reached = firsts[order], len(order) - np.cumsum(np.bincount(lengths, minlength=longest + 1))
    sums = table[picks[firsts]]
    for k in range(1, longest):
        sums[: reached[k]] += table[picks[firsts[: reached[k]] + k]]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return sums[place] if len(place) == len(starts) else segment_sums(sums, place, heads, longest)


def _passages(rows: Iterator[tuple], kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Known words of many documents at a time, and the number of the two-cell passage of each."""
    words, numbers, count, held = [], [], 0, 0
    for _, raw in rows:
        coded = np.frombuffer(raw, kind)
        at = np.flatnonzero(coded)
        words.append(coded[at].astype(np.int64))
        numbers.append(count + at // (2 * CELL))
        count += len(coded) // (2 * CELL) + 1
        held += len(at)
        if held > 200_000:
            yield np.concatenate(words), np.concatenate(numbers)
            words, numbers, count, held = [], [], 0, 0
    if held:
        yield np.concatenate(words), np.concatenate(numbers)


def term_weights(coded: DataFrame, items: list[Item], size: int, kind: np.dtype, common: float = 4.0, least: int = 4) -> np.ndarray:
    """Inverse passage frequency of each term over all documents, less ``common``.

    Terms in over about 2 % of the passages thus weigh nothing and cost nothing. Less is taken
    off where an item's ``least`` rarest words would otherwise lose over half of their weight.
    """

    def count(rows: Iterator[tuple]) -> Iterable[tuple]:
        total, seen = 0, np.zeros(size, np.int64)
        for words, numbers in _passages(rows, kind):
            pairs = np.sort(numbers * size + words)
            seen += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % size, minlength=size)
            total += np.count_nonzero(np.diff(numbers, prepend=-1))
        yield 0, total
        yield from ((int(t), int(seen[t])) for t in np.flatnonzero(seen))

    found = map_rows(coded, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(size)
    for r in found:
        seen[r.term] = r.n
    rarity = np.log1p((seen[0] - seen + 0.5) / (seen + 0.5))
    spare = [np.sort(rarity[i.words])[-least:][0] / 2 for i in items]
    weights = np.maximum(0, rarity - min([common, *spare]))
    weights[0] = 0
    return weights


def latent_space(coded: DataFrame, items: list[Item], weights: np.ndarray, rank: int, kind: np.dtype, extra: int = 8) -> np.ndarray:
    """A latent vector for each term: leading right singular vectors of the TF-IDF matrix A of
    all passages and the items themselves, scaled so that they spread equally in all directions.

    Each task multiplies its passages with a random test matrix and back, A'(A R). The sums
    over tasks have one row for each term of the benchmark, and from them the Nyström
    formula yields the singular vectors.
    """
    size, wide = len(weights), min(rank + extra, len(weights))
    test = np.random.default_rng(23).normal(0, 1, (size, wide)).astype(np.float32)
    weighted, scale = (test * weights[:, None]).astype(np.float32), weights.astype(np.float32)

    def multiply(rows: Iterator[tuple]) -> Iterable[tuple]:
        total = np.zeros((size, wide), np.float64)
        for words, numbers in _passages(rows, kind):
            useful = scale[words] > 0
            words, numbers = words[useful], numbers[useful]
            if not len(words):
                continue
            starts = np.flatnonzero(np.diff(numbers, prepend=-1))
            products = segment_sums(weighted, words, starts)
            order = np.argsort(words, kind="stable")
            owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(words)]))[order]
            firsts = np.flatnonzero(np.diff(words[order], prepend=-1))
            total[words[order][firsts]] += segment_sums(products, owner, firsts)
        for t in np.flatnonzero(total.any(1)):
            yield int(t), (total[t] * weights[t]).tolist()

    parts = map_rows(coded, multiply, "term long, v array<double>")
    sums = parts.groupBy("term").agg(F.array(*[F.sum(F.col("v")[k]) for k in range(wide)]).alias("v"))
    product = np.zeros((size, wide))
    for r in sums.collect():  # at most one row for each term of the benchmark block
        product[r.term] = r.v
    for i in items:
        np.add.at(product, i.words, weighted[i.words].sum(0) * weights[i.words][:, None])
    shift = 1e-7 * np.linalg.norm(product) + 1e-12
    product += shift * test
    core = test.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, shift))
    left, spread, _ = np.linalg.svd(product @ root, full_matrices=False)
    # Weak directions are not raised fully: in a small table they are mere differences between
    # an item and the passages that hold it.
    scale = np.maximum(spread[:rank], 0.3 * spread[0] + 1e-30)
    return (left[:, :rank] / scale * weights[:, None]).astype(np.float32)


def _normal(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _search(docs: DataFrame, block: list[Row], rank: int, cosine: float, overlap: float, with_answer: float) -> DataFrame:
    vocabulary = Vocabulary(r.text for r in block)
    items = [i for i in _items(block, vocabulary) if i.words]
    size = len(vocabulary.words) + 1
    kind = np.dtype("<u2" if size < 1 << 16 else "<u4")

    def code(rows: Iterator[tuple]) -> Iterable[tuple]:
        for some in text_batches(rows, 4_000_000):
            for (doc_id, _), words in zip(some, vocabulary.code([text for _, text in some]), strict=True):
                yield doc_id, words.astype(kind).tobytes()

    coded = materialize(map_rows(docs.select("doc_id", "text"), code, "doc_id long, words binary"), "coded-documents")
    terms = latent_space(coded, items, term_weights(coded, items, size, kind), rank, kind)
    useful = terms.any(1)
    wanted = _normal(np.stack([terms[i.words].sum(0) for i in items])).T if items else np.zeros((terms.shape[1], 0), np.float32)

    def near_passages(parts: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int, int, float]]:
        """Document, first word, item and cosine of the passages close to an item.

        A part is a document's number, the place of a stretch in it, and the stretch itself.
        """
        counts = np.array([-(-len(p) // CELL) for _, _, p in parts])
        stops = np.cumsum(counts)
        owner = np.repeat([d for d, _, _ in parts], counts)
        places = np.concatenate([base + CELL * np.arange(n) for (_, base, _), n in zip(parts, counts, strict=True)])
        cell = np.concatenate([first + np.arange(len(p)) // CELL for (_, _, p), first in zip(parts, stops - counts, strict=True)])
        words = np.concatenate([p for _, _, p in parts])
        at = np.flatnonzero(useful[words])
        firsts = np.flatnonzero(np.diff(cell[at], prepend=-1))
        cells = np.zeros((len(places), terms.shape[1]), np.float32)
        cells[cell[at[firsts]]] = segment_sums(terms, words[at], firsts)
        whole = np.ones(len(places), bool)
        whole[stops - 1] = False  # nothing follows a part's last cell
        cells[whole] += cells[1:][whole[:-1]]
        whole[stops[counts == 1] - 1] = True
        wide = max(1, (1 << 22) // max(1, len(items)))
        kept = np.flatnonzero(whole)
        for start in range(0, len(kept), wide):
            some = kept[start : start + wide]
            near = _normal(cells[some]) @ wanted
            p, k = np.nonzero(near >= cosine)
            yield from zip(*(a.tolist() for a in (owner[some[p]], places[some[p]], k, near[p, k])), strict=True)

    def match(rows: Iterator[tuple]) -> Iterable[tuple]:
        for some in text_batches(rows):
            texts = [np.frombuffer(raw, kind) for _, raw in some]
            listed = cache(lambda d, texts=texts: texts[d].tolist())
            parts = [(d, base, t[base : base + (CELL << 12) + CELL]) for d, t in enumerate(texts) for base in range(0, len(t), CELL << 12)]
            best: dict[tuple[int, int], tuple] = {}
            for start in range(0, len(parts), 64):
                for d, place, k, near in near_passages(parts[start : start + 64]):
                    item = items[k]
                    first = max(0, place - len(item.words))
                    region = listed(d)[first : place + 2 * CELL + len(item.words)]
                    if item.most(region) / len(item.words) < with_answer:
                        continue
                    share = item.overlap(region) / len(item.words)
                    if share >= with_answer and share > best.get((d, k), (0, 0))[1]:
                        answered = item.answered(region)
                        if share >= overlap or answered:
                            best[d, k] = near, share, answered, first, first + len(region) - 1
            for (d, k), found in best.items():
                yield some[d][0], items[k].item_id, *found

    return map_rows(coded, match, HITS)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rank: int = 96,
    cosine: float = 0.5,
    overlap: float = 0.8,
    with_answer: float = 0.6,
    block: int = 10_000,
) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Passages of 32 words, one every 16 words of the whole text, are candidates from a latent
    ``cosine`` on. The item is found when its longest common subsequence with the words
    around holds the share ``overlap`` of its words, or ``with_answer`` and its last
    sentence word for word. ``first_word`` and ``last_word`` bound the compared region.

    Benchmark items are taken ``block`` at a time, each block against all documents, so their
    number is not limited. Null and wordless items and texts match nothing; repeated
    documents are reported repeatedly.
    """
    found, rows = [], []
    for r in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        rows += [r] if any(map(str.isalnum, r.text)) else []
        if len(rows) == block:
            found.append(_search(docs, rows, rank, cosine, overlap, with_answer))
            rows = []
    if rows or not found:
        found.append(_search(docs, rows, rank, cosine, overlap, with_answer))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, without documents that hold a benchmark item. Rows with a null id stay."""
    return drop_documents(docs, find_benchmark_passages(docs, benchmark))
