"""Token files compressed by pair replacement (Re-Pair).

Documents lie in the order of their ids, cut into blocks. In each block, frequent pairs of
neighbouring ids are replaced by new symbols again and again until no pair is frequent.
The block stores its rules and how many ids each symbol stands for, so a reader can skip
to any place of any document and expand only what it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import map_rows
from quarry.llm.tokens import encoder, text_batches
from quarry.operators.ordering import add_partition_starts

SLOTS = 20  # bits of the table in which pairs are counted


def compress(ids: np.ndarray, last: np.ndarray, least: int = 24, gain: float = 0.01) -> tuple[np.ndarray, np.ndarray, int]:
    """``(symbols, rules, base)``: symbols from ``base`` on are the rows of ``rules``, pairs
    of smaller symbols. No symbol reaches over the end of a document, marked in ``last``.

    Pairs seen ``least`` times are replaced, many different ones in each pass, until a pass
    shortens the block by less than the share ``gain``.
    """
    base = int(ids.max(initial=0)) + 1
    seq, ends, rules, count = ids.astype(np.uint32), last, [], base
    while len(seq) > 1:
        pairs = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        slot = (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)
        slot = slot.view(np.int64)
        often = np.bincount(slot, minlength=1 << SLOTS) >= least
        at = np.flatnonzero(often[slot] & ~ends[:-1])
        own, pairs = slot[at], pairs[at]
        holder = np.zeros(1 << SLOTS, np.uint64)
        holder[own] = pairs  # pairs that share a slot take turns: one of them in this pass
        held = holder[own] == pairs
        at, own = at[held], own[held]
        if len(at):  # of overlapping pairs, take every other one from the left
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff([*run, len(at)]))
            at, own = at[place % 2 == 0], own[place % 2 == 0]
        used = np.bincount(own, minlength=1 << SLOTS)
        enough = used[own] >= least
        at, own = at[enough], own[enough]
        if len(at) <= gain * len(seq):
            break
        slots = np.flatnonzero(used >= least)
        number = np.zeros(1 << SLOTS, np.uint32)
        number[slots] = count + np.arange(len(slots), dtype=np.uint32)
        rules.append(np.stack([holder[slots] >> np.uint64(32), holder[slots] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        count += len(slots)
        seq[at] = number[own]
        stay = np.ones(len(seq), bool)
        stay[at + 1] = False
        ends = ends.copy()
        ends[at] = ends[at + 1]
        seq, ends = seq[stay], ends[stay]
    return seq, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), base


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(base + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[base + k] = lengths[a] + lengths[b]
    return lengths[base:]


@dataclass
class Block:
    """A block read back from its stored columns."""

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    base: int

    def __post_init__(self) -> None:
        parts: list[np.ndarray] = []
        for a, b in self.rules.tolist():
            parts.append(np.concatenate([parts[s - self.base] if s >= self.base else np.array([s], np.uint32) for s in (a, b)]))
        self.expansions = np.concatenate([np.arange(self.base, dtype=np.uint32), *parts])
        self.sizes = np.concatenate([np.ones(self.base, np.int64), self.lengths])
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def expand(self, start: int, stop: int) -> np.ndarray:
        """The ids behind the symbols from ``start`` to ``stop``."""
        own = self.symbols[start:stop]
        sizes = self.sizes[own]
        shift = self.offsets[own] - (np.cumsum(sizes) - sizes)
        return self.expansions[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def read(self, first_symbol: int, stop_symbol: int, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the document between two symbols, without expanding the rest."""
        ends = np.cumsum(self.sizes[self.symbols[first_symbol:stop_symbol]])
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[a - 1]) if a else 0
        return self.expand(first_symbol + a, min(first_symbol + b, stop_symbol))[start - skipped : stop - skipped]


FILE = """part long, part_start long, n_ids long, base long, doc_ids array<long>, doc_ends array<long>, doc_symbols array<long>,
symbols binary, rules binary, lengths binary"""


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, block: int = 1 << 20) -> None:
    """Encode the whole text of every document, append ``end_id`` and write compressed blocks.

    Each row of the Parquet files at ``path`` is a block of at least ``block`` ids (fewer at
    the end of a file): its documents in ascending id order with null first, the position
    where each ends in ids and in symbols, the symbols, and the rules with their expansion
    lengths. A document is never cut. Null texts are empty and hold only the end id.
    """

    def encode(rows: Iterator[tuple]) -> Iterable[tuple]:
        tokens, part, before = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []
        end = np.array([end_id], np.uint32)

        def finished() -> tuple:
            ids = np.concatenate(parts)
            doc_ends = np.cumsum([len(p) + len(q) for p, q in zip(parts[::2], parts[1::2], strict=True)])
            last = np.zeros(len(ids), bool)
            last[doc_ends - 1] = True
            symbols, rules, base = compress(ids, last)
            lengths = rule_lengths(rules, base)
            sizes = np.concatenate([np.ones(base, np.int64), lengths])
            doc_symbols = np.searchsorted(np.cumsum(sizes[symbols]), doc_ends) + 1
            raw = lambda a: a.astype("<u4").tobytes()
            return part, before, len(ids), base, list(doc_ids), doc_ends.tolist(), doc_symbols.tolist(), raw(symbols), raw(rules), raw(lengths)

        held = 0
        for some in text_batches(rows, 4_000_000):
            for (doc_id, _), ids in zip(some, tokens.encode([text for _, text in some]), strict=True):
                doc_ids.append(doc_id)
                parts += [ids, end]
                held += len(ids) + 1
                if held >= block:
                    yield finished()
                    before += held
                    doc_ids, parts, held = [], [], 0
        if held:
            yield finished()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, encode, FILE, batch=4).write.parquet(path)


def read_token_file(blocks: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every
    document in a token file; ``start`` counts the ids of all documents before it."""

    def decode(rows: Iterator[tuple]) -> Iterable[tuple]:
        for base, doc_ids, doc_ends, doc_symbols, symbols, rules, lengths, block_start in rows:
            raw = lambda b: np.frombuffer(b, "<u4")
            held = Block(raw(symbols), raw(rules).reshape(-1, 2), raw(lengths).astype(np.int64), base)
            start = first = 0
            for doc_id, end, stop in zip(doc_ids, doc_ends, doc_symbols, strict=True):
                yield doc_id, end - start, held.expand(first, stop).astype("<u4").tobytes(), block_start + start
                start, first = end, stop

    # Blocks get their place in the corpus while they are still compressed.
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("_total"))
    columns = ["part", "part_start", "base", "doc_ids", "doc_ends", "doc_symbols", "symbols", "rules", "lengths"]
    placed = add_partition_starts(blocks.select(*columns), "part", "part_start", totals, "block_start")
    return map_rows(placed, decode, "doc_id long, n_tokens long, ids binary, start long")
