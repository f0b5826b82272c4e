"""Removal of passages that occur more than once in the corpus, word for word.

Documents are put into blocks of bounded size. Each block sends hashes of all its windows of
``window`` words to buckets, which answer for each window whether it also starts elsewhere.
From these answers a block knows its recurring passages. Phrases of them are compiled into an
Aho-Corasick automaton for the block, all its documents are streamed through it, and every
phrase found is compared with its passage word by word in both directions.

A block needs only the automaton of passages that it holds itself, so each document is streamed
once, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.words import number_words, split_words, window_hashes
from quarry.session import materialize

BLOCK_BYTES = 6_000_000  # text in a block; a longer document is a block of its own
BUCKET_BYTES = 24_000_000  # text whose windows one bucket compares
PHRASE = 8  # words of a phrase in the automaton
DIGIT = 6  # bits of a word's number in one symbol; a node's branches are searched one by one


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that each hold the documents of a block."""
    made = TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0

    def block() -> pa.RecordBatch:
        lists = [pa.concat_arrays(part) for part in (ids, texts)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in lists]
        return pa.RecordBatch.from_arrays([pa.array([made]), pa.array([size]), *lists], names=["block", "size", "ids", "texts"])

    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        start = 0
        for row, length in enumerate(lengths.tolist()):
            if size and size + length > BLOCK_BYTES:
                ids.append(batch.column(0).slice(start, row - start))
                texts.append(batch.column(1).slice(start, row - start))
                yield block()
                ids, texts, size, start, made = [], [], 0, row, made + 1
            size += length
        ids.append(batch.column(0).slice(start))
        texts.append(batch.column(1).slice(start))
    if ids:
        yield block()


def _windows(words: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, window: int):
    """Sorted hashes of a block's distinct windows, where each starts first, and how often it occurs."""
    found = window_hashes(hashes[words], window)
    whole = np.zeros(len(words) + 1, np.int32)  # windows start where enough words of the document follow
    np.add.at(whole, bounds[:-1], 1)
    np.add.at(whole, np.maximum(bounds[1:] - window + 1, bounds[:-1]), -1)
    starts = np.flatnonzero(np.cumsum(whole)[: len(found)])
    distinct, first, times = np.unique(found[starts], return_index=True, return_counts=True)
    return distinct, starts[first], times


def _announce(window: int, buckets: int):
    """What a block tells each bucket: its hashes there, and which of them occur in it repeatedly."""
    edges = (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words, bounds = split_words(batch.column(1)[row].values)
                distinct, _, times = _windows(*number_words(words), bounds, window)
                cuts = [0, *np.searchsorted(distinct, edges), len(distinct)]
                some = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
                # bytes of equal weight lie together, for the leading ones of sorted hashes compress well
                packed = [distinct[cuts[b] : cuts[b + 1]].view(np.uint8).reshape(-1, 8).T.tobytes() for b in some]
                often = [np.packbits(times[cuts[b] : cuts[b + 1]] > 1).tobytes() for b in some]
                block = batch.column(0)[row].as_py()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * len(some), pa.int64()),
                    "bucket": pa.array(some, pa.int32()),
                    "hashes": pa.array(packed, pa.binary()),
                    "often": pa.array(often, pa.binary()),
                })

    return run


def _answer(bucket: pa.Table) -> pa.Table:
    """For each block's message to this bucket, which of its windows recur."""
    packed, often = bucket["hashes"].to_pylist(), bucket["often"].to_pylist()
    sizes = [len(p) // 8 for p in packed]
    hashes = [np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for p in packed]
    hashes = np.concatenate(hashes)
    recurs = np.concatenate([np.unpackbits(np.frombuffer(o, np.uint8), count=n) for o, n in zip(often, sizes, strict=True)]).astype(bool)
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    heads = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
    times = np.diff(np.append(heads, len(order)))
    recurs[order] = np.repeat((times > 1) | np.logical_or.reduceat(recurs[order], heads), times)
    answers = [np.packbits(r).tobytes() for r in np.split(recurs, np.cumsum(sizes)[:-1])]
    return pa.table({
        "block": bucket["block"], "bucket": bucket["bucket"],
        "n": pa.array(sizes, pa.int32()), "recurs": pa.array(answers, pa.binary()),
    })


def _symbols(words: np.ndarray) -> tuple[str, int]:
    """Word numbers as text, with a fixed number of symbols each; the first one is told apart."""
    digits = max(1, -(-int(words.max()).bit_length() // DIGIT))
    symbols = np.empty((len(words), digits), np.uint16)
    for d in range(digits):
        symbols[:, d] = words >> (DIGIT * d) & ((1 << DIGIT) - 1)
    symbols[:, 0] += 1 << DIGIT
    return symbols.tobytes().decode("utf-16-le"), digits


def cover_occurrences(words: np.ndarray, bounds: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which words of a block lie in a recurring window.

    ``words`` are the numbers of all words, documents begin at ``bounds``, and ``starts``, in
    order, holds one place for each recurring window. Consecutive places make up a passage. Its
    phrases are so close to each other that every window of it has a whole one. Wherever the
    automaton finds a phrase, the passage around it is compared with the words there; if at
    least ``window`` of them agree without a break, they are covered.
    """
    covered = np.zeros(len(words) + 1, np.int32)
    if not len(starts):
        return covered[:-1].astype(bool)
    phrase = min(PHRASE, window)
    reach = window - phrase  # most words of a window on one side of its phrase
    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
    begins, ends = starts[np.append(0, breaks)], starts[np.append(breaks - 1, len(starts) - 1)] + window
    text, digits = _symbols(words)
    automaton, places = ahocorasick.Automaton(), {}
    passage_of = []
    for number, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist(), strict=True)):
        for place in range(begin, end - phrase + 1, reach + 1):
            key = text[digits * place : digits * (place + phrase)]
            if key not in places:
                places[key] = []
                automaton.add_word(key, places[key])
            places[key].append(len(passage_of))
            passage_of.append((place, number))
    automaton.make_automaton()
    passage_of = np.array(passage_of, np.int64)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    steps = np.arange(-reach, window)

    def extend(found: list[tuple[int, int]]) -> None:
        here, phrases = np.array(found, np.int64).T
        there, passage = passage_of[phrases].T
        a, b = here[:, None] + steps, there[:, None] + steps
        inside = (a >= 0) & (a < len(words)) & (b >= begins[passage, None]) & (b < ends[passage, None])
        a, b = np.clip(a, 0, len(words) - 1), np.clip(b, 0, len(words) - 1)
        same = inside & (words[a] == words[b]) & (document[a] == document[here, None])
        left = np.logical_and.accumulate(same[:, reach - 1 :: -1], axis=1).sum(axis=1) if reach else np.zeros(len(here), np.int64)
        right = np.logical_and.accumulate(same[:, reach:], axis=1).sum(axis=1)
        agree = (left + right >= window) & (right >= phrase)
        np.add.at(covered, here[agree] - left[agree], 1)
        np.add.at(covered, here[agree] + right[agree], -1)

    found: list[tuple[int, int]] = []
    for last, numbers in automaton.iter(text):
        place = (last + 1) // digits - phrase
        found.extend((place, number) for number in numbers)
        if len(found) > 50_000:
            extend(found)
            found = []
    if found:
        extend(found)
    return np.cumsum(covered)[:-1] > 0


def _remove(window: int, id_type: pa.DataType):
    """Each document of a block without its recurring passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, answers in zip(*batch.columns, strict=True):
                words, bounds = split_words(texts.values)
                numbers, hashes = number_words(words)
                recurs = [np.unpackbits(np.frombuffer(a["recurs"], np.uint8), count=a["n"]) for a in answers.as_py() or []]
                gone = np.zeros(len(words), bool)
                if any(r.any() for r in recurs):
                    _, first, _ = _windows(numbers, hashes, bounds, window)
                    starts = np.sort(first[np.concatenate(recurs).astype(bool)])
                    gone = cover_occurrences(numbers, bounds, starts, window)
                removed = np.diff(np.append(0, np.cumsum(gone))[bounds])
                kept = words.filter(pa.array(~gone)).cast(pa.string())
                kept_bounds = bounds - np.append(0, np.cumsum(gone))[bounds]
                lists = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), kept)
                yield pa.RecordBatch.from_arrays(
                    [ids.values.cast(id_type), pa.array(np.diff(bounds)), pa.array(removed), pc.binary_join(lists, " ")],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every document without the words that lie in a recurring window.

    A window is ``window`` consecutive words of one document; it recurs if the same words also
    start anywhere else, in the same document or another. All windows are judged on the input,
    so no occurrence of a passage stays. Words are cut at ASCII white space and compared as
    they are.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by
    one space. Null, empty and short texts lose nothing; a null text counts as empty. Repeated
    rows are copies of each other, so they lose all their windows. Null ids are kept, an empty
    table gives an empty result, and other columns are ignored.

    Windows are told apart by 64-bit hashes: in 10^12 words about one window in 2 * 10^7 is
    taken for a repeated one by mistake.
    """
    kind = docs.schema["doc_id"].dataType
    name = kind.simpleString()
    blocks = docs.select("doc_id", "text").mapInArrow(_pack, f"block long, size long, ids array<{name}>, texts array<string>")
    # a row group for each block, since the reader holds as many rows as a group has
    blocks = materialize(blocks, "document-blocks", **{"parquet.block.row.count.limit": "1"})
    size = blocks.agg(F.sum("size")).first()[0] or 0
    messages = blocks.select("block", "texts").mapInArrow(
        _announce(window, 1 + size // BUCKET_BYTES), "block long, bucket int, hashes binary, often binary"
    )
    answers = messages.groupBy("bucket").applyInArrow(_answer, "block long, bucket int, n int, recurs binary")
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "recurs"))).alias("answers"))
    known = blocks.join(answers, "block", "left").select("ids", "texts", "answers")
    return known.mapInArrow(_remove(window, to_arrow_type(kind)), f"doc_id {name}, n_words long, n_removed long, text string")
