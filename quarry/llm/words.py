"""Words of many texts at once, as numbers that NumPy can work on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` one after another, and where each text's words start.

    Words are cut at ASCII white space. The second array has one entry more than there are
    texts; a null text has no words.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = ends[ends < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    before = np.cumsum(solid)
    edges = np.append(before[starts] - 1, before[-1] if len(before) else 0).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[solid])])
    return words, np.searchsorted(starts, ends)


def number_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the list of distinct words, and a 64-bit hash of every distinct word."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return coded.indices.to_numpy(), pd.util.hash_array(distinct.astype(object), categorize=False)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive entries, as a polynomial of their hashes."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return hashes
    half = size // 2 if size % 2 == 0 else 1
    longer = window_hashes(hashes, size - half)
    shorter = longer if half == size - half else hashes
    factor = np.uint64(pow(0x9E3779B97F4A7C15, half, 1 << 64))
    last = len(hashes) - size + 1
    return longer[:last] * factor + shorter[size - half : size - half + last]
