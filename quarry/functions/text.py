"""Tokenisers as Spark column expressions (JVM-side, inside whole-stage code generation)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100


def space_tokens(text: Column | str) -> Column:
    """Split at every single space (U+0020) only; empty tokens are kept.

    ``'a  b '`` gives ``['a', '', 'b', '']`` and an empty line gives ``['']``.
    """
    return F.split(F.col(text) if isinstance(text, str) else text, " ", -1)


def alpha_tokens(text: Column | str) -> Column:
    """Lower-case, then keep maximal runs of ``a-z``; every other character separates.

    ``"Café d'or 4x"`` gives ``['caf', 'd', 'or', 'x']``.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit("[a-z]+"), 0)


def token_chunks(tokens: Column, size: int = DEFAULT_CHUNK) -> Column:
    """Consecutive non-overlapping slices of ``size`` tokens; an empty list gives no chunks."""
    n = F.size(tokens)
    starts = F.sequence(F.lit(0), F.floor((n - 1) / size).cast("int"))
    chunks = F.transform(starts, lambda i: F.slice(tokens, i * size + 1, size))
    return F.when(n > 0, chunks).otherwise(F.array().cast("array<array<string>>"))


def chunked_bigrams(tokens: Column, size: int | None = DEFAULT_CHUNK) -> Column:
    """Adjacent token pairs that stay inside one chunk of ``size`` tokens.

    Returns ``array<struct<chunk_index int, position int, w1 string, w2 string>>``, where
    ``position`` is the index of ``w1`` within its chunk. ``size=None`` disables chunking.
    n tokens in a single chunk give n - 1 pairs; fewer than two tokens give none.
    """
    n = F.size(tokens)
    starts = F.sequence(F.lit(0), n - 2)
    if size is not None:
        starts = F.filter(starts, lambda j: j % size != size - 1)

    def chunk(j: Column) -> Column:
        return F.floor(j / size).cast("int") if size is not None else F.lit(0)

    def pos(j: Column) -> Column:
        return (j % size).cast("int") if size is not None else j.cast("int")

    pairs = F.transform(
        starts,
        lambda j: F.struct(
            chunk(j).alias("chunk_index"),
            pos(j).alias("position"),
            tokens[j].alias("w1"),
            tokens[j + 1].alias("w2"),
        ),
    )
    empty = F.array().cast("array<struct<chunk_index:int,position:int,w1:string,w2:string>>")
    return F.when(n >= 2, pairs).otherwise(empty)


def tokens_with_followers(tokens: Column, size: int | None = DEFAULT_CHUNK) -> Column:
    """Every token with the token after it in the same chunk, or NULL at a chunk's end.

    ``array<struct<w1 string, w2 string>>`` with one element per token, so counting by
    ``w1`` gives unigram counts and counting the non-NULL ``w2`` gives bigram counts,
    both from a single pass over the text.
    """
    n = F.size(tokens)
    idx = F.sequence(F.lit(0), n - 1)

    def follower(j: Column) -> Column:
        inside = j < n - 1
        if size is not None:
            inside = inside & (j % size != size - 1)
        return F.when(inside, tokens[F.least(j + 1, n - 1)])

    rows = F.transform(idx, lambda j: F.struct(tokens[j].alias("w1"), follower(j).alias("w2")))
    empty = F.array().cast("array<struct<w1:string,w2:string>>")
    return F.when(n >= 1, rows).otherwise(empty)
