"""Word and bigram statistics over a corpus of lines.

All counting is ``explode`` followed by ``groupBy().count()``: Spark aggregates partially
inside each task before the shuffle, so very frequent words never concentrate raw rows
on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    DEFAULT_CHUNK,
    alpha_tokens,
    chunked_bigrams,
    space_tokens,
    token_chunks,
    tokens_with_followers,
)
from quarry.session import materialize


def line_space_tokens(lines: DataFrame, id_col: str = "line_id", text: str = "text") -> DataFrame:
    """``(id, tokens)``: raw tokens split at single spaces, empty tokens kept."""
    return lines.select(id_col, space_tokens(text).alias("tokens"))


def line_alpha_tokens(lines: DataFrame, id_col: str = "line_id", text: str = "text") -> DataFrame:
    """``(id, tokens)``: lower-case alphabetic tokens in line order (possibly empty)."""
    return lines.select(id_col, alpha_tokens(text).alias("tokens"))


def _with_tokens(lines: DataFrame, text: str, *keep: str) -> DataFrame:
    """Tokenise once in its own projection; later array lambdas refer to the column, so the
    regular expression runs once per line rather than once per array element."""
    return lines.select(*keep, alpha_tokens(text).alias("tokens"))


def line_token_chunks(
    lines: DataFrame, id_col: str = "line_id", text: str = "text", size: int = DEFAULT_CHUNK
) -> DataFrame:
    """``(id, chunk_index, tokens)``: each line's tokens cut into slices of ``size``."""
    tokens = _with_tokens(lines, text, id_col)
    return tokens.select(
        id_col, F.posexplode(token_chunks(F.col("tokens"), size)).alias("chunk_index", "tokens")
    ).withColumn("chunk_index", F.col("chunk_index").cast("int"))


def line_bigrams(
    lines: DataFrame, id_col: str = "line_id", text: str = "text", size: int | None = DEFAULT_CHUNK
) -> DataFrame:
    """``(id, chunk_index, position, w1, w2)``: every adjacent pair inside one chunk."""
    tokens = _with_tokens(lines, text, id_col)
    pairs = tokens.select(id_col, F.explode(chunked_bigrams(F.col("tokens"), size)).alias("b"))
    return pairs.select(id_col, "b.chunk_index", "b.position", "b.w1", "b.w2")


def word_counts(lines: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over raw space-separated tokens, compared exactly."""
    words = lines.select(F.explode(space_tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def unigram_counts(lines: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over normalised lower-case alphabetic tokens."""
    words = lines.select(F.explode(alpha_tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _follower_counts(lines: DataFrame, text: str, size: int | None) -> DataFrame:
    """``(w1, w2, n)`` counted once per token; ``w2`` is NULL where no follower exists."""
    tokens = _with_tokens(lines, text)
    rows = tokens.select(F.explode(tokens_with_followers(F.col("tokens"), size)).alias("t"))
    return rows.groupBy(F.col("t.w1").alias("w1"), F.col("t.w2").alias("w2")).agg(
        F.count(F.lit(1)).alias("n")
    )


def bigram_counts(lines: DataFrame, text: str = "text", size: int | None = DEFAULT_CHUNK, by: tuple[str, ...] = ()) -> DataFrame:
    """``(w1, w2, n)``: adjacent normalised pairs; a pair never crosses a line or a chunk.
    Further columns in ``by`` are counted apart."""
    tokens = _with_tokens(lines, text, *by)
    pairs = tokens.select(*by, F.explode(chunked_bigrams(F.col("tokens"), size)).alias("b"))
    return pairs.groupBy(F.col("b.w1").alias("w1"), F.col("b.w2").alias("w2"), *by).agg(
        F.count(F.lit(1)).alias("n")
    )


def bigram_model(lines: DataFrame, text: str = "text", size: int | None = DEFAULT_CHUNK) -> DataFrame:
    """``(w1, w2, n, p)`` with ``p = n / c(w1)``, ``c`` counting every occurrence of ``w1``.

    One scan of the text produces each token together with its in-chunk follower; one
    aggregation (partial counts before the shuffle) yields the pair counts and, through
    the rows without a follower, the complete unigram counts. These counts are written once,
    since pairs and totals both need them.
    """
    return conditional_probabilities(materialize(_follower_counts(lines, text, size), "follower-counts"))


def conditional_probabilities(counts: DataFrame) -> DataFrame:
    """``(w1, w2, n, p)`` from ``(w1, w2, n)`` in which a NULL ``w2`` stands for no follower.

    Word totals are a second aggregation of the pair counts, with partial sums before its
    shuffle, so the followers of a frequent word are never gathered to be added up.
    """
    totals = counts.groupBy("w1").agg(F.sum("n").alias("c"))
    pairs = counts.where(F.col("w2").isNotNull()).join(totals, "w1")
    return pairs.select("w1", "w2", "n", (F.col("n") / F.col("c")).alias("p"))


def top_next_words(lines: DataFrame, k: int = 5, text: str = "text", size: int | None = DEFAULT_CHUNK) -> DataFrame:
    """``(w1, rank, w2, n, p)``: per first word the ``k`` most frequent followers.

    Ties go to the smaller ``w2``. The rank filter is planned as a limit for each word
    before the shuffle, and only the rows that remain are joined with the word totals.
    """
    counts = materialize(_follower_counts(lines, text, size), "follower-counts")
    totals = counts.groupBy("w1").agg(F.sum("n").alias("c"))
    w = Window.partitionBy("w1").orderBy(F.col("n").desc(), F.col("w2").asc())
    ranked = counts.where(F.col("w2").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(totals, "w1").select("w1", F.col("rank").cast("int").alias("rank"), "w2", "n", (F.col("n") / F.col("c")).alias("p"))


def next_word_hits(pairs: DataFrame, folds: int = 5, k: int = 5) -> DataFrame:
    """How often the ``k`` likeliest next words include the real one, for each held-out fold.

    ``pairs`` is ``(w1, w2, fold, n)`` with folds numbered from 0. The model of a fold
    counts the pairs of all other folds. One row per fold: ``pairs``, ``known`` (pairs whose
    first word has a follower in the model), ``top1_hits`` and ``topK_hits``.
    """
    in_fold = [F.coalesce(F.sum(F.when(F.col("fold") == f, F.col("n"))), F.lit(0)) for f in range(folds)]
    spread_out = lambda df, *keys: (
        df.groupBy(*keys)
        .agg(F.array(*in_fold).alias("held"), F.sum("n").alias("all"))
        .select(*keys, "all", F.posexplode("held").alias("fold", "held"))
        .withColumn("seen", F.col("all") - F.col("held"))
    )
    w = Window.partitionBy("fold", "w1").orderBy(F.col("seen").desc(), F.col("w2").asc())
    guesses = spread_out(pairs, "w1", "w2").where("seen > 0").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    none = F.lit(0).cast("long")
    hits = guesses.select("fold", none.alias("pairs"), none.alias("known"), F.when(F.col("rank") == 1, F.col("held")).otherwise(none).alias("first"), F.col("held").alias("any"))
    words = spread_out(pairs, "w1").select("fold", F.col("held").alias("pairs"), F.when(F.col("seen") > 0, F.col("held")).otherwise(none).alias("known"), none.alias("first"), none.alias("any"))
    empty = pairs.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"), *[none.alias(c) for c in ("pairs", "known", "first", "any")])
    sums = hits.unionByName(words).unionByName(empty).groupBy("fold")
    return sums.agg(F.sum("pairs").alias("pairs"), F.sum("known").alias("known"), F.sum("first").alias("top1_hits"), F.sum("any").alias(f"top{k}_hits"))


def top_k_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the ``k`` highest counts, ties by word ascending.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only ``k x partitions`` rows ever meet in one place.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def distinct_words_estimate(lines: DataFrame, text: str = "text", rsd: float = 0.01) -> DataFrame:
    """One row: exact raw token total and a HyperLogLog++ estimate of distinct raw tokens."""
    words = lines.select(F.explode(space_tokens(text)).alias("word"))
    return words.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
    )
