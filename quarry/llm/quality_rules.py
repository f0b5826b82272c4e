"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs fit one language and one kind of site. Here every rule's limit comes from
how the documents of the same language and source are spread: a quantile sketch is built
for each pair, sketches of small pairs give way to the merged sketch of their language or
of everything, and a document fails a rule when it lies far above the usual range.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import map_rows
from quarry.session import materialize

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long"

#: For each rule: what it measures, and the distance from the median that it always allows.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.05),
    "repeats": ("n_repeat_words / n_words", 0.30),
    "capitals": ("n_capitals / word_chars", 0.20),
    "word_length": ("word_chars / n_words", 3.0),
}


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds more than once."""
    seen: dict[str, int] = {}
    runs = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    length = 1
    while length < window:  # runs of twice the length are pairs of runs
        if len(runs) <= length:
            return 0
        pairs = runs[:-length] * (int(runs.max()) + 1) + runs[length:]
        distinct, runs = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        length *= 2
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The columns of ``COUNTS`` for one text; all 0 for a null or blank one."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    coded = text.encode("utf-8", "surrogatepass")
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(coded) - len(coded.translate(None, CAPITALS)),
    )


def _limits(measured: DataFrame, spread: float, least: int) -> DataFrame:
    """One row for each language and source with a limit for every rule."""
    merged = lambda rows, *keys: rows.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RULES]
    )
    own = measured.groupBy("_lang", "_source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.col(r)).alias(r) for r in RULES]
    )
    own = materialize(own, "quality-sketches")
    wider = lambda df, tag: df.select(
        *[c for c in ("_lang",) if c in df.columns], F.col("n").alias(f"n_{tag}"), *[F.col(r).alias(f"{r}_{tag}") for r in RULES]
    )
    both = own.join(wider(merged(own, "_lang"), "lang"), "_lang").join(wider(merged(own), "all"))

    def limit(rule: str, slack: float):
        sketch = F.when(F.col("n") >= least, F.col(rule)).when(F.col("n_lang") >= least, F.col(f"{rule}_lang"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch.otherwise(F.col(f"{rule}_all")), F.lit(q))
        return at(0.5) + F.greatest(spread * (at(0.5) - at(0.25)), F.lit(slack))

    return both.select("_lang", "_source", *[limit(r, slack).alias(f"max_{r}") for r, (_, slack) in RULES.items()])


def apply_quality_rules(
    docs: DataFrame, spread: float = 8.0, least: int = 200, min_words: int = 20, max_repeated: float = 0.3
) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, each rule's limit, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with over ``max_repeated`` of
    their words in repeated runs. The others are kept unless a measure of ``RULES`` exceeds
    the median of their language and source by ``spread`` times the distance between median
    and lower quartile, which stays sound while under half of the documents are junk.
    Groups of fewer than ``least`` documents use the limits of their language, or of all.

    Null languages and sources form groups of their own, shared with empty names. Null and
    blank texts have no words and fail. Repeated rows are judged one by one. Columns other
    than doc_id, text, lang and source are ignored.
    """

    def measure(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, lang, source, text in rows:
            yield doc_id, lang or "", source or "", *text_counts(text)

    columns = docs.select("doc_id", "lang", "source", "text")
    counted = materialize(map_rows(columns, measure, f"doc_id long, _lang string, _source string, {COUNTS}"), "text-counts")
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    worded = counted.where("n_words > 0").select("_lang", "_source", *[F.expr(m).alias(r) for r, (m, _) in RULES.items()])
    judged = counted.join(_limits(worded, spread, least), ["_lang", "_source"], "left")
    over = [F.coalesce(F.expr(m) > F.col(f"max_{r}"), F.lit(False)) for r, (m, _) in RULES.items()]
    kept = ~F.col("base_failed")
    for failed in over:
        kept &= ~failed
    judged = judged.withColumn("base_failed", base).withColumn("kept", kept)
    names = [c.split()[0] for c in COUNTS.split(", ")]
    return judged.select("doc_id", *names, "base_failed", "kept", *[f"max_{r}" for r in RULES])
