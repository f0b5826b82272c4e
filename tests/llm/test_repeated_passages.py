"""Removal of recurring passages against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import repeated_passages
from quarry.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, block long, n_words string"


def brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    times = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    results = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if times[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        results.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return results


def invented(seed, length, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


@pytest.fixture(params=[6_000_000, 2_000], ids=["one block", "many blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", request.param)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 4 * request.param)


@pytest.mark.parametrize("window", [1, 3, 9, 35])
def test_equals_brute_force(spark, blocks, window):
    passage = invented(1, 90)
    texts = [
        " ".join(invented(2, 40) + passage + invented(3, 50)),
        " ".join(invented(4, 10) + passage[20:70]) + "  \n",
        "\t".join(passage[:34] + invented(5, 30) + passage[60:]),
        " ".join(["again"] * 50),
        " ".join(["a", "b", "c"] * 20 + invented(6, 5)),
        " ".join(passage[:35]),
        " ".join(passage[55:]).replace(" ", " ", 3),
        " ".join(invented(7, 3000, 40)),
        " ".join(invented(8, 60)),
        " ".join(invented(8, 60)),
        "é ü " * 20,
        None, "", "   ", "single",
    ]
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(df, window).collect()}
    assert got == dict(enumerate(brute_force(texts, window)))


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(invented(9, 36))
    df = spark.createDataFrame([(None, text, 1, ""), (3, text, 1, ""), (3, text, 1, ""), (None, None, None, None)], SCHEMA)
    got = Counter((r.doc_id, r.n_removed, r.text) for r in remove_repeated_passages(df).collect())
    assert got == {(None, 36, ""): 1, (3, 36, ""): 2, (None, 0, ""): 1}
    assert remove_repeated_passages(df.limit(0)).collect() == []
