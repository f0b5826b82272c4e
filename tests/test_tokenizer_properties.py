"""Tokenisers agree with plain Python definitions on arbitrary text (Hypothesis)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.text import alpha_tokens, chunked_bigrams, space_tokens

TEXT = st.text(
    alphabet=st.one_of(
        st.sampled_from(list("abcXYZ  \t-'.,0123")), st.characters(codec="utf-8", exclude_categories=["Cs"])
    ),
    max_size=60,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_bigrams(tokens, size):
    out = []
    for start in range(0, len(tokens), size):
        chunk = tokens[start : start + size]
        out += [(start // size, i, chunk[i], chunk[i + 1]) for i in range(len(chunk) - 1)]
    return out


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokenisers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    rows = df.select("id", space_tokens("text").alias("s"), alpha_tokens("text").alias("a")).orderBy("id").collect()
    for text, row in zip(texts, rows):
        assert row.s == text.split(" ")
        assert row.a == re.findall("[a-z]+", text.lower())


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=260), min_size=1, max_size=5), st.sampled_from([1, 2, 3, 100]))
def test_chunked_bigrams_match_python(spark, lengths, size):
    texts = [" ".join(f"w{chr(97 + i % 26)}" for i in range(n)) for n in lengths]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = df.select("id", chunked_bigrams(alpha_tokens("text"), size).alias("b")).orderBy("id").collect()
    for text, row in zip(texts, got):
        tokens = re.findall("[a-z]+", text.lower())
        assert [(b.chunk_index, b.position, b.w1, b.w2) for b in row.b] == python_bigrams(tokens, size)
