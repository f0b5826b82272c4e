"""Tokenisers, counts and the bigram model on small hand-made lines."""

from pyspark.sql import functions as F

from quarry.functions.text import alpha_tokens, chunked_bigrams, space_tokens, token_chunks
from quarry.operators import text as ops


def lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string")


def test_space_tokens_keep_empty_tokens(spark):
    df = lines(spark, ["a  b ", ""])
    got = [r.t for r in df.select(space_tokens("text").alias("t")).orderBy("line_id").collect()]
    assert got == [["a", "", "b", ""], [""]]


def test_alpha_tokens_split_on_everything_but_a_to_z(spark):
    df = lines(spark, ["Café d'or 4x", "123 ...", "ΑΒΓ abc-DEF"])
    got = [r.t for r in df.select(alpha_tokens("text").alias("t")).collect()]
    assert got == [["caf", "d", "or", "x"], [], ["abc", "def"]]


def test_chunks_and_bigrams_of_201_tokens(spark):
    df = lines(spark, [" ".join(["w"] * 201)])
    chunks = df.select(token_chunks(alpha_tokens("text")).alias("c")).first().c
    assert [len(c) for c in chunks] == [100, 100, 1]
    pairs = df.select(chunked_bigrams(alpha_tokens("text")).alias("b")).first().b
    assert len(pairs) == 198
    assert {(p.chunk_index, p.position) for p in pairs} == {(c, p) for c in (0, 1) for p in range(99)}


def test_short_lines_give_no_pairs(spark):
    df = lines(spark, ["one", "", "two words"])
    got = [len(r.b) for r in df.select(chunked_bigrams(alpha_tokens("text")).alias("b")).orderBy("line_id").collect()]
    assert got == [0, 0, 1]


def test_bigram_probability_counts_every_occurrence(spark):
    model = {(r.w1, r.w2): (r.n, r.p) for r in ops.bigram_model(lines(spark, ["a b a"])).collect()}
    assert model == {("a", "b"): (1, 0.5), ("b", "a"): (1, 1.0)}


def test_pairs_never_cross_lines_and_case_does_not_matter(spark):
    model = {(r.w1, r.w2): r.n for r in ops.bigram_model(lines(spark, ["The cat", "CAT the", "the"])).collect()}
    assert model == {("the", "cat"): 1, ("cat", "the"): 1}


def test_probabilities_sum_to_at_most_one(spark):
    df = lines(spark, ["x y x z x", "x", "y x y"])
    sums = ops.bigram_model(df).groupBy("w1").agg(F.sum("p").alias("s")).collect()
    assert all(r.s <= 1.0 + 1e-12 for r in sums)


def test_word_counts_sum_to_token_total(spark):
    df = lines(spark, ["a  b ", "", "a"])
    counts = {r.word: r.n for r in ops.word_counts(df).collect()}
    assert counts == {"a": 2, "": 3, "b": 1}


def test_top_next_words_breaks_ties_by_follower(spark):
    df = lines(spark, ["a c a b a d a b a c a e a f a g"])
    top = [(r.rank, r.w2, r.n) for r in ops.top_next_words(df, 3).where("w1 = 'a'").orderBy("rank").collect()]
    assert top == [(1, "b", 2), (2, "c", 2), (3, "d", 1)]


def test_top_k_words_ranks_without_gaps(spark):
    df = lines(spark, ["b a c b a b"])
    got = [(r.rank, r.word, r.n) for r in ops.top_k_words(ops.unigram_counts(df), 2).orderBy("rank").collect()]
    assert got == [(1, "b", 3), (2, "a", 2)]


def test_distinct_estimate_is_close(spark):
    df = lines(spark, [" ".join(f"w{i}" for i in range(j, j + 50)) for j in range(0, 2000, 25)])
    row = ops.distinct_words_estimate(df).first()
    assert row.tokens == 80 * 50
    assert abs(row.distinct_words - 2025) / 2025 < 0.05


def test_followers_of_a_word_are_limited_before_they_are_gathered(spark):
    df = lines(spark, ["a b a c"])
    plan = lambda d: d._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan(ops.bigram_model(df))
    assert "WindowGroupLimit [w1" in plan(ops.top_next_words(df)) and "Partial" in plan(ops.top_next_words(df))
