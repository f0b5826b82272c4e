"""Groups of linked items from crowded buckets."""

from pyspark.sql import functions as F

from quarry.llm.linking import group_linked


def test_crowded_bucket_needs_few_comparisons(spark):
    # Even numbers are all linked, odd ones one in five, and an even and an odd number one in eight.
    compared = []

    def verify(pairs, ids):
        compared.append(pairs.count())
        return pairs.where(F.expr("(a + b) % 2 = 0 and a % 2 = 0 or (a + b) % 16 = 1 or a % 2 = 1 and b % 2 = 1 and (a + b) % 10 = 0"))

    groups = group_linked(spark.range(600).selectExpr("1L as key", "id"), verify)
    assert {tuple(r) for r in groups.collect()} == {(k, 0) for k in range(600)}
    assert sum(compared) < 30 * 600


def test_a_single_link_between_large_groups_is_found(spark):
    verify = lambda pairs, ids: pairs.where("a % 2 = b % 2 or (a = 17 and b = 250)")
    groups = group_linked(spark.range(300).selectExpr("1L as key", "id"), verify)
    assert {tuple(r) for r in groups.collect()} == {(k, 0) for k in range(300)}
