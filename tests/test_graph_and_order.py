"""Connected components and running totals against plain Python."""

import random

from quarry.operators.components import connected_components
from quarry.operators.ordering import running_totals


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(3)
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = path + star + [(1, 1), (2, 3), (3, 2), (2, 3), (None, 4)]
    rng.shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {2: 2, 3: 2}
    assert got == want


def test_components_of_an_empty_graph(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_running_totals_follow_the_order(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(9), i, rng.randrange(5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, i long, v long").repartition(7)
    got = {r.i: r.before for r in running_totals(df, ["k", "i"], "v").collect()}
    total = 0
    for _, i, v in sorted(rows):
        assert got[i] == total
        total += v
    assert running_totals(df.where("k < 0"), ["k", "i"], "v").collect() == []
