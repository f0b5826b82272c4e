"""Readers: positional name lists and dense matrices, text lines, formats."""

import csv
import os
import random

import pytest

from quarry.sources import read_any, read_csv, read_lines, read_lookup, read_matrix, read_numbered_lines
from quarry.sources.text_files import read_positional_lines


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_lookup_numbers_lines_from_zero_and_unquotes(spark, scratch):
    # Made-up business names: quoted with a comma, an accent, a trailing space, a repeat.
    path = write(scratch, "names.csv", 'Blue Cafe\n"Sam\'s, Grill"\nCrêperie \nBlue Cafe\n')
    got = sorted((r.business_id, r.name) for r in read_lookup(spark, path).collect())
    assert got == [(0, "Blue Cafe"), (1, "Sam's, Grill"), (2, "Crêperie "), (3, "Blue Cafe")]


def test_matrix_becomes_sparse_cells(spark, scratch):
    path = write(scratch, "matrix.csv", "0,1,0\n0,0,0\n1,1,0\n")
    got = sorted(tuple(r) for r in read_matrix(spark, path).collect())
    assert got == [(0, 1, 1.0), (2, 0, 1.0), (2, 1, 1.0)]


def test_lines_are_kept_exactly(spark, scratch):
    path = write(scratch, "lines.txt", "a  b \n\n\tx\n")
    assert [r.text for r in read_lines(spark, path).collect()] == ["a  b ", "", "\tx"]


def test_format_choice_is_case_insensitive_and_checked(spark, scratch):
    path = write(scratch, "t.csv", "A,B\n1,x\n")
    assert read_any(spark, path, "CSV").collect()[0].asDict() == {"A": "1", "B": "x"}
    with pytest.raises(ValueError):
        read_any(spark, path, "avro")


def test_spread_only_repartitions_small_scans(spark):
    from quarry.sources import spread

    one = spark.range(100).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(8)
    assert spread(many, 4) is many


@pytest.fixture
def small_splits(spark):
    """Files are cut into splits of a few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_lines_are_numbered_across_splits(spark, scratch, small_splits):
    files = {"a b.txt": [f"line {k} " + "x" * (k % 50) for k in range(200)], "b.txt": ["", "\t é\r", "", " "], "c.txt": []}
    for name, lines in files.items():
        write(scratch, name, "".join(line + "\n" for line in lines))
    df = read_numbered_lines(spark, scratch)
    assert df.rdd.getNumPartitions() > 5
    got = sorted((r.file_name, r.line_no, r.text) for r in df.collect())
    assert got == [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines)]
    everything = sorted((r.line_no, r.text) for r in read_positional_lines(spark, scratch).collect())
    assert everything == list(enumerate(files["a b.txt"] + files["b.txt"]))


def test_csv_records_with_line_breaks_across_splits(spark, scratch, small_splits):
    rng = random.Random(6)
    parts = ["plain", " outer ", 'a "quoted" word', "one,two", "line\nbreak", "\n\n", "back\\slash", "é", "x" * 700 + "\n" + "y" * 700, ""]
    rows = [[str(k), rng.choice(parts), rng.choice(parts) + rng.choice(parts), ""] for k in range(150)]
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([["id", "first", "second words", "none"], *rows])
    df = read_csv(spark, path, multi_line=True)
    assert df.columns == ["id", "first", "second words", "none"]
    got = sorted((list(r) for r in df.collect()), key=lambda r: int(r[0]))
    assert got == [[value or None for value in row] for row in rows]
