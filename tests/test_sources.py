"""Readers: the census extract CSV and folders of one-line number files,
on small files written here."""

import os

import pytest

from rowsmith.sources.census_csv import EXTRACT_NAMES, read_census_csv
from rowsmith.sources.numeric_text import read_numeric_vectors


def test_census_csv_exact_values(spark, scratch):
    header = ",".join(EXTRACT_NAMES)
    # made-up census lines for the test: an empty field, '?', a leading blank
    lines = [
        header,
        "1,39,State-gov,77516,Bachelors,13,Never-married,Adm-clerical,Not-in-family,White,"
        "Male,2174,0,40,United-States,<=50K",
        "2,,?,83311,Bachelors,13,Married-civ-spouse,?,Husband,White, Male,0,0,13,?,>50K",
    ]
    path = os.path.join(scratch, "extract.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.row_id: r for r in read_census_csv(spark, path).collect()}
    assert rows[2].age is None and rows[2].workclass == "?" and rows[2].sex == " Male"
    assert rows[1].hours_per_week == 40 and rows[1].salary == "<=50K"
    assert "hours_per_week" in read_census_csv(spark, path).columns


def test_census_csv_rejects_bad_integer(spark, scratch):
    header = ",".join(EXTRACT_NAMES)
    # deliberately corrupted line made up for the test: a non-numeric row id
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write(header + "\n" + "x,1,a,1,a,1,a,a,a,a,a,1,1,1,a,a\n")
    with pytest.raises(Exception):
        read_census_csv(spark, path).collect()


def test_numeric_vectors_positions_and_padding(spark, scratch):
    folder = os.path.join(scratch, "vectors")
    os.makedirs(folder)
    with open(os.path.join(folder, "PG-13"), "w") as fh:
        fh.write("50, 70, 80, 90, 100 , 110, 120\n")
    with open(os.path.join(folder, "G"), "w") as fh:
        fh.write("1.5")
    with open(os.path.join(folder, "R"), "w") as fh:
        fh.write("")
    got = sorted(tuple(r) for r in read_numeric_vectors(spark, folder).collect())
    want = [("G", 0, 1.5)] + [("PG-13", i, float(v)) for i, v in
                              enumerate([50, 70, 80, 90, 100, 110, 120])]
    assert got == sorted(want)


def test_long_number_file_is_read_in_parts(spark, scratch):
    with open(os.path.join(scratch, "long.txt"), "w") as fh:
        fh.write(" ,".join(str(k * 7) for k in range(20_000)) + ", ,5\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_numeric_vectors(spark, scratch, suffix=".txt").orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in got] == [("long", k, k * 7.0) for k in range(20_000)] + [("long", 20_001, 5.0)]
