"""Edge cases of the semantic rules, on small rows built here (odd rows included)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.functions.expressions import bin_label, percent_where, round_half_even, safe_floor
from rowsmith.operators.relational import latest_versions, leaders_per_group, top_dense_ranks
from rowsmith.operators.sequences import with_previous, with_runs, zero_first_max


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:3] == [0.12, 1.01, 2.5] and got[3] is None
    assert spark.range(1).select(round_half_even(F.lit(2.5), 0)).first()[0] == 2.0


def test_age_bins_edges(spark):
    ages = [0, 15, 16, 34, 35, 69, 70, 149, 150, -1, None]
    df = spark.createDataFrame([(a,) for a in ages], "age long")
    got = [r[0] for r in df.select(bin_label("age")).collect()]
    assert got == ["<16", "<16", "young", "young", "adult", "adult", "retiree", "retiree",
                   None, None, None]


def test_percent_keeps_null_predicates_in_denominator(spark):
    df = spark.createDataFrame([(2,), (None,)], "x long")
    assert df.agg(percent_where(F.col("x") > 1)).first()[0] == 50.0


def test_safe_floor_rejects_non_finite(spark):
    df = spark.createDataFrame([(15.0,), (-15.0,), (float("nan"),), (float("inf"),), (1e30,),
                                (None,)], "v double")
    got = [r[0] for r in df.select(safe_floor(F.col("v") / 10)).collect()]
    assert got == [1, -2, None, None, None, None]


def test_leaders_null_ranks_first_and_ties_kept(spark):
    df = spark.createDataFrame(
        [("a", "x", 5.0), ("a", "y", 5.0), ("a", "z", 1.0), ("b", "x", None), ("b", "y", 9.0),
         ("c", "x", None), ("c", "y", None)], "city string, cat string, h double")
    got = sorted((r.city, r.cat) for r in leaders_per_group(df, "city", "h").collect())
    assert got == [("a", "x"), ("a", "y"), ("b", "x"), ("c", "x"), ("c", "y")]
    got2 = sorted((r.city, r.cat) for r in
                  leaders_per_group(df, "city", "h", nulls_first=False).collect())
    assert got2 == [("a", "x"), ("a", "y"), ("b", "y"), ("c", "x"), ("c", "y")]


def test_dense_ranks_keep_ties(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([5, 5, 4, 3, 3, 2, 1])],
                               "id long, n long")
    assert sorted(r.id for r in top_dense_ranks(df, "n", 3).collect()) == [0, 1, 2, 3, 4]


def test_latest_versions_keeps_null_of_winner(spark):
    df = spark.createDataFrame([(1, 10, "x"), (1, 20, None), (1, 20, None), (2, 5, "y")],
                               "k long, v long, r string")
    got = sorted(tuple(r) for r in latest_versions(df, "k", "v").collect())
    assert got == [(1, 20, None), (2, 5, "y")]


def _brute_runs(rows):
    out, prev_out = {}, {}
    by = {}
    for s, p, v in rows:
        by.setdefault(s, []).append((p, v))
    for s, items in by.items():
        items.sort(key=lambda t: (t[0], -1e300 if t[1] is None else t[1]))
        run, prev, first = -1, None, True
        for p, v in items:
            if first or v is None or prev is None or v != prev:
                run += 1
            out.setdefault(s, []).append(run)
            prev_out.setdefault(s, []).append(None if first else prev)
            prev, first = v, False
    return out, prev_out


@pytest.mark.parametrize("chunks", [1, 2, 5, 40])
def test_runs_and_previous_across_chunks(spark, chunks):
    rng = random.Random(chunks)
    rows = []
    # one hot series, several small ones, an empty-ish one, nulls and repeats
    for s, n in [(7, 900), (1, 1), (2, 3), (3, 60)]:
        for p in range(n):
            rows.append((s, p, rng.choice([0, 0, 1, 1, 2, None])))
    df = spark.createDataFrame(rows, "s long, p long, v long")
    runs = {}
    for r in with_runs(df, ["s"], ["p"], "v", chunks=chunks).collect():
        runs.setdefault(r.s, []).append((r.p, r.run_no))
    prevs = {}
    for r in with_previous(df, ["s"], ["p"], "v", chunks=chunks).collect():
        prevs.setdefault(r.s, []).append((r.p, r.prev))
    want_runs, want_prev = _brute_runs(rows)
    for s in want_runs:
        assert [x for _, x in sorted(runs[s])] == want_runs[s]
        assert [x for _, x in sorted(prevs[s])] == want_prev[s]


def test_nan_is_its_own_run(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([1.0, float("nan"),
                                                                   float("nan"), 1.0])],
                               "s long, p long, v double")
    got = [r.run_no for r in with_runs(df, ["s"], ["p"], "v").orderBy("p").collect()]
    assert got == [0, 1, 2, 3]


def test_zero_first_max_duplicates_and_nulls(spark):
    rows = [(1, 0, 5), (1, 1, 9), (1, 1, 9), (1, 2, 9), (2, 0, None), (3, 0, -4)]
    df = spark.createDataFrame(rows, "s long, p long, v long")
    got = sorted(tuple(r) for r in zero_first_max(df, ["s"], "p", "v").collect())
    assert got == sorted([(1, 0, 5), (1, 1, 0), (1, 1, 9), (1, 2, 9), (2, 0, None), (3, 0, 0)])


def test_runs_with_heavy_repeats_split_by_tie(spark):
    # 600 identical rows at one position, spread over chunks by a row identity
    rows = [(1, 0, 4)] + [(1, 1, 5)] * 600 + [(1, 2, 5), (1, 3, None), (1, 4, 5)]
    df = spark.createDataFrame([(s, p, v, i) for i, (s, p, v) in enumerate(rows)],
                               "s long, p long, v long, row long")
    runs = with_runs(df, ["s"], ["p", "v"], "v", chunks=9, tie="row")
    assert "row" not in runs.columns
    got = (runs.groupBy("run_no").agg(F.count("*").alias("n"), F.min("v").alias("v"))
           .orderBy("run_no").collect())
    assert [(r.n, r.v) for r in got] == [(1, 4), (601, 5), (1, None), (1, 5)]
    prev = with_previous(df, ["s"], ["p", "v"], "v", chunks=9, tie="row")
    assert prev.where(F.col("prev") == 5).count() == 601


def test_hours_ignore_session_time_zone(spark):
    from rowsmith.functions.expressions import hours_between, micros_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # wall-clock times inside a daylight-saving gap and an overlap
        df = spark.sql("""SELECT TIMESTAMP_NTZ'2023-03-12 02:30:00' AS a,
                                 TIMESTAMP_NTZ'2023-03-12 04:00:00.25' AS b
                          UNION ALL SELECT TIMESTAMP_NTZ'2023-11-05 01:30:00',
                                           TIMESTAMP_NTZ'2023-11-05 01:10:00'
                          UNION ALL SELECT TIMESTAMP_NTZ'2023-01-01 00:00:00', NULL""")
        got = [(r[0], r[1]) for r in df.select(micros_between("a", "b"),
                                               hours_between("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == (5_400_250_000, 5_400_250_000 / 3.6e9)
    assert got[1] == (-1_200_000_000, -1_200_000_000 / 3.6e9)
    assert got[2] == (None, None)


def test_runs_and_previous_without_shared_shuffles_and_with_more_columns(spark):
    rng = random.Random(4)
    rows = [(s, p, rng.choice([0, 1, 1, None]), str(p)) for s, n in [(7, 40000), (1, 300)] for p in range(n)]
    df = spark.createDataFrame(rows, "s long, p long, v long, note string")
    want_runs, want_prev = _brute_runs([r[:3] for r in rows])
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        runs = with_runs(df, ["s"], ["p"], "v", chunks=13).orderBy("s", "p").collect()
        prevs = with_previous(df, ["s"], ["p"], "v", chunks=13).orderBy("s", "p").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for s in (1, 7):
        assert [r.run_no for r in runs if r.s == s] == want_runs[s]
        assert [r.prev for r in prevs if r.s == s] == want_prev[s]
    assert all(r.note == str(r.p) for r in runs + prevs)
