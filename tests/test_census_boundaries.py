"""Census jobs end to end on a small census table built here, with boundary
and odd rows (all people are made up for the test)."""

import os

import pytest

from rowsmith.plans import census
from rowsmith.sources.schemas import CENSUS


def _person(row_id, age, occupation="A", hours=40, salary="<=50K", sex="Male",
            marital="Never-married", race="White", country="United-States", education="HS-grad"):
    return (row_id, age, "Private", 1, education, 9, marital, occupation, "Own-child", race, sex,
            0, 0, hours, country, salary)


@pytest.fixture()
def census_dir(spark, scratch):
    rows = [
        # occupation A: mean age exactly 40, min hours 6 -> kept
        _person(1, 30, "A", 6), _person(2, 50, "A", 10),
        # occupation B: mean age 30 but min hours exactly 5 -> dropped
        _person(3, 30, "B", 5), _person(4, 30, "B", 7),
        # occupation C: mean age 40.5 -> dropped; a NULL age is skipped in the mean
        _person(5, 40, "C", 8), _person(6, 41, "C", 9), _person(7, None, "C", 9),
        # mean hours 40.25 in country X for low earners -> 40.2 (half to even)
        _person(8, 20, "D", 40, country="X"), _person(9, 20, "D", 40, country="X"),
        _person(10, 20, "D", 40, country="X"), _person(11, 20, "D", 41, country="X"),
        # age groups: young 1 of 2 high (50%), adult 1 of 2 high (50%) -> tie -> young wins
        _person(12, 16, "E", 20, salary=">50K"), _person(13, 34, "E", 20),
        _person(14, 35, "E", 20, salary=">50K"), _person(15, 69, "E", 20),
        # edges of the bins, and odd rows: NULL salary, sex and age
        _person(16, 150, "F", 20), _person(17, 0, "F", 20), _person(18, 15, "F", 20),
        _person(19, 70, "F", 20, salary=None), _person(20, None, None, None, sex=None),
    ]
    folder = os.path.join(scratch, "census_case")
    spark.createDataFrame(rows, CENSUS).coalesce(1).write.parquet(
        os.path.join(folder, "census.parquet"))
    return folder


def test_occupation_filter_boundaries(spark, census_dir):
    got = {r.occupation: r for r in census.census_occupation_filter(spark, census_dir).collect()}
    assert "A" in got and got["A"].mean_age == 40.0 and got["A"].min_hours == 6
    assert "B" not in got and "C" not in got


def test_hours_pivot_half_even(spark, census_dir):
    got = {r.native_country: r for r in census.census_hours_pivot(spark, census_dir).collect()}
    assert got["X"].hours_low == 40.2 and got["X"].hours_high is None


def test_top_age_group_tie_goes_to_earlier_bin(spark, census_dir):
    rows = [_person(1, 16, salary=">50K"), _person(2, 34),          # young: 50%
            _person(3, 35, salary=">50K"), _person(4, 69),          # adult: 50%
            _person(5, 0), _person(6, 15),                           # <16: no high earner
            _person(7, 70, salary=None), _person(8, 150), _person(9, None)]
    folder = os.path.join(census_dir, "groups")
    spark.createDataFrame(rows, CENSUS).write.parquet(os.path.join(folder, "census.parquet"))
    groups = {r.age_group: r for r in census.census_age_group_earners(spark, folder).collect()}
    assert set(groups) == {"<16", "young", "adult", "retiree"}
    assert groups["young"].high_pct == groups["adult"].high_pct == 50.0
    assert groups["<16"].high_n == 0 and groups["<16"].high_pct is None
    assert groups["retiree"].total_n == 1 and groups["retiree"].high_pct is None
    top = census.census_top_age_group(spark, folder).collect()
    assert [(r.age_group, r.high_pct) for r in top] == [("young", 50.0)]


def test_marital_earnings_tie_and_single_status(spark, census_dir):
    got = {r.status: r for r in census.census_marital_earnings(spark, census_dir).collect()}
    assert set(got) == {"single"} and got["single"].is_higher is None
    rows = [_person(1, 30, marital="Married-civ-spouse", salary=">50K"),
            _person(2, 30, marital="Married-civ-spouse"),
            _person(3, 30, salary=">50K"), _person(4, 30, salary=None)]
    folder = os.path.join(census_dir, "tie")
    spark.createDataFrame(rows, CENSUS).write.parquet(os.path.join(folder, "census.parquet"))
    tie = {r.status: r for r in census.census_marital_earnings(spark, folder).collect()}
    assert tie["married"].high_pct == tie["single"].high_pct == 50.0
    assert tie["married"].is_higher is False and tie["single"].is_higher is False


def test_counts_shares_and_lookups(spark, census_dir):
    by_sex = {r.sex: r.n for r in census.census_count_by_sex(spark, census_dir).collect()}
    assert by_sex == {"Male": 19}
    share = census.census_country_share(spark, census_dir).first().share
    assert share == pytest.approx(16 / 20)
    assert census.census_max_age(spark, census_dir, race="White", sex="Male").first().max_age == 150
    assert census.census_max_age(spark, census_dir, race="Nobody").first().max_age is None
    assert census.census_mean_age(spark, census_dir, sex="Female").count() == 0
    assert census.census_high_earners_educated(spark, census_dir).first().all_educated is False
