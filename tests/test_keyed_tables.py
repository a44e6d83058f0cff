"""Keyed tables: a merge stopped at any point and run again, small batches, and empty input."""

import os

import pytest

from rowsmith.plans import rental_history
from rowsmith.sources import sinks

KINDS = ["upsert", "insert"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def batch(spark, *triples):
    return spark.createDataFrame(list(triples), "id long, version int, text string")


def merge(spark, kind, df, path):
    if kind == "upsert":
        sinks.upsert_latest(spark, df, path, "id", "version")
    else:
        sinks.insert_new_keys(spark, df, path, "id")


@pytest.mark.parametrize("kind", KINDS)
@pytest.mark.parametrize("stop_at", ["part written", "manifest not renamed", "published", "joined parts not published"])
def test_a_stopped_merge_can_be_run_again(spark, scratch, monkeypatch, kind, stop_at):
    first = batch(spark, (1, 1, "a"), (2, 1, "b"))
    second = batch(spark, (2, 2, "c"), (3, 1, "d"))
    whole, path = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    for table in (whole, path):
        merge(spark, kind, first, table)
    merge(spark, kind, second, whole)

    publish, calls = sinks._publish, []

    def stopping(spark, table, number, manifest):
        calls.append(number)
        if stop_at == "part written" or stop_at == "joined parts not published" and len(calls) == 2:
            raise KeyboardInterrupt
        if stop_at == "manifest not renamed":
            with open(os.path.join(table, "_manifests", "_left-over"), "w") as half:
                half.write('{"schema": ')
            raise KeyboardInterrupt
        publish(spark, table, number, manifest)
        if stop_at == "published":
            raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "_publish", stopping)
    before = rows(sinks.read_keyed(spark, path))
    with pytest.raises(KeyboardInterrupt):
        merge(spark, kind, second, path)
    monkeypatch.undo()
    if stop_at in ("part written", "manifest not renamed"):
        assert rows(sinks.read_keyed(spark, path)) == before
    merge(spark, kind, second, path)
    assert rows(sinks.read_keyed(spark, path)) == rows(sinks.read_keyed(spark, whole))
    assert sinks.unused_parts(spark, path)


def test_small_batches_write_little_and_parts_stay_few(spark, scratch):
    path = os.path.join(scratch, "t")
    merge(spark, "upsert", spark.range(5000).selectExpr("id", "1 as version", "'old' as text"), path)
    big = {p["name"] for p in sinks._read_manifest(spark, path, 1)["parts"]}
    for k in range(8):
        merge(spark, "upsert", batch(spark, (k, 2, "new"), (k, 1, "old")), path)
    manifest = sinks._read_manifest(spark, path, sinks.manifest_number(spark, path))
    names = [p["name"] for p in manifest["parts"]]
    assert big < set(names) and len(names) <= 5  # the large part was never written again
    table = sinks.read_keyed(spark, path)
    assert table.count() == 5000
    assert rows(table.where("text = 'new'").select("id")) == [(k,) for k in range(8)]
    unused = sinks.unused_parts(spark, path)
    assert unused and not {os.path.basename(p) for p in unused} & set(names)


def test_second_writer_of_a_state_fails(spark, scratch):
    path = os.path.join(scratch, "t")
    merge(spark, "upsert", batch(spark, (1, 1, "a")), path)
    with pytest.raises(RuntimeError, match="another writer"):
        sinks._publish(spark, path, 1, {})
    assert rows(sinks.read_keyed(spark, path)) == [(1, 1, "a")]


def test_null_keys_are_inserted_once(spark, scratch):
    path = os.path.join(scratch, "t")
    for _ in range(2):
        merge(spark, "insert", batch(spark, (None, 1, "a"), (None, 1, "a"), (2, 1, "b")), path)
    assert sinks.read_keyed(spark, path).count() == 2



def versions(spark, *found):
    """Feed rows (rental, day of the update, staff)."""
    return spark.createDataFrame([(r, d, s) for r, d, s in found], "rental_id long, day int, staff_id int").selectExpr(
        "rental_id", "timestamp_ntz'2024-01-01 00:00:00' as rental_date", "1L as inventory_id", "1L as customer_id",
        "cast(null as timestamp_ntz) as return_date", "staff_id",
        "cast(date_add(date'2024-01-01', day - 1) as timestamp_ntz) as last_update")


def test_late_version_shortens_the_period_before_it(spark, scratch):
    path = os.path.join(scratch, "history")
    rental_history.merge_rental_history(spark, versions(spark, (1, 1, 10), (1, 9, 30), (2, 4, 10)), path)
    rental_history.merge_rental_history(spark, versions(spark, (1, 5, 20), (1, 9, 30)), path)
    got = rental_history.read_rental_history(spark, path).selectExpr(
        "rental_id", "staff_id", "day(valid_from)", "day(valid_to)")
    assert sorted(map(tuple, got.collect())) == [(1, 10, 1, 5), (1, 20, 5, 9), (1, 30, 9, None), (2, 10, 4, None)]
    at = rental_history.rentals_as_of(rental_history.read_rental_history(spark, path), "2024-01-05 00:00:00")
    assert sorted(map(tuple, at.select("rental_id", "staff_id").collect())) == [(1, 20), (2, 10)]


def test_merged_parts_are_read_in_as_many_partitions_as_their_rows_need(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "history")
    rental_history.merge_rental_history(spark, versions(spark, *[(r, 1, 10) for r in range(50)]), path)
    rental_history.merge_rental_history(spark, versions(spark, (1, 5, 20)), path)
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 10)
    history = rental_history.read_rental_history(spark, path)
    assert ", 6), REPARTITION_BY_NUM" in history._jdf.queryExecution().executedPlan().toString()
    assert history.count() == 51
