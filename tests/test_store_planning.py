"""Stock-outs, forecasts, grades, restated months and revenue streams on small made-up rentals."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rowsmith.operators.sequences import with_running_total
from rowsmith.plans import customer_value, payments, rental_history, store_planning
from rowsmith.sources import schemas
from rowsmith.sources.tables import Tables
from rowsmith.streaming import store_revenue
from tests.helpers import sf_dir
from tests.test_rental_activity import at, feed, write

INVENTORY = "inventory_id long, film_id long, store_id int"


def test_running_total_over_few_large_series(spark):
    draw = random.Random(4)
    rows = [(k % 7 // 5, k, draw.randrange(-3, 9)) for k in range(3000)]
    got = with_running_total(spark.createDataFrame(rows, "s int, k int, v int"), ["s"], ["k"], "v", chunks=9).collect()
    totals, want = {}, set()
    for s, k, v in rows:
        totals[s] = totals.get(s, 0) + v
        want.add((s, k, v, totals[s]))
    assert set(map(tuple, got)) == want and len(got) == 3000


def stock_outs_by_force(copies, rentals):
    """Walk over whole days: a copy is out from its start until just before its return."""
    found = {}
    for (store, film), held in copies.items():
        out = [all(any(c == copy and a <= day and (b is None or day < b) for c, a, b in rentals) for copy in held)
               for day in range(70)]
        for day in range(1, 70):
            if out[day] and not out[day - 1]:
                back = next((d for d in range(day, 70) if not out[d]), None)
                found[store, film, day] = (len(held), back)
    return found


def test_stock_outs_match_a_walk_over_days(spark, scratch):
    draw = random.Random(8)
    copies = {(1, 1): [1], (1, 2): [2, 3], (2, 2): [4, 5, 6], (2, 3): [7, 8]}
    rentals = [(draw.randrange(1, 8), a, draw.choice([a + draw.randrange(-2, 14)] * 12 + [None])) for a in
               (draw.randrange(1, 60) for _ in range(90))]
    write(spark, scratch, "inventory", [(c, film, store) for (store, film), held in copies.items() for c in held], INVENTORY)
    feed(spark, scratch, *[(i, 1, copy, at(a), b and at(b)) for i, (copy, a, b) in enumerate(rentals)], (999, 1, 77, at(1), None))
    day = lambda moment: moment and (moment - at(1)).days + 1
    got = {(r.store_id, r.film_id, day(r.out_from)): (r.copies, day(r.back_at))
           for r in store_planning.film_stock_outs(spark, scratch).collect()}
    assert got == stock_outs_by_force(copies, rentals) and len(got) > 5


def test_forecast_ignores_the_days_it_is_tested_on(spark, scratch):
    def build(name, recent):
        folder = os.path.join(scratch, name)
        write(spark, folder, "inventory", [(1, 1, 1), (2, 1, 2)], INVENTORY)
        days = [(copy, day) for day in range(1, 101) for copy in (1, 2) for _ in range((4 if day % 7 else 11) if day <= 72 else recent)
                if copy == 1 or day > 95]
        feed(spark, folder, *[(i, 1, copy, at(day), None) for i, (copy, day) in enumerate(days)])
        return {(r.store_id, (r.day - dt.date(2024, 1, 1)).days + 1): (r.actual, r.forecast)
                for r in store_planning.store_rental_forecast(spark, folder).collect()}

    one, other = build("one", 5), build("other", 9)
    assert set(one) == {(s, day) for s in (1, 2) for day in range(73, 129)}
    assert all(one[s, d][1] == other[s, d][1] for s, d in one if d <= 100)
    assert one[1, 80][0] == 5 and one[2, 80] == (0, 0.0) and one[2, 96][0] == 5 and one[1, 101][0] is None
    assert one[1, 77][1] > 8 > 6 > one[1, 78][1] and other[1, 110][1] > one[1, 110][1]


def test_forecast_beats_the_count_of_four_weeks_earlier(spark):
    d = sf_dir("sf0.01")
    known = store_planning.store_rental_forecast(spark, d).where("actual is not null").cache()
    t = Tables(spark, d)
    from rowsmith.plans.rental_model import current_rentals
    earlier = (current_rentals(t).join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
               .groupBy("store_id", F.date_add(F.to_date("rental_date"), 28).alias("day")).count())
    error = known.join(earlier, ["store_id", "day"], "left").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.coalesce("count", F.lit(0)) - F.col("actual")))).first()
    assert known.count() == 56 and error[0] < error[1]


def test_grades_of_few_and_tied_customers(spark, scratch):
    for n in (1, 2, 3, 7):
        rows = spark.createDataFrame([(k, k // 2) for k in range(n)], "id long, v int")
        limits = customer_value.grade_limits(rows, "id", "v").first().v
        smaller = [sum(j // 2 < k // 2 for j in range(n)) for k in range(n)]
        assert [1 + sum(limit < k // 2 for limit in limits) for k in range(n)] == [1 + 5 * b // n for b in smaller]


def version(rental, staff, start, back, update):
    return (rental, start, 1, 1, back, staff, update)


def test_late_report_changes_a_past_month(spark, scratch):
    write(spark, scratch, "rental", [
        version(1, 1, at(5), None, at(6)), version(1, 2, at(5), at(20), at(65)),  # its return is reported in March
        version(2, 1, at(10), None, at(40)),  # the rental itself is reported in February
        version(3, 1, at(10), at(12), at(12)), version(3, 1, at(10), at(12), at(12))], schemas.RENTAL)
    got = rental_history.rental_month_end_restated(spark, scratch).orderBy("month").collect()
    assert [(r.month.month, *r[1:]) for r in got] == [(1, 1, 1, 1, 1), (2, 2, 1, 0, 1), (3, 1, 1, 0, 0)]


def test_revenue_stream_in_any_order_with_a_stop(spark, scratch, monkeypatch):
    d = sf_dir("sf0.001")
    t = Tables(spark, d)
    pay, rent = t.payment.randomSplit([1.0] * 2, 3), t.rental.randomSplit([1.0] * 2, 4)
    folders = {name: os.path.join(scratch, name) for name in ("payment", "rental", "work")}

    def deliver(rows, name):
        rows.coalesce(1).write.mode("append").parquet(folders[name])

    def run():
        feeds = (store_revenue.read_payment_stream(spark, folders["payment"]), store_revenue.read_rental_stream(spark, folders["rental"]))
        store_revenue.start_store_revenue_stream(spark, *feeds, t.inventory, folders["work"]).awaitTermination()

    deliver(pay[0], "payment")
    deliver(t.rental.limit(0), "rental")
    run()  # payments before any rental
    deliver(rent[0], "rental")
    deliver(pay[1].unionByName(pay[0]), "payment")
    merge = store_revenue.upsert_latest

    def stop(*_):
        raise KeyError("stopped before the rentals are merged")

    monkeypatch.setattr(store_revenue, "upsert_latest", stop)
    try:
        run()
        raise AssertionError("the stream should have stopped")
    except Exception as stopped:
        assert "stopped before" in str(stopped)
    monkeypatch.setattr(store_revenue, "upsert_latest", merge)
    run()
    deliver(rent[1], "rental")
    run()
    got = store_revenue.read_store_revenue(spark, folders["work"])
    whole = store_revenue.payment_stream_revenue_by_store(spark, d)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert got.agg(F.sum("revenue")).first()[0] == payments.payment_dedup(spark, d).agg(F.sum("amount")).first()[0]
