"""What a store should buy and staff for: films that were all out, and rentals to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.sequences import with_running_total
from rowsmith.plans.rental_model import current_rentals
from rowsmith.sources.tables import Tables

#: Days that a forecast reaches ahead, and that it is tested on.
HORIZON = 28
#: Weeks of history behind a forecast, and how many weeks the average day counts for beside them.
WEEKS, LEVEL_WEEKS = 12, 4


def film_stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a store had every copy of a film out.

    Rentals become +1 and -1 at the moments when they begin and end. A running total per copy tells
    when it leaves and comes back, and one over these moments per store and film tells how many
    copies are out. Running totals are computed in ranges of the rows' order, so a copy with very
    many rentals is spread over tasks.
    """
    t = Tables(spark, data_dir)
    rentals = (current_rentals(t, ["rental_id", "inventory_id", "rental_date", "return_date"])
               .where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))))
    ends = F.array(F.struct(F.col("rental_date").alias("moment"), F.lit(1).alias("step")),
                   F.struct(F.col("return_date").alias("moment"), F.lit(-1).alias("step")))

    def summed(steps: DataFrame, *keys: str) -> DataFrame:
        return (steps.where(F.col("moment").isNotNull()).groupBy(*keys, "moment").agg(F.sum("step").alias("step"))
                .where("step <> 0"))

    def changes(now: Column, before: Column) -> Column:
        return now.cast("int") - before.cast("int")

    rented = with_running_total(summed(rentals.select("inventory_id", F.inline(ends)), "inventory_id"),
                                ["inventory_id"], ["moment"], "step")
    out = changes(F.col("total") > 0, F.col("total") - F.col("step") > 0)
    copies = t.inventory.select("inventory_id", "store_id", "film_id")
    held = copies.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    moves = rented.select("inventory_id", "moment", out.alias("step")).join(copies, "inventory_id")
    film = ["store_id", "film_id"]
    levels = with_running_total(summed(moves, *film), film, ["moment"], "step").join(held, film)
    full = changes(F.col("total") == F.col("copies"), F.col("total") - F.col("step") == F.col("copies"))
    turns = levels.select(*film, "copies", "moment", full.alias("full")).where("full <> 0")
    back = F.lead("moment").over(Window.partitionBy(*film).orderBy("moment"))
    return (turns.withColumn("back_at", back).where("full = 1")
            .select(*film, "copies", F.col("moment").alias("out_from"), "back_at"))


def store_rental_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals per store and day for the next four weeks, and the same forecast for the last four.

    A day's forecast is the store's average for that day of the week over twelve weeks, drawn
    towards its average day. Days up to the latest one are forecast from what came before the last
    four weeks, so their actual numbers show how good such a forecast is.
    """
    t = Tables(spark, data_dir)
    rentals = current_rentals(t, ["rental_id", "inventory_id", "rental_date"])
    daily = (rentals.groupBy("inventory_id", F.to_date("rental_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
             .join(t.inventory.select("inventory_id", "store_id"), "inventory_id")
             .groupBy("store_id", "day").agg(F.sum("n").alias("n")))
    latest = F.broadcast(daily.agg(F.max("day").alias("latest")))
    known = F.array(F.date_sub("latest", HORIZON), F.col("latest"))
    # one row for each store, day of the week and last day that a forecast may know
    history = (daily.join(latest).withColumn("known", F.explode(known))
               .where((F.col("day") <= F.col("known")) & (F.col("day") > F.date_sub("known", 7 * WEEKS))))
    weekday = F.dayofweek("day")
    sums = history.groupBy("store_id", "known", weekday.alias("weekday")).agg(F.sum("n").alias("n"), F.min("day").alias("first"))
    store = Window.partitionBy("store_id", "known")
    weeks = F.ceil((F.datediff("known", F.min("first").over(store)) + 1) / 7)
    sums = sums.select("store_id", "known", "weekday", "n", weeks.alias("weeks"), (F.sum("n").over(store) / 7 / weeks).alias("level"))
    stores = daily.select("store_id").distinct()
    days = (stores.join(latest).select("store_id", "latest", F.explode(F.sequence(
        F.date_sub("latest", HORIZON - 1), F.date_add("latest", HORIZON))).alias("day"))
        .withColumn("known", F.when(F.col("day") <= F.col("latest"), F.date_sub("latest", HORIZON)).otherwise(F.col("latest")))
        .withColumn("weekday", weekday))
    levels = sums.groupBy("store_id", "known").agg(F.max("weeks").alias("weeks"), F.max("level").alias("level"))
    expected = (F.coalesce("n", F.lit(0)) + F.col("level") * LEVEL_WEEKS) / (F.col("weeks") + LEVEL_WEEKS)
    return (days.join(levels, ["store_id", "known"], "left")
            .join(sums.select("store_id", "known", "weekday", "n"), ["store_id", "known", "weekday"], "left")
            .select("store_id", "day", "latest", F.coalesce(expected, F.lit(0.0)).alias("forecast"))
            .join(daily, ["store_id", "day"], "left")
            .select("store_id", "day", F.when(F.col("day") <= F.col("latest"), F.coalesce("n", F.lit(0))).alias("actual"), "forecast"))
