"""The energy a zone would have to store to live on its own wind and sun.

Renewable output is scaled to meet all load of a period in total. What is then
missing over the worst unbroken stretch of hours, the lull, is the energy that
a store must hold when the lull begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Running totals are compared in whole Wh, so that rounding errors don't stretch a lull.
DECIMALS = 6


def unbroken_years(zone_years: DataFrame) -> DataFrame:
    """Add ``first_year`` and ``last_year`` of the run of consecutive years that each zone-year is in."""
    in_order = Window.partitionBy("zone").orderBy("year")
    run = Window.partitionBy("zone", "run")
    return (zone_years.withColumn("run", F.col("year") - F.row_number().over(in_order))
            .withColumns({"first_year": F.min("year").over(run), "last_year": F.max("year").over(run)})
            .drop("run"))


def storage_need(panel: DataFrame) -> DataFrame:
    """The greatest shortfall of any lull per zone and run of consecutive years.

    ``factor`` scales output to the load. Between equal shortfalls the earliest
    lull is given, then the shortest. Without any output all figures are null.

    The shortfall of a lull is a difference of two running totals, so one pass
    in hour order finds the worst: the total so far less the lowest total
    before. A task holds the hours of one zone and period, which grow with the
    calendar and not with the number of zones.
    """
    hours = panel.select("zone", "year", "hour_of_year", "load_mwh",
                         (F.col("offshore_mwh") + F.col("onshore_mwh") + F.col("solar_mwh")).alias("output"))
    years = unbroken_years(hours.groupBy("zone", "year").agg(F.sum("load_mwh").alias("load"), F.sum("output").alias("made")))
    period = Window.partitionBy("zone", "first_year")
    made = F.sum("made").over(period)
    years = years.withColumn("factor", F.when(made > 0, F.sum("load").over(period) / made))

    by_hour = Window.partitionBy("zone", "first_year").orderBy("year", "hour_of_year")
    missing = F.col("load_mwh") - F.col("factor") * F.col("output")
    totals = (hours.join(years.select("zone", "year", "first_year", "factor"), ["zone", "year"]).where("factor is not null")
              .withColumn("total", F.round(F.sum(missing).over(by_hour), DECIMALS))
              .withColumn("before", F.struct(F.lag("total", 1, 0.0).over(by_hour).alias("total"), "year", "hour_of_year")))
    # The lowest total before an hour, the earliest of equals, begins the worst lull that ends there.
    lulls = totals.withColumn("start", F.min("before").over(by_hour))
    worst = lulls.groupBy("zone", "first_year").agg(F.min(F.struct(
        (F.col("start.total") - F.col("total")).alias("spare"), F.col("start.year").alias("start_year"),
        F.col("start.hour_of_year").alias("start_hour"), F.col("year").alias("end_year"),
        F.col("hour_of_year").alias("end_hour"))).alias("lull"))
    return (years.select("zone", "first_year", "last_year", "factor").distinct()
            .join(worst, ["zone", "first_year"], "left")
            .select("zone", "first_year", "last_year", "factor", (-F.col("lull.spare")).alias("need_mwh"),
                    "lull.start_year", "lull.start_hour", "lull.end_year", "lull.end_hour"))
