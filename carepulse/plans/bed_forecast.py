"""Forecast of occupied beds per branch, with a back-test on the days just past.

A bed is held by patients who are already in, whose stays are known, and by
those still to come. For the latter, the admissions of the last weeks happen
again: each recent stay is moved ahead by whole weeks, so that weekdays match,
and counts for its share of those weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.measures import LOS, rows
from carepulse.session import written


def bed_demand_forecast(stays: DataFrame, days: int = 28, weeks: int = 26) -> DataFrame:
    """Occupied and forecast beds per branch and day, from ``days`` days before the end of the data to as many after.

    The last day is the latest admission date D. Days up to D are forecast
    from stays admitted before them all, and can be compared with
    ``occupied_beds``, which is null after D. Later days use all stays. ``days``
    is a whole number of weeks. Recent admissions are those of the last
    ``weeks`` weeks, or of fewer in a younger branch. A branch has rows if it
    admitted anyone before the first of the days.

    Stays with the same branch, day and length are counted once, and all else works
    on those counts, whose number doesn't grow with the patients.
    """
    day = F.unix_date("admission_date").cast("long")
    counts = written(stays.groupBy("branch_id", day.alias("day"), F.col(LOS).alias("length")).agg(rows().alias("stays")), "stay-lengths")
    last = counts.agg(F.max("day")).scalar()
    start = F.explode(F.array(last - (days - 1), last + 1)).alias("start")
    first = counts.groupBy("branch_id").agg(F.min("day").alias("first_day"))
    # One row per branch and day to forecast; only branches with a stay before the back-test.
    grid = (first.select("branch_id", "first_day", start, last.alias("last_day")).where(F.col("first_day") <= F.col("last_day") - days)
            .select("branch_id", F.explode(F.sequence("start", F.col("start") + days - 1)).alias("date"), "last_day"))

    beds = counts.where("length > 0")
    held = F.explode(F.sequence(F.greatest("from", "start"), F.least(F.col("from") + F.col("length"), F.col("start") + days) - 1))

    def held_days(found: DataFrame) -> DataFrame:
        """One row per day of the forecast on which a stay holds a bed."""
        return (found.where((F.col("from") + F.col("length") > F.col("start")) & (F.col("from") < F.col("start") + days))
                .select("branch_id", held.alias("date"), "beds"))

    dated = beds.select("branch_id", "day", "length", "stays", start)
    known = dated.where("day < start").select("branch_id", F.col("day").alias("from"), "length", "start", F.col("stays").cast("double").alias("beds"))
    # A young branch has fewer weeks to repeat.
    own_weeks = F.greatest(F.lit(1), F.least(F.lit(weeks), F.floor((F.col("start") - F.col("first_day")) / 7)))
    ahead = F.explode(F.sequence(F.ceil((F.col("start") - F.col("day")) / 7), F.floor((F.col("start") + days - 1 - F.col("day")) / 7)))
    again = (dated.join(first, "branch_id").withColumn("weeks", own_weeks).where("day < start AND day >= start - 7 * weeks")
             .select("*", ahead.alias("ahead"))
             .select("branch_id", (F.col("day") + 7 * F.col("ahead")).alias("from"), "length", "start", (F.col("stays") / F.col("weeks")).alias("beds")))
    forecast = held_days(known.unionByName(again)).groupBy("branch_id", "date").agg(F.sum("beds").alias("forecast_beds"))
    # Beds really held over the back-test.
    seen = (held_days(beds.select("branch_id", F.col("day").alias("from"), "length", (last - (days - 1)).alias("start"), F.col("stays").alias("beds")))
            .groupBy("branch_id", "date").agg(F.sum("beds").alias("occupied_beds")))
    return (grid.join(forecast, ["branch_id", "date"], "left").join(seen, ["branch_id", "date"], "left")
            .select("branch_id", F.date_from_unix_date(F.col("date").cast("int")).alias("census_date"),
                    F.when(F.col("date") <= F.col("last_day"), F.coalesce("occupied_beds", F.lit(0).cast("long"))).alias("occupied_beds"),
                    F.coalesce("forecast_beds", F.lit(0.0)).alias("forecast_beds")))
