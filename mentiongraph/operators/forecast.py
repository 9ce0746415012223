"""Forecast of daily sales revenue from the same weekdays of earlier years.

A day is forecast as the median revenue of comparable days: the same weekday, up to
four weeks before and after the same time of year, in each of the last three years.
The median keeps single very large orders and returns out of the forecast, so it says
what an ordinary day brings; the sum over a year lies below the year's revenue by about
what such orders bring.

Sales are summed per day first.  All later steps work on one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.operators.sales import amount
from mentiongraph.session import written

#: 52 whole weeks, so that a day meets the same weekday a year earlier.
YEAR_DAYS = 364
YEARS_BACK = 3
WEEKS_AROUND = 4


def revenue_forecast(sales: DataFrame, first_day: dt.date = dt.date(2021, 1, 1), days: int = YEAR_DAYS) -> DataFrame:
    """The revenue expected on each of ``days`` days from ``first_day`` on: date, forecast.

    Only sales dated before ``first_day`` count.  From the first sale on, a day without
    sales has revenue 0.  A day without comparable days in the past gets the median of
    its weekday over all days, or 0 where that is missing too.
    """
    start = F.lit(first_day)
    per_day = written(sales.where(F.col("date") < start).groupBy(F.col("date").alias("day"))
                      .agg(F.coalesce(F.sum(amount()), F.lit(0)).cast("double").alias("revenue")), "revenue-per-day")
    calendar = (per_day.agg(F.min("day").alias("first")).where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", F.date_sub(start, 1))).alias("day")))
    past = calendar.join(per_day, "day", "left").fillna(0.0, "revenue")

    ahead = sales.sparkSession.range(days).select(
        F.date_add(start, F.col("id").cast("int")).alias("date"),
        (F.floor(F.col("id") / YEAR_DAYS) * YEAR_DAYS).cast("int").alias("beyond"))
    shifts = F.array(*[F.lit(YEAR_DAYS * year + 7 * week) for year in range(1, YEARS_BACK + 1)
                       for week in range(-WEEKS_AROUND, WEEKS_AROUND + 1)])
    comparable = (ahead.select("date", "beyond", F.explode(shifts).alias("shift"))
                  .select("date", F.date_sub("date", F.col("beyond") + F.col("shift")).alias("day"))
                  .join(past, "day").groupBy("date").agg(F.median("revenue").alias("seasonal")))
    weekdays = past.groupBy(F.weekday("day").alias("weekday")).agg(F.median("revenue").alias("usual"))
    return (ahead.join(comparable, "date", "left").withColumn("weekday", F.weekday("date"))
            .join(weekdays, "weekday", "left")
            .select("date", F.coalesce("seasonal", "usual", F.lit(0.0)).alias("forecast")))
