"""Periods of days, from a first day up to a day that no longer belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def joined_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, start, stop)``: the periods of each key, those that overlap or adjoin made one.

    Periods of a key that start on one day are reduced to the longest before
    they are shuffled, so repeated rows cost nothing and a key has at most one
    row a day.
    """
    longest = periods.groupBy(*keys, "start").agg(F.max("stop").alias("stop"))
    order = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = longest.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    numbered = opened.withColumn("period", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "period").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("period")


def separate_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, start, stop)``: the same days of each key, but none of them in two periods.

    Of every period the part is left that no earlier one reaches.  This takes a
    single pass over the sorted periods, where joining them takes two and an aggregation.
    """
    earlier = Window.partitionBy(*keys).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    return periods.select(*keys, F.greatest("start", F.max("stop").over(earlier)).alias("start"), "stop").filter("start < stop")
