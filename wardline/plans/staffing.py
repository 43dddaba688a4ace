"""Who worked where, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import date_lit, month_start
from wardline.operators.periods import joined_periods
from wardline.sources.tables import Tables

DEPARTMENT = ["department_name", "hospital_name"]
ENDLESS = "9999-12-31"


def staffing_history(spark: SparkSession, data, first_month="2016-01-01", last_month="2024-12-01") -> DataFrame:
    """Nurses of each department in each month, the days they worked, and how many joined and departed.

    Terms of a nurse that overlap or adjoin are one period.  A period gives one
    row a month, which is summed before it is shuffled.  A nurse with two
    periods in a month counts in the first of them, so no distinct count is
    needed.
    """
    t = Tables.of(spark, data)
    first, last = month_start(date_lit(first_month).cast("date")), month_start(date_lit(last_month).cast("date"))
    terms = t["nurse_term"].withColumn("stop", F.date_add("end_date", 1))
    terms = terms.withColumn("stop", F.coalesce("stop", date_lit(ENDLESS).cast("date"))).withColumnRenamed("start_date", "start")
    periods = joined_periods(terms.filter("start < stop"), ["nurse_id", *DEPARTMENT]).withColumn("end", F.date_sub("stop", 1))
    before = F.expr("lag(end) OVER (PARTITION BY nurse_id, department_name, hospital_name ORDER BY start)")
    periods = periods.withColumn("before", month_start(before))
    months = F.sequence(F.greatest(month_start("start"), first), F.least(month_start("end"), last), F.expr("INTERVAL 1 MONTH"))
    shown = periods.filter((F.col("end") >= first) & (month_start("start") <= last)).withColumn("month", F.explode(months))
    days = F.date_diff(F.least("stop", F.add_months("month", 1)), F.greatest("start", "month"))
    ended = (F.col("stop") < date_lit(ENDLESS)) & (month_start("end") == F.col("month"))
    return shown.groupBy(*DEPARTMENT, "month").agg(
        F.count_if(~F.col("month").eqNullSafe(F.col("before"))).alias("nurses"),
        F.sum(days.cast("long")).alias("nurse_days"),
        F.count_if(month_start("start") == F.col("month")).alias("joined"),
        F.count_if(ended).alias("departed"),
    )


STAFFING_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT nurse_id, rtrim(department_name) AS department_name, rtrim(hospital_name) AS hospital_name, start_date AS s,
                  coalesce(end_date, DATE '2030-01-01') AS e FROM nurse_term WHERE start_date <= coalesce(end_date, DATE '2030-01-01')),
d AS (SELECT DISTINCT nurse_id, department_name, hospital_name, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM t),
n AS (SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 AS came, lead(day) OVER w IS DISTINCT FROM day + 1 AS went FROM d
      WINDOW w AS (PARTITION BY nurse_id, department_name, hospital_name ORDER BY day))
SELECT department_name, hospital_name, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT nurse_id) AS nurses,
       count(*) AS nurse_days, count_if(came) AS joined, count_if(went) AS departed
FROM n WHERE day BETWEEN DATE '2016-01-01' AND DATE '2024-12-31' GROUP BY ALL
"""
