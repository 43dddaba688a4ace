"""Hospital stays: admissions with the day on which they ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import date_lit
from wardline.operators.merge import winner
from wardline.operators.periods import separate_periods
from wardline.plans.merges import ADMISSION_COLUMNS, admission_ranking
from wardline.sources.tables import Tables

STAY = ["patient_id", "admission_date"]


def hospital_stays(t: Tables) -> DataFrame:
    """The latest report of each admission, with its ``end``: the last discharge that does not precede it, or null."""
    current = winner(t["admission"].select(*ADMISSION_COLUMNS), STAY, admission_ranking())
    ends = t["discharge"].filter("discharge_date >= admission_date").groupBy(*STAY).agg(F.max("discharge_date").alias("end"))
    return current.join(ends, STAY, "left")


_STAYS_SQL = """
a AS (SELECT patient_id, admission_date, rtrim(priority) AS priority, rtrim(hospital_name) AS hospital_name, recorded_at FROM admission),
c AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date
                                                 ORDER BY recorded_at DESC, priority NULLS LAST, hospital_name NULLS LAST) = 1),
s AS (SELECT c.*, (SELECT max(discharge_date) FROM discharge d WHERE d.patient_id = c.patient_id
                   AND d.admission_date = c.admission_date AND discharge_date >= d.admission_date) AS ended FROM c)
"""


def length_of_stay(spark: SparkSession, data) -> DataFrame:
    """Stays per hospital and priority: how many, how many have ended, and how long those took.

    Percentiles are exact: they come from the number of stays of each length,
    which are few however many patients there are.
    """
    group = ["hospital_name", "priority"]
    stays = hospital_stays(Tables.of(spark, data)).select(*group, F.date_diff("end", "admission_date").alias("days"))
    lengths = stays.groupBy(*group, "days").agg(F.count("*").alias("stays"), F.count("days").alias("closed"))
    up_to = F.expr("sum(closed) OVER (PARTITION BY hospital_name, priority ORDER BY days NULLS LAST)")
    everyone = F.expr("sum(closed) OVER (PARTITION BY hospital_name, priority)")
    lengths = lengths.withColumns({"up_to": up_to, "all_closed": everyone})
    within = lambda tenths: F.min(F.when(F.col("up_to") * 10 >= F.col("all_closed") * tenths, F.col("days")))
    return lengths.groupBy(*group).agg(
        F.sum("stays").alias("stays"),
        F.sum("closed").alias("closed"),
        F.sum(F.col("days") * F.col("closed")).alias("total_days"),
        within(5).alias("median_days"),
        within(9).alias("p90_days"),
    )


LENGTH_OF_STAY_SQL = f"""
WITH {_STAYS_SQL}
SELECT hospital_name, priority, count(*) AS stays, count(ended) AS closed, sum(ended - admission_date) AS total_days,
       quantile_disc(ended - admission_date, 0.5) AS median_days, quantile_disc(ended - admission_date, 0.9) AS p90_days
FROM s GROUP BY ALL
"""


def bed_occupancy(spark: SparkSession, data, first_day="2016-01-01", last_day="2024-12-31") -> DataFrame:
    """Patients who lie in each hospital on each day, and how many came that day.

    A stay fills a bed up to the day before its end, and on its first day in
    any case; one that has no end yet fills none and counts as unclosed.
    Of overlapping stays of a patient in a hospital the later one is cut, so
    counting how many periods begin and end on a day is enough: no stay is
    written out day by day.
    """
    t = Tables.of(spark, data)
    first, last = date_lit(first_day).cast("date"), date_lit(last_day).cast("date")
    stays = hospital_stays(t)
    came = stays.filter(F.col("admission_date").between(first, last)).select(
        "hospital_name",
        F.col("admission_date").alias("day"),
        F.lit(0).alias("change"),
        F.lit(1).alias("admitted"),
        F.col("end").isNull().cast("int").alias("unclosed"),
    )
    closed = stays.filter("end IS NOT NULL").select(
        "hospital_name",
        "patient_id",
        F.col("admission_date").alias("start"),
        F.greatest("end", F.date_add("admission_date", 1)).alias("stop"),
    )
    ends = [F.struct(F.greatest(day, first).alias("day"), F.lit(n).alias("change")) for day, n in (("start", 1), ("stop", -1))]
    changes = separate_periods(closed, ["hospital_name", "patient_id"]).select("hospital_name", F.inline(F.array(*ends)))
    changes = changes.withColumns({"admitted": F.lit(0), "unclosed": F.lit(0)})
    sums = [F.sum(c).alias(c) for c in ("change", "admitted", "unclosed")]
    counts = changes.unionByName(came).groupBy("hospital_name", "day").agg(*sums)
    days = t["hospital"].select("hospital_name").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    occupied = F.expr("sum(coalesce(change, 0)) OVER (PARTITION BY hospital_name ORDER BY day)")
    return days.join(counts, ["hospital_name", "day"], "left").select(
        "hospital_name",
        "day",
        occupied.alias("occupied"),
        F.coalesce("admitted", F.lit(0).cast("long")).alias("admitted"),
        F.coalesce("unclosed", F.lit(0).cast("long")).alias("unclosed"),
    )


BED_OCCUPANCY_SQL = f"""
WITH {_STAYS_SQL},
h AS (SELECT DISTINCT rtrim(hospital_name) AS hospital_name FROM hospital),
g AS (SELECT hospital_name, CAST(d AS DATE) AS day FROM h, generate_series(DATE '2016-01-01', DATE '2024-12-31', INTERVAL 1 DAY) x(d)),
b AS (SELECT hospital_name, CAST(unnest(generate_series(admission_date, greatest(ended - 1, admission_date), INTERVAL 1 DAY)) AS DATE) AS day,
             patient_id FROM s WHERE ended IS NOT NULL),
o AS (SELECT hospital_name, day, count(DISTINCT patient_id) AS occupied FROM b GROUP BY ALL),
n AS (SELECT hospital_name, admission_date AS day, count(*) AS admitted, count(*) - count(ended) AS unclosed FROM s GROUP BY ALL)
SELECT hospital_name, day, coalesce(occupied, 0) AS occupied, coalesce(admitted, 0) AS admitted, coalesce(unclosed, 0) AS unclosed
FROM g LEFT JOIN o USING (hospital_name, day) LEFT JOIN n USING (hospital_name, day)
"""
