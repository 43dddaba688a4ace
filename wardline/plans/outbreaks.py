"""Weeks with far more new patients than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import Tables

WEEKS = 52


def _plain(column: str) -> Column:
    """Text without outer blanks and in lower case; null where nothing is left."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def disease_outbreaks(spark: SparkSession, data, min_patients: int = 3, deviations: int = 3) -> DataFrame:
    """Weeks in which a city has more patients with a disease than the 52 weeks before let expect.

    More means above their mean by ``deviations`` times their standard deviation;
    weeks without patients count as 0.  Sums and sums of squares over
    a range of weeks give both, in whole numbers, so no quiet week is written out
    and no rounding decides.
    """
    t = Tables.of(spark, data)
    people = t.raw("person").select(F.col("person_id").alias("patient_id"), _plain("city").alias("city")).filter("city IS NOT NULL")
    cases = t.raw("diagnosis").select("patient_id", _plain("disease").alias("disease"), F.trunc("diagnosis_date", "week").alias("week"))
    cases = cases.filter("disease IS NOT NULL AND week IS NOT NULL").join(people, "patient_id").distinct()
    weeks = cases.groupBy("disease", "city", "week").agg(F.count("*").alias("patients"))
    weeks = weeks.withColumn("number", F.expr("unix_date(week) div 7"))
    year = f"OVER (PARTITION BY disease, city ORDER BY number RANGE BETWEEN {WEEKS} PRECEDING AND 1 PRECEDING)"
    weeks = weeks.withColumns(
        {
            "total": F.expr(f"coalesce(sum(patients) {year}, 0)"),
            "squares": F.expr(f"coalesce(sum(patients * patients) {year}, 0)"),
        }
    )
    above = WEEKS * F.col("patients") - F.col("total")
    spread = WEEKS * F.col("squares") - F.col("total") * F.col("total")
    start = weeks.select(F.min("number")).scalar()
    judged = weeks.filter((F.col("patients") >= min_patients) & (F.col("number") >= start + WEEKS))
    judged = judged.filter((above > 0) & (above * above > deviations * deviations * spread))
    return judged.select("disease", "city", "week", "patients", (F.col("total") / WEEKS).alias("expected"))


DISEASE_OUTBREAKS_SQL = """
WITH d AS (SELECT nullif(lower(trim(disease, ' ')), '') AS illness, nullif(lower(trim(city, ' ')), '') AS place,
                  CAST(date_trunc('week', diagnosis_date) AS DATE) AS week, patient_id
           FROM diagnosis JOIN person ON patient_id = person_id WHERE diagnosis_date IS NOT NULL),
c AS (SELECT illness AS disease, place AS city, week, count(DISTINCT patient_id) AS patients FROM d
      WHERE illness IS NOT NULL AND place IS NOT NULL GROUP BY illness, place, week),
y AS (SELECT a.disease, a.city, a.week, a.patients, coalesce(sum(b.patients), 0) AS total,
             coalesce(sum(b.patients * b.patients), 0) AS squares
      FROM c a LEFT JOIN c b ON a.disease = b.disease AND a.city = b.city AND b.week BETWEEN a.week - 364 AND a.week - 7
      WHERE a.patients >= 3 AND a.week >= (SELECT min(week) FROM c) + 364 GROUP BY ALL)
SELECT disease, city, week, patients, total / 52 AS expected FROM y
WHERE 52 * patients > total AND (52 * patients - total) ** 2 > 9 * (52 * squares - total ** 2)
"""
