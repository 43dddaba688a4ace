"""Admission reports: volumes, peaks, repeat visits, lateness and readmissions.

The admission table is the largest fact table after prescriptions and one
hospital receives a large share of it, so every report aggregates it first
(map-side partial aggregation splits a hot hospital over all tasks) and joins
the small results afterwards.  Filters on hospital names and priorities are
written so that Parquet can use them (see ``text_equals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardline.functions.expressions import (
    completed_years,
    date_lit,
    delay_micros,
    month_start,
    parse_month_first,
    several_values,
    whole_days,
)
from wardline.operators.relational import top_k, top_with_ties
from wardline.sources.tables import Tables, text_equals, text_in

DEFAULT_HOSPITAL = "Marrowgate General Hospital"


def admissions_per_hospital(spark: SparkSession, data, start="2017-08-05", end="2017-08-10") -> DataFrame:
    """Admission rows per hospital with an admission date from ``start`` to ``end`` inclusive."""
    t = Tables.of(spark, data)
    rows = t.clean("admission", F.col("admission_date").between(date_lit(start), date_lit(end)))
    return rows.groupBy("hospital_name").agg(F.count(F.lit(1)).alias("patient_count"))


ADMISSIONS_PER_HOSPITAL_SQL = """
SELECT rtrim(hospital_name) AS hospital_name, count(*) AS patient_count
FROM admission WHERE admission_date BETWEEN DATE '2017-08-05' AND DATE '2017-08-10'
GROUP BY 1
"""


def _daily_counts(t: Tables, hospital: str) -> DataFrame:
    rows = t.raw("admission", text_equals("hospital_name", hospital))
    return rows.groupBy("admission_date").agg(F.count(F.lit(1)).alias("patient_count"))


def peak_admission_dates(spark: SparkSession, data, hospital=DEFAULT_HOSPITAL) -> DataFrame:
    """Every busiest admission date of one hospital, ties kept."""
    t = Tables.of(spark, data)
    return top_with_ties(_daily_counts(t, hospital), "patient_count")


PEAK_ADMISSION_DATES_SQL = """
WITH c AS (SELECT admission_date, count(*) AS patient_count FROM admission
           WHERE rtrim(hospital_name) = 'Marrowgate General Hospital' GROUP BY 1)
SELECT * FROM c WHERE patient_count = (SELECT max(patient_count) FROM c)
"""


def peak_admission_date_top1(spark: SparkSession, data, hospital=DEFAULT_HOSPITAL, k=1) -> DataFrame:
    """The busiest admission date of a hospital that exists, earliest date on ties."""
    t = Tables.of(spark, data)
    known = t.raw("hospital", text_equals("hospital_name", hospital))
    counts = _daily_counts(t, hospital).filter(known.exists())
    return top_k(counts, k, [F.desc("patient_count"), F.asc("admission_date")])


PEAK_ADMISSION_DATE_TOP1_SQL = """
SELECT admission_date, count(*) AS patient_count FROM admission
WHERE rtrim(hospital_name) = 'Marrowgate General Hospital'
  AND EXISTS (SELECT 1 FROM hospital WHERE rtrim(hospital_name) = 'Marrowgate General Hospital')
GROUP BY 1 ORDER BY patient_count DESC, admission_date LIMIT 1
"""


def peak_admission_dates_all_hospitals(spark: SparkSession, data) -> DataFrame:
    """For every hospital, all of its busiest admission dates, ties kept."""
    t = Tables.of(spark, data)
    counts = (
        t["admission"]
        .filter(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name", "admission_date")
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )
    return top_with_ties(counts, "patient_count", by=["hospital_name"]).select(
        "hospital_name", "admission_date", "patient_count"
    )


PEAK_ADMISSION_DATES_ALL_HOSPITALS_SQL = """
WITH c AS (SELECT rtrim(hospital_name) AS hospital_name, admission_date, count(*) AS patient_count
           FROM admission WHERE hospital_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE patient_count = (SELECT max(patient_count) FROM c c2 WHERE c2.hospital_name = c.hospital_name)
"""


def _person_names(t: Tables) -> DataFrame:
    return t["person"].select("person_id", "first_name", "last_name")


def repeat_admissions(spark: SparkSession, data, priorities=("urgent", "standard"), n=2) -> DataFrame:
    """Persons with exactly ``n`` admissions at one hospital under one priority.

    One row per qualifying (person, hospital, priority) group, so a person
    can appear several times.
    """
    t = Tables.of(spark, data)
    groups = (
        t.clean("admission", text_in("priority", priorities))
        .groupBy("patient_id", "hospital_name", "priority")
        .agg(F.count("hospital_name").alias("_n"))
        .filter(F.col("_n") == n)
        .select(F.col("patient_id").alias("person_id"))
    )
    return groups.join(_person_names(t), "person_id").select("person_id", "first_name", "last_name")


REPEAT_ADMISSIONS_SQL = """
SELECT p.person_id, rtrim(p.first_name) AS first_name, rtrim(p.last_name) AS last_name
FROM admission a JOIN person p ON p.person_id = a.patient_id
WHERE rtrim(a.priority) IN ('urgent', 'standard')
GROUP BY p.person_id, rtrim(p.first_name), rtrim(p.last_name), rtrim(a.hospital_name), rtrim(a.priority)
HAVING count(a.hospital_name) = 2
"""


def patients_in_n_hospitals(spark: SparkSession, data, priorities=("urgent", "standard"), n=2) -> DataFrame:
    """Persons admitted with the given priorities to exactly ``n`` different hospitals."""
    t = Tables.of(spark, data)
    counted = (
        t.clean("admission", text_in("priority", priorities))
        .filter(F.col("hospital_name").isNotNull())
        .select("patient_id", "hospital_name")
        .distinct()
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == n)
        .select(F.col("patient_id").alias("person_id"))
    )
    return counted.join(_person_names(t), "person_id").select("person_id", "first_name", "last_name")


PATIENTS_IN_N_HOSPITALS_SQL = """
SELECT p.person_id, rtrim(p.first_name) AS first_name, rtrim(p.last_name) AS last_name
FROM person p JOIN (
  SELECT patient_id FROM admission WHERE rtrim(priority) IN ('urgent', 'standard')
  GROUP BY patient_id HAVING count(DISTINCT rtrim(hospital_name)) = 2) a ON a.patient_id = p.person_id
"""


def monthly_admissions_by_priority(spark: SparkSession, data) -> DataFrame:
    """Admissions and distinct patients per hospital, calendar month and priority."""
    t = Tables.of(spark, data)
    return (
        t["admission"]
        .groupBy("hospital_name", month_start("admission_date").alias("month"), "priority")
        .agg(F.count(F.lit(1)).alias("admissions"), F.count_distinct("patient_id").alias("patients"))
    )


MONTHLY_ADMISSIONS_BY_PRIORITY_SQL = """
SELECT rtrim(hospital_name) AS hospital_name, CAST(date_trunc('month', admission_date) AS DATE) AS month,
       rtrim(priority) AS priority, count(*) AS admissions, count(DISTINCT patient_id) AS patients
FROM admission GROUP BY 1, 2, 3
"""


def admission_lateness_profile(spark: SparkSession, data, hours=48) -> DataFrame:
    """How late admission rows arrive per hospital, to size a stream's wait for late data.

    The delay of a row is ``recorded_at`` minus 00:00 UTC of its admission
    date.  ``late_rows`` exceed ``hours``; ``early_rows`` are negative;
    ``max_delay_days`` is the largest delay in whole days, rounded down.
    """
    t = Tables.of(spark, data)
    delay = delay_micros("recorded_at", "admission_date")
    limit = int(round(float(hours) * 3_600_000_000))
    longest = F.max("_delay")
    return (
        t["admission"]
        .select("hospital_name", delay.alias("_delay"))
        .groupBy("hospital_name")
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            F.count(F.when(F.col("_delay") > limit, 1)).alias("late_rows"),
            F.count(F.when(F.col("_delay") < 0, 1)).alias("early_rows"),
            whole_days(longest).alias("max_delay_days"),
        )
    )


ADMISSION_LATENESS_PROFILE_SQL = """
WITH d AS (SELECT rtrim(hospital_name) AS hospital_name,
                  epoch_us(recorded_at) - CAST(date_diff('day', DATE '1970-01-01', admission_date) AS BIGINT) * 86400000000 AS delay
           FROM admission)
SELECT hospital_name, count(*) AS admissions,
       count(*) FILTER (WHERE delay > 48 * 3600000000) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS early_rows,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY 1
"""


def readmissions_within_days(spark: SparkSession, data, days=30) -> DataFrame:
    """Admissions that follow the same patient's previous admission within ``days`` days.

    Works on distinct (patient, date) pairs; a patient's window holds at
    most one row per calendar day, so its size is bounded by the calendar,
    not by the volume of admission rows.
    """
    t = Tables.of(spark, data)
    pairs = t.raw("admission").select("patient_id", "admission_date").distinct()
    w = Window.partitionBy("patient_id").orderBy("admission_date")
    return (
        pairs.withColumn("previous_date", F.lag("admission_date").over(w))
        .filter(F.col("previous_date").isNotNull())
        .withColumn("gap_days", F.datediff("admission_date", "previous_date"))
        .filter(F.col("gap_days") <= days)
        .select("patient_id", "admission_date", "previous_date", "gap_days")
    )


READMISSIONS_WITHIN_DAYS_SQL = """
WITH p AS (SELECT DISTINCT patient_id, admission_date FROM admission),
l AS (SELECT patient_id, admission_date,
             lag(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date) AS previous_date FROM p)
SELECT patient_id, admission_date, previous_date, CAST(admission_date - previous_date AS INTEGER) AS gap_days
FROM l WHERE previous_date IS NOT NULL AND admission_date - previous_date <= 30
"""


def insurance_mix_by_hospital(spark: SparkSession, data) -> DataFrame:
    """Admissions and distinct admitted patients per hospital and insurance type.

    Admissions are reduced to one row per (patient, hospital) before the
    join with patients; each patient has one insurance type, so counting
    those rows per group gives the distinct patients.
    """
    t = Tables.of(spark, data)
    per_patient = (
        t["admission"]
        .groupBy("patient_id", "hospital_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    patients = t["patient"].select("patient_id", "insurance_type")
    return (
        per_patient.join(patients, "patient_id")
        .groupBy("hospital_name", "insurance_type")
        .agg(F.sum("_rows").alias("admissions"), F.count(F.lit(1)).alias("patients"))
    )


INSURANCE_MIX_BY_HOSPITAL_SQL = """
SELECT rtrim(a.hospital_name) AS hospital_name, rtrim(p.insurance_type) AS insurance_type,
       count(*) AS admissions, count(DISTINCT a.patient_id) AS patients
FROM admission a JOIN patient p ON p.patient_id = a.patient_id
GROUP BY 1, 2
"""


def admissions_age_profile(spark: SparkSession, data) -> DataFrame:
    """Admissions per hospital and ten-year age band of the patient on the admission date."""
    t = Tables.of(spark, data)
    born = t.raw("person").select(
        F.col("person_id").alias("patient_id"), parse_month_first("date_of_birth").alias("born")
    ).filter(F.col("born").isNotNull())
    per_day = (
        t["admission"]
        .filter(F.col("hospital_name").isNotNull())
        .groupBy("patient_id", "hospital_name", "admission_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    age = completed_years("born", "admission_date")
    return (
        per_day.join(born, "patient_id")
        .withColumn("_age", age)
        .filter(F.col("_age") >= 0)
        .groupBy("hospital_name", (F.floor(F.col("_age") / 10) * 10).cast("int").alias("age_band"))
        .agg(F.sum("_rows").alias("admissions"))
    )


ADMISSIONS_AGE_PROFILE_SQL = """
WITH b AS (SELECT person_id, CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE) AS born FROM person
           WHERE regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
a AS (SELECT rtrim(a.hospital_name) AS hospital_name,
             year(a.admission_date) - year(b.born)
             - CASE WHEN (month(a.admission_date), day(a.admission_date)) < (month(b.born), day(b.born)) THEN 1 ELSE 0 END AS age
      FROM admission a JOIN b ON b.person_id = a.patient_id
      WHERE a.hospital_name IS NOT NULL AND b.born IS NOT NULL)
SELECT hospital_name, CAST(age // 10 * 10 AS INTEGER) AS age_band, count(*) AS admissions
FROM a WHERE age >= 0 GROUP BY 1, 2
"""


def admission_feed_quality(spark: SparkSession, data) -> DataFrame:
    """How clean the admission feed is, per hospital as recorded on each row.

    ``rows``: admission rows; ``keys``: distinct (patient, admission date);
    ``exact_repeats``: rows that repeat an earlier row in all five columns
    (text without trailing blanks); ``resent_keys``: keys delivered at more
    than one ``recorded_at``; ``corrected_keys``: keys whose rows carry more
    than one non-null priority.  A null hospital forms its own group.
    """
    t = Tables.of(spark, data)
    rows = t["admission"]
    key = ["hospital_name", "patient_id", "admission_date"]
    per_key = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        several_values("recorded_at").alias("_resent"),
        several_values("priority").alias("_corrected"),
    )
    per_hospital = per_key.groupBy("hospital_name").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if("_resent").alias("resent_keys"),
        F.count_if("_corrected").alias("corrected_keys"),
    )
    repeats = (
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("hospital_name")
        .agg(F.sum(F.col("_n") - 1).alias("exact_repeats"))
    )
    return per_hospital.join(repeats, per_hospital["hospital_name"].eqNullSafe(repeats["hospital_name"])).select(
        per_hospital["hospital_name"],
        F.col("rows").cast("bigint").alias("rows"),
        "keys",
        F.col("exact_repeats").cast("bigint").alias("exact_repeats"),
        "resent_keys",
        "corrected_keys",
    )


ADMISSION_FEED_QUALITY_SQL = """
WITH a AS (SELECT patient_id, admission_date, rtrim(priority) AS priority, rtrim(hospital_name) AS hospital_name,
                  recorded_at FROM admission),
k AS (SELECT hospital_name, patient_id, admission_date, count(*) AS n, count(DISTINCT recorded_at) AS d,
             count(DISTINCT priority) AS p FROM a GROUP BY 1, 2, 3),
r AS (SELECT hospital_name, sum(n - 1) AS exact_repeats
      FROM (SELECT hospital_name, count(*) AS n FROM a
            GROUP BY patient_id, admission_date, priority, hospital_name, recorded_at)
      GROUP BY 1)
SELECT k.hospital_name, sum(k.n) AS rows, count(*) AS keys, any_value(r.exact_repeats) AS exact_repeats,
       count(*) FILTER (WHERE k.d > 1) AS resent_keys, count(*) FILTER (WHERE k.p > 1) AS corrected_keys
FROM k JOIN r ON r.hospital_name IS NOT DISTINCT FROM k.hospital_name
GROUP BY k.hospital_name
"""


def admission_weekday_profile(spark: SparkSession, data) -> DataFrame:
    """Admissions and distinct patients per hospital and weekday (1 Monday to 7 Sunday), for staffing.

    Rows without a hospital are left out.
    """
    t = Tables.of(spark, data)
    return (
        t["admission"]
        .filter(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name", (F.weekday("admission_date") + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("admissions"), F.count_distinct("patient_id").alias("patients"))
    )


ADMISSION_WEEKDAY_PROFILE_SQL = """
SELECT rtrim(hospital_name) AS hospital_name, CAST(isodow(admission_date) AS INTEGER) AS weekday,
       count(*) AS admissions, count(DISTINCT patient_id) AS patients
FROM admission WHERE hospital_name IS NOT NULL GROUP BY 1, 2
"""
