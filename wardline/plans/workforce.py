"""Workforce reports: salaries, nurse caseloads and physician workloads.

Caseloads are computed by aggregating the patient table per nurse first
(partial aggregation, so a nurse with a huge caseload is reduced map-side)
and only then joined to the small staff tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import integer_mean
from wardline.sources.tables import Tables

PAIR = ["department_name", "hospital_name"]


def physician_salary_by_specialty(spark: SparkSession, data) -> DataFrame:
    """Integer mean salary per specialty (null specialty is a group)."""
    t = Tables.of(spark, data)
    return (
        t["physician"]
        .groupBy("specialty")
        .agg(integer_mean("salary").alias("avg_salary"))
        .select("avg_salary", "specialty")
    )


PHYSICIAN_SALARY_BY_SPECIALTY_SQL = """
SELECT CAST(CASE WHEN count(salary) > 0 THEN sum(salary) // count(salary) END AS BIGINT) AS avg_salary,
       rtrim(specialty) AS specialty
FROM physician GROUP BY rtrim(specialty)
"""


def physician_salary_in_cities(
    spark: SparkSession, data, cities=("Toronto", "Hamilton"), min_physicians=5
) -> DataFrame:
    """Integer mean salary per specialty for physicians of hospitals in ``cities``.

    Only physicians whose department exists count, and only specialties with
    at least ``min_physicians`` counted physicians are kept.
    """
    t = Tables.of(spark, data)
    hospitals = t["hospital"].filter(F.col("city").isin(*cities)).select("hospital_name")
    physicians = (
        t["physician"]
        .join(hospitals, "hospital_name", "left_semi")
        .join(t["department"].select(*PAIR), PAIR, "left_semi")
    )
    return (
        physicians.groupBy("specialty")
        .agg(integer_mean("salary").alias("avg_salary"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= min_physicians)
        .select("avg_salary", "specialty")
    )


PHYSICIAN_SALARY_IN_CITIES_SQL = """
SELECT CAST(CASE WHEN count(salary) > 0 THEN sum(salary) // count(salary) END AS BIGINT) AS avg_salary,
       rtrim(specialty) AS specialty
FROM physician p
WHERE rtrim(p.hospital_name) IN (SELECT rtrim(hospital_name) FROM hospital WHERE rtrim(city) IN ('Toronto', 'Hamilton'))
  AND (rtrim(p.department_name), rtrim(p.hospital_name)) IN
      (SELECT (rtrim(department_name), rtrim(hospital_name)) FROM department)
GROUP BY rtrim(specialty)
HAVING count(*) >= 5
"""


def nurse_salary_by_experience(spark: SparkSession, data) -> DataFrame:
    """Integer mean nurse salary per years of practice, years ascending, null years last."""
    t = Tables.of(spark, data)
    return (
        t["nurse"]
        .groupBy("years_of_practice")
        .agg(integer_mean("salary").alias("avg_salary"))
        .orderBy(F.asc_nulls_last("years_of_practice"))
        .select("avg_salary", "years_of_practice")
    )


NURSE_SALARY_BY_EXPERIENCE_SQL = """
SELECT CAST(CASE WHEN count(salary) > 0 THEN sum(salary) // count(salary) END AS BIGINT) AS avg_salary,
       years_of_practice
FROM nurse GROUP BY years_of_practice ORDER BY years_of_practice NULLS LAST
"""


def nurse_caseloads(t: Tables) -> DataFrame:
    """(nurse_id, caseload) for every nurse row, 0 when the nurse has no patient."""
    counts = (
        t.raw("patient")
        .filter(F.col("nurse_id").isNotNull())
        .groupBy("nurse_id")
        .agg(F.count(F.lit(1)).alias("caseload"))
    )
    return (
        t.raw("nurse")
        .select("nurse_id")
        .join(counts, "nurse_id", "left")
        .select("nurse_id", F.coalesce(F.col("caseload"), F.lit(0)).cast("bigint").alias("caseload"))
    )


def low_caseload_nurses(spark: SparkSession, data, below=3) -> DataFrame:
    """Nurse names with at least one and fewer than ``below`` patients, namesakes pooled.

    Each patient of a nurse that has a person row adds one to the group of
    that person's (first_name, last_name).  Ordered by last name, nulls last.
    """
    t = Tables.of(spark, data)
    loads = nurse_caseloads(t).filter(F.col("caseload") > 0)
    names = t["person"].select(F.col("person_id").alias("nurse_id"), "first_name", "last_name")
    return (
        loads.join(names, "nurse_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum("caseload").alias("_n"))
        .filter(F.col("_n") < below)
        .orderBy(F.asc_nulls_last("last_name"))
        .select("last_name", "first_name")
    )


LOW_CASELOAD_NURSES_SQL = """
SELECT rtrim(pe.last_name) AS last_name, rtrim(pe.first_name) AS first_name
FROM patient pa JOIN nurse n ON pa.nurse_id = n.nurse_id JOIN person pe ON pe.person_id = n.nurse_id
GROUP BY rtrim(pe.first_name), rtrim(pe.last_name)
HAVING count(*) < 3
ORDER BY last_name NULLS LAST
"""


def _prognosis_under_caseload(t: Tables, prognosis: str, keep_load) -> DataFrame:
    nurses = nurse_caseloads(t).filter(keep_load(F.col("caseload"))).select("nurse_id")
    diagnosed = t["diagnosis"].filter(F.col("prognosis") == prognosis).select("patient_id").distinct()
    return (
        t.raw("patient")
        .select("patient_id", "nurse_id")
        .join(nurses, "nurse_id", "left_semi")
        .join(diagnosed, "patient_id", "left_semi")
        .select("patient_id", F.lit(prognosis).alias("prognosis"), "nurse_id")
        .distinct()
    )


def poor_prognosis_low_caseload(spark: SparkSession, data, prognosis="poor", below=3) -> DataFrame:
    """Distinct (patient, prognosis, nurse) with ``prognosis``, whose nurse has fewer than ``below`` patients."""
    t = Tables.of(spark, data)
    return _prognosis_under_caseload(t, prognosis, lambda n: n < below)


POOR_PROGNOSIS_LOW_CASELOAD_SQL = """
WITH load AS (SELECT n.nurse_id, count(pa.patient_id) c FROM nurse n LEFT JOIN patient pa ON pa.nurse_id = n.nurse_id GROUP BY n.nurse_id)
SELECT DISTINCT pa.patient_id, rtrim(d.prognosis) AS prognosis, pa.nurse_id
FROM patient pa JOIN diagnosis d ON d.patient_id = pa.patient_id
WHERE rtrim(d.prognosis) = 'poor' AND pa.nurse_id IN (SELECT nurse_id FROM load WHERE c < 3)
"""


def poor_prognosis_up_to_caseload(spark: SparkSession, data, prognosis="poor", at_most=3) -> DataFrame:
    """Distinct (patient, prognosis, nurse) with ``prognosis``, whose nurse has at most ``at_most`` patients."""
    t = Tables.of(spark, data)
    return _prognosis_under_caseload(t, prognosis, lambda n: n <= at_most)


POOR_PROGNOSIS_UP_TO_CASELOAD_SQL = POOR_PROGNOSIS_LOW_CASELOAD_SQL.replace("c < 3", "c <= 3")


def nurses_up_to_caseload(spark: SparkSession, data, at_most=3) -> DataFrame:
    """Every nurse with at most ``at_most`` patients, nurses without patients included."""
    t = Tables.of(spark, data)
    names = t["person"].select(F.col("person_id").alias("nurse_id"), "last_name", "first_name")
    return (
        nurse_caseloads(t)
        .filter(F.col("caseload") <= at_most)
        .join(names, "nurse_id", "left")
        .orderBy(F.asc_nulls_last("last_name"))
        .select("nurse_id", "last_name", "first_name", F.col("caseload").alias("patient_count"))
    )


NURSES_UP_TO_CASELOAD_SQL = """
WITH load AS (SELECT n.nurse_id, count(pa.patient_id) c FROM nurse n LEFT JOIN patient pa ON pa.nurse_id = n.nurse_id GROUP BY n.nurse_id)
SELECT l.nurse_id, rtrim(pe.last_name) AS last_name, rtrim(pe.first_name) AS first_name, l.c AS patient_count
FROM load l LEFT JOIN person pe ON pe.person_id = l.nurse_id
WHERE l.c <= 3
ORDER BY last_name NULLS LAST
"""


def nurse_caseload_distribution(spark: SparkSession, data) -> DataFrame:
    """How many nurses care for each number of patients, zero included."""
    t = Tables.of(spark, data)
    return nurse_caseloads(t).groupBy("caseload").agg(F.count(F.lit(1)).alias("nurses"))


NURSE_CASELOAD_DISTRIBUTION_SQL = """
WITH load AS (SELECT n.nurse_id, count(pa.patient_id) c FROM nurse n LEFT JOIN patient pa ON pa.nurse_id = n.nurse_id GROUP BY n.nurse_id)
SELECT c AS caseload, count(*) AS nurses FROM load GROUP BY c
"""


def physician_caseload(spark: SparkSession, data) -> DataFrame:
    """Diagnoses, prescriptions and distinct patients of each physician, zeros included."""
    t = Tables.of(spark, data)
    diagnoses = t.raw("diagnosis").groupBy("physician_id").agg(
        F.count(F.lit(1)).alias("diagnoses"),
        F.count_distinct("patient_id").alias("diagnosed_patients"),
    )
    prescriptions = t.raw("prescription").groupBy("physician_id").agg(
        F.count(F.lit(1)).alias("prescriptions"),
        F.count_distinct("patient_id").alias("prescribed_patients"),
    )
    cols = ["diagnoses", "diagnosed_patients", "prescriptions", "prescribed_patients"]
    return (
        t.raw("physician")
        .select("physician_id")
        .join(diagnoses, "physician_id", "left")
        .join(prescriptions, "physician_id", "left")
        .select("physician_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    )


PHYSICIAN_CASELOAD_SQL = """
SELECT p.physician_id,
  (SELECT count(*) FROM diagnosis d WHERE d.physician_id = p.physician_id) AS diagnoses,
  (SELECT count(DISTINCT patient_id) FROM diagnosis d WHERE d.physician_id = p.physician_id) AS diagnosed_patients,
  (SELECT count(*) FROM prescription r WHERE r.physician_id = p.physician_id) AS prescriptions,
  (SELECT count(DISTINCT patient_id) FROM prescription r WHERE r.physician_id = p.physician_id) AS prescribed_patients
FROM physician p
"""


def staff_who_are_patients(spark: SparkSession, data) -> DataFrame:
    """Physicians and nurses who are also patients, with their role and admissions."""
    t = Tables.of(spark, data)
    physicians = t.raw("physician").select(F.col("physician_id").alias("person_id"), F.lit(1).alias("_ph"))
    nurses = t.raw("nurse").select(F.col("nurse_id").alias("person_id"), F.lit(1).alias("_nu"))
    staff = physicians.join(nurses, "person_id", "full")
    role = (
        F.when(F.col("_ph").isNotNull() & F.col("_nu").isNotNull(), "both")
        .when(F.col("_ph").isNotNull(), "physician")
        .otherwise("nurse")
    )
    admissions = t.raw("admission").groupBy("patient_id").agg(F.count(F.lit(1)).alias("admissions"))
    return (
        t.raw("patient")
        .select(F.col("patient_id").alias("person_id"))
        .join(staff, "person_id")
        .join(admissions.withColumnRenamed("patient_id", "person_id"), "person_id", "left")
        .select(
            "person_id",
            role.alias("role"),
            F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint").alias("admissions"),
        )
    )


STAFF_WHO_ARE_PATIENTS_SQL = """
SELECT pa.patient_id AS person_id,
  CASE WHEN pa.patient_id IN (SELECT physician_id FROM physician) AND pa.patient_id IN (SELECT nurse_id FROM nurse) THEN 'both'
       WHEN pa.patient_id IN (SELECT physician_id FROM physician) THEN 'physician' ELSE 'nurse' END AS role,
  (SELECT count(*) FROM admission a WHERE a.patient_id = pa.patient_id) AS admissions
FROM patient pa
WHERE pa.patient_id IN (SELECT physician_id FROM physician) OR pa.patient_id IN (SELECT nurse_id FROM nurse)
"""
