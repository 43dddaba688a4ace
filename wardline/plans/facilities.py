"""Facility reports: hospitals, departments and their staffing.

Every function takes ``(spark, data, **parameters)`` where ``data`` is a
folder of Parquet tables or a ``Tables``; it returns a lazy DataFrame.
Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
tables and is used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.relational import row_count, top_with_ties
from wardline.sources.tables import Tables

PAIR = ["department_name", "hospital_name"]


def hospitals_over_budget(spark: SparkSession, data, threshold=3000000) -> DataFrame:
    """Hospitals whose annual budget is strictly above ``threshold``, largest budget first."""
    t = Tables.of(spark, data)
    h = t.raw("hospital", F.col("annual_budget") > F.lit(threshold))
    return h.orderBy(F.desc("annual_budget")).select("hospital_name", "city")


HOSPITALS_OVER_BUDGET_SQL = """
SELECT hospital_name, city FROM hospital
WHERE annual_budget > 3000000
ORDER BY annual_budget DESC
"""


def departments_in_all_hospitals(spark: SparkSession, data) -> DataFrame:
    """Department names with as many department rows as there are hospitals.

    Relational division by count, as the standard report defines it: a name
    counts once per department row, including rows naming an unknown hospital.
    """
    t = Tables.of(spark, data)
    counts = t["department"].groupBy("department_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") == row_count(t.raw("hospital"))).select("department_name")


DEPARTMENTS_IN_ALL_HOSPITALS_SQL = """
SELECT rtrim(department_name) AS department_name FROM department
GROUP BY 1 HAVING count(*) = (SELECT count(*) FROM hospital)
"""


def unique_departments(spark: SparkSession, data) -> DataFrame:
    """Department names found in exactly one department row."""
    t = Tables.of(spark, data)
    counts = t["department"].groupBy("department_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") == 1).select("department_name")


UNIQUE_DEPARTMENTS_SQL = """
SELECT rtrim(department_name) AS department_name FROM department
GROUP BY 1 HAVING count(*) = 1
"""


def _staff_ids(t: Tables) -> DataFrame:
    """Distinct (department pair, person id) among physicians and assigned nurses."""
    physicians = t["physician"].select(*PAIR, F.col("physician_id").alias("person_id"))
    nurses = t["nurse_assignment"].select(*PAIR, F.col("nurse_id").alias("person_id"))
    return physicians.unionByName(nurses).distinct()


def department_staffing(spark: SparkSession, data) -> DataFrame:
    """Physicians, assigned nurses, home nurses and distinct staff per department."""
    t = Tables.of(spark, data)
    departments = t["department"].select(*PAIR).distinct()
    physicians = t["physician"].groupBy(*PAIR).agg(F.count(F.lit(1)).alias("physicians"))
    assigned = t["nurse_assignment"].groupBy(*PAIR).agg(
        F.count_distinct("nurse_id").alias("assigned_nurses")
    )
    home = t["nurse"].groupBy(*PAIR).agg(F.count(F.lit(1)).alias("home_nurses"))
    staff = _staff_ids(t).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("staff"))
    out = departments
    for part in (physicians, assigned, home, staff):
        out = out.join(part, on=PAIR, how="left")
    counts = ["physicians", "assigned_nurses", "home_nurses", "staff"]
    return out.select(*PAIR, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


DEPARTMENT_STAFFING_SQL = """
WITH d AS (SELECT DISTINCT rtrim(department_name) dn, rtrim(hospital_name) hn FROM department),
staff AS (
  SELECT rtrim(department_name) dn, rtrim(hospital_name) hn, physician_id AS id FROM physician
  UNION
  SELECT rtrim(department_name), rtrim(hospital_name), nurse_id FROM nurse_assignment)
SELECT d.dn AS department_name, d.hn AS hospital_name,
  (SELECT count(*) FROM physician p WHERE rtrim(p.department_name) = d.dn AND rtrim(p.hospital_name) = d.hn) AS physicians,
  (SELECT count(DISTINCT nurse_id) FROM nurse_assignment a WHERE rtrim(a.department_name) = d.dn AND rtrim(a.hospital_name) = d.hn) AS assigned_nurses,
  (SELECT count(*) FROM nurse n WHERE rtrim(n.department_name) = d.dn AND rtrim(n.hospital_name) = d.hn) AS home_nurses,
  (SELECT count(*) FROM staff s WHERE s.dn = d.dn AND s.hn = d.hn) AS staff
FROM d
"""


def largest_staff_department(spark: SparkSession, data) -> DataFrame:
    """Departments with the most distinct staff (physicians and assigned nurses), ties kept."""
    t = Tables.of(spark, data)
    departments = t["department"].select(*PAIR).distinct()
    staff = _staff_ids(t).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("staff"))
    sized = departments.join(staff, on=PAIR, how="left").select(
        *PAIR, F.coalesce(F.col("staff"), F.lit(0)).alias("staff")
    )
    return top_with_ties(sized, "staff").select("hospital_name", "department_name")


LARGEST_STAFF_DEPARTMENT_SQL = """
WITH d AS (SELECT DISTINCT rtrim(department_name) dn, rtrim(hospital_name) hn FROM department),
ids AS (
  SELECT rtrim(department_name) dn, rtrim(hospital_name) hn, physician_id AS id FROM physician
  UNION
  SELECT rtrim(department_name), rtrim(hospital_name), nurse_id FROM nurse_assignment),
sized AS (
  SELECT d.dn, d.hn, count(ids.id) AS staff FROM d LEFT JOIN ids ON d.dn = ids.dn AND d.hn = ids.hn
  GROUP BY d.dn, d.hn)
SELECT hn AS hospital_name, dn AS department_name FROM sized
WHERE staff = (SELECT max(staff) FROM sized)
"""


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def hospital_activity_summary(spark: SparkSession, data) -> DataFrame:
    """One line per hospital: admissions, distinct patients, staff, first and last admission."""
    t = Tables.of(spark, data)
    hospitals = t.raw("hospital").select(
        F.rtrim("hospital_name").alias("hospital_name"), "city", "annual_budget"
    )
    admissions = (
        t["admission"]
        .filter(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name")
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            F.count_distinct("patient_id").alias("patients"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
        )
    )
    physicians = t["physician"].groupBy("hospital_name").agg(F.count(F.lit(1)).alias("physicians"))
    nurses = t["nurse_assignment"].groupBy("hospital_name").agg(
        F.count_distinct("nurse_id").alias("nurses")
    )
    out = (
        hospitals.join(admissions, "hospital_name", "left")
        .join(physicians, "hospital_name", "left")
        .join(nurses, "hospital_name", "left")
    )
    return out.select(
        "hospital_name",
        "city",
        "annual_budget",
        *[_zero(c) for c in ("admissions", "patients", "physicians", "nurses")],
        "first_admission",
        "last_admission",
    )


HOSPITAL_ACTIVITY_SUMMARY_SQL = """
WITH a AS (
  SELECT rtrim(hospital_name) hn, count(*) admissions, count(DISTINCT patient_id) patients,
         min(admission_date) first_admission, max(admission_date) last_admission
  FROM admission WHERE hospital_name IS NOT NULL GROUP BY 1),
p AS (SELECT rtrim(hospital_name) hn, count(*) physicians FROM physician GROUP BY 1),
n AS (SELECT rtrim(hospital_name) hn, count(DISTINCT nurse_id) nurses FROM nurse_assignment GROUP BY 1)
SELECT rtrim(h.hospital_name) AS hospital_name, h.city, h.annual_budget,
  coalesce(a.admissions, 0) admissions, coalesce(a.patients, 0) patients,
  coalesce(p.physicians, 0) physicians, coalesce(n.nurses, 0) nurses,
  a.first_admission, a.last_admission
FROM hospital h
LEFT JOIN a ON a.hn = rtrim(h.hospital_name)
LEFT JOIN p ON p.hn = rtrim(h.hospital_name)
LEFT JOIN n ON n.hn = rtrim(h.hospital_name)
"""


def department_budget_coverage(spark: SparkSession, data) -> DataFrame:
    """Per hospital: its budget next to the sum of its departments' budgets.

    ``departments`` counts department rows of the hospital,
    ``unbudgeted_departments`` those without a budget; ``department_budget``
    adds the known budgets (0.00 when none); ``over_budget`` is true when
    the departments together are allotted more than the hospital has.
    """
    t = Tables.of(spark, data)
    per_hospital = t["department"].groupBy("hospital_name").agg(
        F.count(F.lit(1)).alias("departments"),
        F.count(F.when(F.col("annual_budget").isNull(), 1)).alias("unbudgeted_departments"),
        F.sum("annual_budget").alias("department_budget"),
    )
    hospitals = t.raw("hospital").select(F.rtrim("hospital_name").alias("hospital_name"), "annual_budget")
    out = hospitals.join(per_hospital, "hospital_name", "left")
    spent = F.coalesce(F.col("department_budget"), F.lit(0)).cast("decimal(25,2)")
    return out.select(
        "hospital_name",
        "annual_budget",
        _zero("departments"),
        _zero("unbudgeted_departments"),
        spent.alias("department_budget"),
        (spent > F.col("annual_budget")).alias("over_budget"),
    )


DEPARTMENT_BUDGET_COVERAGE_SQL = """
WITH d AS (SELECT rtrim(hospital_name) AS hn, count(*) AS departments,
                  count(*) FILTER (WHERE annual_budget IS NULL) AS unbudgeted, sum(annual_budget) AS spent
           FROM department GROUP BY 1)
SELECT rtrim(h.hospital_name) AS hospital_name, h.annual_budget, coalesce(d.departments, 0) AS departments,
       coalesce(d.unbudgeted, 0) AS unbudgeted_departments, coalesce(d.spent, 0) AS department_budget,
       coalesce(d.spent, 0) > h.annual_budget AS over_budget
FROM hospital h LEFT JOIN d ON d.hn = rtrim(h.hospital_name)
"""
