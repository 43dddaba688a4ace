"""Patients' records as they leave the network: whole for the next hospital, without identities for research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import parse_month_first
from wardline.operators.merge import winner
from wardline.plans.merges import ADMISSION_COLUMNS, admission_ranking
from wardline.sources.store import job_folder, replace_table
from wardline.sources.tables import Tables

EVENT = ["event_date", "kind", "what", "detail", "physician_id"]


def patient_timeline(spark: SparkSession, data) -> DataFrame:
    """One row per patient with all admissions, diagnoses, tests and prescriptions in order of time.

    Equal events stand once.  They are ordered by all their fields, nulls last.
    """
    t = Tables.of(spark, data)
    admissions = winner(t["admission"].select(*ADMISSION_COLUMNS), ["patient_id", "admission_date"], admission_ranking())
    kinds = [
        ("admission", admissions, "admission_date", "hospital_name", "priority"),
        ("diagnosis", t["diagnosis"], "diagnosis_date", "disease", "prognosis"),
        ("prescription", t["prescription"], "prescription_date", "drug_code", "dosage"),
        ("test", t["medical_test"], "test_date", "test_name", "results"),
    ]
    events = None
    for kind, rows, day, what, detail in kinds:
        physician = F.col("physician_id") if "physician_id" in rows.columns else F.lit(None).cast("long")
        values = [F.col(day), F.lit(kind), F.col(what), F.col(detail), physician]
        some = rows.select("patient_id", *[v.alias(c) for v, c in zip(values, EVENT)])
        events = some if events is None else events.unionByName(some)
    ranked = F.struct(*[x for c in EVENT for x in (F.isnull(c).alias(f"no_{c}"), F.col(c))])
    events = events.groupBy("patient_id").agg(F.array_sort(F.collect_set(ranked)).alias("events"))
    listed = F.transform("events", lambda e: F.struct(*[e[c].alias(c) for c in EVENT]))
    events = events.select("patient_id", listed.alias("events"))
    names = t["person"].select(F.col("person_id").alias("patient_id"), "first_name", "last_name")
    found = t["patient"].select("patient_id").join(names, "patient_id", "left").join(events, "patient_id", "left")
    none = F.array().cast(events.schema["events"].dataType)
    return found.select("patient_id", "first_name", "last_name", F.coalesce("events", none).alias("events"))


PATIENT_TIMELINE_SQL = """
WITH a AS (SELECT patient_id, admission_date, rtrim(priority) AS priority, rtrim(hospital_name) AS hospital_name, recorded_at FROM admission),
c AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date
                                                 ORDER BY recorded_at DESC, priority NULLS LAST, hospital_name NULLS LAST) = 1),
e AS (SELECT patient_id, admission_date AS day, 'admission' AS kind, hospital_name AS what, priority AS detail, NULL::BIGINT AS doctor FROM c
      UNION SELECT patient_id, diagnosis_date, 'diagnosis', rtrim(disease), rtrim(prognosis), physician_id FROM diagnosis
      UNION SELECT patient_id, prescription_date, 'prescription', rtrim(drug_code), rtrim(dosage), physician_id FROM prescription
      UNION SELECT patient_id, test_date, 'test', rtrim(test_name), rtrim(results), NULL FROM medical_test),
l AS (SELECT patient_id, list([day::VARCHAR, kind, what, detail, doctor::VARCHAR]
                              ORDER BY day NULLS LAST, kind, what NULLS LAST, detail NULLS LAST, doctor NULLS LAST) AS events FROM e GROUP BY ALL)
SELECT p.patient_id, rtrim(first_name) AS first_name, rtrim(last_name) AS last_name, coalesce(events, []) AS events
FROM patient p LEFT JOIN person ON person_id = p.patient_id LEFT JOIN l ON l.patient_id = p.patient_id
"""


def release_levels(traits: DataFrame, k: int) -> DataFrame:
    """``(gender, year, city, level, born, shown_city)`` for each combination of traits that may be released.

    Level 1 shows all, level 2 the decade instead of the year, and level 3 no
    city.  Patients are counted per combination first, and later levels add up
    those counts, so no level goes through the patients again.
    """
    counts = traits.groupBy("gender", "year", "city").agg(F.count("*").alias("n"))
    counts = counts.withColumn("decade", F.expr("year - pmod(year, 10)")).withColumn("left_1", F.when(F.col("n") < k, F.col("n")).otherwise(0))
    counts = counts.withColumn("second", F.expr("sum(left_1) OVER (PARTITION BY gender, decade, city)"))
    counts = counts.withColumn("left_2", F.when(F.col("second") < k, F.col("left_1")).otherwise(0))
    counts = counts.withColumn("third", F.expr("sum(left_2) OVER (PARTITION BY gender, decade)"))
    level = F.when(F.col("n") >= k, 1).when(F.col("second") >= k, 2).when(F.col("third") >= k, 3)
    born = F.when(F.col("level") == 1, F.col("year")).otherwise(F.col("decade"))
    shown = F.when(F.col("level") < 3, F.col("city"))
    counts = counts.withColumn("level", level).filter("level IS NOT NULL")
    return counts.select("gender", "year", "city", "level", born.alias("born"), shown.alias("shown_city"))


def research_release(spark: SparkSession, data, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Patients with their diseases, each sharing its shown traits with at least ``k`` in all; the others are withheld.

    Patients appear under random ids.  The key from ``patient_id`` to
    ``release_id`` is written to a table of its own, ``key``, which must not be
    released; every run draws new ids.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "research_release", t, out_dir)
    plain = lambda column: F.lower(F.trim(column))
    person = t.raw("person").select(
        F.col("person_id").alias("patient_id"),
        plain("gender").alias("gender"),
        F.year(parse_month_first("date_of_birth")).alias("year"),
        plain("city").alias("city"),
    )
    traits = t.raw("patient").select("patient_id").join(person, "patient_id")
    levels = replace_table(release_levels(traits, k), f"{folder}/levels").alias("l")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("gender", "year", "city")]
    released = traits.alias("t").join(levels, same).select("patient_id", "level", "t.gender", "born", F.col("shown_city").alias("city"))
    key = replace_table(released.withColumn("release_id", F.expr("uuid()")), f"{folder}/released")
    replace_table(key.select("patient_id", "release_id"), f"{folder}/key")
    sick = t.raw("diagnosis").groupBy("patient_id").agg(F.array_sort(F.collect_set(plain("disease"))).alias("diseases"))
    diseases = F.coalesce("diseases", F.array().cast("array<string>")).alias("diseases")
    return key.join(sick, "patient_id", "left").select("release_id", "level", "gender", "born", "city", diseases)
