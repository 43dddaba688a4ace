"""How diseases go together, and how long patients wait for treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import Tables


def comorbid_disease_pairs(spark: SparkSession, data) -> DataFrame:
    """Pairs of diseases that patients have together, and their lift over chance.

    Patients with the same diseases are counted as one group before any pair is
    made, so the common cases cost no more than a rare one.  A patient's
    diseases are at most all disease names, and so are the pairs of a group;
    they are made one by one and summed before they are shuffled.
    """
    t = Tables.of(spark, data)
    sick = t["diagnosis"].filter("disease IS NOT NULL").groupBy("patient_id").agg(F.collect_set("disease").alias("diseases"))
    groups = sick.groupBy(F.array_sort("diseases").alias("diseases")).agg(F.count("*").alias("patients"))
    each = groups.select(F.explode("diseases").alias("disease"), "patients").groupBy("disease").agg(F.sum("patients").alias("patients"))
    firsts = groups.select("diseases", "patients", F.posexplode("diseases").alias("place", "disease_a"))
    later = F.slice("diseases", F.col("place") + 2, F.size("diseases"))
    pairs = firsts.select("disease_a", F.explode(later).alias("disease_b"), "patients")
    pairs = pairs.groupBy("disease_a", "disease_b").agg(F.sum("patients").alias("patients"))
    everyone = groups.select(F.sum("patients")).scalar()
    counts = {side: each.select(F.col("disease").alias(f"disease_{side}"), F.col("patients").alias(f"patients_{side}")) for side in "ab"}
    together = pairs.join(counts["a"], "disease_a").join(counts["b"], "disease_b")
    lift = F.col("patients").cast("double") * everyone / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return together.select("disease_a", "disease_b", "patients", "patients_a", "patients_b", lift.alias("lift"))


COMORBID_DISEASE_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT patient_id, rtrim(disease) AS disease FROM diagnosis WHERE disease IS NOT NULL),
n AS (SELECT disease, count(*) AS patients FROM d GROUP BY disease),
p AS (SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS patients
      FROM d a JOIN d b ON a.patient_id = b.patient_id AND a.disease < b.disease GROUP BY ALL)
SELECT disease_a, disease_b, p.patients, a.patients AS patients_a, b.patients AS patients_b,
       CAST(p.patients AS DOUBLE) * (SELECT count(DISTINCT patient_id) FROM d) / (CAST(a.patients AS DOUBLE) * b.patients) AS lift
FROM p JOIN n a ON a.disease = disease_a JOIN n b ON b.disease = disease_b
"""


def treatment_wait_by_disease(spark: SparkSession, data) -> DataFrame:
    """Days from a physician's diagnosis to their first prescription for the patient, per disease.

    The prescription days of a patient and physician are gathered into one set,
    bounded by the calendar, in which every case looks up its first day; no
    case meets more than one row.  Percentiles are exact: they come from the
    number of cases per wait.
    """
    t = Tables.of(spark, data)
    pair = ["patient_id", "physician_id"]
    cases = t["diagnosis"].groupBy(*pair, "disease").agg(F.min("diagnosis_date").alias("start")).filter("start IS NOT NULL")
    treated = t.raw("prescription").groupBy(*pair).agg(F.collect_set("prescription_date").alias("days"))
    first = F.array_min(F.filter("days", lambda day: day >= F.col("start")))
    waits = cases.join(treated, pair, "left").select("disease", F.date_diff(first, "start").alias("wait"))
    waits = waits.groupBy("disease", "wait").agg(F.count("*").alias("cases"))
    waits = waits.withColumn("treated", F.when(F.col("wait").isNotNull(), F.col("cases")).otherwise(0))
    up_to = F.expr("sum(treated) OVER (PARTITION BY disease ORDER BY wait NULLS LAST)")
    everyone = F.expr("sum(treated) OVER (PARTITION BY disease)")
    waits = waits.withColumns({"up_to": up_to, "all_treated": everyone})
    within = lambda tenths: F.min(F.when(F.col("up_to") * 10 >= F.col("all_treated") * tenths, F.col("wait")))
    return waits.groupBy("disease").agg(
        F.sum("cases").alias("cases"), F.sum("treated").alias("treated"), within(5).alias("median_days"), within(9).alias("p90_days")
    )


TREATMENT_WAIT_BY_DISEASE_SQL = """
WITH c AS (SELECT patient_id, physician_id, rtrim(disease) AS disease, min(diagnosis_date) AS start FROM diagnosis
           WHERE diagnosis_date IS NOT NULL GROUP BY ALL),
w AS (SELECT c.*, (SELECT min(prescription_date) FROM prescription p WHERE p.patient_id = c.patient_id
                   AND p.physician_id = c.physician_id AND p.prescription_date >= c.start) - start AS wait FROM c)
SELECT disease, count(*) AS cases, count(wait) AS treated, CAST(quantile_disc(wait, 0.5) AS INT) AS median_days,
       CAST(quantile_disc(wait, 0.9) AS INT) AS p90_days FROM w GROUP BY disease
"""
