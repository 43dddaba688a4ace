"""Approximate reports: sketches that replace exact distinct counts and sorts at scale.

Distinct counts use Spark's DataSketches HLL aggregate: each task builds one
sketch per group and only sketches are shuffled, instead of every
(group, patient) pair.  A sketch keeps small sets as an exact list of 26-bit
coupons and switches to HLL registers only when the set grows, so small
groups are exact and large ones carry a relative error of about
1.04 / sqrt(2 ** HLL_LG_K).  Sketches are mergeable, so daily sketches could
be stored and rolled up to months without rereading the admissions.
``percentile_approx`` keeps a bounded quantile summary per group instead of
sorting each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import month_start
from wardline.operators.relational import row_count
from wardline.sources.tables import Tables

# Sketch size: 2 ** 14 registers, about 0.8% relative error once a group is
# large, so the promised 5% bound is six standard errors away.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def approx_distinct_patients_by_hospital_month(spark: SparkSession, data) -> DataFrame:
    """Estimated distinct admitted patients per hospital and calendar month."""
    t = Tables.of(spark, data)
    return (
        t["admission"]
        .filter(F.col("hospital_name").isNotNull())
        .groupBy("hospital_name", month_start("admission_date").alias("month"))
        .agg(_distinct_estimate("patient_id").alias("est_patients"))
    )


EXACT_DISTINCT_PATIENTS_BY_HOSPITAL_MONTH_SQL = """
SELECT rtrim(hospital_name) AS hospital_name, CAST(date_trunc('month', admission_date) AS DATE) AS month,
       CAST(count(DISTINCT patient_id) AS DOUBLE) AS est_patients
FROM admission WHERE hospital_name IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_patients_by_disease(spark: SparkSession, data) -> DataFrame:
    """Estimated distinct patients per diagnosed disease."""
    t = Tables.of(spark, data)
    return (
        t["diagnosis"]
        .filter(F.col("disease").isNotNull())
        .groupBy("disease")
        .agg(_distinct_estimate("patient_id").alias("est_patients"))
    )


EXACT_DISTINCT_PATIENTS_BY_DISEASE_SQL = """
SELECT rtrim(disease) AS disease, CAST(count(DISTINCT patient_id) AS DOUBLE) AS est_patients
FROM diagnosis WHERE disease IS NOT NULL GROUP BY 1
"""


def approx_salary_quantiles_by_specialty(spark: SparkSession, data) -> DataFrame:
    """Approximate quartiles of physician salary per specialty."""
    t = Tables.of(spark, data)
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        t["physician"]
        .filter(F.col("salary").isNotNull())
        .groupBy("specialty")
        .agg(q.alias("_q"))
        .select(
            "specialty",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def approx_top_drugs(spark: SparkSession, data, share=0.01) -> DataFrame:
    """Drug codes holding at least ``share`` of all prescription rows, with their counts.

    Code cardinality is bounded by the drug catalogue (plus a few unknown
    codes), so the per-code count is a map-side-combined aggregate that
    ships at most one row per code per task: cheaper than a sketch, and
    exact.  The total is a scalar subquery that reads no column.
    """
    t = Tables.of(spark, data)
    counts = t["prescription"].groupBy("drug_code").agg(F.count(F.lit(1)).cast("double").alias("est_count"))
    return counts.filter(F.col("est_count") >= F.lit(float(share)) * row_count(t.raw("prescription")))
