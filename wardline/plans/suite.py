"""The network's standard report suite: nineteen reports with their default parameters.

Each report is written to its own folder (replaced on a rerun, in the
report's stated order where it has one); the job returns the number of rows
each report wrote, counted from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import admissions, clinical, facilities, spend, workforce
from wardline.sources.store import job_folder, replace_table
from wardline.sources.tables import Tables

REPORTS = {
    "hospitals_over_budget": facilities.hospitals_over_budget,
    "young_patients_with_disease": clinical.young_patients_with_disease,
    "physician_salary_by_specialty": workforce.physician_salary_by_specialty,
    "physician_salary_in_cities": workforce.physician_salary_in_cities,
    "nurse_salary_by_experience": workforce.nurse_salary_by_experience,
    "admissions_per_hospital": admissions.admissions_per_hospital,
    "departments_in_all_hospitals": facilities.departments_in_all_hospitals,
    "largest_staff_department": facilities.largest_staff_department,
    "unique_departments": facilities.unique_departments,
    "low_caseload_nurses": workforce.low_caseload_nurses,
    "poor_prognosis_low_caseload": workforce.poor_prognosis_low_caseload,
    "peak_admission_dates": admissions.peak_admission_dates,
    "peak_admission_date_top1": admissions.peak_admission_date_top1,
    "most_prescribed_drug": spend.most_prescribed_drug,
    "patients_with_disease": clinical.patients_with_disease,
    "department_diagnoses": clinical.department_diagnoses,
    "cohort_test_spend": spend.cohort_test_spend,
    "cohort_drug_spend": spend.cohort_drug_spend,
    "repeat_admissions": admissions.repeat_admissions,
}


def report_suite_run(spark: SparkSession, data, out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Run and write all nineteen reports; one row per report with the rows it wrote.

    The reports are small and independent, so up to ``parallel`` of them are
    submitted at once from separate threads; Spark schedules their jobs side
    by side instead of leaving the cluster idle between them.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "report_suite_run", t, out_dir)
    for name in t.names():
        t.clean(name)  # read every table once, before the threads share them
    with ThreadPoolExecutor(max_workers=max(1, int(parallel))) as pool:
        done = pool.map(lambda item: replace_table(item[1](spark, t), f"{folder}/{item[0]}"), REPORTS.items())
        written_by_name = dict(zip(REPORTS, done))
    parts = []
    for name in REPORTS:
        written = written_by_name[name]
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("report_name"),
                written.select(F.count(F.lit(1))).scalar().alias("result_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
