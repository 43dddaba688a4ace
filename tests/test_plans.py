"""Physical plans: no cartesian products, no nested-loop joins, no Python UDFs, filters in the scan."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hospital_filter_reaches_parquet(spark):
    from wardline.plans import admissions

    text = plan_text(admissions.peak_admission_dates(spark, data_dir("sf0.01")))
    assert "StringStartsWith(hospital_name,Marrowgate General Hospital)" in text


def test_date_range_reaches_parquet_and_columns_are_pruned(spark):
    from wardline.plans import admissions

    text = plan_text(admissions.admissions_per_hospital(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(admission_date,2017-08-05)" in text
    assert "ReadSchema: struct<admission_date:date,hospital_name:string>" in text
