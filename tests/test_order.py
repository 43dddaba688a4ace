"""Reports that promise an order return their rows in it."""

from __future__ import annotations

from tests.conftest import data_dir, duck
from wardline.plans import facilities, workforce


def _nulls_last(values, reverse=False):
    present = sorted((v for v in values if v is not None), reverse=reverse)
    return present + [None] * sum(v is None for v in values)


def test_hospitals_over_budget_largest_first(spark):
    path = data_dir("sf0.01")
    names = [r["hospital_name"] for r in facilities.hospitals_over_budget(spark, path).collect()]
    budgets = dict(duck(path).execute("SELECT hospital_name, annual_budget FROM hospital").fetchall())
    got = [budgets[n] for n in names]
    assert got == sorted(got, reverse=True) and len(got) > 0


def test_nurse_salary_by_years_ascending_nulls_last(spark):
    for folder in ("sf0.01", "odd"):
        years = [r["years_of_practice"] for r in workforce.nurse_salary_by_experience(spark, data_dir(folder)).collect()]
        assert years == _nulls_last(years)


def test_nurse_names_by_last_name(spark):
    for folder in ("sf0.01", "odd"):
        path = data_dir(folder)
        low = [r["last_name"] for r in workforce.low_caseload_nurses(spark, path).collect()]
        up = [r["last_name"] for r in workforce.nurses_up_to_caseload(spark, path).collect()]
        assert low == _nulls_last(low) and up == _nulls_last(up)
