"""Generic operators and expressions on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from wardline.functions.expressions import (
    completed_years,
    format_month_first,
    integer_mean,
    parse_month_first,
    years_before,
)
from wardline.operators.relational import divide, ge_all, top_k_per_group, top_with_ties


def test_integer_mean_truncates_toward_zero_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", -1), ("b", -2), ("c", None), ("d", 7)], "g string, v int"
    )
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(integer_mean("v").alias("m")).collect()}
    assert got == {"a": 1, "b": -1, "c": None, "d": 7}


def test_parse_month_first_accepts_only_real_month_first_dates(spark):
    texts = ["7/4/1979", "07/04/1979", "02/29/2000", "02/29/1900", "13/40/2000", "02/30/1990",
             "unknown", "", "1985-07-14", " 7/4/1979", "7/4/79", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [(r["d"], r["p"]) for r in df.select(
        parse_month_first("s").alias("d"), format_month_first(parse_month_first("s")).alias("p")).collect()]
    want = [dt.date(1979, 7, 4), dt.date(1979, 7, 4), dt.date(2000, 2, 29)] + [None] * 9
    assert [d for d, _ in got] == want
    assert got[1][1] == "07/04/1979" and got[0][1] == "07/04/1979"


def test_years_before_and_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(1990, 5, 6), dt.date(2020, 5, 5))],
                               "born date, on date")
    ages = [r[0] for r in df.select(completed_years("born", "on")).collect()]
    assert ages == [0, 29]
    cut = spark.range(1).select(years_before(dt.date(2020, 2, 29), 1)).collect()[0][0]
    assert cut == dt.date(2019, 2, 28)


def test_ge_all_matches_sql_quantified_comparison(spark):
    con = duckdb.connect()
    cases = {
        "plain": ([1, 5, 5, None], [1, 5]),
        "empty": ([1, None], []),
        "null_inside": ([1, 9], [1, None]),
    }
    for name, (xs, ys) in cases.items():
        left = spark.createDataFrame([(x,) for x in xs], "x int")
        right = spark.createDataFrame([(y,) for y in ys], "y int")
        got = sorted((r["x"] for r in ge_all(left, "x", right, "y").collect()), key=repr)
        con.execute("CREATE OR REPLACE TABLE l (x INT)")
        con.execute("CREATE OR REPLACE TABLE r (y INT)")
        for x in xs:
            con.execute("INSERT INTO l VALUES (?)", [x])
        for y in ys:
            con.execute("INSERT INTO r VALUES (?)", [y])
        want = sorted((r[0] for r in con.execute("SELECT x FROM l WHERE x >= ALL (SELECT y FROM r)").fetchall()), key=repr)
        assert got == want, name


def test_top_with_ties_keeps_every_tied_row(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), ("b", 2), ("c", None)], "g string, n int")
    assert sorted(tuple(r) for r in top_with_ties(df, "n").collect()) == [("a", 3), ("a", 3)]
    per_group = sorted(tuple(r) for r in top_with_ties(df, "n", by=["g"]).collect())
    assert per_group == [("a", 3), ("a", 3), ("b", 2)]


def test_divide_by_panel_and_by_empty_panel(spark):
    taken = spark.createDataFrame(
        [(1, "x"), (1, "y"), (1, "y"), (2, "x"), (3, None), (3, "x"), (3, "y"), (3, "z")], "p long, t string"
    )
    panel = spark.createDataFrame([("x",), ("y",), ("y",)], "t string")
    got = sorted(r["p"] for r in divide(taken, ["p"], "t", panel, "t").collect())
    assert got == [1, 3]
    empty = spark.createDataFrame([], "t string")
    assert sorted(r["p"] for r in divide(taken, ["p"], "t", empty, "t").collect()) == [1, 2, 3]


def test_top_k_per_group_breaks_ties_by_code(spark):
    df = spark.createDataFrame([("c", "B", 5), ("c", "A", 5), ("c", "C", 9), ("d", "D", 1)], "g string, code string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], 2, [F.desc("n"), F.asc("code")]).collect())
    assert got == [("c", "A", 5, 2), ("c", "C", 9, 1), ("d", "D", 1, 1)]
