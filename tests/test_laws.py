"""Laws that tie reports together, and a property test of the quantified comparison."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir, duck
from wardline.operators.relational import ge_all
from wardline.plans import admissions, workforce
from tests.test_behaviour import _tiny_network
from wardline.plans import deletes


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_top1_is_one_of_the_peaks_for_every_hospital(spark):
    path = data_dir("sf0.01")
    every = _set(admissions.peak_admission_dates_all_hospitals(spark, path))
    names = [r[0] for r in duck(path).execute("SELECT rtrim(hospital_name) FROM hospital LIMIT 5").fetchall()]
    for name in names:
        peaks = _set(admissions.peak_admission_dates(spark, path, hospital=name))
        assert peaks == {(d, n) for h, d, n in every if h == name}
        top = _set(admissions.peak_admission_date_top1(spark, path, hospital=name))
        assert len(top) == 1 and top <= peaks
        assert min(peaks)[0] == next(iter(top))[0] or len(peaks) == 1


def test_caseload_distribution_counts_every_nurse(spark):
    path = data_dir("odd")
    total = sum(r["nurses"] for r in workforce.nurse_caseload_distribution(spark, path).collect())
    assert total == duck(path).execute("SELECT count(*) FROM nurse").fetchone()[0]


def test_unblocked_cascade_leaves_no_orphan_on_cascading_edges(spark, scratch):
    from wardline.operators.integrity import orphan_count
    from wardline.sources.schema import FOREIGN_KEYS
    from wardline.sources.tables import trim_text

    t = _tiny_network(spark)
    deletes.cascade_delete_hospital(spark, t, "H1", out_dir=scratch)
    written = {name: trim_text(spark.read.parquet(f"{scratch}/{name}")) for name in deletes.HOSPITAL_TABLES}
    checked = 0
    for fk in FOREIGN_KEYS:
        if fk.cascade and fk.child in written and fk.parent in written:
            before = orphan_count(t[fk.child], fk.child_columns, t[fk.parent], fk.parent_columns).first()[0]
            after = orphan_count(
                written[fk.child], fk.child_columns, written[fk.parent], fk.parent_columns
            ).first()[0]
            assert after <= before, fk
            checked += 1
    assert checked >= 5


values = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), max_size=5)


@settings(max_examples=15, deadline=None)
@given(left=values, right=values)
def test_ge_all_agrees_with_sql(spark, left, right):
    con = duckdb.connect()
    con.execute("CREATE TABLE l (x INT)")
    con.execute("CREATE TABLE r (y INT)")
    for x in left:
        con.execute("INSERT INTO l VALUES (?)", [x])
    for y in right:
        con.execute("INSERT INTO r VALUES (?)", [y])
    want = sorted((r[0] for r in con.execute("SELECT x FROM l WHERE x >= ALL (SELECT y FROM r)").fetchall()), key=repr)
    ldf = spark.createDataFrame([(x,) for x in left], "x int")
    rdf = spark.createDataFrame([(y,) for y in right], "y int")
    got = sorted((r[0] for r in ge_all(ldf, "x", rdf, "y").collect()), key=repr)
    assert got == want


keys = st.integers(min_value=1, max_value=3)
texts = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a "]))


@settings(max_examples=10, deadline=None)
@given(
    pairs=st.lists(st.tuples(keys, st.one_of(st.none(), st.sampled_from("xyz"))), max_size=10),
    panel=st.lists(st.sampled_from("xyz"), max_size=3),
)
def test_divide_matches_a_brute_force_division(spark, pairs, panel):
    from wardline.operators.relational import divide

    dividend = spark.createDataFrame(pairs, "k int, v string")
    divisor = spark.createDataFrame([(p,) for p in panel], "v string")
    got = sorted(r[0] for r in divide(dividend, ["k"], "v", divisor, "v").collect())
    want = sorted(k for k in {p[0] for p in pairs} if set(panel) <= {v for kk, v in pairs if kk == k})
    assert got == want
