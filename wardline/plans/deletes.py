"""Cascading deletes and the rows that block them.

A delete never modifies stored data in place.  ``cascade`` follows the
foreign keys declared ``ON DELETE CASCADE`` in the table specs, parents
first, and flags per table the rows that go; the rows that stay are written
as a new snapshot, as stored.  Keys are compared without trailing blanks.
``blockers`` finds kept rows that still point at a deleted row through a key
without cascade; when there are any, no snapshot is written.  Reports count
the snapshots once those are written, else the flagged rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.relational import row_count
from wardline.sources.schema import FOREIGN_KEYS, TABLE_ORDER
from wardline.sources.store import job_folder, replace_tables
from wardline.sources.tables import Tables, text_equals

DEFAULT_HOSPITAL = "Marrowgate General Hospital"


class Deletion:
    """Rows deleted from, and kept in, each affected table.

    Each table is flagged once (a filter, or a left join to the distinct
    deleted keys); the deleted and the kept rows come from that flagged table.
    """

    def __init__(self):
        self.tables: dict[str, DataFrame] = {}
        self.flagged: dict[str, DataFrame] = {}
        self.snapshots: dict[str, DataFrame] = {}

    def by_keys(self, name: str, table: DataFrame, keys: DataFrame, on: list[str]) -> None:
        """Delete the rows of ``table`` whose ``on`` columns (text without trailing blanks) match ``keys``.

        ``keys`` must hold each key once, so the left join never multiplies a row.
        """
        self.tables[name] = table
        renamed = keys.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(on)], F.lit(True).alias("_gone"))
        cond = None
        for i, c in enumerate(on):
            left = table[c]
            if isinstance(table.schema[c].dataType, T.StringType):
                left = F.rtrim(left)
            e = left == F.col(f"_k{i}")
            cond = e if cond is None else cond & e
        joined = table.join(renamed, cond, "left")
        self.flagged[name] = joined.select(*table.columns, F.coalesce(F.col("_gone"), F.lit(False)).alias("_gone"))

    def by_filter(self, name: str, table: DataFrame, condition: Column) -> None:
        self.tables[name] = table
        self.flagged[name] = table.withColumn("_gone", F.coalesce(condition, F.lit(False)))

    def deleted(self, name: str) -> DataFrame:
        return self.flagged[name].filter(F.col("_gone")).drop("_gone")

    def kept(self, name: str) -> DataFrame:
        return self.flagged[name].filter(~F.col("_gone")).drop("_gone")

    def report(self, order: list[str]) -> DataFrame:
        """(table_name, deleted_rows, remaining_rows) in ``order``.

        Tables with a snapshot are counted from files alone, which reads no column.
        """
        parts = []
        for name in order:
            if name in self.snapshots:
                left = self.snapshots[name].agg(F.count(F.lit(1)).alias("remaining_rows"))
                counts = left.select((row_count(self.tables[name]) - F.col("remaining_rows")).alias("deleted_rows"), "*")
            else:
                counts = self.flagged[name].agg(
                    F.count_if("_gone").alias("deleted_rows"), F.count_if(~F.col("_gone")).alias("remaining_rows")
                )
            parts.append(counts.select(F.lit(name).alias("table_name"), "*"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write(self, folder: str) -> None:
        """Write the kept rows of every affected table as its new snapshot."""
        self.snapshots = replace_tables({name: self.kept(name) for name in self.flagged}, folder)


HOSPITAL_TABLES = ["hospital", "department", "physician", "nurse", "nurse_assignment", "diagnosis", "admission"]


def _deleted_keys(d: Deletion, parent: str, columns: tuple[str, ...]) -> DataFrame:
    """Distinct key values of the deleted rows of ``parent``, text without trailing blanks."""
    rows = d.deleted(parent)
    cols = []
    for c in columns:
        col = F.col(c)
        if isinstance(rows.schema[c].dataType, T.StringType):
            col = F.rtrim(col)
        cols.append(col.alias(c))
    return rows.select(*cols).dropna().distinct()


def cascade(
    t: Tables,
    table: str,
    condition: Column | None = None,
    keys: DataFrame | None = None,
    on: list[str] | None = None,
) -> Deletion:
    """Delete the rows of ``table`` and everything that cascades from them.

    The rows are those matching ``condition`` (over stored columns), or
    those whose ``on`` columns match the distinct rows of ``keys``.

    Tables are visited parents first (the declared table order is
    topological for the cascading keys).  A table loses the rows whose key
    matches a deleted row of a parent through a key declared ``ON DELETE
    CASCADE``; keys without cascade delete nothing, they block (see
    ``blockers``).  Every step is a left join to the distinct deleted keys,
    so it stays a shuffle or a broadcast by size, never a per-row loop.
    """
    d = Deletion()
    if keys is not None:
        d.by_keys(table, t.raw(table), keys, on)
    else:
        d.by_filter(table, t.raw(table), condition)
    for child in TABLE_ORDER[TABLE_ORDER.index(table) + 1 :]:
        keys = []
        for fk in FOREIGN_KEYS:
            if fk.cascade and fk.child == child and fk.parent in d.flagged:
                parent_keys = _deleted_keys(d, fk.parent, fk.parent_columns)
                keys.append(
                    parent_keys.select(
                        *[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.child_columns)]
                    )
                )
                columns = list(fk.child_columns)
        if len(keys) == 1:
            d.by_keys(child, t.raw(child), keys[0], columns)
        elif keys:
            raise ValueError(f"{child} cascades from several parents; the model declares one")
    return d


def blockers(t: Tables, d: Deletion) -> DataFrame:
    """Kept rows that still point at a deleted row through a key without cascade.

    One row per (blocker_table, deleted_id): the blocking table, the table
    of the deleted row, the deleted row's key and the number of blocking
    rows.  No rows means the delete may proceed.
    """
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.cascade or fk.parent not in d.flagged or len(fk.child_columns) != 1:
            continue
        (column,) = fk.child_columns
        kept = d.kept(fk.child) if fk.child in d.flagged else t.raw(fk.child)
        gone = _deleted_keys(d, fk.parent, fk.parent_columns).select(
            F.col(fk.parent_columns[0]).alias("deleted_id")
        )
        parts.append(
            kept.select(F.col(column).alias("deleted_id"))
            .join(gone, "deleted_id", "left_semi")
            .groupBy("deleted_id")
            .agg(F.count(F.lit(1)).alias("blocker_rows"))
            .select(
                F.lit(fk.child).alias("blocker_table"),
                F.lit(fk.parent).alias("deleted_table"),
                "deleted_id",
                "blocker_rows",
            )
        )
    if not parts:
        return t.spark.createDataFrame(
            [], "blocker_table string, deleted_table string, deleted_id bigint, blocker_rows bigint"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hospital_deletion(t: Tables, hospital: str) -> Deletion:
    """The cascade of deleting one hospital: departments, their staff, those physicians' diagnoses, admissions."""
    return cascade(t, "hospital", text_equals("hospital_name", hospital))


def delete_blockers_hospital(spark: SparkSession, data, hospital=DEFAULT_HOSPITAL) -> DataFrame:
    """Rows kept by a hospital's cascading delete that still refer to a deleted physician or nurse."""
    t = Tables.of(spark, data)
    return blockers(t, hospital_deletion(t, hospital))


def cascade_delete_hospital(
    spark: SparkSession, data, hospital=DEFAULT_HOSPITAL, out_dir: str | None = None
) -> DataFrame:
    """Delete a hospital with everything that cascades from it; write snapshots unless blocked.

    Returns, per affected table, the rows deleted and the rows remaining.
    """
    t = Tables.of(spark, data)
    d = hospital_deletion(t, hospital)
    if blockers(t, d).isEmpty():
        d.write(job_folder(spark, "cascade_delete_hospital", t, out_dir))
    return d.report(HOSPITAL_TABLES)


def cascade_delete_drug_category(
    spark: SparkSession, data, category="Sample pack", out_dir: str | None = None
) -> DataFrame:
    """Delete every drug of a category and its prescriptions, and write new snapshots of both."""
    t = Tables.of(spark, data)
    d = cascade(t, "drug", F.rtrim("category") == category)
    if blockers(t, d).isEmpty():
        d.write(job_folder(spark, "cascade_delete_drug_category", t, out_dir))
    return d.report(["drug", "prescription"])


def persons_in_city(spark: SparkSession, data, city="Cobourg") -> DataFrame:
    """Ids of persons whose city, without trailing blanks, equals ``city``."""
    t = Tables.of(spark, data)
    return t.raw("person", text_equals("city", city)).select("person_id").distinct()


def cascade_delete_persons(
    spark: SparkSession, data, person_ids: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Erase people (their addresses and phones with them), their patient rows and test records.

    ``person_ids`` is a DataFrame with a ``person_id`` column (by default the
    people of Cobourg).  ``blocked_by`` counts surviving rows that refer to
    a deleted row through a key without cascade; snapshots are written only
    when it is zero for every table.
    """
    t = Tables.of(spark, data)
    ids = (person_ids if person_ids is not None else persons_in_city(spark, t)).select("person_id").distinct()
    d = cascade(t, "person", keys=ids, on=["person_id"])
    blocking = blockers(t, d)
    if blocking.isEmpty():
        d.write(job_folder(spark, "cascade_delete_persons", t, out_dir))
    blocked = blocking.groupBy("deleted_table").agg(F.sum("blocker_rows").alias("blocked_by"))
    report = d.report(["person", "patient", "medical_test"]).join(
        blocked.withColumnRenamed("deleted_table", "table_name"), "table_name", "left"
    )
    return report.select(
        "table_name",
        "deleted_rows",
        "remaining_rows",
        F.coalesce(F.col("blocked_by"), F.lit(0)).cast("bigint").alias("blocked_by"),
    )


_HOSPITAL_CASCADE_SQL = """
WITH h AS (SELECT rtrim(hospital_name) AS hn FROM hospital WHERE rtrim(hospital_name) = 'Marrowgate General Hospital'),
d AS (SELECT DISTINCT rtrim(department_name) AS dn, rtrim(hospital_name) AS hn FROM department
      WHERE rtrim(hospital_name) IN (SELECT hn FROM h)),
ph AS (SELECT physician_id FROM physician WHERE (rtrim(department_name), rtrim(hospital_name)) IN (SELECT (dn, hn) FROM d)),
nu AS (SELECT nurse_id FROM nurse WHERE (rtrim(department_name), rtrim(hospital_name)) IN (SELECT (dn, hn) FROM d))
"""

CASCADE_DELETE_HOSPITAL_SQL = _HOSPITAL_CASCADE_SQL + """,
c AS (
  SELECT 1 AS o, 'hospital' AS table_name, count(*) FILTER (WHERE rtrim(hospital_name) IN (SELECT hn FROM h)) AS del,
         count(*) AS total FROM hospital
  UNION ALL SELECT 2, 'department', count(*) FILTER (WHERE rtrim(hospital_name) IN (SELECT hn FROM h)), count(*) FROM department
  UNION ALL SELECT 3, 'physician', count(*) FILTER (WHERE (rtrim(department_name), rtrim(hospital_name)) IN (SELECT (dn, hn) FROM d)),
         count(*) FROM physician
  UNION ALL SELECT 4, 'nurse', count(*) FILTER (WHERE (rtrim(department_name), rtrim(hospital_name)) IN (SELECT (dn, hn) FROM d)),
         count(*) FROM nurse
  UNION ALL SELECT 5, 'nurse_assignment',
         count(*) FILTER (WHERE (rtrim(department_name), rtrim(hospital_name)) IN (SELECT (dn, hn) FROM d)), count(*)
         FROM nurse_assignment
  UNION ALL SELECT 6, 'diagnosis', count(*) FILTER (WHERE physician_id IN (SELECT physician_id FROM ph)), count(*) FROM diagnosis
  UNION ALL SELECT 7, 'admission', count(*) FILTER (WHERE rtrim(hospital_name) IN (SELECT hn FROM h)), count(*) FROM admission)
SELECT table_name, del AS deleted_rows, total - del AS remaining_rows FROM c ORDER BY o
"""

DELETE_BLOCKERS_HOSPITAL_SQL = _HOSPITAL_CASCADE_SQL + """
SELECT 'prescription' AS blocker_table, 'physician' AS deleted_table, physician_id AS deleted_id, count(*) AS blocker_rows
FROM prescription WHERE physician_id IN (SELECT physician_id FROM ph) GROUP BY 3
UNION ALL
SELECT 'nurse_assignment', 'nurse', nurse_id, count(*) FROM nurse_assignment
WHERE nurse_id IN (SELECT nurse_id FROM nu)
  AND (rtrim(department_name), rtrim(hospital_name)) NOT IN (SELECT (dn, hn) FROM d) GROUP BY 3
UNION ALL
SELECT 'patient', 'nurse', nurse_id, count(*) FROM patient WHERE nurse_id IN (SELECT nurse_id FROM nu) GROUP BY 3
"""

CASCADE_DELETE_DRUG_CATEGORY_SQL = """
WITH g AS (SELECT DISTINCT rtrim(drug_code) AS code FROM drug WHERE rtrim(category) = 'Sample pack')
SELECT 'drug' AS table_name, count(*) FILTER (WHERE rtrim(drug_code) IN (SELECT code FROM g)) AS deleted_rows,
       count(*) FILTER (WHERE rtrim(drug_code) NOT IN (SELECT code FROM g)) AS remaining_rows FROM drug
UNION ALL
SELECT 'prescription', count(*) FILTER (WHERE rtrim(drug_code) IN (SELECT code FROM g)),
       count(*) FILTER (WHERE rtrim(drug_code) NOT IN (SELECT code FROM g)) FROM prescription
"""

CASCADE_DELETE_PERSONS_SQL = """
WITH ids AS (SELECT DISTINCT person_id FROM person WHERE rtrim(city) = 'Cobourg'),
pa AS (SELECT DISTINCT patient_id FROM patient WHERE patient_id IN (SELECT person_id FROM ids))
SELECT 'person' AS table_name, count(*) FILTER (WHERE person_id IN (SELECT person_id FROM ids)) AS deleted_rows,
       count(*) FILTER (WHERE person_id NOT IN (SELECT person_id FROM ids)) AS remaining_rows,
       (SELECT count(*) FROM physician WHERE physician_id IN (SELECT person_id FROM ids))
       + (SELECT count(*) FROM nurse WHERE nurse_id IN (SELECT person_id FROM ids))
       + (SELECT count(*) FROM admission WHERE patient_id IN (SELECT person_id FROM ids)) AS blocked_by
FROM person
UNION ALL
SELECT 'patient', count(*) FILTER (WHERE patient_id IN (SELECT person_id FROM ids)),
       count(*) FILTER (WHERE patient_id NOT IN (SELECT person_id FROM ids)),
       (SELECT count(*) FROM diagnosis WHERE patient_id IN (SELECT patient_id FROM pa))
       + (SELECT count(*) FROM prescription WHERE patient_id IN (SELECT patient_id FROM pa))
FROM patient
UNION ALL
SELECT 'medical_test', count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM pa)),
       count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM pa)), 0
FROM medical_test
"""
