"""Integrity jobs: every declared rule of the model checked over all tables.

Each check returns a small report DataFrame.  Checks that promise detail
(repeated keys, orphan rows) first write the offending keys of all tables,
which takes the key columns alone; the report and the detail table, which
holds the whole rows that carry those keys, both follow from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import parse_month_first
from wardline.operators.integrity import (
    count_rules,
    domain_violations,
    key_text,
    missing_children,
    orphan_count,
    orphan_keys,
    phone_entries,
    repeated_keys,
    rows_with_keys,
)
from wardline.sources.schema import DOMAINS, FOREIGN_KEYS, TABLE_ORDER, TABLES, required_columns
from wardline.sources.store import job_folder, replace_table
from wardline.sources.tables import Tables


def _rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A small literal table built on the JVM side, so Spark knows it is tiny."""
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in r.items()]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _row_rules(t: Tables, *checks: str) -> DataFrame:
    """(check, table_name, column_name, violations) of the rules that a single row can break.

    ``checks`` names the kinds wanted: ``not_null`` for required columns,
    ``types`` for lengths and birth dates.  Each table is scanned once for
    all of them, phone entries once more.
    """
    birth = F.col("date_of_birth")
    parts = []
    for name in TABLE_ORDER:
        spec = TABLES[name]
        rules = [("not_null", c, F.col(c).isNull()) for c in required_columns(name) if "." not in c]
        rules += [("types", c.name, F.char_length(c.name) > c.length) for c in spec.columns if c.length]
        groups = [(t[name], rules)]
        if name == "person":
            rules.append(("types", "date_of_birth", birth.isNotNull() & parse_month_first(birth).isNull()))
            entry_rules = [("not_null", "phones.phone_number", F.col("phone_number").isNull())]
            entry_rules += [("types", c, F.char_length(c) > n) for c, n in spec.entry_lengths.items()]
            groups.append((phone_entries(t[name]), entry_rules))
        for rows, found in groups:
            wanted = [rule for rule in found if rule[0] in checks]
            if wanted:
                parts.append(count_rules(rows, name, wanted))
    return _union(parts)


def check_not_null(spark: SparkSession, data) -> DataFrame:
    """Null counts for every column the declared schema requires, zero counts included."""
    counts = _row_rules(Tables.of(spark, data), "not_null")
    return counts.select("table_name", "column_name", F.col("violations").alias("null_rows"))


def _key_tables(t: Tables) -> list[tuple[str, DataFrame, list[str]]]:
    out = []
    for name in TABLE_ORDER:
        out.append((name, t[name], list(TABLES[name].key)))
        if name == "person":
            out.append(("person.phones", phone_entries(t["person"]), ["person_id", "phone_number"]))
    return out


def check_primary_key(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Repeated values of every declared key, zero counts included.

    Writes two tables: ``keys``, the repeated keys with their number of rows,
    and ``detail``, the whole rows that carry them (``table_name``, the key
    and the row as JSON).
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "check_primary_key", t, out_dir)
    tables = _key_tables(t)
    found = _union(
        [
            repeated_keys(df, key).select(F.lit(name).alias("table_name"), key_text(key).alias("key"), "rows")
            for name, df, key in tables
        ]
    )
    keys = replace_table(found, f"{folder}/keys")
    detail = _union(
        [
            rows_with_keys(
                df.select(key_text(key).alias("key"), F.struct(*df.columns).alias("row")),
                keys.filter(F.col("table_name") == name).select("key"),
            ).select(F.lit(name).alias("table_name"), "key", F.to_json("row").alias("row"))
            for name, df, key in tables
        ]
    )
    replace_table(detail, f"{folder}/detail")
    counts = keys.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("duplicated_keys"), F.sum("rows").alias("rows_in_duplicates")
    )
    names = _rows(spark, [{"table_name": name} for name, _, _ in tables])
    return names.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("duplicated_keys"), F.lit(0)).alias("duplicated_keys"),
        F.coalesce(F.col("rows_in_duplicates"), F.lit(0)).alias("rows_in_duplicates"),
    )


def check_domain(spark: SparkSession, data) -> DataFrame:
    """Values outside the four declared enumerations, one row per distinct value."""
    t = Tables.of(spark, data)
    parts = []
    for (table, column), allowed in DOMAINS.items():
        values = phone_entries(t["person"]) if table == "person" else t[table]
        parts.append(domain_violations(values.select(column), table, column, allowed))
    return _union(parts)


def _edge_columns(fk):
    return (
        F.lit(fk.child).alias("child_table"),
        F.lit(",".join(fk.child_columns)).alias("child_columns"),
        F.lit(fk.parent).alias("parent_table"),
    )


EDGE = ["child_table", "child_columns", "parent_table"]


def check_foreign_key(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Orphan rows per foreign key, zero counts included.

    Writes two tables: ``keys``, the values of every edge that match no parent
    row with their number of rows, and ``detail``, the whole orphan rows (the
    edge and the row as JSON).  A table with several edges is read once for
    the detail.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "check_foreign_key", t, out_dir)
    found = _union(
        [
            orphan_keys(t[fk.child], fk.child_columns, t[fk.parent], fk.parent_columns).select(
                *_edge_columns(fk), key_text(fk.child_columns).alias("key"), "rows"
            )
            for fk in FOREIGN_KEYS
        ]
    )
    keys = replace_table(found, f"{folder}/keys")
    detail = []
    for child in dict.fromkeys(fk.child for fk in FOREIGN_KEYS):
        references = F.array(
            *[
                F.struct(*_edge_columns(fk), key_text(fk.child_columns).alias("key"))
                for fk in FOREIGN_KEYS
                if fk.child == child
            ]
        )
        rows = t[child].select(F.struct("*").alias("row"), F.explode(references).alias("reference"))
        detail.append(
            rows_with_keys(
                rows.select("reference.*", "row"), keys.filter(F.col("child_table") == child).select(*EDGE, "key")
            ).select(*EDGE, F.to_json("row").alias("row"))
        )
    replace_table(_union(detail), f"{folder}/detail")
    counts = keys.groupBy(*EDGE).agg(F.sum("rows").alias("orphan_rows"))
    edges = _rows(
        spark,
        [
            {"child_table": fk.child, "child_columns": ",".join(fk.child_columns), "parent_table": fk.parent}
            for fk in FOREIGN_KEYS
        ],
    )
    return edges.join(counts, EDGE, "left").select(
        *EDGE, F.coalesce(F.col("orphan_rows"), F.lit(0)).alias("orphan_rows")
    )


def orphan_counts(spark: SparkSession, data) -> DataFrame:
    """Orphan counts per foreign key without writing detail (used by the audit)."""
    t = Tables.of(spark, data)
    parts = []
    for fk in FOREIGN_KEYS:
        n = orphan_count(t[fk.child], fk.child_columns, t[fk.parent], fk.parent_columns)
        parts.append(n.select(*_edge_columns(fk), "orphan_rows"))
    return _union(parts)


def check_types(spark: SparkSession, data) -> DataFrame:
    """Text longer than its declared length, and birth dates that are not real month-first dates."""
    counts = _row_rules(Tables.of(spark, data), "types").filter(F.col("violations") > 0)
    return counts.select("table_name", "column_name", "violations")


PARTICIPATION_RULES = [
    # (rule, parent table, parent columns, child table, child columns)
    ("hospital_has_department", "hospital", ["hospital_name"], "department", ["hospital_name"]),
    ("department_has_physician", "department", ["department_name", "hospital_name"], "physician",
     ["department_name", "hospital_name"]),
    ("department_has_nurse", "department", ["department_name", "hospital_name"], "nurse_assignment",
     ["department_name", "hospital_name"]),
    ("physician_has_patient", "physician", ["physician_id"], "diagnosis", ["physician_id"]),
    ("nurse_has_patient", "nurse", ["nurse_id"], "patient", ["nurse_id"]),
]


def check_participation(spark: SparkSession, data) -> DataFrame:
    """Parents lacking a child the model requires, one count per rule."""
    t = Tables.of(spark, data)
    phones = F.col("phones")
    parts = [
        t["person"]
        .agg(F.count(F.when(phones.isNull() | (F.size(phones) == 0), 1)).alias("missing"))
        .select(F.lit("person_has_phone").alias("rule"), F.lit("person").alias("parent_table"), "missing")
    ]
    for rule, parent, pcols, child, ccols in PARTICIPATION_RULES:
        lacking = missing_children(t[parent].select(*pcols), pcols, t[child], ccols)
        parts.append(
            lacking.agg(F.count(F.lit(1)).alias("missing")).select(
                F.lit(rule).alias("rule"), F.lit(parent).alias("parent_table"), "missing"
            )
        )
    return _union(parts)


def integrity_audit(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Every declared rule over every table, written as one violation report.

    Columns: check (not_null, primary_key, domain, foreign_key, types for
    lengths and dates, participation), table_name, subject (column, key,
    edge or rule), and
    violations, the number of offending rows or values.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "integrity_audit", t, out_dir)

    def shape(df, check, table, subject, count):
        return df.select(
            F.lit(check).alias("check"),
            F.col(table).alias("table_name"),
            subject.alias("subject"),
            F.col(count).cast("bigint").alias("violations"),
        )

    row_rules = _row_rules(t, "not_null", "types").filter((F.col("check") == "not_null") | (F.col("violations") > 0))
    key_parts = [
        repeated_keys(df, key)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations"))
        .select(
            F.lit("primary_key").alias("check"),
            F.lit(name).alias("table_name"),
            F.lit(",".join(key)).alias("subject"),
            "violations",
        )
        for name, df, key in _key_tables(t)
    ]
    report = _union(
        [
            row_rules.withColumnRenamed("column_name", "subject"),
            *key_parts,
            shape(
                check_domain(spark, t), "domain", "table_name",
                F.concat_ws("=", "column_name", "value"), "violations",
            ),
            shape(
                orphan_counts(spark, t), "foreign_key", "child_table",
                F.concat_ws("->", "child_columns", "parent_table"), "orphan_rows",
            ),
            shape(check_participation(spark, t), "participation", "parent_table", F.col("rule"), "missing"),
        ]
    )
    return replace_table(report, f"{folder}/report")


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _trim_sql(table: str, column: str) -> str:
    spec = TABLES[table].column(column)
    return f"rtrim({column})" if spec.dtype == "string" else column


CHECK_NOT_NULL_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
        for t in TABLE_ORDER
        for c in required_columns(t)
        if "." not in c
    ]
    + [
        "SELECT 'person', 'phones.phone_number', count(*) FILTER (WHERE e.phone_number IS NULL) "
        "FROM (SELECT unnest(phones) AS e FROM person)"
    ]
)

CHECK_PRIMARY_KEY_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE n > 1) AS duplicated_keys, "
        f"coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_duplicates FROM ("
        f"SELECT {', '.join(_trim_sql(t, k) for k in TABLES[t].key)}, count(*) AS n FROM {t} "
        f"WHERE {' AND '.join(f'{k} IS NOT NULL' for k in TABLES[t].key)} GROUP BY ALL)"
        for t in TABLE_ORDER
    ]
    + [
        "SELECT 'person.phones', count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM ("
        "SELECT person_id, rtrim(e.phone_number) AS p, count(*) AS n FROM (SELECT person_id, unnest(phones) AS e "
        "FROM person) WHERE e.phone_number IS NOT NULL GROUP BY ALL)"
    ]
)

CHECK_DOMAIN_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, rtrim({c}) AS value, count(*) AS violations "
        f"FROM {t} WHERE {c} IS NOT NULL AND rtrim({c}) NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY 3"
        for (t, c), allowed in DOMAINS.items()
        if t != "person"
    ]
    + [
        "SELECT 'person', 'phone_type', rtrim(e.phone_type), count(*) FROM (SELECT unnest(phones) AS e FROM person) "
        "WHERE e.phone_type IS NOT NULL AND rtrim(e.phone_type) NOT IN ('home', 'work', 'mobile') GROUP BY 3"
    ]
)


def _fk_sql(fk) -> str:
    child = [_trim_sql(fk.child, c) for c in fk.child_columns]
    parent = [_trim_sql(fk.parent, c) for c in fk.parent_columns]
    match = " AND ".join(f"{p.replace(q, 'p.' + q)} = {c.replace(k, 'c.' + k)}"
                         for p, c, q, k in zip(parent, child, fk.parent_columns, fk.child_columns))
    present = " AND ".join(f"c.{k} IS NOT NULL" for k in fk.child_columns)
    return (
        f"SELECT '{fk.child}' AS child_table, '{','.join(fk.child_columns)}' AS child_columns, "
        f"'{fk.parent}' AS parent_table, count(*) AS orphan_rows FROM {fk.child} c "
        f"WHERE {present} AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {match})"
    )


CHECK_FOREIGN_KEY_SQL = _sql_union([_fk_sql(fk) for fk in FOREIGN_KEYS])


def _length_sql(table: str) -> list[str]:
    spec = TABLES[table]
    out = [
        f"SELECT '{table}' AS table_name, '{c.name}' AS column_name, "
        f"count(*) FILTER (WHERE length(rtrim({c.name})) > {c.length}) AS violations FROM {table}"
        for c in spec.columns
        if c.length
    ]
    out += [
        f"SELECT '{table}', '{name}', count(*) FILTER (WHERE length(rtrim(e.{name})) > {n}) "
        f"FROM (SELECT unnest(phones) AS e FROM {table})"
        for name, n in spec.entry_lengths.items()
    ]
    return out


CHECK_TYPES_SQL = (
    "SELECT * FROM ("
    + _sql_union(
        [s for t in TABLE_ORDER for s in _length_sql(t)]
        + [
            "SELECT 'person', 'date_of_birth', count(*) FILTER (WHERE date_of_birth IS NOT NULL AND NOT coalesce("
            "regexp_full_match(rtrim(date_of_birth), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
            "AND try_strptime(rtrim(date_of_birth), '%m/%d/%Y') IS NOT NULL, false)) FROM person"
        ]
    )
    + ") WHERE violations > 0"
)

CHECK_PARTICIPATION_SQL = """
SELECT 'person_has_phone' AS rule, 'person' AS parent_table,
       count(*) FILTER (WHERE phones IS NULL OR len(phones) = 0) AS missing FROM person
UNION ALL
SELECT 'hospital_has_department', 'hospital', count(*) FROM hospital h
WHERE NOT EXISTS (SELECT 1 FROM department d WHERE rtrim(d.hospital_name) = rtrim(h.hospital_name))
UNION ALL
SELECT 'department_has_physician', 'department', count(*) FROM department d
WHERE NOT EXISTS (SELECT 1 FROM physician p WHERE rtrim(p.department_name) = rtrim(d.department_name)
                  AND rtrim(p.hospital_name) = rtrim(d.hospital_name))
UNION ALL
SELECT 'department_has_nurse', 'department', count(*) FROM department d
WHERE NOT EXISTS (SELECT 1 FROM nurse_assignment a WHERE rtrim(a.department_name) = rtrim(d.department_name)
                  AND rtrim(a.hospital_name) = rtrim(d.hospital_name))
UNION ALL
SELECT 'physician_has_patient', 'physician', count(*) FROM physician p
WHERE NOT EXISTS (SELECT 1 FROM diagnosis d WHERE d.physician_id = p.physician_id)
UNION ALL
SELECT 'nurse_has_patient', 'nurse', count(*) FROM nurse n
WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.nurse_id = n.nurse_id)
"""
