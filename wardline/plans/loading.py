"""Loading jobs: typed copies of the raw tables and validated batch loads.

``load_typed_tables`` rewrites every raw table under its declared types with
trailing blanks removed and birth dates parsed.  The validated loads check
one batch (by default a whole table) against the declared key, domains, required
columns and parent tables, append accepted rows to a typed table and write
rejected rows with their reasons to a quarantine table.  Appends are keyed
by batch id, so a rerun after a failure replaces its own partition instead
of appending twice.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions.expressions import format_month_first, parse_month_first
from wardline.operators.validation import duplicate_flag, presence_flag, with_reasons
from wardline.sources.schema import ADMISSION_PRIORITIES, DOMAINS, FOREIGN_KEYS, TABLE_ORDER, TABLES
from wardline.sources.store import append_batch, job_folder, read_or_empty, replace_tables
from wardline.sources.tables import Tables, trim_text


def typed(t: Tables, name: str) -> DataFrame:
    """One raw table under its declared types, text trimmed, birth dates parsed month first."""
    spec = TABLES[name]
    clean = trim_text(t.raw(name))
    cols = []
    for c in spec.columns:
        if name == "person" and c.name == "date_of_birth":
            cols.append(parse_month_first(c.name).alias(c.name))
        elif c.dtype == "string" or c.name == "phones":
            cols.append(F.col(c.name))
        else:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
    return clean.select(*cols)


def load_typed_tables(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Write a typed copy of every table and report rows read, rows written and unparsed dates.

    Every table is replaced on a rerun, so the job can be repeated safely.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "load_typed_tables", t, out_dir)
    written_tables = replace_tables({name: typed(t, name) for name in TABLE_ORDER}, folder)
    rows = []
    for name in TABLE_ORDER:
        written = written_tables[name]
        if name == "person":
            text = F.rtrim("date_of_birth")
            unparsed = t.raw("person").select(
                F.count(F.when(text.isNotNull() & parse_month_first(text).isNull(), 1))
            ).scalar()
        else:
            unparsed = F.lit(0).cast("bigint")
        rows.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                t.raw(name).select(F.count(F.lit(1))).scalar().alias("rows_in"),
                written.select(F.count(F.lit(1))).scalar().alias("rows_out"),
                unparsed.alias("unparsed_dates"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def parse_birth_dates(spark: SparkSession, data) -> DataFrame:
    """Birth dates parsed from month-first text and printed back as ``MM/DD/YYYY``."""
    t = Tables.of(spark, data)
    parsed = t.raw("person").select("person_id", parse_month_first("date_of_birth").alias("date_of_birth"))
    return parsed.withColumn("printed", format_month_first("date_of_birth"))


PARSE_BIRTH_DATES_SQL = """
WITH p AS (SELECT person_id, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                             THEN CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE) END AS date_of_birth
           FROM person)
SELECT person_id, date_of_birth, strftime(date_of_birth, '%m/%d/%Y') AS printed FROM p
"""


def batch_id(t: Tables, table: str) -> str:
    """A stable id for loading ``table`` of this input as one batch."""
    return hashlib.sha1(f"{t.source}/{table}".encode("utf-8")).hexdigest()[:16]


def _load_batch(table: str, checked: DataFrame, columns: list[str], folder: str, bid: str) -> DataFrame:
    """Write the checked batch once, then append accepted and quarantined rows from it, side by side."""
    written = append_batch(checked.select(*columns, "accepted", "reasons"), f"{folder}/checked", bid)
    outputs = [
        (written.filter("accepted").select(*columns), f"{folder}/{table}"),
        (written.filter(~F.col("accepted")), f"{folder}/{table}_quarantine"),
    ]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda out: append_batch(out[0], out[1], bid), outputs))
    return written


def validated_load_admissions(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Check the admission batch: repeated key, priority domain, unknown patient, unknown hospital."""
    t = Tables.of(spark, data)
    folder = job_folder(spark, "validated_load_admissions", t, out_dir)
    columns = TABLES["admission"].column_names
    batch = t["admission"].select(*columns)
    flagged = duplicate_flag(batch, ["patient_id", "admission_date"], "_dup")
    flagged = presence_flag(flagged, ["patient_id"], t.raw("person"), ["person_id"], "_patient")
    flagged = presence_flag(flagged, ["hospital_name"], t["hospital"], ["hospital_name"], "_hospital")
    priority, hospital = F.col("priority"), F.col("hospital_name")
    checked = with_reasons(
        flagged,
        [
            ("duplicate_key", F.col("_dup")),
            ("bad_priority", priority.isNotNull() & ~priority.isin(*ADMISSION_PRIORITIES)),
            ("unknown_patient", ~F.col("_patient")),
            ("unknown_hospital", hospital.isNotNull() & ~F.col("_hospital")),
        ],
    )
    return _load_batch("admission", checked, columns, folder, batch_id(t, "admission"))


def validated_load_prescriptions(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Check the prescription batch: null date, repeated key, unknown patient, physician or drug."""
    t = Tables.of(spark, data)
    folder = job_folder(spark, "validated_load_prescriptions", t, out_dir)
    columns = TABLES["prescription"].column_names
    batch = t["prescription"].select(*columns)
    flagged = duplicate_flag(batch, ["physician_id", "patient_id", "drug_code"], "_dup")
    flagged = presence_flag(flagged, ["patient_id"], t.raw("patient"), ["patient_id"], "_patient")
    flagged = presence_flag(flagged, ["physician_id"], t.raw("physician"), ["physician_id"], "_physician")
    flagged = presence_flag(flagged, ["drug_code"], t["drug"], ["drug_code"], "_drug")
    checked = with_reasons(
        flagged,
        [
            ("null_date", F.col("prescription_date").isNull()),
            ("duplicate_key", F.col("_dup")),
            ("unknown_patient", ~F.col("_patient")),
            ("unknown_physician", ~F.col("_physician")),
            ("unknown_drug", ~F.col("_drug")),
        ],
    )
    return _load_batch("prescription", checked, columns, folder, batch_id(t, "prescription"))


def validated_load_medical_tests(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Check the test-record batch: null date, repeated key, unknown patient, text too long."""
    t = Tables.of(spark, data)
    folder = job_folder(spark, "validated_load_medical_tests", t, out_dir)
    columns = TABLES["medical_test"].column_names
    batch = t["medical_test"].select(*columns)
    flagged = duplicate_flag(batch, ["patient_id", "test_id"], "_dup")
    flagged = presence_flag(flagged, ["patient_id"], t.raw("patient"), ["patient_id"], "_patient")
    too_long = (F.char_length("test_name") > 60) | (F.char_length("results") > 500)
    checked = with_reasons(
        flagged,
        [
            ("null_date", F.col("test_date").isNull()),
            ("duplicate_key", F.col("_dup")),
            ("unknown_patient", ~F.col("_patient")),
            ("too_long", too_long),
        ],
    )
    return _load_batch("medical_test", checked, columns, folder, batch_id(t, "medical_test"))



VALIDATED_LOAD_ADMISSIONS_SQL = """
WITH b AS (SELECT patient_id, admission_date, rtrim(priority) AS priority, rtrim(hospital_name) AS hospital_name,
                  recorded_at FROM admission),
k AS (SELECT patient_id, admission_date, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT b.*, list_filter([
        CASE WHEN k.n > 1 THEN 'duplicate_key' END,
        CASE WHEN b.priority IS NOT NULL AND b.priority NOT IN ('immediate', 'urgent', 'standard', 'non-urgent')
             THEN 'bad_priority' END,
        CASE WHEN b.patient_id NOT IN (SELECT person_id FROM person) THEN 'unknown_patient' END,
        CASE WHEN b.hospital_name IS NOT NULL AND b.hospital_name NOT IN (SELECT rtrim(hospital_name) FROM hospital)
             THEN 'unknown_hospital' END], lambda x: x IS NOT NULL) AS reasons
      FROM b JOIN k USING (patient_id, admission_date))
SELECT patient_id, admission_date, priority, hospital_name, recorded_at, len(reasons) = 0 AS accepted, reasons FROM r
"""

VALIDATED_LOAD_PRESCRIPTIONS_SQL = """
WITH b AS (SELECT physician_id, patient_id, rtrim(drug_code) AS drug_code, prescription_date, rtrim(drug_label) AS drug_label,
                  rtrim(dosage) AS dosage, recorded_at FROM prescription),
k AS (SELECT physician_id, patient_id, drug_code, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT b.*, list_filter([
        CASE WHEN b.prescription_date IS NULL THEN 'null_date' END,
        CASE WHEN k.n > 1 THEN 'duplicate_key' END,
        CASE WHEN b.patient_id NOT IN (SELECT patient_id FROM patient) THEN 'unknown_patient' END,
        CASE WHEN b.physician_id NOT IN (SELECT physician_id FROM physician) THEN 'unknown_physician' END,
        CASE WHEN b.drug_code NOT IN (SELECT rtrim(drug_code) FROM drug) THEN 'unknown_drug' END],
        lambda x: x IS NOT NULL) AS reasons
      FROM b JOIN k USING (physician_id, patient_id, drug_code))
SELECT physician_id, patient_id, drug_code, prescription_date, drug_label, dosage, recorded_at,
       len(reasons) = 0 AS accepted, reasons FROM r
"""

VALIDATED_LOAD_MEDICAL_TESTS_SQL = """
WITH b AS (SELECT patient_id, test_id, rtrim(test_name) AS test_name, fee, test_date, rtrim(results) AS results
           FROM medical_test),
k AS (SELECT patient_id, test_id, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT b.*, list_filter([
        CASE WHEN b.test_date IS NULL THEN 'null_date' END,
        CASE WHEN k.n > 1 THEN 'duplicate_key' END,
        CASE WHEN b.patient_id NOT IN (SELECT patient_id FROM patient) THEN 'unknown_patient' END,
        CASE WHEN coalesce(length(b.test_name) > 60, false) OR coalesce(length(b.results) > 500, false)
             THEN 'too_long' END], lambda x: x IS NOT NULL) AS reasons
      FROM b JOIN k USING (patient_id, test_id))
SELECT patient_id, test_id, test_name, fee, test_date, results, len(reasons) = 0 AS accepted, reasons FROM r
"""


def _phone_rules() -> list[tuple[str, Column]]:
    """Rules for the phone entries of a person, who is rejected for any entry that breaks one."""
    numbers = F.array_compact(F.col("phones")["phone_number"])
    types = DOMAINS[("person", "phone_type")]
    return [
        ("null_phone_number", F.exists("phones", lambda e: e["phone_number"].isNull())),
        ("duplicate_phone_number", F.size(F.array_distinct(numbers)) < F.size(numbers)),
        ("bad_phone_type", F.exists("phones", lambda e: e["phone_type"].isNotNull() & ~e["phone_type"].isin(*types))),
    ]


def _too_long(table: str) -> Column:
    """True when a text of the row, or of its phone entries, is beyond its declared length."""
    spec = TABLES[table]
    found = [F.char_length(c.name) > c.length for c in spec.columns if c.length]
    for name, length in spec.entry_lengths.items():
        found.append(F.array_max(F.transform(F.col("phones")[name], lambda text: F.char_length(text))) > length)
    return reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for f in found], F.lit(False))


def spec_rules(t: Tables, table: str, batch: DataFrame, loaded: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Flag a batch of ``table`` by every rule its spec declares; return it with named rules.

    Rules, in order: ``null_<column>`` for each required or key column,
    ``duplicate_key`` for a key that the batch repeats, ``existing_key`` for
    one that ``loaded`` has, ``bad_<column>`` for each value domain (and a
    birth date that is no date), ``unknown_<parent>`` for each foreign key (a
    key with a null part passes), the rules for phone entries, and
    ``too_long`` for text beyond its declared length.
    """
    spec = TABLES[table]
    key = list(spec.key)
    rules: list[tuple[str, Column]] = [
        (f"null_{c.name}", F.col(c.name).isNull()) for c in spec.columns if c.required or c.name in key
    ]
    flagged = presence_flag(duplicate_flag(batch, key, "_dup"), key, loaded, key, "_loaded")
    rules += [("duplicate_key", F.col("_dup")), ("existing_key", F.col("_loaded"))]
    for (dt, column), allowed in DOMAINS.items():
        if dt == table and column in batch.columns:
            rules.append((f"bad_{column}", F.col(column).isNotNull() & ~F.col(column).isin(*allowed)))
    if table == "person":
        rules.append(
            ("bad_date_of_birth", F.col("date_of_birth").isNotNull() & parse_month_first("date_of_birth").isNull())
        )
        rules += _phone_rules()
    for i, fk in enumerate(FOREIGN_KEYS):
        if fk.child != table:
            continue
        flag = f"_fk{i}"
        flagged = presence_flag(flagged, list(fk.child_columns), t[fk.parent], list(fk.parent_columns), flag)
        present = F.lit(True)
        for c in fk.child_columns:
            present = present & F.col(c).isNotNull()
        rules.append((f"unknown_{fk.parent}", present & ~F.col(flag)))
    rules.append(("too_long", _too_long(table)))
    return flagged, rules


def validated_load(
    spark: SparkSession,
    data,
    table: str,
    out_dir: str | None = None,
    batch: DataFrame | None = None,
    name: str | None = None,
) -> DataFrame:
    """Check one batch of ``table`` against its spec and the rows loaded before, then load it.

    The batch is the whole stored table, or ``batch`` under its ``name``.
    Accepted rows are added to the loaded table and rejected rows, with every
    reason, to its quarantine table; see ``spec_rules``.  Loading a batch
    again replaces what it added.
    """
    t = Tables.of(spark, data)
    if (batch is None) != (name is None):
        raise ValueError("a batch needs a name, so that loading it again replaces it")
    folder = job_folder(spark, f"validated_load_{table}", t, out_dir)
    columns = TABLES[table].column_names
    rows = (t[table] if batch is None else trim_text(batch)).select(*columns)
    bid = name or batch_id(t, table)
    stored = StructType([*rows.schema.fields]).add("batch_id", "string")
    loaded = read_or_empty(spark, f"{folder}/{table}", stored).filter(F.col("batch_id") != bid)
    flagged, rules = spec_rules(t, table, rows, loaded)
    return _load_batch(table, with_reasons(flagged, rules), columns, folder, bid)


def validated_load_persons(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Validate and load people with their phone entries: key, birth date, phone numbers and types, lengths."""
    return validated_load(spark, data, "person", out_dir)


VALIDATED_LOAD_PERSONS_SQL = """
WITH b AS (SELECT person_id, rtrim(first_name) AS first_name, rtrim(last_name) AS last_name, rtrim(gender) AS gender,
                  rtrim(date_of_birth) AS date_of_birth, rtrim(street) AS street, rtrim(city) AS city,
                  rtrim(province) AS province, rtrim(postal_code) AS postal_code, phones FROM person),
k AS (SELECT person_id, count(*) AS n FROM b GROUP BY ALL),
e AS (SELECT person_id, rtrim(u.phone_number) AS number, rtrim(u.phone_type) AS type
      FROM (SELECT person_id, unnest(phones) AS u FROM person)),
p AS (SELECT person_id, bool_or(number IS NULL) AS no_number, count(number) > count(DISTINCT number) AS repeated,
             bool_or(coalesce(type NOT IN ('home', 'work', 'mobile'), false)) AS bad_type,
             bool_or(coalesce(length(number) > 15, false) OR coalesce(length(type) > 10, false)) AS long_entry
      FROM e GROUP BY person_id),
r AS (SELECT b.person_id, list_filter([
        CASE WHEN b.person_id IS NULL THEN 'null_person_id' END,
        CASE WHEN k.n > 1 THEN 'duplicate_key' END,
        CASE WHEN b.date_of_birth IS NOT NULL AND (NOT regexp_full_match(b.date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  OR try_strptime(b.date_of_birth, '%m/%d/%Y') IS NULL) THEN 'bad_date_of_birth' END,
        CASE WHEN p.no_number THEN 'null_phone_number' END,
        CASE WHEN p.repeated THEN 'duplicate_phone_number' END,
        CASE WHEN p.bad_type THEN 'bad_phone_type' END,
        CASE WHEN coalesce(length(b.first_name) > 60, false) OR coalesce(length(b.last_name) > 60, false)
               OR coalesce(length(b.gender) > 60, false) OR coalesce(length(b.street) > 50, false)
               OR coalesce(length(b.city) > 25, false) OR coalesce(length(b.province) > 20, false)
               OR coalesce(length(b.postal_code) > 6, false) OR coalesce(p.long_entry, false)
             THEN 'too_long' END], lambda x: x IS NOT NULL) AS reasons
      FROM b LEFT JOIN k USING (person_id) LEFT JOIN p USING (person_id))
SELECT person_id, len(reasons) = 0 AS accepted, reasons FROM r
"""


def validated_load_diagnoses(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Validate and load the diagnosis table by its spec: date, key, prognosis, patient, physician, lengths."""
    return validated_load(spark, data, "diagnosis", out_dir)


VALIDATED_LOAD_DIAGNOSES_SQL = """
WITH b AS (SELECT patient_id, physician_id, rtrim(disease) AS disease, diagnosis_date, rtrim(prognosis) AS prognosis
           FROM diagnosis),
k AS (SELECT patient_id, physician_id, count(*) AS n FROM b GROUP BY ALL),
r AS (SELECT b.*, list_filter([
        CASE WHEN b.patient_id IS NULL THEN 'null_patient_id' END,
        CASE WHEN b.physician_id IS NULL THEN 'null_physician_id' END,
        CASE WHEN b.diagnosis_date IS NULL THEN 'null_diagnosis_date' END,
        CASE WHEN k.n > 1 THEN 'duplicate_key' END,
        CASE WHEN b.prognosis IS NOT NULL AND b.prognosis NOT IN ('excellent', 'good', 'fair', 'poor', 'very poor')
             THEN 'bad_prognosis' END,
        CASE WHEN b.patient_id NOT IN (SELECT patient_id FROM patient) THEN 'unknown_patient' END,
        CASE WHEN b.physician_id NOT IN (SELECT physician_id FROM physician) THEN 'unknown_physician' END,
        CASE WHEN coalesce(length(b.disease) > 200, false) OR coalesce(length(b.prognosis) > 60, false)
             THEN 'too_long' END], lambda x: x IS NOT NULL) AS reasons
      FROM b LEFT JOIN k USING (patient_id, physician_id))
SELECT patient_id, physician_id, disease, diagnosis_date, prognosis, len(reasons) = 0 AS accepted, reasons FROM r
"""
