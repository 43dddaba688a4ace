"""Loads in which the fate of one row decides that of others.

* ``validated_load_people`` splits a nested person row into a person, an
  address and phone records; a rejected person takes its records along.
* ``load_consistent_database`` loads every table, parents first, so that a
  rejected row also keeps out all that depends on it, to any depth.
* ``load_prescription_batches`` loads a feed year by year, each batch checked
  against the keys that earlier ones brought in.

The last two write every table once, parted by outcome: the folder
``accepted=true`` is the loaded table and ``accepted=false`` its quarantine.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from wardline.functions.expressions import parse_month_first
from wardline.operators.validation import broken_rules, duplicate_flag, presence_flag, with_reasons
from wardline.plans.loading import batch_id, spec_rules
from wardline.sources.schema import DOMAINS, FOREIGN_KEYS, TABLE_ORDER, TABLES
from wardline.sources.store import append_batch, job_folder, read_or_empty
from wardline.sources.tables import Tables, trim_text

# The tables that one person row fills, and what each takes from it beside the id.
PEOPLE_TABLES = {
    "person": ["first_name", "last_name", "gender", "date_of_birth"],
    "address": ["street", "city", "province", "postal_code"],
    "phone": ["phone_number", "phone_type"],
}


def people_records(t: Tables) -> DataFrame:
    """One row per person, address and phone record, with the columns of all three, ``accepted`` and ``reasons``.

    All that decides about a record stands in its person's row, so nothing is
    shuffled.  ``date_of_birth`` is parsed.
    """
    spec = TABLES["person"]

    def too_long(record: str) -> Column:
        long = [F.char_length(c) > spec.column(c).length for c in PEOPLE_TABLES[record] if spec.column(c).length]
        return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in long])

    def record(kind: str, reasons: Column, number: Column = F.lit(None), phone_type: Column = F.lit(None)) -> Column:
        return F.struct(
            F.lit(kind).alias("record"),
            number.cast("string").alias("phone_number"),
            phone_type.cast("string").alias("phone_type"),
            reasons.alias("reasons"),
        )

    born = parse_month_first("date_of_birth")
    people = trim_text(t.raw("person").withColumns({"born": born, "bad_date": F.col("date_of_birth").isNotNull() & born.isNull()}))
    people = people.withColumn("reasons", broken_rules([("bad_date", F.col("bad_date")), ("too_long", too_long("person"))]))
    refused = ("unknown_person", F.size("reasons") > 0)

    def phone(entry: Column) -> Column:
        number, kind = entry["phone_number"], entry["phone_type"]
        same = F.filter("phones", lambda other: other["phone_number"] == number)
        long = [F.coalesce(F.char_length(entry[c]) > n, F.lit(False)) for c, n in spec.entry_lengths.items()]
        rules = [
            ("null_key", number.isNull()),
            ("duplicate_key", F.size(same) > 1),
            ("bad_type", kind.isNotNull() & ~kind.isin(*DOMAINS[("person", "phone_type")])),
            ("too_long", reduce(lambda a, b: a | b, long)),
            refused,
        ]
        return record("phone", broken_rules(rules), number, kind)

    own = F.array(record("person", F.col("reasons")), record("address", broken_rules([("too_long", too_long("address")), refused])))
    phones = F.coalesce(F.transform("phones", phone), F.array().cast(f"array<{_RECORD}>"))
    columns = [c for c in (*PEOPLE_TABLES["person"], *PEOPLE_TABLES["address"]) if c != "date_of_birth"]
    records = people.select("person_id", *columns, F.col("born").alias("date_of_birth"), F.inline(F.concat(own, phones)))
    return records.withColumn("accepted", F.size("reasons") == 0)


_RECORD = "struct<record:string,phone_number:string,phone_type:string,reasons:array<string>>"


def validated_load_people(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Load people, their addresses and their phone numbers into three tables; quarantine what breaks a rule.

    One row per record with all its reasons.  The stored table is one batch,
    which a rerun replaces in all four tables.
    """
    t = Tables.of(spark, data)
    folder, bid = job_folder(spark, "validated_load_people", t, out_dir), batch_id(t, "people")
    records = people_records(t)
    outputs = {
        name: records.filter((F.col("record") == name) & F.col("accepted")).select("person_id", *columns)
        for name, columns in PEOPLE_TABLES.items()
    }
    outputs["quarantine"] = records.filter(~F.col("accepted")).drop("accepted")
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(lambda name: append_batch(outputs[name], f"{folder}/{name}", bid), outputs))
    return records.select("person_id", "record", "phone_number", "phone_type", "accepted", "reasons")


VALIDATED_LOAD_PEOPLE_SQL = """
WITH p AS (SELECT person_id, phones, list_filter([
             CASE WHEN date_of_birth IS NOT NULL AND (NOT regexp_full_match(date_of_birth, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                       OR try_strptime(date_of_birth, '%m/%d/%Y') IS NULL) THEN 'bad_date' END,
             CASE WHEN greatest(length(rtrim(first_name)), length(rtrim(last_name)), length(rtrim(gender))) > 60
                  THEN 'too_long' END], lambda x: x IS NOT NULL) AS reasons,
             coalesce(length(rtrim(street)) > 50, false) OR coalesce(length(rtrim(city)) > 25, false)
             OR coalesce(length(rtrim(province)) > 20, false) OR coalesce(length(rtrim(postal_code)) > 6, false) AS long_address
           FROM person),
e AS (SELECT person_id, reasons, rtrim(u.phone_number) AS number, rtrim(u.phone_type) AS type
      FROM (SELECT person_id, reasons, unnest(phones) AS u FROM p)),
r AS (SELECT person_id, 'person' AS record, NULL AS phone_number, NULL AS phone_type, reasons FROM p
      UNION ALL
      SELECT person_id, 'address', NULL, NULL, list_filter([CASE WHEN long_address THEN 'too_long' END,
             CASE WHEN len(reasons) > 0 THEN 'unknown_person' END], lambda x: x IS NOT NULL) FROM p
      UNION ALL
      SELECT person_id, 'phone', number, type, list_filter([
             CASE WHEN number IS NULL THEN 'null_key' END,
             CASE WHEN number IS NOT NULL AND count(*) OVER (PARTITION BY person_id, number) > 1 THEN 'duplicate_key' END,
             CASE WHEN type NOT IN ('home', 'work', 'mobile') THEN 'bad_type' END,
             CASE WHEN length(number) > 15 OR length(type) > 10 THEN 'too_long' END,
             CASE WHEN len(reasons) > 0 THEN 'unknown_person' END], lambda x: x IS NOT NULL) FROM e)
SELECT person_id, record, phone_number, phone_type, len(reasons) = 0 AS accepted, reasons FROM r
"""


def _store(checked: DataFrame, path: str) -> DataFrame:
    """Write checked rows parted by ``accepted``, replacing earlier ones, and read them back."""
    checked.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return read_or_empty(checked.sparkSession, path, checked.schema)


def load_consistent_database(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Load all tables under every declared rule, rejection passing down from parents to children.

    A row fails if it breaks a rule of its own, and is an orphan if it breaks
    none but refers to a row that was not accepted.  Tables are loaded as soon
    as all their parents are, those of one level side by side.  One row per
    table with its rows in, failed, orphan and accepted.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "load_consistent_database", t, out_dir)
    stored: dict[str, DataFrame] = {}
    parents: dict[str, DataFrame] = {}

    def load(name: str) -> dict[str, DataFrame]:
        if name == "person":
            records = people_records(t)
            rows = {
                kind: records.filter(F.col("record") == kind).select("person_id", *columns, "reasons", "accepted")
                for kind, columns in PEOPLE_TABLES.items()
            }
        else:
            columns = TABLES[name].column_names
            batch = t[name].select(*columns)
            flagged, rules = spec_rules(parents, name, batch, batch.limit(0))
            rows = {name: with_reasons(flagged, rules).select(*columns, "reasons", "accepted")}
        return {kind: _store(checked, f"{folder}/{kind}") for kind, checked in rows.items()}

    waiting = list(TABLE_ORDER)
    with ThreadPoolExecutor(max_workers=4) as pool:
        while waiting:
            ready = [n for n in waiting if all(fk.parent in parents for fk in FOREIGN_KEYS if fk.child == n)]
            for tables in pool.map(load, ready):
                stored |= tables
            parents |= {n: stored[n].filter("accepted") for n in ready}
            waiting = [n for n in waiting if n not in ready]

    failed = F.exists("reasons", lambda reason: ~reason.startswith("unknown_"))
    counts = [
        rows.select(
            F.lit(name).alias("table_name"),
            F.when(F.col("accepted"), "accepted").when(failed, "failed").otherwise("orphan").alias("outcome"),
        )
        for name, rows in stored.items()
    ]
    found = reduce(DataFrame.unionByName, counts).groupBy("table_name", "outcome").agg(F.count("*").alias("rows"))
    names = spark.createDataFrame([(name,) for name in stored], "table_name string")
    rows_of = lambda outcome: F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("rows"))), F.lit(0))
    return names.join(found, "table_name", "left").groupBy("table_name").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_in"),
        rows_of("failed").alias("failed_rows"),
        rows_of("orphan").alias("orphan_rows"),
        rows_of("accepted").alias("accepted_rows"),
    )


LOAD_CONSISTENT_DATABASE_SQL = f"""
WITH people AS ({VALIDATED_LOAD_PEOPLE_SQL}),
people_rows AS (SELECT record AS name, CASE WHEN accepted THEN 'accepted' WHEN reasons = ['unknown_person'] THEN 'orphan' ELSE 'failed' END AS outcome,
                       person_id FROM people),
pe AS (SELECT person_id FROM people_rows WHERE name = 'person' AND outcome = 'accepted'),
ho AS (SELECT rtrim(hospital_name) AS h, hospital_name IS NULL OR main_department IS NULL OR count(*) OVER (PARTITION BY rtrim(hospital_name)) > 1
              OR length(rtrim(hospital_name)) > 100 OR coalesce(length(rtrim(street)) > 50, false) OR coalesce(length(rtrim(city)) > 60, false)
              OR length(rtrim(main_department)) > 60 AS bad, false AS lost FROM hospital),
dr AS (SELECT rtrim(drug_code) AS c, drug_code IS NULL OR count(*) OVER (PARTITION BY rtrim(drug_code)) > 1 OR length(rtrim(drug_code)) > 20
              OR coalesce(length(rtrim(drug_name)) > 100, false) OR coalesce(length(rtrim(category)) > 50, false) AS bad, false AS lost FROM drug),
de AS (SELECT rtrim(department_name) AS d, rtrim(hospital_name) AS h,
              department_name IS NULL OR hospital_name IS NULL OR count(*) OVER (PARTITION BY rtrim(department_name), rtrim(hospital_name)) > 1
              OR length(rtrim(department_name)) > 60 OR length(rtrim(hospital_name)) > 100 OR coalesce(length(rtrim(services)) > 100, false) AS bad,
              NOT EXISTS (FROM ho WHERE ho.h = rtrim(department.hospital_name) AND NOT bad) AS lost FROM department),
places AS (SELECT d, h FROM de WHERE NOT bad AND NOT lost),
ph AS (SELECT physician_id AS p, count(*) OVER (PARTITION BY physician_id) > 1 OR department_name IS NULL OR hospital_name IS NULL
              OR coalesce(length(rtrim(specialty)) > 100, false) OR length(rtrim(department_name)) > 60 OR length(rtrim(hospital_name)) > 100 AS bad,
              physician_id NOT IN (FROM pe) OR (rtrim(department_name), rtrim(hospital_name)) NOT IN (SELECT (d, h) FROM places) AS lost FROM physician),
nu AS (SELECT nurse_id AS n, count(*) OVER (PARTITION BY nurse_id) > 1 OR department_name IS NULL OR hospital_name IS NULL
              OR length(rtrim(department_name)) > 60 OR length(rtrim(hospital_name)) > 100 AS bad,
              nurse_id NOT IN (FROM pe) OR (rtrim(department_name), rtrim(hospital_name)) NOT IN (SELECT (d, h) FROM places) AS lost FROM nurse),
nurses AS (SELECT n FROM nu WHERE NOT bad AND NOT lost),
na AS (SELECT count(*) OVER (PARTITION BY nurse_id, rtrim(department_name), rtrim(hospital_name)) > 1
              OR length(rtrim(department_name)) > 60 OR length(rtrim(hospital_name)) > 100 AS bad,
              nurse_id NOT IN (FROM nurses) OR (rtrim(department_name), rtrim(hospital_name)) NOT IN (SELECT (d, h) FROM places) AS lost
       FROM nurse_assignment),
pa AS (SELECT patient_id AS p, count(*) OVER (PARTITION BY patient_id) > 1
              OR coalesce(rtrim(insurance_type) NOT IN ('public', 'private', 'self-funded'), true) AS bad,
              patient_id NOT IN (FROM pe) OR coalesce(nurse_id NOT IN (FROM nurses), false) AS lost FROM patient),
patients AS (SELECT p FROM pa WHERE NOT bad AND NOT lost),
physicians AS (SELECT p FROM ph WHERE NOT bad AND NOT lost),
ad AS (SELECT count(*) OVER (PARTITION BY patient_id, admission_date) > 1 OR coalesce(length(rtrim(hospital_name)) > 100, false)
              OR coalesce(rtrim(priority) NOT IN ('immediate', 'urgent', 'standard', 'non-urgent'), false) AS bad,
              patient_id NOT IN (FROM pe) OR coalesce(rtrim(hospital_name) NOT IN (SELECT h FROM ho WHERE NOT bad), false) AS lost FROM admission),
di AS (SELECT count(*) OVER (PARTITION BY patient_id, physician_id) > 1 OR diagnosis_date IS NULL OR coalesce(length(rtrim(disease)) > 200, false)
              OR coalesce(rtrim(prognosis) NOT IN ('excellent', 'good', 'fair', 'poor', 'very poor'), false) AS bad,
              patient_id NOT IN (FROM patients) OR physician_id NOT IN (FROM physicians) AS lost FROM diagnosis),
mt AS (SELECT count(*) OVER (PARTITION BY patient_id, test_id) > 1 OR test_date IS NULL OR coalesce(length(rtrim(test_name)) > 60, false)
              OR coalesce(length(rtrim(results)) > 500, false) AS bad, patient_id NOT IN (FROM patients) AS lost FROM medical_test),
pr AS (SELECT count(*) OVER (PARTITION BY physician_id, patient_id, rtrim(drug_code)) > 1 OR prescription_date IS NULL
              OR length(rtrim(drug_code)) > 20 OR coalesce(length(rtrim(drug_label)) > 100, false) OR coalesce(length(rtrim(dosage)) > 100, false) AS bad,
              patient_id NOT IN (FROM patients) OR physician_id NOT IN (FROM physicians)
              OR rtrim(drug_code) NOT IN (SELECT c FROM dr WHERE NOT bad) AS lost FROM prescription),
own AS ({" UNION ALL ".join(f"SELECT '{name}' AS name, bad, lost FROM {rows}" for name, rows in (
    ("hospital", "ho"), ("drug", "dr"), ("department", "de"), ("physician", "ph"), ("nurse", "nu"), ("nurse_assignment", "na"),
    ("patient", "pa"), ("admission", "ad"), ("diagnosis", "di"), ("medical_test", "mt"), ("prescription", "pr")))}),
every AS (SELECT name, outcome FROM people_rows
          UNION ALL SELECT name, CASE WHEN bad THEN 'failed' WHEN lost THEN 'orphan' ELSE 'accepted' END FROM own)
SELECT name AS table_name, count(*) AS rows_in, count_if(outcome = 'failed') AS failed_rows,
       count_if(outcome = 'orphan') AS orphan_rows, count_if(outcome = 'accepted') AS accepted_rows FROM every GROUP BY name
"""


PRESCRIPTION_KEY = TABLES["prescription"].key


def load_prescription_batch(t: Tables, folder: str, year: int, earlier: list[int]) -> None:
    """Load the prescriptions recorded in ``year`` (UTC) into the table at ``folder``.

    Keys are checked against the batches of the ``earlier`` years alone, so
    loading a batch again, even after later ones, stores the same rows.
    """
    first, last = (F.lit(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc)) for y in (year, year + 1))
    recorded, columns = F.col("recorded_at"), TABLES["prescription"].column_names
    batch = t.clean("prescription", where=(recorded >= first) & (recorded < last)).select(*columns)
    loaded = _prescription_loads(t.spark, folder, batch).filter(F.col("batch").isin(earlier) & F.col("accepted"))
    key = list(PRESCRIPTION_KEY)
    flagged = presence_flag(duplicate_flag(batch, key, "_dup"), key, loaded, key, "_loaded")
    rules = [("null_date", F.col("prescription_date").isNull()), ("duplicate_key", F.col("_dup")), ("existing_key", F.col("_loaded"))]
    for parent, column in (("patient", "patient_id"), ("physician", "physician_id"), ("drug", "drug_code")):
        flagged = presence_flag(flagged, [column], t[parent], [column], f"_{parent}")
        rules.append((f"unknown_{parent}", ~F.col(f"_{parent}")))
    checked = with_reasons(flagged, rules).select(*columns, "reasons", "accepted")
    checked.write.mode("overwrite").partitionBy("accepted").parquet(f"{folder}/batch={year}")


def _prescription_loads(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    schema = StructType([*batch.schema.fields]).add("reasons", ArrayType(StringType())).add("batch", "integer").add("accepted", "boolean")
    return read_or_empty(spark, folder, schema)


def load_prescription_batches(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Load the prescription feed one calendar year of ``recorded_at`` after the other into one growing table.

    A key that an earlier batch brought in is refused; one that was rejected
    there can still enter.  One row per feed row with its batch and all reasons.
    """
    t = Tables.of(spark, data)
    folder = f"{job_folder(spark, 'load_prescription_batches', t, out_dir)}/prescription"
    years = sorted(r[0] for r in t.raw("prescription").select(F.year("recorded_at")).distinct().collect())
    for n, year in enumerate(years):
        load_prescription_batch(t, folder, year, years[:n])
    columns = TABLES["prescription"].column_names
    loads = _prescription_loads(spark, folder, t["prescription"].select(*columns)).filter(F.col("batch").isin(years))
    return loads.select("batch", *columns, "accepted", "reasons")


LOAD_PRESCRIPTION_BATCHES_SQL = """
WITH b AS (SELECT CAST(year(recorded_at AT TIME ZONE 'UTC') AS INT) AS batch, physician_id, patient_id, rtrim(drug_code) AS drug_code,
                  prescription_date, rtrim(drug_label) AS drug_label, rtrim(dosage) AS dosage, recorded_at FROM prescription),
c AS (SELECT *, count(*) OVER (PARTITION BY batch, physician_id, patient_id, drug_code) > 1 AS dup,
             patient_id NOT IN (SELECT patient_id FROM patient) AS no_patient,
             physician_id NOT IN (SELECT physician_id FROM physician) AS no_physician,
             drug_code NOT IN (SELECT rtrim(drug_code) FROM drug) AS no_drug FROM b),
-- a key is accepted once: in the first batch where nothing else speaks against it
f AS (SELECT physician_id, patient_id, drug_code, min(batch) AS entered FROM c
      WHERE NOT (dup OR no_patient OR no_physician OR no_drug) AND prescription_date IS NOT NULL GROUP BY ALL),
r AS (SELECT c.*, list_filter([
        CASE WHEN prescription_date IS NULL THEN 'null_date' END,
        CASE WHEN dup THEN 'duplicate_key' END,
        CASE WHEN entered < batch THEN 'existing_key' END,
        CASE WHEN no_patient THEN 'unknown_patient' END,
        CASE WHEN no_physician THEN 'unknown_physician' END,
        CASE WHEN no_drug THEN 'unknown_drug' END], lambda x: x IS NOT NULL) AS reasons
      FROM c LEFT JOIN f USING (physician_id, patient_id, drug_code))
SELECT batch, physician_id, patient_id, drug_code, prescription_date, drug_label, dosage, recorded_at,
       len(reasons) = 0 AS accepted, reasons FROM r
"""
