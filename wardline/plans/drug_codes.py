"""Prescriptions whose drug code is in no catalogue, and the code that they should have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.store import job_folder, replace_table
from wardline.sources.tables import Tables


def _plain(column: str) -> Column:
    """Text without outer blanks and in lower case; null where nothing is left."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def repaired_codes(prescription: DataFrame, drug: DataFrame) -> DataFrame:
    """``(drug_code, drug_label, new_code, rule, prescriptions)`` for each pair whose code ``drug`` lacks.

    The drug is the one whose code differs in case only, else the one with the
    written name, else the one whose name begins with the written word.  Where
    the first of these that finds any drug finds several, the code stays.
    """
    drug = drug.select(F.rtrim("drug_code").alias("code"), _plain("drug_name").alias("name"))
    pairs = prescription.groupBy("drug_code", "drug_label").agg(F.count("*").alias("prescriptions"))
    pairs = pairs.withColumn("code", F.rtrim("drug_code")).join(drug.select("code"), "code", "left_anti")
    label = _plain("drug_label")
    pairs = pairs.withColumns({"by_code": F.lower("code"), "by_name": label, "by_word": label}).drop("code")
    texts = {"code": F.lower("code"), "name": F.col("name"), "word": F.substring_index("name", " ", 1)}
    for rule, text in texts.items():
        found = drug.select(text.alias(f"by_{rule}"), "code").groupBy(f"by_{rule}")
        found = found.agg(F.min("code").alias("least"), F.max("code").alias("most"))
        only = F.struct(F.when(F.col("least") == F.col("most"), F.col("least")).alias("new_code"), F.lit(rule).alias("rule"))
        pairs = pairs.join(found.select(f"by_{rule}", only.alias(rule)), f"by_{rule}", "left")
    pairs = pairs.withColumn("first", F.coalesce(*texts))
    rule = F.when(F.col("first.new_code").isNotNull(), F.col("first.rule"))
    return pairs.select("drug_code", "drug_label", "first.new_code", rule.alias("rule"), "prescriptions")


def repair_drug_codes(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Each unknown code with its repair; writes the prescription table with repaired codes, every row kept.

    The repairs are stored first, so Spark sees from their size that the
    prescriptions can be rewritten without a shuffle.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "repair_drug_codes", t, out_dir)
    prescription = t.raw("prescription")
    repairs = replace_table(repaired_codes(prescription, t.raw("drug")), f"{folder}/repairs")
    known = repairs.filter("new_code IS NOT NULL").select(F.col("drug_code").alias("old"), F.col("drug_label").alias("label"), "new_code")
    fits = (F.col("drug_code") == F.col("old")) & F.col("drug_label").eqNullSafe(F.col("label"))
    code = F.coalesce("new_code", "drug_code").alias("drug_code")
    columns = [code if c == "drug_code" else F.col(c) for c in prescription.columns]
    replace_table(prescription.join(known, fits, "left").select(*columns), f"{folder}/prescription")
    return repairs


REPAIR_DRUG_CODES_SQL = """
WITH d AS (SELECT rtrim(drug_code) AS code, nullif(lower(trim(drug_name, ' ')), '') AS name FROM drug),
p AS (SELECT drug_code, drug_label, count(*) AS prescriptions, nullif(lower(trim(drug_label, ' ')), '') AS label FROM prescription
      WHERE rtrim(drug_code) NOT IN (SELECT code FROM d) GROUP BY ALL),
f AS (SELECT p.*, 1 AS n, code FROM p JOIN d ON lower(rtrim(drug_code)) = lower(code)
      UNION ALL SELECT p.*, 2, code FROM p JOIN d ON label = name
      UNION ALL SELECT p.*, 3, code FROM p JOIN d ON label = split_part(name, ' ', 1)),
g AS (SELECT drug_code, drug_label, n, min(code) AS code, count(DISTINCT code) AS codes FROM f GROUP BY ALL),
r AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY drug_code, drug_label ORDER BY n) = 1)
SELECT p.drug_code, p.drug_label, CASE WHEN codes = 1 THEN code END AS new_code,
       CASE WHEN codes = 1 THEN ['code', 'name', 'word'][n] END AS rule, prescriptions
FROM p LEFT JOIN r ON p.drug_code = r.drug_code AND p.drug_label IS NOT DISTINCT FROM r.drug_label
"""
