"""One standard name for every spelling of a disease.

Spellings differ in case and outer blanks, and some lost characters on the way:
each stands as U+FFFD, one for one.  A damaged name is repaired where exactly
one undamaged name fits it.  Fitting names are found through an index: a
damaged name's longest sound piece, its place and the name's length make a key
that every name that fits must share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.merge import winner
from wardline.sources.store import job_folder, replace_table
from wardline.sources.tables import Tables

LOST = "�"


def repaired_names(names: DataFrame) -> DataFrame:
    """``(name, repaired)`` for each damaged name of ``names(name)`` that exactly one undamaged name fits."""
    damaged = names.filter(F.contains("name", F.lit(LOST)))
    pieces = F.split("name", LOST)
    longest = F.array_max(F.transform(pieces, lambda p: F.struct(F.char_length(p).alias("size"), p.alias("piece"))))
    damaged = damaged.select(F.col("name").alias("damaged"), F.char_length("name").alias("length"), longest.alias("l"))
    damaged = damaged.select("damaged", "length", "l.*", F.expr("locate(l.piece, damaged)").alias("place"))
    shapes = damaged.select("length", "place", "size").distinct()
    sound = names.filter(~F.contains("name", F.lit(LOST))).withColumn("length", F.char_length("name"))
    filed = sound.join(shapes, "length").withColumn("piece", F.expr("substring(name, place, size)"))
    pattern = F.replace(F.regexp_replace("damaged", r"([%_\\])", r"\\$1"), F.lit(LOST), F.lit("_"))
    found = damaged.join(filed, ["length", "place", "size", "piece"]).filter(F.like("name", pattern))
    found = found.groupBy("damaged").agg(F.min("name").alias("repaired"), F.max("name").alias("other"))
    return found.filter("repaired = other").select(F.col("damaged").alias("name"), "repaired")


def disease_names(diagnosis: DataFrame) -> DataFrame:
    """``(disease, standard_name, diagnoses)`` for every distinct text of ``diagnosis.disease``.

    Texts that are equal without outer blanks and in lower case are one name;
    its standard is the text that most rows use, ties to the smallest.
    """
    spelled = F.trim("disease")
    texts = diagnosis.filter("disease IS NOT NULL").groupBy("disease").agg(F.count("*").alias("diagnoses"))
    texts = texts.withColumns({"text": spelled, "name": F.lower(spelled)})
    used = texts.groupBy("name", "text").agg(F.sum("diagnoses").alias("rows"))
    standards = winner(used, ["name"], [-F.col("rows"), F.col("text")]).select("name", F.col("text").alias("standard"))
    repaired = repaired_names(standards.select("name"))
    of = standards.join(repaired, "name", "left").select("name", F.coalesce("repaired", "name").alias("taken"))
    of = of.join(standards.withColumnRenamed("name", "taken"), "taken")
    return texts.join(of, "name").select("disease", F.col("standard").alias("standard_name"), "diagnoses")


def standard_disease_names(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Standard name of every disease text; writes the diagnosis table with these names, every row kept.

    The names are stored first: they are few, so Spark sees from their size
    that the diagnoses can be rewritten without a shuffle, however common one
    disease is.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "standard_disease_names", t, out_dir)
    diagnosis = t.raw("diagnosis")
    names = replace_table(disease_names(diagnosis), f"{folder}/names")
    renamed = diagnosis.join(names.select("disease", "standard_name"), "disease", "left")
    columns = [F.col("standard_name").alias("disease") if c == "disease" else F.col(c) for c in diagnosis.columns]
    replace_table(renamed.select(*columns), f"{folder}/diagnosis")
    return names


STANDARD_DISEASE_NAMES_SQL = """
WITH d AS (SELECT disease, trim(disease, ' ') AS text, lower(trim(disease, ' ')) AS name, count(*) AS diagnoses
           FROM diagnosis WHERE disease IS NOT NULL GROUP BY ALL),
u AS (SELECT name, text, sum(diagnoses) AS n FROM d GROUP BY ALL),
s AS (SELECT name, text AS standard FROM u QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, text) = 1),
m AS (SELECT b.name, any_value(g.standard) AS standard
      FROM s b JOIN s g ON length(b.name) = length(g.name) AND NOT contains(g.name, chr(65533))
       AND len(list_filter(list_zip(string_split(b.name, ''), string_split(g.name, '')),
                           lambda p: p[1] <> chr(65533) AND p[1] <> p[2])) = 0
      WHERE contains(b.name, chr(65533)) GROUP BY b.name HAVING count(*) = 1)
SELECT d.disease, coalesce(m.standard, s.standard) AS standard_name, d.diagnoses
FROM d JOIN s USING (name) LEFT JOIN m USING (name)
"""
