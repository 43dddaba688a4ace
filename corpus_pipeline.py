"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the documents that the one before it kept, as stored in
Parquet, and returns what it keeps with the same columns.  The last one adds
how often each document is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.decontaminate import benchmark_leaks
from wardline.llm.lines import repeated_lines, without_lines
from wardline.llm.mixing import document_sizes, mix_sources, weighted
from wardline.llm.simhash import simhash_groups
from wardline.llm.text import labelled_texts
from wardline.llm.toxicity import HELD_OUT_FOLD, fit_toxicity, score_toxicity
from wardline.sources.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents that the toxicity models do not find toxic."""
    labels = spark.read.parquet(f"{data}/labels.parquet")
    scores = score_toxicity(docs, fit_toxicity(labelled_texts(docs, labels, "toxic", HELD_OUT_FOLD)))
    toxic = stored(scores.filter("score >= 0.5").select("doc_id"), "toxic")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those left with nothing go."""
    return _counted(without_lines(docs, stored(repeated_lines(docs), "repeated")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    copies = simhash_groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{data}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """The documents that the mix uses, with the number of ``uses`` of each in place of any such column."""
    docs = docs.drop("uses")
    sizes = weighted(document_sizes(docs), spark.read.parquet(f"{data}/labels.parquet"))
    taken = stored(mix_sources(sizes).filter("taken > 0"), "taken")
    uses = taken.select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("uses")).dropDuplicates(["doc_id"])
    return docs.join(uses, "doc_id").select(*docs.columns, "uses")


def _counted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the number of characters brought up to date, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    size = F.length("text").cast(like.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(size))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """All stages in order over the documents of ``data``."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data), name.replace(" ", "-"))
    return docs
