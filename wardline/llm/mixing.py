"""Mixing sources to target shares by weighted sampling, with DataFrame functions only.

Each source has a budget of words.  Whole passes over a source come first; what
is left of its budget is drawn without replacement by the method of
Efraimidis and Spirakis: every document gets an exponential key divided by its
quality weight, and documents are taken in the order of their keys until the
budget is met.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.text import WORD
from wardline.sources.store import stored

SOURCE_WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_PASSES = 2
SEED = 17
# Documents are summed in this many steps of key order before any are sorted.
STEPS = 4096
# Weight of a document labelled good, labelled bad, and not labelled.
GOOD, BAD, UNKNOWN = 2.0, 0.5, 1.0


def key_place(doc_id: str, weight: Column, seed: int = SEED) -> Column:
    """Where a document's exponential key lies in key order, from 0 to 1.

    With ``u`` uniform from the id's hash, the key is ``-ln(u) / weight``; this
    is ``1 - exp(-key)``, which keeps the order and has bounds.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + 0.5) / F.lit(float(2**53))
    return 1 - F.pow(u, 1 / weight)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE_OF_ALL, most: float = MOST_PASSES
) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source; the excess goes to the others by weight.  That has a closed form:
    in order of limit per weight, sources are at their limit up to the first
    whose limit covers its part of what is left.  Windows here run over one row
    a source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    per = per.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * F.lit(float(share))
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    per = per.withColumn("total", total).withColumn(
        "full", F.col("limit") * F.sum("weight").over(after) < left * F.col("weight")
    )
    spare = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    rest = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(every)
    part = F.least("limit", spare * F.col("weight") / F.nullif(rest, F.lit(0.0)))
    return per.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(part).alias("target")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words in each text, 0 for null."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def mix_sources(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """How many words the mix takes of every row of ``docs(doc_id, source, size, weight)``.

    Returns ``doc_id, size, source_size, target, taken``; ``taken / size`` is how
    often the document is used.  ``shares`` goes to ``source_targets``.  The
    document on the edge of the budget is taken if that comes nearer to it.

    To find the edge without sorting a source in one task, sizes are first
    summed by source and step of key order; only the documents of the one step
    that holds the edge are put in order.  Null sources form a source, a null
    weight or one not above zero counts as 1, and a rerun takes the same
    documents.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(1.0)
    rows = docs.select(
        "doc_id",
        "source",
        "size",
        key_place("doc_id", weight, seed).alias("place"),
    )
    rows = stored(rows.withColumn("step", F.floor(F.col("place") * STEPS).cast("int")), "sizes")
    targets = source_targets(rows, **shares).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    targets = stored(targets.withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")), "targets")

    in_order = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("words"))
    steps = steps.withColumn("through", F.sum("words").over(in_order)).alias("s")
    edge = (
        steps.join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .filter(F.col("through") > F.col("budget"))
        .groupBy("t.source")
        .agg(F.min(F.struct("step", (F.col("through") - F.col("words")).alias("before"))).alias("edge"))
        .select(F.col("source").alias("edge_source"), "edge.*")
    )
    plan = stored(
        targets.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "passes", "budget", F.col("step").alias("edge"), "before"
        ),
        "plan",
    )
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    close = rows.filter(F.col("step") == F.col("edge"))
    earlier = Window.partitionBy("source").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("budget") - F.col("before") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    close = close.withColumn("drawn", (room > 0) & (2 * room >= F.col("size")))
    clear = rows.filter(F.col("edge").isNull() | (F.col("step") != F.col("edge"))).withColumn(
        "drawn", F.col("edge").isNull() & (F.col("budget") > 0) | (F.col("step") < F.col("edge"))
    )
    return clear.union(close).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("passes") + F.coalesce(F.col("drawn"), F.lit(False)).cast("long"))).alias("taken"),
    )


def weighted(sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """``sizes`` with each document's quality weight: from its label where it has one."""
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("mark"))
    weight = F.when(F.col("mark") == 1, GOOD).when(F.col("mark") == 0, BAD).otherwise(UNKNOWN)
    return sizes.join(marks, "doc_id", "left").withColumn("weight", weight).drop("mark")


def mixed_sources(spark: SparkSession, data: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 1.5 times all words, each used twice at most."""
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    return mix_sources(weighted(document_sizes(docs), labels))
