"""Near-duplicate vectors, found by comparing packed parts of the table with each other.

Every vector belongs to the cell of the pivot that is nearest to it, and a cell
is packed into parts of a few thousand vectors, one row each.  All pairs of
parts are formed by a product join, which neither shuffles nor stores a copy of
a vector for each comparison.  By the triangle inequality, two cells whose
vectors are too far apart to link are not compared at all.

A matrix product in single precision names the pairs that may link; double
precision settles them.  Every pair of vectors meets once, so counts from all
comparisons add up and pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.components import components
from wardline.sources.store import stored

COSINE = 0.9
# Vectors in a part, about, and those of it that are compared at a time.
PART_VECTORS, TILE = 4_096, 512
# Cells, at most.
CELLS = 512
# More than single precision can be wrong about a cosine.
ROUGH = 1e-4


def usable(vector: str = "embedding"):
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, each with length one."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links(mine: np.ndarray, others: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of directions with at least this cosine."""
    rough = mine.astype(np.float32) @ others.astype(np.float32).T
    some = np.flatnonzero(rough.ravel() >= cosine - ROUGH)
    i, j = np.divmod(some, len(others))
    exact = np.einsum("ij,ij->i", mine[i], others[j]) if len(some) < rough.size // 256 else (mine @ others.T).ravel()[some]
    near = exact >= cosine
    return i[near], j[near]


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in the links ``a - b`` with the smallest id that they reach by these links alone."""
    ids, ends = np.unique(np.r_[a, b], return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[one], root[other])
        new = root.copy()
        np.minimum.at(new, root[one], low)
        np.minimum.at(new, root[other], low)
        new = new[new][root]
        if (new == root).all():
            return ids, ids[root]
        root = new


def vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link if their cosine, in double precision, is at least ``cosine``.
    Null and zero vectors, and those with null or non-finite components, link
    with nothing; nor do vectors of different lengths with each other.
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the
    row that has it.  Ids must differ.  Two parts are compared at a time, so the
    memory that takes does not grow with the table or with a group of equal vectors.
    """
    spark = vectors.sparkSession
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    good = vectors.filter(usable()).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    sizes = {r[0]: r[1] for r in good.groupBy(F.size("embedding")).count().collect()}
    found = None
    for size, count in sorted(sizes.items()):
        one = _links(spark, good.filter(F.size("embedding") == size), kind, count, cosine)
        found = one if found is None else found.union(one)
    if found is None:
        found = spark.createDataFrame([], "vec_id long, links long, low long")
    found = stored(found, "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.filter("low is not null").select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def in_parts(placed: DataFrame) -> DataFrame:
    """All pairs of parts of ``placed(cell, vec_id, held)``, each pair once and each part with itself.

    A part has about ``PART_VECTORS`` vectors of one ``cell``.  ``mine`` holds those of
    ``cell, part`` and ``others`` those of ``other_cell, visiting``.
    """
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), "parts").alias("part")
    packed = placed.join(F.broadcast(parts), "cell").select("cell", part, F.struct("vec_id", "held").alias("vector"))
    packed = stored(packed.groupBy("cell", "part").agg(F.collect_list("vector").alias("mine")), "vector-parts")
    others = packed.toDF("other_cell", "visiting", "others").hint("shuffle_replicate_nl")
    return packed.join(others, F.struct("cell", "part") <= F.struct("other_cell", "visiting"))


def _links(spark: SparkSession, good: DataFrame, kind: str, count: int, cosine: float) -> DataFrame:
    """``(vec_id, links, low)``: partial link counts, and ids that a vector is joined with."""
    kind = np.float32 if kind == "float" else np.float64
    pivots = good.orderBy(F.xxhash64("vec_id")).limit(min(CELLS, math.ceil(count / PART_VECTORS))).toPandas()
    pivots = directions(np.stack(pivots.embedding))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)
            turned = directions(values)
            cell = (turned @ pivots.T).argmax(1)
            away = np.linalg.norm(turned - pivots[cell], axis=1)
            held = pa.array([v.tobytes() for v in values], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(away), batch.column("vec_id"), held], ["cell", "away", "vec_id", "held"])

    def unpacked(part: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        ids, held = part.values.flatten()
        return ids.to_numpy(), directions(np.frombuffer(b"".join(held.to_pylist()), kind).reshape(len(ids), -1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [batch.column(a).to_numpy() == batch.column(b).to_numpy() for a, b in (("cell", "other_cell"), ("part", "visiting"))]
            for one, other, itself in zip(batch.column("mine"), batch.column("others"), same[0] & same[1]):
                (ids, mine), (other_ids, others) = unpacked(one), unpacked(other)
                counts, other_counts = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
                ends, lows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for a in range(0, len(mine), TILE):
                    i, j = links(mine[a : a + TILE], others, cosine)
                    different = ids[a + i] != other_ids[j]
                    i, j = a + i[different], j[different]
                    if len(i):
                        counts += np.bincount(i, minlength=len(ids))
                        if not itself:  # a part meets itself from both sides at once
                            other_counts += np.bincount(j, minlength=len(other_ids))
                        end, low = joined(ids[i], other_ids[j])
                        ends.append(end[end != low])
                        lows.append(low[end != low])
                found, number = np.r_[ids, other_ids], np.r_[counts, other_counts]
                some, (end, low) = number > 0, joined(np.concatenate(ends), np.concatenate(lows))
                end, low = end[end != low], low[end != low]
                if some.any():
                    columns = [
                        pa.array(np.r_[found[some], end]),
                        pa.array(np.r_[number[some], np.zeros(len(end), np.int64)]),
                        pa.array(np.r_[np.zeros(some.sum(), np.int64), low], mask=np.r_[np.ones(some.sum(), bool), np.zeros(len(end), bool)]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "links", "low"])

    placed = stored(good.mapInArrow(place, "cell long, away double, vec_id long, held binary"), "placed")
    radius = np.full(len(pivots), -np.inf)  # a cell without vectors is near nothing
    for row in placed.groupBy("cell").agg(F.max("away").alias("away")).collect():
        radius[row["cell"]] = row["away"]
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    near = np.argwhere(apart <= radius[:, None] + radius + math.sqrt(2 - 2 * cosine) + 1e-6)
    near = spark.createDataFrame(near.tolist(), "cell long, other_cell long")
    pairs = in_parts(placed).join(F.broadcast(near), ["cell", "other_cell"], "left_semi")
    return pairs.mapInArrow(compare, "vec_id long, links long, low long")


def vector_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9 and name their groups."""
    return vector_groups(spark.read.parquet(f"{data}/embeddings.parquet"))
