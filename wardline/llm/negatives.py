"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Components are small whole numbers, so an inner product can be had without any
multiplication.  A candidate's components are stored as bit planes, one byte
for eight dimensions.  For an anchor, the sum over every subset of eight
dimensions is worked out once (256 sums a group); a candidate's bytes look up
those sums, and shifting and adding the planes gives the exact product.  A
table holds the sums of many anchors side by side, so one lookup serves all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.store import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores between these percentages of the positive.
LOWEST, HIGHEST = 80, 100
# Anchors and candidates of one comparison, about.
ANCHOR_PART, ROW_PART = 16_384, 8_192
# Anchors whose sums stand in one table.
TILE = 64
# Components times the scale must stay below this, so that percentages of scores fit 64 bits.
LARGEST = 1 << 22


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, held)`` with components times ``scale``, rounded down, of all rows that can take part."""
    value = lambda x: F.floor(x.cast("double") * scale)
    good = lambda x: F.coalesce((F.abs(x.cast("double")) * scale < LARGEST), F.lit(False))
    rows = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").filter(F.forall("embedding", good))
    rows = rows.select("vec_id", F.struct("label", F.transform("embedding", lambda x: value(x).cast("int")).alias("held")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.held")


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bits of ``values[row, dimension]`` as bytes ``[row, plane, group of eight dimensions]``, top plane first."""
    shifts = np.arange(planes - 1, -1, -1)[:, None]
    return np.packbits((values[:, None, :] >> shifts & 1).astype(np.uint8), axis=2)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, byte, anchor]``: sums of the anchor's components whose bits are set in the byte."""
    sums = np.zeros((anchors.shape[1] // 8, 256, len(anchors)), np.int64)
    for bit in range(8):  # the first dimension of a group is the byte's highest bit
        half = 1 << bit
        sums[:, half : 2 * half] = sums[:, :half] + anchors[:, 7 - bit :: 8].T[:, None, :]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products ``[candidate, anchor]`` by lookups, shifts and additions."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group in range(planes.shape[2]):
            looked_up = sums[group][planes[:, plane, group]]
            total = total - looked_up if plane == 0 else total + looked_up  # the top plane is the sign's
    return total


def best(score: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``(anchor, row)`` of the highest allowed scores of each anchor; of equal ones the first rows."""
    rows, last = len(score), np.iinfo(np.int64).max
    if np.abs(score).max(initial=0) < last // (2 * rows):  # score and place fit one number
        order = np.where(allowed, np.arange(rows)[:, None] - score * rows, last).T
        top = np.argpartition(order, min(most, rows) - 1, axis=1)[:, :most]
    else:
        top = np.argsort(np.where(allowed, -score, last).T, axis=1, kind="stable")[:, :most]
    anchor, place = np.nonzero(np.take_along_axis(allowed.T, top, axis=1))
    return anchor, top[anchor, place]


def _part(part: str, of: int):
    return F.pmod(F.xxhash64("vec_id"), F.lit(of)).alias(part)


def _every(part: str, of: int):
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(of - 1).cast("long"))).alias(part)


def hard_negatives(
    vectors: DataFrame, anchor, positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` is a condition
    on ``vec_id``.  A score is the inner product with the anchor, higher first
    and ties by the smaller id.  An anchor's positives are its first rows of the
    same label, itself excluded; each positive gets the first rows of other
    labels that score between ``lowest`` and ``highest`` percent of it.

    Rows with a null id, label or vector, or a component that is null,
    non-finite or beyond 16,383 take no part.  A shorter vector counts as if zeros followed.  Of
    rows with one id the one with the smallest label, then vector, counts.
    Other columns are ignored; no anchors give no rows.  Anchors and candidates
    are compared in parts of bounded size, and a part passes on only the first
    few rows of each anchor.
    """
    held = stored(whole_vectors(vectors), "whole-vectors")
    largest = F.array_max(F.transform("held", lambda x: F.abs(x)))
    sizes = held.agg(F.count("*"), F.count_if(anchor), F.max(F.size("held")), F.max(largest)).first()
    rows, anchors, size, most = (int(x or 0) for x in sizes)
    groups, planes = max(1, -(-size // 8)), most.bit_length() + 1
    parts, row_parts = max(1, -(-anchors // ANCHOR_PART)), max(1, -(-rows // ROW_PART))
    small = np.int32 if most * most * groups * 8 < 1 << 30 else np.int64

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        values, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        out = np.zeros((len(lists), groups * 8), np.int64)
        out[np.repeat(np.arange(len(lists)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
        return out

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = bit_planes(matrix(batch.column("held")), planes).reshape(len(batch), planes * groups)
            held = pa.array([row.tobytes() for row in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), held], ["vec_id", "label", "planes"])

    types = {f.name: f.dataType.simpleString() for f in held.schema}
    packed = held.select("vec_id", "label", "held").mapInArrow(pack, f"vec_id {types['vec_id']}, label {types['label']}, planes binary")
    tasks = min(4 * parts * row_parts, 100_000)
    packed = packed.select(_every("part", parts), _part("row_part", row_parts), "*").repartition(tasks, "part", "row_part").groupBy("part", "row_part")

    def compared(asked: DataFrame, choose, schema: str) -> DataFrame:
        """Rows that ``choose`` picks from the scores of every part of ``asked`` with every part of all rows."""

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by("vec_id")
            bits = np.frombuffer(b"".join(right.column("planes").to_pylist()), np.uint8).reshape(-1, planes, groups)
            found = [choose(left.slice(0, 0), right, np.zeros((len(right), 0), np.int64))]
            for start in range(0, len(left) if len(right) else 0, TILE):
                tile = left.slice(start, TILE)
                score = scores(subset_sums(matrix(tile.column("held"))).astype(small), bits).astype(np.int64)
                found.append(choose(tile, right, score))
            return pa.concat_tables(found)

        dealt = asked.select(_part("part", parts), _every("row_part", row_parts), "*").repartition(tasks, "part", "row_part")
        return dealt.groupBy("part", "row_part").cogroup(packed).applyInArrow(compare, schema)

    def codes(tile: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return right.column("label").to_numpy()[:, None], tile.column("label").to_numpy()

    def same_label(tile: pa.Table, right: pa.Table, score: np.ndarray) -> pa.Table:
        one, other = codes(tile, right)
        allowed = (one == other) & (right.column("vec_id").to_numpy()[:, None] != tile.column("vec_id").to_numpy())
        a, r = best(score, allowed, positives) if len(tile) else (np.zeros(0, int),) * 2
        return pa.table({"anchor_id": tile.column("vec_id").take(a), "positive_id": right.column("vec_id").take(r), "positive_score": score[r, a]})

    def near_positive(tile: pa.Table, right: pa.Table, score: np.ndarray) -> pa.Table:
        one, other = codes(tile, right)
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        wanted = tile.column("positives").to_pylist()
        for k in range(max(map(len, wanted), default=0)):
            has = np.flatnonzero([len(w) > k for w in wanted])
            ids, limit = (np.array([wanted[i][k][f] for i in has]) for f in ("positive_id", "positive_score"))
            own = score[:, has]
            allowed = (one != other[has]) & (lowest * limit <= 100 * own) & (100 * own <= highest * limit)
            a, r = best(own, allowed, negatives)
            found.append((has[a], r, ids[a], limit[a]))
        a, r, ids, limit = (np.concatenate(x) for x in zip(*found))
        return pa.table(
            {
                "anchor_id": tile.column("vec_id").take(a), "positive_id": pa.array(ids, tile.schema.field("vec_id").type),
                "negative_id": right.column("vec_id").take(r), "positive_score": limit, "negative_score": score[r, a],
            }
        )

    first = lambda by, score, item: F.expr(f"row_number() OVER (PARTITION BY {by} ORDER BY {score} DESC, {item})")
    vec_id, asked = types["vec_id"], held.filter(anchor)
    near = compared(asked, same_label, f"anchor_id {vec_id}, positive_id {vec_id}, positive_score long")
    near = near.withColumn("rank", first("anchor_id", "positive_score", "positive_id")).filter(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(asked.join(near, "vec_id"), "anchors")
    hard = compared(
        asked, near_positive, f"anchor_id {vec_id}, positive_id {vec_id}, negative_id {vec_id}, positive_score long, negative_score long"
    )
    hard = hard.withColumn("rank", first("anchor_id, positive_id", "negative_score", "negative_id")).filter(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
