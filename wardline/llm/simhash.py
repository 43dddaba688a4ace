"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority over the hashes of a text's shingles, so
texts that share most shingles differ in few bits.  Two fingerprints within
``radius`` bits have a value between them that is within half the radius of
both.  Every distinct fingerprint therefore sends out all values within half
the radius of itself, and fingerprints that meet at a value are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import Words, runs
from wardline.operators.components import components
from wardline.sources.store import stored

SHINGLE_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2


def text_fingerprints(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of every text.

    A shingle is ``words`` lower-cased words joined by blanks, repeats
    included; a text with fewer words is one shingle and a text without words
    has fingerprint zero.  A bit is set if it is set in over half the hashes.
    """
    found = Words.of(texts)
    data, starts, ends = found.joined()
    counts = np.diff(found.first)
    shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    firsts = np.cumsum(shingles) - shingles
    begin = np.arange(len(text)) - firsts[text] + found.first[text]
    last = np.minimum(begin + words, found.first[text + 1]) - 1
    raw = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[s:e], SHINGLE_SEED) for s, e in zip(starts[begin].tolist(), ends[last].tolist())),
        np.uint64,
        len(text),
    )
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), firsts[some])
            out[some] |= (2 * ones > shingles[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs(doc_id, text)``, the fingerprint as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                marks = text_fingerprints(run.column("text"), words).view(np.int64)
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(marks)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, fingerprint long")


def masks(bits: int) -> list[int]:
    """All signed 64-bit values with at most ``bits`` bits set."""
    found = [sum(1 << b for b in chosen) for k in range(bits + 1) for chosen in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def close_pairs(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all values of ``marks(fingerprint)`` within ``radius`` bits of each other.

    At most one fingerprint lies at each point around a value, so the group
    that meets there is bounded by the size of the ball, however many
    documents there are.  With an even radius all members of a group are
    within the radius of each other, and each is linked to the smallest; with
    an odd one, all pairs of the group are tried.  Every link is verified.
    """
    around = F.explode(F.array(*[F.lit(m) for m in masks((radius + 1) // 2)])).alias("mask")
    met = (
        marks.select("fingerprint")
        .distinct()
        .select("fingerprint", around)
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
    )
    if radius % 2:
        met = met.select(F.posexplode("members").alias("at", "a"), "members").select(
            "a", F.expr("slice(members, at + 2, size(members))").alias("rest")
        )
    else:
        met = met.select(F.col("members")[0].alias("a"), F.expr("slice(members, 2, size(members))").alias("rest"))
    pairs = met.select("a", F.explode("rest").alias("b")).distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest id reachable by links.  Null and
    blank texts have fingerprint zero and link like any other.  Rows that
    repeat an id stay, one result each; an empty table gives an empty one.
    Exact copies share a fingerprint and are handled as one from there on.
    """
    marks = stored(fingerprints(docs, words), "fingerprints")
    groups = components(close_pairs(marks, radius))
    kinds = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = (
        kinds.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits apart at most."""
    groups = simhash_groups(spark.read.parquet(f"{data}/documents.parquet"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
