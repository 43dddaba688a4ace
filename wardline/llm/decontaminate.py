"""Documents that hold benchmark items, found by greedy string tiling.

A document covers an item with tiles: runs of words that stand in both.  The
longest run is marked first, then the longest among the words still unmarked,
and so on.  The share of the item's words under tiles does not depend on the
order of the runs, so a passage whose sentences were rearranged is found too.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardline.llm.text import Words, mix, plain, runs

# Words in the shortest tile.
SHORTEST = 4
# Share of an item's words that must be under tiles.
COVERAGE = 0.6
# Bytes of items that are compared with all documents at a time.
BLOCK_BYTES = 16 << 20

LEAKS = "item_id {item}, coverage double, tiles int"


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A Karp-Rabin hash of every run of ``length`` words, from the words' own hashes."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C13) + words[k : k + n]
    return mix(out)


def tile(in_item: np.ndarray, in_doc: np.ndarray, size: int, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(item position, document position, length)``.

    ``in_item`` and ``in_doc`` are the starts of all equal runs of ``shortest``
    words; ``size`` is the item's length.  Neighbouring starts on a diagonal
    are one longer run.
    """
    order = np.lexsort((in_item, in_doc - in_item))
    i, j = in_item[order], in_doc[order]
    breaks = np.flatnonzero(np.r_[True, (np.diff(j - i) != 0) | (np.diff(i) != 1)])
    longest = [
        (-(int(stop - start) + shortest - 1), int(i[start]), int(j[start]))
        for start, stop in zip(breaks, np.r_[breaks[1:], len(i)])
    ]
    heapq.heapify(longest)
    item_marks, doc_marks, tiles = np.zeros(size, dtype=bool), set(), []
    while longest:
        length, a, b = heapq.heappop(longest)
        free = [not item_marks[a + k] and b + k not in doc_marks for k in range(-length)]
        if all(free):
            tiles.append((a, b, -length))
            item_marks[a : a - length] = True
            doc_marks.update(range(b, b - length))
            continue
        start = None
        for k, ok in enumerate([*free, False]):
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= shortest:
                    heapq.heappush(longest, (start - k, a + start, b + start))
                start = None
    return tiles


class Items:
    """Benchmark items by the hashes of their runs of words."""

    def __init__(self, ids: list, texts: list, shortest: int):
        words = Words.of(pa.array(texts, pa.string()))
        hashes = words.hashes()
        self.ids, self.sizes, self.shortest = ids, np.diff(words.first), shortest
        # an item shorter than a tile is one run of its own length
        self.lengths = sorted({int(min(n, shortest)) for n in self.sizes if n})
        self.seeds = {}
        for length in self.lengths:
            chosen = np.flatnonzero(np.minimum(self.sizes, shortest) == length)
            parts = [hashes[words.first[k] : words.first[k + 1]] for k in chosen]
            seeds = [rolling_hashes(p, length) for p in parts]
            item = np.repeat(chosen, [len(s) for s in seeds])
            at = np.concatenate([np.arange(len(s)) for s in seeds])
            seeds = np.concatenate(seeds)
            order = np.argsort(seeds, kind="stable")
            self.seeds[length] = seeds[order], item[order], at[order]

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """``(text number, item number, coverage, tiles)`` for every text that covers an item."""
        words = Words.of(texts)
        hashes, text_of = words.hashes(), words.text_of()
        for length, (seeds, item, at) in self.seeds.items():
            found = rolling_hashes(hashes, length)
            first = np.searchsorted(seeds, found)
            hit = np.flatnonzero(seeds[np.minimum(first, len(seeds) - 1)] == found)
            hit = hit[text_of[hit] == text_of[hit + length - 1]]
            low, high = first[hit], np.searchsorted(seeds, found[hit], side="right")
            start = np.repeat(hit, high - low)
            seed = np.arange(len(start)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
            pair = np.lexsort((item[seed], text_of[start]))
            start, seed = start[pair], seed[pair]
            edges = np.flatnonzero(np.r_[True, (np.diff(text_of[start]) != 0) | (np.diff(item[seed]) != 0)]) if len(start) else []
            for a, b in zip(edges, [*edges[1:], len(start)]):
                k, size = int(item[seed[a]]), int(self.sizes[item[seed[a]]])
                spots = np.unique(at[seed[a:b]])
                most = int(np.minimum(np.diff(spots, append=size + length), length).sum())  # words under any seed
                if most < coverage * size:
                    continue
                tiles = tile(at[seed[a:b]], start[a:b], size, length)
                covered = sum(t[2] for t in tiles) / size
                if covered >= coverage:
                    yield int(text_of[start[a]]), k, covered, len(tiles)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST, coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for every document that holds a benchmark item.

    ``benchmark(item_id, text)`` is cut into blocks of about ``block_bytes``;
    each block is sent to all tasks and compared with all of
    ``docs(doc_id, text)``, so memory has a bound for a benchmark of any size
    and documents are never shuffled.  Items with fewer than ``shortest`` words
    must appear whole.  Case and punctuation do not count.  Null and blank texts hold nothing and are held by
    nothing; repeated rows give repeated results.
    """
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.select("item_id", plain("text")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    def against(block: int) -> DataFrame:
        rows = items.filter(number == block).collect()  # about block_bytes
        held = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(*held.value, shortest)
            for batch in batches:
                for run in runs(batch, "text"):
                    if found := list(known.leaks(run.column("text"), coverage)):
                        text, item, covered, tiles = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [
                                run.column("doc_id").take(pa.array(text)),
                                pa.array([known.ids[k] for k in item], kind),
                                pa.array(covered),
                                pa.array(tiles, pa.int32()),
                            ],
                            ["doc_id", "item_id", "coverage", "tiles"],
                        )

        return docs.select("doc_id", plain("text")).mapInArrow(of, f"doc_id {doc_kind}, {LEAKS.format(item=item_kind)}")

    kind = to_arrow_type(benchmark.schema["item_id"].dataType)
    return reduce(DataFrame.union, [against(b) for b in range(blocks)])


def leaked_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document that covers at least 0.6 of a benchmark item with runs of four words or more."""
    docs, benchmark = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)
