"""Language-model scores of documents by context-tree weighting over bytes.

A text is coded as its words with one blank after each, and an end mark.  Every
byte is eight binary decisions.  Each decision has a tree of contexts, the bytes
before it up to ``DEPTH``; every node estimates the decision from its own counts
(Krichevsky-Trofimov) and weighs that estimate against those of its longer
contexts by how well each predicted the corpus.  Contexts run on across blanks,
so what a word costs depends on what stands before it.

Nothing here has to fit into one machine: each block of documents fetches the
part of the model that its own words need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import RUN_BYTES, Words, in_fold, runs
from wardline.sources.store import stored

# Bytes in the longest context.
DEPTH = 6
# The fold that is scored without having been learnt from.
HELD_OUT_FOLD = 1
# Documents in a block are at most two to this power.
BLOCK_BITS = 13
# The end of a text is a word of its own, a line feed, with this key.
END = np.uint64(0)
FEED = 10


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive arguments, by Stirling's series above 8."""
    x, shift = x.astype(float), np.zeros(len(x))
    while len(small := np.flatnonzero(x < 8)):
        shift[small] += np.log(x[small])
        x[small] += 1
    inverse = 1 / (x * x)
    series = (1 / 12 - inverse * (1 / 360 - inverse * (1 / 1260 - inverse / 1680))) / x
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + series - shift


# ``log_gamma`` of small counts plus a half and plus one, which most nodes have.
HALVES, WHOLES = log_gamma(np.arange(4096) + 0.5), log_gamma(np.arange(4096) + 1.0)


def _tabled(table: np.ndarray, counts: np.ndarray, more: float) -> np.ndarray:
    """``log_gamma(counts + more)``, from its ``table`` as far as that reaches."""
    out = table[np.minimum(counts, len(table) - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= len(table))
    out[large] = log_gamma(counts[large] + more)
    return out


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _tabled(HALVES, zeros, 0.5) + _tabled(HALVES, ones, 0.5) - _tabled(WHOLES, zeros + ones, 1) - np.log(np.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log-probability, and the weight of its own estimate.

    ``longer`` is the summed weighted log-probability of the node's longer contexts.
    """
    own = log_estimate(zeros, ones)
    both = np.logaddexp(own, longer) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def text_steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(step, text)``: each byte of every text, its end mark included, with the bytes before it.

    A step holds the ``DEPTH`` bytes before, the nearest one highest, and the
    byte itself.  Before a text stand zeros.
    """
    data, starts, ends = words.joined()
    n = len(words.first) - 1
    size = np.diff(np.append(starts, len(data))[words.first])
    text = np.repeat(np.arange(n), size)
    held = np.zeros(len(data) + n * (DEPTH + 1), np.uint64)
    held[np.arange(len(data)) + text * (DEPTH + 1) + DEPTH] = data
    held[np.cumsum(size + DEPTH + 1) - 1] = FEED
    text = np.repeat(np.arange(n), size + 1)
    at = np.arange(len(text)) + (text + 1) * DEPTH
    step = held.copy()
    for back in range(1, DEPTH + 1):
        step[back:] |= held[:-back] << np.uint64(8 * (DEPTH + 1 - back))
    return step[at], text


class Tree:
    """The context nodes of each byte's bit ``k`` under some steps, from depth ``DEPTH`` up to depth 2.

    The steps must include all that share their last two context bytes.  Sorted
    by the bits before ``k`` and then by context, the nodes of every depth are
    runs of those one deeper.
    """

    def __init__(self, steps: np.ndarray, counts: np.ndarray, k: int):
        byte = steps & np.uint64(255)
        node = np.uint64(1 << k) | (byte >> np.uint64(8 - k))
        codes = (node << np.uint64(8 * DEPTH)) | (steps >> np.uint64(8))
        self.order = np.argsort(codes)
        codes = codes[self.order]
        self.taken = ((byte >> np.uint64(7 - k)) & np.uint64(1)).astype(bool)[self.order]
        many = counts[self.order].astype(float)
        ones = many * self.taken
        zeros, weighted = many - ones, None
        self.levels = []
        for depth in range(DEPTH, 1, -1):
            codes = codes >> np.uint64(8 * (depth < DEPTH))
            first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            below = np.diff(first, append=len(codes))
            codes, zeros, ones = codes[first], np.add.reduceat(zeros, first), np.add.reduceat(ones, first)
            if weighted is None:
                weighted, own = log_estimate(zeros, ones), np.ones(len(first))
            else:
                weighted, own = weigh(zeros, ones, np.add.reduceat(weighted, first))
            self.levels.append((below, (ones + 0.5) / (zeros + ones + 1), own))
        # the bits before k and the last context byte
        self.above = (codes >> np.uint64(8)).astype(np.int64)
        self.zeros, self.ones, self.weighted = zeros, ones, weighted

    def costs(self, top: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The log10-probability of bit ``k`` of every step; ``top`` has estimates and weights for depths 0 and 1."""
        chance, left = np.zeros(len(self.above)), np.ones(len(self.above))
        for (estimate, own), at in zip(top, (self.above >> 8, self.above)):
            chance, left = chance + left * own[at] * estimate[at], left * (1 - own[at])
        for below, estimate, own in reversed(self.levels):
            chance, left = chance + left * own * estimate, left * (1 - own)
            chance, left = np.repeat(chance, below), np.repeat(left, below)
        out = np.empty(len(self.order))
        out[self.order] = np.log10(np.where(self.taken, chance, 1 - chance))
        return out


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Steps and counts of a whole partition."""
    parts = [(b.column("key").to_numpy(), b.column("count").to_numpy()) for b in batches]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([p[0] for p in parts]).view(np.uint64), np.concatenate([p[1] for p in parts])


def step_costs(steps: DataFrame) -> DataFrame:
    """``(key, value)``: the log10-probability of every step in ``steps(key, count)``.

    Steps are dealt out by their last two context bytes, so every task has
    whole subtrees.  The two topmost levels have at most 257 times 255 nodes
    and are weighed on their own in between.
    """
    dealt = steps.repartition(F.shiftright("key", 8 * DEPTH - 8))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _whole(batches)
        for k in range(8 if len(keys) else 0):
            tree = Tree(keys, counts, k)
            arrays = [pa.array(x) for x in (tree.above.astype(np.int32), tree.zeros, tree.ones, tree.weighted)]
            yield pa.RecordBatch.from_arrays(arrays, ["code", "zeros", "ones", "weighted"])

    names = ["zeros", "ones", "weighted"]
    rows = (
        dealt.mapInArrow(summaries, "code int, zeros double, ones double, weighted double")
        .groupBy("code")
        .agg(*[F.sum(c).alias(c) for c in names])
    )
    rows = stored(rows, "contexts").toPandas()
    below = np.zeros((3, 1 << 16))
    below[:, rows.code.to_numpy(int)] = rows[names].to_numpy(float).T
    weighted, own = weigh(*below)
    top = [((below[1] + 0.5) / (below[0] + below[1] + 1), own)]
    below = np.stack([below[0], below[1], weighted]).reshape(3, 256, 256).sum(2)
    top.insert(0, ((below[1] + 0.5) / (below[0] + below[1] + 1), weigh(*below)[1]))
    held = steps.sparkSession.sparkContext.broadcast(top)

    def priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _whole(batches)
        if len(keys):
            values = sum(Tree(keys, counts, k).costs(held.value) for k in range(8))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values)], ["key", "value"])

    return dealt.mapInArrow(priced, "key long, value double")


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    if len(wanted) and not (keys[at] == wanted).all():
        raise ValueError("the documents changed between the two times they were read")
    return values[at]


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text, learn)`` by a model of the rows where ``learn`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: the
    words and end mark of the text, how many of them the learnt texts have, all
    tokens learnt from, and two log10-probabilities of the text, by smoothed
    word frequencies and by the model.  Null and blank texts are an end mark
    only.  Repeated rows are scored each.

    ``docs`` is read twice and must give the same rows in the same order both
    times, as stored tables do.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(
        "doc_id", "text", "learn", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {"block": None}

        def emptied() -> Iterator[pa.RecordBatch]:
            for word in (True, False):
                keys = np.concatenate([p[0] for p in held[word]])
                many = np.concatenate([p[1] for p in held[word]])
                keys, inverse = np.unique(keys, return_inverse=True)
                many = np.bincount(inverse, many).astype(np.int64)
                n = len(keys)
                arrays = [np.full(n, held["block"]), np.full(n, word), keys.view(np.int64), many]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["block", "word", "key", "count"])

        for batch in batches:
            for run in runs(batch, "text", RUN_BYTES // 2):
                blocks = run.column("block").to_numpy()
                cuts = np.flatnonzero(np.diff(blocks)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(blocks)]):
                    if blocks[a] != held["block"]:
                        if held["block"] is not None:
                            yield from emptied()
                        held = {"block": blocks[a], True: [], False: []}
                    part = run.slice(a, b - a)
                    learn = part.column("learn").to_numpy(zero_copy_only=False).astype(float)
                    words = Words.of(part.column("text"))
                    keys, inverse = np.unique(words.hashes(), return_inverse=True)
                    many = np.bincount(inverse, learn[words.text_of()], len(keys))
                    held[True].append((np.append(keys, END), np.append(many, learn.sum())))
                    steps, text = text_steps(words)
                    steps, inverse = np.unique(steps, return_inverse=True)
                    held[False].append((steps, np.bincount(inverse, learn[text], len(steps))))
        if held["block"] is not None:
            yield from emptied()

    used = docs.mapInArrow(gather, "block long, word boolean, key long, count long")
    counts = stored(used.groupBy("word", "key").agg(F.sum("count").alias("count")), "counts")
    total, distinct = counts.filter("word").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    costs = step_costs(counts.filter("not word").select("key", "count"))
    values = counts.filter("word").select("word", "key", F.col("count").cast("double").alias("value")).union(
        costs.select(F.lit(False), "key", "value")
    )
    needed = used.select("block", "word", "key").join(values, ["word", "key"]).select("block", "word", "key", "value")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        keys = right.column("key").to_numpy().view(np.uint64)
        values, word = right.column("value").to_numpy(), right.column("word").to_numpy()
        tables = []
        for chosen in (word, ~word):
            order = np.argsort(keys[chosen])
            tables.append((keys[chosen][order], values[chosen][order]))
        known, prices = tables
        floor = np.log10(total + 0.5 * (distinct + 1))
        end_count = _look_up(*known, np.array([END]))[0]
        out = []
        for batch in left.combine_chunks().to_batches():
            for run in runs(batch, "text", RUN_BYTES // 2):
                words = Words.of(run.column("text"))
                found, inverse = np.unique(words.hashes(), return_inverse=True)
                count = _look_up(*known, found)
                steps, of = text_steps(words)
                steps, step = np.unique(steps, return_inverse=True)
                text, n = words.text_of(), run.num_rows
                per_text = lambda x: np.bincount(text, x[inverse], n)
                out.append(
                    pa.table(
                        {
                            "doc_id": run.column("doc_id"),
                            "n_tokens": np.diff(words.first) + 1,
                            "n_known": (per_text(count > 0) + (end_count > 0)).astype(np.int64),
                            "train_tokens": np.full(n, total, np.int64),
                            "base_score": per_text(np.log10(count + 0.5) - floor) + np.log10(end_count + 0.5) - floor,
                            "score": np.bincount(of, _look_up(*prices, steps)[step], n),
                        }
                    )
                )
        return pa.concat_tables(out)

    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = docs.select("block", "doc_id", "text")
    return texts.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(score, schema)


def corpus_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score all documents by a model of those outside the held-out fifth."""
    held_out = in_fold("doc_id", HELD_OUT_FOLD)
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumn("learn", ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_documents(docs).select("doc_id", held_out.alias("held_out"), *columns)
