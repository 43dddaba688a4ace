"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and its two
neighbours, and the chain prefers neighbouring lines to agree, so one odd line
in prose, or one clean line in a page of junk, is read in its context.  A
document's quality is the mean of its lines' marginal probabilities of being
good, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import Words, draw, in_fold, labelled_texts, runs, text_buffer

# Labelled documents that the field is trained on, at most.
TRAINING_TEXTS = 4_000
PASSES = 150
HELD_OUT_FOLD = 0
GOOD_ENOUGH = 0.3

# Kinds of bytes whose shares describe a line.
CAPITAL, DIGIT, STOP, MARK = (np.zeros(256, np.int8) for _ in range(4))
CAPITAL[65:91] = 1
DIGIT[48:58] = 1
STOP[[ord(c) for c in ".,;:'\"?-()"]] = 1
MARK[33:127] = 1
MARK[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 0
MARK[STOP == 1] = 0


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the number of each text's first line.

    Every text has one line at least; the last item of the third array is the
    number of all lines.
    """
    raw, offsets = text_buffer(texts)
    starts = np.concatenate([offsets[:-1], np.flatnonzero(raw == 10) + 1])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, np.flatnonzero(raw == 10), side="right") - 1])
    order = np.lexsort((starts, text))
    starts, text = starts[order], text[order]
    first = np.searchsorted(text, np.arange(len(offsets)))
    ends = np.append(starts[1:], len(raw))
    size = ends - starts
    shares = []
    for kind in (CAPITAL, DIGIT, STOP, MARK):
        sums = np.zeros(len(raw) + 1, np.int64)
        np.cumsum(kind[raw], out=sums[1:])
        shares.append((sums[ends] - sums[starts]) / np.maximum(size, 1))
    words = Words.of(texts)
    hashes = words.hashes()
    line = np.searchsorted(starts, words.starts, side="right") - 1
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    lone = MARK[words.data[words.starts]].astype(bool) if len(words) else np.zeros(0, dtype=bool)
    count = np.bincount(line, minlength=len(starts))
    of_words = lambda x: np.bincount(line, x, len(starts)) / np.maximum(count, 1)
    again = np.zeros(len(starts))
    if len(words):
        # words that already stood in the same line
        _, once = np.unique(hashes ^ (line.astype(np.uint64) << np.uint64(32)), return_index=True)
        again = 1 - np.bincount(line[once], minlength=len(starts)) / np.maximum(count, 1)
    own = np.c_[
        *[np.sqrt(s) for s in shares], of_words(same), of_words(lone), again, of_words(words.ends - words.starts) / 10,
        np.log1p(count) / 3,
    ]
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first[:-1]] = own[first[:-1]]
    after[first[1:] - 1] = own[first[1:] - 1]
    return np.c_[own, (before + after) / 2, np.ones(len(own))], size, first


def marginals(scores: np.ndarray, first: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected number of each pair of neighbouring states.

    ``scores`` holds the log-potential of good over bad for every line;
    ``links[a, b]`` that of state ``b`` after ``a``.  All chains are walked side
    by side, the long ones on their own at the end.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), side="left")
    own = np.c_[np.zeros(len(scores)), scores]
    ahead, behind = own.copy(), np.zeros_like(own)
    for t in range(1, longest):
        at = start[: active[t]] + t
        past = ahead[at - 1]
        ahead[at] += np.logaddexp(past[:, :1] + links[0], past[:, 1:] + links[1])
    for t in range(longest - 1, 0, -1):
        at = start[: active[t]] + t
        next_ = behind[at] + own[at]
        behind[at - 1] = np.logaddexp(links[:, 0] + next_[:, :1], links[:, 1] + next_[:, 1:])
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    later = np.ones(len(scores), dtype=bool)
    later[first[:-1]] = False
    at = np.flatnonzero(later)
    pairs = ahead[at - 1][:, :, None] + links + (own[at] + behind[at])[:, None, :] - total[at][:, None, None]
    return np.exp(both[:, 1] - total), np.exp(pairs).sum(0)


@dataclass
class LineField:
    """Weights of the line features and of neighbouring states."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray

    def quality(self, texts: pa.Array) -> np.ndarray:
        """The quality of every text, from 0 to 1."""
        features, size, first = line_features(texts)
        good, _ = marginals((features - self.centre) / self.scale @ self.weights, first, self.links)
        size = size + 1.0
        return np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1]) if len(good) else good


def train(texts: pa.Array, good: np.ndarray, passes: int = PASSES) -> LineField:
    """Fit the field to texts whose lines all carry the text's label, by gradient steps with momentum (Adam).

    A weak prior pulls all weights to zero.
    """
    parts = [line_features(r.column(0)) for r in runs(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
    features = np.concatenate([p[0] for p in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
    centre, scale = features.mean(0), features.std(0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    rows = (features - centre) / scale
    length = np.diff(first)
    truth = np.repeat(good.astype(float), length)
    seen = np.array([[((length - 1) * (good == 0)).sum(), 0.0], [0.0, ((length - 1) * (good == 1)).sum()]])
    field = LineField(centre, scale, np.zeros(rows.shape[1]), np.zeros((2, 2)))
    pull, spread = np.zeros(rows.shape[1] + 4), np.zeros(rows.shape[1] + 4)
    for step in range(1, passes + 1):
        p, pairs = marginals(rows @ field.weights, first, field.links)
        slope = np.r_[rows.T @ (truth - p) - 0.1 * field.weights, (seen - pairs).ravel() - 0.1 * field.links.ravel()] / len(rows)
        pull, spread = 0.9 * pull + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.1 * (pull / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        field.weights += move[:-4]
        field.links += move[-4:].reshape(2, 2)
    return field


def fit_quality(texts: DataFrame, most: int = TRAINING_TEXTS) -> LineField:
    """Train on ``texts(doc_id, text, quality)``, at most about ``most`` of them, drawn by id.

    Rows with a null label teach nothing; without any labels every line is as
    likely good as bad.
    """
    texts = texts.filter("quality in (0, 1)")
    share = min(1.0, most / max(texts.count(), 1))
    rows = (texts.filter(draw("doc_id") <= share) if share < 1 else texts).select("text", "quality").toPandas()
    if rows.empty:
        width = line_features(pa.array([""]))[0].shape[1]
        return LineField(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)))
    return train(pa.array(rows.text, pa.large_string()), rows.quality.to_numpy())


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; null counts as an empty line."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = docs.sparkSession.sparkContext.broadcast(field)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                scores = pa.array(held.value.quality(run.column("text")))
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document for quality by a field trained on labelled ones outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    field = fit_quality(labelled_texts(docs, labels, "quality", HELD_OUT_FOLD))
    return score_quality(docs, field).select(
        "doc_id",
        in_fold("doc_id", HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"),
    )
