"""Toxicity by two class-conditional Kneser-Ney models.

One bigram model is estimated from toxic texts and one from ordinary ones.
Both discount their counts and give what they save to the same continuation
counts, so an expression that neither class uses more than the other weighs
the same in both.  A text's score grows with the difference of the two
log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import Words, draw, in_fold, labelled_texts, mix, plain, runs
from wardline.sources.store import stored

# Labelled texts of each class that the models are estimated from, at most.
TEXTS_PER_CLASS = 10_000
# Expressions on which the two models may differ, at most; the strongest stay.
MOST_EXPRESSIONS = 100_000
DISCOUNT = 0.75
# Standard deviations by which an expression's class counts must differ from chance.
SIGNIFICANCE = 4.0
HELD_OUT_FOLD = 0


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C13) + words)


def _previous(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The hash of the word before each word, 0 for the first of a text."""
    before = np.zeros_like(hashes)
    before[1:] = hashes[:-1]
    before[words.first[:-1][words.first[:-1] < len(hashes)]] = 0
    return before


def expressions(texts: DataFrame) -> DataFrame:
    """``(before, word, toxic, ordinary)``: in how many texts of each class a pair of words stands.

    Counting texts, not occurrences, keeps a text that repeats itself from
    weighing more than others.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                words = Words.of(run.column("text"))
                hashes, text = words.hashes(), words.text_of()
                before = _previous(words, hashes)
                _, once = np.unique(mix(pair_hashes(before, hashes) + text.astype(np.uint64)), return_index=True)
                toxic = run.column("toxic").to_numpy(zero_copy_only=False)[text[once]]
                arrays = [before[once].view(np.int64), hashes[once].view(np.int64), toxic]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["before", "word", "toxic"])

    pairs = texts.select(plain("text"), F.col("toxic").cast("long")).mapInArrow(of, "before long, word long, toxic long")
    return pairs.groupBy("before", "word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")
    )


def _leaning(share: float):
    """Whether the class counts of a row differ from chance; ``share`` is the toxic share of all counts."""
    both = F.col("toxic") + F.col("ordinary")
    return F.abs(F.col("toxic") - both * share) > SIGNIFICANCE * F.sqrt(both * share * (1 - share)) + 1


def log_ratios(pairs: DataFrame) -> DataFrame:
    """``(before, word, ratio)``: log P(word | before, toxic) - log P(word | before, ordinary).

    Rows with a null ``before`` hold for a word after any other.  Only
    expressions whose class counts differ significantly are given; for all
    others both models rest on the shared continuation counts.
    """
    words = stored(
        pairs.groupBy("word").agg(
            *[F.sum(c).alias(c) for c in ("toxic", "ordinary")],
            *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")],
            F.count("*").alias("follows"),
        ),
        "words",
    )
    all_of = words.agg(
        *[F.sum(c).alias(c) for c in ("toxic", "ordinary", "follows")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in ("toxic", "ordinary")],
    ).first()
    if not all_of["toxic"] or not all_of["ordinary"]:
        return pairs.select("before", "word", F.lit(0.0).alias("ratio")).limit(0)
    share = all_of["toxic"] / (all_of["toxic"] + all_of["ordinary"])

    def unigram(c: str):
        saved = DISCOUNT * all_of[f"{c}_words"] * F.col("follows") / all_of["follows"]
        return (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + saved) / all_of[c]

    words = words.withColumn("p_toxic", unigram("toxic")).withColumn("p_ordinary", unigram("ordinary"))
    single = words.filter(_leaning(share)).select(
        F.lit(None).cast("long").alias("before"), "word", F.log(F.col("p_toxic") / F.col("p_ordinary")).alias("ratio")
    )
    contexts = pairs.groupBy("before").agg(
        *[F.sum(c).alias(f"{c}_after") for c in ("toxic", "ordinary")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_next") for c in ("toxic", "ordinary")],
    )

    def bigram(c: str):
        saved = DISCOUNT * F.col(f"{c}_next") * F.col(f"p_{c}")
        seen = (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + saved) / F.nullif(F.col(f"{c}_after"), F.lit(0))
        return F.coalesce(seen, F.col(f"p_{c}"))

    double = (
        pairs.filter(_leaning(share))
        .join(words.select("word", "p_toxic", "p_ordinary"), "word")
        .join(contexts, "before")
        .select("before", "word", F.log(bigram("toxic") / bigram("ordinary")).alias("ratio"))
    )
    return single.union(double)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of words and pairs by hash, and the line that turns a text's mean into a score."""

    pairs: np.ndarray
    pair_ratios: np.ndarray
    words: np.ndarray
    word_ratios: np.ndarray
    slope: float = 1.0
    level: float = 0.0

    def mean_ratios(self, texts: pa.Array) -> np.ndarray:
        """The log-likelihood ratio per word of every text, 0 for texts without words."""
        words = Words.of(texts)
        hashes = words.hashes()
        ratio = np.zeros(len(hashes))
        for known, ratios, found in (
            (self.words, self.word_ratios, hashes),
            (self.pairs, self.pair_ratios, pair_hashes(_previous(words, hashes), hashes)),
        ):
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                ratio = np.where(known[at] == found, ratios[at], ratio)
        total = np.bincount(words.text_of(), ratio, len(words.first) - 1)
        return total / np.maximum(np.diff(words.first), 1)

    def scores(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * means + self.level, -30, 30)))


def fit_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression of ``y`` on one feature, lightly regularised."""
    scale = x.std() or 1.0
    rows = np.c_[x / scale, np.ones(len(x))]
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        ease = np.array([1e-2, 1e-6])
        slope = rows.T @ (weight * (y - p)) - ease * line
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag(ease)
        step = np.linalg.solve(bend, slope)
        line += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0] / scale), float(line[1])


def fit_toxicity(texts: DataFrame, per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Estimate the models from ``texts(doc_id, text, toxic)``; rows with a null label teach nothing.

    At most about ``per_class`` texts of each class are used, drawn by id;
    the weights of the final line restore the classes' true shares.  Without
    texts of both classes every score is the share of toxic labels, or 0.
    """
    texts = texts.filter("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    used = {c: min(1.0, per_class / n) for c, n in counts.items()}
    part = F.when(F.col("toxic") == 1, used.get(1, 1.0)).otherwise(used.get(0, 1.0))
    if min(used.values(), default=1.0) < 1:
        texts = texts.filter(draw("doc_id") <= part)
    texts = stored(texts.select("text", "toxic"), "labelled")
    strongest = log_ratios(stored(expressions(texts), "expressions")).orderBy(F.abs("ratio").desc(), "word", "before")
    rows = strongest.limit(MOST_EXPRESSIONS).toPandas()
    tables = []
    for alone in (False, True):
        some = rows[rows.before.isna() == alone]
        keys = some.word.to_numpy(np.int64).view(np.uint64)
        if not alone:
            keys = pair_hashes(np.array([int(b) for b in some.before], np.int64).view(np.uint64), keys)
        order = np.argsort(keys)
        tables += [keys[order], some.ratio.to_numpy(float)[order]]
    model = ToxicityModel(*tables)
    known = texts.select(plain("text"), "toxic").mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays([pa.array(model.mean_ratios(r.column("text"))), r.column("toxic").cast(pa.int32())], ["x", "y"])
            for b in batches
            for r in runs(b, "text")
        ),
        "x double, y int",
    ).toPandas()
    if len(counts) == 2:
        weight = np.where(known.y == 1, 1 / used[1], 1 / used[0])
        model.slope, model.level = fit_line(known.x.to_numpy(), known.y.to_numpy(float), weight)
    else:
        model.slope, model.level = 0.0, 30.0 if 1 in counts else -30.0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for every row, whatever its text; null counts as empty.

    Columns that ``docs`` has beside ``doc_id`` and ``text`` are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = docs.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                scores = held.value.scores(held.value.mean_ratios(run.column("text")))
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", plain("text")).mapInArrow(of, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document for toxicity by models of the labelled ones outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", HELD_OUT_FOLD))
    return score_toxicity(docs, model).select(
        "doc_id",
        in_fold("doc_id", HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
