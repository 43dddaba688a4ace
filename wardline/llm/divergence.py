"""How the sources of a language differ in the words they use.

Every document becomes an exact sparse vector of term counts, and vectors are
summed per language and source.  The sums are compared in whole numbers: a
term's share of a source is ``1 + SCALE * (count + 1) div (total + terms)``, and
two shares ``p`` and ``q`` diverge by ``(p - q) ** 2 div q``.  A source is compared
with every other one of its language and, term by term, with the language as a
whole, which shows boilerplate, markup left in texts and odd topics.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import Words, runs
from wardline.session import shared_root
from wardline.sources.store import stored

# Terms are runs of ASCII letters and of everything beyond ASCII; A-Z is lower-cased.
NO_TERM = np.zeros(256, dtype=bool)
NO_TERM[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
SCALE = 1_000_000_000
MIN_DOCS, TOP_TERMS = 3, 200
# Terms of one vocabulary, about: CountVectorizer passes it through the driver.
VOCABULARY = 4_000_000
# Counts that one task compares, about.
BLOCK = 500_000
GROUP = ["lang", "source"]


def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, terms)`` of texts, with the language and a blank before every term."""
    for batch in batches:
        for part in runs(batch, "text"):
            words = Words.of(part.column("text"), NO_TERM)
            ends = np.cumsum(words.ends - words.starts, dtype=np.int32)
            letters = words.data[~NO_TERM[words.data]]
            terms = pa.StringArray.from_buffers(len(words), pa.py_buffer(np.r_[np.int32(0), ends]), pa.py_buffer(letters))
            langs = part.column("lang").take(pa.array(words.text_of()))
            terms = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pc.binary_join_element_wise(langs, terms, " "))
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("source"), terms], [*GROUP, "terms"])


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS, vocabulary: int = VOCABULARY) -> DataFrame:
    """``(lang, source, term, count)`` of the terms in at least ``min_docs`` documents of their language.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls.  One vectorizer
    serves all languages, since every term carries its own.  Where the
    languages have more than ``vocabulary`` different terms, these are dealt
    into shares by hash and each share has a vectorizer, so that no vocabulary
    outgrows the driver.
    """
    spark = docs.sparkSession
    docs = stored(docs.select(*GROUP, "text").mapInArrow(terms_of, "lang string, source string, terms array<string>"), "terms")
    different = docs.select(F.explode("terms").alias("term")).agg(F.approx_count_distinct("term")).first()[0]
    shares = max(1, math.ceil(different / vocabulary))
    sums = None
    for share in range(shares):
        mine = docs
        if shares > 1:
            mine = docs.withColumn("terms", F.filter("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(shares)) == share))
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=2**31 - 1).fit(mine)
        path = f"{shared_root(spark)}/wardline-llm/vocabulary-{uuid.uuid4().hex}"
        model.save(path)
        names = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("place", "name"))
        vector = F.unwrap_udt("vector")
        held = model.transform(mine).select(*GROUP, vector["indices"].alias("place"), vector["values"].alias("count"))
        held = held.select(*GROUP, F.inline(F.arrays_zip("place", "count")))
        held = held.groupBy(*GROUP, "place").agg(F.sum("count").cast("long").alias("count")).join(names, "place")
        # a term holds no blank, so the last one parts it from its language
        held = held.select(*GROUP, F.substring_index("name", " ", -1).alias("term"), "count")
        sums = held if sums is None else sums.union(held)
    return stored(sums, "term-counts")


def share_of(count, total, terms) -> Column:
    """A term's share of a source in whole parts of ``SCALE``; exact for any count."""
    wide = lambda c, digits: F.col(c).cast(f"decimal({digits},0)") if isinstance(c, str) else c.cast(f"decimal({digits},0)")
    scaled = (wide(count, 19) + F.lit(1)).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", scaled, wide(F.col(total) + F.col(terms), 20))


def divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def shared_terms(block: pa.Table) -> pa.Table:
    """What terms that two sources share add to the sums over the terms of each alone.

    ``block`` holds all counts of some terms: ``lang, source, term, p`` and ``rest``,
    the share of a term that the source lacks.
    """
    column = lambda name: block.column(name).to_numpy()
    between = lambda p, q: (p - q) ** 2 // q
    names = block.column("source").combine_chunks().dictionary_encode()
    source, p, rest = names.indices.to_numpy(), column("p"), column("rest")
    term = block.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(source, kind="stable")
    source, term, p, rest = source[order], term[order], p[order], rest[order]
    edges = np.searchsorted(source, np.arange(len(names.dictionary) + 1))
    ones, others, sums = [], [], []
    other = np.zeros(term.max() + 1, np.int64)
    for k in range(len(names.dictionary)):
        own = slice(edges[k], edges[k + 1])
        other[term[own]] = p[own]
        both = np.flatnonzero(other[term])
        q, q_rest = other[term[both]], rest[edges[k]]
        more = between(p[both], q) - between(rest[both], q) - between(p[both], q_rest) + between(rest[both], q_rest)
        starts = np.flatnonzero(np.diff(source[both], prepend=-1))
        ones.append(source[both][starts])
        others.append(np.full(len(starts), k))
        sums.append(np.add.reduceat(more, starts))
        other[term[own]] = 0
    ones, others = (names.dictionary.take(pa.array(np.concatenate(x))) for x in (ones, others))
    lang = pa.repeat(block.column("lang")[0], len(ones))
    return pa.table({"lang": lang, "source": ones, "item": others, "more": np.concatenate(sums)})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source apart from its language.

    Part ``pair`` ranks all other sources of the language by the divergence
    summed over all its terms, those that neither source has included.  Part
    ``term`` ranks the terms that the source uses more than the language does,
    up to ``top_terms``.  Ranks start at 1, larger values first, ties in
    order of the item's UTF-8 bytes.  Null texts, languages and sources are
    read as empty; repeated rows count as documents of their own, other columns
    are ignored, and an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = term_counts(docs, min_docs)
    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("all"))
    whole = stored(whole, "language-counts")
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    groups = docs.select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("count").alias("total"), F.count("*").alias("own")), GROUP, "left")
    groups = groups.join(langs, "lang", "left").fillna(0, ["total", "own", "terms", "lang_total"])
    rest = F.when(F.col("terms") > 0, share_of(F.lit(0), "total", "terms"))  # null without terms
    groups = stored(groups.withColumn("rest", rest), "sources")
    shares = counts.join(groups, GROUP).withColumn("p", share_of("count", "total", "terms"))
    shares = stored(shares.select(*GROUP, "term", "p", "rest", "terms", "lang_total"), "shares")

    terms = shares.join(whole, ["lang", "term"]).withColumn("q", share_of("all", "lang_total", "terms"))
    terms = terms.filter("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), divergence("p", "q").alias("value"))

    # every pair sums over the terms of one source, then of the other, as if they shared none
    alike = shares.groupBy(*GROUP, "p").agg(F.count("*").alias("n"))
    one = groups.select("lang", "source", F.col("rest").alias("p0"), F.col("own").alias("own_p"), "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("q0"), F.col("own").alias("own_q"))
    from_one = alike.join(other, "lang").groupBy(*GROUP, "item").agg(F.sum(F.col("n") * divergence("p", "q0")).alias("a"))
    from_other = alike.withColumnsRenamed({"source": "item", "p": "q"}).join(one, "lang")
    from_other = from_other.groupBy(*GROUP, "item").agg(F.sum(F.col("n") * divergence("p0", "q")).alias("b"))
    blocks = max(1, math.ceil(shares.count() / BLOCK))
    blocked = shares.select(*GROUP, "term", "p", "rest", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    both = blocked.groupBy("lang", "block").applyInArrow(shared_terms, "lang string, source string, item string, more long")
    both = both.groupBy(*GROUP, "item").agg(F.sum("more").alias("c"))
    pairs = one.join(other, "lang").filter("source <> item")
    for part in (from_one, from_other, both):
        pairs = pairs.join(part, [*GROUP, "item"], "left")
    neither = F.expr("terms - own_p - own_q") * divergence("p0", "q0")
    value = neither + F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0)) + F.coalesce("c", F.lit(0))
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce(value, F.lit(0)).alias("value"))

    order = F.expr("row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)")
    best = terms.withColumn("rank", order).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", order).union(best)


def source_audit(spark: SparkSession, data: str) -> DataFrame:
    """Compare the sources of all documents within their languages."""
    return source_divergence(spark.read.parquet(f"{data}/documents.parquet"))
