"""Relational operators that SQL states in one clause but Spark has no verb for.

All of them are compositions of joins and aggregations, so partial
aggregation, shuffles and broadcasts stay with Catalyst.  None of them uses a
cross join or sorts a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def row_count(df: DataFrame) -> Column:
    """The number of rows of ``df`` as a scalar subquery column (no cross join)."""
    return df.select(F.count(F.lit(1))).scalar()


def top_with_ties(df: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``measure`` equals the largest ``measure`` (per ``by`` group), ties kept.

    ``x >= ALL (...)`` over the same rows.  The maximum is an aggregate, so a
    group with many rows is reduced map-side before it meets a shuffle; the
    maxima are semi-joined back on the group key and the value.  Both sides
    come from the same plan, so Spark computes ``df`` once and reuses its
    exchange; the single-row global maximum is broadcast.
    """
    by = list(by)
    best = df.groupBy(*by).agg(F.max(measure).alias(measure))
    return df.join(best, on=[*by, measure], how="left_semi").select(*df.columns)


def ge_all(df: DataFrame, value: str, others: DataFrame, other_value: str) -> DataFrame:
    """Rows of ``df`` with ``value >= ALL (SELECT other_value FROM others)``.

    SQL's quantified comparison: an empty ``others`` keeps every row (nulls
    too); a null among ``others`` keeps none; otherwise the row must not be
    null and must reach the maximum.
    """
    stats = others.select(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.count(other_value).alias("non_null"),
            F.max(other_value).alias("top"),
        )
    ).scalar()
    n, non_null, top = stats.getField("n"), stats.getField("non_null"), stats.getField("top")
    keep = (n == 0) | ((n == non_null) & (F.col(value) >= top))
    return df.filter(F.coalesce(keep, F.lit(False)))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(int(k))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, order: Sequence[Column], position: str = "position"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1.

    Meant for groups whose size is bounded by a lookup table (drugs of a
    category and the like); the window sorts each group within one task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= int(k))


def divide(
    dividend: DataFrame, key: Sequence[str], value: str, divisor, divisor_value: str | None = None
) -> DataFrame:
    """Relational division: the ``key`` values of ``dividend`` paired with every divisor value.

    ``divisor`` is a list of values or a DataFrame whose ``divisor_value``
    column holds them.  A key qualifies when its distinct matching values
    number as many as the distinct divisor values; an empty divisor returns
    every key.  A list becomes an ``isin`` filter; a DataFrame divisor is
    broadcast after its size is checked, so the (key, value) pairs are never
    shuffled by value, where a popular value would gather in one task.
    """
    key = list(key)
    everyone = dividend.select(*key).distinct()
    if isinstance(divisor, DataFrame):
        wanted = divisor.select(F.col(divisor_value).alias(value)).dropna().distinct()
        pairs = dividend.select(*key, value).join(bounded_broadcast(wanted), value, "left_semi")
        need = row_count(wanted)
    else:
        values = list(dict.fromkeys(v for v in divisor if v is not None))
        if not values:
            return everyone
        pairs = dividend.select(*key, value).filter(F.col(value).isin(*values))
        need = F.lit(len(values))
    counts = pairs.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("_matched"))
    if isinstance(divisor, DataFrame):
        # The divisor may turn out empty, and then every key qualifies.
        counts = everyone.join(counts, on=key, how="left").select(
            *key, F.coalesce(F.col("_matched"), F.lit(0)).alias("_matched")
        )
    return counts.filter(F.col("_matched") == need).select(*key)


# Largest table a job broadcasts on its own authority: a few hundred
# megabytes of narrow lookup rows at most.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    For joins Spark cannot size on its own, such as a static table joined to
    every micro-batch of a stream.  The bound is checked by counting at most
    ``max_rows + 1`` rows; a larger table is left to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
