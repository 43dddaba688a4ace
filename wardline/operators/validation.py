"""Validated loading: split a batch into accepted rows and rejected rows with reasons.

Each rule is a named boolean column.  A row's ``reasons`` lists the names of
the rules it breaks, in rule order; ``accepted`` is true when it breaks none.
Flags that need other rows are computed with joins, not windows, so a key
shared by a huge number of rows is reduced map-side and never sorted in one
task:

* ``duplicate_flag``: keys occurring on more than one batch row (a grouped
  count, then a join of the repeated keys back to the batch);
* ``presence_flag``: whether a key exists in a parent table (a left join to
  the parent's distinct keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_flag(batch: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Add boolean ``name``: the row's key (no null part) occurs on more than one batch row."""
    key = list(key)
    repeated = (
        batch.dropna(subset=key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*key, F.lit(True).alias(name))
    )
    return batch.join(repeated, on=key, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def presence_flag(
    batch: DataFrame, key: Sequence[str], parent: DataFrame, parent_key: Sequence[str], name: str
) -> DataFrame:
    """Add boolean ``name``: the row's key is found in ``parent`` (false when a key part is null)."""
    key, parent_key = list(key), list(parent_key)
    keys = (
        parent.select(*[F.col(p).alias(k) for p, k in zip(parent_key, key)])
        .dropna()
        .distinct()
        .withColumn(name, F.lit(True))
    )
    return batch.join(keys, on=key, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """The names of the rules that are broken, in order (a rule's column is true when it is)."""
    found = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.array_compact(found)


def with_reasons(batch: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``accepted`` and ``reasons`` from named rules."""
    return batch.withColumn("reasons", broken_rules(rules)).withColumn("accepted", F.size("reasons") == 0)
