"""Integrity operators: the declared rules of the model as whole-table Spark jobs.

A database enforces NOT NULL, keys, CHECK domains and foreign keys on every
write; Parquet enforces none of them.  These operators find violations in
bulk instead.  Each takes DataFrames (already trimmed where text matters)
and returns a lazy DataFrame of violations or counts.

Scale notes: key and foreign-key checks read the key columns alone and count
rows per key before anything else, so a key that a third of all rows carry is
one row in what follows.  Whole rows are fetched afterwards, by the few keys
found (``key_text`` names them), and need no shuffle while those are few.  Where
they are many, a filter of fixed size keeps nearly all other rows out of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Bits of the filter that rows pass before they are joined with the keys wanted: a million words at most, whatever the input.
FILTER_BITS = 1 << 26


def phone_entries(person: DataFrame) -> DataFrame:
    """One row per entry of ``person.phones``: person_id, phone_number, phone_type."""
    return person.select("person_id", F.explode("phones").alias("_e")).select(
        "person_id", F.col("_e.phone_number").alias("phone_number"), F.col("_e.phone_type").alias("phone_type")
    )


def count_rules(df: DataFrame, table: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """(check, table_name, column_name, violations) of every rule ``(check, column, condition)``, in one scan.

    ``violations`` is the number of rows for which the condition holds.
    """
    sums = df.agg(*[F.count(F.when(broken, 1)).alias(f"c{i}") for i, (_, _, broken) in enumerate(rules)])
    counted = F.array(
        *[
            F.struct(
                F.lit(check).alias("check"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(f"c{i}").alias("violations"),
            )
            for i, (check, column, _) in enumerate(rules)
        ]
    )
    return sums.select(F.inline(counted))


def key_text(columns: Sequence[str]) -> Column:
    """A key as one JSON text, by which keys of different tables fit one column.

    A key with a null part has a text that no complete key has.
    """
    return F.to_json(F.struct(*columns))


def rows_with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose values in the columns of ``keys`` stand in ``keys``, which has each once and no nulls.

    One bit is set for every key.  Rows without theirs are dropped where they
    are read, so only the rows wanted, and few others, are shuffled.  Spark
    would move a semi join below the filter; it leaves an inner one in place.
    """
    place = F.pmod(F.xxhash64(*keys.columns), F.lit(FILTER_BITS))
    places = {"_word": F.shiftright(place, 6), "_bit": place.bitwiseAND(F.lit(63)).cast("int")}
    held = keys.withColumns(places).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    some = rows.withColumns(places).join(F.broadcast(held), "_word").filter("shiftright(_bits, _bit) & 1 = 1")
    return some.select(*rows.columns).join(keys, keys.columns).select(*rows.columns)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``key`` values (all parts non-null) on more than one row, with their number of ``rows``."""
    key = list(key)
    return df.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def domain_violations(values: DataFrame, table: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, violations) for non-null values outside ``allowed``."""
    v = F.col(column)
    return (
        values.filter(v.isNotNull() & ~v.isin(*allowed))
        .groupBy(v.alias("value"))
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "violations")
    )


def orphan_keys(
    child: DataFrame, child_columns: Sequence[str], parent: DataFrame, parent_columns: Sequence[str]
) -> DataFrame:
    """Key values of ``child`` (all parts non-null) that match no parent row, with their number of ``rows``.

    Both sides are counted in one aggregation, which holds one entry a key; a
    join would hold either side's keys twice, aggregated and sorted.
    """
    columns = list(child_columns)
    held = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_columns, columns)])
    sides = child.select(*columns, F.lit(1).alias("_row")).union(held.select(*columns, F.lit(None).cast("int").alias("_row")))
    # a parent row has no ``_row``, so the key has more rows than it has children
    counts = sides.dropna(subset=columns).groupBy(*columns).agg(F.count("_row").alias("rows"), F.count(F.lit(1)).alias("_all"))
    return counts.filter("rows = _all").drop("_all")


def orphan_count(
    child: DataFrame, child_columns: Sequence[str], parent: DataFrame, parent_columns: Sequence[str]
) -> DataFrame:
    """One row, ``orphan_rows``: the number of orphan child rows."""
    missing = orphan_keys(child, child_columns, parent, parent_columns)
    return missing.select(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def missing_children(
    parent: DataFrame, parent_columns: Sequence[str], child: DataFrame, child_columns: Sequence[str]
) -> DataFrame:
    """Parent rows with no child row carrying their key."""
    parent_columns, child_columns = list(parent_columns), list(child_columns)
    keys = child.select(*[F.col(c).alias(p) for c, p in zip(child_columns, parent_columns)]).distinct()
    return parent.join(keys, on=parent_columns, how="left_anti")
