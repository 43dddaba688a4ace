"""Find columns whose values occur in other columns, and so foreign keys that no schema declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.integrity import phone_entries
from wardline.sources.schema import TABLE_ORDER
from wardline.sources.tables import Tables, trim_text

NETWORK_TABLES = (*TABLE_ORDER, "nurse_term", "discharge", "registration")


def _kind(dtype: T.DataType) -> str | None:
    """The values a column can be compared with; None for lists and the like."""
    kinds = {T.StringType: "text", T.NumericType: "number", T.DateType: "date", T.TimestampType: "timestamp"}
    return next((kind for cls, kind in kinds.items() if isinstance(dtype, cls)), None)


def _values(table: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, kind, value)`` of every comparable value, in one scan; numbers of equal value look alike."""
    cells = []
    for f in df.schema.fields:
        kind = _kind(f.dataType)
        if kind:
            value = F.col(f.name).cast("decimal(38,6)") if kind == "number" else F.col(f.name)
            name = f"phones.{f.name}" if table == "phones" else f.name
            owner = "person" if table == "phones" else table
            cells.append(
                F.struct(
                    F.lit(owner).alias("table_name"), F.lit(name).alias("column_name"), F.lit(kind).alias("kind"),
                    value.cast("string").alias("value"),
                )
            )
    return df.select(F.inline(F.array(*cells))).filter("value IS NOT NULL")


def included_columns(frames: dict[str, DataFrame], max_missing_percent: float = 5) -> DataFrame:
    """Ordered pairs of columns where nearly all of the child's values occur in the parent.

    All columns share one index of distinct values, each with the columns that
    hold it.  Values with the same columns are summed before any pair is made,
    so the pairs follow from the number of columns and not from the values.
    ``max_missing_percent`` must be below 100.
    """
    if not 0 <= max_missing_percent < 100:
        raise ValueError("max_missing_percent must be at least 0 and below 100")
    values = reduce(DataFrame.unionByName, [_values(name, df) for name, df in frames.items()])
    column = F.struct("table_name", "column_name")
    counted = values.groupBy("kind", "value", column.alias("column")).agg(F.count("*").alias("rows"))
    index = counted.groupBy("kind", "value").agg(F.array_sort(F.collect_list(F.struct("column", "rows"))).alias("held"))
    held = index.select(F.col("held.column").alias("columns"), F.inline("held"))
    held = held.groupBy("columns", F.col("column").alias("child")).agg(F.sum("rows").alias("rows"), F.max("rows").alias("most"))
    pairs = held.select("child", F.explode("columns").alias("parent"), "rows", "most")
    pairs = pairs.groupBy("child", "parent").agg(F.sum("rows").alias("found"), F.max("most").alias("most"))
    # a column's pair with itself holds all its values
    own = F.col("child") == F.col("parent")
    over = lambda side, value: F.expr(f"max(CASE WHEN child = parent THEN {value} END) OVER (PARTITION BY {side})")
    pairs = pairs.withColumns({"child_values": over("child", "found"), "parent_most": over("parent", "most")})
    missing = F.col("child_values") - F.col("found")
    return pairs.filter(~own & (missing * 100 <= F.col("child_values") * max_missing_percent)).select(
        F.col("child.table_name").alias("child_table"),
        F.col("child.column_name").alias("child_column"),
        F.col("parent.table_name").alias("parent_table"),
        F.col("parent.column_name").alias("parent_column"),
        "child_values",
        missing.alias("missing_values"),
        (F.col("parent_most") == 1).alias("parent_unique"),
    )


def inclusion_dependencies(spark: SparkSession, data, max_missing_percent: float = 5) -> DataFrame:
    """Columns of the whole network whose values nearly all occur in another column."""
    t = Tables.of(spark, data)
    frames = {name: trim_text(t.raw(name)) for name in NETWORK_TABLES}
    frames["phones"] = phone_entries(t["person"]).drop("person_id")
    return included_columns(frames, max_missing_percent)
