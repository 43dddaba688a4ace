"""Access to the raw hospital-network tables.

``Tables`` reads one folder holding ``<name>.parquet`` per table, or wraps
DataFrames built elsewhere.  ``tables.raw(name)`` is the table as stored;
``tables[name]`` is the same table with trailing blanks removed from every
text value (including the entries of ``person.phones``), which is how every
report compares text.  Both are lazy: Catalyst prunes the columns a job does
not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.sources.schema import TABLES, stored_ddl


def trim_text(df: DataFrame) -> DataFrame:
    """Remove trailing blanks from every string column and from the phone entries."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.rtrim(F.col(f.name)).alias(f.name))
        elif f.name == "phones" and isinstance(f.dataType, T.ArrayType):
            cols.append(
                F.transform(
                    F.col(f.name),
                    lambda e: F.struct(
                        F.rtrim(e["phone_number"]).alias("phone_number"),
                        F.rtrim(e["phone_type"]).alias("phone_type"),
                    ),
                ).alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def text_equals(column: str, value: str) -> Column:
    """``rtrim(column) = value`` over a raw column, with a prefix test Parquet can use.

    The prefix test is implied by the equality; it lets the scan skip row
    groups whose statistics exclude the value, which a filter on ``rtrim``
    alone cannot do.
    """
    c = F.col(column)
    return c.startswith(value) & (F.rtrim(c) == F.lit(value))


def text_in(column: str, values) -> Column:
    """``rtrim(column) IN values`` over a raw column, with pushable prefix tests."""
    values = list(values)
    c = F.col(column)
    if not values:
        return F.lit(False)
    prefix = c.startswith(values[0])
    for v in values[1:]:
        prefix = prefix | c.startswith(v)
    return prefix & F.rtrim(c).isin(*values)


class Tables(Mapping):
    """The twelve tables of one data folder, or DataFrames given directly."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/") if data_dir else None
        self._frames = dict(frames or {})
        self._frames_name = f"frames-{uuid.uuid4().hex}"
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data) -> "Tables":
        """Accept a folder path or an existing ``Tables``."""
        if isinstance(data, Tables):
            return data
        return cls(spark, data_dir=str(data))

    @property
    def source(self) -> str:
        """A name for the input, used to key output folders."""
        return self.data_dir or self._frames_name

    def path(self, name: str) -> str:
        if not self.data_dir:
            raise ValueError(f"table {name} has no stored path")
        return f"{self.data_dir}/{name}.parquet"

    def raw(self, name: str, where: Column | None = None) -> DataFrame:
        """The table as stored, optionally filtered before anything else.

        Stored tables are read under their declared schema, so no file
        footer is opened to infer one, and each table is read once per
        ``Tables``.
        """
        if name in self._frames:
            df = self._frames[name]
        else:
            if name not in self._raw:
                reader = self.spark.read
                if name in TABLES:
                    reader = reader.schema(stored_ddl(name))
                self._raw[name] = reader.parquet(self.path(name))
            df = self._raw[name]
        return df.filter(where) if where is not None else df

    def clean(self, name: str, where: Column | None = None) -> DataFrame:
        """The table with trailing blanks removed from text; ``where`` applies to raw columns."""
        if where is not None:
            return trim_text(self.raw(name, where))
        if name not in self._clean:
            self._clean[name] = trim_text(self.raw(name))
        return self._clean[name]

    def names(self) -> list[str]:
        """The tables this ``Tables`` can give: all for a folder, the given ones for frames."""
        if self.data_dir:
            return list(TABLES)
        return [n for n in TABLES if n in self._frames]

    def __getitem__(self, name: str) -> DataFrame:
        return self.clean(name)

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
