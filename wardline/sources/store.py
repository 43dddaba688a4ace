"""Writing job outputs: snapshots, detail tables and batch-keyed appends."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.session import output_dir, shared_root

# Whether Spark removes a query's shuffle files when the query ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def job_folder(spark: SparkSession, job: str, tables, out_dir: str | None) -> str:
    """``out_dir`` when given, else the job's stable folder for this input."""
    return out_dir.rstrip("/") if out_dir else output_dir(spark, job, tables.source)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what a previous run wrote, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    The table cuts the lineage: whatever uses it, and however often, reads
    files that survive a lost executor instead of computing ``df`` again.  What
    was shuffled to make it is not needed any more and leaves the disks at once.
    """
    path = f"{shared_root(df.sparkSession)}/wardline-stored/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path`` under ``schema``; no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_batch(df: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Add ``df`` to the table at ``path`` as batch ``batch_id`` and read the batch back.

    The batch has its own partition folder, which is replaced as a whole, also
    by a batch without rows.  A rerun thus neither appends a row twice nor
    leaves an old one behind.
    """
    return replace_table(df, f"{path}/batch_id={batch_id}")


def table_generation(spark: SparkSession, table_path: str, log_path: str) -> int:
    """How often files of a stored table were replaced or removed since the first call.

    ``log_path`` keeps the files seen so far with their size and time of
    change.  New files leave the generation as it is: a job can add them to
    what it has.  A file that changed or went makes the next generation, for
    which a job must start afresh.
    """
    version = ["path", "modificationTime", "length"]
    now = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path).select(*version)
    log = read_or_empty(
        spark, log_path, "path string, modificationTime timestamp, length bigint, generation int"
    )
    last = log.agg(F.max("generation")).first()[0] or 0
    seen = log.filter(F.col("generation") == last)
    if not seen.join(now, version, "left_anti").isEmpty():
        last += 1
        seen = seen.limit(0)
    added = now.join(seen, version, "left_anti").withColumn("generation", F.lit(last))
    added.coalesce(1).write.mode("append").parquet(log_path)
    return last


def replace_tables(frames: dict[str, DataFrame], folder: str, parallel: int = 4) -> dict[str, DataFrame]:
    """Write each DataFrame to ``folder/<name>`` (replacing earlier output) and read them back.

    The writes are independent, so up to ``parallel`` run at once from
    separate threads and Spark schedules their jobs side by side.
    """
    names = list(frames)
    with ThreadPoolExecutor(max_workers=max(1, int(parallel))) as pool:
        written = pool.map(lambda n: replace_table(frames[n], f"{folder}/{n}"), names)
        return dict(zip(names, written))
