"""Current-state tables kept by keyed merges.

``upsert_admissions`` streams the admission feed and merges every
micro-batch into a current table with one row per (patient, admission date): the
most recently recorded version wins.  ``current_diagnoses`` reduces
diagnosis records to the latest diagnosis per (patient, physician).
``admission_history`` keeps all versions of an admission with their periods.
All store their table partitioned so a batch rewrites only what it touches,
and survive a stop at any point: applying a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.expressions import month_start
from wardline.operators.merge import asc_nulls_last, desc_time_nulls_last, merge_batch, read_merged
from wardline.sources.store import job_folder, table_generation
from wardline.sources.tables import Tables, trim_text
from wardline.streaming.feeds import open_feed, run_to_end

ADMISSION_COLUMNS = ["patient_id", "admission_date", "priority", "hospital_name", "recorded_at"]
DIAGNOSIS_COLUMNS = ["patient_id", "physician_id", "disease", "diagnosis_date", "prognosis"]
DIAGNOSIS_BUCKETS = 32
# Feed files merged per micro-batch.
FEED_FILES_PER_BATCH = 64


def admission_ranking():
    """Latest recorded_at first, then the smallest priority, then the smallest hospital, nulls last."""
    return [
        *desc_time_nulls_last("recorded_at"),
        *asc_nulls_last("priority"),
        *asc_nulls_last("hospital_name"),
    ]


def upsert_admissions(
    spark: SparkSession,
    data,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int = FEED_FILES_PER_BATCH,
) -> DataFrame:
    """Merge the admission feed into the current admissions table, latest recorded version winning.

    The feed is read as a stream (``feed_dir``, by default the stored
    admission table); every micro-batch is merged into the current
    table in ``foreachBatch``.  The table is partitioned by admission month,
    so a micro-batch reads and rewrites only the months it touches.  The
    stream's checkpoint records which files were merged.  Any split of the feed
    into micro-batches, and any replay of one, gives the same table.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "upsert_admissions", t, out_dir)
    rows, folder = open_feed(spark, t, "admission", feed_dir, folder, files_per_batch)
    feed = trim_text(rows).select(*ADMISSION_COLUMNS).withColumn("month", month_start("admission_date"))
    current = f"{folder}/current"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(
            batch.sparkSession, current, batch, ["patient_id", "admission_date"], admission_ranking(), "month"
        )

    query = (
        feed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_merged(spark, current, feed, "month").select(*ADMISSION_COLUMNS)


UPSERT_ADMISSIONS_SQL = """
WITH a AS (SELECT patient_id, admission_date, rtrim(priority) AS priority, rtrim(hospital_name) AS hospital_name,
                  recorded_at FROM admission),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id, admission_date
                                   ORDER BY recorded_at DESC, priority NULLS LAST, hospital_name NULLS LAST) AS rn
      FROM a)
SELECT patient_id, admission_date, priority, hospital_name, recorded_at FROM r WHERE rn = 1
"""


def admission_versions(reports: DataFrame) -> DataFrame:
    """The periods of each admission, from reports that are one per key and ``recorded_at``.

    A report opens a version where it differs from the one before it.
    """
    of = "OVER (PARTITION BY patient_id, admission_date ORDER BY recorded_at)"
    state = F.struct("priority", "hospital_name")
    reports = reports.withColumn("state", state).withColumn("before", F.expr(f"lag(state) {of}"))
    opened = reports.filter(~F.col("state").eqNullSafe(F.col("before")))
    return opened.select(
        "patient_id",
        "admission_date",
        "priority",
        "hospital_name",
        F.col("recorded_at").alias("valid_from"),
        F.expr(f"lead(recorded_at) {of}").alias("valid_to"),
    )


def admission_history(
    spark: SparkSession,
    data,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int = FEED_FILES_PER_BATCH,
) -> DataFrame:
    """Every version of each admission with the period in which it was current.

    The feed is merged like in ``upsert_admissions``, but each report stays:
    a copy that changes nothing today opens a version once a late row comes to
    stand before it.  Periods are therefore drawn from the stored reports,
    and no split, order or replay of batches changes them.  Of reports with one
    ``recorded_at``, the smallest priority, then hospital, counts.  To see the
    admissions as of a day, keep the versions that began before it and had not
    ended.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "admission_history", t, out_dir)
    rows, folder = open_feed(spark, t, "admission", feed_dir, folder, files_per_batch)
    feed = trim_text(rows).select(*ADMISSION_COLUMNS).withColumn("month", month_start("admission_date"))
    ranking = [*asc_nulls_last("priority"), *asc_nulls_last("hospital_name")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(
            batch.sparkSession, f"{folder}/reports", batch, ["patient_id", "admission_date", "recorded_at"], ranking, "month"
        )

    query = (
        feed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return admission_versions(read_merged(spark, f"{folder}/reports", feed, "month"))


ADMISSION_HISTORY_SQL = """
WITH a AS (SELECT patient_id, admission_date, recorded_at, rtrim(priority) AS priority, rtrim(hospital_name) AS hospital_name
           FROM admission),
o AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date, recorded_at
                                                 ORDER BY priority NULLS LAST, hospital_name NULLS LAST) = 1),
v AS (SELECT * FROM o WINDOW w AS (PARTITION BY patient_id, admission_date ORDER BY recorded_at)
      QUALIFY row_number() OVER w = 1 OR priority IS DISTINCT FROM lag(priority) OVER w
           OR hospital_name IS DISTINCT FROM lag(hospital_name) OVER w)
SELECT patient_id, admission_date, priority, hospital_name, recorded_at AS valid_from,
       lead(recorded_at) OVER (PARTITION BY patient_id, admission_date ORDER BY recorded_at) AS valid_to FROM v
"""


def diagnosis_ranking():
    """Latest diagnosis_date first (missing dates last), then the smallest disease, then prognosis."""
    return [
        *desc_time_nulls_last("diagnosis_date"),
        *asc_nulls_last("disease"),
        *asc_nulls_last("prognosis"),
    ]


def current_diagnoses(spark: SparkSession, data, out_dir: str | None = None) -> DataFrame:
    """Reduce diagnosis records to the latest diagnosis per (patient, physician), merged into a stored table.

    Latest date wins (a missing date counts as earliest); ties go to the
    smallest disease, then the smallest prognosis, nulls last.  Rows added to
    the stored table are merged; once some of its files are replaced, the
    current table is built afresh.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, "current_diagnoses", t, out_dir)
    batch = t["diagnosis"].select(*DIAGNOSIS_COLUMNS).withColumn(
        "bucket", F.pmod(F.xxhash64("patient_id"), F.lit(DIAGNOSIS_BUCKETS)).cast("int")
    )
    if t.data_dir:
        folder = f"{folder}/generation-{table_generation(spark, t.path('diagnosis'), f'{folder}/files')}"
    current = f"{folder}/current"
    merge_batch(spark, current, batch, ["patient_id", "physician_id"], diagnosis_ranking(), "bucket")
    return read_merged(spark, current, batch, "bucket").select(*DIAGNOSIS_COLUMNS)


CURRENT_DIAGNOSES_SQL = """
WITH d AS (SELECT patient_id, physician_id, rtrim(disease) AS disease, diagnosis_date, rtrim(prognosis) AS prognosis
           FROM diagnosis),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id, physician_id
                                   ORDER BY diagnosis_date DESC NULLS LAST, disease NULLS LAST, prognosis NULLS LAST) AS rn
      FROM d)
SELECT patient_id, physician_id, disease, diagnosis_date, prognosis FROM r WHERE rn = 1
"""
