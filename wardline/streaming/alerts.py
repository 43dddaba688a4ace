"""Alerts raised from the admission stream as soon as it shows that a patient is back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardline.sources.store import job_folder
from wardline.sources.tables import Tables
from wardline.streaming.feeds import open_feed
from wardline.streaming.jobs import FILES_PER_BATCH, run_totals

ALERT = "patient_id long, day int, previous int, alerted long"
# Patients share this many entries of the stream's state, so its calls and entries stay as many however many patients there are.
STATE_GROUPS = 4096


def alerts(patient: np.ndarray, day: np.ndarray, known: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``found, previous, alerted``: which admissions are readmissions, the day of the one before, and when both were known.

    Admissions come in order of patient and day, one of each, with the time
    from which each was ``known``.  An alert needs the readmission and any
    admission within ``days`` before it.
    """
    earliest = np.full(len(day), np.iinfo(np.int64).max)
    back, i = 1, np.arange(len(day))
    while len(i):
        i = i[i >= back]
        i = i[(patient[i] == patient[i - back]) & (day[i] - day[i - back] <= days)]
        earliest[i] = np.minimum(earliest[i], known[i - back])
        back += 1
    return earliest < np.iinfo(np.int64).max, np.roll(day, 1), np.maximum(known, earliest)


def changed_alerts(held: np.ndarray, new: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """All admissions after ``new`` ones joined those ``held``, and the alerts that these add or change.

    Admissions are columns of patient, day and time known; those returned and
    those held are in order, one a day and patient, known from the earliest time.
    """
    both = np.concatenate([held, new], axis=1)
    order = np.lexsort(both[::-1])
    patient, day, known = both[:, order]
    first = np.ones(len(order), bool)
    first[1:] = (patient[1:] != patient[:-1]) | (day[1:] != day[:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(first) - 1
    patient, day, known = merged = both[:, order[first]]
    found, previous, alerted = alerts(*merged, days)
    old, *before = alerts(*held, days)
    same = np.zeros(len(day), bool)
    at = place[: held.shape[1]]
    same[at] = old & (before[0] == previous[at]) & (before[1] == alerted[at])
    some = found & ~same
    return merged, np.stack([patient, day, previous, alerted])[:, some]


def readmission_alerts_stream(
    spark: SparkSession,
    data,
    days: int = 30,
    feed_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Readmissions within ``days`` days, with the time at which the feed first showed each.

    The stream keeps, per patient, the days of admission and since when each is
    known: at most one entry a day, however many rows arrive.  Patients are kept
    in ``STATE_GROUPS`` groups, each updated in one go.  The stream writes the
    alerts that a micro-batch adds or changes; the newest per admission are
    returned.  State has no watermark, since a row months late can still raise
    an alert or change the previous date.
    """
    t = Tables.of(spark, data)
    folder = job_folder(spark, f"readmission_alerts_stream-{days}", t, out_dir)
    rows, folder = open_feed(spark, t, "admission", feed_dir, folder, files_per_batch)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(state.get[0], np.int64).reshape(3, -1) if state.exists else np.zeros((3, 0), np.int64)
        new = np.concatenate([frame[["patient_id", "day", "known"]].to_numpy(np.int64).T for frame in frames], axis=1)
        held, changed = changed_alerts(held, new, days)
        state.update((held.tobytes(),))
        yield pd.DataFrame(changed.T, columns=["patient_id", "day", "previous", "alerted"])

    seen = rows.select("patient_id", F.unix_date("admission_date").alias("day"), F.unix_micros("recorded_at").alias("known"))
    seen = seen.withColumn("patients", F.pmod(F.xxhash64("patient_id"), F.lit(STATE_GROUPS)))
    raised = seen.groupBy("patients").applyInPandasWithState(update, ALERT, "held binary", "update", GroupStateTimeout.NoTimeout)
    newest = run_totals(raised, folder, ["patient_id", "day"])
    return newest.select(
        "patient_id",
        F.date_from_unix_date("day").alias("admission_date"),
        F.date_from_unix_date("previous").alias("previous_date"),
        (F.col("day") - F.col("previous")).alias("gap_days"),
        F.timestamp_micros("alerted").alias("alerted_at"),
    )


READMISSION_ALERTS_SQL = """
WITH a AS (SELECT patient_id, admission_date, min(recorded_at) AS known FROM admission GROUP BY ALL)
SELECT a.patient_id, a.admission_date, max(b.admission_date) AS previous_date,
       CAST(a.admission_date - max(b.admission_date) AS INT) AS gap_days, greatest(a.known, min(b.known)) AS alerted_at
FROM a JOIN a b ON a.patient_id = b.patient_id AND b.admission_date BETWEEN a.admission_date - 30 AND a.admission_date - 1
GROUP BY a.patient_id, a.admission_date, a.known
"""
