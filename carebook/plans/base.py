"""Row selections every clinical plan starts from.

Filters are applied before joins so Parquet pushes them into the scan, and
exact repeats of an obs row are removed only where a plan emits one row per
obs; aggregates that are idempotent (min, max, bit_or, sets) skip that step.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import as_of_ts
from carebook.sources.tables import Tables

# Dimension tables are broadcast only after their row count is checked.
BROADCAST_MAX_ROWS = 200_000
_small_checked: dict[tuple[int, int], bool] = {}
# Plans that handle whole obs rows deal them over tasks of about this many.
ROWS_PER_TASK = 500_000
# Up to this many patients, their ids alone are broadcast.
BROADCAST_MAX_PATIENTS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise return it as is.

    The count runs once per distinct plan (by its semantic hash). Beyond the
    bound Spark falls back to a shuffled join, so a dimension that grows never
    lands whole in memory.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _small_checked:
        _small_checked[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _small_checked[key] else df


def deal_out(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Rows selected from ``table``, hashed by ``keys`` over enough tasks that the memory of one does not grow with the table.

    The number of tasks follows from the table's row count, which Parquet files hold in their footers. A table
    of at most ``ROWS_PER_TASK`` rows a core is left to Spark's own shuffles.
    """
    spark = df.sparkSession
    parts = math.ceil(table.count() / ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted (a null flag counts as live)."""
    return df.filter(~F.coalesce(F.col("voided"), F.lit(False)))


def live_people(t: Tables) -> DataFrame:
    """``person_id`` of people who are live persons and live patients."""
    people = live(t.person).select("person_id")
    patients = live(t.patient).select(F.col("patient_id").alias("person_id"))
    return people.join(patients, "person_id", "left_semi")


def obs_where(t: Tables, cond: Column | None = None, concepts: Iterable[int] | None = None) -> DataFrame:
    """Live obs rows, optionally limited to concepts and a condition (pushed to the scan)."""
    df = live(t.obs)
    if concepts is not None:
        df = df.filter(F.col("concept_id").isin(list(concepts)))
    if cond is not None:
        df = df.filter(cond)
    return df


def live_obs(t: Tables, cond: Column | None = None, concepts: Iterable[int] | None = None,
             distinct: bool = True) -> DataFrame:
    """Obs live at every level (obs, encounter, person, patient) with encounter columns.

    The obs side is filtered before the join. Exact repeats are removed on
    ``(encounter_id, obs_id)``: copies share their encounter, so the key is
    equivalent to ``obs_id`` and reuses the join's partitioning (no extra shuffle).
    The people are hashed, by broadcast or by shuffle, so the obs are not sorted a second time.
    """
    enc = live(t.encounter).select(
        "encounter_id", "encounter_type", "form_id", "encounter_datetime",
        F.col("location_id").alias("encounter_location_id"),
        F.col("patient_id").alias("encounter_patient_id"))
    obs = obs_where(t, cond, concepts).drop("voided").filter(F.col("encounter_id").isNotNull())
    people = live_people(t)
    if not distinct:
        return obs.join(enc, "encounter_id").join(people, "person_id", "left_semi")
    people = people.hint("broadcast" if t.patient.count() <= BROADCAST_MAX_PATIENTS else "shuffle_hash")
    return (deal_out(obs, t.obs, "encounter_id").join(enc, "encounter_id").dropDuplicates(["encounter_id", "obs_id"])
            .join(people, "person_id", "left_semi"))


def test_people(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """People flagged as test or training records by a live attribute.

    The value compares like the source database's default collation: case and
    trailing spaces are ignored, leading spaces are not.
    """
    return (live(t.person_attribute)
            .filter((F.col("person_attribute_type_id") == codes.test_patient_attribute)
                    & (F.lower(F.rtrim(F.col("value"))) == "true"))
            .select("person_id").distinct())


def exclude_test_patients(df: DataFrame, t: Tables, key: str = "person_id",
                          codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Drop rows of ``df`` whose ``key`` names a test record."""
    tests = test_people(t, codes).withColumnRenamed("person_id", key)
    return df.join(tests, key, "left_anti")


def facility_sites(t: Tables) -> DataFrame:
    """``(facility_id, location_id)`` for every site of every facility, retired ones too."""
    sites = (t.facility.select("facility_id", F.explode("location_ids").alias("location_id"))
             .filter(F.col("location_id").isNotNull()).distinct())
    return broadcast_if_small(sites)


def facilities(t: Tables) -> DataFrame:
    return broadcast_if_small(t.facility.select("facility_id", "code", "retired", "name"))


def on_dates(rows: DataFrame, since: Column, dates: Sequence[dt.date]) -> DataFrame:
    """Each row once per date, as ``as_of``, from the first date at or after ``since``; a null time gives no rows."""
    days = F.array(*[F.lit(d) for d in sorted(set(dates))])
    return rows.withColumn("as_of", F.explode(F.filter(days, lambda d: as_of_ts(d) >= since)))
