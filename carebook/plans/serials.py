"""Register serial numbers and register row order.

Serials and row order are numbered per facility (and month) with window
``row_number`` over a total order that ends in ``person_id``, so reruns and
repartitioning give the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import as_of_ts
from carebook.operators.numbering import number_rows_split
from carebook.plans.base import facilities, live

TRANSFER_IN = "Transfer In"


def art_start_date(enrollment: DataFrame, as_of) -> DataFrame:
    """Per enrolled patient, ``first_arv_date`` when it is on or before ``as_of``, else null."""
    cut = as_of_ts(as_of)
    return enrollment.select("patient_id", F.when(F.col("first_arv_date") <= cut, F.col("first_arv_date"))
                             .alias("art_start_date"))


def art_serial(cohort_status: DataFrame, enrollment: DataFrame) -> DataFrame:
    """1, 2, ... by ART start within facility and start month; transfers get 'Transfer In'.

    ``cohort_status`` is the ART cohort with ``transfer_in``. Transfers are
    numbered in their own window partition, so they use up no number.
    """
    enr = enrollment.select(F.col("patient_id").alias("person_id"), "first_arv_date")
    df = cohort_status.join(enr, "person_id", "left").withColumn(
        "_month", F.date_format("first_arv_date", "yyyy-MM"))
    day = F.to_date("first_arv_date")
    df = number_rows_split(df, ["facility_id", "_month", "transfer_in"],
                           [("_day", day, F.col("_day").asc_nulls_last())],
                           [F.col("first_arv_date").asc_nulls_last(), F.col("person_id")], "_n")
    return df.select("facility_id", "person_id", "transfer_in", "first_arv_date",
                     F.when(F.col("transfer_in"), F.lit(TRANSFER_IN)).otherwise(F.col("_n").cast("string"))
                     .alias("serial"))


def order_art_register(rows: DataFrame) -> DataFrame:
    """Row order within a facility: start month, transfers first, start date, serial as text, person."""
    return number_rows_split(rows, ["facility_id"], [
        ("_ym", F.date_format("art_start_date", "yyyy-MM"), F.col("_ym").asc_nulls_last()),
        ("_tin", F.col("transfer_in"), F.col("_tin").desc_nulls_last())], [
        F.date_format("art_start_date", "yyyy-MM").asc_nulls_last(),
        F.col("transfer_in").desc_nulls_last(),
        F.col("art_start_date").asc_nulls_last(),
        F.col("serial").asc_nulls_last(),
        F.col("person_id").asc_nulls_last()])


def ccc_candidates(t, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Live clinic-number identifiers matched to the facility whose code is their first five characters."""
    ids = live(t.patient_identifier).filter(F.col("identifier_type") == codes.ccc_identifier_type).select(
        "patient_identifier_id", "patient_id", "identifier", F.substring("identifier", 1, 5).alias("code"))
    return ids.join(facilities(t).select("facility_id", "code"), "code")


def facility_identifiers(t, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per (facility, patient), the clinic number issued under the facility's code (highest row id)."""
    cand = ccc_candidates(t, codes)
    return (cand.groupBy("facility_id", "patient_id")
            .agg(F.max_by("identifier", "patient_identifier_id").alias("identifier")))


def pre_art_serial(t, cohort: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Characters 7-11 of the member's clinic number from this facility, else 'Transfer In'."""
    ids = facility_identifiers(t, codes).select(
        "facility_id", F.col("patient_id").alias("person_id"),
        F.substring("identifier", 7, 5).alias("_serial"))
    return (cohort.join(ids, ["facility_id", "person_id"], "left")
            .select("facility_id", "person_id", F.coalesce("_serial", F.lit(TRANSFER_IN)).alias("serial")))


def order_pre_art_register(rows: DataFrame) -> DataFrame:
    """Row order within a facility: transfer status (false first), enrollment date, serial, person."""
    return number_rows_split(rows, ["facility_id"], [
        ("_tin", F.col("transfer_in"), F.col("_tin").asc_nulls_last()),
        ("_day", F.to_date("enrollment_date"), F.col("_day").asc_nulls_last())], [
        F.col("transfer_in").asc_nulls_last(),
        F.col("enrollment_date").asc_nulls_last(),
        F.col("serial").asc_nulls_last(),
        F.col("person_id").asc_nulls_last()])
