"""Clinic (CCC) numbers: serials already issued, patients lacking a number,
assignment of the next serials, and rows ready to append to the identifier store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.operators.numbering import number_rows_split
from carebook.plans.base import facilities, facility_sites, live
from carebook.sources.tables import Tables


def clinic_number(code, serial) -> F.Column:
    """``<facility code>-<serial>``, the serial zero-padded to at least five digits and never cut."""
    return F.format_string("%s-%05d", code, serial)


def latest_serial_per_facility(t: Tables, codes: Codes = DEFAULT_CODES,
                               identifiers: DataFrame | None = None) -> DataFrame:
    """Highest five-digit serial issued under each facility code (retired ones too), 0 when none."""
    ids = identifiers if identifiers is not None else t.patient_identifier
    serial = F.substring("identifier", 7, 5)
    issued = (live(ids).filter(F.col("identifier_type") == codes.ccc_identifier_type)
              .select(F.substring("identifier", 1, 5).alias("code"),
                      F.when(serial.rlike("^[0-9]{5}$"), serial.cast("bigint")).alias("serial"))
              .filter(F.col("serial").isNotNull())
              .groupBy("code").agg(F.max("serial").alias("latest_serial")))
    return (facilities(t).select("facility_id", "code").join(issued, "code", "left")
            .select("facility_id", "code", F.coalesce("latest_serial", F.lit(0)).cast("bigint").alias("latest_serial")))


def patients_missing_identifier(t: Tables, enrollment: DataFrame, codes: Codes = DEFAULT_CODES,
                                identifiers: DataFrame | None = None) -> DataFrame:
    """Per facility: patients enrolled at its sites, not transferred in, with no live clinic number at all."""
    ids = identifiers if identifiers is not None else t.patient_identifier
    holders = live(ids).filter(F.col("identifier_type") == codes.ccc_identifier_type).select("patient_id")
    enrolled = (enrollment.filter(F.col("enrollment_date").isNotNull() & F.col("transferred_in_date").isNull())
                .select("patient_id", "enrollment_date", F.col("enrollment_location_id").alias("location_id")))
    missing = enrolled.join(holders, "patient_id", "left_anti").join(facility_sites(t), "location_id")
    uuids = t.person.select(F.col("person_id").alias("patient_id"), "uuid")
    return (missing.select("facility_id", "patient_id", "enrollment_date").distinct()
            .join(uuids, "patient_id", "left")
            .select("facility_id", "patient_id", "uuid", "enrollment_date"))


def missing_identifier_counts(t: Tables, missing: DataFrame) -> DataFrame:
    counts = missing.groupBy("facility_id").agg(F.count(F.lit(1)).alias("missing_count"))
    return (facilities(t).select("facility_id").join(counts, "facility_id", "left")
            .select("facility_id", F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count")))


def assign_identifiers(t: Tables, enrollment: DataFrame, codes: Codes = DEFAULT_CODES,
                       identifiers: DataFrame | None = None) -> DataFrame:
    """Give each patient lacking a clinic number the facility's next serial, in enrollment order."""
    missing = patients_missing_identifier(t, enrollment, codes, identifiers)
    latest = latest_serial_per_facility(t, codes, identifiers)
    # day by day, so a large facility is not numbered in one task
    numbered = number_rows_split(missing, ["facility_id"],
                                 [("_day", F.to_date("enrollment_date"), F.col("_day").asc_nulls_last())],
                                 [F.col("enrollment_date").asc_nulls_last(), F.col("patient_id")], "_k").join(latest, "facility_id")
    serial = (F.col("latest_serial") + F.col("_k")).cast("bigint")
    return numbered.select("facility_id", "patient_id", serial.alias("serial"),
                           clinic_number(F.col("code"), serial).alias("identifier"))


def identifier_rows(assigned: DataFrame, enrollment: DataFrame, identifier_type: int, creator: int,
                    created_at) -> DataFrame:
    """Assigned numbers as ``patient_identifier`` rows: not preferred, not voided, at the enrollment site."""
    sites = enrollment.select("patient_id", F.col("enrollment_location_id").alias("location_id"))
    return assigned.join(sites, "patient_id", "left").select(
        "patient_id", "identifier", F.lit(identifier_type).cast("int").alias("identifier_type"),
        F.lit(False).alias("preferred"), "location_id", F.lit(creator).cast("bigint").alias("creator"),
        F.lit(created_at).cast("timestamp_ntz").alias("date_created"), F.lit(False).alias("voided"))


def generate_identifier_blocks(t: Tables, requests: DataFrame) -> DataFrame:
    """``requests(facility_id, starting_serial, count)`` -> consecutive clinic numbers per facility."""
    fac = facilities(t).select("facility_id", "code")
    req = requests.filter(F.col("count") > 0).join(fac, "facility_id")
    rows = req.select("facility_id", "code", F.explode(
        F.sequence(F.col("starting_serial").cast("bigint"),
                   (F.col("starting_serial") + F.col("count") - 1).cast("bigint"))).alias("serial"))
    return rows.select("facility_id", "serial", clinic_number(F.col("code"), F.col("serial")).alias("identifier"))
