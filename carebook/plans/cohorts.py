"""Facility cohorts as of a date, for every facility in one plan.

A cohort is a DataFrame of ``(facility_id, person_id)``; nothing is collected.
The facility-to-site map is a small dimension, broadcast after a size check,
so each branch is one pass over enrollment or attributes with a map-side join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import as_of_ts
from carebook.plans.base import facilities, facility_sites, live
from carebook.sources.tables import Tables


def facility_visitors(t: Tables, sites: DataFrame) -> DataFrame:
    """``(facility_id, person_id)`` of people with a live encounter at any of the facility's sites."""
    enc = live(t.encounter).select(F.col("patient_id").alias("person_id"), "location_id")
    return enc.join(sites, "location_id").select("facility_id", "person_id").distinct()


def moved_in(t: Tables, sites: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Health-center attributes naming one of a facility's sites, with their entry time.

    An attribute counts when live, or when voided only because a newer value
    replaced it (reason ``New value: ...``), so people who moved on stay members.
    The person must also have visited one of the facility's sites at some date.
    """
    attr = t.person_attribute.filter(
        (F.col("person_attribute_type_id") == codes.health_center_attribute)
        & (~F.coalesce(F.col("voided"), F.lit(False))
           | F.coalesce(F.col("void_reason").startswith(codes.moved_void_reason_prefix), F.lit(False))))
    site_text = sites.select("facility_id", F.col("location_id").cast("string").alias("value"))
    named = attr.join(site_text, "value").select("facility_id", "person_id", "date_created")
    return named.join(facility_visitors(t, sites), ["facility_id", "person_id"], "left_semi")


def pre_art_cohort(t: Tables, enrollment: DataFrame, as_of, codes: Codes = DEFAULT_CODES,
                   sites: DataFrame | None = None) -> DataFrame:
    """Enrolled at one of the facility's sites by ``as_of``, or moved to it (and enrolled by then)."""
    sites = sites if sites is not None else facility_sites(t)
    cut = as_of_ts(as_of)
    enrolled = enrollment.filter(F.col("enrollment_date") <= cut).select(
        F.col("patient_id").alias("person_id"), F.col("enrollment_location_id").alias("location_id"))
    local = enrolled.join(sites, "location_id").select("facility_id", "person_id")
    moved = (moved_in(t, sites, codes).filter(F.col("date_created") <= cut)
             .join(enrolled.select("person_id"), "person_id", "left_semi")
             .select("facility_id", "person_id"))
    return local.unionByName(moved).distinct()


def art_cohort(t: Tables, enrollment: DataFrame, as_of, codes: Codes = DEFAULT_CODES,
               sites: DataFrame | None = None) -> DataFrame:
    """Started ART at one of the facility's sites by ``as_of``, or moved to it after starting."""
    sites = sites if sites is not None else facility_sites(t)
    cut = as_of_ts(as_of)
    started = enrollment.filter(F.col("first_arv_date") <= cut).select(
        F.col("patient_id").alias("person_id"), "first_arv_date", "first_arv_location_id", "enrollment_date")
    local = (started.filter(F.col("enrollment_date").isNotNull())
             .join(sites, F.col("first_arv_location_id") == sites["location_id"])
             .select("facility_id", "person_id"))
    moved = (moved_in(t, sites, codes).filter(F.col("date_created") <= cut)
             .join(started.select("person_id", "first_arv_date"), "person_id")
             .filter(F.col("date_created") >= F.col("first_arv_date"))
             .select("facility_id", "person_id"))
    return local.unionByName(moved).distinct()


def active_in_care_cohort(t: Tables, enrollment: DataFrame, as_of, sites: DataFrame | None = None) -> DataFrame:
    """Enrolled at the facility by ``as_of``, not transferred in, not discontinued without a later visit."""
    sites = sites if sites is not None else facility_sites(t)
    cut = as_of_ts(as_of)
    keep = ((F.col("enrollment_date") <= cut) & F.col("transferred_in_date").isNull()
            & (F.col("last_discontinue_date").isNull()
               | (F.col("last_hiv_encounter_date") > F.col("last_discontinue_date"))))
    return (enrollment.filter(keep)
            .select(F.col("patient_id").alias("person_id"), F.col("enrollment_location_id").alias("location_id"))
            .join(sites, "location_id").select("facility_id", "person_id").distinct())


def enrollment_lookup(cohort: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Enrollment date and site for each cohort member, null when the person has none."""
    enr = enrollment.select(F.col("patient_id").alias("person_id"), "enrollment_date", "enrollment_location_id")
    return cohort.join(enr, "person_id", "left").select(
        "facility_id", "person_id", "enrollment_date", "enrollment_location_id")


def transfer_status(t: Tables, cohort: DataFrame, enrollment: DataFrame, as_of,
                    sites: DataFrame | None = None) -> DataFrame:
    """``transfer_in`` false only for members enrolled at one of the facility's own sites by ``as_of``."""
    return _transfer(t, cohort, enrollment, as_of, "enrollment_date", "enrollment_location_id", sites)


def art_transfer_status(t: Tables, cohort: DataFrame, enrollment: DataFrame, as_of,
                        sites: DataFrame | None = None) -> DataFrame:
    """``transfer_in`` false only for members who began ART at one of the facility's own sites by ``as_of``."""
    return _transfer(t, cohort, enrollment, as_of, "first_arv_date", "first_arv_location_id", sites)


def _transfer(t, cohort, enrollment, as_of, date_col, loc_col, sites):
    sites = sites if sites is not None else facility_sites(t)
    cut = as_of_ts(as_of)
    own = (enrollment.filter(F.col(date_col) <= cut)
           .select(F.col("patient_id").alias("person_id"), F.col(loc_col).alias("location_id"))
           .join(sites, "location_id").select("facility_id", "person_id", F.lit(True).alias("_own")).distinct())
    return (cohort.join(own, ["facility_id", "person_id"], "left")
            .select("facility_id", "person_id", F.col("_own").isNull().alias("transfer_in")))


def cohort_counts(t: Tables, cohorts: dict[str, DataFrame]) -> DataFrame:
    """Cohort size per facility and register, zeros included for every facility row."""
    fac = facilities(t).select("facility_id")
    parts = None
    for register, cohort in cohorts.items():
        counts = cohort.groupBy("facility_id").agg(F.countDistinct("person_id").alias("member_count"))
        part = (fac.join(counts, "facility_id", "left")
                .select("facility_id", F.lit(register).alias("register"),
                        F.coalesce("member_count", F.lit(0)).cast("long").alias("member_count")))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def location_allocation(t: Tables) -> DataFrame:
    """Each site, flagged allocated when some facility that is not retired lists it."""
    live_sites = (t.facility.filter(~F.col("retired"))
                  .select(F.explode("location_ids").alias("location_id")).distinct()
                  .select("location_id", F.lit(True).alias("_allocated")))
    return (t.care_location.select("location_id").join(live_sites, "location_id", "left")
            .select("location_id", F.coalesce("_allocated", F.lit(False)).alias("allocated")))


def restrict_to_user_facilities(df: DataFrame, t: Tables, user_id: int | None, superuser: bool = False) -> DataFrame:
    """Keep rows of facilities granted to the user; a superuser keeps every facility not retired.

    A data filter, not access control: it narrows what a screen shows.
    """
    if superuser:
        allowed = t.facility.filter(~F.col("retired")).select("facility_id")
    elif user_id is None:
        return df.filter(F.lit(False))
    else:
        allowed = t.user_facility.filter(F.col("user_id") == user_id).select("facility_id").distinct()
    return df.join(allowed, "facility_id", "left_semi")
