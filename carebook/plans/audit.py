"""Checks of the records and registers: contradictions, people listed at the wrong place, late changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import as_of_ts
from carebook.operators.latest import last_per_key
from carebook.plans import cohorts, pregnancy, registers
from carebook.plans.base import facility_sites, live, obs_where
from carebook.sources.tables import Tables

# Tables with an entry time that registers read.
ENTERED_TABLES = ("encounter", "obs", "person_attribute", "patient_identifier")


def _flagged(rows: DataFrame, columns: list[str], **problems: Column) -> DataFrame:
    """The rows with at least one problem, with their own columns and the names of their ``problems``."""
    found = F.array_compact(F.array(*[F.when(holds, name) for name, holds in problems.items()]))
    return rows.withColumn("problems", found).filter(F.size("problems") > 0).select(*columns, "problems")


def contradicting_records(t: Tables, codes: Codes = DEFAULT_CODES) -> dict[str, DataFrame]:
    """Per table, the live records that contradict the calendar or another record, with their ``problems``.

    The person or visit that a record is compared with may be voided. A missing date, person or
    visit raises no problem. Each table is read once for all of its checks.
    """
    person = t.person.select(F.col("person_id").alias("_person"), F.to_date("birthdate").alias("_born"),
                             F.when(F.col("dead"), F.to_date("death_date")).alias("_died"))
    visit = t.encounter.select(F.col("encounter_id").alias("_visit"), F.col("patient_id").alias("_visitor"),
                               F.col("voided").alias("_void"))
    seen, noted, entered = F.to_date("encounter_datetime"), F.to_date("obs_datetime"), F.to_date("date_created")
    encounters = live(t.encounter).join(person, F.col("patient_id") == F.col("_person"), "left")
    obs = (live(t.obs).join(person, F.col("person_id") == F.col("_person"), "left")
           .join(visit, F.col("encounter_id") == F.col("_visit"), "left"))
    pregnant = pregnancy.pregnancy_evidence(t, codes).select("person_id").distinct()
    men = live(t.person).filter(F.upper(F.trim("gender")) == "M").join(pregnant, "person_id", "left_semi")
    numbers = live(t.patient_identifier).filter(F.col("identifier_type") == codes.ccc_identifier_type).withColumn(
        "_number", F.lower(F.trim("identifier")))
    shared = (numbers.groupBy("_number").agg(F.min("patient_id").alias("_low"), F.max("patient_id").alias("_high"))
              .filter("_low <> _high").select("_number"))
    return {
        "encounter": _flagged(encounters, t.encounter.columns, before_birth=seen < F.col("_born"), after_entry=seen > entered,
                              after_death=(seen > F.col("_died")) & (F.col("encounter_type") != codes.death_report_encounter_type)),
        "obs": _flagged(obs, t.obs.columns, before_birth=noted < F.col("_born"), after_entry=noted > entered,
                        voided_visit=F.col("_void"), other_patient=F.col("_visitor") != F.col("person_id")).dropDuplicates(["obs_id"]),
        "person": _flagged(men, t.person.columns, pregnant_man=F.lit(True)),
        "patient_identifier": _flagged(numbers.join(shared, "_number", "left_semi"), t.patient_identifier.columns,
                                       shared_number=F.lit(True)),
    }


def quarantine(t: Tables, out: str, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Write contradicting records to ``out``, a folder per table with all columns, and list their problems.

    The source tables stay as they are.
    """
    report = None
    for name, rows in contradicting_records(t, codes).items():
        rows.write.mode("error").parquet(f"{out}/{name}")
        back = t.person.sparkSession.read.schema(rows.schema).parquet(f"{out}/{name}")
        owner = "person_id" if "person_id" in rows.columns else "patient_id"
        part = back.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("record_id"),
                           F.col(owner).alias("person_id"), F.explode("problems").alias("problem"))
        report = part if report is None else report.unionByName(part)
    return report


def reconcile_registers(t: Tables, enrollment: DataFrame, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """People a facility's registers list but who were last seen elsewhere (``left``), and the reverse (``unlisted``).

    Only enrolled people can be unlisted. People without an HIV clinic visit at a known site are left out.
    """
    cut, sites, key = as_of_ts(as_of), facility_sites(t), ["facility_id", "person_id"]
    listed = (cohorts.pre_art_cohort(t, enrollment, as_of, codes, sites)
              .unionByName(cohorts.art_cohort(t, enrollment, as_of, codes, sites)).distinct())
    visits = live(t.encounter).filter(F.col("encounter_type").isin(list(codes.hiv_encounter_types))
                                      & F.col("location_id").isNotNull() & (F.col("encounter_datetime") <= cut))
    last = last_per_key(visits.withColumnRenamed("patient_id", "person_id"), ["person_id"], ["encounter_datetime", "encounter_id"],
                        ["encounter_datetime", "location_id"])
    seen = last.join(sites, "location_id").select(*key, F.lit(True).alias("seen"))
    tq, ta = codes.transfer_out
    moved = (obs_where(t, (F.col("value_coded") == ta) & (F.col("obs_datetime") <= cut), [tq])
             .select("person_id", F.lit(True).alias("moved")).distinct())
    enrolled = enrollment.filter(F.col("enrollment_date") <= cut).select(F.col("patient_id").alias("person_id"), F.lit(True).alias("enrolled"))
    places = listed.groupBy("person_id").agg(F.count("*").alias("places"))
    on_list = F.col("listed").isNotNull()
    return (listed.withColumn("listed", F.lit(True)).join(seen, key, "full").filter(F.col("listed").isNull() | F.col("seen").isNull())
            .join(last, "person_id").join(enrolled, "person_id", "left").filter(on_list | F.col("enrolled"))
            .join(moved, "person_id", "left").join(places, "person_id", "left")
            .select(*key, F.when(on_list, "left").otherwise("unlisted").alias("finding"),
                    F.col("encounter_datetime").alias("last_visit_date"), F.col("location_id").alias("last_visit_location_id"),
                    F.coalesce("moved", F.lit(False)).alias("transfer_recorded"),
                    (F.coalesce("places", F.lit(0)) - on_list.cast("int")).cast("long").alias("other_facilities")))


def register_restatement(t: Tables, as_of: dt.date, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """ART register cells that records entered after ``as_of`` have changed: as ``submitted`` then, and ``current``.

    People on only one of the two versions show all their cells, with null for the other version.
    """
    labels = registers.ART.labels
    then = t.replace(**{name: getattr(t, name).filter(F.col("date_created") <= as_of_ts(as_of)) for name in ENTERED_TABLES})

    def cells(tables: Tables, name: str) -> DataFrame:
        texts = F.array(*[F.coalesce(F.col(f"`{label}`"), F.lit("")) for label in labels])
        return registers.art_register(tables, as_of, codes).select(
            "facility_id", F.col("`Person ID`").cast("long").alias("person_id"), texts.alias(name))

    both = cells(then, "submitted").join(cells(t, "current"), ["facility_id", "person_id"], "full")
    pairs = F.array(*[F.struct(F.lit(label).alias("label"), F.col("submitted")[i].alias("submitted"), F.col("current")[i].alias("current"))
                      for i, label in enumerate(labels)])
    return (both.select("facility_id", "person_id", F.inline(pairs))
            .filter(~F.col("submitted").eqNullSafe(F.col("current"))))
