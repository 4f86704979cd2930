"""Named jobs: each reads the clinical tables under a folder and returns a DataFrame.

Every job has the signature ``(spark, source)`` and runs over the whole
tables. Report parameters (the evaluation date, a site, a window) default to
the values the standard reports use and can be passed by keyword.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES
from carebook.plans import arv as arv_plan
from carebook.functions import render
from carebook.plans import (base, cohorts, enrollment, followup, identifiers, measures, monthly, pregnancy, regimens, retrieval, serials,
                            temporal)
from carebook.sources.tables import load_tables, read_if_present, table_row_counts

# The evaluation date of the standard quarterly reports.
DEFAULT_AS_OF = dt.date(2012, 7, 1)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output under the session's warehouse folder."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/carebook/{name}/run-{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- sources

def load_clinical_tables(spark: SparkSession, source: str) -> DataFrame:
    """Read all twelve tables under their declared schemas; one row per table with its row count."""
    return table_row_counts(load_tables(spark, source))


# ---------------------------------------------------------------- base selections

def live_obs(spark: SparkSession, source: str) -> DataFrame:
    """Obs live at every level, with the encounter's type, form, time and site."""
    t = load_tables(spark, source)
    return base.live_obs(t).select(
        "obs_id", "person_id", "encounter_id", "obs_group_id", "concept_id", "obs_datetime", "location_id",
        "value_coded", "value_numeric", "value_datetime", "date_created", "encounter_type", "form_id",
        "encounter_datetime", "encounter_location_id")


def exclude_test_patients(spark: SparkSession, source: str) -> DataFrame:
    """People who are not test or training records (voided people included)."""
    t = load_tables(spark, source)
    return base.exclude_test_patients(t.person.select("person_id", "gender", "birthdate"), t)


# ---------------------------------------------------------------- derived tables

def arv_current(spark: SparkSession, source: str) -> DataFrame:
    return arv_plan.arv_current(load_tables(spark, source))


def arv_previous(spark: SparkSession, source: str) -> DataFrame:
    return arv_plan.arv_previous(load_tables(spark, source))


def first_hiv_encounter(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.first_hiv_encounter(load_tables(spark, source))


def hiv_test_history(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.hiv_test_history(load_tables(spark, source))


def last_who_stage(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.last_who_stage(load_tables(spark, source))


def first_art_encounter(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.first_art_encounter(load_tables(spark, source))


def transfer_in_date(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.transfer_in_date(load_tables(spark, source))


def last_care_encounter(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.last_care_encounter(load_tables(spark, source))


def last_discontinuation(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.last_discontinuation(load_tables(spark, source))


def care_enrollment(spark: SparkSession, source: str) -> DataFrame:
    return enrollment.care_enrollment(load_tables(spark, source))


# ---------------------------------------------------------------- cohorts

def _enrolled(spark, source):
    """The tables and their enrollment, computed once: most jobs read enrollment several times."""
    from carebook.session import materialize
    t = load_tables(spark, source)
    return t, materialize(enrollment.care_enrollment(t))


def pre_art_cohort(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return cohorts.pre_art_cohort(t, enr, as_of)


def art_cohort(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return cohorts.art_cohort(t, enr, as_of)


def active_in_care_cohort(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return cohorts.active_in_care_cohort(t, enr, as_of)


def cohort_counts(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return cohorts.cohort_counts(t, {"pre_art": cohorts.pre_art_cohort(t, enr, as_of),
                                     "art": cohorts.art_cohort(t, enr, as_of)})


def enrollment_lookup(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return cohorts.enrollment_lookup(cohorts.pre_art_cohort(t, enr, as_of), enr)


def transfer_status(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return cohorts.transfer_status(t, cohorts.pre_art_cohort(t, enr, as_of), enr, as_of)


def art_transfer_status(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return cohorts.art_transfer_status(t, cohorts.art_cohort(t, enr, as_of), enr, as_of)


def location_allocation(spark: SparkSession, source: str) -> DataFrame:
    return cohorts.location_allocation(load_tables(spark, source))


def restrict_to_user_facilities(spark: SparkSession, source: str, user_id: int | None = 5,
                                superuser: bool = False, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The pre-ART cohort limited to the facilities granted to one user."""
    t, enr = _enrolled(spark, source)
    return cohorts.restrict_to_user_facilities(cohorts.pre_art_cohort(t, enr, as_of), t, user_id, superuser)


# ---------------------------------------------------------------- serials and order

def art_start_date(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, enr = _enrolled(spark, source)
    return serials.art_start_date(enr, as_of)


def _art_rows(t, enr, as_of):
    cohort = cohorts.art_cohort(t, enr, as_of)
    status = cohorts.art_transfer_status(t, cohort, enr, as_of)
    numbered = serials.art_serial(status, enr)
    start = serials.art_start_date(enr, as_of).withColumnRenamed("patient_id", "person_id")
    return numbered.join(start, "person_id", "left")


def art_serial(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return _art_rows(t, enr, as_of).select("facility_id", "person_id", "serial")


def order_art_register(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return serials.order_art_register(_art_rows(t, enr, as_of)).select("facility_id", "person_id", "row_no")


def art_register_serials(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Who is on each facility's ART register, with serial and register order, from raw records.

    Rebuilds enrollment from the raw tables, numbers the register, and writes
    the rows partitioned by facility in register order to ``out`` (a new
    folder under the warehouse when not given); returns the written rows.
    """
    t, enr = _enrolled(spark, source)
    rows = serials.order_art_register(_art_rows(t, enr, as_of)).select(
        "facility_id", "person_id", "art_start_date", "serial", "row_no")
    out = out or output_folder(spark, "art_register_serials")
    # by ranges, so a large facility is written by several tasks
    (rows.repartitionByRange("facility_id", "row_no").sortWithinPartitions("facility_id", "row_no")
     .write.mode("error").partitionBy("facility_id").parquet(out))
    back = spark.read.schema(rows.schema).parquet(out)
    return back.select(F.col("facility_id").cast("bigint"), "person_id", "art_start_date", "serial", "row_no")


def facility_identifiers(spark: SparkSession, source: str) -> DataFrame:
    return serials.facility_identifiers(load_tables(spark, source))


def pre_art_serial(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return serials.pre_art_serial(t, cohorts.pre_art_cohort(t, enr, as_of))


def _pre_art_rows(t, enr, as_of):
    cohort = cohorts.pre_art_cohort(t, enr, as_of)
    status = cohorts.transfer_status(t, cohort, enr, as_of)
    looked = cohorts.enrollment_lookup(cohort, enr)
    serial = serials.pre_art_serial(t, cohort)
    return status.join(looked, ["facility_id", "person_id"]).join(serial, ["facility_id", "person_id"])


def order_pre_art_register(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return serials.order_pre_art_register(_pre_art_rows(t, enr, as_of)).select("facility_id", "person_id", "row_no")


# ---------------------------------------------------------------- per-person measures

def first_encounter_at_facility(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.first_encounter_at_facility(load_tables(spark, source), as_of)


def first_who_stage(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.first_who_stage(load_tables(spark, source), as_of)


def last_hiv_encounter(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.last_hiv_encounter(load_tables(spark, source), as_of)


def last_return_date(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.last_return_date(load_tables(spark, source), as_of)


def ctx_start_dates(spark: SparkSession, source: str) -> DataFrame:
    return measures.ctx_start_dates(load_tables(spark, source))


def inh_start_dates(spark: SparkSession, source: str) -> DataFrame:
    return measures.inh_start_dates(load_tables(spark, source))


def tb_treatment_starts(spark: SparkSession, source: str) -> DataFrame:
    return measures.tb_treatment_starts(load_tables(spark, source))


def death_date(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.death_date(load_tables(spark, source), as_of)


def care_outcome(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.care_outcome(load_tables(spark, source), as_of)


def patient_ages(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return measures.patient_ages(t, enr, as_of)


def age_groups(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return measures.age_groups(load_tables(spark, source), as_of)


def art_start_month(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    _, enr = _enrolled(spark, source)
    return measures.art_start_month(serials.art_start_date(enr, as_of))


def entry_points(spark: SparkSession, source: str) -> DataFrame:
    return measures.entry_points(load_tables(spark, source))


def demographics(spark: SparkSession, source: str) -> DataFrame:
    return measures.demographics(load_tables(spark, source))


def identifier_columns(spark: SparkSession, source: str) -> DataFrame:
    return measures.identifier_columns(load_tables(spark, source))


def attribute_columns(spark: SparkSession, source: str) -> DataFrame:
    return measures.attribute_columns(load_tables(spark, source))


def identifier_lists(spark: SparkSession, source: str) -> DataFrame:
    return measures.identifier_lists(load_tables(spark, source))


# ---------------------------------------------------------------- retrieval

# Restrictions of the standard growth and lab fetch; the empty list and the
# unknown column show that such restrictions are ignored.
OBS_FETCH = {"concept_id": [5089, 5497, 730], "location_id": [1, 2, 3], "value_coded": [], "no_such_column": [1]}
VISIT_FETCH = {"encounter_type": [1, 2, 3, 4, 13], "location_id": [1, 5, 9], "form_id": [], "no_such_column": [7]}


def select_obs(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, restrictions=None) -> DataFrame:
    obs = retrieval.select_obs(load_tables(spark, source), restrictions or OBS_FETCH, as_of)
    return obs.select(*retrieval.OBS_COLUMNS)


def select_encounters(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, restrictions=None) -> DataFrame:
    return retrieval.select_encounters(load_tables(spark, source), restrictions or VISIT_FETCH, as_of)


def select_obs_by_encounter(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return retrieval.select_obs_by_encounter(load_tables(spark, source), {"concept_id": [5089, 5090]},
                                             {"encounter_type": [1, 2, 3, 4]}, as_of)


def data_entry_cohort(spark: SparkSession, source: str, location=1, start=dt.date(2010, 1, 1),
                      end=dt.date(2010, 12, 31)) -> DataFrame:
    return retrieval.data_entry_cohort(load_tables(spark, source), location, start, end)


def return_date_cohort(spark: SparkSession, source: str, location=1, start=dt.date(2012, 1, 1),
                       end=dt.date(2012, 3, 31)) -> DataFrame:
    return retrieval.return_date_cohort(load_tables(spark, source), location, start, end)


def observation_cohort(spark: SparkSession, source: str, concepts=(5497, 730), start=dt.date(2011, 1, 1),
                       end=dt.date(2011, 12, 31)) -> DataFrame:
    return retrieval.observation_cohort(load_tables(spark, source), concepts, start, end)


def dedupe_adjacent_obs(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, source)
    return retrieval.dedupe_adjacent_obs(t, retrieval.select_obs(t, OBS_FETCH, as_of)).select("obs_id", "person_id")


def page_per_patient(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, start: int = 1,
                     size: int | None = 3) -> DataFrame:
    t = load_tables(spark, source)
    return retrieval.page_per_patient(t, retrieval.select_obs(t, OBS_FETCH, as_of), start, size)


def tb_screening_obs(spark: SparkSession, source: str) -> DataFrame:
    return retrieval.tb_screening_obs(load_tables(spark, source))


# ---------------------------------------------------------------- temporal rules

def medication_intervals(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return temporal.medication_intervals(load_tables(spark, source), as_of)


def clinical_snapshots(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return temporal.clinical_snapshots(load_tables(spark, source), as_of)


def art_eligibility(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return temporal.art_eligibility(t, serials.art_start_date(enr, as_of), as_of)


def baseline_obs_at_art_start(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, concepts=(5497, 730),
                              age_limit: int | None = None) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return temporal.baseline_obs(t, serials.art_start_date(enr, as_of), list(concepts), as_of, age_limit)


def art_start_baselines(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return temporal.art_start_baselines(t, serials.art_start_date(enr, as_of), as_of)


def anchored_obs_series(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, concepts=(5089,)) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return temporal.anchored_obs_series(t, serials.art_start_date(enr, as_of), list(concepts))


def milestone_values(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, concepts=(5089,),
                     month: int = 6) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return temporal.milestone_values(t, serials.art_start_date(enr, as_of), list(concepts), month).select(
        "patient_id", "milestone", "obs_id", "obs_datetime", "value_numeric")


def pre_art_register(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The pre-ART register (26 labeled columns) for every facility, with ``row_no`` in register order."""
    from carebook.plans import registers
    return registers.pre_art_register(load_tables(spark, source), as_of)


def art_register(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ART register (36 labeled columns) for every facility, with ``row_no`` in register order."""
    from carebook.plans import registers
    return registers.art_register(load_tables(spark, source), as_of)


def pre_art_register_cells(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every labeled cell of the pre-ART register as text, in register order."""
    from carebook.plans import registers
    return registers.register_cells(pre_art_register(spark, source, as_of), registers.PRE_ART.labels)


def register_details(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The pre-ART register cells of everyone in active care, by person."""
    from carebook.plans import registers
    return retrieval.register_details(pre_art_register(spark, source, as_of), active_in_care_cohort(spark, source, as_of),
                                      registers.PRE_ART.labels)


def art_register_cells(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every labeled cell of the ART register as text, in register order."""
    from carebook.plans import registers
    return registers.register_cells(art_register(spark, source, as_of), registers.ART.labels)


def register_series_in_days(spark: SparkSession, source: str, start=dt.date(2012, 5, 31), end=dt.date(2012, 7, 12),
                            every_days: int = 14) -> DataFrame:
    """The cells of the ART register on each date every ``every_days`` days from ``start`` to ``end``."""
    from carebook.plans import registers
    dates = [start + dt.timedelta(days=n) for n in range(0, (end - start).days + 1, every_days)]
    series = registers.register_series(load_tables(spark, source), registers.ART, dates)
    return registers.register_cells(series, registers.ART.labels, ["as_of", "facility_id", "row_no"])


def series_dates(start: dt.date, end: dt.date, every_months: int) -> list[dt.date]:
    """``start`` and the same day every so many months until ``end``; short months give their last day."""
    dates = []
    while True:
        m = start.month - 1 + every_months * len(dates)
        year, month = start.year + m // 12, m % 12 + 1
        d = dt.date(year, month, min(start.day, calendar.monthrange(year, month)[1]))
        if d > end:
            return dates
        dates.append(d)


def register_series(spark: SparkSession, source: str, start=dt.date(2011, 7, 1), end=DEFAULT_AS_OF,
                    every_months: int = 6) -> DataFrame:
    """The ART register for each facility and each date every ``every_months`` from ``start`` to ``end``, in one run."""
    from carebook.plans import registers
    return registers.register_series(load_tables(spark, source), registers.ART, series_dates(start, end, every_months))


def milestone_tb_status(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, month: int = 6) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return temporal.milestone_tb_status(t, serials.art_start_date(enr, as_of), month).drop("month")


def art_followup_milestones(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from carebook.plans import registers
    t, enr = _enrolled(spark, source)
    return registers.followup_cells(t, serials.art_start_date(enr, as_of))


# ---------------------------------------------------------------- pregnancy

def pregnancy_evidence(spark: SparkSession, source: str) -> DataFrame:
    return pregnancy.pregnancy_evidence(load_tables(spark, source))


def pregnancy_due_date_estimates(spark: SparkSession, source: str) -> DataFrame:
    return pregnancy.pregnancy_due_date_estimates(load_tables(spark, source))


def pregnancy_due_date(spark: SparkSession, source: str) -> DataFrame:
    return pregnancy.pregnancy_due_date(pregnancy.pregnancy_due_date_estimates(load_tables(spark, source)))


def pregnancy_episodes(spark: SparkSession, source: str) -> DataFrame:
    return pregnancy.pregnancy_episodes(load_tables(spark, source))


def pregnancy_episode_due_dates(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pregnancy.pregnancy_episode_due_dates(pregnancy.pregnancy_episodes(load_tables(spark, source)), as_of)


def render_pregnancies(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    due = pregnancy_episode_due_dates(spark, source, as_of)
    return due.select("person_id", render.date_list_cell(F.col("due_dates"), render.DAY_PATTERN).alias("cell"))


# ---------------------------------------------------------------- follow-up

def missed_appointments(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return followup.missed_appointments(t, enr, as_of)


def art_cohort_retention(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return followup.art_cohort_retention(t, enr, as_of)


def art_regimen_history(spark: SparkSession, source: str) -> DataFrame:
    """Each patient's ARV regimens over time, and what every switch added or dropped."""
    return regimens.art_regimen_history(load_tables(spark, source))


def pregnancy_art_coverage(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per facility and year, in how many pregnancies the mother was on ART, and since when."""
    t, enr = _enrolled(spark, source)
    return regimens.pregnancy_art_coverage(t, enr, as_of)


def monthly_care_report(spark: SparkSession, source: str, first=dt.date(2001, 1, 1), last=dt.date(2013, 6, 30)) -> DataFrame:
    """Each facility's monthly summary: new on its registers, and in care and on ART at month end."""
    t, enr = _enrolled(spark, source)
    return monthly.monthly_care_report(t, enr, first, last)


# ---------------------------------------------------------------- checks

def check_clinical_records(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Records that contradict the calendar or each other, written to a quarantine folder for correction."""
    from carebook.plans import audit
    return audit.quarantine(load_tables(spark, source), out or output_folder(spark, "quarantine"))


def reconcile_registers(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People whom registers list at one facility but who were last seen at another."""
    from carebook.plans import audit
    t, enr = _enrolled(spark, source)
    return audit.reconcile_registers(t, enr, as_of)


def register_restatement(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cells of the ART register for a date that records entered later have changed."""
    from carebook.plans import audit
    return audit.register_restatement(load_tables(spark, source), as_of)


# ---------------------------------------------------------------- clinic numbers

def latest_serial_per_facility(spark: SparkSession, source: str) -> DataFrame:
    return identifiers.latest_serial_per_facility(load_tables(spark, source))


def patients_missing_identifier(spark: SparkSession, source: str) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return identifiers.patients_missing_identifier(t, enr).select("facility_id", "patient_id", "uuid")


def missing_identifier_counts(spark: SparkSession, source: str) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return identifiers.missing_identifier_counts(t, identifiers.patients_missing_identifier(t, enr))


def assign_identifiers(spark: SparkSession, source: str) -> DataFrame:
    t, enr = _enrolled(spark, source)
    return identifiers.assign_identifiers(t, enr)


def export_identifier_rows(spark: SparkSession, source: str, identifier_type: int = 11, creator: int = 1,
                           created_at=dt.datetime(2012, 7, 1), store: str | None = None) -> DataFrame:
    """Assign clinic numbers and append them as identifier rows to ``store``.

    The store is a Parquet folder of extra ``patient_identifier`` rows read
    together with the table, so a second run after appending assigns nothing.
    Returns the rows appended by this run.
    """
    t, enr = _enrolled(spark, source)
    store = store or output_folder(spark, "identifier_store")
    known = t.patient_identifier
    existing = _read_store(spark, store)
    if existing is not None:
        known = known.unionByName(existing, allowMissingColumns=True)
    assigned = identifiers.assign_identifiers(t, enr, identifiers=known)
    rows = identifiers.identifier_rows(assigned, enr, identifier_type, creator, created_at)
    rows.write.mode("append").parquet(store)
    appended = _read_store(spark, store)
    if existing is not None:
        appended = appended.join(existing.select("patient_id", "identifier"), ["patient_id", "identifier"],
                                 "left_anti")
    return appended.select(*rows.columns)


def _read_store(spark: SparkSession, store: str):
    df = read_if_present(spark, store)
    if df is None:
        return None
    return df.select("patient_id", "identifier", "identifier_type", "preferred", "location_id", "creator",
                     "date_created", "voided",
                     F.lit(None).cast("bigint").alias("patient_identifier_id"), F.lit(None).cast("string").alias("uuid"))


# ---------------------------------------------------------------- rendering

def render_who_stage(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    first = measures.first_who_stage(load_tables(spark, source), as_of)
    return first.select("person_id", render.who_stage_cell(F.col("value_coded"), F.col("obs_datetime")).alias("cell"))


def render_measurements(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t, enr = _enrolled(spark, source)
    base_cd4 = temporal.baseline_obs(t, serials.art_start_date(enr, as_of), [5497, 730], as_of)
    concepts = base.broadcast_if_small(t.concept.select("concept_id", "units", "is_numeric"))
    return base_cd4.join(concepts, "concept_id", "left").select(
        "patient_id", render.measurement_cell(F.col("value_numeric"), F.col("units"), F.col("is_numeric")).alias("cell"))


def render_date_lists(spark: SparkSession, source: str, pattern: str = "MM/yyyy", template: str = "%s") -> DataFrame:
    ctx = measures.ctx_start_dates(load_tables(spark, source))
    return ctx.select("person_id", render.date_list_cell(F.col("start_dates"), pattern, template).alias("cell"))


def render_intervals(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return render.render_intervals(temporal.medication_intervals(load_tables(spark, source), as_of))


def render_tb_treatment(spark: SparkSession, source: str) -> DataFrame:
    tb = measures.tb_treatment_starts(load_tables(spark, source))
    return tb.select("person_id", render.tb_treatment_cell(F.col("start_dates"), F.col("tb_registration_no"))
                     .alias("cell"))


def render_eligibility(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    elig = art_eligibility(spark, source, as_of)
    reason_cell, date_cell = render.eligibility_cells(F.col("reason"), F.col("evidence"), F.col("eligibility_date"))
    return elig.select("person_id", reason_cell.alias("reason_cell"), date_cell.alias("date_cell"))


def render_addresses(spark: SparkSession, source: str) -> DataFrame:
    return followup.address_cells(load_tables(spark, source)).withColumnRenamed("address", "cell")


# ---------------------------------------------------------------- sinks and rebuilds

def rebuild_derived_tables(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Rebuild the four derived tables from full history as new published versions under ``out``.

    Enrollment is computed from the ARV table written by this same run.
    Returns one row per written table with the number of rows written.
    """
    from carebook.sources import derived
    t = load_tables(spark, source)
    out = out or output_folder(spark, "derived")
    version = derived.new_version()
    paths = {
        "arv_current": derived.write_version(arv_plan.arv_current(t), out, "arv_current", version),
        "arv_previous": derived.write_version(arv_plan.arv_previous(t), out, "arv_previous", version),
        "pregnancy": derived.write_version(pregnancy.pregnancy_episodes(t), out, "pregnancy", version),
    }
    arv_written = spark.read.parquet(paths["arv_current"])
    paths["enrollment"] = derived.write_version(enrollment.care_enrollment(t, arv=arv_written), out,
                                                "enrollment", version)
    derived.publish(spark, out, [(n, version, p) for n, p in paths.items()])
    counts = None
    for name, path in paths.items():
        part = spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


PRE_ART_REPORT = "MOH 361A"


def write_register_csv(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the pre-ART register as one CSV per facility; one row per written file."""
    from carebook.plans import registers
    from carebook.sources.register_csv import write_register_csv as write_csv
    from carebook.session import materialize
    t = load_tables(spark, source)
    out = out or output_folder(spark, "registers")
    register = materialize(registers.pre_art_register(t, as_of))
    return write_csv(register, registers.PRE_ART.labels, t.facility, PRE_ART_REPORT, as_of, out)


def write_art_register_csv(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the ART register as one CSV per facility; one row per written file."""
    from carebook.plans import registers
    from carebook.sources.register_csv import write_register_csv as write_csv
    from carebook.session import materialize
    t = load_tables(spark, source)
    register = materialize(registers.art_register(t, as_of))
    files = write_csv(register, registers.ART.labels, t.facility, registers.ART.name, as_of,
                      out or output_folder(spark, "registers"))
    return files.select("facility_id", "as_of", "rows_written")


def read_register_csv(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Cells of a written pre-ART register (written first when no ``path`` is given)."""
    from carebook.plans import registers
    from carebook.sources.register_csv import read_register_csv as read_csv
    if path is None:
        path = output_folder(spark, "registers")
        write_register_csv(spark, source, as_of, path).collect()
    return read_csv(spark, path, registers.PRE_ART.labels, PRE_ART_REPORT, as_of)


def export_cohort_members(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Pre-ART cohort of every clinic site taken as its own facility, written as location_id,person_id CSV."""
    t, enr = _enrolled(spark, source)
    sites = base.broadcast_if_small(t.care_location.select(F.col("location_id").alias("facility_id"), "location_id"))
    members = cohorts.pre_art_cohort(t, enr, as_of, sites=sites).select(
        F.col("facility_id").alias("location_id"), "person_id")
    out = out or output_folder(spark, "cohort_members")
    members.write.mode("error").option("header", "true").csv(out)
    return (spark.read.option("header", "true").schema("location_id bigint, person_id bigint").csv(out))


def build_register(spark: SparkSession, source: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A user-defined register: the active-in-care cohort with name, sex, enrollment, last visit and outcome."""
    from carebook.plans import registers
    t, enr = _enrolled(spark, source)
    cohort = cohorts.active_in_care_cohort(t, enr, as_of).withColumn("as_of", F.lit(as_of))
    return registers.build_register(registers.RegisterContext(t, enr, cohort, [as_of]), registers.CARE_SUMMARY).drop("as_of")


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "dt", "uuid", "DataFrame", "SparkSession", "F", "DEFAULT_CODES", "arv_plan", "base", "cohorts",
    "enrollment", "serials", "load_tables", "table_row_counts", "annotations", "render", "identifiers",
    "measures", "followup", "pregnancy", "retrieval", "temporal", "OBS_FETCH", "VISIT_FETCH", "DEFAULT_AS_OF"}]
