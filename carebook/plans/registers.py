"""Row-per-patient registers for every facility and every asked date at once.

A register is a cohort of ``(as_of, facility_id, person_id)`` rows plus an ordered list of
labeled columns. The narrow cohort is numbered first; then each *source* of
column values is joined once, however many columns read it. A source has one
row per person, or per date and person where the answer depends on the date in more than
a comparison. Facts that only have to be known by a date, such as the first WHO
stage, come with their time, and the column compares it with the row's ``as_of``.
So one plan answers any number of dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions import render
from carebook.functions.dates import as_of_ts, decimal_age
from carebook.operators.intervals import pair_intervals
from carebook.operators.numbering import number_rows_ranged
from carebook.plans import cohorts, enrollment as enrollment_plan, measures, membership, pregnancy, temporal
from carebook.plans.base import broadcast_if_small, facility_sites, live, obs_where, on_dates
from carebook.session import materialize
from carebook.sources.tables import Tables

SourceFn = Callable[["RegisterContext"], DataFrame]
KEYS = ("as_of", "facility_id", "person_id")


@dataclass
class RegisterContext:
    """Inputs shared by every source of one register build. ``cohort`` may carry further columns that cells or the order use."""

    t: Tables
    enrollment: DataFrame
    cohort: DataFrame
    dates: Sequence[dt.date]
    codes: Codes = DEFAULT_CODES
    sites: DataFrame | None = None


@dataclass(frozen=True)
class RegisterColumn:
    label: str
    source: str | None
    value: Callable[[], Column]


@dataclass
class RegisterSpec:
    """Labeled columns in order, their sources, and the row order within a facility.

    ``order`` may be any sort that ends in a unique column; ``order_sources`` names the sources it reads.
    """

    name: str
    columns: Sequence[RegisterColumn]
    sources: dict[str, SourceFn]
    order: Callable[[], list[Column]]
    order_sources: Sequence[str] = field(default=())

    @property
    def labels(self) -> list[str]:
        return [c.label for c in self.columns]


def build_register(ctx: RegisterContext, spec: RegisterSpec) -> DataFrame:
    """``(as_of, facility_id, row_no, <labels...>)``: one row per cohort member and date, numbered in register order."""
    def joined(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        for name in names:
            source = spec.sources[name](ctx)
            rows = rows.join(source, [k for k in KEYS if k in source.columns], "left")
        return rows

    rows = number_rows_ranged(joined(ctx.cohort, spec.order_sources), ["as_of", "facility_id"], spec.order())
    ctx = replace(ctx, cohort=rows)
    used = dict.fromkeys(c.source for c in spec.columns if c.source is not None and c.source not in spec.order_sources)
    rows = joined(rows, list(used))
    return rows.select("as_of", "facility_id", "row_no", *[c.value().alias(c.label) for c in spec.columns])


def register_cells(register: DataFrame, labels: Sequence[str], keys: Sequence[str] = ("facility_id", "row_no")) -> DataFrame:
    """A register as text: one row per cell with its column's number (from 1) and label; no value is an empty text."""
    cells = F.array(*[F.struct(F.lit(i).alias("column_no"), F.lit(label).alias("label"),
                               F.coalesce(F.col(f"`{label}`"), F.lit("")).alias("cell"))
                      for i, label in enumerate(labels, 1)])
    return register.select(*keys, F.inline(cells))


def day(c: str) -> Callable[[], Column]:
    return lambda: F.date_format(F.col(c), render.DAY_PATTERN)


MOMENT = "yyyy-MM-dd HH:mm:ss"


def moment(c: str) -> Callable[[], Column]:
    return lambda: F.date_format(F.col(c), MOMENT)


def text(c: str) -> Callable[[], Column]:
    return lambda: F.col(c).cast("string")


def cut() -> Column:
    return as_of_ts(F.col("as_of"))


def known(value: Column, at: str) -> Column:
    """``value`` if it was there by the row's date."""
    return F.when(F.col(at) <= cut(), value)


# ------------------------------------------------------------------ shared sources

def _enrolled(ctx):
    return ctx.enrollment.select(F.col("patient_id").alias("person_id"), F.col("enrollment_date").alias("enrolled_at"), "first_arv_date")


def _people(ctx):
    """Name, birthdate and sex; identifiers; phone, TB registration and entry point; each from one aggregate."""
    ids = measures.identifier_columns(ctx.t, ctx.codes).withColumnRenamed("patient_id", "person_id")
    people = measures.demographics(ctx.t).drop("person_address_id")
    return people.join(ids, "person_id", "left").join(measures.attribute_columns(ctx.t, ctx.codes), "person_id", "left")


def _eligibility(ctx):
    return temporal.first_eligible(ctx.t, max(ctx.dates), ctx.codes)


def _pregnancies(ctx):
    """Per person the visit days of numbered pregnancies, by date; a register reads those before its own date."""
    rows = pregnancy.pregnancy_episodes(ctx.t, ctx.codes).filter("episode > 0")
    return rows.groupBy("person_id").agg(F.array_sort(F.collect_list(F.struct("pregnancy_date", "episode", "due_date"))).alias("pregnancy_days"))


def pregnancies_cell() -> Column:
    """The due date last given in each pregnancy seen before the row's date, repeats removed."""
    days = F.filter("pregnancy_days", lambda d: d["pregnancy_date"] < cut())
    due = F.transform(F.array_distinct(F.transform(days, lambda d: d["episode"])),
                      lambda e: F.element_at(F.filter(days, lambda d: d["episode"] == e), -1)["due_date"])
    return render.date_list_cell(F.array_distinct(due), render.DAY_PATTERN)


def eligibility_reason() -> Column:
    return known(render.eligibility_cells(F.col("reason"), F.col("evidence"), F.col("eligible_at"))[0], "eligible_at")


# ------------------------------------------------------------------ pre-ART register

def _first_at_facility(ctx):
    return measures.first_encounter_at_facility(ctx.t, max(ctx.dates), ctx.sites).select(
        "facility_id", "person_id", F.col("encounter_datetime").alias("first_at_facility"))


def _entry(ctx):
    return measures.entry_points(ctx.t, ctx.codes).withColumnRenamed("entry_point", "entry_label")


def _intervals(ctx):
    events = temporal.medication_events(ctx.t, ctx.codes)
    pairs = pair_intervals(on_dates(events, F.col("time"), ctx.dates), ["as_of", "person_id", "drug"])
    cells = render.render_intervals(pairs, ("as_of", "person_id", "drug"))
    return cells.groupBy("as_of", "person_id").agg(*[F.max(F.when(F.col("drug") == drug, F.col("cell"))).alias(name) for drug, name in
                                                     (("CTX", "ctx_cell"), ("FLUCONAZOLE", "flu_cell"), ("TB", "tb_cell"))])


def _outcome(ctx):
    outcomes = measures.outcomes_on_dates(ctx.t, ctx.cohort, ctx.dates, ctx.codes)
    return outcomes.select("as_of", "person_id", F.col("cell").alias("outcome_cell"))


def _first_who(ctx):
    return measures.first_who_stage(ctx.t, max(ctx.dates), ctx.codes).select(
        "person_id", F.col("value_coded").alias("first_who"), F.col("obs_datetime").alias("first_who_at"))


def _visits(ctx):
    """The latest HIV visit with its site, and the latest return date given, by each date."""
    names = broadcast_if_small(ctx.t.care_location.select("location_id", F.col("name").alias("last_visit_site")))
    hiv = live(ctx.t.encounter).filter(F.col("encounter_type").isin(list(ctx.codes.hiv_encounter_types))).join(names, "location_id")
    last = on_dates(hiv, F.col("encounter_datetime"), ctx.dates).groupBy("as_of", F.col("patient_id").alias("person_id")).agg(
        F.max_by(F.struct(F.col("encounter_datetime").alias("last_visit"), "last_visit_site"),
                 F.struct("encounter_datetime", "encounter_id")).alias("v"))
    return last.select("as_of", "person_id", "v.*")


def _returns(ctx):
    visits = ctx.t.encounter.filter(F.col("encounter_type").isin(list(ctx.codes.visit_encounter_types))).select("encounter_id")
    obs = obs_where(ctx.t, concepts=ctx.codes.return_visit_questions).join(visits, "encounter_id", "left_semi")
    return on_dates(obs, F.col("obs_datetime"), ctx.dates).groupBy("as_of", "person_id").agg(
        F.max_by("value_datetime", F.struct("obs_datetime", "obs_id")).alias("return_date"))


PRE_ART_SOURCES: dict[str, SourceFn] = {
    "first_at_facility": _first_at_facility, "enrolled": _enrolled, "people": _people, "entry": _entry, "who": _first_who,
    "eligibility": _eligibility, "pregnancies": _pregnancies, "intervals": _intervals, "outcome": _outcome,
    "visits": _visits, "returns": _returns,
}

PRE_ART_COLUMNS = [
    RegisterColumn("Person ID", None, text("person_id")),
    RegisterColumn("Serial Number", None, text("serial")),
    RegisterColumn("Date Chronic HIV Care Started", None, moment("enrollment_date")),
    RegisterColumn("First Encounter Date At Facility", "first_at_facility",
                   lambda: F.date_format(known(F.col("first_at_facility"), "first_at_facility"), MOMENT)),
    RegisterColumn("Unique Patient Number", "people", text("ccc_number")),
    RegisterColumn("Universal ID", "people", text("universal_id")),
    RegisterColumn("Medical Record Number", "people", text("medical_record_number")),
    RegisterColumn("Name", "people", text("name")),
    RegisterColumn("Date of Birth", "people", day("birthdate")),
    RegisterColumn("Age at Enrollment", "people",
                   lambda: F.format_number(decimal_age(F.col("birthdate"), F.col("enrollment_date")), 2)),
    RegisterColumn("Sex", "people", text("gender")),
    RegisterColumn("Entry Point", "entry", text("entry_label")),
    RegisterColumn("Confirmed HIV Date", None, moment("enrollment_date")),
    RegisterColumn("CTX Start Stop Date", "intervals", text("ctx_cell")),
    RegisterColumn("Fluconazole Start Stop Date", "intervals", text("flu_cell")),
    RegisterColumn("TB Treatment Start Stop Date", "intervals", text("tb_cell")),
    RegisterColumn("Pregnancy EDD and Referral", "pregnancies", pregnancies_cell),
    RegisterColumn("LTFU TO DEAD", "outcome", text("outcome_cell")),
    RegisterColumn("WHO Clinical Stage", "who",
                   lambda: known(render.who_stage_cell(F.col("first_who"), F.col("first_who_at")), "first_who_at")),
    RegisterColumn("Date Medically Eligible for ART", "eligibility", lambda: F.date_format(
        known(temporal.eligibility_date(known(F.col("first_arv_date"), "first_arv_date")), "eligible_at"), render.DAY_PATTERN)),
    RegisterColumn("Reason Medically Eligible for ART", "eligibility", eligibility_reason),
    RegisterColumn("Date ART Started", "enrolled",
                   lambda: F.date_format(known(F.col("first_arv_date"), "first_arv_date"), MOMENT)),
    RegisterColumn("Last HIV Encounter Date", "visits", moment("last_visit")),
    RegisterColumn("Last HIV Encounter Location", "visits", text("last_visit_site")),
    RegisterColumn("Last Return to Clinic Date", "returns", moment("return_date")),
    RegisterColumn("Transfer Status", None, text("transfer_in")),
]

PRE_ART = RegisterSpec(
    name="MOH 361A", columns=PRE_ART_COLUMNS, sources=PRE_ART_SOURCES,
    order=lambda: [F.col("transfer_in").asc_nulls_last(), F.col("enrollment_date").asc_nulls_last(),
                   F.col("serial").asc_nulls_last(), F.col("person_id").asc()])


# ------------------------------------------------------------------ ART register

FOLLOWUP_MONTHS = (6, 12, 18, 24)


def _address(ctx):
    parts = ["city_village", "address4", "address5", "address6", "county_district", "state_province", "postal_code",
             "latitude", "longitude", "country"]
    chosen = live(ctx.t.person_address).groupBy("person_id").agg(
        F.max_by(F.struct(*parts), F.struct("preferred", "person_address_id")).alias("a"))
    return chosen.select("person_id", render.address_cell("a.").alias("address_cell"))


def _measured(ctx):
    """Values at ART start with their times, and the follow-up cells with one 'Mth n)' line per milestone."""
    starts = ctx.enrollment.select("patient_id", F.col("first_arv_date").alias("art_start_date"))
    units = broadcast_if_small(ctx.t.concept.select("concept_id", "units", "is_numeric"))
    found = (temporal.measurements_from_start(ctx.t, starts, FOLLOWUP_MONTHS, ctx.codes)
             .select("person_id", "measure", "month", "milestone", "best.*").join(units, "concept_id", "left"))
    who = render.who_stage_cell(F.col("value_coded"), None, ctx.codes)
    number = render.measurement_cell(F.col("value_numeric"), F.col("units"), F.col("is_numeric"))
    text_of = F.when(F.col("measure") == "who", who).when(F.col("measure") == "tb", F.col("status")).otherwise(number)
    found = found.withColumn("text", text_of)

    def at(measure: str, month: int) -> Column:
        return (F.col("measure") == measure) & (F.col("month") == month)

    def lines(measure: str, month: int) -> Column:
        milestones = F.array_sort(F.collect_list(F.when(at(measure, month), F.struct("milestone", "text"))))
        return F.array_join(F.transform(milestones, lambda x: F.concat(F.lit("Mth "), x["milestone"].cast("string"), F.lit(") "), x["text"])), "\n")

    starts = [F.max(F.when(at(m, temporal.BASELINE), F.struct("obs_datetime", "text"))).alias(f"{m}_start") for m in ("who", "cd4", "height", "weight")]
    return found.groupBy("person_id").agg(*starts, *[lines(m, month).alias(f"m{month}_{m}") for month in FOLLOWUP_MONTHS for m in ("cd4", "weight", "tb")])


def at_start(measure: str) -> Callable[[], Column]:
    return lambda: known(F.col(f"{measure}_start.text"), f"{measure}_start.obs_datetime")


def _treatments(ctx):
    return measures.treatment_start_dates(ctx.t, ctx.codes)


ART_SOURCES: dict[str, SourceFn] = {
    "people": _people, "address": _address, "eligibility": _eligibility, "measured": _measured,
    "treatments": _treatments, "pregnancies": _pregnancies,
}

ART_COLUMNS = [
    RegisterColumn("Serial Number", None, text("serial")),
    RegisterColumn("Person ID", None, text("person_id")),
    RegisterColumn("Date ART Started", None, moment("art_start_date")),
    RegisterColumn("Unique Patient Number", "people", text("ccc_number")),
    RegisterColumn("Universal ID", "people", text("universal_id")),
    RegisterColumn("Medical Record Number", "people", text("medical_record_number")),
    RegisterColumn("Name", "people", text("name")),
    RegisterColumn("Sex", "people", text("gender")),
    RegisterColumn("Date of Birth", "people", day("birthdate")),
    RegisterColumn("Age", "people", lambda: F.format_number(decimal_age(F.col("birthdate"), cut()), 2)),
    RegisterColumn("Address", "address", text("address_cell")),
    RegisterColumn("Phone Number", "people", text("phone")),
    RegisterColumn("Reason Medically Eligible for ART", "eligibility", eligibility_reason),
    RegisterColumn("WHO Stage at ART Start", "measured", at_start("who")),
    RegisterColumn("CD4 at ART Start", "measured", at_start("cd4")),
    RegisterColumn("Height at ART Start", "measured", at_start("height")),
    RegisterColumn("Weight at ART Start", "measured", at_start("weight")),
    RegisterColumn("CTX Start Dates", "treatments", lambda: render.date_list_cell(F.col("ctx_dates"))),
    RegisterColumn("INH Start Dates", "treatments", lambda: render.date_list_cell(F.col("inh_dates"))),
    RegisterColumn("TB Treatment Start Dates", "treatments",
                   lambda: render.tb_treatment_cell(F.col("tb_dates"), F.col("tb_registration_no"))),
    RegisterColumn("Pregnancies", "pregnancies", pregnancies_cell),
    RegisterColumn("Month 0", None, lambda: F.date_format(F.col("art_start_date"), "MMMM")),
    *[RegisterColumn(f"{m} Month {label}", "measured", text(f"m{m}_{c}"))
      for m in FOLLOWUP_MONTHS for label, c in (("CD4", "cd4"), ("Weight", "weight"), ("TB Status", "tb"))],
    RegisterColumn("Transfer Status", None, text("transfer_in")),
    RegisterColumn("Year Month Sorting", None, lambda: F.date_format(F.col("art_start_date"), "yyyy-MM")),
]

ART = RegisterSpec(
    name="MOH 361B", columns=ART_COLUMNS, sources=ART_SOURCES,
    order=lambda: [F.date_format("art_start_date", "yyyy-MM").asc_nulls_last(), F.col("transfer_in").desc_nulls_last(),
                   F.col("art_start_date").asc_nulls_last(), F.col("serial").asc_nulls_last(), F.col("person_id").asc()])


# An example of a user-defined register built from the same sources.
CARE_SUMMARY = RegisterSpec(
    name="Care summary",
    columns=[
        RegisterColumn("Person ID", None, text("person_id")),
        RegisterColumn("Name", "people", text("name")),
        RegisterColumn("Sex", "people", text("gender")),
        RegisterColumn("Enrollment Date", "enrolled", moment("enrolled_at")),
        RegisterColumn("Last HIV Encounter Date", "visits", moment("last_visit")),
        RegisterColumn("Last Return to Clinic Date", "returns", moment("return_date")),
        RegisterColumn("LTFU TO DEAD", "outcome", text("outcome_cell")),
    ],
    sources=PRE_ART_SOURCES,
    order=lambda: [F.col("enrolled_at").asc_nulls_last(), F.col("person_id").asc()], order_sources=("enrolled",))


def followup_cells(t: Tables, art_start: DataFrame, codes: Codes = DEFAULT_CODES,
                   months: Sequence[int] = FOLLOWUP_MONTHS) -> DataFrame:
    """Per (anchored patient, month): CD4, weight and TB status cells with one 'Mth n)' line per milestone.

    A cell is null when the patient has no candidate obs of its concepts at
    all, and empty when some exist but none falls in a milestone window.
    All months are matched in one join per measure.
    """
    months = list(months)
    anchors = art_start.filter(F.col("art_start_date").isNotNull()).select("patient_id")
    grid = anchors.select("patient_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    units = broadcast_if_small(t.concept.select("concept_id", "units", "is_numeric"))

    def lines(df: DataFrame, value: Column, name: str) -> DataFrame:
        return df.groupBy("patient_id", "month").agg(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("milestone", value.alias("v")))),
            lambda x: F.concat(F.lit("Mth "), x["milestone"].cast("string"), F.lit(") "), x["v"])), "\n").alias(name))

    def measured(concepts, name):
        m = temporal.milestone_values(t, art_start, concepts, months, codes).join(units, "concept_id", "left")
        return lines(m, render.measurement_cell(F.col("value_numeric"), F.col("units"), F.col("is_numeric")), name)

    cd4 = measured([codes.cd4_count, codes.cd4_percent], "cd4_cell")
    wt = measured([codes.weight], "weight_cell")
    tb = lines(temporal.milestone_tb_status(t, art_start, months, codes), F.col("status"), "tb_cell")
    out = (grid.join(cd4, ["patient_id", "month"], "left").join(wt, ["patient_id", "month"], "left")
           .join(tb, ["patient_id", "month"], "left").join(_has_candidates(t, codes), "patient_id", "left"))

    def cell(c: str, flag: str) -> Column:
        return F.when(F.coalesce(F.col(flag), F.lit(False)), F.coalesce(F.col(c), F.lit("")))

    return out.select("patient_id", F.col("month").cast("int").alias("month"),
                      cell("cd4_cell", "_has_cd4").alias("cd4_cell"), cell("weight_cell", "_has_w").alias("weight_cell"),
                      cell("tb_cell", "_has_tb").alias("tb_cell"))


def _has_candidates(t: Tables, codes: Codes) -> DataFrame:
    from carebook.plans.base import obs_where
    from carebook.plans.retrieval import tb_screening_obs
    num = obs_where(t, F.col("value_numeric").isNotNull(), [codes.cd4_count, codes.cd4_percent, codes.weight])
    per = num.groupBy(F.col("person_id").alias("patient_id")).agg(
        F.bool_or(F.col("concept_id").isin(codes.cd4_count, codes.cd4_percent)).alias("_has_cd4"),
        F.bool_or(F.col("concept_id") == codes.weight).alias("_has_w"))
    tb = tb_screening_obs(t, codes).select(F.col("person_id").alias("patient_id")).distinct().withColumn("_has_tb", F.lit(True))
    return per.join(tb, "patient_id", "full")


# ------------------------------------------------------------------ entry points

MEMBERS = {PRE_ART.name: membership.pre_art_members, ART.name: membership.art_members}


def register_series(t: Tables, spec: RegisterSpec, dates: Sequence[dt.date], codes: Codes = DEFAULT_CODES,
                    enrollment: DataFrame | None = None) -> DataFrame:
    """A standard register of every facility on each date, with an ``as_of`` column, in one plan for all dates."""
    enr = enrollment if enrollment is not None else materialize(enrollment_plan.care_enrollment(t, codes))
    sites = facility_sites(t)
    members = MEMBERS[spec.name](t, enr, dates, codes, sites)
    return build_register(RegisterContext(t, enr, members, dates, codes, sites), spec)


def pre_art_register(t: Tables, as_of: dt.date, codes: Codes = DEFAULT_CODES, enrollment: DataFrame | None = None) -> DataFrame:
    """The pre-ART care register (26 columns) for every facility as of a date."""
    return register_series(t, PRE_ART, [as_of], codes, enrollment).drop("as_of")


def art_register(t: Tables, as_of: dt.date, codes: Codes = DEFAULT_CODES, enrollment: DataFrame | None = None) -> DataFrame:
    """The ART register (36 columns) for every facility as of a date."""
    return register_series(t, ART, [as_of], codes, enrollment).drop("as_of")
