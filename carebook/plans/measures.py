"""Per-person measures: one row per person (or per facility and person).

Each measure is an aggregate keyed by person over a filtered scan, so Spark
aggregates partially before the shuffle and a person with very many visits
costs one partial row per input partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, ENTRY_POINT_NAMES, Codes
from carebook.functions.dates import as_of_ts, decimal_age, format_day, full_months
from carebook.operators.latest import first_per_key, last_per_key
from carebook.plans.base import broadcast_if_small, facility_sites, live, obs_where, on_dates
from carebook.sources.tables import Tables


def first_encounter_at_facility(t: Tables, as_of, sites: DataFrame | None = None) -> DataFrame:
    """Per (facility, person): the first live visit of any type at the facility's sites up to ``as_of``."""
    sites = sites if sites is not None else facility_sites(t)
    enc = (live(t.encounter).filter(F.col("encounter_datetime") <= as_of_ts(as_of))
           .join(sites, "location_id").withColumnRenamed("patient_id", "person_id"))
    return first_per_key(enc, ["facility_id", "person_id"], ["encounter_datetime", "encounter_id"],
                         ["encounter_datetime", "location_id"])


def first_who_stage(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, the first WHO stage obs ever; blanked when it comes after ``as_of``."""
    obs = obs_where(t, concepts=[codes.who_peds_question, codes.who_adult_question])
    first = first_per_key(obs, ["person_id"], ["obs_datetime", "obs_id"], ["value_coded", "obs_datetime"])
    late = F.col("obs_datetime") > as_of_ts(as_of)
    return first.select("person_id", F.when(~late, F.col("value_coded")).alias("value_coded"),
                        F.when(~late, F.col("obs_datetime")).alias("obs_datetime"))


def last_hiv_encounter(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per patient, time and site name of the latest HIV clinic visit up to ``as_of``."""
    locs = broadcast_if_small(t.care_location.select("location_id", F.col("name").alias("location_name")))
    enc = (live(t.encounter).filter(F.col("encounter_type").isin(list(codes.hiv_encounter_types))
                                    & (F.col("encounter_datetime") <= as_of_ts(as_of)))
           .join(locs, "location_id"))
    return last_per_key(enc, ["patient_id"], ["encounter_datetime", "encounter_id"],
                        ["encounter_datetime", "location_name"])


def last_return_date(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, the return date given at the most recent visit-type obs up to ``as_of``."""
    visits = t.encounter.filter(F.col("encounter_type").isin(list(codes.visit_encounter_types))).select("encounter_id")
    obs = (obs_where(t, F.col("obs_datetime") <= as_of_ts(as_of), codes.return_visit_questions)
           .join(visits, "encounter_id", "left_semi"))
    return last_per_key(obs, ["person_id"], ["obs_datetime", "obs_id"], ["value_datetime"],
                        rename={"value_datetime": "return_date"})


def _sorted_dates(df: DataFrame, date_col: Column) -> DataFrame:
    return (df.select("person_id", date_col.alias("d")).filter(F.col("d").isNotNull())
            .groupBy("person_id").agg(F.sort_array(F.collect_set("d")).alias("start_dates")))


def ctx_start_dates(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, sorted distinct times at which cotrimoxazole was recorded as started."""
    q, a = codes.ctx_started
    return _sorted_dates(obs_where(t, F.col("value_coded") == a, [q]), F.col("obs_datetime"))


def inh_start_dates(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, sorted distinct times of isoniazid preventive therapy records."""
    return _sorted_dates(obs_where(t, F.col("value_coded") == codes.inh_answer, codes.inh_questions),
                         F.col("obs_datetime"))


def treatment_start_dates(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, sorted distinct start times of cotrimoxazole, isoniazid and TB treatment, in one pass over obs."""
    def coded(questions, answer) -> Column:
        return F.when(F.col("concept_id").isin(list(questions)) & (F.col("value_coded") == answer), F.col("obs_datetime"))

    times = {"ctx_dates": coded(codes.ctx_started[:1], codes.ctx_started[1]), "inh_dates": coded(codes.inh_questions, codes.inh_answer),
             "tb_dates": F.coalesce(F.when(F.col("concept_id") == codes.tb_start_date_question, F.col("value_datetime")),
                                    coded(codes.tb_treatment_started[:1], codes.tb_treatment_started[1]))}
    concepts = {codes.ctx_started[0], *codes.inh_questions, codes.tb_start_date_question, codes.tb_treatment_started[0]}
    found = obs_where(t, concepts=sorted(concepts)).select("person_id", *[time.alias(name) for name, time in times.items()])
    return (found.filter(F.coalesce(*times).isNotNull()).groupBy("person_id")
            .agg(*[F.sort_array(F.collect_set(name)).alias(name) for name in times]))


def attribute_columns(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person row: current entry point, phone and TB registration number (latest live value)."""
    kinds = {"entry_point": codes.entry_point_attribute, "phone": codes.phone_attribute,
             "tb_registration_no": codes.tb_registration_attribute}
    attrs = live(t.person_attribute).filter(F.col("person_attribute_type_id").isin(list(kinds.values())))
    per = attrs.groupBy("person_id").agg(*[
        F.max_by("value", F.when(F.col("person_attribute_type_id") == k,
                                 F.struct("date_created", "person_attribute_id"))).alias(n)
        for n, k in kinds.items()])
    return t.person.select("person_id").join(per, "person_id", "left").select("person_id", *kinds)


def tb_treatment_starts(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, sorted distinct TB treatment start times and the TB registration number."""
    q, a = codes.tb_treatment_started
    obs = obs_where(t, concepts=[codes.tb_start_date_question, q])
    start = (F.when(F.col("concept_id") == codes.tb_start_date_question, F.col("value_datetime"))
             .when((F.col("concept_id") == q) & (F.col("value_coded") == a), F.col("obs_datetime")))
    starts = _sorted_dates(obs, start)
    reg = attribute_columns(t, codes).select("person_id", "tb_registration_no").filter(
        F.col("tb_registration_no").isNotNull())
    return starts.join(reg, "person_id", "full").select(
        "person_id", F.coalesce("start_dates", F.array().cast("array<timestamp_ntz>")).alias("start_dates"),
        "tb_registration_no")


def death_records(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Every evidence of death with its time ``d``: obs (``noted``, any date), death visits and the person record."""
    cut = as_of_ts(as_of)
    coded = F.lit(False)
    for q, a in codes.death_coded:
        coded = coded | ((F.col("concept_id") == q) & (F.col("value_coded") == a))
    concepts = list(codes.death_questions) + [q for q, _ in codes.death_coded]
    obs = obs_where(t, F.col("concept_id").isin(list(codes.death_questions)) | coded, concepts).select(
        "person_id", F.col("obs_datetime").alias("d"), F.lit(True).alias("noted"))
    enc = live(t.encounter).filter((F.col("encounter_type") == codes.death_report_encounter_type)
                                   & (F.col("encounter_datetime") <= cut)).select(
        F.col("patient_id").alias("person_id"), F.col("encounter_datetime").alias("d"), F.lit(False).alias("noted"))
    per = t.person.filter(F.col("dead") & (F.col("death_date") <= cut)).select(
        "person_id", F.col("death_date").alias("d"), F.lit(False).alias("noted"))
    return obs.unionByName(enc).unionByName(per)


def death_date(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, the earliest evidence of death."""
    return death_records(t, as_of, codes).groupBy("person_id").agg(F.min("d").alias("death_date"))


def care_visits(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """``person_id`` and ``encounter_datetime`` of the visits that count as coming to care, up to ``as_of``."""
    visit = (F.col("encounter_type").isin(list(codes.visit_encounter_types))
             | F.col("form_id").isin(list(codes.visit_forms)))
    return (live(t.encounter).filter(visit & (F.col("encounter_datetime") <= as_of_ts(as_of)))
            .select(F.col("patient_id").alias("person_id"), "encounter_datetime"))


def expected_return(codes: Codes = DEFAULT_CODES) -> Column:
    """When a person should have come back: the latest return date given, else some weeks after the last visit."""
    return F.when(F.coalesce("has_rtc", F.lit(False)), F.col("rtc_value")).otherwise(
        F.timestamp_add("DAY", F.lit(codes.default_return_days), F.col("last_visit")))


def outcome_at(cut: Column, codes: Codes = DEFAULT_CODES) -> Column:
    """'Dead', 'TO', 'LTFU' or null at time ``cut``, from a person's death, transfer, visit and return dates."""
    transferred = F.col("transfer").isNotNull() & (F.col("last_visit").isNull()
                                                    | (F.col("transfer") > F.col("last_visit")))
    lost = expected_return(codes) < F.timestamp_add("DAY", F.lit(-codes.ltfu_grace_days), cut)
    return (F.when(F.col("death_date").isNotNull(), F.lit("Dead")).when(transferred, F.lit("TO"))
            .when(lost, F.lit("LTFU")))


def care_outcome(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person: 'Dead', 'TO' (transferred out) or 'LTFU' (lost to follow-up) with its date, as of a date."""
    cut = as_of_ts(as_of)
    last_visit = care_visits(t, as_of, codes).groupBy("person_id").agg(F.max("encounter_datetime").alias("last_visit"))
    tq, ta = codes.transfer_out
    obs = obs_where(t, concepts=[tq, *codes.return_visit_questions])
    is_transfer = (F.col("concept_id") == tq) & (F.col("value_coded") == ta) & (F.col("obs_datetime") <= cut)
    is_rtc = F.col("concept_id").isin(list(codes.return_visit_questions))
    facts = obs.groupBy("person_id").agg(
        F.max(F.when(is_transfer, F.col("obs_datetime"))).alias("transfer"),
        F.max(F.when(is_rtc, F.col("value_datetime"))).alias("rtc_value"),
        F.bool_or(is_rtc).alias("has_rtc"))
    death = death_date(t, as_of, codes)
    df = (facts.join(last_visit, "person_id", "full").join(death, "person_id", "full"))
    return with_outcome_cell(df.withColumn("outcome", outcome_at(cut, codes)).filter(F.col("outcome").isNotNull()), ["person_id"], codes)


def with_outcome_cell(df: DataFrame, keys: Sequence[str], codes: Codes) -> DataFrame:
    """The outcome with the date of the fact that settled it, and both as register text."""
    df = df.select(
        *keys, "outcome",
        F.when(F.col("outcome") == "Dead", F.col("death_date")).when(F.col("outcome") == "TO", F.col("transfer"))
        .when(F.col("outcome") == "LTFU", F.timestamp_add("DAY", F.lit(codes.ltfu_grace_days), expected_return(codes)))
        .alias("outcome_date"))
    return df.withColumn("cell", F.concat(F.col("outcome"), F.lit("\n"), format_day(F.col("outcome_date"))))


def outcomes_on_dates(t: Tables, people: DataFrame, dates: Sequence[dt.date], codes: Codes = DEFAULT_CODES) -> DataFrame:
    """``care_outcome`` of each ``(as_of, person_id)`` in ``people``, for dates among ``dates``; null without one.

    Return dates and deaths noted in obs count whenever they were recorded; visits, transfers,
    death visits and the person record count up to each date.
    """
    last, (tq, ta) = max(dates), codes.transfer_out
    obs = obs_where(t, concepts=[tq, *codes.return_visit_questions])
    returns = F.col("concept_id").isin(list(codes.return_visit_questions))
    facts = (obs.filter(returns).select("person_id", F.col("value_datetime").alias("rtc"), F.lit(True).alias("has_rtc"))
             .unionByName(death_records(t, last, codes), allowMissingColumns=True).groupBy("person_id")
             .agg(F.max("rtc").alias("rtc_value"), F.max("has_rtc").alias("has_rtc"),
                  F.min(F.when(F.col("noted"), F.col("d"))).alias("noted_death"), F.min(F.when(~F.col("noted"), F.col("d"))).alias("other_death")))
    moves = care_visits(t, last, codes).unionByName(
        obs.filter((F.col("concept_id") == tq) & (F.col("value_coded") == ta)).select("person_id", F.col("obs_datetime").alias("left")),
        allowMissingColumns=True)
    dated = on_dates(moves, F.coalesce("encounter_datetime", "left"), dates).groupBy("as_of", "person_id").agg(
        F.max("encounter_datetime").alias("last_visit"), F.max("left").alias("transfer"))
    at = as_of_ts(F.col("as_of"))
    df = (people.select("as_of", "person_id").distinct().join(facts, "person_id", "left").join(dated, ["as_of", "person_id"], "left")
          .withColumn("death_date", F.least("noted_death", F.when(F.col("other_death") <= at, F.col("other_death"))))
          .withColumn("outcome", outcome_at(at, codes)))
    return with_outcome_cell(df, ["as_of", "person_id"], codes)


def patient_ages(t: Tables, enrollment: DataFrame, as_of) -> DataFrame:
    """Per person with a birthdate: decimal age at ``as_of`` and at the enrollment date."""
    enr = enrollment.select(F.col("patient_id").alias("person_id"), "enrollment_date")
    people = t.person.filter(F.col("birthdate").isNotNull()).select("person_id", "birthdate")
    return people.join(enr, "person_id", "left").select(
        "person_id", decimal_age(F.col("birthdate"), as_of_ts(as_of)).alias("age_at_as_of"),
        decimal_age(F.col("birthdate"), F.col("enrollment_date")).alias("age_at_enrollment"))


def age_group(months: Column) -> Column:
    """The age band of the eligibility rules from full months of age."""
    return (F.when(months < 18, "UNDER_EIGHTEEN_MONTHS").when(months < 60, "EIGHTEEN_MONTHS_TO_FIVE_YEARS")
            .when(months < 144, "FIVE_YEARS_TO_TWELVE_YEARS").when(months.isNotNull(), "ABOVE_TWELVE_YEARS"))


def age_groups(t: Tables, as_of) -> DataFrame:
    return t.person.select("person_id", age_group(full_months(F.col("birthdate"), as_of_ts(as_of))).alias("age_group"))


def art_start_month(art_start: DataFrame) -> DataFrame:
    """Cohort month ``yyyy-MM`` and English month name of each ART start."""
    return art_start.filter(F.col("art_start_date").isNotNull()).select(
        "patient_id", F.date_format("art_start_date", "yyyy-MM").alias("year_month"),
        F.date_format("art_start_date", "MMMM").alias("month_name"))


def entry_points(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person row, the testing entry point label decoded through the concept dictionary, else 'Other'."""
    names = F.create_map(*[x for k, v in ENTRY_POINT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    labels = broadcast_if_small(
        t.concept.select(F.col("concept_id").cast("string").alias("entry_point"),
                         F.try_element_at(names, F.col("name")).alias("label"))
        .filter(F.col("label").isNotNull()))
    attrs = attribute_columns(t, codes).select("person_id", "entry_point")
    return attrs.join(labels, "entry_point", "left").select(
        "person_id", F.coalesce("label", F.lit("Other")).alias("entry_point"))


def _preferred_last(df: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    return df.groupBy("person_id").agg(
        F.max_by(F.struct(*values), F.struct("preferred", id_col)).alias("_p"))


def demographics(t: Tables) -> DataFrame:
    """Per person row: display name, birthdate, sex and the chosen address id."""
    names = _preferred_last(live(t.person_name), "person_name_id", ["given_name", "middle_name", "family_name"])
    parts = F.array(F.col("_p.given_name"), F.col("_p.middle_name"), F.col("_p.family_name"))
    names = names.select("person_id", F.array_join(
        F.filter(parts, lambda x: x.isNotNull() & (x != "")), " ").alias("name"))
    addrs = _preferred_last(live(t.person_address), "person_address_id", ["person_address_id"]).select(
        "person_id", F.col("_p.person_address_id").alias("person_address_id"))
    return (t.person.select("person_id", "birthdate", "gender")
            .join(names, "person_id", "left").join(addrs, "person_id", "left")
            .select("person_id", "name", "birthdate", "gender", "person_address_id"))


def identifier_columns(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per patient row: one clinic number, universal id and record number (preferred, then lowest id)."""
    kinds = {"ccc_number": codes.ccc_identifier_type, "universal_id": codes.universal_identifier_type,
             "medical_record_number": codes.record_number_identifier_type}
    ids = live(t.patient_identifier).filter(F.col("identifier_type").isin(list(kinds.values())))
    per = ids.groupBy("patient_id").agg(*[
        F.min_by("identifier", F.when(F.col("identifier_type") == k,
                                      F.struct(~F.col("preferred"), F.col("patient_identifier_id")))).alias(n)
        for n, k in kinds.items()])
    return t.patient.select("patient_id").join(per, "patient_id", "left").select("patient_id", *kinds)


def identifier_lists(t: Tables, types=(11, 8, 3)) -> DataFrame:
    """Per patient row: all live identifiers of the chosen types, one per line, by row id."""
    ids = live(t.patient_identifier).filter(F.col("identifier_type").isin(list(types)))
    per = ids.groupBy("patient_id").agg(
        F.sort_array(F.collect_list(F.struct("patient_identifier_id", "identifier"))).alias("_ids"))
    return t.patient.select("patient_id").join(per, "patient_id", "left").select(
        "patient_id", F.coalesce(F.array_join(F.transform("_ids", lambda x: x["identifier"]), "\n"),
                                 F.lit("")).alias("cell"))
