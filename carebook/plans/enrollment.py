"""The care enrollment table: when, where, at what age and why HIV care began.

The reference rebuilt this with fourteen order-dependent statements. Here it
is two fused aggregates (one over encounters, one over obs), the ARV table,
and left joins on ``patient_id``; the four-step rule becomes one ``when`` chain.
All joins share the ``patient_id`` key, so Spark keeps one partitioning
through the chain instead of reshuffling the accumulated side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import age_in_days_years
from carebook.operators.latest import first_per_key
from carebook.plans.arv import arv_current
from carebook.plans.base import exclude_test_patients, live, obs_where
from carebook.sources.tables import Tables


def _when_key(cond: Column, *order: str) -> Column:
    return F.when(cond, F.struct(*[F.col(c) for c in order]))


def encounter_summary(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per patient, in one pass over live encounters: first HIV visit, last care visit, any pediatric visit."""
    enc = live(t.encounter)
    hiv = F.col("encounter_type").isin(list(codes.hiv_encounter_types))
    care = F.col("encounter_type").isin(list(codes.care_encounter_types))
    peds = F.col("encounter_type").isin(list(codes.pediatric_encounter_types))
    return enc.groupBy("patient_id").agg(
        F.min_by(F.struct("encounter_id", "encounter_datetime", "location_id"),
                 _when_key(hiv, "encounter_datetime", "encounter_id")).alias("first_hiv"),
        F.max_by(F.struct("encounter_datetime", "location_id"),
                 _when_key(care, "encounter_datetime", "encounter_id")).alias("last_care"),
        F.bool_or(peds).alias("has_pediatric"))


def _with_live_person(df: DataFrame, t: Tables) -> DataFrame:
    people = live(t.person).select(F.col("person_id").alias("patient_id"), "birthdate")
    patients = live(t.patient).select("patient_id")
    return df.join(people, "patient_id").join(patients, "patient_id", "left_semi")


def _first_hiv_columns(s: DataFrame) -> list[Column]:
    return [F.col("first_hiv.encounter_id").alias("first_hiv_encounter_id"),
            F.col("first_hiv.encounter_datetime").alias("first_hiv_encounter_date"),
            F.col("first_hiv.location_id").alias("first_hiv_encounter_location_id"),
            age_in_days_years(F.col("birthdate"), F.col("first_hiv.encounter_datetime"))
            .alias("first_hiv_encounter_age")]


def first_hiv_encounter(t: Tables, codes: Codes = DEFAULT_CODES, summary: DataFrame | None = None) -> DataFrame:
    """Each live patient's first HIV clinic visit with site and age (days / 365.25)."""
    s = summary if summary is not None else encounter_summary(t, codes)
    s = _with_live_person(s.filter(F.col("first_hiv").isNotNull()), t)
    return s.select("patient_id", *_first_hiv_columns(s))


def last_care_encounter(t: Tables, codes: Codes = DEFAULT_CODES, summary: DataFrame | None = None) -> DataFrame:
    """Per patient, date and site of the latest visit of an HIV-care encounter type."""
    s = summary if summary is not None else encounter_summary(t, codes)
    return s.filter(F.col("last_care").isNotNull()).select(
        "patient_id",
        F.col("last_care.encounter_datetime").alias("last_hiv_encounter_date"),
        F.col("last_care.location_id").alias("last_hiv_encounter_location_id"))


def _positive(codes: Codes) -> Column:
    q, a = codes.hiv_positive_extra
    return ((F.col("concept_id").isin(list(codes.hiv_test_questions)) & (F.col("value_coded") == codes.positive))
            | ((F.col("concept_id") == q) & (F.col("value_coded") == a)))


def _negative(codes: Codes) -> Column:
    return F.col("concept_id").isin(list(codes.hiv_test_questions)) & (F.col("value_coded") == codes.negative)


def _who(codes: Codes) -> Column:
    return F.col("concept_id").isin([codes.who_adult_question, codes.who_peds_question])


def _discontinued(codes: Codes) -> Column:
    cond = F.lit(False)
    for q, a in codes.discontinuation:
        cond = cond | ((F.col("concept_id") == q) & (F.col("value_coded") == a))
    return cond


def who_stage_label(answer: Column, codes: Codes = DEFAULT_CODES) -> Column:
    """'A1'-'A4' for adult answers, 'P1'-'P4' for pediatric ones, else null."""
    out = None
    for prefix, answers in (("A", codes.who_adult_answers), ("P", codes.who_peds_answers)):
        for i, a in enumerate(answers):
            cond = answer == a
            out = F.when(cond, f"{prefix}{i + 1}") if out is None else out.when(cond, f"{prefix}{i + 1}")
    return out


def obs_summary(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per person, in one pass over live obs: HIV tests, latest WHO stage, latest discontinuation."""
    concepts = set(codes.hiv_test_questions) | {codes.hiv_positive_extra[0], codes.who_adult_question,
                                                codes.who_peds_question} | {q for q, _ in codes.discontinuation}
    obs = obs_where(t, concepts=sorted(concepts))
    pos, neg, who, disc = _positive(codes), _negative(codes), _who(codes), _discontinued(codes)
    return obs.groupBy("person_id").agg(
        F.min_by(F.struct("obs_datetime", "location_id"), _when_key(pos, "obs_datetime", "obs_id"))
        .alias("first_pos"),
        F.max(F.when(pos, F.col("obs_datetime"))).alias("last_positive_obs_date"),
        F.max(F.when(neg, F.col("obs_datetime"))).alias("last_negative_obs_date"),
        F.max_by(F.struct("obs_datetime", "value_coded"), _when_key(who, "obs_datetime", "obs_id"))
        .alias("last_who"),
        F.max_by(F.struct("obs_datetime", "value_coded"), _when_key(disc, "obs_datetime", "obs_id"))
        .alias("last_disc"))


def hiv_test_history(t: Tables, codes: Codes = DEFAULT_CODES, summary: DataFrame | None = None) -> DataFrame:
    s = summary if summary is not None else obs_summary(t, codes)
    return s.filter(F.col("first_pos").isNotNull() | F.col("last_negative_obs_date").isNotNull()).select(
        "person_id",
        F.col("first_pos.obs_datetime").alias("first_positive_obs_date"),
        F.col("first_pos.location_id").alias("first_positive_obs_location_id"),
        "last_positive_obs_date", "last_negative_obs_date")


def last_who_stage(t: Tables, codes: Codes = DEFAULT_CODES, summary: DataFrame | None = None) -> DataFrame:
    s = summary if summary is not None else obs_summary(t, codes)
    return s.filter(F.col("last_who").isNotNull()).select(
        "person_id", who_stage_label(F.col("last_who.value_coded"), codes).alias("last_who_stage"),
        F.col("last_who.obs_datetime").alias("last_who_stage_date"))


def last_discontinuation(t: Tables, codes: Codes = DEFAULT_CODES, summary: DataFrame | None = None) -> DataFrame:
    s = summary if summary is not None else obs_summary(t, codes)
    return s.filter(F.col("last_disc").isNotNull()).select(
        "person_id", F.col("last_disc.obs_datetime").alias("last_discontinue_date"),
        F.col("last_disc.value_coded").cast("string").alias("last_discontinue_reason"))


def first_art_encounter(t: Tables, codes: Codes = DEFAULT_CODES, arv: DataFrame | None = None) -> DataFrame:
    """Per patient, date and site of the first encounter whose current regimen amounts to ART."""
    arv = arv if arv is not None else arv_current(t, codes)
    return first_per_key(arv.filter(F.col("on_art") == 1), ["patient_id"], ["encounter_date", "encounter_id"],
                         ["encounter_date", "location_id"],
                         rename={"encounter_date": "first_arv_date", "location_id": "first_arv_location_id"})


def transfer_in_date(t: Tables, codes: Codes = DEFAULT_CODES, first_hiv: DataFrame | None = None) -> DataFrame:
    """Transfer-in date, counted only when recorded at the patient's first HIV visit."""
    fhe = first_hiv if first_hiv is not None else first_hiv_encounter(t, codes)
    q, a = codes.transfer_in
    notes = obs_where(t, F.col("value_coded") == a, [q]).select("encounter_id", "obs_datetime")
    return (fhe.select("patient_id", F.col("first_hiv_encounter_id").alias("encounter_id"))
            .join(notes, "encounter_id")
            .groupBy("patient_id").agg(F.min("obs_datetime").alias("transferred_in_date")))


ENROLLMENT_COLUMNS = [
    "patient_id", "first_hiv_encounter_id", "first_hiv_encounter_date", "first_hiv_encounter_location_id",
    "first_hiv_encounter_age", "first_positive_obs_date", "first_positive_obs_location_id",
    "last_positive_obs_date", "last_negative_obs_date", "last_who_stage", "last_who_stage_date",
    "first_arv_date", "first_arv_location_id", "transferred_in_date", "last_hiv_encounter_date",
    "last_hiv_encounter_location_id", "last_discontinue_date", "last_discontinue_reason",
    "enrollment_date", "enrollment_location_id", "enrollment_age", "enrollment_reason",
]


def care_enrollment(t: Tables, codes: Codes = DEFAULT_CODES, arv: DataFrame | None = None) -> DataFrame:
    """The enrollment table, one row per live patient with an HIV visit who is not a test record.

    ``arv`` lets a rebuild pass the ARV table it has just written, so both
    tables come from the same snapshot of the records.
    """
    enc = encounter_summary(t, codes)
    base = _with_live_person(enc.filter(F.col("first_hiv").isNotNull()), t)
    base = exclude_test_patients(base, t, "patient_id", codes).select(
        "patient_id", *_first_hiv_columns(base), "birthdate",
        F.coalesce("has_pediatric", F.lit(False)).alias("has_pediatric"),
        F.col("last_care.encounter_datetime").alias("last_hiv_encounter_date"),
        F.col("last_care.location_id").alias("last_hiv_encounter_location_id"))
    obs = obs_summary(t, codes).select(
        F.col("person_id").alias("patient_id"),
        F.col("first_pos.obs_datetime").alias("first_positive_obs_date"),
        F.col("first_pos.location_id").alias("first_positive_obs_location_id"),
        "last_positive_obs_date", "last_negative_obs_date",
        who_stage_label(F.col("last_who.value_coded"), codes).alias("last_who_stage"),
        F.col("last_who.obs_datetime").alias("last_who_stage_date"),
        F.col("last_disc.obs_datetime").alias("last_discontinue_date"),
        F.col("last_disc.value_coded").cast("string").alias("last_discontinue_reason"))
    art = first_art_encounter(t, codes, arv)
    tin = transfer_in_date(t, codes, base)
    df = base.join(obs, "patient_id", "left").join(art, "patient_id", "left").join(tin, "patient_id", "left")

    over_two = F.col("first_hiv_encounter_age") >= codes.enrollment_adult_age_years
    adult_only = ~F.col("has_pediatric")
    arvs = (F.col("first_arv_date").isNotNull() & F.col("last_who_stage_date").isNotNull()
            & (F.col("first_positive_obs_date").isNull()
               | (F.col("first_positive_obs_date") > F.col("first_arv_date"))))
    positive = F.col("first_positive_obs_date").isNotNull()

    def pick(first_enc: Column, art_col: Column, pos_col: Column) -> Column:
        return F.when(over_two | adult_only, first_enc).when(arvs, art_col).when(positive, pos_col)

    df = df.select(
        "*",
        pick(F.col("first_hiv_encounter_date"), F.col("first_arv_date"),
             F.col("first_positive_obs_date")).alias("enrollment_date"),
        pick(F.col("first_hiv_encounter_location_id"), F.col("first_arv_location_id"),
             F.col("first_positive_obs_location_id")).alias("enrollment_location_id"),
        pick(F.col("first_hiv_encounter_age"), age_in_days_years(F.col("birthdate"), F.col("first_arv_date")),
             age_in_days_years(F.col("birthdate"), F.col("first_positive_obs_date"))).alias("enrollment_age"),
        F.when(over_two, F.lit("FIRST ENCOUNTER OVER TWO")).when(adult_only, F.lit("ONLY ADULT ENCOUNTERS"))
        .when(arvs, F.lit("ARVS")).when(positive, F.lit("POSITIVE OBSERVATION")).alias("enrollment_reason"))
    return df.select(*ENROLLMENT_COLUMNS)
