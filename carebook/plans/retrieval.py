"""Observation and visit retrieval: restricted fetches, simple cohorts and per-patient pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import as_of_ts
from carebook.operators.dedupe import drop_adjacent_duplicates
from carebook.operators.numbering import number_rows_split
from carebook.plans.base import deal_out, live, obs_where
from carebook.sources.tables import Tables

OBS_COLUMNS = ["obs_id", "person_id", "encounter_id", "concept_id", "obs_datetime", "location_id",
               "value_coded", "value_numeric", "value_datetime"]


def _restrict(df: DataFrame, restrictions: dict[str, list]) -> DataFrame:
    """AND of ``column IN values``; empty lists and unknown columns are ignored, nulls fail."""
    for col, values in (restrictions or {}).items():
        if values and col in df.columns:
            df = df.filter(F.col(col).isin(list(values)))
    return df


def select_obs(t: Tables, restrictions: dict[str, list], as_of) -> DataFrame:
    """Live obs up to ``as_of`` matching every restriction; exact repeats once."""
    obs = _restrict(live(t.obs).filter(F.col("obs_datetime") <= as_of_ts(as_of)), restrictions)
    return deal_out(obs, t.obs, "person_id", "obs_id").dropDuplicates(["person_id", "obs_id"]).select(*OBS_COLUMNS, "obs_group_id")


def select_encounters(t: Tables, restrictions: dict[str, list], as_of) -> DataFrame:
    enc = _restrict(live(t.encounter).filter(F.col("encounter_datetime") <= as_of_ts(as_of)), restrictions)
    return enc.select("encounter_id", "patient_id", "encounter_type", "form_id", "location_id", "encounter_datetime")


def select_obs_by_encounter(t: Tables, obs_restrictions: dict[str, list], encounter_restrictions: dict[str, list],
                            as_of) -> DataFrame:
    """``select_obs`` limited to obs whose encounter matches the encounter restrictions (voiding not tested)."""
    encs = _restrict(t.encounter, encounter_restrictions).select("encounter_id")
    obs = _restrict(live(t.obs).filter(F.col("obs_datetime") <= as_of_ts(as_of)), obs_restrictions)
    return (deal_out(obs, t.obs, "encounter_id").join(encs, "encounter_id", "left_semi").dropDuplicates(["encounter_id", "obs_id"])
            .select("obs_id", "person_id", "encounter_id", "concept_id", "obs_datetime", "value_numeric"))


def _between(c: Column, start, end) -> Column:
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= as_of_ts(start))
    if end is not None:
        cond = cond & (c <= as_of_ts(end))
    return cond


def _at_location(location) -> Column:
    return F.col("location_id").isNull() if location is None else (F.col("location_id") == location)


def data_entry_cohort(t: Tables, location, start, end) -> DataFrame:
    """People with obs entered at ``location`` (None: obs without a site) within the entry-time window."""
    return (obs_where(t, _between(F.col("date_created"), start, end) & _at_location(location))
            .select("person_id").distinct())


def return_date_cohort(t: Tables, location, start, end, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """People whose scheduled return date at ``location`` falls in the window."""
    return (obs_where(t, _between(F.col("value_datetime"), start, end) & _at_location(location),
                      [codes.return_visit_date])
            .select("person_id").distinct())


def observation_cohort(t: Tables, concepts, start, end) -> DataFrame:
    """People with any listed concept entered within the window, at any site."""
    return obs_where(t, _between(F.col("date_created"), start, end), concepts).select("person_id").distinct()


def group_parents(t: Tables) -> DataFrame:
    """``obs_id`` of every obs named as a group parent by some obs."""
    return (t.obs.filter(F.col("obs_group_id").isNotNull())
            .select(F.col("obs_group_id").alias("obs_id")).distinct().withColumn("_parent", F.lit(True)))


DEDUPE_COMPARE = ["_day", "concept_id", "value_coded", "value_numeric"]


def _desc_order() -> list[Column]:
    return [F.col("obs_datetime").desc(), F.col("obs_id").desc()]


def dedupe_adjacent_obs(t: Tables, obs: DataFrame) -> DataFrame:
    """Drop double entries: an obs equal to the previous kept one (newest first) on day, question and value."""
    df = (obs.join(group_parents(t), "obs_id", "left")
          .withColumn("_day", F.to_date("obs_datetime"))
          .withColumn("_parent", F.coalesce("_parent", F.lit(False))))
    kept = drop_adjacent_duplicates(df, ["person_id", "_day"], _desc_order(), DEDUPE_COMPARE, keep=F.col("_parent"))
    return kept.drop("_day", "_parent")


def page_per_patient(t: Tables, obs: DataFrame, start: int = 0, size: int | None = None,
                     descending: bool = True) -> DataFrame:
    """Per person: skip ``start`` rows, drop double entries, keep ``size`` rows; ``rank`` is 1-based."""
    order = _desc_order() if descending else [F.col("obs_datetime").asc(), F.col("obs_id").asc()]
    day_order = F.col("_d").desc() if descending else F.col("_d").asc()
    by_day = [("_d", F.to_date("obs_datetime"), day_order)]
    df = (obs.join(group_parents(t), "obs_id", "left")
          .withColumn("_day", F.to_date("obs_datetime"))
          .withColumn("_parent", F.coalesce("_parent", F.lit(False))))
    df = number_rows_split(df, ["person_id"], by_day, order, "_pos").withColumn("_skipped", F.col("_pos") <= start)
    kept = drop_adjacent_duplicates(df, ["person_id", "_day"], order, DEDUPE_COMPARE,
                                    keep=F.col("_parent"), first_flag="_skipped")
    kept = number_rows_split(kept.filter(~F.col("_skipped")), ["person_id"], by_day, order, "rank")
    if size is not None:
        kept = kept.filter(F.col("rank") <= size)
    return kept.select("person_id", "rank", "obs_id", "obs_datetime")


TB_STATUS_ON_TREATMENT = "3-On TB Treatment"
TB_STATUS_NOT_DONE = "4-TB Screening Not Done"
TB_STATUS_NO_SIGNS = "1-No Signs and symptoms"
TB_STATUS_SUSPECT = "2-TB Suspect"


def tb_status(concept: Column, answer: Column, codes: Codes = DEFAULT_CODES) -> Column:
    """The screening status of one coded TB obs; the first matching line wins, null when none."""
    q, a, c = concept, answer, codes
    screening, symptoms = c.tb_screening_question, c.tb_symptom_question
    return (F.when(a == c.tb_on_treatment_answer, TB_STATUS_ON_TREATMENT)
            .when((q == screening) & (a == c.tb_not_done_answer), TB_STATUS_NOT_DONE)
            .when(((q == symptoms) & (a == c.tb_no_signs_answer)) | ((q == screening) & (a == c.negative)),
                  TB_STATUS_NO_SIGNS)
            .when(((q == c.tb_suspect_question) & a.isin(*c.tb_suspect_answers))
                  | ((q == c.tb_contact_question) & (a == c.tb_contact_answer)) | q.isin(screening, symptoms),
                  TB_STATUS_SUSPECT)
            .when((q == c.tb_prophylaxis_question)
                  | ((q == c.tb_treatment_question) & (a != c.tb_treatment_not_answer)), TB_STATUS_ON_TREATMENT))


def tb_screening_obs(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """TB-related coded obs with one of four screening statuses (obs matching no rule are left out)."""
    obs = live(t.obs).filter(F.col("value_coded").isNotNull())
    return (obs.withColumn("status", tb_status(F.col("concept_id"), F.col("value_coded"), codes))
            .filter(F.col("status").isNotNull())
            .dropDuplicates(["person_id", "obs_id"])
            .select("obs_id", "person_id", "obs_datetime", "concept_id", "status"))


def register_details(register: DataFrame, people: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Every labeled cell of the chosen people's rows in a register, as text, for a per-patient detail view.

    Someone on several facilities' registers has the rows of each; no value is an empty text.
    """
    rows = register.withColumn("patient_id", F.col("`Person ID`").cast("long"))
    chosen = rows.join(people.select(F.col("person_id").alias("patient_id")).distinct(), "patient_id", "left_semi")
    cells = F.array(*[F.struct(F.lit(label).alias("column"), F.coalesce(F.col(f"`{label}`"), F.lit("")).alias("value"))
                      for label in labels])
    return chosen.select("facility_id", "patient_id", F.inline(cells))
