"""Follow-up of patients in care: missed appointments and how cohorts fare after starting ART."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions import render
from carebook.functions.dates import as_of_ts
from carebook.plans import cohorts, measures
from carebook.plans.base import live, obs_where
from carebook.sources.tables import Tables

REVIEW_MONTHS = (6, 12, 18, 24)


def address_cells(t: Tables) -> DataFrame:
    """Per person with an address, ``address``: the labeled lines of the preferred one."""
    chosen = measures.demographics(t).filter(F.col("person_address_id").isNotNull()).select("person_id", "person_address_id")
    lines = t.person_address.drop("person_id", "preferred", "voided")
    return chosen.join(lines, "person_address_id").select("person_id", render.address_cell().alias("address"))


def missed_appointments(t: Tables, enrollment: DataFrame, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """People in care whose return date passed without any visit since, with contact details for tracing them.

    The dead and those transferred out are not listed. Missing contact details stay null.
    """
    cut = as_of_ts(as_of)
    due = measures.last_return_date(t, as_of, codes).filter(F.col("return_date") < cut)
    seen = (live(t.encounter).filter(F.col("encounter_datetime") <= cut)
            .groupBy(F.col("patient_id").alias("person_id")).agg(F.max("encounter_datetime").alias("last_seen")))
    outcome = measures.care_outcome(t, as_of, codes).select("person_id", "outcome")
    late = (cohorts.active_in_care_cohort(t, enrollment, as_of).join(due, "person_id")
            .join(seen, "person_id", "left")
            .filter(F.col("last_seen").isNull() | (F.to_date("last_seen") < F.to_date("return_date")))
            .join(outcome, "person_id", "left")
            .filter(F.col("outcome").isNull() | (F.col("outcome") == "LTFU")))
    return (late.join(measures.demographics(t).select("person_id", "name"), "person_id", "left")
            .join(measures.attribute_columns(t, codes).select("person_id", "phone"), "person_id", "left")
            .join(address_cells(t), "person_id", "left")
            .select("facility_id", "person_id", "return_date",
                    F.date_diff(F.to_date(cut), F.to_date("return_date")).alias("days_late"),
                    F.col("outcome").isNotNull().alias("lost"), "name", "phone", "address"))


def outcome_records(t: Tables, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Every record that bears on a person's care outcome, with its time ``at`` and ``kind``."""
    tq, ta = codes.transfer_out
    returns = F.col("concept_id").isin(list(codes.return_visit_questions))
    transfer = (F.col("concept_id") == tq) & (F.col("value_coded") == ta)
    return (
        obs_where(t, returns | transfer, [tq, *codes.return_visit_questions])
        .select("person_id", F.col("obs_datetime").alias("at"), F.when(returns, "return").otherwise("transfer").alias("kind"),
                "value_datetime")
        .unionByName(measures.care_visits(t, as_of, codes).select(
            "person_id", F.col("encounter_datetime").alias("at"), F.lit("visit").alias("kind")), allowMissingColumns=True)
        .unionByName(measures.death_records(t, as_of, codes).select(
            "person_id", F.col("d").alias("at"), F.lit("death").alias("kind")), allowMissingColumns=True))


def outcome_facts() -> list[Column]:
    """Aggregates over ``outcome_records`` that ``measures.outcome_at`` reads; all are maxima, so they add up over time."""
    def latest(kind: str, value: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(value)))

    return [latest("visit", "at").alias("last_visit"), latest("transfer", "at").alias("transfer"),
            latest("death", "at").alias("death_date"), latest("return", "value_datetime").alias("rtc_value"),
            F.max(F.col("kind") == "return").alias("has_rtc")]


def outcomes_at_reviews(t: Tables, reviews: DataFrame, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """The care outcome of each ``(person_id, review)``, from what was recorded up to that review.

    All reviews are answered in one pass: each record meets its person's few reviews
    and is aggregated at once, partly before the shuffle.
    """
    facts = (outcome_records(t, as_of, codes).join(reviews, "person_id").filter(F.col("at") <= F.col("review"))
             .groupBy("person_id", "review").agg(*outcome_facts()))
    return facts.select("person_id", "review", measures.outcome_at(F.col("review"), codes).alias("outcome"))


def art_cohort_retention(t: Tables, enrollment: DataFrame, as_of, months: Sequence[int] = REVIEW_MONTHS,
                         codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per facility and month of ART start: members in care, dead, transferred out and lost some months later.

    Members began ART at the facility itself. A review takes place when the given number
    of whole months after the month of the start is over; later ones than ``as_of`` are left out.
    """
    status = cohorts.art_transfer_status(t, cohorts.art_cohort(t, enrollment, as_of, codes), enrollment, as_of)
    starts = enrollment.select(F.col("patient_id").alias("person_id"), F.trunc("first_arv_date", "MM").alias("start"))
    members = (status.filter(~F.col("transfer_in")).join(starts, "person_id")
               .withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
               .withColumn("review", F.add_months("start", F.col("month") + 1).cast("timestamp_ntz"))
               .filter(F.col("review") <= as_of_ts(as_of)))
    outcomes = outcomes_at_reviews(t, members.select("person_id", "review").distinct(), as_of, codes)

    def number(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, 1))

    return (members.join(outcomes, ["person_id", "review"], "left")
            .groupBy("facility_id", F.date_format("start", "yyyy-MM").alias("cohort_month"), "month")
            .agg(F.count("*").alias("started"), F.count(F.when(F.col("outcome").isNull(), 1)).alias("in_care"),
                 number("Dead").alias("dead"), number("TO").alias("transferred_out"), number("LTFU").alias("lost")))
