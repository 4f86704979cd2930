"""ARV treatment over time: regimens with their switches, and treatment in pregnancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import as_of_ts
from carebook.plans import arv, cohorts, pregnancy
from carebook.plans.base import exclude_test_patients
from carebook.sources.tables import Tables


def art_regimen_history(t: Tables, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Each patient's successive regimens, with the drugs that every switch added or dropped.

    The drugs of a day are those of all its visits. Neighbouring days with equal drugs form
    one regimen, however far apart. Days are combined before the window, so it holds one
    small row for each day of a patient.
    """
    names = list(codes.arv_ingredients)
    drugs = sum((F.shiftleft(F.col(n).cast("long"), i) for i, n in enumerate(names)), F.lit(0).cast("long"))
    days = (exclude_test_patients(arv.arv_current(t, codes), t, "patient_id", codes)
            .groupBy("patient_id", F.to_date("encounter_date").alias("day")).agg(F.bit_or(drugs).alias("mask")))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    switched = ~F.col("before").eqNullSafe(F.col("mask"))
    regimens = (days.withColumn("before", F.lag("mask").over(by_day))
                .withColumn("regimen_no", F.sum(switched.cast("int")).over(by_day).cast("int"))
                .groupBy("patient_id", "regimen_no")
                .agg(F.any_value("mask").alias("mask"), F.min("day").alias("start_date"), F.max("day").alias("last_date"),
                     F.count("*").alias("visit_days"), F.coalesce(F.max(F.when(switched, F.col("before"))), F.lit(0)).alias("before")))

    def listed(mask: Column) -> Column:
        return F.concat_ws("+", *[F.when(F.getbit(mask, F.lit(i)) == 1, n) for i, n in enumerate(names)])

    mask, before = F.col("mask"), F.col("before")
    return regimens.select(
        "patient_id", "regimen_no", listed(mask).alias("drugs"), "start_date", "last_date", "visit_days",
        (F.bit_count(mask) >= codes.arv_min_ingredients).alias("on_art"),
        listed(mask.bitwiseAND(F.bitwise_not(before))).alias("added"), listed(before.bitwiseAND(F.bitwise_not(mask))).alias("dropped"))


def pregnancy_art_coverage(t: Tables, enrollment: DataFrame, as_of, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per facility and year of delivery, pregnancies by when the mother began ART.

    A pregnancy counts at every facility that has the mother on its pre-ART register.
    Conception is taken as 40 weeks before the due date.
    """
    cut = as_of_ts(as_of)
    men = t.person.filter(F.upper(F.trim("gender")) == "M").select("person_id")
    due = (pregnancy.pregnancy_episodes(t, codes).filter((F.col("episode") > 0) & (F.col("pregnancy_date") < cut))
           .groupBy("person_id", "episode").agg(F.max_by("due_date", "pregnancy_date").alias("due_date"))
           .filter(F.col("due_date") < cut).join(men, "person_id", "left_anti"))
    start = enrollment.select(F.col("patient_id").alias("person_id"), F.col("first_arv_date").alias("start"))
    conceived = F.timestamp_add("DAY", F.lit(-7 * codes.pregnancy_window_weeks), F.col("due_date"))
    when = (F.when(F.col("start") <= conceived, "before").when(F.col("start") <= F.col("due_date"), "during").otherwise("none"))

    def number(value: str) -> Column:
        return F.count_if(F.col("treated") == value)

    return (cohorts.pre_art_cohort(t, enrollment, as_of, codes).join(due, "person_id").join(start, "person_id", "left")
            .withColumn("treated", when).groupBy("facility_id", F.year("due_date").alias("year"))
            .agg(F.count("*").alias("pregnancies"), number("before").alias("art_before"),
                 number("during").alias("art_during"), number("none").alias("no_art")))
