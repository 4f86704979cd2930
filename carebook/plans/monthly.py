"""The monthly summary of each facility: who joined its registers and who is in care at month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carebook.config import DEFAULT_CODES, Codes
from carebook.functions.dates import as_of_ts, full_months
from carebook.plans import measures
from carebook.plans.base import facility_sites
from carebook.plans.followup import outcome_facts, outcome_records
from carebook.plans.membership import art_since, pre_art_since
from carebook.sources.tables import Tables


def month_number(day: dt.date) -> int:
    return 12 * day.year + day.month - 1


def counts_from(at: Column) -> Column:
    """Number of the first month whose end, the midnight after its last day, is at or after a time."""
    before = F.timestamp_add("MICROSECOND", F.lit(-1), at)
    return 12 * F.year(before) + F.month(before) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1))


def care_at_month_ends(t: Tables, asked: DataFrame, last_end: dt.date, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Whether each ``(person_id, month)`` is in care at the month's end, from what was recorded by then.

    Records are first reduced to one row per person and month. A running maximum then carries
    them on, so the cost grows with people times months, not with records times months.
    """
    facts = (outcome_records(t, last_end, codes).withColumn("month", counts_from(F.col("at")))
             .groupBy("person_id", "month").agg(*outcome_facts()))
    names = [c for c in facts.columns if c not in ("person_id", "month")]
    so_far = Window.partitionBy("person_id").orderBy("month")   # rows of the same month count too
    rows = facts.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    known = rows.select("person_id", "month", "asked", *[F.max(c).over(so_far).alias(c) for c in names]).filter("asked")
    end = as_of_ts(month_start(F.col("month") + 1))
    return known.select("person_id", "month", measures.outcome_at(end, codes).isNull().alias("in_care"))


def monthly_care_report(t: Tables, enrollment: DataFrame, first: dt.date, last: dt.date, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Per facility, month, sex and age group: people new on its registers, and those in care at month end.

    ``first`` and ``last`` are days in the first and last month. Someone on several facilities'
    registers counts at each. Groups without anyone are left out.
    """
    sites, low, high = facility_sites(t), month_number(first), month_number(last)
    key = ["facility_id", "person_id"]
    joined = [since(t, enrollment, codes, sites).filter(F.col("since").isNotNull()).select(*key, counts_from(F.col("since")).alias(name))
              for since, name in ((pre_art_since, "enrolled"), (art_since, "started"))]
    people = (joined[0].join(joined[1], key, "full").groupBy("person_id")   # a handful of facilities each
              .agg(F.collect_list(F.struct("facility_id", "enrolled", "started")).alias("registers"),
                   F.least(F.min("enrolled"), F.min("started")).alias("since"))
              .filter(F.col("since") <= high))
    asked = people.select("person_id", F.explode(F.sequence(F.greatest("since", F.lit(low)), F.lit(high))).alias("month"))
    letter = F.upper(F.trim("gender"))
    who = t.person.select("person_id", "birthdate", F.when(letter.isin("F", "M"), letter).alias("sex"))
    age = measures.age_group(full_months(F.col("birthdate"), month_start(F.col("month") + 1)))
    month = F.col("month")
    rows = (care_at_month_ends(t, asked, month_end(last), codes).join(people.join(who, "person_id", "left"), "person_id")
            .select("month", "in_care", F.coalesce("sex", F.lit("U")).alias("sex"), F.coalesce(age, F.lit("UNKNOWN")).alias("age_group"),
                    F.inline("registers")))
    counts = {"newly_enrolled": F.col("enrolled") == month, "newly_on_art": F.col("started") == month,
              "in_care": F.col("in_care") & (F.col("enrolled") <= month), "on_art": F.col("in_care") & (F.col("started") <= month)}
    report = rows.groupBy("facility_id", "month", "sex", "age_group").agg(*[F.count_if(c).alias(f"n_{n}") for n, c in counts.items()])
    return (report.filter(F.greatest(*[f"n_{n}" for n in counts]) > 0)
            .select("facility_id", F.date_format(month_start(month), "yyyy-MM").alias("month"), "sex", "age_group",
                    *[F.col(f"n_{n}").alias(n) for n in counts]))


def month_end(day: dt.date) -> dt.date:
    """The day whose midnight ends the month of ``day``."""
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
