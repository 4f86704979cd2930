"""Registers on many dates in one plan, user-defined registers, and register files that share a folder."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from carebook import jobs
from carebook.operators.numbering import number_rows, number_rows_ranged
from carebook.plans import registers
from carebook.sources.tables import load_tables

DATES = [dt.date(2009, 3, 1), dt.date(2012, 5, 31), dt.date(2012, 7, 12)]


def cells_on(spark, folder, spec, dates):
    series = registers.register_series(load_tables(spark, folder), spec, dates)
    return registers.register_cells(series, spec.labels, ["as_of", "facility_id", "row_no"])


def test_more_dates_need_no_more_scans(spark, sf001):
    def scans(dates):
        plan = cells_on(spark, sf001, registers.PRE_ART, dates)._jdf.queryExecution().optimizedPlan().toString()
        return len(re.findall("Relation ", plan))
    assert scans(DATES) == scans(DATES[:1]) > 0


def test_ranges_number_any_order(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 7 > 0, F.col("id") * 31 % 101).alias("v"), "id").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    numbers = lambda df: {(r.g, r.id): r.row_no for r in df.collect()}
    assert numbers(number_rows_ranged(rows, ["g"], order)) == numbers(number_rows(rows, ["g"], order))


def test_a_user_defined_register_holds_its_sources_values(spark, sf001):
    register = jobs.build_register(spark, sf001).collect()
    by_person = lambda df, key="person_id": {r[key]: r for r in df.collect()}
    names, outcomes = by_person(jobs.demographics(spark, sf001)), by_person(jobs.care_outcome(spark, sf001))
    enrolled, returns = by_person(jobs.care_enrollment(spark, sf001), "patient_id"), by_person(jobs.last_return_date(spark, sf001))
    visits = by_person(jobs.last_hiv_encounter(spark, sf001), "patient_id")
    text = lambda rows, p, field: str(rows[p][field]) if p in rows and rows[p][field] is not None else None
    wanted, members = [], {(r.facility_id, r.person_id) for r in jobs.active_in_care_cohort(spark, sf001).collect()}
    for facility in sorted({f for f, _ in members}):
        people = sorted((p for f, p in members if f == facility), key=lambda p: (enrolled[p].enrollment_date, p))
        wanted += [(facility, n, str(p), names[p].name, names[p].gender, text(enrolled, p, "enrollment_date"), text(visits, p, "encounter_datetime"),
                    text(returns, p, "return_date"), text(outcomes, p, "cell")) for n, p in enumerate(people, 1)]
    assert wanted and sorted(map(tuple, register), key=lambda r: r[:2]) == wanted
