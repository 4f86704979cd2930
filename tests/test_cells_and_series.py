"""Decimal rounding of register cells and the dates of a repeating register."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carebook import jobs
from carebook.functions.render import measurement_cell
from carebook.jobs import series_dates
from carebook.plans import registers


@pytest.mark.parametrize("value, cell", [(2.45, "2.4 kg"), (0.15, "0.2 kg"), (1234.25, "1,234.2 kg"), (60.0, "60.0 kg")])
def test_values_round_half_even_on_their_decimal(spark, value, cell):
    row = spark.range(1).select(measurement_cell(F.lit(value), F.lit("kg"), F.lit(True)).alias("c")).first()
    assert row.c == cell


def test_series_keep_their_day_of_the_month():
    assert series_dates(dt.date(2011, 7, 15), dt.date(2012, 7, 15), 6) == [
        dt.date(2011, 7, 15), dt.date(2012, 1, 15), dt.date(2012, 7, 15)]
    assert series_dates(dt.date(2011, 8, 31), dt.date(2012, 8, 31), 6) == [
        dt.date(2011, 8, 31), dt.date(2012, 2, 29), dt.date(2012, 8, 31)]


def test_details_hold_the_whole_register_rows_of_everyone_in_active_care(spark, sf001):
    register = {(r.facility_id, int(r["Person ID"])): r for r in jobs.pre_art_register(spark, sf001).collect()}
    active = {r.person_id for r in jobs.active_in_care_cohort(spark, sf001).collect()}
    wanted = {(*key, label): row[label] or "" for key, row in register.items() if key[1] in active
              for label in registers.PRE_ART.labels}
    rows = jobs.register_details(spark, sf001).collect()
    assert wanted and len(registers.PRE_ART.labels) == 26 and len(rows) == len(wanted)
    assert {tuple(r[:3]): r.value for r in rows} == wanted
