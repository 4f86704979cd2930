"""Follow-up milestones and ART eligibility on small made-up records."""

import datetime as dt

from pyspark.sql import functions as F

from builders import d, tables
from carebook.functions.render import measurement_cell
from carebook.plans.temporal import art_eligibility, milestone_values

ANCHOR = dt.datetime(2010, 1, 1)


def _milestone_cell(spark, obs, precision=2, concepts=(5089,), units="kg"):
    t = tables(spark, obs=[dict(obs_id=i + 1, person_id=1, concept_id=c, obs_datetime=d(ts), value_numeric=v,
                                date_created=d(ts)) for i, (ts, v, c) in enumerate(obs)])
    start = spark.createDataFrame([(1, ANCHOR)], "patient_id bigint, art_start_date timestamp_ntz")
    m = milestone_values(t, start, list(concepts), 1).orderBy("milestone").collect()
    return "\n".join(f"Mth {r.milestone}) " + spark.range(1).select(
        measurement_cell(F.lit(r.value_numeric), F.lit(units if r.concept_id != 730 else "%"), F.lit(True),
                         precision)).first()[0] for r in m)


def test_milestone_reference_cases(spark):
    w = 5089
    assert _milestone_cell(spark, [("2010-02-01", 5.0, w)]) == "Mth 1) 5.00 kg"
    assert _milestone_cell(spark, [("2010-01-25", 4.2, w)]) == "Mth 1) 4.20 kg"
    assert _milestone_cell(spark, [("2010-02-05", 3.912, w)]) == "Mth 1) 3.91 kg"
    assert _milestone_cell(spark, [("2010-01-25", 4.2, w), ("2010-02-02", 3.912, w)]) == "Mth 1) 3.91 kg"
    assert _milestone_cell(spark, [("2010-01-05", 4.2, w), ("2010-02-20", 3.912, w)]) == ""
    assert _milestone_cell(spark, [("2010-01-25", 4.2, w), ("2010-02-02", 3.912, w), ("2014-01-27", 5.221, w)]) == \
        "Mth 1) 3.91 kg\nMth 49) 5.22 kg"
    assert _milestone_cell(spark, [("2010-01-25", 109.0, 5497), ("2010-01-25", 9.0, 730)], 1, (5497, 730),
                           "cells/µL") == "Mth 1) 109.0 cells/µL"


def test_milestone_window_is_exclusive(spark):
    w = 5089
    assert _milestone_cell(spark, [("2010-01-18", 1.0, w)]) == ""
    assert _milestone_cell(spark, [("2010-01-18 00:00:01", 1.0, w)]) == "Mth 1) 1.00 kg"
    assert _milestone_cell(spark, [("2010-02-15", 1.0, w)]) == ""


PEDS, ADULT, COUNT, PCT, PCR = 1224, 5356, 5497, 730, 1030
CASES = [  # born, [(concept, coded, numeric, date)], art start, expected date, reason
    ("2012-10-16", [(PEDS, 1223, None, "11-16")], None, "11-16", "Clinical Only"),
    ("2010-10-16", [(PEDS, 1222, None, "10-16"), (COUNT, None, 340.0, "10-17"), (PCT, None, 20.0, "10-18")], None,
     "10-18", "Clinical + CD4"),
    ("2012-10-16", [(PEDS, 1221, None, "10-16"), (PCR, 703, None, "10-17"), (COUNT, None, 340.0, "10-18")], None,
     "10-18", "Clinical + CD4 + HIV DNA PCR"),
    ("2012-10-16", [(PEDS, 1220, None, "10-17"), (PCR, 703, None, "10-18")], None, "10-18", "Clinical + HIV DNA PCR"),
    ("2010-10-16", [(PEDS, 1220, None, "10-16"), (PCT, None, 19.0, "10-18")], None, "10-18", "Clinical + CD4"),
    ("2003-10-16", [(PEDS, 1220, None, "10-16"), (PCT, None, 24.0, "10-18")], None, "10-18", "Clinical + CD4"),
    ("1975-10-16", [(ADULT, 1206, None, "10-16")], None, "10-16", "Clinical Only"),
    ("1975-10-16", [(ADULT, 1204, None, "10-16"), (COUNT, None, 300.0, "10-17")], None, "10-17", "Clinical + CD4"),
    ("1975-10-16", [(PEDS, 1220, None, "10-16"), (COUNT, None, 300.0, "10-19")], None, "10-19", "Clinical + CD4"),
    ("2012-10-16", [(PEDS, 1223, None, "11-16")], "11-15", None, "Clinical Only"),
]


def test_eligibility_reference_cases(spark):
    people, obs, starts = [], [], []
    for pid, (born, rows, art, _, _) in enumerate(CASES, start=1):
        people.append(dict(person_id=pid, birthdate=dt.date.fromisoformat(born), uuid=f"u{pid}"))
        for i, (c, coded, num, day) in enumerate(rows):
            ts = d(f"2012-{day}")
            obs.append(dict(obs_id=pid * 100 + i, person_id=pid, concept_id=c, value_coded=coded, value_numeric=num,
                            obs_datetime=ts, date_created=ts))
        starts.append((pid, d(f"2012-{art}") if art else None))
    t = tables(spark, person=people, obs=obs)
    start = spark.createDataFrame(starts, "patient_id bigint, art_start_date timestamp_ntz")
    got = {r.person_id: r for r in art_eligibility(t, start, dt.date(2013, 1, 1)).collect()}
    for pid, (_, _, _, when, reason) in enumerate(CASES, start=1):
        assert got[pid].reason == reason, pid
        assert got[pid].eligibility_date == (d(f"2012-{when}") if when else None), pid
    assert got[2].evidence == "WHO Stage 3\nCD4 Count: 340\nCD4 %: 20"
    assert got[3].evidence == "WHO Stage 2\nCD4 Count: 340\nHIV DNA PCR: Positive"
    assert got[1].evidence == "WHO Stage 4"


def test_missing_birthdate_is_never_eligible(spark):
    t = tables(spark, person=[dict(person_id=1, uuid="u")],
               obs=[dict(obs_id=1, person_id=1, concept_id=ADULT, value_coded=1207, obs_datetime=d("2011-01-01"),
                         date_created=d("2011-01-01"))])
    start = spark.createDataFrame([], "patient_id bigint, art_start_date timestamp_ntz")
    assert art_eligibility(t, start, dt.date(2012, 7, 1)).count() == 0
