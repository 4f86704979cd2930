"""Record checks and monthly figures on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from builders import d, tables
from carebook.plans import audit, monthly


def test_contradicting_records_are_set_aside_whole(spark, tmp_path):
    visit = {"encounter_type": 2, "location_id": 1, "date_created": d("2011-01-01")}
    obs = {"encounter_id": 10, "concept_id": 5089, "obs_datetime": d("2010-01-01"), "date_created": d("2010-01-01T12:00"), "value_numeric": 50.0}
    number = {"identifier_type": 11, "creator": 1, "date_created": d("2010-01-01")}
    t = tables(
        spark,
        person=[{"person_id": 1, "birthdate": dt.date(2010, 1, 1), "dead": True, "death_date": d("2010-06-01T08:00")},
                {"person_id": 2, "birthdate": None}],
        encounter=[visit | {"encounter_id": 10, "patient_id": 1, "encounter_datetime": d("2010-01-01"), "voided": True},
                   visit | {"encounter_id": 11, "patient_id": 1, "encounter_datetime": d("2010-06-01T20:00")},
                   visit | {"encounter_id": 12, "patient_id": 1, "encounter_datetime": d("2011-01-02")},
                   visit | {"encounter_id": 13, "patient_id": 1, "encounter_datetime": d("2010-07-01"), "encounter_type": 31},
                   visit | {"encounter_id": 14, "patient_id": 2, "encounter_datetime": d("1900-01-01")}],
        obs=[obs | {"obs_id": 1, "person_id": 2}, obs | {"obs_id": 1, "person_id": 2},
             obs | {"obs_id": 2, "person_id": 1, "encounter_id": None}],
        patient_identifier=[number | {"patient_identifier_id": i, "patient_id": p, "identifier": n}
                            for i, p, n in ((1, 1, "10000-00001 "), (2, 2, "10000-00001"), (3, 2, "10000-00002"), (4, 2, "10000-00002"))])
    found = {tuple(r) for r in audit.quarantine(t, f"{tmp_path}/q").collect()}
    assert found == {("encounter", 12, 1, "after_death"), ("encounter", 12, 1, "after_entry"), ("obs", 1, 2, "voided_visit"),
                     ("obs", 1, 2, "other_patient"), ("patient_identifier", 1, 1, "shared_number"), ("patient_identifier", 2, 2, "shared_number")}
    kept = spark.read.parquet(f"{tmp_path}/q/obs")
    assert kept.columns == [*t.obs.columns, "problems"] and kept.first().value_numeric == 50.0


def test_midnight_belongs_to_the_month_that_it_ends(spark):
    times = spark.createDataFrame([(d("2012-07-01"),), (d("2012-07-01T00:00:01"),), (d("2012-01-01"),)], "at timestamp_ntz")
    months = times.select(monthly.month_start(monthly.counts_from(F.col("at")))).collect()
    assert [r[0] for r in months] == [dt.date(2012, 6, 1), dt.date(2012, 7, 1), dt.date(2011, 12, 1)]
    assert monthly.month_end(dt.date(2012, 12, 31)) == dt.date(2013, 1, 1)
