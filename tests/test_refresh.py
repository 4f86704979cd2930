"""Enrollment kept current from change files equals enrollment of the final tables."""

import tempfile

from pyspark.sql import functions as F

from builders import d, frame, tables
from carebook.plans.enrollment import care_enrollment
from carebook.sources.tables import SCHEMAS
from carebook.streaming.refresh import EnrollmentRefresher
from conftest import rows_of


def test_refresh_follows_arrival_and_keeps_microseconds(spark):
    # made-up records: a visit arrives voided, then valid; a second person's only visit is voided later
    people = [{"person_id": 1, "birthdate": d("1980-01-01")}, {"person_id": 2, "birthdate": d("1990-01-01")}]
    patients = [{"patient_id": 1}, {"patient_id": 2}]

    def visit(i, person, voided):
        return {"encounter_id": i, "patient_id": person, "encounter_type": 1, "location_id": 1, "voided": voided,
                "encounter_datetime": d("2010-03-04 05:06:07.123456"), "date_created": d("2010-03-05")}

    root = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    base = tables(spark, person=people, patient=patients, encounter=[visit(2, 2, False)])
    refresher = EnrollmentRefresher(spark, base, f"{root}/state", buckets=2)
    refresher.initialize()

    def arrive(name, rows):
        frame(spark, "encounter", rows).coalesce(1).write.parquet(f"{root}/changes/encounter/{name}")

    for table in ("obs", "person_attribute"):
        frame(spark, table, []).write.parquet(f"{root}/changes/{table}/none")
    arrive("b", [visit(1, 1, True)])
    arrive("a", [visit(1, 1, False)])
    refresher.run_available(f"{root}/changes", f"{root}/checkpoint")
    both = tables(spark, person=people, patient=patients, encounter=[visit(1, 1, False), visit(2, 2, False)])
    assert rows_of(refresher.enrollment()) == rows_of(care_enrollment(both))

    arrive("c", [visit(2, 2, True)])   # after a restart
    EnrollmentRefresher(spark, base, f"{root}/state", buckets=2).run_available(f"{root}/changes", f"{root}/checkpoint")
    one = tables(spark, person=people, patient=patients, encounter=[visit(1, 1, False), visit(2, 2, True)])
    assert rows_of(refresher.enrollment()) == rows_of(care_enrollment(one))
    assert any(".123456" in str(v) or getattr(v, "microsecond", 0) == 123456 for row in refresher.enrollment().collect() for v in row)


def test_a_batch_is_not_held_in_memory(spark, monkeypatch):
    # made-up visits: a batch of any size is read back from the change log by column, not kept as whole rows
    root = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    people = [{"person_id": i, "birthdate": d("1980-01-01")} for i in range(1, 4)]
    visits = [{"encounter_id": i, "patient_id": i, "encounter_type": 1, "location_id": 1, "encounter_datetime": d("2010-03-04"),
               "date_created": d("2010-03-05")} for i in range(1, 4)]
    known = {"person": people, "patient": [{"patient_id": i} for i in range(1, 4)]}
    refresher = EnrollmentRefresher(spark, tables(spark, encounter=visits[:1], **known), f"{root}/state", buckets=2)
    refresher.initialize()
    changes = frame(spark, "encounter", visits[1:])
    arrival = F.struct(F.lit(d("2010-03-06")).cast("timestamp").alias("file_modification_time"), F.lit("a").alias("file_path"),
                       F.col("encounter_id").alias("row_index"))
    changes = changes.select(F.struct(*changes.columns).alias("encounter"), arrival.alias("arrival"),
                             *[F.lit(None).cast(SCHEMAS[name]).alias(name) for name in ("obs", "person_attribute")])
    kept, persist = [], type(changes).persist
    monkeypatch.setattr(type(changes), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    refresher.process(changes, 0)
    refresher.process(changes, 0)   # replayed
    assert not [columns for columns in kept if "encounter" in columns]
    assert rows_of(refresher.enrollment()) == rows_of(care_enrollment(tables(spark, encounter=visits, **known)))
