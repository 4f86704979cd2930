"""Table scans see the files as they are at each load."""

import re

from builders import frame

from carebook.sources.tables import load_tables


def test_a_second_load_sees_appended_rows(spark, tmp_path):
    path = f"{tmp_path}/patient.parquet"
    frame(spark, "patient", [{"patient_id": 1}]).write.parquet(path)
    assert load_tables(spark, str(tmp_path)).patient.count() == 1
    frame(spark, "patient", [{"patient_id": 2}]).write.mode("append").parquet(path)
    assert load_tables(spark, str(tmp_path)).patient.count() == 2


def test_whole_obs_are_dealt_over_more_tasks_as_the_table_grows(spark, monkeypatch, capsys):
    from builders import d, tables
    from carebook.plans import base, retrieval
    people = range(1, 61)
    at = {"date_created": d("2010-01-02"), "location_id": 1}
    obs = [{"obs_id": i, "person_id": i, "encounter_id": i % 7, "concept_id": 5, "obs_datetime": d("2010-01-01"), **at} for i in people]
    t = tables(spark, obs=obs + obs[:9], person=[{"person_id": i, "voided": i == 3} for i in people],
               patient=[{"patient_id": i, "voided": i == 4} for i in people],
               encounter=[{"encounter_id": i, "patient_id": 1, "encounter_type": 1, "encounter_datetime": d("2010-01-01"), **at} for i in range(6)])
    monkeypatch.setattr(base, "ROWS_PER_TASK", 1)
    for limit in (1_000_000, 1):
        monkeypatch.setattr(base, "BROADCAST_MAX_PATIENTS", limit)
        live = base.live_obs(t)
        live.explain()
        assert re.search(r"hashpartitioning\(encounter_id#\d+L, 69\)", capsys.readouterr().out)
        assert sorted(r.obs_id for r in live.collect()) == [i for i in people if i not in (3, 4) and i % 7 < 6]
    chosen = retrieval.select_obs(t, {}, d("2011-01-01").date())
    chosen.explain()
    assert re.search(r"hashpartitioning\(person_id#\d+L, obs_id#\d+L, 69\)", capsys.readouterr().out)
    assert sorted(r.obs_id for r in chosen.collect()) == list(people)
