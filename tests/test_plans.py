"""Physical plans: no Python UDFs, no cartesian products, no unpartitioned windows, pushed-down filters."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carebook import jobs

JOBS = ["care_enrollment", "art_cohort", "clinical_snapshots", "medication_intervals", "pregnancy_episodes",
        "art_followup_milestones", "page_per_patient", "art_register"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def windows_without_key(plan: str) -> bool:
    """A window without a partition key makes Spark send all rows to one partition before a sort."""
    return bool(re.search(r"Window(?:GroupLimit)? \[[^\n]*\n[^\n]*Sort [^\n]*\n[^\n]*Exchange SinglePartition", plan))


def test_the_window_check_notices_a_missing_key(spark):
    rows = spark.range(5)
    assert windows_without_key(_plan(rows.withColumn("n", F.row_number().over(Window.orderBy("id")))))
    keyed = rows.withColumn("n", F.row_number().over(Window.partitionBy(rows.id % 2).orderBy("id")))
    assert not windows_without_key(_plan(keyed))


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not windows_without_key(plan)


def test_obs_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.arv_current(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(concept_id", plan)
    assert "ReadSchema: struct<person_id:bigint,encounter_id:bigint,concept_id:int,value_coded:int,voided:boolean>" in plan


def test_eligibility_works_out_an_age_once_per_snapshot(spark, sf001, capsys):
    jobs.art_eligibility(spark, sf001).explain()
    assert capsys.readouterr().out.count("dayofmonth(birthdate") == 1
