"""Two-level scans equal their single-window forms on the sf0.01 tables."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from carebook.operators.numbering import number_rows, number_rows_split
from carebook.plans.base import obs_where
from carebook.plans.temporal import clinical_snapshots
from carebook.sources.tables import load_tables


def test_split_numbering_equals_window(spark, sf001):
    t = load_tables(spark, sf001)
    obs = obs_where(t, concepts=[5089, 5497]).dropDuplicates(["person_id", "obs_id"]).select(
        "person_id", "obs_id", "obs_datetime")
    order = [F.col("obs_datetime"), F.col("obs_id")]
    plain = number_rows(obs, ["person_id"], order, "n")
    split = number_rows_split(obs, ["person_id"], [("_d", F.to_date("obs_datetime"), F.col("_d").asc())], order, "n")
    assert sorted(plain.collect()) == sorted(split.select(*plain.columns).collect())


def test_snapshots_equal_single_window_scan(spark, sf001):
    t = load_tables(spark, sf001)
    got = clinical_snapshots(t, dt.date(2012, 7, 1))
    w = (Window.partitionBy("person_id").orderBy("obs_datetime", "obs_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = got.select("person_id", "obs_id", "obs_datetime").join(
        obs_where(t).dropDuplicates(["person_id", "obs_id"]).select("person_id", "obs_id", "concept_id",
                                                                     "value_coded", "value_numeric"),
        ["person_id", "obs_id"])
    a = F.when((F.col("concept_id") == 5356) & F.col("value_coded").between(1204, 1207), F.col("value_coded") - 1203)
    p = F.when((F.col("concept_id") == 1224) & F.col("value_coded").between(1220, 1223), F.col("value_coded") - 1219)
    c = F.when(F.col("concept_id") == 5497, F.col("value_numeric"))
    pc = F.when(F.col("concept_id") == 730, F.col("value_numeric"))
    r = F.when((F.col("concept_id") == 1030) & (F.col("value_coded") == 703), F.lit(True))
    want = base.select("person_id", "obs_id", "obs_datetime",
                       F.last(a, True).over(w).cast("int").alias("adult_stage"),
                       F.last(p, True).over(w).cast("int").alias("peds_stage"),
                       F.last(c, True).over(w).alias("cd4_count"), F.last(pc, True).over(w).alias("cd4_percent"),
                       F.max(r).over(w).alias("pcr_positive"))
    key = lambda r: (r.person_id, r.obs_id)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
