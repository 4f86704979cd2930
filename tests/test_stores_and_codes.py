"""Identifier stores that cannot be read, and registers of sites with their own codes."""

import datetime as dt
from dataclasses import replace

import pytest
from builders import frame
from py4j.protocol import Py4JJavaError

from carebook.config import DEFAULT_CODES
from carebook.plans.measures import treatment_start_dates
from carebook.sources.tables import Tables, read_if_present


def test_only_a_missing_store_counts_as_empty(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "store").mkdir()
    (tmp_path / "store" / "part-0.parquet").write_text("not Parquet: made up for this test")
    with pytest.raises(Py4JJavaError):
        read_if_present(spark, str(tmp_path / "store"))


def test_measures_follow_the_codes_of_a_site(spark):
    own = replace(DEFAULT_CODES, ctx_started=(99001, 99002))
    times = [dt.datetime(2012, 5, 1), dt.datetime(2012, 3, 1)]
    obs = frame(spark, "obs", [{"obs_id": i, "person_id": 1, "concept_id": 99001, "value_coded": 99002, "obs_datetime": at}
                              for i, at in enumerate(times)])
    found = treatment_start_dates(Tables(obs=obs), own).collect()
    assert [(r.ctx_dates, r.inh_dates, r.tb_dates) for r in found] == [(sorted(times), [], [])]
    assert treatment_start_dates(Tables(obs=obs)).count() == 0
