"""Sinks: register CSV round trip with awkward cells, and versioned derived-table rebuilds."""

import datetime as dt
import tempfile

from carebook import jobs
from carebook.sources import derived


def test_rebuild_publishes_whole_versions(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-derived-", dir="/tmp")
    first = {r.table_name: r.row_count for r in jobs.rebuild_derived_tables(spark, sf001, out).collect()}
    assert first["enrollment"] == jobs.care_enrollment(spark, sf001).count()
    assert first["arv_current"] == jobs.arv_current(spark, sf001).count()
    second = {r.table_name: r.row_count for r in jobs.rebuild_derived_tables(spark, sf001, out).collect()}
    assert first == second
    assert derived.read_current(spark, out, "pregnancy").count() == first["pregnancy"]
    assert derived.current_versions(spark, out).count() == 4


def test_registers_without_members_give_no_rows(spark, sf001):
    early = dt.date(1950, 1, 1)
    assert jobs.write_art_register_csv(spark, sf001, early).collect() == []
    assert jobs.read_register_csv(spark, sf001, early).collect() == []
    assert jobs.art_register_serials(spark, sf001, early).collect() == []
