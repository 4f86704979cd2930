"""Small typed tables built row by row for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from carebook.sources.tables import SCHEMAS, Tables


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    defaults = {"voided": False, "preferred": False, "dead": False, "retired": False}
    data = [tuple(r.get(f.name, defaults.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> Tables:
    """A Tables bundle: given tables from rows, every other table empty."""
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def d(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
