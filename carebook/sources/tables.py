"""Typed scans of the clinical tables.

Each table is read with the columns and types it is declared with below.
Extra columns in the files are ignored; a missing column or one of another
type stops the job with the table and column named, so no later join silently
compares a string with a number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _B, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(("person_id", _L), ("gender", _S), ("birthdate", _DATE), ("dead", _B),
                      ("death_date", _TS), ("voided", _B), ("uuid", _S)),
    "patient": _schema(("patient_id", _L), ("voided", _B)),
    "encounter": _schema(("encounter_id", _L), ("patient_id", _L), ("encounter_type", _I),
                         ("form_id", _I), ("location_id", _L), ("encounter_datetime", _TS),
                         ("voided", _B), ("date_created", _TS)),
    "obs": _schema(("obs_id", _L), ("person_id", _L), ("encounter_id", _L), ("obs_group_id", _L),
                   ("concept_id", _I), ("obs_datetime", _TS), ("location_id", _L),
                   ("value_coded", _I), ("value_numeric", _D), ("value_datetime", _TS),
                   ("date_created", _TS), ("voided", _B)),
    "person_attribute": _schema(("person_attribute_id", _L), ("person_id", _L),
                                ("person_attribute_type_id", _I), ("value", _S),
                                ("date_created", _TS), ("voided", _B), ("void_reason", _S)),
    "patient_identifier": _schema(("patient_identifier_id", _L), ("patient_id", _L),
                                  ("identifier", _S), ("identifier_type", _I), ("preferred", _B),
                                  ("location_id", _L), ("creator", _L), ("date_created", _TS),
                                  ("voided", _B), ("uuid", _S)),
    "person_name": _schema(("person_name_id", _L), ("person_id", _L), ("preferred", _B),
                           ("given_name", _S), ("middle_name", _S), ("family_name", _S),
                           ("voided", _B)),
    "person_address": _schema(("person_address_id", _L), ("person_id", _L), ("preferred", _B),
                              ("city_village", _S), ("address4", _S), ("address5", _S),
                              ("address6", _S), ("county_district", _S), ("state_province", _S),
                              ("postal_code", _S), ("latitude", _S), ("longitude", _S),
                              ("country", _S), ("voided", _B)),
    "concept": _schema(("concept_id", _I), ("name", _S), ("is_numeric", _B), ("units", _S)),
    "care_location": _schema(("location_id", _L), ("name", _S), ("uuid", _S)),
    "facility": _schema(("facility_id", _L), ("name", _S), ("code", _S), ("retired", _B),
                        ("location_ids", T.ArrayType(_L))),
    "user_facility": _schema(("user_facility_id", _L), ("user_id", _L), ("facility_id", _L)),
}

TABLE_NAMES = tuple(SCHEMAS)


# Stored types that read losslessly as the declared one.
_WIDENINGS = {
    (T.ByteType, T.IntegerType), (T.ShortType, T.IntegerType),
    (T.ByteType, T.LongType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType), (T.IntegerType, T.DoubleType),
}


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with another type."""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from ``<source>/<name>.parquet`` with its declared columns.

    The file's own schema is checked against the declaration before any data is
    read; the projection keeps only declared columns so Parquet reads nothing else.
    """
    declared = SCHEMAS[name]
    raw = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    found = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        stored = found[field.name]
        if stored == field.dataType:
            cols.append(F.col(field.name))
        elif (type(stored), type(field.dataType)) in _WIDENINGS:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {stored.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return raw.select(*cols)


class Tables:
    """The bundle of clinical tables every plan takes as input.

    Tables are scanned lazily: a plan that touches three tables reads (and
    checks) only those three. ``replace`` swaps in other DataFrames, for
    example change-stream batches or test rows.
    """

    def __init__(self, spark: SparkSession | None = None, source: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        self._spark, self._source, self._frames = spark, source, dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._source is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = read_table(self._spark, self._source, name)
        return self._frames[name]

    def replace(self, **changes: DataFrame) -> "Tables":
        out = Tables(self._spark, self._source, **self._frames)
        out._frames.update(changes)
        return out


def load_tables(spark: SparkSession, source: str) -> Tables:
    """The clinical tables under ``source`` as they are now; each is scanned on first use."""
    return Tables(spark, source)


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table with the number of rows read, repeats included.

    The counts are computed by Spark in one union-all job; every row is kept as
    stored, so this doubles as a full read of each table under its schema.
    """
    parts = [getattr(tables, name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if it does not exist; any other failure is raised."""
    try:
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
