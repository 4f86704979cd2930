"""Derived tables written as whole versions.

Each rebuild writes every table to a new version folder, then appends one
row per table to a manifest. A reader takes, per table, the newest version in
the manifest; since a manifest row is appended only after its folder is
complete, a reader never sees a mix of old and new rows of one table. Old
versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def new_version() -> str:
    return f"v{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, out: str, name: str, version: str) -> str:
    path = f"{out.rstrip('/')}/{name}/{version}"
    df.write.mode("error").parquet(path)
    return path


def publish(spark: SparkSession, out: str, entries: list[tuple[str, str, str]]) -> None:
    """Append manifest rows ``(table_name, version, path)`` for completed versions."""
    rows = spark.createDataFrame(
        [(n, v, p, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) for n, v, p in entries],
        "table_name string, version string, path string, published_at timestamp_ntz")
    rows.coalesce(1).write.mode("append").parquet(f"{out.rstrip('/')}/{MANIFEST}")


def current_versions(spark: SparkSession, out: str) -> DataFrame:
    manifest = spark.read.parquet(f"{out.rstrip('/')}/{MANIFEST}")
    return manifest.groupBy("table_name").agg(F.max_by("path", F.struct("published_at", "version")).alias("path"))


def read_current(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The newest published version of derived table ``name``."""
    row = current_versions(spark, out).filter(F.col("table_name") == name).first()
    if row is None:
        raise FileNotFoundError(f"no published version of {name} under {out}")
    return spark.read.parquet(row["path"])
