"""Spark session settings for the register jobs, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the plans are written for: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; the session time zone is
# fixed because all clinical times are zone-less; noting the Python line of every
# column function would slow down the planning of wide registers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carebook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Compute a reused intermediate once and cut its lineage.

    With the cluster's shared checkpoint folder (``spark.checkpoint.dir``) this
    is a reliable checkpoint, so a lost executor does not force a recompute
    from the raw tables. Without one the rows are persisted in memory and on
    local disk instead, which Spark recomputes from lineage if blocks are lost.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df.persist()
    # persisted first, so writing the checkpoint does not compute the plan a second time
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
