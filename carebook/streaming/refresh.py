"""Keep the care enrollment table current from streams of changed records.

Changed ``obs``, ``encounter`` and ``person_attribute`` rows arrive as files
(new rows, corrected rows, voided rows, in any order and with any delay).
One Structured Streaming query unions the three change streams, and each
micro-batch (``foreachBatch``):

1. appends the batch to a change log partitioned by batch id, replacing that
   batch's partition, so a replayed batch writes the same files again; the
   steps below read the batch from there, by column and in parts of any size;
2. finds the touched people: those named by the new rows and by the earlier
   versions of the same row ids (a row can move to another person);
3. recomputes enrollment for the touched people only, from full history:
   the base tables restricted to them, overlaid with the newest logged
   version of every row id, by order of arrival (file time, file, row);
4. rewrites only the enrollment buckets holding touched people: each such
   bucket is rebuilt from its old rows (people not touched) plus the
   recomputed rows, and replaced with dynamic partition overwrite. A marker
   row keeps a bucket that has become empty from keeping stale rows.

No watermark is needed: no change is too late, every change names a person
and is recomputed from full history. Progress is recorded in the query's
checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.config import DEFAULT_CODES, Codes
from carebook.plans.enrollment import care_enrollment
from carebook.sources.tables import SCHEMAS, Tables, read_if_present

CHANGED_TABLES = {"obs": ("obs_id", "person_id"), "encounter": ("encounter_id", "patient_id"),
                  "person_attribute": ("person_attribute_id", "person_id")}
BUCKET = "bucket"
MARKER = "_marker"
ARRIVAL = T.StructType([T.StructField("file_modification_time", T.TimestampType()), T.StructField("file_path", T.StringType()),
                        T.StructField("row_index", T.LongType())])


def bucket_of(person: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(person), F.lit(buckets)).cast("int")


class EnrollmentRefresher:
    """Maintains ``<state>/enrollment`` from change folders ``<changes>/<table>/``."""

    def __init__(self, spark: SparkSession, base: Tables, state: str, buckets: int = 64,
                 codes: Codes = DEFAULT_CODES, files_per_batch: int = 1000):
        self.spark, self.base, self.codes, self.buckets = spark, base, codes, buckets
        self.files_per_batch = files_per_batch
        self.state = state.rstrip("/")
        self.log_path = f"{self.state}/changes"
        self.table_path = f"{self.state}/enrollment"

    # ------------------------------------------------------------------ reading state

    def enrollment(self) -> DataFrame:
        """The maintained table, without bucket markers."""
        df = self.spark.read.parquet(self.table_path)
        return df.filter(~F.col(MARKER)).drop(MARKER, BUCKET)

    def _log(self, table: str) -> DataFrame | None:
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("arrival", ARRIVAL), T.StructField("batch_id", T.LongType())])
        return read_if_present(self.spark, f"{self.log_path}/{table}", schema)

    # ------------------------------------------------------------------ initial build

    def initialize(self) -> None:
        """Write the enrollment table from the base tables (a full rebuild)."""
        enr = care_enrollment(self.base, self.codes)
        self._write_buckets(enr.withColumn(MARKER, F.lit(False)), replace_all=True)

    def _write_buckets(self, rows: DataFrame, replace_all: bool = False) -> None:
        out = rows.withColumn(BUCKET, bucket_of(F.col("patient_id"), self.buckets))
        writer = out.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET)
        if not replace_all:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.table_path)

    # ------------------------------------------------------------------ one batch

    def _current(self, table: str, touched: DataFrame) -> DataFrame:
        """Rows of ``table`` for touched people: base rows overlaid with the newest logged version per id."""
        id_col, person_col = CHANGED_TABLES[table]
        people = touched.select(F.col("person_id").alias(person_col))
        base = getattr(self.base, table).join(people, person_col, "left_semi")
        log = self._log(table)
        if log is None:
            return base
        cols = SCHEMAS[table].fieldNames()
        logged = log.groupBy(id_col).agg(
            F.max_by(F.struct(*cols), F.struct("batch_id", "arrival")).alias("_r"))
        logged = logged.select("_r.*")
        unchanged = base.join(logged.select(id_col), id_col, "left_anti")
        return unchanged.unionByName(logged.join(people, person_col, "left_semi"))

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes: one struct column per table, of which one is filled, and ``arrival``."""
        touched = None
        for table, (id_col, person_col) in CHANGED_TABLES.items():
            rows = changes.filter(F.col(table).isNotNull()).select(f"{table}.*", "arrival")
            (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(f"{self.log_path}/{table}"))
            log = self._log(table)
            batch = log.filter(F.col("batch_id") == batch_id)
            named = batch.select(F.col(person_col).alias("person_id"))
            versions = getattr(self.base, table).select(id_col, person_col).unionByName(log.select(id_col, person_col))
            earlier = (versions.join(batch.select(id_col), id_col, "left_semi")
                       .select(F.col(person_col).alias("person_id")))
            part = named.unionByName(earlier)
            touched = part if touched is None else touched.unionByName(part)
        touched = touched.filter(F.col("person_id").isNotNull()).distinct().persist()
        current = self.base.replace(**{table: self._current(table, touched) for table in CHANGED_TABLES})
        current = current.replace(person=self.base.person.join(touched, "person_id", "left_semi"),
                                  patient=self.base.patient.join(
                                      touched.withColumnRenamed("person_id", "patient_id"), "patient_id", "left_semi"))
        fresh = care_enrollment(current, self.codes)
        touched_buckets = touched.select(bucket_of(F.col("person_id"), self.buckets).alias(BUCKET)).distinct()
        old = (self.spark.read.parquet(self.table_path).join(touched_buckets, BUCKET, "left_semi")
               .filter(~F.col(MARKER)).drop(BUCKET)
               .join(touched.withColumnRenamed("person_id", "patient_id"), "patient_id", "left_anti"))
        markers = touched_buckets.select(F.lit(None).cast("bigint").alias("patient_id"), BUCKET)
        new_rows = old.unionByName(fresh.withColumn(MARKER, F.lit(False)))
        from carebook.session import materialize
        staged = materialize(new_rows.withColumn(BUCKET, bucket_of(F.col("patient_id"), self.buckets))
                             .unionByName(markers.withColumn(MARKER, F.lit(True)), allowMissingColumns=True))
        (staged.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.table_path))
        touched.unpersist()

    # ------------------------------------------------------------------ the stream

    def change_stream(self, changes_root: str) -> DataFrame:
        """One stream over the three change folders, each row with its place in the order of arrival."""
        arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
        out = None
        for table in CHANGED_TABLES:
            rows = (self.spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", self.files_per_batch)
                    .option("recursiveFileLookup", "true").parquet(f"{changes_root.rstrip('/')}/{table}"))
            rows = rows.select(F.struct(*SCHEMAS[table].fieldNames()).alias(table), arrival.alias("arrival"))
            out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
        return out

    def run_available(self, changes_root: str, checkpoint: str) -> None:
        """Consume every change available now, then stop (restartable from ``checkpoint``)."""
        query = (self.change_stream(changes_root).writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
