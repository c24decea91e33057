"""Keep a current table up to date as deliveries arrive (Structured Streaming).

A stream of delivery files is merged micro-batch by micro-batch into a
state table, one row per key, partitioned by week. The merge keeps, per
key, the largest ``(timestamp, tie-breaks...)`` tuple, which is the same
choice the batch ingest makes. That merge is idempotent, commutative and
associative, so:

* any split of the input into batches, in any arrival order, gives the same
  final table as the batch ingest of all rows;
* a late-arriving older version never replaces a newer one;
* a batch that is replayed after a failure (Structured Streaming
  guarantees at-least-once delivery to ``foreachBatch``) changes nothing.

The state is partitioned by week and by a hash bucket of the rest of the
key, so a batch rewrites only the (week, bucket) slices it touches: a late
restatement of a few keys rewrites a few small files, not a whole week. The
merged slices are first written to a staging folder named by the batch id
and only then swapped in with a dynamic partition overwrite; if a run stops
in between, the restarted query replays the batch and reuses the complete
stage instead of re-reading a half-replaced partition. A batch's stage is
dropped once a later batch of the same run starts, because the stream
commits a batch before it starts the next, so a committed batch is never
replayed. Stages left by an earlier run (one that stopped) are kept. The
stream's own checkpoint records the files already consumed, so a restart
neither loses nor re-reads input.

The state keeps the winning row even when it is invalid: an invalid latest
version removes its key from the current view (and goes to quarantine),
and still blocks older versions from coming back.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark import StorageLevel

from shelfcast.sources.forecasts import FORECAST_COLUMNS, FORECAST_KEY, FORECAST_ORDER, FORECAST_SCHEMA, in_holdout
from shelfcast.sources.sales import SALES_COLUMNS, SALES_KEY, SALES_SCHEMA, invalid_reason, latest_version


@dataclass
class UpsertSpec:
    """What a stream merges: key, winner order and columns, plus filters."""

    key: list[str]
    order: list[str]
    columns: list[str]
    schema: T.StructType
    # rows the stream sets aside before merging (never stored), with a reason
    reject: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None
    # reason a stored winner is hidden from the current view, NULL if shown
    hidden_reason: Callable[[], F.Column] | None = None


def _reject_outside_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = in_holdout("week")
    return df.filter(ok), df.filter(~ok).withColumn("reason", F.lit("week_outside_holdout"))


SALES_UPSERT = UpsertSpec(SALES_KEY, ["load_ts", "units", "price"], SALES_COLUMNS, SALES_SCHEMA,
                          hidden_reason=invalid_reason)
FORECAST_UPSERT = UpsertSpec(FORECAST_KEY, FORECAST_ORDER, FORECAST_COLUMNS, FORECAST_SCHEMA,
                             reject=_reject_outside_holdout)


def _readable(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> bool:
    """Whether ``folder`` holds a committed Parquet dataset."""
    try:
        r = spark.read.schema(schema) if schema is not None else spark.read
        r.parquet(folder).limit(0).collect()
        return True
    except AnalysisException:
        return False


# local property in which Spark keeps the id of the running stream (the same after a restart)
STREAM_ID = "sql.streaming.queryId"
DONE_SCHEMA = T.StructType([T.StructField("batch", T.LongType())])
# Rows per (week, bucket) slice aimed for when a new table picks its bucket
# count from its first batch (a few hundred megabytes of these narrow rows).
SLICE_ROWS = 4_000_000
LAYOUT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder through the session's Hadoop file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class Upsert:
    """Merge micro-batches into ``table_dir``/state; see the module notes."""

    def __init__(self, spec: UpsertSpec, table_dir: str, buckets: int | None = None,
                 slice_rows: int = SLICE_ROWS):
        self.spec = spec
        self.table_dir = table_dir
        # None: read the table's layout, or size a new table from its first batch
        self.buckets = buckets
        self.slice_rows = slice_rows
        self.layout = os.path.join(table_dir, "layout")
        self.state = os.path.join(table_dir, "state")
        self.staging = os.path.join(table_dir, "staging")
        self.rejected = os.path.join(table_dir, "rejected")
        self.stored = T.StructType(spec.schema.fields + [T.StructField("bucket", T.IntegerType())])
        self._layout_fixed = False
        # stages written by this object, so that only those are ever removed
        self._staged: list[tuple[str, int]] = []

    def _slices(self, spark: SparkSession, batch: DataFrame) -> list[tuple[int, int]]:
        """The (week, bucket) slices of ``batch``, fixing the table's bucket count first.

        The count is stored with the table and chosen once: a new table takes
        enough buckets that its first batch's largest week splits into slices
        of about ``slice_rows`` rows. Either list is bounded by weeks x buckets.
        """
        if not self._layout_fixed:
            if _readable(spark, self.layout, LAYOUT_SCHEMA):
                self.buckets = spark.read.schema(LAYOUT_SCHEMA).parquet(self.layout).first()["buckets"]
            else:
                per_week = None
                if self.buckets is None:
                    per_week = batch.groupBy("week").count().collect()
                    busiest = max((r["count"] for r in per_week), default=0)
                    self.buckets = max(1, -(-busiest // self.slice_rows))
                (spark.createDataFrame([(int(self.buckets),)], LAYOUT_SCHEMA)
                 .write.mode("overwrite").parquet(self.layout))
                self._layout_fixed = True
                if per_week is not None and self.buckets == 1:
                    return [(r["week"], 0) for r in per_week]
            self._layout_fixed = True
        return [(r["week"], r["bucket"]) for r in batch.select("week", self.bucket().alias("bucket")).distinct().collect()]

    def bucket(self) -> F.Column:
        """Hash bucket of the key without its week."""
        rest = [F.col(k) for k in self.spec.key if k != "week"]
        return F.pmod(F.xxhash64(*rest), F.lit(self.buckets)).cast("int")

    def _drop_committed_stages(self, spark: SparkSession, stream: str, batch_id: int) -> None:
        for staged in [x for x in self._staged if x[0] == stream and x[1] < batch_id]:
            for path in self._stage_paths(*staged):
                _remove(spark, path)
            self._staged.remove(staged)

    def _stage_paths(self, stream: str, batch_id: int) -> tuple[str, str]:
        folder = os.path.join(self.staging, stream)
        return os.path.join(folder, f"batch={batch_id}"), os.path.join(folder, f"done-{batch_id}")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Every stream counts its batches from 0, so stages carry the stream's id too."""
        spark = batch.sparkSession
        spec = self.spec
        stream = spark.sparkContext.getLocalProperty(STREAM_ID) or "direct"
        batch = batch.select(*spec.columns)
        if spec.reject is not None:
            batch, rejected = spec.reject(batch)
            rejected.write.mode("overwrite").parquet(os.path.join(self.rejected, f"stream={stream}", f"batch={batch_id}"))
        self._drop_committed_stages(spark, stream, batch_id)
        stage, done = self._stage_paths(stream, batch_id)
        if not _readable(spark, done, DONE_SCHEMA):
            # several actions read the batch: read its files once
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self._stage(spark, batch, stage, done, batch_id)
            finally:
                batch.unpersist()
        self._staged.append((stream, batch_id))
        if not _readable(spark, stage, self.stored):
            return
        staged = spark.read.schema(self.stored).parquet(stage).select(*spec.columns, "bucket")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week", "bucket").parquet(self.state))

    def _stage(self, spark: SparkSession, batch: DataFrame, stage: str, done: str, batch_id: int) -> None:
        """Write the merged slices the batch touches, then the marker that they are complete."""
        spec = self.spec
        slices = self._slices(spark, batch)
        if not slices:
            return
        batch = batch.withColumn("bucket", self.bucket())
        merged = batch
        if _readable(spark, self.state, self.stored):
            touched = spark.createDataFrame(slices, "week int, bucket int")
            old = (spark.read.schema(self.stored).parquet(self.state)
                   .filter(F.col("week").isin(sorted({w for w, _ in slices}))
                           & F.col("bucket").isin(sorted({b for _, b in slices})))
                   .join(F.broadcast(touched), on=["week", "bucket"], how="left_semi"))
            merged = old.select(*spec.columns, "bucket").unionByName(batch)
        merged = latest_version(merged, spec.key, spec.order).select(*spec.columns, "bucket")
        # one task per slice, so each slice is one file however many tasks merged it
        (merged.repartition("week", "bucket").sortWithinPartitions("week", "bucket").write.mode("overwrite")
         .partitionBy("week", "bucket").parquet(stage))
        # a committed marker: the stage above is complete and may be reused on replay
        spark.createDataFrame([(batch_id,)], DONE_SCHEMA).write.mode("overwrite").parquet(done)

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the merge; ``trigger`` defaults to processing all available input then stopping."""
        writer = source.writeStream.foreachBatch(self.merge_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored winners (valid or not)."""
        return spark.read.schema(self.stored).parquet(self.state).select(*self.spec.columns)

    def current(self, spark: SparkSession) -> DataFrame:
        t = self.table(spark)
        if self.spec.hidden_reason is None:
            return t
        return t.filter(self.spec.hidden_reason().isNull())

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Hidden winners with their reason, plus rows rejected before merging."""
        parts = []
        if self.spec.hidden_reason is not None and _readable(spark, self.state, self.stored):
            t = self.table(spark)
            parts.append(t.withColumn("reason", self.spec.hidden_reason()).filter(F.col("reason").isNotNull()))
        if _readable(spark, self.rejected):
            schema = T.StructType(self.spec.schema.fields + [T.StructField("reason", T.StringType())])
            parts.append(spark.read.schema(schema).parquet(self.rejected).select(*self.spec.columns, "reason"))
        if not parts:
            return spark.createDataFrame([], T.StructType(self.spec.schema.fields + [T.StructField("reason", T.StringType())]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery files arriving in ``folder`` as a stream, read with the declared schema."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def run_to_end(upsert: Upsert, source: DataFrame, checkpoint: str) -> None:
    """Process every file available now, then stop (a batch-style run of the stream)."""
    q = upsert.start(source, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def sales_upsert(table_dir: str) -> Upsert:
    return Upsert(SALES_UPSERT, table_dir)


def forecast_upsert(table_dir: str) -> Upsert:
    return Upsert(FORECAST_UPSERT, table_dir)


def upsert_folder(spark: SparkSession, folder: str, upsert: Upsert, checkpoint: str,
                  glob: str | None = None, files_per_batch: int | None = None,
                  schema: T.StructType | None = None) -> DataFrame:
    """Stream every file of ``folder`` into the table and return its current view."""
    src = file_stream(spark, folder, schema or upsert.spec.schema, glob, files_per_batch)
    run_to_end(upsert, src, checkpoint)
    return upsert.current(spark)
