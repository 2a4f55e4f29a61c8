"""Incremental enrollment and lease jobs with checkpointed, exactly-once progress.

Every job reads its table as a file stream, keeps its running result under
``checkpoint_dir`` (in Spark's state store, or for MRR as per-batch running
totals), and writes the result to ``output_dir``.  Stopping and restarting with the same checkpoint resumes from
the last committed micro-batch: no row is counted twice or missed, whatever
the batch split (``max_files_per_trigger``).

Unwindowed aggregations here have few groups (one row, one per day, one per
benefit type); their state stays small.  ``weekly_enrollments_watermarked``
shows the bounded-state variant: a watermark on the enrollment date lets Spark
finalise and drop each week once rows are far enough past it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tenantscope.functions.expressions import count_if, is_live
from tenantscope.sources.datasets import _fs, exists, publish, read_dataset
from tenantscope.sources.schemas import ENROLLMENTS_SCHEMA, LEASE_COLUMNS, LEASES_SCHEMA
from tenantscope.sources.tables import ENROLLMENTS, LEASES, read_table, table_order, table_path


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: a folder of Parquet files, or a single file."""
    path = table_path(data_dir, name)
    fs, p, _ = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # A single file: stream it through a glob over its folder.
    return reader.option("basePath", data_dir).parquet(path[:-1] + "[" + path[-1] + "]")


def _replace(result: DataFrame, output_dir: str) -> None:
    """Swap a small result into place once it is written whole."""
    root, _, name = output_dir.rstrip("/").rpartition("/")
    publish(result, root, name)


def _replace_each_batch(output_dir: str):
    """Sink for complete-mode results: each batch carries the whole result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _replace(batch, output_dir)
    return write


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def _start_complete(result: DataFrame, output_dir: str, checkpoint_dir: str, name: str,
                    until_done: bool) -> StreamingQuery:
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{checkpoint_dir}/{name}")
              .foreachBatch(_replace_each_batch(output_dir)))
    writer = writer.trigger(availableNow=True) if until_done else writer
    return _run(writer.start(), until_done)


def enrollment_quality_stream(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None, until_done: bool = True):
    """Running data-quality counts over arriving enrollments (one row)."""
    e = read_table_stream(spark, data_dir, ENROLLMENTS, ENROLLMENTS_SCHEMA, max_files_per_trigger)
    c = F.col
    result = e.agg(
        F.count(F.lit(1)).alias("rows_seen"),
        count_if(c("enrollment_id").isNull()).alias("null_enrollment_id"),
        count_if(c("resident_id").isNull()).alias("null_resident_id"),
        count_if(c("activation_date") < c("enrollment_date")).alias("invalid_activation_rows"),
        count_if(c("cancellation_date") < c("activation_date")).alias("invalid_cancellation_rows"),
        count_if((c("monthly_fee") < 0) | (c("monthly_fee") > 1000)).alias("suspicious_fee_rows"),
        count_if(c("cancellation_date") == c("activation_date")).alias("same_day_cancellation_rows"),
    )
    return _start_complete(result, output_dir, checkpoint_dir, "enrollment_quality", until_done)


ENROLLMENT_QUALITY_SQL = """
select count(*) as rows_seen,
       count(*) filter (where enrollment_id is null) as null_enrollment_id,
       count(*) filter (where resident_id is null) as null_resident_id,
       count(*) filter (where activation_date < enrollment_date) as invalid_activation_rows,
       count(*) filter (where cancellation_date < activation_date) as invalid_cancellation_rows,
       count(*) filter (where monthly_fee < 0 or monthly_fee > 1000) as suspicious_fee_rows,
       count(*) filter (where cancellation_date = activation_date) as same_day_cancellation_rows
from benefit_enrollments
"""


def daily_enrollments_stream(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None, until_done: bool = True):
    """Enrollments and activations per enrollment date; late rows update earlier days."""
    e = read_table_stream(spark, data_dir, ENROLLMENTS, ENROLLMENTS_SCHEMA, max_files_per_trigger)
    result = (e.where(F.col("enrollment_date").isNotNull()).groupBy("enrollment_date")
              .agg(F.count(F.lit(1)).alias("enrollments"), F.count("activation_date").alias("activated")))
    return _start_complete(result, output_dir, checkpoint_dir, "daily_enrollments", until_done)


DAILY_ENROLLMENTS_SQL = """
select enrollment_date, count(*) as enrollments, count(activation_date) as activated
from benefit_enrollments where enrollment_date is not null group by 1
"""


def _latest_batch_before(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    """Highest ``batch_id=<n>`` folder under ``folder`` with n < ``batch_id``, if any."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return None
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(p)
           if st.getPath().getName().startswith("batch_id=")]
    earlier = [i for i in ids if i < batch_id]
    return max(earlier) if earlier else None


def mrr_batch_writer(active: DataFrame, totals_dir: str, output_dir: str):
    """foreachBatch function that folds one batch of enrollments into running MRR totals.

    ``active`` holds the active lease rows per resident (``resident_id``, ``k``).
    The batch is reduced per (resident, benefit type) before it meets ``active``,
    so a resident holding much of a batch crosses the shuffle as one row per type.
    The running totals after batch ``b`` are the totals of the latest earlier
    batch plus this batch's, written to ``totals_dir/batch_id=b``; a rerun of
    ``b`` after a failure rewrites the same folder from the same inputs, so no
    batch is counted twice.  The result table is then replaced in place.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        live = batch.where(is_live() & F.col("resident_id").isNotNull())
        reduced = (live.groupBy("resident_id", "benefit_type")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("monthly_fee").alias("fee"),
                        F.count("monthly_fee").alias("fee_n")))
        delta = (reduced.join(active, "resident_id")
                 .groupBy("benefit_type")
                 .agg(F.sum(F.col("n") * F.col("k")).alias("pairs"),
                      F.sum(F.col("fee") * F.col("k")).alias("fee"),
                      F.sum(F.col("fee_n") * F.col("k")).alias("fee_n")))
        previous = _latest_batch_before(spark, totals_dir, batch_id)
        if previous is not None:
            delta = delta.unionByName(spark.read.parquet(f"{totals_dir}/batch_id={previous}"))
        totals = (delta.groupBy("benefit_type")
                  .agg(F.sum("pairs").alias("pairs"), F.sum("fee").alias("fee"), F.sum("fee_n").alias("fee_n")))
        target = f"{totals_dir}/batch_id={batch_id}"
        totals.coalesce(1).write.mode("overwrite").parquet(target)
        _replace(spark.read.parquet(target).select(
            "benefit_type", F.col("pairs").cast("long").alias("active_enrollments"),
            F.when(F.col("fee_n") > 0, F.col("fee")).cast("long").alias("mrr_contribution")), output_dir)
    return write


def mrr_by_benefit_stream(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, until_done: bool = True):
    """Billable enrollments and MRR per benefit type as enrollments stream in.

    The lease table is fixed while the stream runs, so its active rows are
    reduced once, at the first start, to a count per resident and published
    beside the checkpoint; every micro-batch joins to that compact table rather
    than re-reading the leases.  See ``mrr_batch_writer`` for how batches are
    folded in exactly once.
    """
    tables = f"{checkpoint_dir}/mrr_by_benefit_tables"
    if not exists(spark, f"{tables}/active_leases"):
        active = (read_table(spark, data_dir, LEASES)
                  .where(F.col("move_out_date").isNull() & F.col("resident_id").isNotNull())
                  .groupBy("resident_id").agg(F.count(F.lit(1)).alias("k")))
        publish(active, tables, "active_leases")
    active = read_dataset(spark, tables, "active_leases")
    e = read_table_stream(spark, data_dir, ENROLLMENTS, ENROLLMENTS_SCHEMA, max_files_per_trigger)
    writer = (e.writeStream
              .option("checkpointLocation", f"{checkpoint_dir}/mrr_by_benefit")
              .foreachBatch(mrr_batch_writer(active, f"{tables}/totals", output_dir)))
    writer = writer.trigger(availableNow=True) if until_done else writer
    return _run(writer.start(), until_done)


def weekly_enrollments_watermarked(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
                                   delay: str = "14 days", max_files_per_trigger: int | None = None,
                                   until_done: bool = True):
    """Weekly (Monday to Sunday) enrollment counts, each week emitted once final.

    The watermark trails the latest enrollment date seen by ``delay``; a week is
    written (append mode, exactly-once file sink) when the watermark passes its
    end, and its state is then dropped.  Rows older than the watermark are late
    by design and are not counted; ``late_rows`` tells how many there were.  A date after the day on
    which a row is read is an error, and would make all later rows late, so such rows are left out;
    ``future_rows`` tells how many.
    """
    e = read_table_stream(spark, data_dir, ENROLLMENTS, ENROLLMENTS_SCHEMA, max_files_per_trigger)
    ts = F.col("enrollment_date").cast("timestamp")
    weekly = (e.withColumn("ahead", F.col("enrollment_date") > F.current_date())
              .observe("future_dates", F.count_if("ahead").alias("n"))
              .where(~F.col("ahead")).withColumn("ts", ts)
              .withWatermark("ts", delay)
              # Windows are aligned to 1970-01-01 (a Thursday); four days later is a Monday.
              .groupBy(F.window("ts", "7 days", "7 days", "4 days").alias("w"))
              .agg(F.count(F.lit(1)).alias("enrollments"), F.count("activation_date").alias("activated"))
              .select(F.to_date(F.col("w.start")).alias("week_start"),
                      F.date_sub(F.to_date(F.col("w.end")), 1).alias("week_end"),
                      "enrollments", "activated"))
    writer = (weekly.writeStream.outputMode("append").format("parquet")
              .option("path", output_dir)
              .option("checkpointLocation", f"{checkpoint_dir}/weekly_enrollments"))
    writer = writer.trigger(availableNow=True) if until_done else writer
    return _run(writer.start(), until_done)


def activation_reminder_stream(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str, days: int = 7,
                               max_files_per_trigger: int | None = None, until_done: bool = True):
    """Enrollments that are neither activated nor cancelled ``days`` days after enrolling, each told once.

    Every enrollment waits in the stream's state for its own reminder day.  Rows that arrive
    meanwhile, such as the one that records its activation, join it there.  Time is the latest
    enrollment date seen: once it is past the reminder day, the enrollment is written (append
    mode, exactly-once file sink) or dropped, and its state is freed.  So state holds about
    ``days`` days of enrollments, however long the stream runs.

    Rows of an enrollment that arrive after its reminder day has passed change nothing.  Rows without
    an enrollment_id or enrollment date cannot be followed and are left out, as are dates after the day
    on which a row is read, which would end all waiting at once.
    """
    c = F.col
    e = read_table_stream(spark, data_dir, ENROLLMENTS, ENROLLMENTS_SCHEMA, max_files_per_trigger)
    remind_on = F.date_add("enrollment_date", days)
    in_time = lambda date: F.max(F.coalesce(c(date) <= remind_on, F.lit(False)))
    # The watermark is the day before the latest enrollment date: the reminder day itself still counts.
    waiting = (e.where(c("enrollment_id").isNotNull() & (c("enrollment_date") <= F.current_date()))
               .withColumn("due", remind_on.cast("timestamp")).withWatermark("due", f"{days + 1} days")
               .groupBy("enrollment_id", "due")
               .agg(F.max("resident_id").alias("resident_id"), F.max("benefit_type").alias("benefit_type"),
                    (in_time("activation_date") | in_time("cancellation_date")).alias("settled")))
    reminders = waiting.where(~c("settled")).select(
        "enrollment_id", "resident_id", "benefit_type", F.date_sub(c("due").cast("date"), days).alias("enrollment_date"),
        c("due").cast("date").alias("reminder_date"))
    writer = (reminders.writeStream.outputMode("append").format("parquet").option("path", output_dir)
              .option("checkpointLocation", f"{checkpoint_dir}/activation_reminders"))
    writer = writer.trigger(availableNow=True) if until_done else writer
    return _run(writer.start(), until_done)


ACTIVATION_REMINDERS_SQL = """
select enrollment_id, max(resident_id) as resident_id, max(benefit_type) as benefit_type, enrollment_date,
       enrollment_date + 7 as reminder_date
from benefit_enrollments
where enrollment_id is not null
  and enrollment_date + 7 < (select max(enrollment_date) from benefit_enrollments where enrollment_id is not null)
group by enrollment_id, enrollment_date
having count(*) filter (where least(activation_date, cancellation_date) <= enrollment_date + 7) = 0
"""


def late_rows(query: StreamingQuery) -> int:
    """Groups of rows that came too late for their window, per the progress reports that Spark still keeps.

    Each micro-batch counts a late week once per task that read rows of it.
    ``spark.sql.streaming.numRecentProgressUpdates`` sets how many reports are kept.
    """
    return sum(operator["numRowsDroppedByWatermark"] for report in query.recentProgress for operator in report["stateOperators"])


def future_rows(query: StreamingQuery) -> int:
    """Rows left out for a date after the day they were read, per the progress reports that Spark still keeps."""
    return sum(report["observedMetrics"]["future_dates"]["n"] for report in query.recentProgress
               if "future_dates" in report["observedMetrics"])


def lease_upsert_stream(spark: SparkSession, data_dir: str, output_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        until_done: bool = True, compact_every: int = 100):
    """Merge streaming lease rows into a table keyed by resident_id.

    The latest row per resident in table order (arrival, file, row) wins.  Each batch
    adds only the residents it changed, to ``output_dir/batch_id=n``; a rerun of a batch
    replaces its own folder.  ``read_merged_leases`` gives the table as it stands.  Every
    ``compact_every`` batches the earlier ones are merged into one, so that a long-lived
    stream stays quick to read.  Rows without a resident_id go to a quarantine file sink.
    Returns both queries.
    """
    leases = read_table_stream(spark, data_dir, LEASES, LEASES_SCHEMA, max_files_per_trigger)
    ordered = leases.select(*LEASE_COLUMNS, table_order().alias("_pos"))
    keyed = (ordered.where(F.col("resident_id").isNotNull()).groupBy("resident_id")
             .agg(F.max_by(F.struct(*LEASE_COLUMNS[1:]), "_pos").alias("_r"))
             .select("resident_id", *[F.col(f"_r.{c}").alias(c) for c in LEASE_COLUMNS[1:]]))

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact_merged_leases(batch.sparkSession, output_dir, batch_id)
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = (keyed.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint_dir}/lease_upsert")
              .foreachBatch(add_changes))
    writer = writer.trigger(availableNow=True) if until_done else writer
    merge = _run(writer.start(), until_done)
    bad = (ordered.where(F.col("resident_id").isNull())
           .select(*LEASE_COLUMNS, F.col("_pos.file").alias("source_file"),
                   F.col("_pos.row").alias("source_row"), F.lit("resident_id_null").alias("failed_rule")))
    writer = (bad.writeStream.outputMode("append").format("parquet").option("path", quarantine_dir)
              .option("checkpointLocation", f"{checkpoint_dir}/lease_quarantine"))
    writer = writer.trigger(availableNow=True) if until_done else writer
    return merge, _run(writer.start(), until_done)


def compact_merged_leases(spark: SparkSession, output_dir: str, before: int | None = None) -> None:
    """Merge the batches earlier than ``before`` into one table that readers start from.

    By default all but the latest batch, which a running stream may still be writing, are
    merged.  The merged table appears whole or not at all, so the job may be stopped and
    repeated at any time.  It deletes nothing: batches up to the one in the name of the newest
    folder in ``_compacted`` are no longer read, and may be archived.
    """
    before = before if before is not None else _latest_batch_before(spark, output_dir, sys.maxsize)
    last = None if before is None else _latest_batch_before(spark, output_dir, before)
    merged = f"{output_dir}/_compacted"
    if last is not None and not exists(spark, f"{merged}/batch_id={last}"):
        publish(_merged_leases(spark, output_dir, last), merged, f"batch_id={last}")


def read_merged_leases(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lease table that ``lease_upsert_stream`` keeps: each resident's row from the last batch that changed it."""
    if not exists(spark, output_dir):
        return spark.createDataFrame([], LEASES_SCHEMA)
    return _merged_leases(spark, output_dir, sys.maxsize)


def _merged_leases(spark: SparkSession, output_dir: str, upto: int) -> DataFrame:
    """Each resident's row from the last batch up to ``upto`` that changed it."""
    batch = F.col("batch_id")
    changes = (spark.read.schema(StructType([*LEASES_SCHEMA.fields, StructField("batch_id", LongType())])).parquet(output_dir)
               .where(batch <= upto))
    merged = _latest_batch_before(spark, f"{output_dir}/_compacted", upto)
    if merged is not None:
        base = spark.read.schema(LEASES_SCHEMA).parquet(f"{output_dir}/_compacted/batch_id={merged}")
        changes = changes.where(batch > merged).unionByName(base.withColumn("batch_id", F.lit(merged).cast("long")))
    return (changes.groupBy("resident_id").agg(F.max_by(F.struct(*LEASE_COLUMNS[1:]), "batch_id").alias("_r"))
            .select("resident_id", "_r.*"))
