"""Hold-and-release as a stream of dump files.

A day's dump may arrive in several files, and each of its lines pairs with the
hold from before that day. So the latest day stays open: its lines wait until a
line of a later day arrives, and only then does the day run, once and as a
whole. Each micro-batch writes one folder named by its batch id: the valid rows
of the days it closed, the hold that they left, and the lines of the open day.
``stream_valid`` also shows the open day's valid rows as they stand so far.

* Several days in one micro-batch are applied in date order (``ddMMyyyy``
  labels do not sort as text, so the date is parsed first).
* A replayed batch id overwrites its own folder, and reads only the folder of
  an earlier batch, so a restart from the checkpoint neither loses nor
  repeats days.
* There is no watermark: a correction is accepted however late it comes,
  so held rows never expire.

Precondition: dump files arrive in day order (no file of a day lands after
one of a later day).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import hold as H
from lakeshore.session import shared_work_dir
from lakeshore.sources import delimited
from lakeshore.sources.buckets import numbered_folders
from lakeshore.sources.staging import stage_parquet

# The lines of the open day, beside the record kinds of a replay.
WAITING = "waiting"


def _records(spark: SparkSession, out_root: str, kind: str, batch_ids: list[int]) -> DataFrame:
    """Records of one kind that the given micro-batches wrote."""
    found = spark.createDataFrame([], H.RECORD_SCHEMA)
    if batch_ids:
        root = os.path.join(out_root, "records")
        found = spark.read.schema(H.RECORD_SCHEMA).option("basePath", root).parquet(
            *[os.path.join(root, f"batch={b}") for b in batch_ids])
    return found.where(F.col("Record") == kind)


def left_by(spark: SparkSession, out_root: str, before_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The hold before the open day, and that day's lines so far, as the latest
    finished micro-batch (before ``before_batch``) left them."""
    done = [b for b in numbered_folders(spark, os.path.join(out_root, "records"), "batch")
            if before_batch is None or b < before_batch][-1:]
    hold = _records(spark, out_root, "held", done).where("Left_On IS NULL")
    return (hold.select(*H.SALE_COLUMNS, "Hold_Reason", F.col("Batch_Date").alias("Held_Date")),
            _records(spark, out_root, WAITING, done).select("Batch_Date", *H.SALE_COLUMNS))


def process_batch(batch: DataFrame, batch_id: int, out_root: str, null_aware: bool = False) -> None:
    """Runs the days that one micro-batch of dump lines closes, and keeps the rest waiting."""
    spark = batch.sparkSession
    hold, waiting = left_by(spark, out_root, batch_id)
    # The replay reads the lines several times; the text files are read once.
    arrived = stage_parquet(waiting.unionByName(H.with_batch_date(batch).select("Batch_Date", *H.SALE_COLUMNS)), shared_work_dir(spark))
    open_day = F.lit(arrived.agg(F.max("Batch_Date")).first()[0]).cast("date")
    records = H.replay_holds(arrived.where(F.col("Batch_Date") < open_day), null_aware=null_aware, initial_hold=hold)
    still_open = arrived.where(F.col("Batch_Date") == open_day).withColumn("Record", F.lit(WAITING))
    (records.unionByName(still_open, allowMissingColumns=True).write.mode("overwrite").partitionBy("Record")
     .parquet(os.path.join(out_root, "records", f"batch={batch_id}")))


def dump_stream(spark: SparkSession, dumps_root: str, max_files_per_trigger: int | None = None,
                prefix: str = H.DUMP_PREFIX) -> DataFrame:
    """A stream of the lines of ``<prefix>_ddMMyyyy`` dump folders, with
    ``Source_File`` taken from each line's folder name."""
    reader = spark.readStream.schema(H.LANDING_DDL).options(**delimited.TEXT_READ_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(os.path.join(dumps_root, f"{prefix}_*"), sep="|", header=False)
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"({prefix}_\d{{8}})", 1)
    return delimited.with_empty_text(df.withColumn("Source_File", name))


def run_hold_stream(spark: SparkSession, dumps_root: str, out_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, null_aware: bool = False,
                    available_now: bool = True, processing_time: str = "1 minute"):
    """Starts the hold-and-release stream; returns the streaming query.

    With ``available_now`` the query processes what has landed and stops
    (await it with ``awaitTermination``); otherwise it polls every
    ``processing_time``.
    """
    stream = dump_stream(spark, dumps_root, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_root, null_aware)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_valid(spark: SparkSession, out_root: str) -> DataFrame:
    """Every valid row of the stream so far, with its batch day."""
    done = numbered_folders(spark, os.path.join(out_root, "records"), "batch")
    hold, waiting = left_by(spark, out_root)
    closed = _records(spark, out_root, "valid", done).select("Batch_Date", *H.SALE_COLUMNS)
    return closed.unionByName(H.valid_by_day(H.replay_holds(waiting, initial_hold=hold)))


# The hold-and-release stream under the name used for it elsewhere in the library.
stream_hold_release = run_hold_stream
