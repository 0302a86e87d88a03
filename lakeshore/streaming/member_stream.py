"""Member Type 2 merge as a stream of weekly extracts.

An extract may arrive in several files, so the latest one stays open: its rows
wait under ``<out>/waiting`` until a row of a later extract arrives. Only then is
it merged, once and as a whole, into the history under ``<out>/history``. The
history is kept in buckets by member, and a merge writes only the buckets that
the extract touches. ``current_history`` also shows what the open extract
changes.

A replayed micro-batch starts from the same history and waiting rows and
replaces only what it had written, so no extract is applied twice.

Precondition: extracts arrive in extract-date order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import scd2 as S
from lakeshore.session import shared_work_dir
from lakeshore.sources.buckets import BUCKETS, numbered_folders, read_buckets, touched_buckets, write_buckets
from lakeshore.sources.tables import read_table

FEED_DDL = "id BIGINT, job STRING, address STRING, start_date DATE, extract_date DATE"
HISTORY_DDL = ("id BIGINT, job STRING, address STRING, flag STRING, version INT, "
               "hash_value STRING, start_date DATE, end_date DATE")


def _waiting(spark: SparkSession, out_root: str, before_batch: int | None = None) -> tuple[int | None, DataFrame]:
    """The last finished micro-batch, and the rows of the open extract that it left."""
    done = [b for b in numbered_folders(spark, os.path.join(out_root, "waiting"), "batch")
            if before_batch is None or b < before_batch]
    if not done:
        return None, spark.createDataFrame([], FEED_DDL)
    return done[-1], spark.read.schema(FEED_DDL).parquet(os.path.join(out_root, "waiting", f"batch={done[-1]}"))


def _version(batch_id: int) -> int:
    """The history version that a micro-batch writes; version 0 is the starting history."""
    return batch_id + 1


def current_history(spark: SparkSession, out_root: str, initial: DataFrame) -> DataFrame:
    """The history after every row that has arrived, those of the open extract included."""
    last, waiting = _waiting(spark, out_root)
    if last is None:
        return initial
    history = read_buckets(spark, os.path.join(out_root, "history"), HISTORY_DDL, before=_version(last) + 1)
    return S.merge_replay(waiting, history)


def process_batch(batch: DataFrame, batch_id: int, out_root: str, initial: DataFrame, buckets: int = BUCKETS) -> None:
    spark, history, keys = batch.sparkSession, os.path.join(out_root, "history"), S.MEMBER_SPEC.keys
    if not numbered_folders(spark, history, "version"):
        write_buckets(initial.select(*S.MEMBER_SPEC.columns), history, 0, keys, buckets)
    arrived = _waiting(spark, out_root, batch_id)[1].unionByName(batch)
    open_extract = F.lit(arrived.agg(F.max("extract_date")).first()[0]).cast("date")
    complete = arrived.where(F.col("extract_date") < open_extract)
    touched = touched_buckets(complete.where("id IS NOT NULL"), keys, buckets)
    if touched:
        base = read_buckets(spark, history, HISTORY_DDL, touched, before=_version(batch_id))
        write_buckets(S.merge_replay(complete, base), history, _version(batch_id), keys, buckets)
    # Written last: it says that the micro-batch is finished.
    (arrived.where(F.col("extract_date") == open_extract).write.mode("overwrite")
     .parquet(os.path.join(out_root, "waiting", f"batch={batch_id}")))


def run_member_stream(spark: SparkSession, feed_dir: str, initial: DataFrame, out_root: str,
                      checkpoint: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str = "1 minute", buckets: int = BUCKETS):
    """Starts the merge stream over Parquet extract files in ``feed_dir``."""
    reader = spark.readStream.schema(FEED_DDL)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(feed_dir)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_root, initial, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def merge_stream_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member history after streaming every extract of ``member_feed``
    (read as a stream of the table's files) into ``member_history``."""
    work = shared_work_dir(spark)
    initial = read_table(spark, tables_dir, "member_history")
    query = run_member_stream(spark, tables_dir, initial, os.path.join(work, "out"),
                              os.path.join(work, "checkpoint"), glob="member_feed.parquet")
    query.awaitTermination()
    return current_history(spark, os.path.join(work, "out"), initial).select(*S.MEMBER_SPEC.columns)
