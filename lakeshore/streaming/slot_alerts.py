"""Slot alerts as a stream of landed session polls.

Every usable sessions poll that arrives is parsed and joined (a
stream-static join) to the accepted subscriptions of its district and
date; each open matching session produces one alert row, appended to the
sink. A session that stays open alerts again on each later poll. The
stream's checkpoint records the files already processed, so a restart
neither repeats nor drops alerts; there is no state beyond that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions import payloads as P
from lakeshore.operators import slots as O

RESPONSES_DDL = ("response_id BIGINT, api STRING, request_key STRING, fetched_at TIMESTAMP, "
                 "http_status INT, body STRING")
ALERT_COLUMNS = ["response_id", "subscription_id", "session_pos", "fetched_at", "session_id",
                 "dose_capacity"]


def alerts_from_polls(responses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Alert rows for a (streaming or static) frame of landed responses."""
    sessions = O.flatten_sessions(P.usable_responses(responses, "sessions"))
    return O.match_sessions(accepted, sessions).select(*ALERT_COLUMNS)


def run_alert_stream(spark: SparkSession, responses_dir: str, accepted: DataFrame, sink: str,
                     checkpoint: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     processing_time: str = "20 seconds"):
    """Starts the alert stream; alerts are appended to Parquet at ``sink``."""
    reader = spark.readStream.schema(RESPONSES_DDL)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    alerts = alerts_from_polls(reader.parquet(responses_dir), accepted)
    writer = (alerts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def alert_stream_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert of the stream over the landed responses of ``tables_dir``."""
    from lakeshore.plans.slots import accepted_subscriptions
    from lakeshore.session import shared_work_dir

    work = shared_work_dir(spark)
    sink = os.path.join(work, "alerts")
    accepted = accepted_subscriptions(spark, tables_dir)
    # The table is one file or a folder of them. A stream takes a plain path for a folder; a pattern matches both.
    query = run_alert_stream(spark, os.path.join(tables_dir, "{api_responses.parquet}"), accepted, sink,
                             os.path.join(work, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(sink).select(*ALERT_COLUMNS)


# The alert stream under the name used for it elsewhere in the library.
stream_slot_alerts = run_alert_stream
