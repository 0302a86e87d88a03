"""Delimited text dumps: typed scans, daily folders and idempotent writes.

The retail feed lands as one pipe-delimited dump per day, in a folder named
``<prefix>_ddMMyyyy``. Reads always use a declared schema (never inference),
so a value that does not parse becomes NULL instead of failing the job.
Writes keep text exactly: leading and trailing spaces survive, NULL and the
empty string stay distinct and timestamps keep their microseconds.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.errors import AnalysisException

# Day label used in dump folder names: day, month, four-digit year.
DAY_LABEL_FORMAT = "%d%m%Y"
DAY_LABEL_SPARK = "ddMMyyyy"
# Timestamp text written to dumps; six fraction digits keep microseconds.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    # Otherwise a carriage return in text would end a line, or be read as a line feed.
    "lineSep": "\n",
}
# How the reader hands over quoted empty text, which it would take for NULL otherwise.
_EMPTY_TEXT = "\x01empty\x01"
# Text may hold line breaks, so a file is read whole by one task. Writes bound its rows.
TEXT_READ_OPTIONS = _TEXT_OPTIONS | {"emptyValue": _EMPTY_TEXT, "multiLine": "true"}
_WRITE_OPTIONS = _TEXT_OPTIONS | {"maxRecordsPerFile": "1000000"}


def with_empty_text(df: DataFrame) -> DataFrame:
    """Rows read with ``TEXT_READ_OPTIONS``, with their empty texts as such."""
    return df.select(*[F.when(F.col(f.name) == _EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema])


def day_label(day: dt.date) -> str:
    """``ddMMyyyy`` label of a day, as used in dump folder names."""
    return day.strftime(DAY_LABEL_FORMAT)


def batch_labels(day: dt.date) -> tuple[str, str]:
    """The day's label and the previous day's label."""
    return day_label(day), day_label(day - dt.timedelta(days=1))


def label_to_date(col, prefix: str):
    """Column: the date encoded in ``<prefix>_ddMMyyyy`` text (NULL if none)."""
    digits = F.regexp_extract(col, rf"{re.escape(prefix)}_(\d{{8}})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), DAY_LABEL_SPARK)


def daily_path(root: str, prefix: str, day: dt.date) -> str:
    return os.path.join(root, f"{prefix}_{day_label(day)}")


def read_delimited(spark: SparkSession, path: str | list[str], schema: StructType | str,
                   header: bool = False, sep: str = "|", multi_line: bool = True) -> DataFrame:
    """Typed scan of delimited text; unparsable values become NULL.

    Without ``multi_line``, Spark splits large files, but text must not hold line breaks.
    """
    reader = spark.read.schema(schema).options(**TEXT_READ_OPTIONS)
    return with_empty_text(reader.csv(path, sep=sep, header=header, mode="PERMISSIVE", multiLine=multi_line))


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_daily(spark: SparkSession, root: str, prefix: str, day: dt.date,
               schema: StructType | str, header: bool = False,
               missing_ok: bool = False, sep: str = "|") -> DataFrame:
    """One day's batch; an empty typed frame when it is absent and allowed."""
    path = daily_path(root, prefix, day)
    try:
        return read_delimited(spark, path, schema, header=header, sep=sep)
    except AnalysisException as error:
        if missing_ok and error.getCondition() == "PATH_NOT_FOUND":
            return empty_frame(spark, schema)
        raise


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = True) -> None:
    """Overwrite ``path`` with delimited text."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path, sep=sep, header=header)


def write_daily(df: DataFrame, root: str, prefix: str, day: dt.date,
                sep: str = "|", header: bool = True) -> str:
    """Replace only this day's output folder, so rerunning a day is idempotent.

    An empty frame still replaces the folder (with an empty dump), which a
    dynamic partition overwrite would not do.
    """
    path = daily_path(root, prefix, day)
    write_delimited(df, path, sep=sep, header=header)
    return path


def write_dumps_by_day(df: DataFrame, root: str, name_col: str, sep: str = "|",
                       header: bool = False) -> list[str]:
    """Write one dump folder per value of ``name_col``, named by that value.

    A single distributed write partitioned by ``name_col``; the partition
    folders (``<name_col>=<value>``) are then renamed to ``<value>``, a
    metadata-only step on the file system. A dump that exists already is
    written again in its place.
    """
    staged = root.rstrip("/") + "/_partitioned"
    # Range-partition by dump name plus a row hash: each task then writes
    # one or a few dumps (not every dump it happens to hold), and a very
    # large dump is still spread over several tasks.
    laid_out = df.repartitionByRange(F.col(name_col), F.xxhash64(*[F.col(c) for c in df.columns]))
    (laid_out.write.mode("overwrite").options(**_WRITE_OPTIONS)
       .partitionBy(name_col).csv(staged, sep=sep, header=header))
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(staged)
    fs = base.getFileSystem(conf)
    written = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{name_col}="):
            value = name[len(name_col) + 1:]
            target = jvm.org.apache.hadoop.fs.Path(root, value)
            if fs.exists(target):
                write_delimited(df.where(F.col(name_col) == value).drop(name_col), f"{root.rstrip('/')}/{value}", sep, header)
            elif not fs.rename(status.getPath(), target):
                raise OSError(f"Could not move the dump {value} into {root}")
            written.append(value)
    return sorted(written)


def read_dumps(spark: SparkSession, root: str, prefix: str, schema: StructType | str,
               name_col: str, sep: str = "|", header: bool = False) -> DataFrame:
    """Read every ``<prefix>_ddMMyyyy`` dump under ``root``.

    ``name_col`` receives the dump's folder name, taken from each row's
    source file path.
    """
    df = (spark.read.schema(schema).options(**TEXT_READ_OPTIONS)
          .option("recursiveFileLookup", "true")
          .csv(root, sep=sep, header=header, mode="PERMISSIVE"))
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"({re.escape(prefix)}_\d{{8}})", 1)
    return with_empty_text(df.withColumn(name_col, name))


def list_daily(spark: SparkSession, root: str, prefix: str) -> list[dt.date]:
    """Days that have a ``<prefix>_ddMMyyyy`` folder under ``root``, ascending."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    pattern = re.compile(rf"^{re.escape(prefix)}_(\d{{8}})$")
    days = []
    for status in fs.listStatus(path):
        m = pattern.match(status.getPath().getName())
        if m and status.isDirectory():
            days.append(dt.datetime.strptime(m.group(1), DAY_LABEL_FORMAT).date())
    return sorted(days)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its _SUCCESS file)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(conf).exists(marker)
