"""Type 2 history jobs and audits for opportunities and members.

Opportunities are versioned in processing time from a daily full extract
(``oppty_snapshot`` into ``oppty_history``); members are versioned in
effective time from weekly change extracts (``member_feed`` into
``member_history``). Query functions take a session and the folder holding
the tables and return lazy DataFrames; the ``run_*`` jobs also publish.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import scd2 as S
from lakeshore.session import shared_work_dir
from lakeshore.sources.jdbc import JdbcPartitioning, read_jdbc, write_jdbc
from lakeshore.sources.staging import snapshot_table, stage_parquet
from lakeshore.sources.tables import read_table

# Run time of the opportunity job over the provided extract.
SNAPSHOT_RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# Date at which member_as_of reads the replayed history.
AS_OF_DATE = dt.date(2026, 2, 15)
# Month starts at which the value of opportunities is looked up in the history.
TREND_MONTHS = [dt.date(2025, month, 1) for month in range(1, 13)] + [dt.date(2026, 1, 1)]
# Every action a snapshot run can take, for run monitoring.
SNAPSHOT_ACTIONS = ["history", "unchanged", "absent", "closed", "inserted_new",
                    "inserted_changed", "reinserted", "ignored"]


def _snapshot_result(spark: SparkSession, tables_dir: str, compare: str = "hash"):
    source = read_table(spark, tables_dir, "oppty_snapshot")
    target = read_table(spark, tables_dir, "oppty_history")
    return S.snapshot_history(source, target, SNAPSHOT_RUN_TS, S.OPPTY_SPEC, compare)


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new opportunity history after today's extract (fingerprint compare), as
    the job published it over a copy of the stored one."""
    work = shared_work_dir(spark)
    snapshot_table(read_table(spark, tables_dir, "oppty_history"), work + "/history")
    history, _ = run_snapshot_job(spark, read_table(spark, tables_dir, "oppty_snapshot"), work + "/history",
                                  work + "/staged", SNAPSHOT_RUN_TS)
    return history.select(*S.OPPTY_SPEC.columns)


def snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opportunity history after a catch-up over today's and all later extracts."""
    work = shared_work_dir(spark)
    snapshot_table(read_table(spark, tables_dir, "oppty_history"), work + "/history")
    later = read_table(spark, tables_dir, "oppty_later_extracts")
    days = sorted(row[0] for row in later.select("extract_date").distinct().collect())
    extracts = [(SNAPSHOT_RUN_TS, read_table(spark, tables_dir, "oppty_snapshot"))] + [
        (dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc), later.where(F.col("extract_date") == F.lit(day)).drop("extract_date"))
        for day in days]
    return run_catch_up(spark, extracts, work + "/history", work + "/staged", work + "/ignored")


def snapshot_value_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new opportunity history, detecting changes by the tracked values."""
    result, _ = _snapshot_result(spark, tables_dir, compare="values")
    return S.history_only(result, S.OPPTY_SPEC)


def source_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows that cannot be applied: NULL key parts or conflicting keys."""
    _, rejected = _snapshot_result(spark, tables_dir)
    return rejected.select(*S.OPPTY_KEYS, "reason")


def change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per action of the opportunity run, every action listed."""
    result, rejected = _snapshot_result(spark, tables_dir)
    counted = (result.groupBy(F.col("_action").alias("action")).agg(F.count(F.lit(1)).alias("rows"))
               .unionByName(rejected.agg(F.count(F.lit(1)).alias("rows"))
                            .select(F.lit("ignored").alias("action"), "rows")))
    actions = spark.createDataFrame([(a,) for a in SNAPSHOT_ACTIONS], "action STRING")
    return (actions.join(counted, "action", "left")
            .select("action", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def _first_extract(feed: DataFrame, extract_col: str = "extract_date") -> DataFrame:
    first = feed.agg(F.min(extract_col).alias("_first"))
    return feed.join(F.broadcast(first), F.col(extract_col) == F.col("_first"), "left_semi")


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member history after merging the first weekly extract, as the job published it."""
    work = shared_work_dir(spark)
    history, _ = run_merge_job(spark, _first_extract(read_table(spark, tables_dir, "member_feed")),
                               read_table(spark, tables_dir, "member_history"), work + "/lake", work + "/published")
    return history.select(*S.MEMBER_SPEC.columns)


def merge_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member history after every weekly extract, applied in order."""
    feed = read_table(spark, tables_dir, "member_feed")
    target = read_table(spark, tables_dir, "member_history")
    return S.merge_replay(feed, target)


def member_merge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly member extract rows that cannot be merged: a NULL id ('null
    key'), or an id with differing rows in the same extract ('repeated
    key'). Every offending row is listed, identical copies included."""
    feed = read_table(spark, tables_dir, "member_feed")
    payload = ("job", "address", "start_date")
    _, rejected = S.split_source(feed, ("id", "extract_date"), payload)
    return rejected.select("extract_date", "id", "reason")


def member_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Each member's job and address as they stood on ``as_of``.

    A version covers the date when start <= date < end; of several covering
    versions the highest wins, picked with a partial ``max_by`` aggregate.
    """
    history = merge_replay(spark, tables_dir)
    day = F.lit(as_of).cast("date")
    covering = history.filter((F.col("start_date") <= day) & (day < F.col("end_date")))
    best = covering.groupBy("id").agg(
        F.max_by(F.struct("job", "address", "version"), "version").alias("_v"))
    return best.select("id", "_v.job", "_v.address", "_v.version")


def member_hash_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member history rows whose stored fingerprint is missing or stale."""
    history = read_table(spark, tables_dir, "member_history")
    return S.hash_audit(history, S.MEMBER_SPEC, ("id", "version"))


def oppty_hash_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunity history rows whose stored fingerprint is missing or stale."""
    history = read_table(spark, tables_dir, "oppty_history")
    return S.hash_audit(history, S.OPPTY_SPEC, S.OPPTY_KEYS + ("VERSION",))


def member_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken Type 2 invariants of the stored member history, per member.

    Per-member counts come from one partial aggregate; the check that each
    version ends where the next begins looks at the next higher version with
    a window over the member's versions, which are one per load.
    """
    h = read_table(spark, tables_dir, "member_history").filter(F.col("id").isNotNull())
    open_end = F.lit(S.OPEN_END_DATE).cast("date")
    w = Window.partitionBy("id").orderBy("version")
    chained = h.withColumn("_next_start", F.lead("start_date").over(w))
    per_id = chained.groupBy("id").agg(
        F.count(F.when(F.col("flag") == "N", 1)).alias("_current"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("version").alias("_versions"),
        F.min("version").alias("_min_v"),
        F.max("version").alias("_max_v"),
        F.max(F.col("_next_start").isNotNull() & (F.col("end_date") != F.col("_next_start"))).alias("_broken_chain"),
        F.max(F.col("end_date") < F.col("start_date")).alias("_backwards"),
        F.max((F.col("flag") == "N") & (F.col("end_date") != open_end)).alias("_not_open"))
    problems = F.array_compact(F.array(
        F.when(F.col("_current") >= 2, F.lit("several current")),
        F.when(F.col("_current") == 0, F.lit("no current")),
        F.when((F.col("_min_v") != 1) | (F.col("_max_v") != F.col("_rows")) |
               (F.col("_versions") != F.col("_rows")), F.lit("version gap")),
        F.when(F.col("_broken_chain"), F.lit("end not next start")),
        F.when(F.col("_backwards"), F.lit("end before start")),
        F.when(F.col("_not_open"), F.lit("current not open"))))
    return per_id.select("id", F.explode(problems).alias("problem"))


def oppty_open_value_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open opportunity value by geography, closing quarter and forecast category."""
    h = read_table(spark, tables_dir, "oppty_history")
    open_rows = h.filter((F.col("FLAG") == "N") &
                         ~F.coalesce(F.col("SLS_OPPTY_PIPELN_XCLSN_IND") == "Y", F.lit(False)))
    return (open_rows.groupBy("GEO_NM", "OPPTY_CLOSE_FISC_YR_QTR_DSPLY_CD", "SLS_OPPTY_FCST_CATG_NM")
            .agg(F.count(F.lit(1)).alias("opportunities"),
                 F.sum("TOV_USD_AM").cast("decimal(28,2)").alias("tov_usd")))


def oppty_value_trend(spark: SparkSession, tables_dir: str, months: list[dt.date] = TREND_MONTHS) -> DataFrame:
    """Opportunities and their value at the start of each month, by geography and
    forecast category, as the history tells it. Excluded pipeline doesn't count."""
    stood = S.as_of_each(read_table(spark, tables_dir, "oppty_history"), months, S.OPPTY_SPEC)
    included = stood.where(~F.coalesce(F.col("SLS_OPPTY_PIPELN_XCLSN_IND") == "Y", F.lit(False)))
    return (included.groupBy(F.col("as_of").alias("month_start"), "GEO_NM", "SLS_OPPTY_FCST_CATG_NM")
            .agg(F.count("*").alias("opportunities"), F.sum("TOV_USD_AM").cast("decimal(28,2)").alias("tov_usd")))


def oppty_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status moves between consecutive versions, counted per (from, to).

    Consecutive versions meet in an equi-join on the key and version + 1, so
    no per-key window is needed; NULL statuses are group values.
    """
    h = read_table(spark, tables_dir, "oppty_history")
    keys = list(S.OPPTY_KEYS)
    before = h.select(*keys, (F.col("VERSION") + 1).alias("_v"), F.col("SLS_OPPTY_STAT_NM").alias("from_status"))
    after = h.select(*keys, F.col("VERSION").alias("_v"), F.col("SLS_OPPTY_STAT_NM").alias("to_status"))
    return (before.join(after, keys + ["_v"], "inner")
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


# ---------------------------------------------------------------------------
# Publishing jobs
# ---------------------------------------------------------------------------

def run_snapshot_job(spark: SparkSession, source: DataFrame, target_path: str, staging_path: str,
                     run_ts: dt.datetime, compare: str = "hash"):
    """Builds the new history, stages it, then replaces the Parquet target.

    Returns ``(history, ignored)``: the published table and the extract rows
    that could not be applied.
    """
    target = spark.read.parquet(target_path)
    result, rejected = S.snapshot_history(source, target, run_ts, S.OPPTY_SPEC, compare)
    staged = stage_parquet(S.history_only(result, S.OPPTY_SPEC), staging_path)
    staged.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path), rejected


def run_catch_up(spark: SparkSession, extracts: list[tuple[dt.datetime, DataFrame]], target_path: str,
                 staging_path: str, ignored_path: str) -> DataFrame:
    """Applies full extracts, given with their run times, one after another to the
    Parquet target; returns the history after the last one.

    Closed versions are passed on as they are, without a join: a long history
    has many more of them than current ones. Each new history is staged before it
    replaces the target. Rows that an extract could not apply are written to
    ``ignored_path``, in a folder for each run time.
    """
    for run_ts, extract in extracts:
        payload = tuple(c for c in extract.columns if c not in S.OPPTY_KEYS)
        usable, ignored = S.split_source(extract, S.OPPTY_KEYS, payload)
        ignored.write.mode("overwrite").parquet(f"{ignored_path}/run={run_ts:%Y-%m-%d}")
        start = F.timestamp_micros(F.lit(int(run_ts.timestamp() * 1_000_000)))
        result = S.scd2_composed(usable, spark.read.parquet(target_path), S.OPPTY_SPEC, start)
        stage_parquet(result, staging_path).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)


def run_merge_job(spark: SparkSession, extract: DataFrame, target: DataFrame, lake_path: str,
                  publish_path: str):
    """Copies the target to a lake table, merges the extract against that
    copy and publishes the merged table. Returns ``(history, ignored)``."""
    lake = snapshot_table(target, lake_path)
    result, rejected = S.scd2_merge(extract, lake, S.MEMBER_SPEC)
    merged = stage_parquet(result, lake_path + "_merged")
    merged.write.mode("overwrite").parquet(publish_path)
    return spark.read.parquet(publish_path), rejected


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict | None = None) -> tuple:
    """The smallest and largest value of ``column``, asked of the database."""
    query = f"(SELECT MIN({column}) AS LO, MAX({column}) AS HI FROM {table}) B"
    row = read_jdbc(spark, url, query, properties).first()
    return row[0], row[1]


def run_jdbc_snapshot_job(spark: SparkSession, url: str, source_table: str, target_table: str,
                          staging_path: str, run_ts: dt.datetime, properties: dict | None = None,
                          split_column: str | None = "OPPTY_CLOSE_CLDR_DT", partitions: int = 8):
    """Type 2 run from and to a database.

    Source and target are read over JDBC, split into ``partitions`` range
    scans on ``split_column`` (its bounds asked of the database first), the
    new history is staged as Parquet (cutting the lineage to the target),
    and only then is the target table overwritten from the staged copy.
    """
    props = dict(properties or {})
    read_props = {**props, "pushDownPredicate": "false"}

    def scan(table):
        split = None
        if split_column:
            lo, hi = jdbc_bounds(spark, url, table, split_column, read_props)
            if lo is not None and hi is not None and lo != hi:
                split = JdbcPartitioning(split_column, lo, hi, partitions)
        return read_jdbc(spark, url, table, read_props, split)

    source = scan(source_table)
    target = scan(target_table)
    result, rejected = S.snapshot_history(source, target, run_ts, S.OPPTY_SPEC)
    staged = stage_parquet(S.history_only(result, S.OPPTY_SPEC), staging_path)
    write_jdbc(staged, url, target_table, props)
    return read_jdbc(spark, url, target_table, read_props), rejected


def jdbc_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opportunity run against an embedded, in-memory Derby database.

    The extract and the stored history are loaded into the database, the
    run reads both back over JDBC and overwrites the database target; the
    result is the target as re-read from the database.
    """
    url = f"jdbc:derby:memory:lakeshore_{uuid.uuid4().hex};create=true"
    work = shared_work_dir(spark)
    write_jdbc(read_table(spark, tables_dir, "oppty_snapshot"), url, "OPPTY_SNAPSHOT")
    write_jdbc(read_table(spark, tables_dir, "oppty_history"), url, "OPPTY_HISTORY")
    history, _ = run_jdbc_snapshot_job(spark, url, "OPPTY_SNAPSHOT", "OPPTY_HISTORY",
                                       work + "/oppty_history_staged", SNAPSHOT_RUN_TS)
    return history.select(*S.OPPTY_SPEC.columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name)
# ---------------------------------------------------------------------------

_KEYS = ", ".join(S.OPPTY_KEYS)
_NOT_NULL_KEYS = " AND ".join(f"{k} IS NOT NULL" for k in S.OPPTY_KEYS)
_ANY_NULL_KEY = " OR ".join(f"{k} IS NULL" for k in S.OPPTY_KEYS)
_HASH = "sha1(concat_ws('||', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in S.OPPTY_TRACKED) + "))"
_ON_KEYS = " AND ".join(f"h.{k} = u.{k}" for k in S.OPPTY_KEYS)
_DATA = ", ".join(S.OPPTY_KEYS + S.OPPTY_TRACKED)
_U_DATA = ", ".join(f"u.{c}" for c in S.OPPTY_KEYS + S.OPPTY_TRACKED)
_RUN_TS = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
_SAME_HASH = "h.HASH_VALUE IS NOT NULL AND h.HASH_VALUE = u.src_hash"
_SAME_VALUES = " AND ".join(f"h.{c} IS NOT DISTINCT FROM u.{c}" for c in S.OPPTY_TRACKED)


def _oppty_run_sql(same: str) -> str:
    return f"""
WITH clean AS (SELECT DISTINCT * FROM oppty_snapshot WHERE {_NOT_NULL_KEYS}),
single AS (SELECT {_KEYS} FROM clean GROUP BY {_KEYS} HAVING count(*) = 1),
usable AS (SELECT c.*, {_HASH} AS src_hash FROM clean c JOIN single USING ({_KEYS})),
classified AS (
  SELECT h.*, u.src_hash,
         CASE WHEN h.FLAG IS DISTINCT FROM 'N' THEN 'history'
              WHEN u.src_hash IS NULL THEN 'absent'
              WHEN {same} THEN 'unchanged'
              ELSE 'closed' END AS action
  FROM oppty_history h LEFT JOIN usable u ON {_ON_KEYS}),
per_key AS (
  SELECT {_KEYS}, max(VERSION) AS max_v, bool_or(action = 'unchanged') AS kept,
         bool_or(action = 'closed') AS closed
  FROM classified GROUP BY {_KEYS}),
inserted AS (
  SELECT u.*, p.max_v,
         CASE WHEN p.max_v IS NULL THEN 'inserted_new' WHEN p.closed THEN 'inserted_changed'
              ELSE 'reinserted' END AS action
  FROM usable u LEFT JOIN per_key p USING ({_KEYS})
  WHERE NOT coalesce(p.kept, false))
"""


def _oppty_history_sql(same: str) -> str:
    return _oppty_run_sql(same) + f"""
SELECT {_DATA}, INSERTED_TIMESTAMP, HASH_VALUE, VERSION,
       CASE WHEN action = 'closed' THEN 'Y' ELSE FLAG END AS FLAG,
       CASE WHEN action = 'closed' THEN {_RUN_TS} ELSE UPDATED_TIMESTAMP END AS UPDATED_TIMESTAMP
FROM classified
UNION ALL
SELECT {_U_DATA}, {_RUN_TS}, u.src_hash, CAST(coalesce(u.max_v, 0) + 1 AS INTEGER), 'N',
       CAST(NULL AS TIMESTAMPTZ)
FROM inserted u
"""


OPPTY_HISTORY_BY_HASH_SQL = _oppty_history_sql(_SAME_HASH)
OPPTY_HISTORY_BY_VALUES_SQL = _oppty_history_sql(_SAME_VALUES)

OPPTY_EXTRACT_REJECTS_SQL = f"""
WITH clean AS (SELECT DISTINCT * FROM oppty_snapshot WHERE {_NOT_NULL_KEYS}),
conflicting AS (SELECT {_KEYS} FROM clean GROUP BY {_KEYS} HAVING count(*) > 1)
SELECT {_KEYS}, 'null key' AS reason FROM oppty_snapshot WHERE {_ANY_NULL_KEY}
UNION ALL
SELECT {", ".join(f"s.{k}" for k in S.OPPTY_KEYS)}, 'repeated key'
FROM oppty_snapshot s JOIN conflicting c USING ({_KEYS})
"""

OPPTY_RUN_ACTION_COUNTS_SQL = _oppty_run_sql(_SAME_HASH) + f""",
counted AS (
  SELECT action, count(*) AS n FROM classified GROUP BY action
  UNION ALL SELECT action, count(*) FROM inserted GROUP BY action
  UNION ALL SELECT 'ignored', count(*) FROM ({OPPTY_EXTRACT_REJECTS_SQL}) r),
actions(action) AS (VALUES ('history'), ('unchanged'), ('absent'), ('closed'), ('inserted_new'),
                           ('inserted_changed'), ('reinserted'), ('ignored'))
SELECT a.action, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows
FROM actions a LEFT JOIN counted c USING (action) GROUP BY a.action
"""

MEMBER_FIRST_EXTRACT_MERGE_SQL = """
WITH first_extract AS (
  SELECT * FROM member_feed WHERE extract_date = (SELECT min(extract_date) FROM member_feed)),
clean AS (SELECT DISTINCT id, job, address, start_date FROM first_extract WHERE id IS NOT NULL),
single AS (SELECT id FROM clean GROUP BY id HAVING count(*) = 1),
usable AS (SELECT c.*, sha1(concat_ws('||', job, address)) AS src_hash FROM clean c JOIN single USING (id)),
classified AS (
  SELECT h.*, u.src_hash, u.start_date AS src_start,
         CASE WHEN h.flag IS DISTINCT FROM 'N' THEN 'history'
              WHEN u.id IS NULL THEN 'absent'
              WHEN h.hash_value IS NOT NULL AND h.hash_value = u.src_hash THEN 'unchanged'
              ELSE 'closed' END AS action
  FROM member_history h LEFT JOIN usable u ON h.id = u.id),
per_key AS (SELECT id, max(version) AS max_v, bool_or(action = 'unchanged') AS kept
            FROM classified GROUP BY id)
SELECT id, job, address, CASE WHEN action = 'closed' THEN 'Y' ELSE flag END AS flag, version,
       hash_value, start_date, CASE WHEN action = 'closed' THEN src_start ELSE end_date END AS end_date
FROM classified
UNION ALL
SELECT u.id, u.job, u.address, 'N', CAST(coalesce(p.max_v, 0) + 1 AS INTEGER), u.src_hash,
       u.start_date, DATE '9999-12-31'
FROM usable u LEFT JOIN per_key p USING (id)
WHERE NOT coalesce(p.kept, false)
"""

MEMBER_EXTRACT_REJECTS_SQL = """
WITH clean AS (SELECT DISTINCT id, job, address, start_date, extract_date FROM member_feed
               WHERE id IS NOT NULL),
conflicting AS (SELECT id, extract_date FROM clean GROUP BY id, extract_date HAVING count(*) > 1)
SELECT extract_date, id, 'null key' AS reason FROM member_feed WHERE id IS NULL
UNION ALL
SELECT f.extract_date, f.id, 'repeated key' FROM member_feed f JOIN conflicting c USING (id, extract_date)
"""

MEMBER_STALE_HASHES_SQL = """
SELECT id, version, hash_value, sha1(concat_ws('||', job, address)) AS computed_hash
FROM member_history
WHERE hash_value IS NULL OR hash_value <> sha1(concat_ws('||', job, address))
"""

OPPTY_STALE_HASHES_SQL = f"""
SELECT {_KEYS}, VERSION, HASH_VALUE, {_HASH} AS computed_hash
FROM oppty_history
WHERE HASH_VALUE IS NULL OR HASH_VALUE <> {_HASH}
"""

MEMBER_HISTORY_PROBLEMS_SQL = """
WITH h AS (
  SELECT *, lead(start_date) OVER (PARTITION BY id ORDER BY version) AS next_start
  FROM member_history WHERE id IS NOT NULL),
per AS (
  SELECT id, count(*) FILTER (WHERE flag = 'N') AS cur, count(*) AS n,
         count(DISTINCT version) AS nv, min(version) AS minv, max(version) AS maxv,
         bool_or(next_start IS NOT NULL AND end_date <> next_start) AS broken,
         bool_or(end_date < start_date) AS backwards,
         bool_or(flag = 'N' AND end_date <> DATE '9999-12-31') AS not_open
  FROM h GROUP BY id)
SELECT id, 'several current' AS problem FROM per WHERE cur >= 2
UNION ALL SELECT id, 'no current' FROM per WHERE cur = 0
UNION ALL SELECT id, 'version gap' FROM per WHERE minv <> 1 OR maxv <> n OR nv <> n
UNION ALL SELECT id, 'end not next start' FROM per WHERE broken
UNION ALL SELECT id, 'end before start' FROM per WHERE backwards
UNION ALL SELECT id, 'current not open' FROM per WHERE not_open
"""

OPEN_VALUE_BY_QUARTER_SQL = """
SELECT GEO_NM, OPPTY_CLOSE_FISC_YR_QTR_DSPLY_CD, SLS_OPPTY_FCST_CATG_NM, count(*) AS opportunities,
       CAST(sum(TOV_USD_AM) AS DECIMAL(28,2)) AS tov_usd
FROM oppty_history
WHERE FLAG = 'N' AND SLS_OPPTY_PIPELN_XCLSN_IND IS DISTINCT FROM 'Y'
GROUP BY GEO_NM, OPPTY_CLOSE_FISC_YR_QTR_DSPLY_CD, SLS_OPPTY_FCST_CATG_NM
"""

VALUE_BY_MONTH_START_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
stood AS (
  SELECT m.month_start, h.*,
         row_number() OVER (PARTITION BY m.month_start, {", ".join(S.OPPTY_KEYS)} ORDER BY h.VERSION DESC) AS rn
  FROM months m JOIN oppty_history h
    ON epoch_us(h.INSERTED_TIMESTAMP) <= epoch_us(m.month_start)
   AND (h.UPDATED_TIMESTAMP IS NULL OR epoch_us(h.UPDATED_TIMESTAMP) > epoch_us(m.month_start)))
SELECT month_start, GEO_NM, SLS_OPPTY_FCST_CATG_NM, count(*) AS opportunities,
       CAST(sum(TOV_USD_AM) AS DECIMAL(28,2)) AS tov_usd
FROM stood WHERE rn = 1 AND SLS_OPPTY_PIPELN_XCLSN_IND IS DISTINCT FROM 'Y'
GROUP BY month_start, GEO_NM, SLS_OPPTY_FCST_CATG_NM
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
SELECT a.SLS_OPPTY_STAT_NM AS from_status, b.SLS_OPPTY_STAT_NM AS to_status, count(*) AS transitions
FROM oppty_history a JOIN oppty_history b
  ON {" AND ".join(f"a.{k} = b.{k}" for k in S.OPPTY_KEYS)} AND b.VERSION = a.VERSION + 1
GROUP BY a.SLS_OPPTY_STAT_NM, b.SLS_OPPTY_STAT_NM
"""
