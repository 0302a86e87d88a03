import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import scd2 as S
from lakeshore.plans import scd2
from oracle import assert_same, rows_of

CASES = [
    (scd2.snapshot_history, scd2.OPPTY_HISTORY_BY_HASH_SQL),
    (scd2.snapshot_value_compare, scd2.OPPTY_HISTORY_BY_VALUES_SQL),
    (scd2.source_rejects, scd2.OPPTY_EXTRACT_REJECTS_SQL),
    (scd2.change_summary, scd2.OPPTY_RUN_ACTION_COUNTS_SQL),
    (scd2.merge_history, scd2.MEMBER_FIRST_EXTRACT_MERGE_SQL),
    (scd2.member_merge_rejects, scd2.MEMBER_EXTRACT_REJECTS_SQL),
    (scd2.member_hash_audit, scd2.MEMBER_STALE_HASHES_SQL),
    (scd2.oppty_hash_audit, scd2.OPPTY_STALE_HASHES_SQL),
    (scd2.member_history_audit, scd2.MEMBER_HISTORY_PROBLEMS_SQL),
    (scd2.oppty_open_value_by_quarter, scd2.OPEN_VALUE_BY_QUARTER_SQL),
    (scd2.oppty_status_transitions, scd2.STATUS_TRANSITION_COUNTS_SQL),
    (scd2.oppty_value_trend, scd2.VALUE_BY_MONTH_START_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


def _iterative_replay(spark, tables):
    """Applies each extract with the single-extract merge, one after another."""
    feed = spark.read.parquet(f"{tables}/member_feed.parquet")
    history = spark.read.parquet(f"{tables}/member_history.parquet")
    for (day,) in sorted(feed.select("extract_date").distinct().collect()):
        result, _ = S.merge_extract(feed.filter(F.col("extract_date") == day), history)
        # Small test tables: materialise each step so the plans stay shallow.
        history = spark.createDataFrame(S.history_only(result, S.MEMBER_SPEC).collect(), history.schema)
    return history


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_one_pass_replay_equals_extract_by_extract(spark, request, which):
    tables = request.getfixturevalue(which)
    want = sorted(rows_of(_iterative_replay(spark, tables)), key=repr)
    got = sorted(rows_of(scd2.merge_replay(spark, tables)), key=repr)
    assert got == want


def test_replay_invariants(spark, sf001):
    h = scd2.merge_replay(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/member_history.parquet")
    # History rows never change: every stored non-current row is still there.
    old_hist = stored.filter(F.col("flag") != "N")
    assert old_hist.exceptAll(h).count() == 0
    # Inserted versions continue each member's numbering without repeats.
    assert h.groupBy("id", "version").count().filter("count > 1").count() == \
        stored.groupBy("id", "version").count().filter("count > 1").count()


def test_repeated_source_is_a_no_op(spark, sf0001):
    snap = spark.read.parquet(f"{sf0001}/oppty_snapshot.parquet")
    hist = spark.read.parquet(f"{sf0001}/oppty_history.parquet")
    run_ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    once, _ = S.snapshot_history(snap, hist, run_ts)
    once = spark.createDataFrame(S.history_only(once, S.OPPTY_SPEC).collect(), hist.schema)
    twice, _ = S.snapshot_history(snap, once, run_ts)
    assert sorted(rows_of(S.history_only(twice, S.OPPTY_SPEC)), key=repr) == sorted(rows_of(once), key=repr)


def test_snapshot_job_stages_then_replaces_target(spark, sf0001, workdir):
    target = f"{workdir}/target"
    spark.read.parquet(f"{sf0001}/oppty_history.parquet").write.parquet(target)
    snap = spark.read.parquet(f"{sf0001}/oppty_snapshot.parquet")
    history, ignored = scd2.run_snapshot_job(spark, snap, target, f"{workdir}/staged", scd2.SNAPSHOT_RUN_TS)
    want = rows_of(scd2.snapshot_history(spark, sf0001))
    assert sorted(rows_of(history), key=repr) == sorted(want, key=repr)
    assert ignored.count() == scd2.source_rejects(spark, sf0001).count()


def test_jdbc_publish_round_trips_through_derby(spark, sf0001):
    got = sorted(rows_of(scd2.jdbc_publish(spark, sf0001)), key=repr)
    want = sorted(rows_of(scd2.snapshot_history(spark, sf0001)), key=repr)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_step_by_step_run_equals_planned_run(spark, request, which):
    tables = request.getfixturevalue(which)
    snap = spark.read.parquet(f"{tables}/oppty_snapshot.parquet")
    hist = spark.read.parquet(f"{tables}/oppty_history.parquet")
    payload = tuple(c for c in snap.columns if c not in S.OPPTY_KEYS)
    usable, _ = S.split_source(snap, S.OPPTY_KEYS, payload)
    start = F.timestamp_micros(F.lit(int(scd2.SNAPSHOT_RUN_TS.timestamp() * 1_000_000)))
    composed = S.scd2_composed(usable, hist, S.OPPTY_SPEC, start)
    planned = S.history_only(S.apply_changes(usable, hist, S.OPPTY_SPEC, start), S.OPPTY_SPEC)
    assert sorted(rows_of(composed), key=repr) == sorted(rows_of(planned), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staged_merge_equals_planned_merge(spark, request, which):
    tables = request.getfixturevalue(which)
    feed = spark.read.parquet(f"{tables}/member_feed.parquet")
    hist = spark.read.parquet(f"{tables}/member_history.parquet")
    for (day,) in sorted(feed.select("extract_date").distinct().collect())[:3]:
        extract = feed.filter(F.col("extract_date") == day)
        merged, _ = S.scd2_merge(extract, hist)
        planned, _ = S.merge_extract(extract, hist)
        assert sorted(rows_of(merged), key=repr) == sorted(rows_of(S.history_only(planned, S.MEMBER_SPEC)), key=repr)


def test_merge_job_merges_a_lake_copy_and_publishes(spark, sf0001, workdir):
    feed = spark.read.parquet(f"{sf0001}/member_feed.parquet")
    target = spark.read.parquet(f"{sf0001}/member_history.parquet")
    first = sorted(r[0] for r in feed.select("extract_date").distinct().collect())[0]
    published, ignored = scd2.run_merge_job(spark, feed.filter(F.col("extract_date") == first), target,
                                            f"{workdir}/lake", f"{workdir}/published")
    assert sorted(rows_of(published), key=repr) == sorted(rows_of(scd2.merge_history(spark, sf0001)), key=repr)
    assert spark.read.parquet(f"{workdir}/lake").count() == target.count()
    assert ignored.count() == S.split_source(
        feed.filter(F.col("extract_date") == first).select("id", "job", "address", "start_date"),
        ("id",), ("job", "address", "start_date"))[1].count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_as_of_reads_the_highest_covering_version(spark, request, which):
    tables = request.getfixturevalue(which)
    day = scd2.AS_OF_DATE
    best = {}
    for r in scd2.merge_replay(spark, tables).collect():
        if r["start_date"] <= day < r["end_date"]:
            if r["id"] not in best or r["version"] > best[r["id"]][2]:
                best[r["id"]] = (r["job"], r["address"], r["version"])
    got = {r["id"]: (r["job"], r["address"], r["version"]) for r in scd2.member_as_of(spark, tables).collect()}
    assert got == best


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_catch_up_equals_one_planned_run_per_extract(spark, request, which, workdir):
    tables = request.getfixturevalue(which)
    history = spark.read.parquet(f"{tables}/oppty_history.parquet")
    later = spark.read.parquet(f"{tables}/oppty_later_extracts.parquet")
    days = sorted(r[0] for r in later.select("extract_date").distinct().collect())
    runs = [(scd2.SNAPSHOT_RUN_TS, spark.read.parquet(f"{tables}/oppty_snapshot.parquet"))]
    runs += [(dt.datetime.combine(day, dt.time(), dt.timezone.utc), later.where(F.col("extract_date") == day).drop("extract_date")) for day in days]
    for i, (run_ts, extract) in enumerate([*runs, runs[-1]]):   # the last one twice: it changes nothing more
        result, _ = S.snapshot_history(extract, history, run_ts)
        S.history_only(result, S.OPPTY_SPEC).write.parquet(f"{workdir}/{i}")
        history = spark.read.parquet(f"{workdir}/{i}")
    assert Counter(rows_of(scd2.snapshot_replay(spark, tables))) == Counter(rows_of(history))
