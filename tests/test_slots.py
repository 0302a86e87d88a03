import pytest

from lakeshore.plans import slots
from lakeshore.streaming import slot_alerts
from oracle import assert_same, rows_of

CASES = [
    (slots.directory, slots.DISTRICT_DIRECTORY_SQL),
    (slots.subscription_check, slots.SUBSCRIPTION_CHECK_SQL),
    (slots.sessions_flat, slots.FLAT_SESSIONS_SQL),
    (slots.find_slots, slots.OPEN_SLOTS_SQL),
    (slots.availability_summary, slots.AVAILABILITY_SUMMARY_SQL),
    (slots.lookup_plan, slots.SESSION_LOOKUPS_SQL),
    (slots.alerts, slots.ALERTS_SQL),
    (slots.new_openings, slots.NEW_OPENINGS_SQL),
    (slots.first_alert, slots.FIRST_ALERT_SQL),
    (slots.capacity_by_district_day, slots.LATEST_CAPACITY_SQL),
    (slots.response_quality, slots.RESPONSE_PROBLEMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


def test_alert_stream_equals_batch_alerts(spark, sf001):
    streamed = sorted(rows_of(slot_alerts.alert_stream_result(spark, sf001)), key=repr)
    batch = sorted(rows_of(slots.alerts(spark, sf001)), key=repr)
    assert streamed == batch


def test_distinct_sessions_estimate_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F
    exact = {r[0]: r[1] for r in slots.sessions_flat(spark, sf001).filter(F.col("session_id").isNotNull())
             .groupBy("district_id").agg(F.countDistinct("session_id")).collect()}
    est = {r[0]: r[1] for r in slots.distinct_sessions_approx(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_session_filters_by_age_and_dose(spark):
    from lakeshore.operators import slots as O
    # Made-up sessions: capacity splits and age limits around the two ages.
    rows = [("s1", "A", "x", 1, 18, 5, 5, 0), ("s2", "B", "y", 2, 45, 3, 0, 3),
            ("s3", "C", "z", 3, 18, 0, 1, 1), ("s4", "D", "w", 4, 18, 2, None, 2)]
    cols = ("session_id STRING, name STRING, address STRING, pincode INT, min_age_limit INT, "
            "available_capacity INT, available_capacity_dose1 INT, available_capacity_dose2 INT")
    sessions = spark.createDataFrame(rows, cols)
    ids = lambda df: sorted(r["session_id"] for r in df.collect())
    assert ids(O.eligible_sessions(sessions, 18, 1)) == ["s1"]
    assert ids(O.eligible_sessions(sessions, 45, 2)) == ["s2", "s4"]
    assert ids(O.eligible_sessions(sessions, 18, 2)) == ["s4"]
    details = {r["name"]: r["dose_capacity"] for r in O.slot_details(sessions, 2).collect()}
    assert details == {"A": 0, "B": 3, "C": 1, "D": 2}


def test_json_payload_files_read_with_declared_schema(spark, workdir):
    import os

    from lakeshore.functions import payloads as P
    from lakeshore.sources.landed import read_json_payloads
    # Made-up landed payload files, one per request, one of them truncated.
    with open(os.path.join(workdir, "district_id=1&date=02-01-26.json"), "w") as fh:
        fh.write('{"sessions": [{"session_id": "a", "pincode": 1, "available_capacity": 2}]}\n')
    with open(os.path.join(workdir, "district_id=2&date=02-01-26.json"), "w") as fh:
        fh.write('{"sessions": [{"session_id": "b"\n')
    df = read_json_payloads(spark, workdir, P.SESSIONS_SCHEMA)
    rows = {r["request_key"]: r["sessions"] for r in df.collect()}
    assert rows["district_id=1&date=02-01-26"][0]["available_capacity"] == 2
    assert rows["district_id=1&date=02-01-26"][0]["available_capacity_dose1"] is None
    assert rows["district_id=2&date=02-01-26"] is None


def test_openings_within_and_across_hours(spark, workdir):
    import datetime as dt
    import json
    import os

    from pyspark.sql import functions as F
    # Made-up landed responses: one state, one district, and polls of one
    # district and date, several inside the same hour.
    def sessions(*caps):
        return json.dumps({"sessions": [
            {"session_id": f"s{i}", "name": f"n{i}", "address": "a", "pincode": 1, "min_age_limit": 18,
             "available_capacity": c, "available_capacity_dose1": c, "available_capacity_dose2": 0}
            for i, c in enumerate(caps)]})
    t0 = dt.datetime(2026, 1, 1, 10, 0, 0)
    polls = [(0, 5), (10, 0), (20, 3), (50, 2), (70, 0), (75, 1), (190, 0), (200, 4)]
    rows = [(1, "states", "all", t0 - dt.timedelta(days=1), 200,
             json.dumps({"states": [{"state_id": 1, "state_name": "S"}]})),
            (2, "districts", "1", t0 - dt.timedelta(days=1), 200,
             json.dumps({"districts": [{"district_id": 7, "district_name": "D"}]}))]
    for i, (minute, cap) in enumerate(polls):
        rows.append((10 + i, "sessions", "district_id=7&date=02-01-26", t0 + dt.timedelta(minutes=minute), 200,
                     sessions(cap, 0)))
    spark.createDataFrame(rows, "response_id BIGINT, api STRING, request_key STRING, fetched_at TIMESTAMP, "
                                "http_status INT, body STRING").write.parquet(os.path.join(workdir, "api_responses.parquet"))
    spark.createDataFrame([(1, "S", "D", 18, 1, dt.date(2026, 1, 1)), (2, "S", "D", 45, 2, dt.date(2026, 1, 1))],
                          "subscription_id BIGINT, state_name STRING, district_name STRING, age INT, dose INT, as_of DATE") \
        .write.parquet(os.path.join(workdir, "slot_subscriptions.parquet"))
    got = sorted((r["subscription_id"], r["response_id"]) for r in slots.new_openings(spark, workdir).collect())
    # Subscription 1 (dose 1) sees the capacities above; subscription 2 (dose 2) never matches.
    want, prev = [], 0
    for i, (_, cap) in enumerate(polls):
        if cap > 0 and prev == 0:
            want.append((1, 10 + i))
        prev = cap
    assert got == want
    first = {r["subscription_id"]: r for r in slots.first_alert(spark, workdir).collect()}
    assert first[1]["polls"] == len(polls) and first[1]["response_id"] == 10
    assert first[2]["polls"] == len(polls) and first[2]["response_id"] is None


def test_alert_stream_reads_a_table_of_several_files(spark, workdir):
    import datetime as dt
    import os
    # Made-up landed responses, one per file: a state, a district and three polls of it, one without free capacity.
    poll = ('{"sessions": [{"session_id": "s", "min_age_limit": 18, "available_capacity": %d, '
            '"available_capacity_dose1": %d, "available_capacity_dose2": 0}]}')
    bodies = [("states", "all", '{"states": [{"state_id": 1, "state_name": "S"}]}'),
              ("districts", "1", '{"districts": [{"district_id": 7, "district_name": "D"}]}')]
    bodies += [("sessions", "district_id=7&date=02-01-26", poll % (free, free)) for free in (4, 0, 3)]
    for i, (api, key, body) in enumerate(bodies):
        spark.createDataFrame([(i, api, key, dt.datetime(2026, 1, 1, 10, i), 200, body)], slot_alerts.RESPONSES_DDL) \
            .coalesce(1).write.mode("append").parquet(os.path.join(workdir, "api_responses.parquet"))
    spark.createDataFrame([(1, "S", "D", 18, 1, dt.date(2026, 1, 1))],
                          "subscription_id BIGINT, state_name STRING, district_name STRING, age INT, dose INT, as_of DATE") \
        .write.parquet(os.path.join(workdir, "slot_subscriptions.parquet"))
    alerts = slot_alerts.alert_stream_result(spark, workdir).collect()
    assert sorted((r["response_id"], r["subscription_id"], r["dose_capacity"]) for r in alerts) == [(2, 1, 4), (4, 1, 3)]
