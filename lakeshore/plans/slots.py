"""Vaccination slot jobs and reports from landed API responses.

Functions take a session and the folder holding ``api_responses`` and
``slot_subscriptions`` and return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import payloads as P
from lakeshore.operators import slots as O
from lakeshore.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def _directories(spark: SparkSession, tables_dir: str):
    responses = _responses(spark, tables_dir)
    states = O.flatten_states(P.current_responses(responses, "states"))
    districts = O.flatten_districts(P.current_responses(responses, "districts"))
    return states, districts


def directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per district of the current district lists, with its state's name."""
    states, districts = _directories(spark, tables_dir)
    return O.district_directory(states, districts)


def checked_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscription with its resolved district, reason and acceptance."""
    states, districts = _directories(spark, tables_dir)
    subs = read_table(spark, tables_dir, "slot_subscriptions")
    return O.validate_subscriptions(subs, states, districts)


def subscription_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected subscriptions, with the first failing check."""
    return checked_subscriptions(spark, tables_dir).select(
        "subscription_id", "district_id", "accepted", "reason")


def accepted_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_subscriptions(spark, tables_dir).filter(F.col("accepted"))


def _usable_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.usable_responses(_responses(spark, tables_dir), "sessions")


def sessions_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session of every usable poll, with district, date and capacities."""
    return O.flatten_sessions(_usable_sessions(spark, tables_dir))


def polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.poll_index(_usable_sessions(spark, tables_dir))


def _sessions_before_their_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each district and day, from its latest poll before the day began."""
    chosen = O.latest_poll_before_day(polls(spark, tables_dir)).select("response_id")
    return sessions_flat(spark, tables_dir).join(chosen, "response_id", "left_semi")


def find_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open sessions for every accepted subscription on the day after it was
    made, from the latest poll of that day fetched before the day began."""
    found = O.match_sessions(accepted_subscriptions(spark, tables_dir), _sessions_before_their_day(spark, tables_dir))
    return found.select("subscription_id", "response_id", "session_pos", "name", "address", "pincode", "dose_capacity")


def availability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted subscription: matching sessions and whether any is open."""
    return O.availability_summary(accepted_subscriptions(spark, tables_dir), _sessions_before_their_day(spark, tables_dir))


def lookup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session lookups that accepted subscriptions need, with their answers so far."""
    return O.lookup_plan(accepted_subscriptions(spark, tables_dir), _responses(spark, tables_dir))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poll of a subscription's district and date, checked against it:
    one alert per open matching session (batch form of the alert stream)."""
    accepted = accepted_subscriptions(spark, tables_dir)
    matches = O.match_sessions(accepted, sessions_flat(spark, tables_dir))
    return matches.select("response_id", "subscription_id", "session_pos", "fetched_at",
                          "session_id", "dose_capacity")


def _profile_matches(spark: SparkSession, tables_dir: str):
    accepted = accepted_subscriptions(spark, tables_dir)
    prof = O.profiles(accepted)
    per_poll = O.profile_poll_matches(polls(spark, tables_dir), sessions_flat(spark, tables_dir), prof)
    return accepted, per_poll


def _join_profiles(accepted: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    subs = accepted.select("subscription_id", "district_id", "age", "dose",
                           O.target_session_date(F.col("as_of")).alias("session_date"))
    return subs.join(facts, ["district_id", "session_date", "age", "dose"], how)


def new_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls where a subscription's district and date go from no matching
    session to at least one (the first poll follows none).

    Openings are found once per (district, date, age, dose) profile and then
    joined to its subscriptions. The previous poll is found without
    sending a profile's whole poll sequence to one task: polls are grouped
    by profile and hour, a lag runs within each hour, and the first poll of
    an hour takes the last poll of the profile's previous polled hour from a
    small per-hour aggregate.
    """
    accepted, per_poll = _profile_matches(spark, tables_dir)
    profile = ["district_id", "session_date", "age", "dose"]
    order = F.struct("fetched_at", "response_id")
    hourly = per_poll.withColumn("_hour", F.date_trunc("hour", F.col("fetched_at")))
    in_hour = Window.partitionBy(*profile, "_hour").orderBy("fetched_at", "response_id")
    local = hourly.withColumn("_prev", F.lag("matching_sessions").over(in_hour))
    last_in_hour = (hourly.groupBy(*profile, "_hour")
                    .agg(F.max_by("matching_sessions", order).alias("_last")))
    by_hour = Window.partitionBy(*profile).orderBy("_hour")
    carried = last_in_hour.select(*profile, "_hour", F.lag("_last").over(by_hour).alias("_carried"))
    openings = (local.join(carried, [*profile, "_hour"], "inner")
                .withColumn("_prev", F.coalesce("_prev", "_carried", F.lit(0)))
                .filter((F.col("matching_sessions") > 0) & (F.col("_prev") == 0)))
    return _join_profiles(accepted, openings, "inner").select(
        "subscription_id", "response_id", "fetched_at",
        F.col("matching_sessions").cast("bigint").alias("matching_sessions"))


def first_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted subscription: polls of its district and date, and the
    first poll with a matching session (earliest, lowest id on ties)."""
    accepted, per_poll = _profile_matches(spark, tables_dir)
    facts = (per_poll.groupBy("district_id", "session_date", "age", "dose")
             .agg(F.count(F.lit(1)).alias("polls"),
                  F.min_by(F.struct("fetched_at", "response_id"),
                           F.when(F.col("matching_sessions") > 0,
                                  F.struct("fetched_at", "response_id"))).alias("_first")))
    return _join_profiles(accepted, facts, "left").select(
        "subscription_id", F.coalesce(F.col("polls"), F.lit(0)).alias("polls"),
        F.col("_first.fetched_at").alias("first_alert_at"),
        F.col("_first.response_id").alias("response_id"))


def capacity_by_district_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity of the latest usable poll per district and session date."""
    all_polls = polls(spark, tables_dir)
    latest = (all_polls.groupBy("district_id", "session_date")
              .agg(F.max_by(F.struct("response_id", "fetched_at"),
                            F.struct("fetched_at", "response_id")).alias("_p"))
              .select("district_id", "session_date", "_p.response_id", "_p.fetched_at"))
    # Only the latest polls' bodies are parsed.
    chosen = _usable_sessions(spark, tables_dir).join(latest.select("response_id"), "response_id", "left_semi")
    sessions = O.flatten_sessions(chosen).select(
        "response_id", "available_capacity", "available_capacity_dose1", "available_capacity_dose2")
    sums = sessions.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("available_capacity").alias("capacity"),
        F.sum("available_capacity_dose1").alias("dose1"),
        F.sum("available_capacity_dose2").alias("dose2"))
    return latest.join(sums, "response_id", "left").select(
        "district_id", "session_date", "fetched_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("sessions", "capacity", "dose1", "dose2")])


def response_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that cannot be used, by api, status and problem."""
    responses = P.with_usable(_responses(spark, tables_dir))
    movie = F.from_json(F.col("body"), "Response STRING")
    problem = (F.when(F.col("http_status") != 200, "status")
               .when(~F.col("usable"), "unparsable")
               .when((F.col("api") == "movie") & (movie["Response"] == "False"), "not found"))
    return (responses.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .groupBy("api", "http_status", "problem").agg(F.count(F.lit(1)).alias("responses")))


def distinct_sessions_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions seen per district (HyperLogLog++)."""
    flat = sessions_flat(spark, tables_dir).filter(F.col("session_id").isNotNull())
    return flat.groupBy("district_id").agg(
        F.approx_count_distinct("session_id", rsd).alias("distinct_sessions"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name)
# ---------------------------------------------------------------------------

USABLE_RESPONSES_CTE = """
usable AS (
  SELECT * FROM api_responses
  WHERE http_status = 200
    AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN coalesce(list_contains(json_keys(body),
                  CASE api WHEN 'states' THEN 'states' WHEN 'districts' THEN 'districts'
                           WHEN 'sessions' THEN 'sessions' WHEN 'similar' THEN 'Similar'
                           WHEN 'movie' THEN 'Response' END), false)
             ELSE false END),
current_responses AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY api, request_key
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM usable) WHERE rn = 1)"""

DIRECTORY_CTE = USABLE_RESPONSES_CTE + """,
states AS (
  SELECT e.state_id, e.state_name, pos AS state_pos FROM (
    SELECT unnest(s) AS e, generate_subscripts(s, 1) - 1 AS pos FROM (
      SELECT from_json(body -> 'states', '[{"state_id":"INTEGER","state_name":"VARCHAR"}]') AS s
      FROM current_responses WHERE api = 'states'))),
districts AS (
  SELECT TRY_CAST(request_key AS INTEGER) AS state_id, e.district_id, e.district_name,
         CAST(pos AS INTEGER) AS district_pos FROM (
    SELECT request_key, unnest(d) AS e, generate_subscripts(d, 1) - 1 AS pos FROM (
      SELECT request_key,
             from_json(body -> 'districts', '[{"district_id":"INTEGER","district_name":"VARCHAR"}]') AS d
      FROM current_responses WHERE api = 'districts')))"""

CHECKED_SUBSCRIPTIONS_CTE = DIRECTORY_CTE + """,
state_ids AS (
  SELECT state_name, arg_min(state_id, state_pos) AS sid
  FROM states WHERE state_name IS NOT NULL GROUP BY state_name),
district_ids AS (
  SELECT state_id, district_name, arg_min(district_id, district_pos) AS did
  FROM districts WHERE district_name IS NOT NULL GROUP BY state_id, district_name),
checked AS (
  SELECT s.*, di.did AS resolved_district,
         CASE WHEN st.sid IS NULL THEN 'unknown state'
              WHEN di.did IS NULL THEN 'unknown district'
              WHEN s.age IS NULL OR s.age NOT IN (18, 45) THEN 'bad age'
              WHEN s.dose IS NULL OR s.dose NOT IN (1, 2) THEN 'bad dose' END AS reason
  FROM slot_subscriptions s
  LEFT JOIN state_ids st ON s.state_name = st.state_name
  LEFT JOIN district_ids di ON di.state_id = st.sid AND di.district_name = s.district_name),
accepted AS (
  SELECT subscription_id, resolved_district AS district_id, age, dose, as_of,
         as_of + 1 AS session_date
  FROM checked WHERE reason IS NULL)"""

_KEY_PATTERN = r"^district_id=(\d+)&date=(\d{2})-(\d{2})-(\d{2})$"

SESSIONS_CTE = f""",
polls AS (
  SELECT response_id, fetched_at, body,
         TRY_CAST(regexp_extract(request_key, '{_KEY_PATTERN}', 1) AS INTEGER) AS district_id,
         TRY_CAST('20' || regexp_extract(request_key, '{_KEY_PATTERN}', 4) || '-' ||
                  regexp_extract(request_key, '{_KEY_PATTERN}', 3) || '-' ||
                  regexp_extract(request_key, '{_KEY_PATTERN}', 2) AS DATE) AS session_date
  FROM usable WHERE api = 'sessions'),
sessions AS (
  SELECT response_id, fetched_at, district_id, session_date, CAST(pos AS INTEGER) AS session_pos,
         e.session_id, e.name, e.address, e.pincode, e.min_age_limit, e.available_capacity,
         e.available_capacity_dose1, e.available_capacity_dose2 FROM (
    SELECT response_id, fetched_at, district_id, session_date, unnest(s) AS e,
           generate_subscripts(s, 1) - 1 AS pos FROM (
      SELECT *, from_json(body -> 'sessions', '[{{"session_id":"VARCHAR","name":"VARCHAR",
        "address":"VARCHAR","pincode":"INTEGER","date":"VARCHAR","min_age_limit":"INTEGER",
        "vaccine":"VARCHAR","available_capacity":"INTEGER","available_capacity_dose1":"INTEGER",
        "available_capacity_dose2":"INTEGER"}}]') AS s FROM polls)))"""

_DOSE_CAPACITY = ("CASE a.dose WHEN 1 THEN s.available_capacity_dose1 "
                  "WHEN 2 THEN s.available_capacity_dose2 END")
_ELIGIBLE = (f"coalesce(s.available_capacity > 0 AND s.min_age_limit <= a.age "
             f"AND {_DOSE_CAPACITY} > 0, false)")

DISTRICT_DIRECTORY_SQL = "WITH " + DIRECTORY_CTE + """
SELECT d.state_id, n.state_name, d.district_id, d.district_name, d.district_pos
FROM districts d LEFT JOIN (SELECT state_id, arg_min(state_name, state_pos) AS state_name
                            FROM states GROUP BY state_id) n USING (state_id)
"""

SUBSCRIPTION_CHECK_SQL = "WITH " + CHECKED_SUBSCRIPTIONS_CTE + """
SELECT subscription_id, resolved_district AS district_id, reason IS NULL AS accepted, reason
FROM checked
"""

FLAT_SESSIONS_SQL = "WITH " + USABLE_RESPONSES_CTE + SESSIONS_CTE + """
SELECT * FROM sessions
"""

OPEN_SLOTS_SQL = "WITH " + CHECKED_SUBSCRIPTIONS_CTE + SESSIONS_CTE + f""",
chosen AS (
  SELECT * FROM (
    SELECT response_id, district_id, session_date,
           row_number() OVER (PARTITION BY district_id, session_date
                              ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM polls
    WHERE epoch_us(fetched_at) < (session_date - DATE '1970-01-01') * CAST(86400000000 AS BIGINT))
  WHERE rn = 1)
SELECT a.subscription_id, s.response_id, s.session_pos, s.name, s.address, s.pincode,
       {_DOSE_CAPACITY} AS dose_capacity
FROM accepted a
JOIN chosen c ON c.district_id = a.district_id AND c.session_date = a.session_date
JOIN sessions s ON s.response_id = c.response_id
WHERE {_ELIGIBLE}
"""

AVAILABILITY_SUMMARY_SQL = "WITH " + CHECKED_SUBSCRIPTIONS_CTE + SESSIONS_CTE + f""",
chosen AS (
  SELECT * FROM (
    SELECT response_id, district_id, session_date,
           row_number() OVER (PARTITION BY district_id, session_date
                              ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM polls
    WHERE epoch_us(fetched_at) < (session_date - DATE '1970-01-01') * CAST(86400000000 AS BIGINT))
  WHERE rn = 1),
found AS (
  SELECT a.subscription_id
  FROM accepted a
  JOIN chosen c ON c.district_id = a.district_id AND c.session_date = a.session_date
  JOIN sessions s ON s.response_id = c.response_id
  WHERE {_ELIGIBLE})
SELECT a.subscription_id, a.session_date AS target_date, count(f.subscription_id) AS matching_sessions,
       count(f.subscription_id) > 0 AS available
FROM accepted a LEFT JOIN found f USING (subscription_id)
GROUP BY a.subscription_id, a.session_date
"""

SESSION_LOOKUPS_SQL = "WITH " + CHECKED_SUBSCRIPTIONS_CTE + """,
needed AS (
  SELECT district_id, session_date, count(*) AS subscriptions,
         'district_id=' || district_id || '&date=' || strftime(session_date, '%d-%m-%y') AS request_key
  FROM accepted GROUP BY district_id, session_date)
SELECT n.district_id, n.session_date, n.request_key, n.subscriptions, count(u.response_id) AS usable_polls,
       max(u.fetched_at) AS last_polled_at
FROM needed n LEFT JOIN usable u ON u.api = 'sessions' AND u.request_key = n.request_key
GROUP BY ALL
"""

ALERTS_SQL = "WITH " + CHECKED_SUBSCRIPTIONS_CTE + SESSIONS_CTE + f"""
SELECT s.response_id, a.subscription_id, s.session_pos, s.fetched_at, s.session_id,
       {_DOSE_CAPACITY} AS dose_capacity
FROM accepted a
JOIN sessions s ON s.district_id = a.district_id AND s.session_date = a.session_date
WHERE {_ELIGIBLE}
"""

_PER_SUBSCRIPTION_POLL_CTE = f""",
matches AS (
  SELECT a.subscription_id, s.response_id, count(*) AS m
  FROM accepted a JOIN sessions s ON s.district_id = a.district_id AND s.session_date = a.session_date
  WHERE {_ELIGIBLE} GROUP BY a.subscription_id, s.response_id),
per_poll AS (
  SELECT a.subscription_id, p.response_id, p.fetched_at, coalesce(m.m, 0) AS m
  FROM accepted a
  JOIN polls p ON p.district_id = a.district_id AND p.session_date = a.session_date
  LEFT JOIN matches m ON m.subscription_id = a.subscription_id AND m.response_id = p.response_id)"""

NEW_OPENINGS_SQL = "WITH " + CHECKED_SUBSCRIPTIONS_CTE + SESSIONS_CTE + _PER_SUBSCRIPTION_POLL_CTE + """
SELECT subscription_id, response_id, fetched_at, m AS matching_sessions FROM (
  SELECT *, lag(m, 1, 0) OVER (PARTITION BY subscription_id ORDER BY fetched_at, response_id) AS prev
  FROM per_poll) WHERE m > 0 AND prev = 0
"""

FIRST_ALERT_SQL = "WITH " + CHECKED_SUBSCRIPTIONS_CTE + SESSIONS_CTE + _PER_SUBSCRIPTION_POLL_CTE + """,
firsts AS (
  SELECT * FROM (
    SELECT subscription_id, fetched_at, response_id,
           row_number() OVER (PARTITION BY subscription_id ORDER BY fetched_at, response_id) AS rn
    FROM per_poll WHERE m > 0) WHERE rn = 1)
SELECT a.subscription_id,
       (SELECT count(*) FROM per_poll p WHERE p.subscription_id = a.subscription_id) AS polls,
       f.fetched_at AS first_alert_at, f.response_id
FROM accepted a LEFT JOIN firsts f USING (subscription_id)
"""

LATEST_CAPACITY_SQL = "WITH " + USABLE_RESPONSES_CTE + SESSIONS_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT response_id, fetched_at, district_id, session_date,
           row_number() OVER (PARTITION BY district_id, session_date
                              ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM polls) WHERE rn = 1)
SELECT l.district_id, l.session_date, l.fetched_at, count(s.response_id) AS sessions,
       CAST(coalesce(sum(s.available_capacity), 0) AS BIGINT) AS capacity,
       CAST(coalesce(sum(s.available_capacity_dose1), 0) AS BIGINT) AS dose1,
       CAST(coalesce(sum(s.available_capacity_dose2), 0) AS BIGINT) AS dose2
FROM latest l LEFT JOIN sessions s USING (response_id)
GROUP BY l.district_id, l.session_date, l.fetched_at
"""

RESPONSE_PROBLEMS_SQL = """
WITH flagged AS (
  SELECT api, http_status, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN coalesce(list_contains(json_keys(body),
                   CASE api WHEN 'states' THEN 'states' WHEN 'districts' THEN 'districts'
                            WHEN 'sessions' THEN 'sessions' WHEN 'similar' THEN 'Similar'
                            WHEN 'movie' THEN 'Response' END), false)
              ELSE false END AS parsed
  FROM api_responses)
SELECT api, http_status, problem, count(*) AS responses FROM (
  SELECT api, http_status,
         CASE WHEN http_status <> 200 THEN 'status'
              WHEN NOT parsed THEN 'unparsable'
              WHEN api = 'movie' AND json_extract_string(body, '$.Response') = 'False' THEN 'not found'
         END AS problem
  FROM flagged) WHERE problem IS NOT NULL
GROUP BY api, http_status, problem
"""
