"""Vaccination slot matching: subscriptions against landed session polls.

A subscription names a state, a district, an age and a dose and asks for
open sessions on the day after it was made. States and districts come from
landed directory responses; sessions from landed polls of
``district_id=<id>&date=<dd-MM-yy>``.

Matching depends on a subscription only through (district, date, age,
dose). Per-poll facts (match counts, openings, first alerts) are therefore
computed once per such *profile* (at most four per district and date) and
joined back to the subscriptions, instead of pairing every subscription
with every poll of a busy district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions import payloads as P

VALID_AGES = (18, 45)
VALID_DOSES = (1, 2)


def flatten_states(current: DataFrame) -> DataFrame:
    """``states[]`` of the current states response -> (state_id, state_name, state_pos)."""
    parsed = P.parse_body(current, P.STATES_SCHEMA)
    return parsed.select(F.posexplode("payload.states").alias("state_pos", "s")).select(
        "s.state_id", "s.state_name", "state_pos")


def flatten_districts(current: DataFrame) -> DataFrame:
    """``districts[]`` of each current districts response, one row per element
    with its 0-based position; the request key is the state id."""
    parsed = P.parse_body(current, P.DISTRICTS_SCHEMA)
    return parsed.select(
        F.col("request_key").try_cast("int").alias("state_id"),
        F.posexplode("payload.districts").alias("district_pos", "d")).select(
        "state_id", "d.district_id", "d.district_name", "district_pos")


def district_directory(states: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts with their state's name (NULL when the id is not listed)."""
    names = states.groupBy("state_id").agg(F.min_by("state_name", "state_pos").alias("state_name"))
    return districts.join(names, "state_id", "left").select(
        "state_id", "state_name", "district_id", "district_name", "district_pos")


def session_key_parts(request_key: Column):
    """``district_id=<id>&date=<dd-MM-yy>`` -> (district_id, session_date)."""
    m = r"^district_id=(\d+)&date=(\d{2})-(\d{2})-(\d{2})$"
    district = F.regexp_extract(request_key, m, 1).try_cast("int")
    text = F.concat_ws("-", F.regexp_extract(request_key, m, 2), F.regexp_extract(request_key, m, 3),
                       F.concat(F.lit("20"), F.regexp_extract(request_key, m, 4)))
    return district, F.try_to_date(text, "dd-MM-yyyy")


def poll_index(usable_sessions: DataFrame) -> DataFrame:
    """One row per usable sessions poll: response, time, district and date."""
    district, day = session_key_parts(F.col("request_key"))
    return usable_sessions.select("response_id", "fetched_at", district.alias("district_id"),
                                  day.alias("session_date"))


def flatten_sessions(usable_sessions: DataFrame) -> DataFrame:
    """Every element of every usable poll's ``sessions[]``, with its position."""
    district, day = session_key_parts(F.col("request_key"))
    parsed = P.parse_body(usable_sessions, P.SESSIONS_SCHEMA)
    return parsed.select(
        "response_id", "fetched_at", district.alias("district_id"), day.alias("session_date"),
        F.posexplode("payload.sessions").alias("session_pos", "s")).select(
        "response_id", "fetched_at", "district_id", "session_date", "session_pos",
        "s.session_id", "s.name", "s.address", "s.pincode", "s.min_age_limit",
        "s.available_capacity", "s.available_capacity_dose1", "s.available_capacity_dose2")


def resolve_district(subs: DataFrame, states: DataFrame, districts: DataFrame) -> DataFrame:
    """State name -> id, then district name -> id within that state; exact and
    case-sensitive, the first listed state and the lowest district position
    winning among repeats. Adds ``state_id`` and ``district_id`` (NULL when a
    name does not resolve)."""
    state_ids = (states.filter(F.col("state_name").isNotNull()).groupBy("state_name")
                 .agg(F.min_by("state_id", "state_pos").alias("_state_id")))
    names = (districts.filter(F.col("district_name").isNotNull())
             .groupBy(F.col("state_id").alias("_d_state"), F.col("district_name").alias("_d_name"))
             .agg(F.min_by("district_id", "district_pos").alias("_district_id")))
    return (subs.join(state_ids, "state_name", "left")
            .join(names,
                  (F.col("_state_id") == F.col("_d_state")) &
                  (F.col("district_name") == F.col("_d_name")), "left")
            .drop("_d_state", "_d_name")
            .withColumnRenamed("_state_id", "state_id")
            .withColumnRenamed("_district_id", "district_id"))


def validate_subscriptions(subs: DataFrame, states: DataFrame, districts: DataFrame) -> DataFrame:
    """Resolves state and district names exactly and checks age and dose.

    ``states`` is the flattened state list (with ``state_pos``),
    ``districts`` the flattened district lists (with ``district_pos``). A
    repeated state name resolves to the first listed state; a repeated
    district name within a state to its lowest position. Adds
    ``district_id`` (NULL unless both names resolve), ``reason`` (the first
    failing check, NULL when accepted) and ``accepted``.
    """
    resolved = resolve_district(subs, states, districts)
    reason = (F.when(F.col("state_id").isNull(), "unknown state")
              .when(F.col("district_id").isNull(), "unknown district")
              .when(~F.coalesce(F.col("age").isin(*VALID_AGES), F.lit(False)), "bad age")
              .when(~F.coalesce(F.col("dose").isin(*VALID_DOSES), F.lit(False)), "bad dose"))
    return (resolved.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("state_id"))


def target_session_date(as_of: Column) -> Column:
    """The day after ``as_of``."""
    return F.date_add(as_of, 1)


def session_lookup_key(district_id: Column, day: Column) -> Column:
    """The request key that asks for a district's sessions on ``day``."""
    return F.concat(F.lit("district_id="), district_id.cast("string"), F.lit("&date="), F.date_format(day, "dd-MM-yy"))


def lookup_plan(accepted: DataFrame, responses: DataFrame) -> DataFrame:
    """The session lookups that ``accepted`` subscriptions need, each once, with
    the number of subscriptions that share it and how it was answered so far.

    Only answers to these lookups are checked for a usable body.
    """
    needed = (accepted.groupBy("district_id", target_session_date(F.col("as_of")).alias("session_date"))
              .agg(F.count("*").alias("subscriptions"))
              .withColumn("request_key", session_lookup_key(F.col("district_id"), F.col("session_date"))))
    asked = responses.where("api = 'sessions'").join(needed.select("request_key"), "request_key", "left_semi")
    answered = P.usable_responses(asked).groupBy("request_key").agg(
        F.count("*").alias("usable_polls"), F.max("fetched_at").alias("last_polled_at"))
    return needed.join(answered, "request_key", "left").select(
        "district_id", "session_date", "request_key", "subscriptions",
        F.coalesce("usable_polls", F.lit(0)).alias("usable_polls"), "last_polled_at")


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of ``day``, independent of the session zone."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))


def dose_capacity(dose: Column) -> Column:
    return (F.when(dose == 1, F.col("available_capacity_dose1"))
            .when(dose == 2, F.col("available_capacity_dose2")))


def eligible(age: Column, dose: Column) -> Column:
    """Open for this age and dose; a NULL anywhere fails."""
    return F.coalesce((F.col("available_capacity") > 0) & (F.col("min_age_limit") <= age) &
                      (dose_capacity(dose) > 0), F.lit(False))


def profiles(accepted: DataFrame) -> DataFrame:
    """Distinct (district_id, session_date, age, dose) of accepted subscriptions."""
    return (accepted.select("district_id", target_session_date(F.col("as_of")).alias("session_date"),
                            "age", "dose").distinct())


def latest_poll_before_day(polls: DataFrame) -> DataFrame:
    """Per (district, date): the latest poll fetched before that day began."""
    before = polls.filter(F.col("fetched_at") < day_start(F.col("session_date")))
    return (before.groupBy("district_id", "session_date")
            .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")))


def match_sessions(accepted: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pairs each accepted subscription with the eligible sessions of its
    district and target date (an equi-join with an eligibility residual)."""
    subs = accepted.select("subscription_id", "district_id", "age", "dose",
                           target_session_date(F.col("as_of")).alias("session_date"))
    return (subs.join(sessions, ["district_id", "session_date"], "inner")
            .filter(eligible(F.col("age"), F.col("dose")))
            .withColumn("dose_capacity", dose_capacity(F.col("dose"))))


def availability_summary(accepted: DataFrame, sessions: DataFrame) -> DataFrame:
    """Matching sessions (not seats) per subscription; zero counts kept.

    Subscriptions that ask for the same see the same, so sessions are counted once
    for each district, date, age and dose.
    """
    profile = ["district_id", "session_date", "age", "dose"]
    counts = (profiles(accepted).join(sessions, ["district_id", "session_date"])
              .where(eligible(F.col("age"), F.col("dose"))).groupBy(*profile).agg(F.count("*").alias("found")))
    found = F.coalesce("found", F.lit(0))
    return (accepted.withColumn("session_date", target_session_date(F.col("as_of"))).join(counts, profile, "left")
            .select("subscription_id", F.col("session_date").alias("target_date"), found.alias("matching_sessions"),
                    (found > 0).alias("available")))


def profile_poll_matches(polls: DataFrame, sessions: DataFrame, prof: DataFrame) -> DataFrame:
    """Per profile and poll of its district and date: matching session count
    (0 kept)."""
    poll_prof = polls.join(prof, ["district_id", "session_date"], "inner")
    hits = (sessions.join(prof, ["district_id", "session_date"], "inner")
            .filter(eligible(F.col("age"), F.col("dose")))
            .groupBy("response_id", "age", "dose").agg(F.count(F.lit(1)).alias("matching_sessions")))
    return (poll_prof.join(hits, ["response_id", "age", "dose"], "left")
            .withColumn("matching_sessions", F.coalesce(F.col("matching_sessions"), F.lit(0))))


def eligible_sessions(sessions: DataFrame, age, dose) -> DataFrame:
    """Sessions open for ``age`` and ``dose`` (numbers or columns): some
    capacity, an age limit at or below the age and capacity for that dose.
    Age 45 also sees 18+ sessions."""
    age = age if isinstance(age, Column) else F.lit(age)
    dose = dose if isinstance(dose, Column) else F.lit(dose)
    return sessions.filter(eligible(age, dose))


def slot_details(sessions: DataFrame, dose) -> DataFrame:
    """Name, address, pincode and the chosen dose's capacity of each session."""
    dose = dose if isinstance(dose, Column) else F.lit(dose)
    return sessions.select("name", "address", "pincode", dose_capacity(dose).alias("dose_capacity"))
