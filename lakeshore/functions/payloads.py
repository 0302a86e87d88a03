"""Landed API responses: which are usable, which is current, and their
JSON parsed with declared schemas.

Responses land as rows ``(response_id, api, request_key, fetched_at,
http_status, body)``. A response is usable when its status is 200 and its
body is a JSON object holding the api's top-level field; the current
response of a request is its latest usable one (latest ``fetched_at``,
ties to the higher ``response_id``). Parsing always uses a declared schema,
so a missing field is NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The top-level field each api's body must hold to be usable.
TOP_LEVEL_FIELD = {
    "states": "states",
    "districts": "districts",
    "sessions": "sessions",
    "similar": "Similar",
    "movie": "Response",
}

STATES_SCHEMA = "states ARRAY<STRUCT<state_id: INT, state_name: STRING>>"
DISTRICTS_SCHEMA = "districts ARRAY<STRUCT<district_id: INT, district_name: STRING>>"
SESSIONS_SCHEMA = ("sessions ARRAY<STRUCT<session_id: STRING, name: STRING, address: STRING, "
                   "pincode: INT, date: STRING, min_age_limit: INT, vaccine: STRING, "
                   "available_capacity: INT, available_capacity_dose1: INT, "
                   "available_capacity_dose2: INT>>")
SIMILAR_SCHEMA = "Similar STRUCT<Results: ARRAY<STRUCT<Name: STRING, Type: STRING>>>"
MOVIE_SCHEMA = ("Title STRING, Response STRING, Error STRING, "
                "Ratings ARRAY<STRUCT<Source: STRING, Value: STRING>>")


def top_level_field(api: Column) -> Column:
    """Column: the top-level field required for ``api`` (NULL if unknown)."""
    expr = None
    for name, field in TOP_LEVEL_FIELD.items():
        expr = F.when(api == name, F.lit(field)) if expr is None else expr.when(api == name, F.lit(field))
    return expr


def has_top_level_field(body: Column, field: Column) -> Column:
    """True when ``body`` is a JSON object with key ``field``; false otherwise.

    ``json_object_keys`` is NULL for invalid JSON or a non-object, so
    truncated bodies and HTML error pages fail here. It stops at the end of the
    first object; that nothing follows shows when the body is read as one of
    two elements of an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(F.array_contains(F.json_object_keys(body), field) & alone, F.lit(False))


def with_usable(responses: DataFrame) -> DataFrame:
    """Adds ``usable``: status 200 and a body holding the api's field."""
    return responses.withColumn(
        "usable", (F.col("http_status") == 200) &
        has_top_level_field(F.col("body"), top_level_field(F.col("api"))))


def usable_responses(responses: DataFrame, api: str | None = None) -> DataFrame:
    """Usable responses, optionally of one api (filter pushed into the scan)."""
    if api is not None:
        responses = responses.filter(F.col("api") == api)
    return with_usable(responses).filter(F.col("usable")).drop("usable")


def current_responses(responses: DataFrame, api: str) -> DataFrame:
    """The latest usable response per request key of ``api``.

    A partial ``max_by`` aggregate keyed by request: each task keeps one
    candidate per key, so a request polled very often costs no more than
    one row per task in the shuffle.
    """
    usable = usable_responses(responses, api)
    order = F.struct("fetched_at", "response_id")
    latest = usable.groupBy("api", "request_key").agg(
        F.max_by(F.struct("response_id", "fetched_at", "http_status", "body"), order).alias("_r"))
    return latest.select("_r.response_id", "api", "request_key", "_r.fetched_at",
                         "_r.http_status", "_r.body")


def parse_body(df: DataFrame, schema: str, alias: str = "payload") -> DataFrame:
    """Parses ``body`` with a declared schema into column ``alias``."""
    return df.withColumn(alias, F.from_json(F.col("body"), schema))


def percent_to_int(value: Column) -> Column:
    """Drops the last character (``87%`` -> 87) and reads an integer; 0 when
    absent, empty or not an integer."""
    remainder = F.left(value, F.length(value) - F.lit(1))
    return F.coalesce(remainder.try_cast("int"), F.lit(0))


def rating_by_source(ratings: Column, source: str = "Rotten Tomatoes") -> Column:
    """Value of the last ``Ratings`` element whose Source is ``source``."""
    matching = F.filter(ratings, lambda r: r["Source"] == F.lit(source))
    return F.try_element_at(matching, F.lit(-1))["Value"]
