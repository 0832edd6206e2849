"""Landed web-API responses: de-duplication, validation and the current response per request.

A *request* is ``(endpoint, offset, ids)``: ``offset`` is the page offset of listing and
playlist-page requests (0 when absent) and null for lookups; ``ids`` is the comma-joined
id list of ``tracks`` and ``audio-features`` lookups and null otherwise. The *current*
response of a request is its valid response with the latest ``fetched_at`` (ties to the
larger ``response_id``), so late landings and re-deliveries never replace a newer fetch.

Everything here is a grouped aggregation. A request key holds only its own fetches, so a
curator account with a tenth of all rows spreads over many keys and no key becomes a hot
group. Bodies are nearly all of the bytes, so they are shuffled at most once: by
:func:`by_request`, or only where a request has several responses by :func:`lone_and_repeated`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.schemas import FEATURES_LOOKUP, LISTING, PAGE, REQUIRED_ARRAY, TRACKS_LOOKUP
from tastemap.session import materialize

_LISTING_RE = r"^users/[^/]+/playlists$"
_PAGE_RE = r"^playlists/[^/]+/tracks$"


def endpoint_kind(endpoint: Column) -> Column:
    """'listing', 'page', 'tracks' or 'audio-features'; null for any other endpoint."""
    return (F.when(endpoint.rlike(_LISTING_RE), F.lit(LISTING))
            .when(endpoint.rlike(_PAGE_RE), F.lit(PAGE))
            .when(endpoint == TRACKS_LOOKUP, F.lit(TRACKS_LOOKUP))
            .when(endpoint == FEATURES_LOOKUP, F.lit(FEATURES_LOOKUP)))


def path_id(endpoint: Column) -> Column:
    """The user or playlist id in a ``users/{id}/playlists`` or ``playlists/{id}/tracks`` path."""
    return F.regexp_extract(endpoint, r"^(?:users|playlists)/([^/]+)/", 1)


def request_offset(kind: Column, params: Column) -> Column:
    """Page offset of a listing or page request (0 when absent); null for lookups."""
    raw = params.getItem("offset").try_cast("bigint")
    return F.when(kind.isin(LISTING, PAGE), F.coalesce(raw, F.lit(0).cast("bigint")))


def request_ids(kind: Column, params: Column) -> Column:
    """Comma-joined ids of a lookup request; null for listing and page requests."""
    return F.when(kind.isin(TRACKS_LOOKUP, FEATURES_LOOKUP), params.getItem("ids"))


def bad_reason(kind: Column, status: Column, body: Column) -> Column:
    """Why a response cannot be used, or null when it can.

    'http_status' when the status is not 200; otherwise 'invalid_json' when the body is
    null or not one well-formed JSON object (surrounding white space allowed); otherwise
    'wrong_shape' when the object lacks the array its endpoint needs.
    """
    # the parser stops after the first value, so the body is read as the first element of an array of two
    wrapped = F.concat(F.lit("["), body, F.lit(',"~end~"]'))
    parsed = F.try_parse_json(wrapped)
    two = F.size(F.try_variant_get(parsed, "$", "array<variant>")) == 2
    # it also rejects objects that repeat a key; these are well-formed, and read by another, slower parser
    repeating = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    is_object = F.coalesce(F.when(parsed.isNotNull(), two).otherwise((F.size(repeating) == 2) & (repeating[1] == "~end~"))
                           & F.startswith(F.ltrim(body, F.lit(" \t\n\r")), F.lit("{")), F.lit(False))
    array_field = F.coalesce(
        *[F.when(kind == k, F.lit(v)) for k, v in REQUIRED_ARRAY.items()])
    has_array = F.coalesce(
        *[F.when(kind == k, F.when(parsed.isNotNull(), F.try_variant_get(parsed, f"$[0].{v}", "array<variant>").isNotNull())
                 .otherwise(F.from_json(repeating[0], f"{v} array<string>")[v].isNotNull()))
          for k, v in REQUIRED_ARRAY.items()],
        F.lit(False))
    return (F.when(status != 200, F.lit("http_status"))
            .when(body.isNull() | ~is_object, F.lit("invalid_json"))
            .when(array_field.isNull() | ~has_array, F.lit("wrong_shape")))


REQUEST = ["kind", "endpoint", "offset", "ids"]


def _with_request(responses: DataFrame) -> DataFrame:
    return (responses
            .withColumn("kind", endpoint_kind(F.col("endpoint")))
            .withColumn("offset", request_offset(F.col("kind"), F.col("params")))
            .withColumn("ids", request_ids(F.col("kind"), F.col("params"))))


def _with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", bad_reason(F.col("kind"), F.col("status"), F.col("body")))


def with_request_key(responses: DataFrame) -> DataFrame:
    """Add ``kind``, ``offset``, ``ids`` and ``reason`` to landed response rows."""
    return _with_reason(_with_request(responses))


def by_request(responses: DataFrame) -> DataFrame:
    """The rows of :func:`with_request_key`, with all responses to a request in one partition.

    Grouping them by request needs no further shuffle, and bodies are parsed in as many tasks
    as the shuffle has, however few files the responses lie in.
    """
    return _with_reason(_with_request(responses).repartition(*REQUEST))


def dedupe_landed_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``, with the earliest ``landed_at`` of its copies.

    Copies of one response agree in every other column, so any copy supplies them.
    Failed, malformed and repeated requests all stay.
    """
    cols = ["user_id", "endpoint", "params", "status", "body", "fetched_at"]
    return (responses.groupBy("response_id")
            .agg(*[F.any_value(c).alias(c) for c in cols], F.min("landed_at").alias("landed_at"))
            .select("response_id", *cols, "landed_at"))


def quarantine_bad_responses(responses: DataFrame, keyed: bool = False) -> DataFrame:
    """One row per unusable ``response_id`` with its reason; good responses give no row.

    Re-delivered copies carry the same status and body, so they are labelled alike and
    collapse to one row here. ``keyed=True`` takes rows that already carry
    :func:`with_request_key` columns.
    """
    keyed = (responses if keyed else with_request_key(responses)).where(F.col("reason").isNotNull())
    return (keyed.groupBy("response_id")
            .agg(F.any_value("endpoint").alias("endpoint"), F.any_value("status").alias("status"),
                 F.any_value("reason").alias("reason"))
            .select("response_id", "endpoint", "status", "reason"))


def request_states(responses: DataFrame, keyed: bool = False) -> DataFrame:
    """One row per request with its current valid response, its latest fetch, and its fetch count.

    Columns: kind, endpoint, offset, ids, current (struct of fetched_at, response_id,
    user_id, body; null when no response is valid), last_status (status of the
    latest-fetched response, valid or not) and n_fetches (distinct response ids).
    ``keyed=True`` takes rows that already carry :func:`with_request_key` columns.
    """
    keyed = responses if keyed else by_request(responses)
    current = F.max(F.when(
        F.col("reason").isNull(),
        F.struct("fetched_at", "response_id", "user_id", "body"))).alias("current")
    latest = F.max(F.struct("fetched_at", "response_id", "status")).alias("latest")
    return (keyed.groupBy(*REQUEST)
            .agg(current, latest, F.count_distinct("response_id").alias("n_fetches"))
            .select(*REQUEST, "current",
                    F.col("latest.status").alias("last_status"), "n_fetches"))


#: Requests with several responses whose hashes are broadcast.
MOST_REPEATED = 2_000_000


def lone_and_repeated(responses: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Landed responses that are the only one to their request, and all others; None when that saves nothing.

    Counts the responses to each request by a hash of it, in a job that reads no bodies. Requests that
    share a hash count as repeated. It saves nothing when the responses lie in fewer files than half
    the cores can read at once, or when very many requests are repeated.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.groupBy(F.spark_partition_id()).count().count() < cores / 2:
        return None
    request = F.xxhash64(*REQUEST)
    repeated = materialize(_with_request(responses).groupBy(request.alias("request")).count().where("count > 1").select("request"), "repeated-requests")
    if repeated.count() > MOST_REPEATED:
        return None
    rows = _with_request(responses).withColumn("request", request)
    return tuple(rows.join(F.broadcast(repeated), "request", how).select(*responses.columns) for how in ("left_anti", "left_semi"))


def landed_request_states(responses: DataFrame) -> DataFrame:
    """The rows of :func:`request_states`, shuffling only the bodies of requests that have several responses."""
    parts = lone_and_repeated(responses)
    if parts is None:
        return request_states(responses)
    lone, repeated = parts
    current = F.when(F.col("reason").isNull(), F.struct("fetched_at", "response_id", "user_id", "body"))
    return (with_request_key(lone)
            .select(*REQUEST, current.alias("current"), F.col("status").alias("last_status"), F.lit(1).cast("bigint").alias("n_fetches"))
            .unionByName(request_states(repeated)))


def current_of_kind(parts: tuple[DataFrame, DataFrame], kind: str) -> DataFrame:
    """The rows of :func:`current_responses` for one kind of request, straight from the parts of :func:`lone_and_repeated`.

    Only bodies of this kind are validated.
    """
    lone, repeated = (_with_request(part).where(F.col("kind") == kind) for part in parts)
    return (_with_reason(lone).where(F.col("reason").isNull())
            .select(*REQUEST, "response_id", "user_id", "fetched_at", F.lit(1).cast("bigint").alias("n_fetches"), "body")
            .unionByName(current_responses(request_states(_with_reason(repeated), keyed=True))))


def answered_requests(parts: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The key of every request that has a current response, and ``current``, which is true; no bodies are shuffled."""
    lone, repeated = (with_request_key(part).where(F.col("reason").isNull()).select(*REQUEST) for part in parts)
    return lone.unionByName(repeated.distinct()).withColumn("current", F.lit(True))


def current_responses(states: DataFrame) -> DataFrame:
    """The current response of every request that has one, body included."""
    return (states.where(F.col("current").isNotNull())
            .select("kind", "endpoint", "offset", "ids",
                    F.col("current.response_id").alias("response_id"),
                    F.col("current.user_id").alias("user_id"),
                    F.col("current.fetched_at").alias("fetched_at"),
                    "n_fetches",
                    F.col("current.body").alias("body")))


INGEST_COLUMNS = ["endpoint", "offset", "ids", "response_id", "user_id", "fetched_at", "n_fetches"]
