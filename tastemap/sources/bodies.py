"""Flatten current response bodies into typed tables.

Bodies are parsed with declared schemas (``from_json``), never inferred, and arrays are
exploded with their positions so that order survives as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.schemas import (AUDIO_COLUMNS, AUDIO_FEATURES_BODY, FEATURES_LOOKUP, LISTING,
                              LISTING_BODY, PAGE, PAGE_BODY, TRACKS_BODY, TRACKS_LOOKUP)
from tastemap.sources.responses import path_id, with_request_key


def user_playlists(current: DataFrame, max_playlists: int = 50) -> DataFrame:
    """Each listener's playlists from the current listing page at offset 0, first ``max_playlists``.

    Positions count null elements and elements without an id, which give no row.
    """
    listing = current.where((F.col("kind") == LISTING) & (F.col("offset") == 0))
    return (listing
            .select(path_id(F.col("endpoint")).alias("user_id"),
                    F.posexplode(F.from_json("body", LISTING_BODY)["items"]).alias("pos", "item"))
            .where((F.col("pos") < max_playlists) & F.col("item.id").isNotNull())
            .select("user_id", F.col("pos").cast("int").alias("playlist_pos"),
                    F.col("item.id").alias("playlist_id")))


def listing_totals(current: DataFrame) -> DataFrame:
    """The playlist count each listener's current offset-0 listing reports."""
    listing = current.where((F.col("kind") == LISTING) & (F.col("offset") == 0))
    return listing.select(path_id(F.col("endpoint")).alias("user_id"),
                          F.from_json("body", LISTING_BODY)["total"].alias("reported_playlists"))


def playlist_tracks(current: DataFrame) -> DataFrame:
    """Ordered entries of every current playlist page.

    ``track_pos`` is the page offset plus the element's position; elements whose track
    or track id is null or empty are dropped but still count for positions.
    """
    pages = current.where(F.col("kind") == PAGE)
    return (pages
            .select(path_id(F.col("endpoint")).alias("playlist_id"), "offset",
                    F.posexplode(F.from_json("body", PAGE_BODY)["items"]).alias("pos", "item"))
            .where(F.col("item.track.id").isNotNull() & (F.col("item.track.id") != ""))
            .select("playlist_id", (F.col("offset") + F.col("pos")).alias("track_pos"),
                    F.col("item.track.id").alias("track_id")))


def page_totals(current: DataFrame) -> DataFrame:
    """``(playlist_id, total)`` from each playlist's current first page."""
    first = current.where((F.col("kind") == PAGE) & (F.col("offset") == 0))
    return first.select(path_id(F.col("endpoint")).alias("playlist_id"),
                        F.from_json("body", PAGE_BODY)["total"].alias("total"))


def _latest_element(current: DataFrame, kind: str, schema, field: str, columns: list[str], wanted: DataFrame | None = None) -> DataFrame:
    """One row per element id: the element of the latest-fetched response wins.

    With ``wanted``, only for ids that it has.

    Ties go to the larger response id, then to the first occurrence in the array. The
    choice is a ``max`` over a struct, so popular ids are reduced map-side before the
    shuffle.
    """
    elems = (current.where(F.col("kind") == kind)
             .select("fetched_at", "response_id",
                     F.posexplode(F.from_json("body", schema)[field]).alias("pos", "e"))
             .where(F.col("e").isNotNull() & F.col("e.id").isNotNull()))
    if wanted is not None:
        elems = elems.join(wanted, F.col("e.id") == wanted["id"], "left_semi")
    best = F.max(F.struct(F.col("fetched_at"), F.col("response_id"), (-F.col("pos")).alias("neg_pos"),
                          *[F.col(f"e.{c}").alias(c) for c in columns])).alias("best")
    return (elems.groupBy(F.col("e.id").alias("id")).agg(best)
            .select("id", *[F.col(f"best.{c}").alias(c) for c in columns], F.col("best.fetched_at").alias("fetched_at")))


def dated_track_metadata(current: DataFrame) -> DataFrame:
    """One metadata row per track id from current ``tracks`` lookups, with the time it was fetched."""
    return _latest_element(current, TRACKS_LOOKUP, TRACKS_BODY, "tracks",
                           ["name", "popularity", "duration_ms", "explicit"])


def track_popularity(current: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The popularity in :func:`track_metadata`, without shuffling the other columns; with ``wanted``, only for its ids."""
    return _latest_element(current, TRACKS_LOOKUP, TRACKS_BODY, "tracks", ["popularity"], wanted).drop("fetched_at")


def track_metadata(current: DataFrame) -> DataFrame:
    """One metadata row per track id from current ``tracks`` lookups."""
    return dated_track_metadata(current).drop("fetched_at")


def seed_audio_features(current: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """One typed feature row per track id from current ``audio-features`` lookups; with ``wanted``, only for its ids."""
    return _latest_element(current, FEATURES_LOOKUP, AUDIO_FEATURES_BODY, "audio_features",
                           AUDIO_COLUMNS, wanted).drop("fetched_at")


def popularity_sightings(responses: DataFrame) -> DataFrame:
    """Popularity of every track in every valid ``tracks`` response, superseded ones included.

    Returns id, at (when it was fetched), response_id, pos (place in the response) and popularity.
    """
    valid = with_request_key(responses.where(F.col("endpoint") == TRACKS_LOOKUP)).where(F.col("reason").isNull())
    return (valid.select("fetched_at", "response_id", F.posexplode(F.from_json("body", TRACKS_BODY)["tracks"]).alias("pos", "track"))
            .where(F.col("track.id").isNotNull() & F.col("track.popularity").isNotNull())
            .select("track.id", F.col("fetched_at").alias("at"), "response_id", "pos", "track.popularity"))
