"""Declared schemas and feature lists.

Nothing in tastemap infers a schema: Parquet tables are read with the schemas below
(so column order in the files does not matter) and JSON bodies are parsed with the
body schemas below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve audio columns of a catalog row, in catalog column order.
AUDIO_COLUMNS = [
    "key", "mode", "time_signature", "tempo", "acousticness", "danceability", "energy",
    "instrumentalness", "liveness", "loudness", "speechiness", "valence",
]
INTEGER_AUDIO_COLUMNS = ["key", "mode", "time_signature"]

# All thirteen numeric columns of a catalog row: popularity, then the audio columns.
FEATURES_13 = ["popularity"] + AUDIO_COLUMNS

# The model vector of the weekly job: the thirteen columns without mode.
FEATURES_12 = [c for c in FEATURES_13 if c != "mode"]

# Catalog row: id, then the thirteen features.
CATALOG_COLUMNS = ["id"] + FEATURES_13

TRACKS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

AUDIO_FEATURES = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(c, T.LongType() if c in INTEGER_AUDIO_COLUMNS else T.DoubleType())
       for c in AUDIO_COLUMNS]
)

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

LISTENERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("weekly_opt_in", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

CREATED_PLAYLISTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TABLES = {
    "tracks": TRACKS,
    "audio_features": AUDIO_FEATURES,
    "api_responses": API_RESPONSES,
    "listeners": LISTENERS,
    "created_playlists": CREATED_PLAYLISTS,
}

# JSON bodies of the four GET endpoints. Only the fields that are read are declared.
LISTING_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("public", T.BooleanType()),
        T.StructField("tracks", T.StructType([T.StructField("total", T.LongType())])),
    ]))),
    T.StructField("limit", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("total", T.LongType()),
])

PAGE_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("track", T.StructType([T.StructField("id", T.StringType())])),
    ]))),
    T.StructField("limit", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("total", T.LongType()),
])

TRACKS_BODY = T.StructType([
    T.StructField("tracks", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
    ]))),
])

AUDIO_FEATURES_BODY = T.StructType([
    T.StructField("audio_features", T.ArrayType(AUDIO_FEATURES)),
])

# Endpoint kinds, the endpoint text patterns that identify them, and the array each
# successful body must carry.
LISTING, PAGE, TRACKS_LOOKUP, FEATURES_LOOKUP = "listing", "page", "tracks", "audio-features"
REQUIRED_ARRAY = {
    LISTING: "items",
    PAGE: "items",
    TRACKS_LOOKUP: "tracks",
    FEATURES_LOOKUP: "audio_features",
}
