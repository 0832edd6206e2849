"""The track catalog: current versions, audio features, and their joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.schemas import AUDIO_COLUMNS, CATALOG_COLUMNS, TRACKS

TRACK_COLUMNS = [f.name for f in TRACKS.fields]


def merge_catalog_versions(tracks: DataFrame) -> DataFrame:
    """One row per track id: the version with the latest ``updated_at`` wins.

    Rows equal in id and ``updated_at`` are exact copies, so the struct maximum is
    well defined. An older version arriving later never replaces a newer one. The
    reduction is a partial aggregation, so a heavily versioned id costs no hot task.
    """
    rest = [c for c in TRACK_COLUMNS if c not in ("id", "updated_at")]
    latest = F.max(F.struct("updated_at", *rest)).alias("v")
    return (tracks.groupBy("id").agg(latest)
            .select("id", *[F.col(f"v.{c}").alias(c) for c in rest], F.col("v.updated_at").alias("updated_at"))
            .select(*TRACK_COLUMNS))


def refreshed_catalog(tracks: DataFrame, features: DataFrame, crawled: DataFrame, crawled_features: DataFrame) -> DataFrame:
    """The catalog brought up to date with a crawl: one row per track id that either knows.

    ``tracks`` are catalog versions and ``crawled`` the crawl's metadata, dated by ``fetched_at``. Name,
    popularity, duration and explicit come whole from the later of the two (``origin`` tells which;
    the catalog wins on equal dates), artist, album and release date from the catalog. Audio columns
    come whole from ``features`` or else from ``crawled_features``; ``has_features`` tells whether there are any.
    """
    either = ["name", "popularity", "duration_ms", "explicit", "updated_at"]

    def packed(df: DataFrame, columns: list[str], name: str) -> DataFrame:
        return df.select("id", F.struct(*columns).alias(name))

    old = packed(merge_catalog_versions(tracks), [c for c in TRACK_COLUMNS if c != "id"], "old")
    new = packed(crawled.withColumnRenamed("fetched_at", "updated_at"), either, "new")
    audio = packed(distinct_features(features), AUDIO_COLUMNS, "audio")
    heard = packed(crawled_features, AUDIO_COLUMNS, "heard")
    from_crawl = F.col("old").isNull() | F.coalesce(F.col("new.updated_at") > F.col("old.updated_at"), F.lit(False))
    rows = (old.join(new, "id", "full").join(audio, "id", "left").join(heard, "id", "left")
            .withColumn("sound", F.coalesce("audio", "heard")).withColumn("from_crawl", from_crawl))
    return rows.select("id", *[(F.when(F.col("from_crawl"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")) if c in either
                                else F.col(f"old.{c}")).alias(c) for c in TRACK_COLUMNS if c != "id"],
                       F.when(F.col("from_crawl"), "crawl").otherwise("catalog").alias("origin"),
                       *[F.col(f"sound.{c}").alias(c) for c in AUDIO_COLUMNS], F.col("sound").isNotNull().alias("has_features"))


def current_popularity(tracks: DataFrame) -> DataFrame:
    """``(id, popularity)`` of each track's latest version.

    The catalog needs only popularity, so only id, popularity and updated_at are read
    from the versions (the Parquet scan prunes every other column).
    """
    latest = F.max(F.struct("updated_at", "popularity")).alias("v")
    return tracks.groupBy("id").agg(latest).select("id", F.col("v.popularity").alias("popularity"))


def distinct_features(features: DataFrame) -> DataFrame:
    """Audio features with exact copies collapsed: one row per id."""
    return features.dropDuplicates(["id"])


def build_catalog(current_tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Current tracks that have audio features: id, popularity and the twelve audio columns.

    ``current_tracks`` needs only id and popularity (see :func:`current_popularity`).
    """
    return (current_tracks.select("id", "popularity")
            .join(distinct_features(features), "id", "inner")
            .select(*CATALOG_COLUMNS))


def enrich_tracks(current_tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Current tracks with their audio features; tracks without any keep null features."""
    f = distinct_features(features).withColumn("has_features", F.lit(True))
    return (current_tracks.select("id", "popularity")
            .join(f, "id", "left")
            .select("id", "popularity", F.coalesce("has_features", F.lit(False)).alias("has_features"),
                    *AUDIO_COLUMNS))


def abs_loudness(catalog: DataFrame) -> DataFrame:
    """Replace loudness by its absolute value; null stays null and NaN stays NaN."""
    return catalog.withColumn("loudness", F.abs("loudness"))


def _periods(rows: DataFrame, *keys: str) -> DataFrame:
    """Join neighbouring rows with equal popularity, in order of ``valid_from`` within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    starts = ~F.col("popularity").eqNullSafe(F.lag("popularity").over(order))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "period").agg(F.min("valid_from").alias("valid_from"), F.first("popularity").alias("popularity"),
                                                 F.sum("observations").alias("observations")).drop("period")


def popularity_history(tracks: DataFrame, sightings: DataFrame) -> DataFrame:
    """Periods in which each track's popularity stayed the same: id, valid_from, valid_to, popularity and observations.

    ``tracks`` are catalog versions, ``sightings`` what the crawl saw (id, at, response_id, pos, popularity).
    At one moment the catalog counts before the crawl, then the later response, then the first in it.
    A track's days are reduced to their periods first, so a track seen all the time does not fill a task.
    """
    of_catalog = tracks.where(F.col("id").isNotNull() & F.col("popularity").isNotNull()).select(
        "id", F.col("updated_at").alias("at"), F.struct(F.lit(True).alias("catalog"), F.lit(0).cast("bigint").alias("response_id"),
                                                        F.lit(0).alias("place"), "popularity").alias("seen"))
    crawled = sightings.select("id", "at", F.struct(F.lit(False).alias("catalog"), "response_id", (-F.col("pos")).alias("place"), "popularity").alias("seen"))
    moments = of_catalog.unionByName(crawled).groupBy("id", "at").agg(F.max("seen").alias("seen"))
    rows = moments.select("id", F.to_date("at").alias("day"), F.col("at").alias("valid_from"), "seen.popularity", F.lit(1).cast("bigint").alias("observations"))
    periods = _periods(_periods(rows, "id", "day").drop("day"), "id")
    return periods.select("id", "valid_from", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")).alias("valid_to"),
                          "popularity", "observations")


def artist_releases(tracks: DataFrame, seeds: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest tracks that each listener lacks, by the artists of the tracks they have.

    ``tracks``: current id, artist_id and release_date; ``seeds``: user_id and id. A missing month or day counts
    as the first; tracks without a real date are left out. Returns user_id, rank, id, artist_id, released and
    artist_seeds, the listener's tracks by the artist. Ties go by id.
    """
    tracks = tracks.select("id", "artist_id", "release_date")
    seeds = seeds.select("user_id", "id").distinct()
    known = seeds.join(tracks, "id").groupBy("user_id", "artist_id").agg(F.count("*").alias("artist_seeds"))
    is_date = F.col("release_date").rlike(r"\A\d{4}(-\d{2}(-\d{2})?)?\z")
    dated = tracks.withColumn("released", F.when(is_date, F.col("release_date").try_cast("date"))).where(F.col("released").isNotNull())

    # A listener who has k tracks of an artist can only be shown those with fewer than n + k newer ones. These are
    # counted by day, so neither an artist with very many tracks nor their listeners meet in full.
    newer = F.sum("tracks").over(Window.partitionBy("artist_id").orderBy(F.desc("released")).rowsBetween(Window.unboundedPreceding, -1))
    days = (dated.groupBy("artist_id", "released").agg(F.count("*").alias("tracks")).withColumn("newer", F.coalesce(newer, F.lit(0)))
            .join(known.groupBy("artist_id").agg(F.max("artist_seeds").alias("most")), "artist_id").where(F.col("newer") < F.col("most") + n))
    recent = dated.join(days.select("artist_id", "released", "newer"), ["artist_id", "released"]).select("id", "artist_id", "released", "newer")
    candidates = known.join(recent, "artist_id").where(F.col("newer") < F.col("artist_seeds") + n).join(seeds, ["user_id", "id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("released"), "id"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= n).select("user_id", "rank", "id", "artist_id", "released", "artist_seeds")
