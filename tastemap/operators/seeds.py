"""Seeds: the playlist entries a listener's model learns from, and the crawl around them.

Per-listener numbering never puts a whole listener into one window: entries are ranked
within a piece of their playlist, and each piece of a listed playlist gets the count of
entries before it from a prefix sum. A curator whose playlists hold a large share of all
entries, or a playlist of any length, therefore spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.vectors import is_usable
from tastemap.schemas import AUDIO_COLUMNS, FEATURES_12, FEATURES_LOOKUP, LISTING, PAGE, TRACKS_LOOKUP


def collect_seeds(playlists: DataFrame, entries: DataFrame, chunk: int = 10_000) -> DataFrame:
    """All entries of every listener's listed playlists, in playlist then track order.

    ``playlists``: (user_id, playlist_pos, playlist_id); ``entries``: (playlist_id,
    track_pos, track_id) with null ids already dropped. A playlist listed twice, or a
    track repeated in a playlist, gives one row per occurrence. ``seed_pos`` numbers each
    listener's rows from 0. Entries are numbered and joined in chunks of ``chunk`` positions,
    so a playlist of any length spreads over many tasks.
    """
    pieces = entries.withColumn("piece", F.floor(F.col("track_pos") / chunk))
    in_piece = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("playlist_id", "piece").orderBy("track_pos")) - 1)
    sizes = pieces.groupBy("playlist_id", "piece").agg(F.count(F.lit(1)).alias("n"))
    listed = playlists.join(sizes.groupBy("playlist_id").agg(F.collect_list(F.struct("piece", "n")).alias("pieces")), "playlist_id")
    before = Window.partitionBy("user_id").orderBy("playlist_pos", "piece").rowsBetween(Window.unboundedPreceding, -1)
    based = (listed.select("user_id", "playlist_pos", "playlist_id", F.inline("pieces"))
             .withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))))
    return (based.join(in_piece, ["playlist_id", "piece"])
            .select("user_id", (F.col("base") + F.col("rank")).cast("int").alias("seed_pos"),
                    F.col("track_id").alias("id"), "playlist_id"))


def seed_counts(playlists: DataFrame, entries: DataFrame) -> DataFrame:
    """How many rows :func:`collect_seeds` gives each listener, without making them: user_id and n."""
    sizes = entries.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n"))
    return playlists.join(sizes, "playlist_id").groupBy("user_id").agg(F.sum("n").alias("n"))


def hold_out_last_playlist(seeds: DataFrame) -> DataFrame:
    """Mark as ``hidden`` each listener's seeds from the playlist of their last seed, wherever it is listed."""
    last = seeds.groupBy("user_id").agg(F.max_by("playlist_id", "seed_pos").alias("last"))
    return seeds.join(last, "user_id").withColumn("hidden", F.col("playlist_id") == F.col("last")).drop("last")


def _dense_rank_within(df: DataFrame, key: str, order_col: str, chunk: int) -> DataFrame:
    """Number rows 0, 1, 2, ... within ``key`` by a unique integer ``order_col``.

    Rows are cut into chunks of ``chunk`` consecutive ``order_col`` values; chunk counts
    are summed over a window of chunks and rows are ranked within their chunk, so no
    window holds more than ``chunk`` rows or one row per chunk.
    """
    c = df.withColumn("_chunk", F.floor(F.col(order_col) / chunk))
    counts = c.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_base", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranked = c.withColumn("_r", F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(order_col)) - 1)
    return (ranked.join(counts, [key, "_chunk"], "inner")
            .withColumn("number", F.col("_base") + F.col("_r"))
            .drop("_chunk", "_n", "_base", "_r"))


def id_batches(seeds: DataFrame, batch_size: int = 50, chunk: int = 100_000) -> DataFrame:
    """Each listener's distinct seed ids, in order of first occurrence, cut into batches.

    One row per (user_id, batch): ``ids`` comma-joined in order and ``n_ids``.
    """
    first = seeds.groupBy("user_id", "id").agg(F.min("seed_pos").alias("first_pos"))
    numbered = _dense_rank_within(first, "user_id", "first_pos", chunk)
    batches = (numbered.withColumn("batch", F.floor(F.col("number") / batch_size).cast("int"))
               .groupBy("user_id", "batch")
               .agg(F.sort_array(F.collect_list(F.struct("number", "id"))).alias("members")))
    return batches.select("user_id", "batch",
                          F.array_join(F.transform("members", lambda m: m["id"]), ",").alias("ids"),
                          F.size("members").alias("n_ids"))


def seed_feature_rows(seeds: DataFrame, metadata: DataFrame, features: DataFrame) -> DataFrame:
    """Seeds with popularity and audio features looked up by id, plus lookup flags.

    Lookups hold one row per id, so m copies of a track give m rows. Seeds without
    metadata or features keep their row with nulls.
    """
    md = metadata.select("id", "popularity", F.lit(True).alias("has_metadata"))
    af = features.select("id", *AUDIO_COLUMNS, F.lit(True).alias("has_features"))
    return (seeds.join(md, "id", "left").join(af, "id", "left")
            .select("user_id", "seed_pos", "id", "popularity", *AUDIO_COLUMNS,
                    F.coalesce("has_metadata", F.lit(False)).alias("has_metadata"),
                    F.coalesce("has_features", F.lit(False)).alias("has_features")))


SEED_FEATURE_COLUMNS = ["user_id", "seed_pos", "id", "popularity"] + AUDIO_COLUMNS


def cluster_count(seeds: DataFrame, seed_rows: DataFrame, per_cluster: int = 10,
                  features=FEATURES_12) -> DataFrame:
    """Each listener's K: one cluster per ``per_cluster`` seed entries, rounded up.

    ``k_used`` caps K at the number of distinct usable raw vectors among the seeds.
    """
    n = seeds.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seeds"))
    # two hashes, 128 bits, stand for a vector: they are far fewer bytes to shuffle
    values = [F.col(f).cast("double") + F.lit(0.0) for f in features]  # makes -0.0 and 0.0 equal
    v = (seed_rows.where(is_usable(features))
         .select("user_id", F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
         .groupBy("user_id").agg(F.count_distinct("a", "b").alias("n_vectors")))
    return (n.join(v, "user_id", "left")
            .select("user_id", "n_seeds",
                    F.ceil(F.col("n_seeds") / per_cluster).cast("bigint").alias("k"),
                    F.coalesce("n_vectors", F.lit(0)).cast("bigint").alias("n_vectors"))
            .withColumn("k_used", F.least("k", "n_vectors")))


def seed_feature_coverage(seed_rows: DataFrame, features=FEATURES_12) -> DataFrame:
    """Per listener: seed entries, entries lacking metadata or features, and usable entries."""
    return (seed_rows.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_seeds"),
                 F.count_if(~F.col("has_metadata")).alias("no_metadata"),
                 F.count_if(~F.col("has_features")).alias("no_features"),
                 F.count_if(~is_usable(features)).alias("null_vector"))
            .withColumn("usable", F.col("n_seeds") - F.col("null_vector")))


def missing_feature_lookups(seed_rows: DataFrame) -> DataFrame:
    """Distinct (user_id, id) seeds missing from the metadata or the feature lookups."""
    return (seed_rows.groupBy("user_id", "id")
            .agg(F.any_value(~F.col("has_metadata")).alias("missing_metadata"),
                 F.any_value(~F.col("has_features")).alias("missing_features"))
            .where(F.col("missing_metadata") | F.col("missing_features")))


def page_requests(totals: DataFrame, page_size: int = 100) -> DataFrame:
    """Every page offset a playlist needs: 0, then each multiple of ``page_size`` below total.

    A null total counts as 0, so every playlist with a first page needs offset 0.
    """
    total = F.coalesce(F.col("total"), F.lit(0).cast("bigint"))
    offsets = F.sequence(F.lit(0).cast("bigint"), F.greatest(total - 1, F.lit(0).cast("bigint")),
                         F.lit(page_size).cast("bigint"))
    return totals.select("playlist_id", F.explode(offsets).alias("offset"), total.alias("total"))


def needed_pages(playlists: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct (user_id, playlist_id, offset) each listed playlist needs.

    Offsets come from :func:`page_requests` when the first page has a current response,
    otherwise offset 0 alone.
    """
    return (playlists.select("user_id", "playlist_id").distinct()
            .join(pages.select("playlist_id", "offset"), "playlist_id", "left")
            .select("user_id", "playlist_id", F.coalesce("offset", F.lit(0).cast("bigint")).alias("offset"))
            .distinct())


def _page_endpoint(playlist_id):
    return F.concat(F.lit("playlists/"), F.col(playlist_id), F.lit("/tracks"))


def missing_pages(playlists: DataFrame, pages: DataFrame, states: DataFrame) -> DataFrame:
    """Needed playlist pages without a valid response, with the status of their latest fetch."""
    page_states = (states.where(F.col("kind") == PAGE)
                   .select("endpoint", "offset", F.col("current").isNotNull().alias("valid"), "last_status"))
    needed = needed_pages(playlists, pages).withColumn("endpoint", _page_endpoint("playlist_id"))
    return (needed.join(page_states, ["endpoint", "offset"], "left")
            .where(~F.coalesce("valid", F.lit(False)))
            .select("user_id", "playlist_id", "offset", "last_status"))


def crawl_plan(listeners: DataFrame, playlists: DataFrame, pages: DataFrame, batches: DataFrame,
               states: DataFrame) -> DataFrame:
    """The requests of the next crawl for opted-in listeners, flagged ``fresh`` when current.

    A request is fresh when it already has a current valid response; ids compare as text.
    """
    opted = listeners.where(F.col("weekly_opt_in")).select("user_id")
    null_ids = F.lit(None).cast("string")
    listing = opted.select("user_id", F.lit(LISTING).alias("kind"),
                           F.concat(F.lit("users/"), F.col("user_id"), F.lit("/playlists")).alias("endpoint"),
                           F.lit(0).cast("bigint").alias("offset"), null_ids.alias("ids"))
    page = (needed_pages(playlists.join(opted, "user_id", "left_semi"), pages)
            .select("user_id", F.lit(PAGE).alias("kind"), _page_endpoint("playlist_id").alias("endpoint"),
                    "offset", null_ids.alias("ids")))
    opted_batches = batches.join(opted, "user_id", "left_semi")
    lookups = opted_batches.select(
        "user_id", F.explode(F.array(F.lit(TRACKS_LOOKUP), F.lit(FEATURES_LOOKUP))).alias("kind"), "ids")
    lookups = lookups.select("user_id", "kind", F.col("kind").alias("endpoint"),
                             F.lit(None).cast("bigint").alias("offset"), "ids")
    plan = listing.unionByName(page).unionByName(lookups).dropDuplicates(["user_id", "endpoint", "offset", "ids"])
    fresh = (states.where(F.col("current").isNotNull())
             .select(F.col("endpoint").alias("f_endpoint"), F.col("offset").alias("f_offset"),
                     F.col("ids").alias("f_ids"), F.lit(True).alias("fresh")))
    cond = ((plan["endpoint"] == fresh["f_endpoint"]) & plan["offset"].eqNullSafe(fresh["f_offset"])
            & plan["ids"].eqNullSafe(fresh["f_ids"]))
    return (plan.join(fresh, cond, "left")
            .select("user_id", "kind", "endpoint", "offset", "ids",
                    F.coalesce("fresh", F.lit(False)).alias("fresh")))


def listener_seed_profile(totals: DataFrame, playlists: DataFrame, entries: DataFrame,
                          seeds: DataFrame, missing: DataFrame) -> DataFrame:
    """Per listener with a current first listing page: playlists, entries, repeats and gaps."""
    with_entries = entries.select("playlist_id").distinct().withColumn("has_entries", F.lit(True))
    lists = (playlists.join(with_entries, "playlist_id", "left")
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("listed_playlists"),
                  F.count_if(F.col("has_entries").isNull()).alias("empty_playlists")))
    per_track = seeds.groupBy("user_id", "id").agg(F.count(F.lit(1)).alias("n"))
    tracks = (per_track.groupBy("user_id")
              .agg(F.sum("n").alias("n_seeds"), F.count(F.lit(1)).alias("distinct_tracks"),
                   F.count_if(F.col("n") > 1).alias("repeated_tracks")))
    gaps = missing.groupBy("user_id").agg(F.count(F.lit(1)).alias("missing_pages"))
    users = totals.groupBy("user_id").agg(F.max("reported_playlists").alias("reported_playlists"))
    out = users.join(lists, "user_id", "left").join(tracks, "user_id", "left").join(gaps, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id",
        F.coalesce("listed_playlists", zero).alias("listed_playlists"), "reported_playlists",
        F.coalesce("empty_playlists", zero).alias("empty_playlists"),
        F.coalesce(F.col("n_seeds").cast("bigint"), zero).alias("n_seeds"),
        F.coalesce("distinct_tracks", zero).alias("distinct_tracks"),
        F.coalesce("repeated_tracks", zero).alias("repeated_tracks"),
        F.coalesce("missing_pages", zero).alias("missing_pages"))


def catalog_seed_rows(seeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (user_id, id) seeds present in the catalog, with their number of entries."""
    return (seeds.groupBy("user_id", "id").agg(F.count(F.lit(1)).alias("n_entries"))
            .join(catalog.select("id"), "id", "left_semi")
            .select("user_id", "id", "n_entries"))
