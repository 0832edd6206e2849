"""Jobs: each takes a session and a data folder and returns the result DataFrame.

These are the entry points a scheduler runs. Each job reads the folder's tables
(``api_responses``, ``tracks``, ``audio_features``, ``listeners``,
``created_playlists``), composes the operators, and returns a lazy DataFrame; jobs whose
purpose is to write tables also write them, idempotently, under the output folder (see
:mod:`tastemap.session`). Jobs about one listener take ``user_id``; without it they
serve the listener with the most seed entries, the heaviest single-listener case.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.dates import TRACK_URI_PREFIX
from tastemap.functions.vectors import assemble
from tastemap.operators import catalog as cat
from tastemap.operators.kmeans import fit_mllib_kmeans
from tastemap.operators import pool as pl
from tastemap.operators import ranking as rk
from tastemap.operators import scaling as sc
from tastemap.operators import scoring as sr
from tastemap.operators import seeds as sd
from tastemap.operators import stats as st
from tastemap.plans import publish as pb
from tastemap.plans import recommend as rc
from tastemap.plans.inputs import Inputs
from tastemap.schemas import AUDIO_COLUMNS, CATALOG_COLUMNS, FEATURES_12, FEATURES_13
from tastemap.session import materialize, output_dir
from tastemap.sources import bodies
from tastemap.sources import responses as resp
from tastemap.sources.sinks import merge_current_catalog, replace_partition, replace_together, write_table


def _listener(inp: Inputs, user_id: str | None) -> str:
    return user_id if user_id is not None else inp.busiest_listener()


# Catalog ---------------------------------------------------------------------------------

def merge_catalog_versions(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the folder's track versions into the persistent current catalog and return it."""
    inp = Inputs(spark, data_dir)
    path = table_path or output_dir(spark, "current_catalog", data_dir)
    return merge_current_catalog(spark, inp.table("tracks"), path)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tracks with audio features: id, popularity and the twelve audio columns."""
    return Inputs(spark, data_dir).catalog


def enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tracks with audio features attached, keeping tracks without features."""
    return Inputs(spark, data_dir).enriched


def refresh_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the catalog up to date from the crawl, and write it as tracks and audio features.

    Both datasets become current together (see :func:`tastemap.sources.sinks.replace_together`).
    ``current_tables(spark, out_dir, ["tracks", "audio_features"])`` names their paths, which
    :func:`weekly_playlists` takes.
    """
    inp = Inputs(spark, data_dir, share=True)
    rows = materialize(cat.refreshed_catalog(inp.table("tracks"), inp.features, bodies.dated_track_metadata(inp.current), inp.lookups),
                       "refreshed-catalog")
    tracks = rows.select(*cat.TRACK_COLUMNS, "origin")
    features = rows.where("has_features").select("id", *AUDIO_COLUMNS)
    paths = replace_together({"tracks": tracks, "audio_features": features}, out_dir or output_dir(spark, "refreshed_catalog", data_dir))
    kept = {name: spark.read.parquet(path) for name, path in paths.items()}
    return kept["tracks"].join(kept["audio_features"], "id", "left").select(
        *[c for c in cat.TRACK_COLUMNS if c != "updated_at"], "updated_at", "origin", *AUDIO_COLUMNS)


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each track's popularity moved, from catalog versions and every crawl, as periods in which it stayed the same."""
    inp = Inputs(spark, data_dir)
    return cat.popularity_history(inp.table("tracks"), bodies.popularity_sightings(inp.responses))


def known_artist_releases(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """For every listener, the newest catalog tracks that they lack by artists in their playlists."""
    inp = Inputs(spark, data_dir, reuse=True)
    return cat.artist_releases(inp.current_tracks, inp.seeds, n)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the thirteen catalog features."""
    return st.feature_stats(Inputs(spark, data_dir).catalog, FEATURES_13)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per catalog column, plus the row count."""
    return st.null_profile(Inputs(spark, data_dir).catalog, CATALOG_COLUMNS)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve model features of each catalog track as one vector (null when incomplete)."""
    return st.assemble_features(Inputs(spark, data_dir).catalog, FEATURES_12)


def null_vector_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tracks whose model vector is incomplete."""
    return st.null_vector_count(st.assemble_features(Inputs(spark, data_dir).catalog, FEATURES_12))


def zscore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's thirteen features standardised in place."""
    catalog = Inputs(spark, data_dir).catalog
    return sc.zscore_columns(catalog, FEATURES_13).select(*CATALOG_COLUMNS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's complete rows with each feature scaled to [0, 1]."""
    return sc.minmax_scale(Inputs(spark, data_dir).catalog, FEATURES_13)


def unit_variance_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's complete rows divided by each feature's sample deviation."""
    return sc.unit_variance_scale(Inputs(spark, data_dir).catalog, FEATURES_13)


def abs_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with loudness replaced by its absolute value."""
    return cat.abs_loudness(Inputs(spark, data_dir).catalog)


def similar_tracks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every catalog track with complete features, the ``n`` others that sound most alike."""
    rows = sc.zscore_columns(sc.complete_rows(Inputs(spark, data_dir, reuse=True).catalog, FEATURES_12), FEATURES_12)
    return sr.similar_tracks(rows.select("id", assemble(FEATURES_12).alias("x")), len(FEATURES_12), n)


# Landed responses ------------------------------------------------------------------------

def dedupe_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed response once, with its earliest landing."""
    return resp.dedupe_landed_responses(Inputs(spark, data_dir).responses)


def quarantine_bad_responses(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Unusable responses with their reason, also written to the quarantine table."""
    inp = Inputs(spark, data_dir)
    bad = resp.quarantine_bad_responses(inp.responses)
    path = table_path or output_dir(spark, "quarantine", data_dir)
    write_table(bad, path)
    return spark.read.parquet(path)


def ingest_api_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingestion: current response per request, quarantine and typed tables.

    Writes ``quarantine``, ``user_playlists``, ``playlist_tracks``, ``track_metadata``
    and ``seed_audio_features`` under ``out_dir`` by full replacement, so a rerun or a
    restart gives the same tables. Returns one row per request with a current response.
    """
    inp = Inputs(spark, data_dir)
    out = out_dir or output_dir(spark, "ingest", data_dir)
    # Validation parses every body once; the labelled rows feed both the states and the quarantine.
    keyed = resp.by_request(inp.table("api_responses")).persist(StorageLevel.MEMORY_AND_DISK)
    states = materialize(resp.request_states(keyed, keyed=True), "request-states")
    current = resp.current_responses(states)
    write_table(resp.quarantine_bad_responses(keyed, keyed=True), f"{out}/quarantine")
    keyed.unpersist()
    write_table(bodies.user_playlists(current), f"{out}/user_playlists")
    write_table(bodies.playlist_tracks(current), f"{out}/playlist_tracks")
    write_table(bodies.track_metadata(current), f"{out}/track_metadata")
    write_table(bodies.seed_audio_features(current), f"{out}/seed_audio_features")
    return current.select(*resp.INGEST_COLUMNS)


def ingest_api_responses_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuous ingestion of the landed responses, run until everything landed is processed.

    Reads ``api_responses`` as a stream, keeps each request's current response in a
    bucketed state table and refreshes the typed tables; see :mod:`tastemap.streaming.ingest`.
    """
    from tastemap.streaming.ingest import ingest_available
    out = out_dir or output_dir(spark, "stream", data_dir)
    source = f"{data_dir.rstrip('/')}/api_responses*.parquet"
    return ingest_available(spark, source, os.path.join(out, "tables"), os.path.join(out, "checkpoints"))


def crawl_health_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable, rate-limited, failed and malformed responses per hour and kind of request, counted as they land.

    Runs until everything landed is counted; see :mod:`tastemap.streaming.health`.
    """
    from tastemap.streaming.health import read_health, watch_crawl
    out = out_dir or output_dir(spark, "crawl-health", data_dir)
    watch_crawl(spark, f"{data_dir.rstrip('/')}/api_responses*.parquet", out).awaitTermination()
    return read_health(spark, os.path.join(out, "health"))


def user_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's first 50 listed playlists, in listing order."""
    return Inputs(spark, data_dir).playlists


def playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered entries of every current playlist page."""
    return Inputs(spark, data_dir).entries


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page offset each playlist needs, from its first page's total."""
    return Inputs(spark, data_dir).pages


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed playlist pages that have no valid response."""
    return Inputs(spark, data_dir, share=True).missing


def track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metadata row per track id from current tracks lookups."""
    return Inputs(spark, data_dir).metadata


def seed_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed audio-feature row per track id from current lookups."""
    return Inputs(spark, data_dir).lookups


# Seeds -----------------------------------------------------------------------------------

def collect_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's playlist entries in playlist then track order."""
    return Inputs(spark, data_dir, share=True).seeds


def id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's distinct seed ids in comma-joined lookup batches of 50."""
    return Inputs(spark, data_dir, share=True).batches


def seed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's seed rows with popularity and audio features."""
    return Inputs(spark, data_dir, share=True).seed_rows.select(*sd.SEED_FEATURE_COLUMNS)


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's number of clusters, and the cap from distinct usable vectors."""
    return Inputs(spark, data_dir, reuse=True).cluster_counts


def seed_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener: seed entries that can be clustered and those lacking lookups."""
    return sd.seed_feature_coverage(Inputs(spark, data_dir, share=True).seed_rows)


def missing_feature_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed tracks without metadata or audio features in any current response."""
    return sd.missing_feature_lookups(Inputs(spark, data_dir, share=True).seed_rows)


def listener_seed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener crawl and seed profile."""
    inp = Inputs(spark, data_dir, reuse=True, keep_states=True)
    return sd.listener_seed_profile(bodies.listing_totals(inp.current), inp.playlists, inp.entries,
                                    inp.seeds, inp.missing)


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next crawl's requests for opted-in listeners, flagged when already current."""
    inp = Inputs(spark, data_dir, reuse=True, keep_ids=True)
    return sd.crawl_plan(inp.table("listeners"), inp.playlists, inp.pages, inp.batches, inp.answered)


def catalog_seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener, the seed tracks present in the catalog."""
    inp = Inputs(spark, data_dir, share=True)
    return sd.catalog_seed_rows(inp.seeds, inp.catalog)


# Pools -----------------------------------------------------------------------------------

def listener_pool(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """A listener's pool: catalog rows that are not their seeds, plus their seed rows."""
    inp = Inputs(spark, data_dir, reuse=True)
    return pl.listener_pool(inp.catalog, inp.seed_rows_of(_listener(inp, user_id)))


def candidate_rows(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """The catalog tracks a listener may be recommended."""
    inp = Inputs(spark, data_dir, reuse=True)
    u = _listener(inp, user_id)
    return pl.candidate_rows(inp.catalog, inp.seeds_of(u))


def pool_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listener with seeds: n, mean and deviation of each feature over their pool."""
    return pl.pool_feature_stats(Inputs(spark, data_dir, reuse=True).moments)


def pool_zscore(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """A listener's pool standardised over that pool."""
    inp = Inputs(spark, data_dir, reuse=True)
    u = _listener(inp, user_id)
    return rc.pool_zscore(inp.catalog, inp.seed_rows_of(u), inp.moments_of(u))


def append_seed_tracks(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """The enriched catalog followed by a listener's seed rows, keeping both copies."""
    inp = Inputs(spark, data_dir, reuse=True)
    return pl.append_seed_tracks(inp.enriched, inp.seed_rows_of(_listener(inp, user_id)))


def unit_variance_scale_by(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """A listener's seeds and the catalog, each scaled to unit variance on its own."""
    inp = Inputs(spark, data_dir, reuse=True)
    u = _listener(inp, user_id)
    sided = (inp.seed_rows_of(u).select(F.lit("seed").alias("side"), "id", "seed_pos", *FEATURES_13)
             .unionByName(inp.catalog.select(F.lit("catalog").alias("side"), "id",
                                             F.lit(None).cast("int").alias("seed_pos"), *FEATURES_13)))
    return sc.unit_variance_scale_by(sided, FEATURES_13, "side", keep=["id", "seed_pos"])


# Clustering and picks for every listener -------------------------------------------------

def kmeans_lloyd_per_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable k-means of every listener's standardised seeds."""
    inp = Inputs(spark, data_dir, reuse=True)
    return rc.lloyd_centers(spark, inp.seed_rows, inp.moments, inp.cluster_counts)


def recommend_all_listeners_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listener's weekly picks: two nearest unheard tracks per Lloyd centre."""
    inp = Inputs(spark, data_dir, reuse=True)
    return rc.recommend_all_listeners(spark, inp.catalog, inp.seed_rows, inp.moments, inp.cluster_counts)


def explain_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly pick with the listener's own track that sounds most like it, and both names."""
    inp = Inputs(spark, data_dir, reuse=True)
    picks = materialize(rc.recommend_all_listeners(spark, inp.catalog, inp.seed_rows, inp.moments, inp.cluster_counts), "picks")
    found = rc.explain_picks(picks, inp.catalog, inp.seed_rows, inp.moments)
    because = inp.metadata.select(F.col("id").alias("because_id"), F.col("name").alias("because_name"))
    return (found.join(inp.current_tracks.select("id", "name"), "id", "left").join(because, "because_id", "left")
            .select("user_id", "cluster", "rank", "id", "name", "because_id", "because_name", "seed_distance"))


def holdout_evaluation(spark: SparkSession, data_dir: str, per_cluster: int = 10) -> DataFrame:
    """How well the weekly model finds the tracks of a playlist that it has not seen, for every listener."""
    inp = Inputs(spark, data_dir, reuse=True)
    return rc.evaluate_on_held_out(spark, inp.catalog, inp.seeds, inp.metadata, inp.lookups, per_cluster)


def candidate_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listener and cluster: candidates assigned to it and its training size."""
    inp = Inputs(spark, data_dir, reuse=True)
    counts, centers = rc.candidates_per_cluster(spark, inp.catalog, inp.seed_rows, inp.moments, inp.cluster_counts)
    return rk.candidate_cluster_sizes(counts, centers)


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted Lloyd centres as (cluster, feature, value) rows with the distance measure."""
    centers = kmeans_lloyd_per_listener(spark, data_dir)
    names = F.array(*[F.lit(f) for f in FEATURES_12])
    return (centers.select("user_id", "cluster", F.posexplode("center").alias("position", "value"))
            .select("user_id", "cluster", names[F.col("position")].alias("feature"),
                    F.col("position").cast("int").alias("position"), "value",
                    F.lit("euclidean").alias("distance_measure")))


def playlist_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's picks in playlist order: by cluster, then rank."""
    return rk.playlist_order(recommend_all_listeners_lloyd(spark, data_dir))


# One listener against their Lloyd centres ------------------------------------------------

def _listener_scored(spark: SparkSession, data_dir: str, user_id: str | None):
    inp = Inputs(spark, data_dir, reuse=True)
    u = _listener(inp, user_id)
    seed_rows, moments = inp.seed_rows_of(u), inp.moments_of(u)
    centers = rc.lloyd_centers(spark, seed_rows, moments, inp.cluster_counts_of(u)).select("cluster", "center")
    pool = rc.pool_zscore(inp.catalog, seed_rows, moments)
    cands = (pool.where(~F.col("is_seed")).withColumn("vec", assemble(FEATURES_12))
             .where(F.col("vec").isNotNull()))
    return rk.assign_clusters(cands, centers, len(FEATURES_12)), centers


def assign_clusters(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """A listener's candidates with the index of their nearest Lloyd centre."""
    scored, _ = _listener_scored(spark, data_dir, user_id)
    return scored.select("id", "cluster")


def centroid_distance(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """A listener's candidates with their distance to their own centre and to centre 0."""
    scored, _ = _listener_scored(spark, data_dir, user_id)
    return scored.select("id", "cluster", "distance", "distance_to_first")


def top_n_per_cluster(spark: SparkSession, data_dir: str, user_id: str | None = None, n: int = 2,
                      anchor: str = "assigned") -> DataFrame:
    """The n nearest candidates per cluster, ranked by the assigned or the first centre."""
    scored, _ = _listener_scored(spark, data_dir, user_id)
    order = {"assigned": "distance", "first": "distance_to_first"}[anchor]
    picks = rk.top_n_per_cluster(scored.withColumn("ranking", F.col(order)), n, order_col="ranking")
    return picks.select("cluster", F.col("rank").cast("int").alias("rank"), "id", F.col("ranking").alias("distance"))


def cluster_profile(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Size and mean standardised features of each cluster's candidates."""
    scored, _ = _listener_scored(spark, data_dir, user_id)
    return rk.cluster_profile(scored, FEATURES_12)


def rank_cluster(spark: SparkSession, data_dir: str, user_id: str | None = None, cluster: int = 0,
                 limit: int | None = None) -> DataFrame:
    """One cluster's candidates by ascending distance, optionally cut to ``limit``."""
    scored, _ = _listener_scored(spark, data_dir, user_id)
    return rk.rank_cluster(scored, cluster, limit)


# One listener with MLlib k-means -------------------------------------------------------

def _pool_z(spark: SparkSession, data_dir: str, user_id: str | None):
    inp = Inputs(spark, data_dir, reuse=True)
    u = _listener(inp, user_id)
    return u, rc.pool_zscore(inp.catalog, inp.seed_rows_of(u), inp.moments_of(u)), inp


def fit_seed_kmeans(spark: SparkSession, data_dir: str, user_id: str | None = None, seed: int = 4) -> DataFrame:
    """MLlib k-means (seed 4, K from cluster_count) on a listener's standardised seeds."""
    u, pool, inp = _pool_z(spark, data_dir, user_id)
    k_row = inp.cluster_counts_of(u).select("k_used").first()
    train = rc.vectors(pool, FEATURES_12).where(F.col("is_seed") & F.col("vec").isNotNull())
    k = min(int(k_row["k_used"]) if k_row else 0, rc.distinct_vector_count(train))
    centers = fit_mllib_kmeans(spark, train, k, seed, len(FEATURES_12))
    return centers.select(F.lit(u).alias("user_id"), "cluster", "center")


def recommend_for_listener(spark: SparkSession, data_dir: str, user_id: str | None = None, seed: int = 4) -> DataFrame:
    """The weekly picks of one listener: MLlib k-means on their seeds, two picks per cluster."""
    u, pool, inp = _pool_z(spark, data_dir, user_id)
    k_row = inp.cluster_counts_of(u).select("k_used").first()
    picks = rc.mllib_picks(spark, pool, int(k_row["k_used"]) if k_row else 0, seed, 2, FEATURES_12)
    return picks.select(F.lit(u).alias("user_id"), *picks.columns)


def recommend_fixed_k(spark: SparkSession, data_dir: str, user_id: str | None = None, k: int = 4, n: int = 5,
                      seed: int = 1) -> DataFrame:
    """Thirteen z-scored features, four clusters and five picks per cluster for one listener."""
    u, pool, _ = _pool_z(spark, data_dir, user_id)
    picks = rc.mllib_picks(spark, pool, k, seed, n, FEATURES_13)
    return picks.select(F.lit(u).alias("user_id"), *picks.columns)


def segment_minmax(spark: SparkSession, data_dir: str, user_id: str | None = None, k: int = 4, seed: int = 1,
                   use_scaled: bool = True) -> DataFrame:
    """Label a listener's candidates with clusters of their seeds and the seeds' catalog copies."""
    inp = Inputs(spark, data_dir, reuse=True)
    u = _listener(inp, user_id)
    seed_rows = inp.seed_rows_of(u)
    appended = pl.append_seed_tracks(inp.enriched, seed_rows)
    return rc.segment_minmax(spark, appended, seed_rows, k, seed, use_scaled)


def segment_separately_scaled(spark: SparkSession, data_dir: str, user_id: str | None = None, k: int = 4,
                              seed: int = 1) -> DataFrame:
    """Label the whole catalog with clusters of a listener's seeds, each side scaled on its own."""
    sided = unit_variance_scale_by(spark, data_dir, user_id)
    return rc.segment_separately_scaled(spark, sided, k, seed)


def segment_pool(spark: SparkSession, data_dir: str, user_id: str | None = None, k: int = 4,
                 seed: int = 1) -> DataFrame:
    """Cluster one listener's whole pool, scaled to unit variance, and label every row."""
    pool = listener_pool(spark, data_dir, user_id)
    return rc.segment_pool(spark, pool, k, seed)


# Publishing ------------------------------------------------------------------------------

def _latest_run_date(inp: Inputs) -> dt.date | None:
    row = inp.table("created_playlists").agg(F.max("run_date")).first()
    return row[0] if row else None


def _next_run_date(inp: Inputs) -> dt.date:
    """The Monday on or after the day of the latest fetched response."""
    last = inp.responses.agg(F.max(F.to_date("fetched_at"))).first()[0] or dt.date.today()
    return last + dt.timedelta(days=(7 - last.weekday()) % 7)


def playlist_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly title and short title of each run date in created_playlists."""
    return pb.playlist_titles(Inputs(spark, data_dir).table("created_playlists"))


def current_created_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful weekly playlist per listener and run date."""
    return pb.current_created_playlist(Inputs(spark, data_dir).table("created_playlists"))


def playlist_create_requests(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                             table_path: str | None = None) -> DataFrame:
    """Create-playlist request rows for a run date, written to its partition."""
    inp = Inputs(spark, data_dir, reuse=True)
    d = run_date or _next_run_date(inp)
    rows = pb.playlist_create_requests(inp.table("listeners"), sd.seed_feature_coverage(inp.seed_rows), d)
    path = table_path or output_dir(spark, "playlist_create_requests", data_dir)
    return replace_partition(rows, path, "run_date", d).select("user_id", "run_date", "endpoint", "name", "description", "public", "body")


def playlist_add_requests(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                          uri_prefix: str = TRACK_URI_PREFIX, table_path: str | None = None) -> DataFrame:
    """Add-tracks request rows for a run date, written to its partition."""
    inp = Inputs(spark, data_dir, reuse=True)
    d = run_date or _latest_run_date(inp) or _next_run_date(inp)
    order = playlist_order(spark, data_dir)
    created = pb.current_created_playlist(inp.table("created_playlists"))
    rows = pb.playlist_add_requests(order, created, d, uri_prefix)
    path = table_path or output_dir(spark, "playlist_add_requests", data_dir)
    return replace_partition(rows, path, "run_date", d).select("user_id", "run_date", "playlist_id", "endpoint", "uris", "position", "body")


def weekly_playlists(spark: SparkSession, data_dir: str, run_date: dt.date | None = None, tracks: str | None = None,
                     audio_features: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The weekly run: every opted-in listener's titled playlist with its ordered tracks, for one run date.

    Only what was there when ``run_date`` began counts, so a past run can be repeated.
    ``tracks`` and ``audio_features`` are paths or globs of datasets; by default all files of
    these names in the folder. The create and add requests of the run date are written under
    ``out_dir``, in place of those of an earlier run.
    """
    folder = data_dir.rstrip("/")
    given = Inputs(spark, data_dir)
    d = run_date or _latest_run_date(given) or _next_run_date(given)
    inp = Inputs(spark, data_dir, reuse=True, run_date=d, paths={
        "tracks": tracks or f"{folder}/tracks*.parquet",
        "audio_features": audio_features or f"{folder}/audio_features*.parquet"})
    out = out_dir or output_dir(spark, "weekly", data_dir)
    creates = replace_partition(
        pb.playlist_create_requests(inp.table("listeners"), sd.seed_feature_coverage(inp.seed_rows), d),
        f"{out}/playlist_create_requests", "run_date", d)
    served = materialize(inp.seed_rows.join(creates.select("user_id"), "user_id", "left_semi"), "served-seed-rows")
    moments = materialize(pl.pool_moments(inp.catalog, served, FEATURES_13, stored=True), "served-moments")
    picks = rc.recommend_all_listeners(spark, inp.catalog, served, moments, inp.cluster_counts)
    order = materialize(rk.playlist_order(picks), "playlist-order")
    created = pb.current_created_playlist(inp.table("created_playlists"))
    replace_partition(pb.playlist_add_requests(order, created, d), f"{out}/playlist_add_requests", "run_date", d)
    return pb.weekly_playlists(creates, order, created)
