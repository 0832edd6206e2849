"""The shared intermediate tables of every job, built lazily from one data folder.

Each property is a DataFrame built on first use. Jobs that act several times write the
heavier shared tables once to the checkpoint folder (see ``reuse``), so their branches
and successive actions read them instead of parsing the landed responses again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import catalog as cat
from tastemap.operators import seeds as sd
from tastemap.operators.pool import pool_moments
from tastemap.schemas import FEATURES_13, FEATURES_LOOKUP, LISTING, PAGE, TRACKS_LOOKUP
from tastemap.sources import bodies
from tastemap.sources import responses as resp
from tastemap.session import materialize, spread
from tastemap.sources.tables import read_table, scan_dataset

#: When a row of these tables arrived.
ARRIVAL = {"api_responses": "landed_at", "tracks": "updated_at"}

#: Seeds of one listener whose ids are broadcast.
MOST_SENT = 1_000_000


class Inputs:
    """Lazily derived tables of one data folder.

    The default keeps every table lazy: one plan, no writes. With ``share=True`` (for jobs
    whose plan needs the landed responses in several places) the state of each request is
    written once to the checkpoint folder, so the landing is read and validated once. With
    ``reuse=True`` (for jobs that run several actions, such as iterative clustering) the seeds,
    seed feature rows, catalog, cluster counts and pool moments are written instead. Each of them reads
    another kind of response, so bodies aren't written unless ``keep_states`` asks for it.

    The ``..._of`` methods give the rows of one listener, made from that listener's playlists alone.

    ``run_date`` limits the responses and track versions to those that were there when that
    day began (UTC). ``paths`` names other places, globs included, for single tables.
    ``keep_ids`` writes the id lists of lookups with the shared request states; only a plan of
    the next crawl compares them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, max_playlists: int = 50,
                 page_size: int = 100, batch_size: int = 50, reuse: bool = False, share: bool = False,
                 run_date: dt.date | None = None, paths: dict[str, str] | None = None, keep_ids: bool = False,
                 keep_states: bool = False):
        self.spark = spark
        self.reuse = reuse
        self.share = share or reuse
        self.run_date = run_date
        self.paths = paths or {}
        self.keep_ids = keep_ids
        self.keep_states = keep_states
        self._of = {}
        self.data_dir = data_dir
        self.max_playlists = max_playlists
        self.page_size = page_size
        self.batch_size = batch_size

    def table(self, name: str) -> DataFrame:
        rows = (scan_dataset(self.spark, self.paths[name], name) if name in self.paths
                else read_table(self.spark, self.data_dir, name))
        if self.run_date is None or name not in ARRIVAL:
            return rows
        return rows.where(F.col(ARRIVAL[name]) < F.lit(f"{self.run_date} 00:00:00+00:00").cast("timestamp"))

    # Landed responses ----------------------------------------------------------------
    @cached_property
    def responses(self) -> DataFrame:
        # Validating a body is a full JSON parse. When the landed files yield fewer
        # splits than the cluster has cores (a small or freshly compacted table), spread
        # the rows first; on a large table the scan is already wider and this is a no-op.
        return spread(self.table("api_responses"))

    @cached_property
    def states(self) -> DataFrame:
        # Filters on the request kind are pushed below the grouping, so every typed table
        # would otherwise parse the responses again.
        if not self.share:
            return resp.request_states(self.table("api_responses"))
        states = resp.landed_request_states(self.table("api_responses"))
        return materialize(states if self.keep_ids else states.withColumn("ids", F.lit(None).cast("string")), "request-states")

    @cached_property
    def current(self) -> DataFrame:
        return resp.current_responses(self.states)

    @cached_property
    def _parts(self) -> tuple[DataFrame, DataFrame] | None:
        return resp.lone_and_repeated(self.table("api_responses")) if self.reuse and not self.keep_states else None

    def _current(self, kind: str) -> DataFrame:
        return self.current if self._parts is None else resp.current_of_kind(self._parts, kind)

    @cached_property
    def answered(self) -> DataFrame:
        """Requests that have a current response."""
        return self.states.where(F.col("current").isNotNull()) if self._parts is None else resp.answered_requests(self._parts)

    @cached_property
    def playlists(self) -> DataFrame:
        return bodies.user_playlists(self._current(LISTING), self.max_playlists)

    @cached_property
    def entries(self) -> DataFrame:
        return bodies.playlist_tracks(self._current(PAGE))

    @cached_property
    def pages(self) -> DataFrame:
        return sd.page_requests(bodies.page_totals(self._current(PAGE)), self.page_size)

    @cached_property
    def metadata(self) -> DataFrame:
        return bodies.track_metadata(self._current(TRACKS_LOOKUP))

    @cached_property
    def lookups(self) -> DataFrame:
        return bodies.seed_audio_features(self._current(FEATURES_LOOKUP))

    # Seeds ---------------------------------------------------------------------------
    def _kept(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.reuse else df

    @cached_property
    def seeds(self) -> DataFrame:
        return self._kept(sd.collect_seeds(self.playlists, self.entries), "seeds")

    @cached_property
    def seed_rows(self) -> DataFrame:
        return self._kept(sd.seed_feature_rows(self.seeds, bodies.track_popularity(self._current(TRACKS_LOOKUP)), self.lookups), "seed-rows")

    @cached_property
    def batches(self) -> DataFrame:
        return sd.id_batches(self.seeds, self.batch_size)

    @cached_property
    def missing(self) -> DataFrame:
        return sd.missing_pages(self.playlists, self.pages, self.states)

    # Catalog -------------------------------------------------------------------------
    @cached_property
    def current_tracks(self) -> DataFrame:
        return cat.merge_catalog_versions(self.table("tracks"))

    @cached_property
    def popularity(self) -> DataFrame:
        return cat.current_popularity(self.table("tracks"))

    @cached_property
    def features(self) -> DataFrame:
        return self.table("audio_features")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._kept(cat.build_catalog(self.popularity, self.features), "catalog")

    @cached_property
    def enriched(self) -> DataFrame:
        return cat.enrich_tracks(self.popularity, self.features)

    # Pools ---------------------------------------------------------------------------
    @cached_property
    def cluster_counts(self) -> DataFrame:
        return self._kept(sd.cluster_count(self.seeds, self.seed_rows), "cluster-counts")

    @cached_property
    def moments(self) -> DataFrame:
        return self._kept(pool_moments(self.catalog, self.seed_rows, FEATURES_13, stored=self.reuse), "moments")

    # One listener --------------------------------------------------------------------
    def _kept_of(self, name: str, user_id: str, make: Callable[[], DataFrame]) -> DataFrame:
        if (name, user_id) not in self._of:
            self._of[name, user_id] = self._kept(make(), name)
        return self._of[name, user_id]

    @cached_property
    def listed(self) -> tuple[DataFrame, DataFrame]:
        """Playlists and entries, read both to find the busiest listener and to collect seeds."""
        return self._kept(self.playlists, "playlists"), self._kept(self.entries, "entries")

    def seeds_of(self, user_id: str) -> DataFrame:
        playlists, entries = self.listed
        mine = playlists.where(F.col("user_id") == user_id)
        names = F.broadcast(mine.select("playlist_id").distinct())  # at most max_playlists
        return self._kept_of("seeds-of", user_id, lambda: sd.collect_seeds(mine, entries.join(names, "playlist_id", "left_semi")))

    def seed_rows_of(self, user_id: str) -> DataFrame:
        def make() -> DataFrame:
            seeds = self.seeds_of(user_id)
            ids = seeds.select("id").distinct()
            ids = F.broadcast(ids) if seeds.count() <= MOST_SENT else ids
            return sd.seed_feature_rows(seeds, bodies.track_popularity(self._current(TRACKS_LOOKUP), ids), bodies.seed_audio_features(self._current(FEATURES_LOOKUP), ids))
        return self._kept_of("seed-rows-of", user_id, make)

    def cluster_counts_of(self, user_id: str) -> DataFrame:
        return self._kept_of("cluster-counts-of", user_id, lambda: sd.cluster_count(self.seeds_of(user_id), self.seed_rows_of(user_id)))

    def moments_of(self, user_id: str) -> DataFrame:
        return self._kept_of("moments-of", user_id, lambda: pool_moments(self.catalog, self.seed_rows_of(user_id), FEATURES_13, stored=self.reuse))

    def busiest_listener(self) -> str | None:
        """The listener with the most seed entries (ties to the smaller id)."""
        row = (sd.seed_counts(*self.listed)
               .orderBy(F.col("n").desc(), F.col("user_id")).select("user_id").first())
        return row["user_id"] if row else None
