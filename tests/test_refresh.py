"""The refreshed catalog against a row-by-row version, and what its two datasets promise."""

import datetime as dt
import os

import pytest

from tastemap.plans import jobs
from tastemap.plans.inputs import Inputs
from tastemap.schemas import AUDIO_COLUMNS
from tastemap.sources import bodies


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_catalog(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    found = {r.id: r for r in jobs.refresh_catalog(spark, data, str(tmp_path)).collect()}
    inp = Inputs(spark, data, share=True)
    old, audio = {}, {r.id: r for r in inp.features.collect()}
    for r in inp.table("tracks").collect():
        if r.id not in old or r.updated_at > old[r.id].updated_at:
            old[r.id] = r
    new = {r.id: r for r in bodies.dated_track_metadata(inp.current).collect()}
    heard = {r.id: r for r in inp.lookups.collect()}
    assert set(found) == set(old) | set(new) and set(new) - set(old)
    for i, r in found.items():
        a, b = old.get(i), new.get(i)
        later = b if a is None or b is not None and b.fetched_at > a.updated_at else a
        assert r.origin == ("crawl" if later is b else "catalog")
        assert r.updated_at == (b.fetched_at if later is b else a.updated_at)
        assert all(r[c] == later[c] for c in ("name", "popularity", "duration_ms", "explicit"))
        assert all(r[c] == (a[c] if a else None) for c in ("artist_id", "album_id", "release_date"))
        sound = audio.get(i) or heard.get(i)
        assert all(repr(r[c]) == repr(sound[c] if sound else None) for c in AUDIO_COLUMNS)
