"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tastemap.plans import jobs
from tastemap.plans.reference import reference_sql

TABLES = ["api_responses", "tracks", "audio_features", "listeners", "created_playlists"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    """``odd`` holds nulls, repeated rows and repeated keys."""
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data, t + '.parquet')}')")
    expected = con.execute(reference_sql()[name]).fetchall()
    got = getattr(jobs, name)(spark, data).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
