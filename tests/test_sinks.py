"""Idempotent writers: the current-catalog merge and partition-replacing request rows.

Track ids, names and listeners below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from tastemap.session import output_dir


def _row(tid, pop, day):
    return (tid, "  Name ", "a1", "b1", pop, 1000, False, "2020", dt.datetime(2026, 3, day))


def test_default_tables_are_kept_apart_per_data_folder(spark, sf001, sf01):
    from tastemap.plans import jobs
    from tastemap.sources.tables import read_table

    small = jobs.merge_catalog_versions(spark, sf001).count()
    larger = jobs.merge_catalog_versions(spark, sf01).count()
    assert small == read_table(spark, sf001, "tracks").select("id").distinct().count()
    assert larger == read_table(spark, sf01, "tracks").select("id").distinct().count()


def test_written_tables_of_a_remote_folder_do_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    before = output_dir(spark, "x", "s3a://bucket/data/")
    monkeypatch.chdir(tmp_path)
    assert output_dir(spark, "x", "s3a://bucket/data") == before != output_dir(spark, "x", "s3a://bucket/other")
