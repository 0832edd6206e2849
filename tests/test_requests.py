"""Landed bodies must be one JSON object, and request partitions are replaced as a whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tastemap.sources.responses import PAGE, bad_reason


@pytest.mark.parametrize("body, reason", [
    ('{"items":[]}', None), (' {"items":[]}\n', None), ('{"items":[]} {"items":[]}', "invalid_json"), ('{"items":[]} x}', "invalid_json"),
    ('{"items":[]}}', "invalid_json"), ('{"items":[]},{"items":[]}', "invalid_json"), ('[{"items":[]}]', "invalid_json"),
    ("", "invalid_json"), (None, "invalid_json"), ('{"other":[]}', "wrong_shape")])
def test_one_object(spark, body, reason):
    row = spark.createDataFrame([(body,)], "body string").select(bad_reason(F.lit(PAGE), F.lit(200), F.col("body")).alias("reason"))
    assert row.first().reason == reason
