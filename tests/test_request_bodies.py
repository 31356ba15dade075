"""Request bodies are objects or they are refused; the bodies are made up for the test."""

import datetime as dt

import pytest

from quadrangle.functions.json_fields import field
from quadrangle.sources import requests as RQ


@pytest.mark.parametrize("body, year", [
    ('{"year": 2024}', "2024"),
    (' {"year": 2024}\n', "2024"),
    ('{"year": 1, "year": 2024}', "2024"),
    ('{"year": false}', "false"),
    ("{}", None),
    ('{"year": 2024} trailing', "refused"),
    ('{"year": 2024}, {}', "refused"),
    ('{"year": 2024}] [{}', "refused"),
    ('{"year": 2024', "refused"),
    ('[{"year": 2024}]', "refused"),
    ("", "refused"),
    (None, "refused"),
])
def test_body_is_exactly_one_object(spark, body, year):
    log = spark.createDataFrame([(1, dt.datetime(2025, 1, 6), RQ.ROUTE_ADD_ENROLLMENT, None, body)],
                                "seq long, received_at timestamp, route string, path_id string, body string")
    parsed = RQ.with_body(log)
    row = parsed.select("body_is_object", field(parsed.v, "year").as_text.alias("year")).first()
    assert row.body_is_object == (year != "refused")
    if row.body_is_object:
        assert row.year == year
