"""Attributes of applications are read exactly, and only from valid JSON."""

import pytest

from access_recon.functions.text import json_text
from access_recon.operators.assets import attrs_problem, parse_app_attrs, relink_domains

# Made up for the test.
TEXTS = [
    ('{"k": 1.50}', "1.50"),
    ('{"k":12345678901234567890.123456789}', "12345678901234567890.123456789"),
    ('{"a":"x \\" 7","o":{"k":3},"k":-1.0e+2,"z":"k 5"}', "-1.0e+2"),
    ('{"k":"1.50 and 2"}', "1.50 and 2"),
    ('{"k":"7 \\"8\\" 9"}', '7 "8" 9'),
    ('{"k":true}', "true"),
    ('{"k":{"n":1}}', '{"n":1}'),
    ('{"k":null}', ""),
    ("{'k': 'x'}", ""),
    ('{"k": "x"} junk', ""),
    ('{"k":"x"},{"k":"y"}', ""),
    ('["k"]', ""),
    ("", ""),
    (None, ""),
]


def test_values_are_exact(spark):
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "i int, attrs string")
    got = {r.i: r.v for r in rows.select("i", json_text("attrs", "k").alias("v")).collect()}
    assert [got[i] for i in range(len(TEXTS))] == [v for _, v in TEXTS]


@pytest.mark.parametrize("attrs", ['{"host":"x"} junk', "{'host':'x'}", '["host"]'])
def test_text_that_is_no_object_is_reported(spark, attrs):
    apps = spark.createDataFrame([("a", "db", "mysql", attrs)], "id string, category string, type string, attrs string")
    assert [r.ok for r in parse_app_attrs(apps).collect()] == [False]
    assert [r.reason for r in attrs_problem(apps).collect()] == ["malformed"]


def test_zone_of_the_own_org_comes_first(spark):
    zones = spark.createDataFrame([(f"z{i}", "default", f"o{i}") for i in range(1, 6)], "id string, name string, org_id string")
    assets = spark.createDataFrame([("a", "DB-x", "h", "o3", "old"), ("b", "DB-x", "h", "o9", "old"), ("c", "DB-y", "h", "o3", "old")],
                                   "id string, name string, address string, org_id string, domain_id string")
    apps = spark.createDataFrame([(f"p-{o}", o, "default", "db", "x", "h") for o in ("o3", "o9")],
                                 "id string, org_id string, domain_name string, category string, name string, address string")
    got = {r.id: r.domain_id for r in relink_domains(assets, apps, zones).collect()}
    assert got == {"a": "z3", "b": "z1", "c": "old"}
