"""Typed columns for payload fields that nobody named beforehand.

All payloads here are made up for the tests.
"""

from __future__ import annotations

from tidemark.plans.layers import promote_payload_fields
from tidemark.schemas import RAW_SCHEMA
from tidemark.session import work_dir

PAYLOADS = [
    '{"event_id": "a", "Event_Id": "x", "seen": true, "n": 5, "ratio": 1, "mix": 12.50, "a.b `c`": " k ", "none": null}',
    '{"seen": false, "n": -9223372036854775808, "ratio": 2.5e1, "mix": "12.50", "big": 9223372036854775808, "whole": 5.0}',
    '{"seen": null, "n": 5, "ratio": -0.0, "mix": {"k":1.50,"l":["v"]}, "big": 1, "whole": 5, "deep": {"inner": 1}}',
    '{"ratio": 0, "mix": true, "n": 7}',
    '{"n": 7} trailing',
    '["n"]',
    "",
    None,
]


def _raw_tables(spark, payloads):
    folder = work_dir(spark, "test-payload-fields")
    rows = [tuple([None] * 15 + [payload]) for payload in payloads]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{folder}/raw_shop_events.parquet")
    return folder


def test_every_new_field_gets_the_narrowest_type(spark):
    folder = _raw_tables(spark, PAYLOADS)
    found = promote_payload_fields(spark, folder, f"{folder}/wide")
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == {
        "Event_Id": ("string", 1, 1),
        "seen": ("boolean", 2, 2),
        "n": ("bigint", 4, 3),
        "ratio": ("double", 4, 3),
        "mix": ("string", 4, 3),
        "a.b `c`": ("string", 1, 1),
        "none": ("string", 0, 0),
        "big": ("double", 2, 2),
        "whole": ("double", 2, 1),
        "deep": ("string", 1, 1),
    }


def test_widened_rows_keep_values_as_written(spark):
    folder = _raw_tables(spark, PAYLOADS)
    promote_payload_fields(spark, folder, f"{folder}/wide")
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    wide = exact.read.parquet(f"{folder}/wide")
    assert wide.columns[:16] == RAW_SCHEMA.names and wide.count() == len(PAYLOADS)
    by_payload = {row["raw_payload"]: row for row in wide.collect()}
    assert [by_payload[p]["mix"] for p in PAYLOADS] == ["12.50", "12.50", '{"k":1.50,"l":["v"]}', "true"] + [None] * 4
    assert by_payload[PAYLOADS[0]]["a.b `c`"] == " k " and by_payload[PAYLOADS[0]]["event_id"] is None
    assert by_payload[PAYLOADS[1]]["n"] == -(2**63)


def test_rows_without_new_fields_give_an_empty_report(spark):
    for payloads in ([], ['{"price": 1}', None]):
        assert promote_payload_fields(spark, _raw_tables(spark, payloads)).collect() == []
