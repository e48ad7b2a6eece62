"""Derived-field reports against reference SQL, and the JSON report against Python's parser."""

from __future__ import annotations

import json

import pytest

from larder.plans import fields
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


@pytest.mark.parametrize(
    "job, sql",
    [
        (fields.run_contact_fields, fields.CONTACT_FIELDS_SQL),
        (fields.run_stream_kinds, fields.STREAM_KINDS_SQL),
        (fields.run_order_size_bands, fields.ORDER_SIZE_BANDS_SQL),
        (fields.run_order_calendar, fields.ORDER_CALENDAR_SQL),
        (fields.run_meal_box_math, fields.MEAL_BOX_MATH_SQL),
        (fields.run_ticket_casts, fields.TICKET_CASTS_SQL),
        (fields.run_menu_meal_lists, fields.MENU_MEAL_LISTS_SQL),
    ],
)
def test_matches_reference_sql(spark, medium_dir, con, job, sql):
    assert_same(job(spark, medium_dir), con, sql)


def test_log_message_fields_match_python(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/log_events.parquet")
    got = sorted((r.timestamp, r.stream, r.valid_json, r.event, r.origin) for r in fields.run_log_message_fields(spark, small_dir).collect())

    def expect(r):
        try:
            value = json.loads(r.message)
            ok = True
        except ValueError:
            value, ok = None, False
        keys = None
        if isinstance(value, dict):
            pairs = json.loads(r.message, object_pairs_hook=lambda p: p)
            keys = [k for k, _ in pairs]
        event = value.get("event") if isinstance(value, dict) and len(set(keys)) == len(keys) else None
        if event is not None and not isinstance(event, str):
            event = json.dumps(event)
        return (r.timestamp, r.stream, ok, event, json.dumps({"source": r.source, "level": r.level}, separators=(",", ":")))

    assert got == sorted(expect(r) for r in raw.collect())
