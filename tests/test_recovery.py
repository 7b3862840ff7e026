"""Recovered readings against a plain reading of every rejected record with Python's JSON parser."""

import json
import math
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from gearwatch.functions.payload import DECIMAL_PATTERN
from gearwatch.operators.refine import payload_rejects, repair_rejects
from gearwatch.plans.readings import bronze_batch, sort_rejects
from gearwatch.schemas import CHANNELS, SILVER_COLUMNS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TIME = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?")


class Pairs(list):
    """The key and value pairs of one object, repeated keys included."""


def no_constant(name):
    raise ValueError(name)


def number(value):
    if isinstance(value, str) and value.upper() == "NAN":
        return math.nan
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def instant(value):
    if isinstance(value, int) and not isinstance(value, bool):
        return EPOCH + timedelta(seconds=value)
    if not isinstance(value, str) or not TIME.fullmatch(value.upper()):
        return None
    try:
        found = datetime.fromisoformat(value.upper())
    except ValueError:
        return None
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def plain_repair(key, value):
    """Silver's columns and the ID's source, or None for a record beyond repair."""
    try:
        obj = json.loads(value or "", object_pairs_hook=Pairs, parse_constant=no_constant)
    except ValueError:
        return None
    if isinstance(obj, list) and not isinstance(obj, Pairs) and len(obj) == 1:
        obj = obj[0]
    if not isinstance(obj, Pairs):
        return None
    found = {}
    for exact in (False, True):
        found |= {k.upper(): v for k, v in obj if (k == k.upper()) == exact}
    row = {c: instant(found.get(c)) if c == "TIMESTAMP" else number(found.get(c)) for c in SILVER_COLUMNS}
    sent = found.get("ID")
    if isinstance(sent, str):
        row["ID"] = float(sent) if re.search(DECIMAL_PATTERN, sent.strip()) else None
    source = "key" if row["ID"] is None else "payload"
    row["ID"] = key if row["ID"] is None else row["ID"]
    if row["ID"] is None or all(row[c] is None or math.isnan(row[c]) for c in CHANNELS):
        return None
    return (*row.values(), source)


def plain(row):
    """A row that compares equal to itself: NaN as text, times as microseconds since 1970."""
    def cell(v):
        if isinstance(v, datetime):
            return (v if v.tzinfo else v.astimezone()) - EPOCH
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return tuple(map(cell, row))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_reject_is_recovered_or_quarantined(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    rejects = payload_rejects(bronze_batch(spark, folder)).collect()
    recovered, quarantine = sort_rejects(spark, folder)
    want = [plain_repair(*r) for r in rejects]
    assert Counter(map(plain, recovered.collect())) == Counter(plain(w) for w in want if w)
    assert Counter(map(plain, quarantine.collect())) == Counter(plain(r) for r, w in zip(rejects, want) if not w)


# Damaged payloads made up for this test.
PAYLOADS = [
    '{"id":5,"an3":1.5,"AN4":"nan"}', '{"ID":" 7 ","AN3":1}', '{"ID":"T7","AN3":1}', '[{"ID":8,"AN3":2}]', '[{"ID":8,"AN3":2},{"ID":9,"AN3":2}]',
    '{"Id":1,"iD":2,"AN3":1}', '{"ID":null,"id":3,"AN3":1}', '{"an3":1,"AN3":2,"An3":3}', '{"AN3":"NaN"}', '{"AN3":NaN,"AN4":1}', '{"AN3":1}{"AN3":2}',
    '{"AN3":1', '[{"AN3":1}', '[{"AN3":1}] x', '[[{"AN3":1}]]', '["{\\"AN3\\":1}"]', "{'AN3':1}", "", None, "[]", "{}", "7", '{"AN3":"1"}', '{"SPEED":3}',
    '{"AN3":1,"TIMESTAMP":"2026-06-01t10:00:00z"}', '{"AN3":1,"timestamp":1780000000}', '{"AN3":1,"TIMESTAMP":"a\\nb"}', '{"AN3":1,"more":{"ID":4}}',
    '{"AN3":1,"AN4":{"x":1},"AN5":[1],"AN6":true}', '{"AN3":"Infinity","AN4":1}', '{"AN3":1,"ID":"\\u0037"}',
]


def test_odd_payloads(spark):
    rows = [(key, value) for value in PAYLOADS for key in (17.0, None)]
    got = repair_rejects(spark.createDataFrame(rows, "key double, value string")).collect()
    for r in got:
        want = plain_repair(r.key, r.value)
        assert (plain([*(r[c] for c in SILVER_COLUMNS), r.id_source]) if r.repaired else None) == (want and plain(want)), r
