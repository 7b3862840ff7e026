import json
import math
import re
from collections import Counter
from decimal import Decimal
from datetime import datetime

from pyspark.sql import functions as F

from gearwatch.functions.payload import parse_payload, rescued_fields
from gearwatch.operators.refine import label_readings, payload_rejects, to_bronze, to_silver, to_silver_with_rescue
from gearwatch.plans import readings


def _bronze(spark, payloads, keys=None):
    keys = keys or ["1"] * len(payloads)
    rows = [(k, None if p is None else bytearray(p.encode("utf-8"))) for k, p in zip(keys, payloads)]
    return to_bronze(spark.createDataFrame(rows, "partitionKey string, data binary"))


def test_partition_key_is_read_as_a_plain_decimal(spark):
    keys = [" 1017", "1017.0", "T1017", "gw-01-2", "abc", "-2.5e1", "1017 "]
    got = [r["key"] for r in _bronze(spark, ["{}"] * len(keys), keys).collect()]
    assert got == [1017.0, 1017.0, None, None, None, -25.0, 1017.0]


def test_silver_parsing_edge_cases(spark):
    payloads = [
        '{"ID":1,"AN3":2.5,"TIMESTAMP":"2024-01-01T00:00:00.000Z"}',
        '{"ID":1}',
        '{"ID":1,"AN3":"bad"}',
        '{"ID":1,"AN3":"NaN"}',
        '{"ID":1,"TIMESTAMP":1700000000}',
        '{"ID":1,"TIMESTAMP":"junk"}',
        '{"ID":1,"EXTRA":9}',
        '{"ID":1,"TIMESTAMP":"2026-06-06 15:55:45.507"}',
        '{"ID":1,"TIMESTAMP":"2026-06-06T15:55:45.507123+02:00"}',
        '{"ID":1,"TIMESTAMP":"2026-13-45T99:00:00Z"}',
        '{"id":1}', '{"ID":"1"}', '[{"ID":1}]', '{"ID":1,"AN3":', "junk", "", None, "42", "null",
        '{"ID":1,"TIMESTAMP":"2026-06-06"}', '{"ID":1,"AN3":"Infinity","TIMESTAMP":"2026-06-06T10:00:00.1234567Z"}',
        '{"ID":1,"AN3":1e400,"TIMESTAMP":"2026-06-06T10:00:00 UTC"}', '{"ID":"Infinity"}',
    ]
    bronze = _bronze(spark, payloads)
    silver = to_silver(bronze).collect()
    assert len(silver) == 13
    assert silver[10]["TIMESTAMP"] is None
    assert silver[11]["AN3"] is None and silver[11]["TIMESTAMP"] is None
    assert silver[12]["AN3"] == float("inf") and silver[12]["TIMESTAMP"] is None
    assert silver[0]["AN3"] == 2.5
    assert silver[0]["TIMESTAMP"] == datetime(2024, 1, 1)
    assert silver[2]["AN3"] is None
    assert math.isnan(silver[3]["AN3"])
    assert silver[4]["TIMESTAMP"] == datetime(2023, 11, 14, 22, 13, 20)
    assert silver[5]["TIMESTAMP"] is None
    assert silver[7]["TIMESTAMP"] == datetime(2026, 6, 6, 15, 55, 45, 507000)
    assert silver[8]["TIMESTAMP"] == datetime(2026, 6, 6, 13, 55, 45, 507123)
    assert silver[9]["TIMESTAMP"] is None
    rejects = payload_rejects(bronze).count()
    assert rejects + len(silver) == len(payloads)


def test_rescued_fields_keep_misfits(spark):
    payloads = [
        '{"ID":1,"AN3":1.5,"FW":"4.4.7","GRID_HZ":49.94,"AN7":"ERR","TORQUE":3.5}',
        '{"ID":2,"AN3":"NaN","TIMESTAMP":"not-a-time"}',
        '{"ID":3,"AN3":null,"TIMESTAMP":1700000000}',
    ]


    got = to_silver_with_rescue(_bronze(spark, payloads)).orderBy("ID").collect()
    assert json.loads(got[0]["_rescued"]) == {"FW": "4.4.7", "GRID_HZ": 49.94, "AN7": "ERR"}
    assert json.loads(got[1]["_rescued"]) == {"TIMESTAMP": "not-a-time"}
    assert got[2]["_rescued"] is None


def test_label_join_duplicates_and_unknown_ids(spark):
    silver = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "ID double").select(
        *[F.lit(None).cast("double").alias(c) for c in ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "SPEED"]],
        "ID",
        F.lit(None).cast("timestamp").alias("TIMESTAMP"),
    )
    status = spark.createDataFrame([(1, "damaged"), (1, "healthy"), (2, "healthy"), (None, "damaged")], "ID int, STATUS string")
    got = sorted((r["ID"], r["STATUS"]) for r in label_readings(silver, status).collect())
    assert got == [(1.0, "damaged"), (1.0, "healthy"), (2.0, "healthy"), (3.0, None)]


def test_gold_readings_layers_partition_bronze(spark, sf_small):
    bronze = readings.bronze_batch(spark, sf_small).count()
    silver = readings.silver_batch(spark, sf_small).count()
    rejects = readings.payload_rejects_report(spark, sf_small).count()
    assert bronze == spark.read.parquet(f"{sf_small}/turbine_records.parquet").count()
    assert silver + rejects == bronze
    gold = readings.gold_readings(spark, sf_small)
    assert gold.columns == ["ID", "TIMESTAMP", "AN3", "SPEED", "STATUS"]
    assert gold.count() >= silver


_TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
_NUMERIC = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "SPEED", "TORQUE", "ID"]


def _canon(obj):
    # Numbers keep the digits they were written with.
    return json.dumps({k: str(v) if isinstance(v, Decimal) else v for k, v in obj.items()}, sort_keys=True)


def _is_number(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def _fits(key, v):
    if v is None:
        return True
    if key == "TIMESTAMP":
        if isinstance(v, int) and not isinstance(v, bool):
            return True
        if isinstance(v, str) and _TS.match(v):
            try:
                datetime.fromisoformat(v.replace("Z", "+00:00").replace(" ", "T"))
                return True
            except ValueError:
                return False
        return False
    return _is_number(v) or v == "NaN"


def _brute_force_rescue(payloads):
    out = Counter()
    for text in payloads:
        try:
            obj = json.loads(text, parse_float=Decimal)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not (_is_number(obj.get("ID")) or obj.get("ID") == "NaN"):
            continue
        known = set(_NUMERIC) | {"TIMESTAMP"}
        rescued = {k: v for k, v in obj.items() if k not in known or not _fits(k, v)}
        out[(float(obj["ID"]), _canon(rescued) if rescued else None)] += 1
    return out


def test_rescued_fields_match_a_brute_force_parse(spark, sf_mid):
    records = spark.read.parquet(f"{sf_mid}/turbine_records.parquet")
    payloads = [None if r["data"] is None else bytes(r["data"]).decode("utf-8") for r in records.select("data").collect()]
    got = Counter(
        (r["ID"], _canon(json.loads(r["_rescued"], parse_float=Decimal)) if r["_rescued"] else None)
        for r in to_silver_with_rescue(to_bronze(records)).collect()
    )
    assert got == _brute_force_rescue(payloads)


def test_only_json_objects_give_readings(spark):
    texts = ['{"ID":1}', ' {"ID":2} ', "{'ID':3}", '{"ID":4} junk', '{"ID":NaN}', '{"ID":6,"AN3":"NaN"}', '{"ID":7,"AN3":NaN}', '[{"ID":8}]']
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", parse_payload(F.col("v")).alias("p")).collect()
    assert [r.p.ID for r in rows if r.p and r.p.ID is not None] == [1.0, 2.0, 6.0]


def test_rescued_numbers_keep_their_digits_beside_nested_ones(spark):
    text = '{"ID":1,"X":{"GRID_HZ":1.50},"GRID_HZ":50.10,"FW":"2.0"}'
    value = F.col("v")
    got = spark.createDataFrame([(text,)], "v string").select(rescued_fields(value, parse_payload(value)).alias("r")).first().r
    assert '"GRID_HZ":50.10' in got and '"FW":"2.0"' in got


def test_more_than_one_object_is_no_payload(spark):
    # Made up for the test: devices whose payloads ran together.
    bad = ['{"ID":1}{"ID":2}', '{"ID":3} {"x":1}', '{"ID":4},{"ID":5}', '{"ID":6}x}']
    good = ['{"ID":7,"N":{"a":1}}', '{"DIAG":"}{","ID":8}', ' {"ID":9,"L":[{"a":1},{"b":2}]} ']
    bronze = _bronze(spark, bad + good)
    assert sorted(r["ID"] for r in to_silver(bronze).collect()) == [7.0, 8.0, 9.0]
    assert sorted(r["value"] for r in payload_rejects(bronze).collect()) == sorted(bad)


def test_rescued_fields_keep_repeated_keys_and_exact_text(spark):
    sent = {
        '{"ID":1,"FW":1.20,"FW":"b"}': '{"FW":1.20,"FW":"b"}',
        '{"ID":2,"N":{"a":1.50,"b":[2.0,{"c":3.10}]}}': '{"N":{"a":1.50,"b":[2.0,{"c":3.10}]}}',
        '{"ID":3,"A":{"FW":7.10},"FW":8.30}': '{"A":{"FW":7.10},"FW":8.30}',
        '{"ID":4,"AN3":"ERR","L":[1.0,[2.50]]}': '{"AN3":"ERR","L":[1.0,[2.50]]}',
        '{"ID":5,"AN3":1.0}': None,
    }
    bronze = _bronze(spark, list(sent))
    got = {r["ID"]: r["_rescued"] for r in to_silver_with_rescue(bronze).collect()}
    assert [got[float(i)] for i in range(1, 6)] == list(sent.values())
