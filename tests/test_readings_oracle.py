import pytest

from gearwatch.plans import readings, readings_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (readings.bronze_batch, readings_sql.BRONZE_SQL),
    (readings.silver_batch, readings_sql.SILVER_SQL),
    (readings.gold_readings, readings_sql.GOLD_READINGS_SQL),
    (readings.payload_rejects_report, readings_sql.PAYLOAD_REJECTS_SQL),
    (readings.turbine_reading_count, readings_sql.TURBINE_READING_COUNT_SQL),
    (readings.turbine_status_lookup, readings_sql.TURBINE_STATUS_LOOKUP_SQL),
    (readings.missing_readings, readings_sql.MISSING_READINGS_SQL),
    (readings.unknown_status_turbines, readings_sql.UNKNOWN_STATUS_TURBINES_SQL),
    (readings.conflicting_status_ids, readings_sql.CONFLICTING_STATUS_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_readings_match_expected_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_readings_match_on_odd_rows(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql)
