import pytest

from gearwatch.plans import monitoring, monitoring_sql, readings
from tests.oracle import assert_same_rows, duck

CASES = [
    (monitoring.turbine_daily_vibration, monitoring_sql.TURBINE_DAILY_VIBRATION_SQL),
    (monitoring.late_readings, monitoring_sql.LATE_READINGS_SQL),
    (monitoring.duplicate_deliveries, monitoring_sql.DUPLICATE_DELIVERIES_SQL),
    (monitoring.turbine_outages, monitoring_sql.TURBINE_OUTAGES_SQL),
    (monitoring.sensor_drift, monitoring_sql.SENSOR_DRIFT_SQL),
    (monitoring.vibration_outliers, monitoring_sql.VIBRATION_OUTLIERS_SQL),
    (readings.gold_training_drop, monitoring_sql.GOLD_TRAINING_DROP_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_expected_sql(spark, data_dir, tables, job, sql):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(job(spark, folder), duck(folder), sql)
