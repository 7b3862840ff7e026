import pytest

from gearwatch.plans import exploration, exploration_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (exploration.profile_numeric, exploration_sql.PROFILE_NUMERIC_SQL),
    (exploration.profile_categorical, exploration_sql.PROFILE_CATEGORICAL_SQL),
    (exploration.sensor_correlation, exploration_sql.SENSOR_CORRELATION_SQL),
    (exploration.sensor_histograms, exploration_sql.SENSOR_HISTOGRAMS_SQL),
    (exploration.sensor_pair_density, exploration_sql.SENSOR_PAIR_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_expected_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, path), duck(path), sql)
