import pytest

from gearwatch.plans import corrections, corrections_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (corrections.gold_fix_scenario, corrections_sql.GOLD_FIX_SCENARIO_SQL),
    (corrections.gold_as_of_version, corrections_sql.GOLD_AS_OF_VERSION_SQL),
    (corrections.delete_turbine_rows, corrections_sql.DELETE_TURBINE_ROWS_SQL),
    (corrections.update_turbine_status, corrections_sql.UPDATE_TURBINE_STATUS_SQL),
    (corrections.merge_insert_missing, corrections_sql.MERGE_INSERT_MISSING_SQL),
    (corrections.merge_insert_null_safe, corrections_sql.MERGE_INSERT_NULL_SAFE_SQL),
    (corrections.restore_deleted_readings, corrections_sql.RESTORE_DELETED_READINGS_SQL),
    (corrections.merge_upsert_fixes, corrections_sql.MERGE_UPSERT_FIXES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_corrections_match_expected_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


def test_history_lists_every_write(spark, sf_small):
    table = corrections.run_fix_scenario(spark, sf_small)
    rows = table.history().collect()
    assert [r["version"] for r in rows] == [5, 4, 3, 2, 1, 0]
    assert [r["operation"] for r in rows] == ["UPDATE", "MERGE", "DELETE", "APPEND", "APPEND", "CREATE"]
    assert all(r["committed_at"] is not None and r["user_name"] for r in rows)
    times = [r["committed_at"] for r in reversed(rows)]
    assert times == sorted(times)
    total = 0
    for r in reversed(rows):
        total += r["rows_added"] - r["rows_removed"]
        assert table.read(r["version"]).count() == total
