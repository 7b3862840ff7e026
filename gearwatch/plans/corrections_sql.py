"""Expected-result SQL (DuckDB dialect) for the correction jobs on gold, used to test them."""

from gearwatch.plans.readings_sql import GOLD_SQL, gold_sql

_COLS = "AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, SPEED, ID, TIMESTAMP, STATUS"
_SPLIT = "TIMESTAMPTZ '2026-06-16 00:00:00+00'"

# Version 1 of the scenario: gold of the records that arrived before the split.
GOLD_V1_SQL = gold_sql(f"(SELECT * FROM turbine_records WHERE approximateArrivalTimestamp < {_SPLIT})")

# Version 3: all gold rows except turbine 17.
GOLD_V3_SQL = f"SELECT {_COLS} FROM ({GOLD_SQL}) g WHERE NOT (ID = 17)"

GOLD_AS_OF_VERSION_SQL = GOLD_V1_SQL

DELETE_TURBINE_ROWS_SQL = GOLD_V3_SQL

UPDATE_TURBINE_STATUS_SQL = f"""
SELECT AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, SPEED, ID, TIMESTAMP,
       CASE WHEN ID = 1002 THEN 'damaged' ELSE STATUS END AS STATUS
FROM ({GOLD_SQL}) g
"""

# Version 4: version 3 plus the version-1 rows no version-3 row matches on (ID, TIMESTAMP).
MERGE_INSERT_MISSING_SQL = f"""
SELECT {_COLS} FROM ({GOLD_V3_SQL}) t
UNION ALL
SELECT {_COLS} FROM ({GOLD_V1_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({GOLD_V3_SQL}) t WHERE t.ID = s.ID AND t.TIMESTAMP = s.TIMESTAMP)
"""

RESTORE_DELETED_READINGS_SQL = MERGE_INSERT_MISSING_SQL

MERGE_INSERT_NULL_SAFE_SQL = f"""
SELECT {_COLS} FROM ({GOLD_V3_SQL}) t
UNION ALL
SELECT {_COLS} FROM ({GOLD_V1_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({GOLD_V3_SQL}) t
                  WHERE t.ID IS NOT DISTINCT FROM s.ID AND t.TIMESTAMP IS NOT DISTINCT FROM s.TIMESTAMP)
"""

# The fix that applies per reading: latest issued_at, then greatest fix_id.
_LATEST_FIX = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ID, TIMESTAMP ORDER BY issued_at DESC, fix_id DESC) AS rn
  FROM reading_fixes) WHERE rn = 1
"""

MERGE_UPSERT_FIXES_SQL = f"""
WITH g AS ({GOLD_SQL}), f AS ({_LATEST_FIX})
SELECT g.AN3, g.AN4, g.AN5, g.AN6, g.AN7, g.AN8, g.AN9, g.AN10, g.SPEED, g.ID, g.TIMESTAMP, g.STATUS FROM g
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.ID = g.ID AND timezone('UTC', f.TIMESTAMP) = g.TIMESTAMP
                  AND f.action IN ('upsert', 'delete'))
UNION ALL
SELECT f.AN3, f.AN4, f.AN5, f.AN6, f.AN7, f.AN8, f.AN9, f.AN10, f.SPEED, g.ID, g.TIMESTAMP, f.STATUS
FROM g JOIN f ON f.ID = g.ID AND timezone('UTC', f.TIMESTAMP) = g.TIMESTAMP WHERE f.action = 'upsert'
UNION ALL
SELECT f.AN3, f.AN4, f.AN5, f.AN6, f.AN7, f.AN8, f.AN9, f.AN10, f.SPEED, f.ID, timezone('UTC', f.TIMESTAMP), f.STATUS
FROM f WHERE f.action = 'upsert'
  AND NOT EXISTS (SELECT 1 FROM g WHERE f.ID = g.ID AND timezone('UTC', f.TIMESTAMP) = g.TIMESTAMP)
"""

GOLD_FIX_SCENARIO_SQL = f"""
WITH v1 AS ({GOLD_V1_SQL}), g AS ({GOLD_SQL}), v3 AS ({GOLD_V3_SQL}), v4 AS ({MERGE_INSERT_MISSING_SQL})
SELECT 0::BIGINT AS version, 'CREATE' AS operation, 0::BIGINT AS rows, 0::BIGINT AS affected
UNION ALL SELECT 1, 'APPEND', (SELECT count(*) FROM v1), (SELECT count(*) FROM v1)
UNION ALL SELECT 2, 'APPEND', (SELECT count(*) FROM g), (SELECT count(*) FROM g) - (SELECT count(*) FROM v1)
UNION ALL SELECT 3, 'DELETE', (SELECT count(*) FROM v3), (SELECT count(*) FROM g) - (SELECT count(*) FROM v3)
UNION ALL SELECT 4, 'MERGE', (SELECT count(*) FROM v4), (SELECT count(*) FROM v4) - (SELECT count(*) FROM v3)
UNION ALL SELECT 5, 'UPDATE', (SELECT count(*) FROM v4), (SELECT count(*) FROM v4 WHERE ID = 1002)
"""
