"""Expected-result SQL (DuckDB dialect) for the readings jobs, used to test them.

Each statement reads the input tables registered as views under their own
names and states, in plain SQL, what the matching Spark job returns.
"""

# Bronze: trimmed partition key read as a plain decimal, payload as text.
BRONZE_TEMPLATE = r"""
SELECT CASE WHEN regexp_full_match(regexp_replace(partitionKey, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(partitionKey, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS key,
       decode(data) AS value
FROM {records}
"""
BRONZE_SQL = BRONZE_TEMPLATE.format(records="turbine_records")


def _number(key: str) -> str:
    j = f"json_extract(value, '$.\"{key}\"')"
    return (
        f"CASE WHEN json_type({j}) IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(value, '$.\"{key}\"') AS DOUBLE) "
        f"WHEN json_type({j}) = 'VARCHAR' AND json_extract_string(value, '$.\"{key}\"') = 'NaN' THEN CAST('NaN' AS DOUBLE) END"
    )


_TS_TEXT = "json_extract_string(value, '$.\"TIMESTAMP\"')"
_TS_TYPE = "json_type(json_extract(value, '$.\"TIMESTAMP\"'))"
_TS = (
    f"CASE WHEN {_TS_TYPE} IN ('UBIGINT','BIGINT') THEN timezone('UTC', to_timestamp(CAST({_TS_TEXT} AS BIGINT))) "
    f"WHEN {_TS_TYPE} = 'VARCHAR' AND regexp_matches({_TS_TEXT}, '(Z|[+-][0-9][0-9]:[0-9][0-9])$') "
    f"THEN timezone('UTC', TRY_CAST({_TS_TEXT} AS TIMESTAMPTZ)) "
    f"WHEN {_TS_TYPE} = 'VARCHAR' AND regexp_full_match({_TS_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
    f"THEN TRY_CAST(replace({_TS_TEXT}, 'T', ' ') AS TIMESTAMP) END"
)

_CHANNELS = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "SPEED"]



def silver_sql(records: str = "turbine_records") -> str:
    """Silver: JSON objects with a numeric ID, parsed against the sensor schema."""
    return (
        "SELECT "
        + ", ".join(f"{_number(c)} AS {c}" for c in _CHANNELS)
        + f", {_number('ID')} AS ID, {_TS} AS TIMESTAMP FROM ({BRONZE_TEMPLATE.format(records=records)}) b "
        + "WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND " + _number("ID") + " IS NOT NULL"
    )


def gold_sql(records: str = "turbine_records") -> str:
    """Gold: silver left-joined to every status row with a non-null ID."""
    return f"""
SELECT s.AN3, s.AN4, s.AN5, s.AN6, s.AN7, s.AN8, s.AN9, s.AN10, s.SPEED, s.ID, s.TIMESTAMP, st.STATUS
FROM ({silver_sql(records)}) s
LEFT JOIN (SELECT ID, STATUS FROM turbine_status_drop WHERE ID IS NOT NULL) st ON s.ID = CAST(st.ID AS DOUBLE)
"""


SILVER_SQL = silver_sql()
GOLD_SQL = gold_sql()

GOLD_READINGS_SQL = f"SELECT ID, TIMESTAMP, AN3, SPEED, STATUS FROM ({GOLD_SQL}) g"

PAYLOAD_REJECTS_SQL = f"""
SELECT key, value FROM ({BRONZE_SQL}) b
WHERE NOT COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
UNION ALL
SELECT key, value FROM ({BRONZE_SQL}) b
WHERE COALESCE(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
  AND {_number('ID')} IS NULL
"""

TURBINE_READING_COUNT_SQL = f"SELECT count(*) AS readings FROM ({GOLD_SQL}) g WHERE ID = 17"

TURBINE_STATUS_LOOKUP_SQL = f"SELECT ID, STATUS FROM ({GOLD_SQL}) g WHERE ID = 1002"

MISSING_READINGS_SQL = f"""
SELECT f.fix_id, f.ID, timezone('UTC', f.TIMESTAMP) AS TIMESTAMP, f.AN3, f.AN4, f.AN5, f.AN6, f.AN7, f.AN8, f.AN9,
       f.AN10, f.SPEED, f.STATUS, f.action, timezone('UTC', f.issued_at) AS issued_at
FROM reading_fixes f
WHERE NOT EXISTS (SELECT 1 FROM ({GOLD_SQL}) g WHERE g.ID = f.ID AND g.TIMESTAMP = timezone('UTC', f.TIMESTAMP))
"""

UNKNOWN_STATUS_TURBINES_SQL = f"""
SELECT ID, count(*) AS readings, min(TIMESTAMP) AS first_seen, max(TIMESTAMP) AS last_seen
FROM ({SILVER_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM turbine_status_drop st WHERE st.ID IS NOT NULL AND CAST(st.ID AS DOUBLE) = s.ID)
GROUP BY ID
"""

CONFLICTING_STATUS_IDS_SQL = """
SELECT ID, count(*) AS rows, count(DISTINCT source_file) AS files,
       list_sort(list_distinct(list(STATUS) FILTER (WHERE STATUS IS NOT NULL))) AS statuses,
       count(DISTINCT STATUS) > 1 AS conflicting
FROM turbine_status_drop WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) >= 2
"""
