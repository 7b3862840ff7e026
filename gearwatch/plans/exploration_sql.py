"""Expected-result SQL (DuckDB dialect) for the profiles, used to test them."""

_COLS = ["ID", "AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10", "SPEED"]
_CH = _COLS[1:9]

_LONG = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM turbine_ml_drop" for c in _COLS)


def _q(p: float) -> str:
    # Smallest finite value with at least p·m finite values at or below it.
    return (
        f"(SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS pos, count(*) OVER () AS m "
        f"FROM l2 WHERE l2.column_name = l.column_name AND x IS NOT NULL AND NOT isnan(x)) "
        f"WHERE pos >= ceil({p} * m - 1e-9))"
    )


PROFILE_NUMERIC_SQL = f"""
WITH l AS ({_LONG}), l2 AS ({_LONG})
SELECT column_name,
       count(x) AS n_values,
       count(*) FILTER (WHERE x IS NULL) AS n_nulls,
       count(*) FILTER (WHERE isnan(x)) AS n_nans,
       count(*) FILTER (WHERE x = 0 AND NOT isnan(x)) AS n_zeros,
       count(DISTINCT x) FILTER (WHERE NOT isnan(x)) AS n_distinct,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
       stddev_samp(x) FILTER (WHERE NOT isnan(x)) AS stddev,
       min(x) FILTER (WHERE NOT isnan(x)) AS min_value,
       {_q(0.25)} AS p25, {_q(0.5)} AS p50, {_q(0.75)} AS p75,
       max(x) FILTER (WHERE NOT isnan(x)) AS max_value
FROM l GROUP BY column_name
"""

PROFILE_CATEGORICAL_SQL = """
SELECT STATUS AS value, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, STATUS ASC NULLS LAST) AS INTEGER) AS rank
FROM turbine_ml_drop GROUP BY STATUS
"""

_PAIRS = [(a, b) for i, a in enumerate(_CH) for b in _CH[i + 1:]]

SENSOR_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS sensor_x, '{b}' AS sensor_y, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END AS pearson_r
FROM turbine_ml_drop WHERE {a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})"""
    for a, b in _PAIRS
)


def _ranges() -> str:
    return ", ".join(
        f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi" for c in _CH
    )


def _bin(c: str, bins: int = 20) -> str:
    w = f"(({c}_hi - {c}_lo) / {bins})"
    g = f"floor(({c} - {c}_lo) / {w})"
    fixed = f"(CASE WHEN {c} < {c}_lo + {g} * {w} THEN {g} - 1 WHEN {c} >= {c}_lo + ({g} + 1) * {w} THEN {g} + 1 ELSE {g} END)"
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL WHEN {c}_lo = {c}_hi THEN 0 "
        f"ELSE greatest(0, least({fixed}, {bins - 1})) END"
    )


_BINNED = f"SELECT {', '.join(f'CAST({_bin(c)} AS INTEGER) AS {c}_bin' for c in _CH)} FROM turbine_ml_drop, (SELECT {_ranges()} FROM turbine_ml_drop) r"

SENSOR_HISTOGRAMS_SQL = f"""
WITH r AS (SELECT {_ranges()} FROM turbine_ml_drop), b AS ({_BINNED}),
grid AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS sensor, CAST(i AS INTEGER) AS bin, "
    f"CASE WHEN {c}_lo = {c}_hi THEN {c}_lo ELSE {c}_lo + i * (({c}_hi - {c}_lo) / 20) END AS lower, "
    f"CASE WHEN {c}_lo = {c}_hi THEN {c}_lo ELSE {c}_lo + (i + 1) * (({c}_hi - {c}_lo) / 20) END AS upper "
    f"FROM r, range(0, 20) t(i) WHERE {c}_lo IS NOT NULL AND ({c}_lo < {c}_hi OR i = 0)"
    for c in _CH)}),
counts AS ({" UNION ALL ".join(f"SELECT '{c}' AS sensor, {c}_bin AS bin, count(*) AS n FROM b WHERE {c}_bin IS NOT NULL GROUP BY 2" for c in _CH)})
SELECT g.sensor, g.bin, g.lower, g.upper, COALESCE(c.n, 0) AS rows
FROM grid g LEFT JOIN counts c ON g.sensor = c.sensor AND g.bin = c.bin
"""

SENSOR_PAIR_DENSITY_SQL = f"""
WITH b AS ({_BINNED})
{" UNION ALL ".join(
    f"SELECT '{a}' AS sensor_x, '{b}' AS sensor_y, {a}_bin AS bin_x, {b}_bin AS bin_y, count(*) AS rows "
    f"FROM b WHERE {a}_bin IS NOT NULL AND {b}_bin IS NOT NULL GROUP BY 3, 4"
    for a, b in _PAIRS)}
"""
