"""Expected-result SQL (DuckDB dialect) for the monitoring reports, used to test them."""

from gearwatch.plans.readings_sql import silver_sql
from gearwatch.schemas import CHANNELS

#: Each record once.
RECORDS = "(SELECT DISTINCT shardId, sequenceNumber, partitionKey, data, approximateArrivalTimestamp FROM turbine_records)"

_MEASURES = ", ".join(
    f"avg({c}) FILTER (NOT isnan({c})) AS {c}_mean, max(abs({c})) FILTER (NOT isnan({c})) AS {c}_peak" for c in CHANNELS)
TURBINE_DAILY_VIBRATION_SQL = f"""
WITH daily AS (
  SELECT ID, CAST(TIMESTAMP AS DATE) AS day, count(*) AS readings, {_MEASURES}
  FROM (SELECT DISTINCT * FROM ({silver_sql()})) WHERE NOT isnan(ID) AND TIMESTAMP IS NOT NULL GROUP BY ALL)
SELECT daily.*, (SELECT min(CAST(reported_at AS DATE)) FROM damage_reports r WHERE r.ID = daily.ID AND CAST(reported_at AS DATE) >= day) - day AS days_to_damage
FROM daily
"""

#: Silver of single payloads, to join back to the records that carried them.
PARSED = f"""(SELECT data, any_value(ID) AS ID, any_value(TIMESTAMP) AS TIMESTAMP
  FROM (SELECT DISTINCT data FROM turbine_records) p LEFT JOIN ({silver_sql().replace('SELECT ', 'SELECT value, ', 1)}) s ON decode(p.data) = s.value
  GROUP BY data)"""

LATE_READINGS_SQL = f"""
WITH delays AS (
  SELECT ID, (epoch_us(approximateArrivalTimestamp) - epoch_us(TIMESTAMP)) / 1e6 AS delay
  FROM {RECORDS} r JOIN {PARSED} p USING (data)
  WHERE ID IS NOT NULL AND NOT isnan(ID) AND year(TIMESTAMP) <> 1970)
SELECT ID, count(*) AS readings, count(*) FILTER (delay >= 3600) AS late_readings,
       quantile_disc(delay, 0.99) AS delay_p99, max(delay) AS delay_max
FROM delays GROUP BY ID
"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH known AS (SELECT data, CASE WHEN NOT isnan(ID) THEN ID END AS ID FROM {PARSED}),
resent AS (
  SELECT ID, data, count(*) AS n, epoch_us(max(approximateArrivalTimestamp)) - epoch_us(min(approximateArrivalTimestamp)) AS span
  FROM {RECORDS} JOIN known USING (data) GROUP BY ALL),
delivered AS (SELECT ID, count(*) AS deliveries FROM turbine_records JOIN known USING (data) GROUP BY ID)
SELECT d.ID, any_value(deliveries) AS deliveries, sum(n) AS records, any_value(deliveries) - sum(n) AS repeated_deliveries,
       CASE WHEN d.ID IS NOT NULL THEN sum(n) - count(*) END AS resent_records,
       CASE WHEN d.ID IS NOT NULL THEN max(span) FILTER (n > 1) / 1e6 END AS resend_span
FROM delivered d JOIN resent r ON d.ID IS NOT DISTINCT FROM r.ID GROUP BY d.ID
"""

TURBINE_OUTAGES_SQL = f"""
WITH times AS (SELECT DISTINCT ID, TIMESTAMP AS t FROM ({silver_sql()}) WHERE NOT isnan(ID) AND year(TIMESTAMP) <> 1970),
spells AS (SELECT ID, t, lead(t) OVER (PARTITION BY ID ORDER BY t) AS until, max(t) OVER () AS latest FROM times)
SELECT ID, t AS silent_from, until AS silent_until, (epoch_us(coalesce(until, latest)) - epoch_us(t)) / 3.6e9 AS hours FROM spells WHERE hours > 24
"""

_FIELD = f"(SELECT DISTINCT * FROM ({silver_sql()}) WHERE NOT isnan(ID))"
_LATEST_STATUS = """(SELECT CAST(ID AS DOUBLE) AS ID, arg_min(STATUS, (-epoch_us(file_modified), STATUS)) AS STATUS
  FROM turbine_status_drop WHERE STATUS IS NOT NULL AND ID IS NOT NULL GROUP BY ALL)"""
GOLD_TRAINING_DROP_SQL = f"""
SELECT ID, {', '.join(CHANNELS)}, SPEED, TIMESTAMP, s.STATUS FROM {_FIELD} JOIN {_LATEST_STATUS} s USING (ID)
"""

SENSOR_DRIFT_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS channel, max(f) AS field_values, max(t) AS training_values, max(abs(f_upto / f - t_upto / t)) AS drift
FROM (SELECT sum(side) OVER () AS f, sum(1 - side) OVER () AS t, sum(side) OVER upto AS f_upto, sum(1 - side) OVER upto AS t_upto
      FROM (SELECT {c} AS v, 1 AS side FROM {_FIELD} UNION ALL SELECT {c}, 0 FROM turbine_ml_drop) WHERE NOT isnan(v)
      WINDOW upto AS (ORDER BY v))""" for c in CHANNELS)

_STRENGTHS = " UNION ALL ".join(
    f"SELECT ID, floor(SPEED) AS band, '{c}' AS channel, abs({c}) AS strength FROM {_FIELD} WHERE NOT isnan(SPEED) AND NOT isnan({c})" for c in CHANNELS)
VIBRATION_OUTLIERS_SQL = f"""
WITH strengths AS ({_STRENGTHS}),
usual AS (SELECT channel, band, quantile_disc(strength, 0.5) AS median FROM strengths GROUP BY ALL),
turbines AS (SELECT ID, channel, count(*) AS channel_values, quantile_disc(strength / median, 0.5) AS excess
             FROM strengths JOIN usual USING (channel, band) WHERE median > 0 GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY channel ORDER BY excess DESC) AS outlier_rank FROM turbines
"""
