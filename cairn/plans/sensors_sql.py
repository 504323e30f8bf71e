"""DuckDB SQL stating what the tracker and sensor queries return."""

CLOSED_ROUTE_VISITS = r"""WITH t AS (
  SELECT RouteId, regexp_extract(StartDate, '^\s*(\d{4}-\d{1,2}-\d{1,2})\s*$', 1) AS s,
         regexp_extract(EndDate, '^\s*(\d{4}-\d{1,2}-\d{1,2})\s*$', 1) AS e FROM route_closures),
c AS (SELECT RouteId, try_cast(s AS DATE) AS s, try_cast(e AS DATE) AS e FROM t),
r AS (SELECT DISTINCT 'climber' AS person_kind, climber_id AS person_id, route_id, timestamp, reading_id FROM climber_telemetry
      UNION ALL SELECT DISTINCT 'guide', guide_id, route_id, timestamp, reading_id FROM guide_telemetry)
SELECT person_kind, person_id, route_id, CAST(timestamp AS DATE) AS day, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, count(DISTINCT reading_id) AS readings
FROM r WHERE EXISTS (SELECT 1 FROM c WHERE RouteId = route_id AND CAST(timestamp AS DATE) >= s
                     AND (e IS NULL OR (e >= s AND CAST(timestamp AS DATE) <= e)))
GROUP BY ALL"""

SENSOR_OUTAGES = """WITH r AS (SELECT DISTINCT sensor_id, timestamp AS last_seen FROM sensor_weather WHERE timestamp IS NOT NULL),
n AS (SELECT *, lead(last_seen) OVER (PARTITION BY sensor_id ORDER BY last_seen) AS back_at, max(last_seen) OVER () AS newest FROM r)
SELECT sensor_id, last_seen, back_at, epoch_us(coalesce(back_at, newest)) / 3.6e9 - epoch_us(last_seen) / 3.6e9 AS hours_silent
FROM n WHERE coalesce(back_at, newest) > last_seen + INTERVAL 3 HOUR"""

ORACLES = {"closed_route_visits": CLOSED_ROUTE_VISITS, "sensor_outages": SENSOR_OUTAGES}
