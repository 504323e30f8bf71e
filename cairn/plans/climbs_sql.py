"""DuckDB SQL stating what the climb queries return."""

CLIMBING_TRIPS = """WITH r AS (
  SELECT DISTINCT climber_id, route_id, timestamp AS t, reading_id,
         CASE WHEN isnan(altitude_m) OR altitude_m < -500 THEN NULL ELSE altitude_m END AS m
  FROM climber_telemetry WHERE timestamp IS NOT NULL AND route_id IS NOT NULL),
g AS (SELECT *, CASE WHEN t <= lag(t) OVER w + INTERVAL 2 HOUR THEN 0 ELSE 1 END AS b FROM r
      WINDOW w AS (PARTITION BY climber_id, route_id ORDER BY t, reading_id)),
n AS (SELECT *, sum(b) OVER (PARTITION BY climber_id, route_id ORDER BY t, reading_id) AS trip FROM g),
a AS (SELECT climber_id, route_id, trip,
             greatest(m - lag(m) OVER (PARTITION BY climber_id, route_id, trip ORDER BY t, reading_id), 0) AS up
      FROM n WHERE m IS NOT NULL),
s AS (SELECT climber_id, route_id, trip, sum(up) AS up FROM a GROUP BY ALL)
SELECT climber_id, route_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS readings, max(m) AS top_m,
       coalesce(any_value(up), 0) AS ascent_m
FROM n LEFT JOIN s USING (climber_id, route_id, trip) GROUP BY climber_id, route_id, trip"""

CLIMBER_WEATHER_EXPOSURE = """WITH r AS (
  SELECT DISTINCT climber_id, route_id, timestamp AS t, reading_id FROM climber_telemetry
  WHERE timestamp IS NOT NULL AND route_id IS NOT NULL),
w AS (SELECT route_id, timestamp AS t, max_by(struct_pack(c := coalesce(condition, 'unknown'), k := wind_kmh, d := temperature_c), reading_id) AS x
      FROM route_weather WHERE timestamp IS NOT NULL AND route_id IS NOT NULL GROUP BY ALL),
j AS (SELECT r.*, CASE WHEN r.t <= w.t + INTERVAL 2 HOUR THEN w.x END AS x
      FROM r ASOF LEFT JOIN w ON r.route_id = w.route_id AND r.t >= w.t)
SELECT climber_id, route_id, CAST(t AS DATE) AS day, coalesce(x.c, 'no report') AS condition, count(*) AS readings,
       max(x.k) AS max_wind_kmh, min(x.d) AS min_temperature_c
FROM j GROUP BY ALL"""

ORACLES = {"climbing_trips": CLIMBING_TRIPS, "climber_weather_exposure": CLIMBER_WEATHER_EXPOSURE}
