"""DuckDB SQL stating what the customer queries return."""

PRODUCTS_BOUGHT_TOGETHER = r"""WITH p AS (
  SELECT ClimberId, Timestamp, ProductCode FROM web_purchases UNION ALL SELECT ClimberId, Timestamp, ProductCode FROM store_purchases),
b AS (SELECT DISTINCT upper(regexp_replace(ClimberId, '^\s+|\s+$', '', 'g')) AS c, CAST(Timestamp AS DATE) AS d, ProductCode AS p
      FROM p WHERE Timestamp IS NOT NULL AND regexp_replace(ClimberId, '^\s+|\s+$', '', 'g') <> ''),
n AS (SELECT a.p, o.p AS q, count(*) AS n FROM b a JOIN b o ON a.c = o.c AND a.d = o.d AND a.p <> o.p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS r FROM n),
h AS (SELECT p, count(*) AS h FROM b GROUP BY p)
SELECT p AS product_code, r AS companion_rank, q AS other_product_code, n AS baskets, n / h AS share FROM r JOIN h USING (p) WHERE r <= 5"""

CLIMBER_PROFILES = r"""WITH p AS (
  SELECT ClimberId AS c, Timestamp AS t, Quantity AS q, UnitPrice AS u FROM (SELECT DISTINCT * FROM web_purchases)
  UNION ALL SELECT ClimberId, Timestamp, Quantity, UnitPrice FROM (SELECT DISTINCT * FROM store_purchases)),
x AS (
  SELECT c, 1 AS n, q, q * u AS s, t, NULL::INT AS f, NULL::INT AS r, NULL::INT AS o, NULL::DATE AS d FROM p
  UNION ALL SELECT climber_id, NULL, NULL, NULL, NULL, 1, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END, NULL, NULL
            FROM (SELECT DISTINCT * FROM feedback)
  UNION ALL SELECT climber_id, NULL, NULL, NULL, NULL, NULL, NULL, 1, NULL FROM (SELECT DISTINCT * FROM social_posts)
  UNION ALL SELECT climber_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, CAST(timestamp AS DATE) FROM climber_telemetry),
k AS (SELECT *, upper(regexp_replace(c, '^\s+|\s+$', '', 'g')) AS id FROM x)
SELECT id AS climber_id, count(n) AS purchases, coalesce(sum(q), 0)::BIGINT AS units, coalesce(sum(s), 0)::DOUBLE AS spend,
       min(t) AS first_purchase, max(t) AS last_purchase, count(f) AS feedback, avg(r) AS mean_rating, count(o) AS posts,
       count(DISTINCT d) AS climbing_days
FROM k WHERE id <> '' GROUP BY id"""

ORACLES = {"products_bought_together": PRODUCTS_BOUGHT_TOGETHER, "climber_profiles": CLIMBER_PROFILES}
