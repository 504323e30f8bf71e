"""DuckDB SQL stating what the sales queries return."""

SALES_METRICS_BY_MONTH = """WITH u AS (
  SELECT DISTINCT 'store' AS channel, Id, Timestamp, ProductCode, Quantity, UnitPrice, StoreId, ClimberId FROM store_purchases
  UNION ALL SELECT DISTINCT 'web', Id, Timestamp, ProductCode, Quantity, UnitPrice, NULL, ClimberId FROM web_purchases
  UNION ALL SELECT DISTINCT 'vendor', Id, Timestamp, ProductCode, Quantity, UnitPrice, NULL, VendorId FROM vendor_purchases),
m AS (SELECT channel, ProductCode AS product_code, CAST(date_trunc('month', Timestamp) AS DATE) AS month,
             count(*) AS purchases, sum(Quantity)::BIGINT AS units, coalesce(sum(Quantity * UnitPrice), 0) AS revenue
      FROM u WHERE Timestamp IS NOT NULL GROUP BY ALL)
SELECT m.*, CASE WHEN p.revenue <> 0 THEN m.revenue / p.revenue END AS growth
FROM m LEFT JOIN m p ON p.channel = m.channel AND p.product_code = m.product_code AND p.month = m.month - INTERVAL 1 MONTH"""

CLIMBER_RETENTION = r"""WITH b AS (
  SELECT upper(regexp_replace(ClimberId, '^\s+|\s+$', '', 'g')) AS climber, CAST(date_trunc('month', Timestamp) AS DATE) AS month
  FROM (SELECT ClimberId, Timestamp FROM web_purchases UNION ALL SELECT ClimberId, Timestamp FROM store_purchases)
  WHERE Timestamp IS NOT NULL),
c AS (SELECT climber, min(month) AS cohort_month FROM b WHERE climber <> '' GROUP BY climber),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later, count(DISTINCT climber) AS climbers,
       cohort_size, count(DISTINCT climber) / cohort_size AS retained
FROM b JOIN c USING (climber) JOIN s USING (cohort_month) GROUP BY 1, 2, cohort_size"""

WAREHOUSE_RESTOCK_BY_WEEK = """SELECT warehouse_id, CAST(date_trunc('week', Timestamp) AS DATE) AS week, ProductCode AS product_code,
       sum(Quantity)::BIGINT AS units, count(DISTINCT StoreId) AS stores
FROM (SELECT DISTINCT * FROM store_purchases) p LEFT JOIN stores s ON s.store_id = p.StoreId
WHERE Timestamp IS NOT NULL GROUP BY ALL"""

ORACLES = {
    "sales_metrics_by_month": SALES_METRICS_BY_MONTH,
    "climber_retention": CLIMBER_RETENTION,
    "warehouse_restock_by_week": WAREHOUSE_RESTOCK_BY_WEEK,
}
