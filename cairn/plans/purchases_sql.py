"""DuckDB SQL stating what the purchase queries return, over the raw channel tables."""

CLEAN_STORE_PURCHASES = """SELECT DISTINCT Id AS id, Timestamp AS timestamp, StoreId AS store_id, ClimberId AS climber_id,
       ProductCode AS product_code, Quantity AS quantity, UnitPrice AS unit_price
FROM store_purchases"""

CLEAN_WEB_PURCHASES = """SELECT DISTINCT Id AS id, Timestamp AS timestamp, ClimberId AS climber_id,
       ProductCode AS product_code, Quantity AS quantity, UnitPrice AS unit_price
FROM web_purchases"""

CLEAN_VENDOR_PURCHASES = """SELECT DISTINCT Id AS id, Timestamp AS timestamp, VendorId AS vendor_id,
       ProductCode AS product_code, Quantity AS quantity, UnitPrice AS unit_price
FROM vendor_purchases"""

UNION_PURCHASES = f"""SELECT id, timestamp, store_id, climber_id, product_code, quantity, unit_price,
       NULL::VARCHAR AS vendor_id FROM ({CLEAN_STORE_PURCHASES})
UNION ALL
SELECT id, timestamp, '0', climber_id, product_code, quantity, unit_price, NULL::VARCHAR FROM ({CLEAN_WEB_PURCHASES})
UNION ALL
SELECT id, timestamp, '0', NULL::VARCHAR, product_code, quantity, unit_price, vendor_id FROM ({CLEAN_VENDOR_PURCHASES})"""

DAILY_PURCHASES_BY_CHANNEL = f"""WITH u AS (
  SELECT 'store' AS channel, timestamp FROM ({CLEAN_STORE_PURCHASES})
  UNION ALL SELECT 'web', timestamp FROM ({CLEAN_WEB_PURCHASES})
  UNION ALL SELECT 'vendor', timestamp FROM ({CLEAN_VENDOR_PURCHASES}))
SELECT channel, CAST(timestamp AS DATE) AS day, count(*)::BIGINT AS purchases
FROM u WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

PURCHASE_REPEATS_BY_CHANNEL = """WITH c AS (
  SELECT 'store' AS channel, (SELECT count(*) FROM store_purchases) AS input_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM store_purchases)) AS distinct_rows
  UNION ALL SELECT 'web', (SELECT count(*) FROM web_purchases), (SELECT count(*) FROM (SELECT DISTINCT * FROM web_purchases))
  UNION ALL SELECT 'vendor', (SELECT count(*) FROM vendor_purchases),
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_purchases)))
SELECT channel, input_rows::BIGINT AS input_rows, distinct_rows::BIGINT AS distinct_rows,
       (input_rows - distinct_rows)::BIGINT AS removed_rows FROM c"""

DISTINCT_CLIMBERS_BY_STORE = """SELECT StoreId AS store_id, count(DISTINCT ClimberId)::BIGINT AS climbers,
       count(*)::BIGINT AS purchases
FROM (SELECT DISTINCT * FROM store_purchases) GROUP BY StoreId"""

TOP_STORES = """WITH c AS (SELECT StoreId AS store_id, count(*)::BIGINT AS purchases
                FROM (SELECT DISTINCT * FROM store_purchases) GROUP BY StoreId),
r AS (SELECT CAST(row_number() OVER (ORDER BY purchases DESC, store_id) AS INT) AS store_rank, store_id, purchases FROM c)
SELECT * FROM r WHERE store_rank <= 10 ORDER BY store_rank"""

TOP_CLIMBER_SHARE = """WITH c AS (SELECT ClimberId AS climber_id, count(*)::BIGINT AS purchases
                FROM (SELECT DISTINCT * FROM web_purchases) WHERE ClimberId IS NOT NULL GROUP BY ClimberId),
r AS (SELECT CAST(row_number() OVER (ORDER BY purchases DESC, climber_id) AS INT) AS climber_rank, climber_id, purchases,
             round(100.0 * purchases / sum(purchases) OVER (), 1)::DOUBLE AS share_pct FROM c)
SELECT * FROM r WHERE climber_rank <= 5 ORDER BY climber_rank"""

# Exact distinct climbers per day; the estimate must lie within 5% of it.
EXACT_DAILY_CLIMBERS = """SELECT CAST(Timestamp AS DATE) AS day, count(DISTINCT ClimberId)::DOUBLE AS climbers
FROM web_purchases WHERE Timestamp IS NOT NULL AND ClimberId IS NOT NULL GROUP BY 1"""

ORACLES = {
    "clean_store_purchases": CLEAN_STORE_PURCHASES,
    "clean_web_purchases": CLEAN_WEB_PURCHASES,
    "clean_vendor_purchases": CLEAN_VENDOR_PURCHASES,
    "union_purchases": UNION_PURCHASES,
    "daily_purchases_by_channel": DAILY_PURCHASES_BY_CHANNEL,
    "purchase_repeats_by_channel": PURCHASE_REPEATS_BY_CHANNEL,
    "distinct_climbers_by_store": DISTINCT_CLIMBERS_BY_STORE,
    "top_stores": TOP_STORES,
    "top_climber_share": TOP_CLIMBER_SHARE,
}
