"""Reference SQL for the retention queries."""

REPURCHASE_CURVE_SQL = """
WITH purchases AS (
  SELECT DISTINCT customer_unique_id AS person, order_purchase_timestamp AS bought
  FROM raw_orders JOIN raw_customers USING (customer_id)
  WHERE order_status NOT IN ('canceled', 'unavailable')
), waits AS (
  SELECT bought, lead(bought) OVER (PARTITION BY person ORDER BY bought) AS next, max(bought) OVER () AS latest FROM purchases
), lengths AS (
  SELECT CAST(floor(epoch(coalesce(next, latest) - bought) / 86400) AS INT) AS length, next FROM waits
), days AS (
  SELECT CAST(unnest(range(0, max(length) + 1)) AS INT) AS day FROM lengths
), counts AS (
  SELECT day, count(*) AS at_risk, count(next) FILTER (length = day) AS bought_again
  FROM days JOIN lengths ON length >= day GROUP BY day
)
SELECT day, at_risk, bought_again, product(1 - bought_again / at_risk) OVER (ORDER BY day) AS not_yet FROM counts
"""

BUNDLE_OFFERS_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM raw_order_items
  WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_status NOT IN ('canceled', 'unavailable'))
), sold AS (
  SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""

DELIVERY_ROUTES_SQL = """
WITH known AS (
  SELECT CAST(geolocation_zip_code_prefix AS INT) AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
  FROM raw_geolocation GROUP BY ALL
), wanted AS (
  SELECT CAST(customer_zip_code_prefix AS INT) AS zip FROM raw_customers
  UNION SELECT CAST(seller_zip_code_prefix AS INT) FROM raw_sellers
), places AS (
  SELECT w.zip, radians(k.lat) AS lat, radians(k.lng) AS lng FROM wanted w CROSS JOIN known k
  QUALIFY row_number() OVER (PARTITION BY w.zip ORDER BY abs(w.zip - k.zip), k.zip) = 1
), orders AS (
  SELECT DISTINCT order_id, customer_id, coalesce(
    order_delivered_customer_date - order_estimated_delivery_date >= INTERVAL 24 HOURS, false) AS late
  FROM raw_orders WHERE order_status NOT IN ('canceled', 'unavailable')
), order_lines AS (
  SELECT DISTINCT order_id, order_item_id, seller_id, freight_value FROM raw_order_items
)
SELECT seller_state, customer_state, count(*) AS lines,
  avg(2 * 6371 * asin(sqrt(least(1, sin((c.lat - s.lat) / 2) ** 2
    + cos(s.lat) * cos(c.lat) * sin((c.lng - s.lng) / 2) ** 2)))) AS avg_distance_km,
  avg(freight_value) AS avg_freight, avg(CAST(late AS INT)) AS late_rate
FROM order_lines JOIN orders USING (order_id) JOIN raw_customers USING (customer_id) JOIN raw_sellers USING (seller_id)
JOIN places c ON c.zip = CAST(customer_zip_code_prefix AS INT)
JOIN places s ON s.zip = CAST(seller_zip_code_prefix AS INT)
GROUP BY ALL
"""
