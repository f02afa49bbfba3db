-- First deliveries failing validation, with the first failed rule.
WITH cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY update_timestamp DESC) AS rn
    FROM fleet_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
), card AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY update_timestamp DESC) AS rn
    FROM fuel_cards WHERE card_id IS NOT NULL) WHERE rn = 1
), txn AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY insert_timestamp) AS rn
    FROM card_transactions WHERE transaction_id IS NOT NULL) WHERE rn = 1
)
SELECT t.transaction_id, t.card_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM fuel_cards c WHERE c.card_id = t.card_id) THEN 'unknown_card'
       WHEN t.transaction_date_time IS NULL THEN 'missing_time'
       WHEN t.product_type IS NULL OR p.product_type IS NULL OR p.product_type <> t.product_type THEN 'bad_product'
       WHEN t.site_id IS NULL OR s.site_country IS NULL OR t.transaction_country IS NULL OR s.site_country <> t.transaction_country THEN 'bad_site'
  END AS reason
FROM txn t LEFT JOIN fuel_products p ON t.product_name = p.product_name
LEFT JOIN fuel_sites s ON t.site_id = s.site_id
WHERE reason IS NOT NULL
