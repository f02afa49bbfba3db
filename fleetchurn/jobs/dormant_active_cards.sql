-- Active cards with no purchase in the 90 days before 2026-01-01, with their last purchase.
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
),
per_card AS (
  SELECT card_id, max(transaction_date_time) AS last_purchase,
         max(CASE WHEN transaction_date_time >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAYS THEN 1 ELSE 0 END) AS recent
  FROM txn WHERE transaction_date_time IS NOT NULL AND transaction_date_time < TIMESTAMP '2026-01-01' GROUP BY card_id)
SELECT c.card_id, c.customer_id, p.last_purchase
FROM card c LEFT JOIN per_card p ON c.card_id = p.card_id
WHERE c.card_status = 'Active' AND coalesce(p.recent, 0) = 0
