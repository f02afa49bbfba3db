-- A seeded purchase day (midnight UTC) within the period the card was usable.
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
, e AS (
  SELECT t.transaction_id, t.card_id, c.card_start_date AS s,
    CASE c.card_status WHEN 'Active' THEN DATE '2026-01-01' WHEN 'Inactive' THEN c.card_inactive_date WHEN 'Suspended' THEN c.card_suspend_date END AS e
  FROM txn t LEFT JOIN card c ON t.card_id = c.card_id)
SELECT transaction_id, card_id,
  CAST(s + floor((('0x' || substr(md5('0|txn_date|' || transaction_id), 1, 8))::BIGINT / 4294967296.0) * (1 + date_diff('day', s, e)))::INTEGER AS TIMESTAMP) AS transaction_date_time
FROM e
