-- Card dates derived from status and owner, with seeded days.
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
SELECT c.card_id, c.customer_id, c.card_status, o.created_date AS card_start_date,
  o.valid_upto_date AS customer_valid_upto_date,
  CASE WHEN c.card_status = 'Inactive' THEN o.created_date + floor((('0x' || substr(md5('0|inactive|' || c.card_id), 1, 8))::BIGINT / 4294967296.0) * (1 + date_diff('day', o.created_date, DATE '2026-01-01')))::INTEGER END AS card_inactive_date,
  CASE WHEN c.card_status = 'Suspended' THEN o.created_date + floor((('0x' || substr(md5('0|suspend|' || c.card_id), 1, 8))::BIGINT / 4294967296.0) * (1 + date_diff('day', o.created_date, DATE '2026-01-01')))::INTEGER END AS card_suspend_date,
  CASE WHEN c.card_status IN ('Active', 'Suspended') THEN o.valid_upto_date WHEN c.card_status = 'Inactive' THEN DATE '1900-01-01' END AS card_valid_upto_date
FROM card c LEFT JOIN cust o ON c.customer_id = o.customer_id
