-- First deliveries made with cards whose status is exactly Inactive.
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
SELECT transaction_id, card_id, product_name, product_type, purchase_quantity, unit, transaction_amount, transaction_currency, transaction_country, transaction_city, site_id, transaction_date_time, insert_timestamp, update_timestamp FROM txn WHERE card_id IN (SELECT card_id FROM card WHERE card_status = 'Inactive')
