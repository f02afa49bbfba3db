-- Monthly purchases, quantity and value per country and product type.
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
SELECT date_trunc('month', transaction_date_time)::DATE AS month, transaction_country, product_type,
  count(*)::BIGINT AS txn_count, sum(purchase_quantity)::BIGINT AS total_quantity,
  sum(transaction_amount)::BIGINT AS total_amount
FROM txn WHERE transaction_date_time IS NOT NULL GROUP BY ALL
