-- Daily purchases and value per country, counting first arrivals within 3 days after the day ends.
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
SELECT CAST(CAST(transaction_date_time AS DATE) AS TIMESTAMP) AS window_start, transaction_country,
  count(*)::BIGINT AS txn_count, sum(transaction_amount)::BIGINT AS total_amount
FROM txn WHERE transaction_date_time IS NOT NULL
  AND insert_timestamp <= CAST(CAST(transaction_date_time AS DATE) AS TIMESTAMP) + INTERVAL 4 DAYS
GROUP BY 1, 2
