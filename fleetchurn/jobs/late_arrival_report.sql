-- Per purchase day: purchases, late arrivals (over 48 hours) and the longest delay.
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
SELECT transaction_date_time::DATE AS purchase_date, count(*)::BIGINT AS txn_count,
  count(*) FILTER (WHERE (epoch_us(insert_timestamp) - epoch_us(transaction_date_time)) / 3600000000.0 > 48)::BIGINT AS late_count,
  max((epoch_us(insert_timestamp) - epoch_us(transaction_date_time)) / 3600000000.0) AS max_delay_hours
FROM txn WHERE transaction_date_time IS NOT NULL GROUP BY 1
