-- Top ten sites per country by purchase value, with purchase and owner counts.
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
per_site AS (
  SELECT t.site_id, count(*)::BIGINT AS txn_count, sum(t.transaction_amount)::BIGINT AS total_amount,
         count(DISTINCT c.customer_id)::BIGINT AS customers
  FROM txn t LEFT JOIN card c ON t.card_id = c.card_id
  WHERE t.site_id IS NOT NULL GROUP BY t.site_id),
ranked AS (
  SELECT s.site_country, row_number() OVER (PARTITION BY s.site_country ORDER BY p.total_amount DESC, p.site_id)::INTEGER AS rank,
         p.site_id, s.site_name, p.txn_count, p.total_amount, p.customers
  FROM per_site p JOIN fuel_sites s ON p.site_id = s.site_id)
SELECT * FROM ranked WHERE rank <= 10
