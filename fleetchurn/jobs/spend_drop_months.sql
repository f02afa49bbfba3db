-- Per customer, the split of its months after which mean spend is lower and the squared error least.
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
bought AS (
  SELECT cu.customer_id, cu.created_date, date_trunc('month', t.transaction_date_time)::DATE AS month, t.transaction_amount AS amount
  FROM txn t JOIN card c USING (card_id) JOIN cust cu ON c.customer_id = cu.customer_id
  WHERE t.transaction_date_time < TIMESTAMP '2026-01-01'
), span AS (
  SELECT customer_id, least(min(month), date_trunc('month', any_value(created_date))::DATE) AS start FROM bought GROUP BY 1
), months AS (
  SELECT customer_id, unnest(generate_series(start, DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month FROM span
), spend AS (
  SELECT m.customer_id, m.month, coalesce(sum(b.amount), 0)::HUGEINT AS spend
  FROM months m LEFT JOIN bought b ON m.customer_id = b.customer_id AND m.month = b.month GROUP BY 1, 2
), split AS (
  SELECT customer_id, month,
    sum(spend) OVER earlier AS s1, count(*) OVER earlier AS n1,
    sum(spend) OVER everything AS total, count(*) OVER everything AS n, sum(spend * spend) OVER everything AS squares
  FROM spend
  WINDOW earlier AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    everything AS (PARTITION BY customer_id)
), fall AS (
  SELECT customer_id, month AS drop_month, s1 / n1 AS mean_before, (total - s1) / (n - n1) AS mean_after,
    squares - s1 * s1 / n1 - (total - s1) * (total - s1) / (n - n1) AS error, squares - total * total / n AS spread
  FROM split WHERE n1 > 0 AND s1 * (n - n1) > (total - s1) * n1
), best AS (
  SELECT * FROM fall QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(error, 6), drop_month) = 1
)
SELECT customer_id, drop_month, mean_before, mean_after, 1 - error / spread AS explained
FROM span LEFT JOIN best USING (customer_id)
