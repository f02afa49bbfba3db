-- Quartiles, whiskers within 1.5 IQR and outlier count per numeric feature.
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
features AS (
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
), wide AS (
  SELECT t.card_id, t.site_id, t.product_type, t.transaction_amount, c.card_status,
         cu.customer_id AS cust_id
  FROM txn t LEFT JOIN card c ON t.card_id = c.card_id
  LEFT JOIN cust cu ON c.customer_id = cu.customer_id
), agg AS (
  SELECT cust_id AS customer_id,
         count(*)::BIGINT AS total_txn_count,
         sum(transaction_amount)::BIGINT AS total_transaction_value,
         count(DISTINCT card_id)::BIGINT AS total_card_count,
         count(DISTINCT CASE WHEN card_status = 'Active' THEN card_id END)::BIGINT AS active_card_count,
         count(DISTINCT CASE WHEN card_status = 'Inactive' THEN card_id END)::BIGINT AS inactive_card_count,
         count(DISTINCT CASE WHEN card_status = 'Suspended' THEN card_id END)::BIGINT AS suspended_card_count,
         (count(DISTINCT site_id) + max(CASE WHEN site_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS visiting_site_count,
         sum(CASE WHEN product_type = 'Fee' THEN 1 ELSE 0 END)::BIGINT AS Fee_txn_cnt,
         sum(CASE WHEN product_type = 'Fuel' THEN 1 ELSE 0 END)::BIGINT AS Fuel_txn_cnt,
         sum(CASE WHEN product_type = 'Service' THEN 1 ELSE 0 END)::BIGINT AS Service_txn_cnt
  FROM wide WHERE cust_id IS NOT NULL GROUP BY cust_id
), base AS (
  SELECT cu.customer_id,
         CASE WHEN cu.registered_country = 'UK' THEN 'United Kingdom' ELSE cu.registered_country END AS registered_country,
         cu.SIC_code, cu.banding, cu.office_head_quarter, cu.employee_count,
         cu.net_worth_million_dollar, cu.profit_loss_million_dollar, cu.energy_buying_strength,
         cu.transportation_buying_strength, cu.IT_buying_strength, cu.company_stage,
         cu.legal_structure, cu.created_date AS customer_created_date,
         round(date_diff('day', cu.created_date, DATE '2026-01-01') / 30.0)::DOUBLE AS age_months,
         a.* EXCLUDE (customer_id),
         (cu.energy_buying_strength + cu.transportation_buying_strength + cu.IT_buying_strength) / 3.0 AS buy_strength,
         CASE cu.company_stage WHEN 'decline' THEN 1 WHEN 'stable' THEN 2 WHEN 'growing' THEN 3 ELSE 0 END AS company_stage_score
  FROM cust cu JOIN agg a ON a.customer_id = cu.customer_id
), avgs AS (
  SELECT *,
    CASE WHEN age_months IS NULL OR age_months = 0 THEN NULL
         ELSE sign(total_transaction_value * age_months)
              * ((200 * abs(total_transaction_value) + abs(age_months)::BIGINT) // (2 * abs(age_months)::BIGINT)) / 100.0
    END AS avg_mnthly_txn_value,
    CASE WHEN age_months IS NULL OR age_months = 0 THEN NULL
         ELSE sign(total_txn_count * age_months)
              * ((200 * abs(total_txn_count) + abs(age_months)::BIGINT) // (2 * abs(age_months)::BIGINT)) / 100.0
    END AS avg_mnthly_txn_count
  FROM base
), scaled AS (
  SELECT *,
    coalesce(CASE WHEN max(buy_strength) OVER () = min(buy_strength) OVER () THEN CASE WHEN buy_strength IS NOT NULL THEN 0.0 END
             ELSE (buy_strength - min(buy_strength) OVER ()) / (max(buy_strength) OVER () - min(buy_strength) OVER ()) END, 0.0) AS s1,
    coalesce(CASE WHEN max(company_stage_score) OVER () = min(company_stage_score) OVER () THEN 0.0
             ELSE (company_stage_score::DOUBLE - min(company_stage_score) OVER ()) / (max(company_stage_score) OVER () - min(company_stage_score) OVER ()) END, 0.0) AS s2,
    coalesce(CASE WHEN max(avg_mnthly_txn_value) OVER () = min(avg_mnthly_txn_value) OVER () THEN CASE WHEN avg_mnthly_txn_value IS NOT NULL THEN 0.0 END
             ELSE (avg_mnthly_txn_value - min(avg_mnthly_txn_value) OVER ()) / (max(avg_mnthly_txn_value) OVER () - min(avg_mnthly_txn_value) OVER ()) END, 0.0) AS s3,
    coalesce(CASE WHEN max(avg_mnthly_txn_count) OVER () = min(avg_mnthly_txn_count) OVER () THEN CASE WHEN avg_mnthly_txn_count IS NOT NULL THEN 0.0 END
             ELSE (avg_mnthly_txn_count - min(avg_mnthly_txn_count) OVER ()) / (max(avg_mnthly_txn_count) OVER () - min(avg_mnthly_txn_count) OVER ()) END, 0.0) AS s4,
    coalesce(CASE WHEN max(age_months) OVER () = min(age_months) OVER () THEN CASE WHEN age_months IS NOT NULL THEN 0.0 END
             ELSE (age_months - min(age_months) OVER ()) / (max(age_months) OVER () - min(age_months) OVER ()) END, 0.0) AS s5,
    coalesce(CASE WHEN max(total_card_count) OVER () = min(total_card_count) OVER () THEN 0.0
             ELSE (total_card_count::DOUBLE - min(total_card_count) OVER ()) / (max(total_card_count) OVER () - min(total_card_count) OVER ()) END, 0.0) AS s6
  FROM avgs
)
SELECT customer_id, registered_country, SIC_code, banding, office_head_quarter, employee_count,
       net_worth_million_dollar, profit_loss_million_dollar, energy_buying_strength,
       transportation_buying_strength, IT_buying_strength, company_stage, legal_structure,
       customer_created_date, age_months, total_txn_count, total_transaction_value,
       avg_mnthly_txn_value, avg_mnthly_txn_count, total_card_count, active_card_count,
       inactive_card_count, suspended_card_count, visiting_site_count, Fee_txn_cnt,
       Fuel_txn_cnt, Service_txn_cnt,
       CASE WHEN inactive_card_count::DOUBLE / total_card_count >= 0.5 THEN 'Y' ELSE 'N' END AS churn,
       round_even((((((s1 + s2) + s3) + s4) + s5) + s6) * 100, 0) / 100 AS importance_score
FROM scaled
),
long AS (
  SELECT 'employee_count' AS column_name, employee_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'net_worth_million_dollar' AS column_name, net_worth_million_dollar::DOUBLE AS value FROM features
  UNION ALL SELECT 'profit_loss_million_dollar' AS column_name, profit_loss_million_dollar::DOUBLE AS value FROM features
  UNION ALL SELECT 'energy_buying_strength' AS column_name, energy_buying_strength::DOUBLE AS value FROM features
  UNION ALL SELECT 'transportation_buying_strength' AS column_name, transportation_buying_strength::DOUBLE AS value FROM features
  UNION ALL SELECT 'IT_buying_strength' AS column_name, IT_buying_strength::DOUBLE AS value FROM features
  UNION ALL SELECT 'age_months' AS column_name, age_months::DOUBLE AS value FROM features
  UNION ALL SELECT 'total_txn_count' AS column_name, total_txn_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'total_transaction_value' AS column_name, total_transaction_value::DOUBLE AS value FROM features
  UNION ALL SELECT 'avg_mnthly_txn_value' AS column_name, avg_mnthly_txn_value::DOUBLE AS value FROM features
  UNION ALL SELECT 'avg_mnthly_txn_count' AS column_name, avg_mnthly_txn_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'total_card_count' AS column_name, total_card_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'active_card_count' AS column_name, active_card_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'inactive_card_count' AS column_name, inactive_card_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'suspended_card_count' AS column_name, suspended_card_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'visiting_site_count' AS column_name, visiting_site_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'Fee_txn_cnt' AS column_name, Fee_txn_cnt::DOUBLE AS value FROM features
  UNION ALL SELECT 'Fuel_txn_cnt' AS column_name, Fuel_txn_cnt::DOUBLE AS value FROM features
  UNION ALL SELECT 'Service_txn_cnt' AS column_name, Service_txn_cnt::DOUBLE AS value FROM features
  UNION ALL SELECT 'importance_score' AS column_name, importance_score::DOUBLE AS value FROM features),
vals AS (SELECT * FROM long WHERE value IS NOT NULL),
q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.column_name, f.q1, f.median, f.q3,
  min(v.value) FILTER (WHERE v.value >= f.lf) AS lower_whisker,
  max(v.value) FILTER (WHERE v.value <= f.uf) AS upper_whisker,
  count(*) FILTER (WHERE v.value < f.lf OR v.value > f.uf)::BIGINT AS outliers
FROM f JOIN vals v USING (column_name)
GROUP BY f.column_name, f.q1, f.median, f.q3
