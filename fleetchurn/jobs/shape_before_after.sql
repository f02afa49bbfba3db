-- Skewness and kurtosis of the twelve logged features before, and after trimming and logging.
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
trimmed AS (SELECT * FROM features WHERE Fuel_txn_cnt < (SELECT quantile_cont(Fuel_txn_cnt::DOUBLE, 0.95) FROM features)),
long_b AS (
  SELECT 'total_txn_count' AS column_name, total_txn_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'total_transaction_value' AS column_name, total_transaction_value::DOUBLE AS value FROM features
  UNION ALL SELECT 'avg_mnthly_txn_value' AS column_name, avg_mnthly_txn_value::DOUBLE AS value FROM features
  UNION ALL SELECT 'avg_mnthly_txn_count' AS column_name, avg_mnthly_txn_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'visiting_site_count' AS column_name, visiting_site_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'Fee_txn_cnt' AS column_name, Fee_txn_cnt::DOUBLE AS value FROM features
  UNION ALL SELECT 'Fuel_txn_cnt' AS column_name, Fuel_txn_cnt::DOUBLE AS value FROM features
  UNION ALL SELECT 'Service_txn_cnt' AS column_name, Service_txn_cnt::DOUBLE AS value FROM features
  UNION ALL SELECT 'total_card_count' AS column_name, total_card_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'active_card_count' AS column_name, active_card_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'inactive_card_count' AS column_name, inactive_card_count::DOUBLE AS value FROM features
  UNION ALL SELECT 'suspended_card_count' AS column_name, suspended_card_count::DOUBLE AS value FROM features),
vals_b AS (SELECT * FROM long_b WHERE value IS NOT NULL),
m_b AS (SELECT column_name, count(*)::DOUBLE AS n, avg(value) AS mean FROM vals_b GROUP BY column_name),
c_b AS (
  SELECT v.column_name, mm.n, avg(power(v.value - mm.mean, 2)) AS m2, avg(power(v.value - mm.mean, 3)) AS m3,
         avg(power(v.value - mm.mean, 4)) AS m4
  FROM vals_b v JOIN m_b mm USING (column_name) GROUP BY v.column_name, mm.n),
sk_b AS (
  SELECT column_name,
    CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE (m3 / power(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
    CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
  FROM c_b),
long_a AS (
  SELECT 'total_txn_count' AS column_name, CASE WHEN total_txn_count::DOUBLE IS NULL OR total_txn_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_txn_count = 1, false)), false) FROM trimmed) THEN ln(total_txn_count::DOUBLE + 1.0) WHEN total_txn_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_txn_count::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'total_transaction_value' AS column_name, CASE WHEN total_transaction_value::DOUBLE IS NULL OR total_transaction_value::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_transaction_value = 1, false)), false) FROM trimmed) THEN ln(total_transaction_value::DOUBLE + 1.0) WHEN total_transaction_value::DOUBLE = 0 THEN 0.0 ELSE ln(total_transaction_value::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'avg_mnthly_txn_value' AS column_name, CASE WHEN avg_mnthly_txn_value::DOUBLE IS NULL OR avg_mnthly_txn_value::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_value = 1, false)), false) FROM trimmed) THEN ln(avg_mnthly_txn_value::DOUBLE + 1.0) WHEN avg_mnthly_txn_value::DOUBLE = 0 THEN 0.0 ELSE ln(avg_mnthly_txn_value::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'avg_mnthly_txn_count' AS column_name, CASE WHEN avg_mnthly_txn_count::DOUBLE IS NULL OR avg_mnthly_txn_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_count = 1, false)), false) FROM trimmed) THEN ln(avg_mnthly_txn_count::DOUBLE + 1.0) WHEN avg_mnthly_txn_count::DOUBLE = 0 THEN 0.0 ELSE ln(avg_mnthly_txn_count::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'visiting_site_count' AS column_name, CASE WHEN visiting_site_count::DOUBLE IS NULL OR visiting_site_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(visiting_site_count = 1, false)), false) FROM trimmed) THEN ln(visiting_site_count::DOUBLE + 1.0) WHEN visiting_site_count::DOUBLE = 0 THEN 0.0 ELSE ln(visiting_site_count::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'Fee_txn_cnt' AS column_name, CASE WHEN Fee_txn_cnt::DOUBLE IS NULL OR Fee_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fee_txn_cnt = 1, false)), false) FROM trimmed) THEN ln(Fee_txn_cnt::DOUBLE + 1.0) WHEN Fee_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fee_txn_cnt::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'Fuel_txn_cnt' AS column_name, CASE WHEN Fuel_txn_cnt::DOUBLE IS NULL OR Fuel_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fuel_txn_cnt = 1, false)), false) FROM trimmed) THEN ln(Fuel_txn_cnt::DOUBLE + 1.0) WHEN Fuel_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fuel_txn_cnt::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'Service_txn_cnt' AS column_name, CASE WHEN Service_txn_cnt::DOUBLE IS NULL OR Service_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Service_txn_cnt = 1, false)), false) FROM trimmed) THEN ln(Service_txn_cnt::DOUBLE + 1.0) WHEN Service_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Service_txn_cnt::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'total_card_count' AS column_name, CASE WHEN total_card_count::DOUBLE IS NULL OR total_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_card_count = 1, false)), false) FROM trimmed) THEN ln(total_card_count::DOUBLE + 1.0) WHEN total_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_card_count::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'active_card_count' AS column_name, CASE WHEN active_card_count::DOUBLE IS NULL OR active_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(active_card_count = 1, false)), false) FROM trimmed) THEN ln(active_card_count::DOUBLE + 1.0) WHEN active_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(active_card_count::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'inactive_card_count' AS column_name, CASE WHEN inactive_card_count::DOUBLE IS NULL OR inactive_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(inactive_card_count = 1, false)), false) FROM trimmed) THEN ln(inactive_card_count::DOUBLE + 1.0) WHEN inactive_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(inactive_card_count::DOUBLE) END AS value FROM trimmed
  UNION ALL SELECT 'suspended_card_count' AS column_name, CASE WHEN suspended_card_count::DOUBLE IS NULL OR suspended_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(suspended_card_count = 1, false)), false) FROM trimmed) THEN ln(suspended_card_count::DOUBLE + 1.0) WHEN suspended_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(suspended_card_count::DOUBLE) END AS value FROM trimmed),
vals_a AS (SELECT * FROM long_a WHERE value IS NOT NULL),
m_a AS (SELECT column_name, count(*)::DOUBLE AS n, avg(value) AS mean FROM vals_a GROUP BY column_name),
c_a AS (
  SELECT v.column_name, mm.n, avg(power(v.value - mm.mean, 2)) AS m2, avg(power(v.value - mm.mean, 3)) AS m3,
         avg(power(v.value - mm.mean, 4)) AS m4
  FROM vals_a v JOIN m_a mm USING (column_name) GROUP BY v.column_name, mm.n),
sk_a AS (
  SELECT column_name,
    CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE (m3 / power(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
    CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
  FROM c_a)
SELECT b.column_name, round(b.skew, 2) AS skew_before, round(b.kurtosis, 2) AS kurtosis_before,
       round(a.skew, 2) AS skew_after, round(a.kurtosis, 2) AS kurtosis_after
FROM sk_b b JOIN sk_a a USING (column_name)
