-- Natural log of the twelve skewed features (0 for 0; ln(x + 1) for an all-one column).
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
)
SELECT customer_id, CASE WHEN total_txn_count IS NULL OR total_txn_count < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_txn_count = 1, false)), false) FROM features) THEN ln(total_txn_count + 1.0) WHEN total_txn_count = 0 THEN 0.0 ELSE ln(total_txn_count::DOUBLE) END AS total_txn_count_log, CASE WHEN total_transaction_value IS NULL OR total_transaction_value < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_transaction_value = 1, false)), false) FROM features) THEN ln(total_transaction_value + 1.0) WHEN total_transaction_value = 0 THEN 0.0 ELSE ln(total_transaction_value::DOUBLE) END AS total_transaction_value_log, CASE WHEN avg_mnthly_txn_value IS NULL OR avg_mnthly_txn_value < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_value = 1, false)), false) FROM features) THEN ln(avg_mnthly_txn_value + 1.0) WHEN avg_mnthly_txn_value = 0 THEN 0.0 ELSE ln(avg_mnthly_txn_value::DOUBLE) END AS avg_mnthly_txn_value_log, CASE WHEN avg_mnthly_txn_count IS NULL OR avg_mnthly_txn_count < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_count = 1, false)), false) FROM features) THEN ln(avg_mnthly_txn_count + 1.0) WHEN avg_mnthly_txn_count = 0 THEN 0.0 ELSE ln(avg_mnthly_txn_count::DOUBLE) END AS avg_mnthly_txn_count_log, CASE WHEN visiting_site_count IS NULL OR visiting_site_count < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(visiting_site_count = 1, false)), false) FROM features) THEN ln(visiting_site_count + 1.0) WHEN visiting_site_count = 0 THEN 0.0 ELSE ln(visiting_site_count::DOUBLE) END AS visiting_site_count_log, CASE WHEN Fee_txn_cnt IS NULL OR Fee_txn_cnt < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fee_txn_cnt = 1, false)), false) FROM features) THEN ln(Fee_txn_cnt + 1.0) WHEN Fee_txn_cnt = 0 THEN 0.0 ELSE ln(Fee_txn_cnt::DOUBLE) END AS Fee_txn_cnt_log, CASE WHEN Fuel_txn_cnt IS NULL OR Fuel_txn_cnt < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fuel_txn_cnt = 1, false)), false) FROM features) THEN ln(Fuel_txn_cnt + 1.0) WHEN Fuel_txn_cnt = 0 THEN 0.0 ELSE ln(Fuel_txn_cnt::DOUBLE) END AS Fuel_txn_cnt_log, CASE WHEN Service_txn_cnt IS NULL OR Service_txn_cnt < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Service_txn_cnt = 1, false)), false) FROM features) THEN ln(Service_txn_cnt + 1.0) WHEN Service_txn_cnt = 0 THEN 0.0 ELSE ln(Service_txn_cnt::DOUBLE) END AS Service_txn_cnt_log, CASE WHEN total_card_count IS NULL OR total_card_count < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_card_count = 1, false)), false) FROM features) THEN ln(total_card_count + 1.0) WHEN total_card_count = 0 THEN 0.0 ELSE ln(total_card_count::DOUBLE) END AS total_card_count_log, CASE WHEN active_card_count IS NULL OR active_card_count < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(active_card_count = 1, false)), false) FROM features) THEN ln(active_card_count + 1.0) WHEN active_card_count = 0 THEN 0.0 ELSE ln(active_card_count::DOUBLE) END AS active_card_count_log, CASE WHEN inactive_card_count IS NULL OR inactive_card_count < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(inactive_card_count = 1, false)), false) FROM features) THEN ln(inactive_card_count + 1.0) WHEN inactive_card_count = 0 THEN 0.0 ELSE ln(inactive_card_count::DOUBLE) END AS inactive_card_count_log, CASE WHEN suspended_card_count IS NULL OR suspended_card_count < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(suspended_card_count = 1, false)), false) FROM features) THEN ln(suspended_card_count + 1.0) WHEN suspended_card_count = 0 THEN 0.0 ELSE ln(suspended_card_count::DOUBLE) END AS suspended_card_count_log FROM features
