-- Position, Spark type, non-NULL count and role of every feature column.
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
SELECT 1::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(customer_id)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 2::INTEGER AS position, 'registered_country' AS column_name, 'string' AS data_type, count(registered_country)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 3::INTEGER AS position, 'SIC_code' AS column_name, 'string' AS data_type, count(SIC_code)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 4::INTEGER AS position, 'banding' AS column_name, 'string' AS data_type, count(banding)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 5::INTEGER AS position, 'office_head_quarter' AS column_name, 'string' AS data_type, count(office_head_quarter)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 6::INTEGER AS position, 'employee_count' AS column_name, 'bigint' AS data_type, count(employee_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 7::INTEGER AS position, 'net_worth_million_dollar' AS column_name, 'bigint' AS data_type, count(net_worth_million_dollar)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 8::INTEGER AS position, 'profit_loss_million_dollar' AS column_name, 'bigint' AS data_type, count(profit_loss_million_dollar)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 9::INTEGER AS position, 'energy_buying_strength' AS column_name, 'bigint' AS data_type, count(energy_buying_strength)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 10::INTEGER AS position, 'transportation_buying_strength' AS column_name, 'bigint' AS data_type, count(transportation_buying_strength)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 11::INTEGER AS position, 'IT_buying_strength' AS column_name, 'bigint' AS data_type, count(IT_buying_strength)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 12::INTEGER AS position, 'company_stage' AS column_name, 'string' AS data_type, count(company_stage)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 13::INTEGER AS position, 'legal_structure' AS column_name, 'string' AS data_type, count(legal_structure)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 14::INTEGER AS position, 'customer_created_date' AS column_name, 'date' AS data_type, count(customer_created_date)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 15::INTEGER AS position, 'age_months' AS column_name, 'double' AS data_type, count(age_months)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 16::INTEGER AS position, 'total_txn_count' AS column_name, 'bigint' AS data_type, count(total_txn_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 17::INTEGER AS position, 'total_transaction_value' AS column_name, 'bigint' AS data_type, count(total_transaction_value)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 18::INTEGER AS position, 'avg_mnthly_txn_value' AS column_name, 'double' AS data_type, count(avg_mnthly_txn_value)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 19::INTEGER AS position, 'avg_mnthly_txn_count' AS column_name, 'double' AS data_type, count(avg_mnthly_txn_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 20::INTEGER AS position, 'total_card_count' AS column_name, 'bigint' AS data_type, count(total_card_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 21::INTEGER AS position, 'active_card_count' AS column_name, 'bigint' AS data_type, count(active_card_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 22::INTEGER AS position, 'inactive_card_count' AS column_name, 'bigint' AS data_type, count(inactive_card_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 23::INTEGER AS position, 'suspended_card_count' AS column_name, 'bigint' AS data_type, count(suspended_card_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 24::INTEGER AS position, 'visiting_site_count' AS column_name, 'bigint' AS data_type, count(visiting_site_count)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 25::INTEGER AS position, 'Fee_txn_cnt' AS column_name, 'bigint' AS data_type, count(Fee_txn_cnt)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 26::INTEGER AS position, 'Fuel_txn_cnt' AS column_name, 'bigint' AS data_type, count(Fuel_txn_cnt)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 27::INTEGER AS position, 'Service_txn_cnt' AS column_name, 'bigint' AS data_type, count(Service_txn_cnt)::BIGINT AS non_null, 'numeric' AS role FROM features
  UNION ALL SELECT 28::INTEGER AS position, 'churn' AS column_name, 'string' AS data_type, count(churn)::BIGINT AS non_null, 'categorical' AS role FROM features
  UNION ALL SELECT 29::INTEGER AS position, 'importance_score' AS column_name, 'double' AS data_type, count(importance_score)::BIGINT AS non_null, 'numeric' AS role FROM features
