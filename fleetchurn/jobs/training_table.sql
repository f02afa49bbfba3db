-- Model-ready rows: trimmed, split, logged, encoded and scaled with training-row statistics.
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
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY churn ORDER BY h, customer_id) <= (3 * count(*) OVER (PARTITION BY churn) + 5) // 10
                 THEN 'test' ELSE 'train' END AS split
  FROM (SELECT *, ('0x' || substr(md5('100|split|' || customer_id), 1, 8))::BIGINT AS h FROM trimmed)),
train_rows AS (SELECT * FROM split WHERE split = 'train'),
stats AS (SELECT
    avg(employee_count::DOUBLE) AS m0, CASE WHEN coalesce(stddev_pop(employee_count::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(employee_count::DOUBLE) END AS s0,
    avg(net_worth_million_dollar::DOUBLE) AS m1, CASE WHEN coalesce(stddev_pop(net_worth_million_dollar::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(net_worth_million_dollar::DOUBLE) END AS s1,
    avg(profit_loss_million_dollar::DOUBLE) AS m2, CASE WHEN coalesce(stddev_pop(profit_loss_million_dollar::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(profit_loss_million_dollar::DOUBLE) END AS s2,
    avg(energy_buying_strength::DOUBLE) AS m3, CASE WHEN coalesce(stddev_pop(energy_buying_strength::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(energy_buying_strength::DOUBLE) END AS s3,
    avg(transportation_buying_strength::DOUBLE) AS m4, CASE WHEN coalesce(stddev_pop(transportation_buying_strength::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(transportation_buying_strength::DOUBLE) END AS s4,
    avg(IT_buying_strength::DOUBLE) AS m5, CASE WHEN coalesce(stddev_pop(IT_buying_strength::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(IT_buying_strength::DOUBLE) END AS s5,
    avg(age_months::DOUBLE) AS m6, CASE WHEN coalesce(stddev_pop(age_months::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(age_months::DOUBLE) END AS s6,
    avg(importance_score::DOUBLE) AS m7, CASE WHEN coalesce(stddev_pop(importance_score::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop(importance_score::DOUBLE) END AS s7,
    avg(CASE WHEN total_txn_count::DOUBLE IS NULL OR total_txn_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_txn_count = 1, false)), false) FROM train_rows) THEN ln(total_txn_count::DOUBLE + 1.0) WHEN total_txn_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_txn_count::DOUBLE) END) AS m8, CASE WHEN coalesce(stddev_pop(CASE WHEN total_txn_count::DOUBLE IS NULL OR total_txn_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_txn_count = 1, false)), false) FROM train_rows) THEN ln(total_txn_count::DOUBLE + 1.0) WHEN total_txn_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_txn_count::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN total_txn_count::DOUBLE IS NULL OR total_txn_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_txn_count = 1, false)), false) FROM train_rows) THEN ln(total_txn_count::DOUBLE + 1.0) WHEN total_txn_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_txn_count::DOUBLE) END) END AS s8,
    avg(CASE WHEN total_transaction_value::DOUBLE IS NULL OR total_transaction_value::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_transaction_value = 1, false)), false) FROM train_rows) THEN ln(total_transaction_value::DOUBLE + 1.0) WHEN total_transaction_value::DOUBLE = 0 THEN 0.0 ELSE ln(total_transaction_value::DOUBLE) END) AS m9, CASE WHEN coalesce(stddev_pop(CASE WHEN total_transaction_value::DOUBLE IS NULL OR total_transaction_value::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_transaction_value = 1, false)), false) FROM train_rows) THEN ln(total_transaction_value::DOUBLE + 1.0) WHEN total_transaction_value::DOUBLE = 0 THEN 0.0 ELSE ln(total_transaction_value::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN total_transaction_value::DOUBLE IS NULL OR total_transaction_value::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_transaction_value = 1, false)), false) FROM train_rows) THEN ln(total_transaction_value::DOUBLE + 1.0) WHEN total_transaction_value::DOUBLE = 0 THEN 0.0 ELSE ln(total_transaction_value::DOUBLE) END) END AS s9,
    avg(CASE WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_value = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0)) END) AS m10, CASE WHEN coalesce(stddev_pop(CASE WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_value = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0)) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_value = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0)) END) END AS s10,
    avg(CASE WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_count = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0)) END) AS m11, CASE WHEN coalesce(stddev_pop(CASE WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_count = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0)) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_count = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0)) END) END AS s11,
    avg(CASE WHEN visiting_site_count::DOUBLE IS NULL OR visiting_site_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(visiting_site_count = 1, false)), false) FROM train_rows) THEN ln(visiting_site_count::DOUBLE + 1.0) WHEN visiting_site_count::DOUBLE = 0 THEN 0.0 ELSE ln(visiting_site_count::DOUBLE) END) AS m12, CASE WHEN coalesce(stddev_pop(CASE WHEN visiting_site_count::DOUBLE IS NULL OR visiting_site_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(visiting_site_count = 1, false)), false) FROM train_rows) THEN ln(visiting_site_count::DOUBLE + 1.0) WHEN visiting_site_count::DOUBLE = 0 THEN 0.0 ELSE ln(visiting_site_count::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN visiting_site_count::DOUBLE IS NULL OR visiting_site_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(visiting_site_count = 1, false)), false) FROM train_rows) THEN ln(visiting_site_count::DOUBLE + 1.0) WHEN visiting_site_count::DOUBLE = 0 THEN 0.0 ELSE ln(visiting_site_count::DOUBLE) END) END AS s12,
    avg(CASE WHEN Fee_txn_cnt::DOUBLE IS NULL OR Fee_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fee_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fee_txn_cnt::DOUBLE + 1.0) WHEN Fee_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fee_txn_cnt::DOUBLE) END) AS m13, CASE WHEN coalesce(stddev_pop(CASE WHEN Fee_txn_cnt::DOUBLE IS NULL OR Fee_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fee_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fee_txn_cnt::DOUBLE + 1.0) WHEN Fee_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fee_txn_cnt::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN Fee_txn_cnt::DOUBLE IS NULL OR Fee_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fee_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fee_txn_cnt::DOUBLE + 1.0) WHEN Fee_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fee_txn_cnt::DOUBLE) END) END AS s13,
    avg(CASE WHEN Fuel_txn_cnt::DOUBLE IS NULL OR Fuel_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fuel_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fuel_txn_cnt::DOUBLE + 1.0) WHEN Fuel_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fuel_txn_cnt::DOUBLE) END) AS m14, CASE WHEN coalesce(stddev_pop(CASE WHEN Fuel_txn_cnt::DOUBLE IS NULL OR Fuel_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fuel_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fuel_txn_cnt::DOUBLE + 1.0) WHEN Fuel_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fuel_txn_cnt::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN Fuel_txn_cnt::DOUBLE IS NULL OR Fuel_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fuel_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fuel_txn_cnt::DOUBLE + 1.0) WHEN Fuel_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fuel_txn_cnt::DOUBLE) END) END AS s14,
    avg(CASE WHEN Service_txn_cnt::DOUBLE IS NULL OR Service_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Service_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Service_txn_cnt::DOUBLE + 1.0) WHEN Service_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Service_txn_cnt::DOUBLE) END) AS m15, CASE WHEN coalesce(stddev_pop(CASE WHEN Service_txn_cnt::DOUBLE IS NULL OR Service_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Service_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Service_txn_cnt::DOUBLE + 1.0) WHEN Service_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Service_txn_cnt::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN Service_txn_cnt::DOUBLE IS NULL OR Service_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Service_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Service_txn_cnt::DOUBLE + 1.0) WHEN Service_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Service_txn_cnt::DOUBLE) END) END AS s15,
    avg(CASE WHEN total_card_count::DOUBLE IS NULL OR total_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_card_count = 1, false)), false) FROM train_rows) THEN ln(total_card_count::DOUBLE + 1.0) WHEN total_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_card_count::DOUBLE) END) AS m16, CASE WHEN coalesce(stddev_pop(CASE WHEN total_card_count::DOUBLE IS NULL OR total_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_card_count = 1, false)), false) FROM train_rows) THEN ln(total_card_count::DOUBLE + 1.0) WHEN total_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_card_count::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN total_card_count::DOUBLE IS NULL OR total_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_card_count = 1, false)), false) FROM train_rows) THEN ln(total_card_count::DOUBLE + 1.0) WHEN total_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_card_count::DOUBLE) END) END AS s16,
    avg(CASE WHEN active_card_count::DOUBLE IS NULL OR active_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(active_card_count = 1, false)), false) FROM train_rows) THEN ln(active_card_count::DOUBLE + 1.0) WHEN active_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(active_card_count::DOUBLE) END) AS m17, CASE WHEN coalesce(stddev_pop(CASE WHEN active_card_count::DOUBLE IS NULL OR active_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(active_card_count = 1, false)), false) FROM train_rows) THEN ln(active_card_count::DOUBLE + 1.0) WHEN active_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(active_card_count::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN active_card_count::DOUBLE IS NULL OR active_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(active_card_count = 1, false)), false) FROM train_rows) THEN ln(active_card_count::DOUBLE + 1.0) WHEN active_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(active_card_count::DOUBLE) END) END AS s17,
    avg(CASE WHEN inactive_card_count::DOUBLE IS NULL OR inactive_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(inactive_card_count = 1, false)), false) FROM train_rows) THEN ln(inactive_card_count::DOUBLE + 1.0) WHEN inactive_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(inactive_card_count::DOUBLE) END) AS m18, CASE WHEN coalesce(stddev_pop(CASE WHEN inactive_card_count::DOUBLE IS NULL OR inactive_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(inactive_card_count = 1, false)), false) FROM train_rows) THEN ln(inactive_card_count::DOUBLE + 1.0) WHEN inactive_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(inactive_card_count::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN inactive_card_count::DOUBLE IS NULL OR inactive_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(inactive_card_count = 1, false)), false) FROM train_rows) THEN ln(inactive_card_count::DOUBLE + 1.0) WHEN inactive_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(inactive_card_count::DOUBLE) END) END AS s18,
    avg(CASE WHEN suspended_card_count::DOUBLE IS NULL OR suspended_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(suspended_card_count = 1, false)), false) FROM train_rows) THEN ln(suspended_card_count::DOUBLE + 1.0) WHEN suspended_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(suspended_card_count::DOUBLE) END) AS m19, CASE WHEN coalesce(stddev_pop(CASE WHEN suspended_card_count::DOUBLE IS NULL OR suspended_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(suspended_card_count = 1, false)), false) FROM train_rows) THEN ln(suspended_card_count::DOUBLE + 1.0) WHEN suspended_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(suspended_card_count::DOUBLE) END), 0) = 0 THEN 1.0 ELSE stddev_pop(CASE WHEN suspended_card_count::DOUBLE IS NULL OR suspended_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(suspended_card_count = 1, false)), false) FROM train_rows) THEN ln(suspended_card_count::DOUBLE + 1.0) WHEN suspended_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(suspended_card_count::DOUBLE) END) END AS s19,
    avg((registered_country IS NOT DISTINCT FROM 'Germany')::DOUBLE) AS m20, CASE WHEN coalesce(stddev_pop((registered_country IS NOT DISTINCT FROM 'Germany')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((registered_country IS NOT DISTINCT FROM 'Germany')::DOUBLE) END AS s20,
    avg((registered_country IS NOT DISTINCT FROM 'Netherlands')::DOUBLE) AS m21, CASE WHEN coalesce(stddev_pop((registered_country IS NOT DISTINCT FROM 'Netherlands')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((registered_country IS NOT DISTINCT FROM 'Netherlands')::DOUBLE) END AS s21,
    avg((registered_country IS NOT DISTINCT FROM 'Poland')::DOUBLE) AS m22, CASE WHEN coalesce(stddev_pop((registered_country IS NOT DISTINCT FROM 'Poland')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((registered_country IS NOT DISTINCT FROM 'Poland')::DOUBLE) END AS s22,
    avg((registered_country IS NOT DISTINCT FROM 'Ukraine')::DOUBLE) AS m23, CASE WHEN coalesce(stddev_pop((registered_country IS NOT DISTINCT FROM 'Ukraine')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((registered_country IS NOT DISTINCT FROM 'Ukraine')::DOUBLE) END AS s23,
    avg((registered_country IS NOT DISTINCT FROM 'United Kingdom')::DOUBLE) AS m24, CASE WHEN coalesce(stddev_pop((registered_country IS NOT DISTINCT FROM 'United Kingdom')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((registered_country IS NOT DISTINCT FROM 'United Kingdom')::DOUBLE) END AS s24,
    avg((SIC_code IS NOT DISTINCT FROM 'agriculture')::DOUBLE) AS m25, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'agriculture')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'agriculture')::DOUBLE) END AS s25,
    avg((SIC_code IS NOT DISTINCT FROM 'business process')::DOUBLE) AS m26, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'business process')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'business process')::DOUBLE) END AS s26,
    avg((SIC_code IS NOT DISTINCT FROM 'delivery')::DOUBLE) AS m27, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'delivery')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'delivery')::DOUBLE) END AS s27,
    avg((SIC_code IS NOT DISTINCT FROM 'energy')::DOUBLE) AS m28, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'energy')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'energy')::DOUBLE) END AS s28,
    avg((SIC_code IS NOT DISTINCT FROM 'manufacturing')::DOUBLE) AS m29, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'manufacturing')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'manufacturing')::DOUBLE) END AS s29,
    avg((SIC_code IS NOT DISTINCT FROM 'real estate')::DOUBLE) AS m30, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'real estate')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'real estate')::DOUBLE) END AS s30,
    avg((SIC_code IS NOT DISTINCT FROM 'service')::DOUBLE) AS m31, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'service')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'service')::DOUBLE) END AS s31,
    avg((SIC_code IS NOT DISTINCT FROM 'transportation')::DOUBLE) AS m32, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'transportation')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'transportation')::DOUBLE) END AS s32,
    avg((SIC_code IS NOT DISTINCT FROM 'whole sale trading')::DOUBLE) AS m33, CASE WHEN coalesce(stddev_pop((SIC_code IS NOT DISTINCT FROM 'whole sale trading')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((SIC_code IS NOT DISTINCT FROM 'whole sale trading')::DOUBLE) END AS s33,
    avg((banding IS NOT DISTINCT FROM 'Bronze')::DOUBLE) AS m34, CASE WHEN coalesce(stddev_pop((banding IS NOT DISTINCT FROM 'Bronze')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((banding IS NOT DISTINCT FROM 'Bronze')::DOUBLE) END AS s34,
    avg((banding IS NOT DISTINCT FROM 'Gold')::DOUBLE) AS m35, CASE WHEN coalesce(stddev_pop((banding IS NOT DISTINCT FROM 'Gold')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((banding IS NOT DISTINCT FROM 'Gold')::DOUBLE) END AS s35,
    avg((banding IS NOT DISTINCT FROM 'Silver')::DOUBLE) AS m36, CASE WHEN coalesce(stddev_pop((banding IS NOT DISTINCT FROM 'Silver')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((banding IS NOT DISTINCT FROM 'Silver')::DOUBLE) END AS s36,
    avg((office_head_quarter IS NOT DISTINCT FROM 'Germany')::DOUBLE) AS m37, CASE WHEN coalesce(stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Germany')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Germany')::DOUBLE) END AS s37,
    avg((office_head_quarter IS NOT DISTINCT FROM 'Netherlands')::DOUBLE) AS m38, CASE WHEN coalesce(stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Netherlands')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Netherlands')::DOUBLE) END AS s38,
    avg((office_head_quarter IS NOT DISTINCT FROM 'Poland')::DOUBLE) AS m39, CASE WHEN coalesce(stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Poland')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Poland')::DOUBLE) END AS s39,
    avg((office_head_quarter IS NOT DISTINCT FROM 'UK')::DOUBLE) AS m40, CASE WHEN coalesce(stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'UK')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'UK')::DOUBLE) END AS s40,
    avg((office_head_quarter IS NOT DISTINCT FROM 'Ukraine')::DOUBLE) AS m41, CASE WHEN coalesce(stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Ukraine')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((office_head_quarter IS NOT DISTINCT FROM 'Ukraine')::DOUBLE) END AS s41,
    avg((company_stage IS NOT DISTINCT FROM 'decline')::DOUBLE) AS m42, CASE WHEN coalesce(stddev_pop((company_stage IS NOT DISTINCT FROM 'decline')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((company_stage IS NOT DISTINCT FROM 'decline')::DOUBLE) END AS s42,
    avg((company_stage IS NOT DISTINCT FROM 'growing')::DOUBLE) AS m43, CASE WHEN coalesce(stddev_pop((company_stage IS NOT DISTINCT FROM 'growing')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((company_stage IS NOT DISTINCT FROM 'growing')::DOUBLE) END AS s43,
    avg((company_stage IS NOT DISTINCT FROM 'stable')::DOUBLE) AS m44, CASE WHEN coalesce(stddev_pop((company_stage IS NOT DISTINCT FROM 'stable')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((company_stage IS NOT DISTINCT FROM 'stable')::DOUBLE) END AS s44,
    avg((legal_structure IS NOT DISTINCT FROM 'NGO')::DOUBLE) AS m45, CASE WHEN coalesce(stddev_pop((legal_structure IS NOT DISTINCT FROM 'NGO')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((legal_structure IS NOT DISTINCT FROM 'NGO')::DOUBLE) END AS s45,
    avg((legal_structure IS NOT DISTINCT FROM 'Private ltd.')::DOUBLE) AS m46, CASE WHEN coalesce(stddev_pop((legal_structure IS NOT DISTINCT FROM 'Private ltd.')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((legal_structure IS NOT DISTINCT FROM 'Private ltd.')::DOUBLE) END AS s46,
    avg((legal_structure IS NOT DISTINCT FROM 'cooperation')::DOUBLE) AS m47, CASE WHEN coalesce(stddev_pop((legal_structure IS NOT DISTINCT FROM 'cooperation')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((legal_structure IS NOT DISTINCT FROM 'cooperation')::DOUBLE) END AS s47,
    avg((legal_structure IS NOT DISTINCT FROM 'government')::DOUBLE) AS m48, CASE WHEN coalesce(stddev_pop((legal_structure IS NOT DISTINCT FROM 'government')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((legal_structure IS NOT DISTINCT FROM 'government')::DOUBLE) END AS s48,
    avg((legal_structure IS NOT DISTINCT FROM 'partnership')::DOUBLE) AS m49, CASE WHEN coalesce(stddev_pop((legal_structure IS NOT DISTINCT FROM 'partnership')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((legal_structure IS NOT DISTINCT FROM 'partnership')::DOUBLE) END AS s49,
    avg((legal_structure IS NOT DISTINCT FROM 'proprietary')::DOUBLE) AS m50, CASE WHEN coalesce(stddev_pop((legal_structure IS NOT DISTINCT FROM 'proprietary')::DOUBLE), 0) = 0 THEN 1.0 ELSE stddev_pop((legal_structure IS NOT DISTINCT FROM 'proprietary')::DOUBLE) END AS s50
  FROM train_rows)
SELECT customer_id, split, CASE WHEN churn = 'Y' THEN 1.0 ELSE 0.0 END AS label,
  (employee_count::DOUBLE - m0) / s0 AS employee_count,
  (net_worth_million_dollar::DOUBLE - m1) / s1 AS net_worth_million_dollar,
  (profit_loss_million_dollar::DOUBLE - m2) / s2 AS profit_loss_million_dollar,
  (energy_buying_strength::DOUBLE - m3) / s3 AS energy_buying_strength,
  (transportation_buying_strength::DOUBLE - m4) / s4 AS transportation_buying_strength,
  (IT_buying_strength::DOUBLE - m5) / s5 AS IT_buying_strength,
  (age_months::DOUBLE - m6) / s6 AS age_months,
  (importance_score::DOUBLE - m7) / s7 AS importance_score,
  (CASE WHEN total_txn_count::DOUBLE IS NULL OR total_txn_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_txn_count = 1, false)), false) FROM train_rows) THEN ln(total_txn_count::DOUBLE + 1.0) WHEN total_txn_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_txn_count::DOUBLE) END - m8) / s8 AS total_txn_count_log,
  (CASE WHEN total_transaction_value::DOUBLE IS NULL OR total_transaction_value::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_transaction_value = 1, false)), false) FROM train_rows) THEN ln(total_transaction_value::DOUBLE + 1.0) WHEN total_transaction_value::DOUBLE = 0 THEN 0.0 ELSE ln(total_transaction_value::DOUBLE) END - m9) / s9 AS total_transaction_value_log,
  (CASE WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_value = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_value::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_value::DOUBLE, 0.0)) END - m10) / s10 AS avg_mnthly_txn_value_log,
  (CASE WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) IS NULL OR coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(avg_mnthly_txn_count = 1, false)), false) FROM train_rows) THEN ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) + 1.0) WHEN coalesce(avg_mnthly_txn_count::DOUBLE, 0.0) = 0 THEN 0.0 ELSE ln(coalesce(avg_mnthly_txn_count::DOUBLE, 0.0)) END - m11) / s11 AS avg_mnthly_txn_count_log,
  (CASE WHEN visiting_site_count::DOUBLE IS NULL OR visiting_site_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(visiting_site_count = 1, false)), false) FROM train_rows) THEN ln(visiting_site_count::DOUBLE + 1.0) WHEN visiting_site_count::DOUBLE = 0 THEN 0.0 ELSE ln(visiting_site_count::DOUBLE) END - m12) / s12 AS visiting_site_count_log,
  (CASE WHEN Fee_txn_cnt::DOUBLE IS NULL OR Fee_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fee_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fee_txn_cnt::DOUBLE + 1.0) WHEN Fee_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fee_txn_cnt::DOUBLE) END - m13) / s13 AS Fee_txn_cnt_log,
  (CASE WHEN Fuel_txn_cnt::DOUBLE IS NULL OR Fuel_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Fuel_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Fuel_txn_cnt::DOUBLE + 1.0) WHEN Fuel_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Fuel_txn_cnt::DOUBLE) END - m14) / s14 AS Fuel_txn_cnt_log,
  (CASE WHEN Service_txn_cnt::DOUBLE IS NULL OR Service_txn_cnt::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(Service_txn_cnt = 1, false)), false) FROM train_rows) THEN ln(Service_txn_cnt::DOUBLE + 1.0) WHEN Service_txn_cnt::DOUBLE = 0 THEN 0.0 ELSE ln(Service_txn_cnt::DOUBLE) END - m15) / s15 AS Service_txn_cnt_log,
  (CASE WHEN total_card_count::DOUBLE IS NULL OR total_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(total_card_count = 1, false)), false) FROM train_rows) THEN ln(total_card_count::DOUBLE + 1.0) WHEN total_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(total_card_count::DOUBLE) END - m16) / s16 AS total_card_count_log,
  (CASE WHEN active_card_count::DOUBLE IS NULL OR active_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(active_card_count = 1, false)), false) FROM train_rows) THEN ln(active_card_count::DOUBLE + 1.0) WHEN active_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(active_card_count::DOUBLE) END - m17) / s17 AS active_card_count_log,
  (CASE WHEN inactive_card_count::DOUBLE IS NULL OR inactive_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(inactive_card_count = 1, false)), false) FROM train_rows) THEN ln(inactive_card_count::DOUBLE + 1.0) WHEN inactive_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(inactive_card_count::DOUBLE) END - m18) / s18 AS inactive_card_count_log,
  (CASE WHEN suspended_card_count::DOUBLE IS NULL OR suspended_card_count::DOUBLE < 0 THEN NULL WHEN (SELECT coalesce(bool_and(coalesce(suspended_card_count = 1, false)), false) FROM train_rows) THEN ln(suspended_card_count::DOUBLE + 1.0) WHEN suspended_card_count::DOUBLE = 0 THEN 0.0 ELSE ln(suspended_card_count::DOUBLE) END - m19) / s19 AS suspended_card_count_log,
  ((registered_country IS NOT DISTINCT FROM 'Germany')::DOUBLE - m20) / s20 AS registered_country_Germany,
  ((registered_country IS NOT DISTINCT FROM 'Netherlands')::DOUBLE - m21) / s21 AS registered_country_Netherlands,
  ((registered_country IS NOT DISTINCT FROM 'Poland')::DOUBLE - m22) / s22 AS registered_country_Poland,
  ((registered_country IS NOT DISTINCT FROM 'Ukraine')::DOUBLE - m23) / s23 AS registered_country_Ukraine,
  ((registered_country IS NOT DISTINCT FROM 'United Kingdom')::DOUBLE - m24) / s24 AS registered_country_United_Kingdom,
  ((SIC_code IS NOT DISTINCT FROM 'agriculture')::DOUBLE - m25) / s25 AS SIC_code_agriculture,
  ((SIC_code IS NOT DISTINCT FROM 'business process')::DOUBLE - m26) / s26 AS SIC_code_business_process,
  ((SIC_code IS NOT DISTINCT FROM 'delivery')::DOUBLE - m27) / s27 AS SIC_code_delivery,
  ((SIC_code IS NOT DISTINCT FROM 'energy')::DOUBLE - m28) / s28 AS SIC_code_energy,
  ((SIC_code IS NOT DISTINCT FROM 'manufacturing')::DOUBLE - m29) / s29 AS SIC_code_manufacturing,
  ((SIC_code IS NOT DISTINCT FROM 'real estate')::DOUBLE - m30) / s30 AS SIC_code_real_estate,
  ((SIC_code IS NOT DISTINCT FROM 'service')::DOUBLE - m31) / s31 AS SIC_code_service,
  ((SIC_code IS NOT DISTINCT FROM 'transportation')::DOUBLE - m32) / s32 AS SIC_code_transportation,
  ((SIC_code IS NOT DISTINCT FROM 'whole sale trading')::DOUBLE - m33) / s33 AS SIC_code_whole_sale_trading,
  ((banding IS NOT DISTINCT FROM 'Bronze')::DOUBLE - m34) / s34 AS banding_Bronze,
  ((banding IS NOT DISTINCT FROM 'Gold')::DOUBLE - m35) / s35 AS banding_Gold,
  ((banding IS NOT DISTINCT FROM 'Silver')::DOUBLE - m36) / s36 AS banding_Silver,
  ((office_head_quarter IS NOT DISTINCT FROM 'Germany')::DOUBLE - m37) / s37 AS office_head_quarter_Germany,
  ((office_head_quarter IS NOT DISTINCT FROM 'Netherlands')::DOUBLE - m38) / s38 AS office_head_quarter_Netherlands,
  ((office_head_quarter IS NOT DISTINCT FROM 'Poland')::DOUBLE - m39) / s39 AS office_head_quarter_Poland,
  ((office_head_quarter IS NOT DISTINCT FROM 'UK')::DOUBLE - m40) / s40 AS office_head_quarter_UK,
  ((office_head_quarter IS NOT DISTINCT FROM 'Ukraine')::DOUBLE - m41) / s41 AS office_head_quarter_Ukraine,
  ((company_stage IS NOT DISTINCT FROM 'decline')::DOUBLE - m42) / s42 AS company_stage_decline,
  ((company_stage IS NOT DISTINCT FROM 'growing')::DOUBLE - m43) / s43 AS company_stage_growing,
  ((company_stage IS NOT DISTINCT FROM 'stable')::DOUBLE - m44) / s44 AS company_stage_stable,
  ((legal_structure IS NOT DISTINCT FROM 'NGO')::DOUBLE - m45) / s45 AS legal_structure_NGO,
  ((legal_structure IS NOT DISTINCT FROM 'Private ltd.')::DOUBLE - m46) / s46 AS legal_structure_Private_ltd,
  ((legal_structure IS NOT DISTINCT FROM 'cooperation')::DOUBLE - m47) / s47 AS legal_structure_cooperation,
  ((legal_structure IS NOT DISTINCT FROM 'government')::DOUBLE - m48) / s48 AS legal_structure_government,
  ((legal_structure IS NOT DISTINCT FROM 'partnership')::DOUBLE - m49) / s49 AS legal_structure_partnership,
  ((legal_structure IS NOT DISTINCT FROM 'proprietary')::DOUBLE - m50) / s50 AS legal_structure_proprietary
FROM split, stats
