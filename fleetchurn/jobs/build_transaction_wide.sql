-- Every purchase with its card and customer (left joins), UK spelled out in two country columns.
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
wide AS (
  SELECT t.transaction_id, t.card_id, t.product_name, t.product_type, t.purchase_quantity, t.unit,
         t.transaction_amount, t.transaction_currency,
         CASE WHEN t.transaction_country = 'UK' THEN 'United Kingdom' ELSE t.transaction_country END AS transaction_country,
         t.transaction_city, t.site_id, t.transaction_date_time, c.card_status, c.card_inactive_date,
         c.card_suspend_date, cu.customer_id,
         CASE WHEN cu.registered_country = 'UK' THEN 'United Kingdom' ELSE cu.registered_country END AS registered_country,
         cu.region, cu.account_manager, cu.SIC_code, cu.created_date AS customer_created_date, cu.banding,
         cu.office_head_quarter, cu.employee_count, cu.net_worth_million_dollar, cu.profit_loss_million_dollar,
         cu.energy_buying_strength, cu.transportation_buying_strength, cu.IT_buying_strength, cu.company_stage,
         cu.legal_structure
  FROM txn t LEFT JOIN card c ON t.card_id = c.card_id
  LEFT JOIN cust cu ON c.customer_id = cu.customer_id
)
SELECT * FROM wide
