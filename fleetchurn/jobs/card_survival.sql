-- Kaplan-Meier survival of cards per value of six customer columns.
WITH cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY update_timestamp DESC) AS rn
    FROM fleet_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
), card AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY update_timestamp DESC) AS rn
    FROM fuel_cards WHERE card_id IS NOT NULL) WHERE rn = 1
), dated AS (
  SELECT cu.*, c.card_status = 'Inactive' AS closed,
    CASE c.card_status WHEN 'Inactive' THEN c.card_inactive_date WHEN 'Suspended' THEN c.card_suspend_date
      WHEN 'Active' THEN DATE '2026-01-01' END - c.card_start_date AS days
  FROM card c JOIN cust cu ON c.customer_id = cu.customer_id
), life AS (
  SELECT * FROM dated WHERE days >= 0
), long AS (
  SELECT 'registered_country' AS feature, registered_country AS value, days, closed FROM life
  UNION ALL
  SELECT 'SIC_code' AS feature, SIC_code AS value, days, closed FROM life
  UNION ALL
  SELECT 'banding' AS feature, banding AS value, days, closed FROM life
  UNION ALL
  SELECT 'office_head_quarter' AS feature, office_head_quarter AS value, days, closed FROM life
  UNION ALL
  SELECT 'company_stage' AS feature, company_stage AS value, days, closed FROM life
  UNION ALL
  SELECT 'legal_structure' AS feature, legal_structure AS value, days, closed FROM life
), closing AS (
  SELECT feature, value, days, count(*) AS closed FROM long WHERE closed GROUP BY 1, 2, 3
), risk AS (
  SELECT c.feature, c.value, c.days, c.closed, count(*) AS at_risk
  FROM closing c JOIN long l ON l.feature = c.feature AND l.value IS NOT DISTINCT FROM c.value AND l.days >= c.days
  GROUP BY 1, 2, 3, 4
)
SELECT feature, value, days::INT AS days, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY feature, value ORDER BY days) AS survival
FROM risk
