-- Distinct (transaction country, site) pairs as written.
SELECT DISTINCT transaction_country, site_id FROM card_transactions
