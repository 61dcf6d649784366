SELECT 'source_rebates' AS table_name, 'transaction_id' AS column_name, false AS must_be_unique,
       list(transaction_id) AS key_values
FROM source_rebates
UNION ALL
SELECT 'source_affiliates', 'affiliate_id', false, list(affiliate_id::VARCHAR) FROM source_affiliates
UNION ALL
SELECT 'source_partners', 'partner_id', false, list(partner_id::VARCHAR) FROM source_partners
UNION ALL
SELECT 'stg_transactions', 'transaction_id', false, list(transaction_id) FROM stg_transactions
UNION ALL
SELECT 'stg_transactions', 'affiliate_id', false, list(affiliate_id) FROM stg_transactions
UNION ALL
SELECT 'stg_affiliates', 'affiliate_id', true, list(affiliate_id) FROM stg_affiliates
UNION ALL
SELECT 'stg_partners', 'partner_id', true, list(partner_id) FROM stg_partners
UNION ALL
SELECT 'int_rebates', 'unique_key', true, list(unique_key) FROM int_rebates
UNION ALL
SELECT 'int_affiliates', 'affiliate_id', true, list(affiliate_id) FROM int_affiliates
UNION ALL
SELECT 'int_partners', 'partner_id', true, list(partner_id) FROM dim_partners
UNION ALL
SELECT 'dim_partners', 'partner_id', true, list(partner_id) FROM dim_partners
UNION ALL
SELECT 'fact_rebate_payouts', 'rebate_payout_id', true, list(rebate_payout_id) FROM fact_rebate_payouts
UNION ALL
SELECT 'fact_rebate_payouts', 'affiliate_id', false, list(affiliate_id) FROM fact_rebate_payouts
UNION ALL
SELECT 'fact_rebate_payouts', 'partner_id', false, list(partner_id) FROM fact_rebate_payouts
UNION ALL
SELECT 'mart_affiliate_summary', 'affiliate_id', true, list(affiliate_id) FROM mart_affiliate_summary
