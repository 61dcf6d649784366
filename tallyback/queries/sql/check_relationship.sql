SELECT 'stg_transactions' AS table_name, 'affiliate_id' AS column_name, affiliate_id AS key_value,
       count(*) AS row_count
FROM stg_transactions ANTI JOIN stg_affiliates USING (affiliate_id)
WHERE affiliate_id IS NOT NULL
GROUP BY affiliate_id
UNION ALL
SELECT 'fact_rebate_payouts', 'partner_id', partner_id, count(*)
FROM fact_rebate_payouts ANTI JOIN dim_partners USING (partner_id)
GROUP BY partner_id
