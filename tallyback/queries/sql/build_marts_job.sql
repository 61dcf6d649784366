WITH models(model_name, materialization, row_count, total_amount) AS (
    SELECT 'stg_transactions', 'view', count(*), coalesce(sum(net_amount), 0) FROM stg_transactions
    UNION ALL SELECT 'stg_affiliates', 'view', count(*), NULL FROM stg_affiliates
    UNION ALL SELECT 'stg_partners', 'view', count(*), NULL FROM stg_partners
    UNION ALL SELECT 'int_rebates', 'view', count(*), coalesce(sum(net_amount), 0) FROM int_rebates
    UNION ALL SELECT 'int_affiliates', 'view', count(*), NULL FROM int_affiliates
    UNION ALL SELECT 'int_partners', 'view', count(*), NULL FROM dim_partners
    UNION ALL SELECT 'dim_partners', 'table', count(*), NULL FROM dim_partners
    UNION ALL
    SELECT 'fact_rebate_payouts', 'table', count(*), coalesce(sum(rebate_amount), 0)
    FROM fact_rebate_payouts
    UNION ALL
    SELECT 'mart_affiliate_summary', 'table', count(*), coalesce(sum(total_rebate_amount), 0)
    FROM mart_affiliate_summary
)
SELECT * REPLACE (total_amount::DECIMAL(28, 2) AS total_amount) FROM models
