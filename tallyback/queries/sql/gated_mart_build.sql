WITH RECURSIVE feeds_into(upstream, downstream) AS (VALUES
    ('source_rebates', 'stg_transactions'), ('stg_transactions', 'int_rebates'),
    ('int_rebates', 'fact_rebate_payouts'), ('int_rebates', 'mart_affiliate_summary'),
    ('source_affiliates', 'stg_affiliates'), ('stg_affiliates', 'int_affiliates'),
    ('int_affiliates', 'mart_affiliate_summary'),
    ('source_partners', 'stg_partners'), ('stg_partners', 'int_partners'),
    ('int_partners', 'dim_partners'), ('dim_partners', 'mart_affiliate_summary')
),
own AS (
    SELECT table_name, count(*) FILTER (NOT passed) AS failed_checks, sum(failures)::BIGINT AS failures
    FROM contract_report GROUP BY table_name
),
blocked(table_name) AS (
    SELECT downstream FROM feeds_into JOIN own ON upstream = table_name WHERE failed_checks > 0
    UNION
    SELECT downstream FROM feeds_into JOIN blocked ON upstream = table_name
)
SELECT table_name, if(failed_checks > 0, 'failed', 'passed') AS status, failed_checks, failures
FROM own ANTI JOIN blocked USING (table_name)
UNION ALL
SELECT table_name, 'skipped', NULL, NULL FROM blocked
