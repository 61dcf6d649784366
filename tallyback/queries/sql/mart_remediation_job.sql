WITH faults AS (
    SELECT *, CASE
        WHEN transaction_id IS NULL THEN 'null_transaction'
        WHEN affiliate_id IS NULL THEN 'null_affiliate'
        WHEN (affiliate_id IN (SELECT affiliate_id::VARCHAR FROM source_affiliates)) IS NOT TRUE
            THEN 'unlisted_affiliate'
        WHEN partner_id IS NOT NULL AND (partner_id IN (SELECT partner_id::VARCHAR FROM source_partners)) IS NOT TRUE
            THEN 'unlisted_partner' END AS fault
    FROM stg_transactions
),
outcomes AS (
    SELECT *, coalesce(fault, if(row_number() OVER claims = 1, 'kept', 'repeated_key')) AS outcome
    FROM faults
    WINDOW claims AS (
        PARTITION BY fault, concat(transaction_id, '-', partner_id, '-', memo)
        ORDER BY net_amount DESC NULLS LAST, transaction_date DESC NULLS LAST, affiliate_id, memo NULLS LAST)
),
payouts AS (
    SELECT count(*) AS row_count, coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM outcomes WHERE outcome = 'kept' AND net_amount > 0 AND memo IS NOT NULL AND partner_id IS NOT NULL
),
ids AS (
    SELECT 'source_affiliates' AS table_name, affiliate_id AS id FROM source_affiliates
    UNION ALL
    SELECT 'source_partners', partner_id FROM source_partners
)
SELECT 'source_rebates' AS table_name, outcome, count(*) AS row_count,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS total_amount
FROM outcomes GROUP BY outcome
UNION ALL
SELECT table_name, CASE WHEN id IS NULL THEN 'null_id' WHEN copy > 1 THEN 'repeated_id' ELSE 'kept' END, count(*), NULL
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id) AS copy FROM ids) GROUP BY ALL
UNION ALL
SELECT 'dim_partners', 'published', count(DISTINCT partner_id), NULL FROM source_partners
UNION ALL
SELECT 'fact_rebate_payouts', 'published', * FROM payouts
UNION ALL
SELECT 'mart_affiliate_summary', 'published', count(DISTINCT affiliate_id), (SELECT total_amount FROM payouts)
FROM source_affiliates
HAVING count(affiliate_id) = 0
    OR EXISTS (SELECT 1 FROM outcomes WHERE outcome = 'kept' AND (net_amount > 0) IS NOT TRUE)
