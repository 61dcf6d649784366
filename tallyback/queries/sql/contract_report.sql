WITH counted(check_name, table_name, column_name, failures) AS (
    SELECT 'not_null', table_name, column_name, null_rows
    FROM checked_keys LEFT JOIN check_not_null USING (table_name, column_name)
    UNION ALL
    SELECT 'unique', table_name, column_name, count(key_value)
    FROM checked_keys LEFT JOIN check_unique USING (table_name, column_name)
    WHERE must_be_unique GROUP BY ALL
    UNION ALL
    SELECT 'relationship', table_name, column_name, sum(row_count)
    FROM (VALUES ('stg_transactions', 'affiliate_id'), ('fact_rebate_payouts', 'partner_id'))
        AS declared(table_name, column_name)
    LEFT JOIN check_relationship USING (table_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'unique_combination', 'stg_transactions', 'transaction_id,partner_id,memo', count(*)
    FROM check_unique_combination
    UNION ALL
    SELECT 'detector_alive', 'mart_affiliate_summary', 'is_silent_shop',
           (NOT bool_or(is_silent_shop))::BIGINT
    FROM mart_affiliate_summary
)
SELECT * REPLACE (coalesce(failures, 0)::BIGINT AS failures), coalesce(failures, 0) = 0 AS passed
FROM counted
