WITH early_lines AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM flagged_lines
    WHERE received_at < (SELECT date_trunc('month', max(received_at)) FROM bronze_rebates)
),
early AS (
    SELECT @integer_id(affiliate_id) AS affiliate_id, rebate_month,
           count(*) AS old_count, coalesce(sum(net_amount), 0) AS old_total
    FROM early_lines GROUP BY 1, 2
)
SELECT affiliate_id, rebate_month, if(old_count IS NULL, 'inserted', 'restated') AS change_type,
       old_count, transaction_count AS new_count, old_total, total_rebate_amount AS new_total
FROM affiliate_monthly_summary LEFT JOIN early USING (affiliate_id, rebate_month)
WHERE old_count IS DISTINCT FROM transaction_count
