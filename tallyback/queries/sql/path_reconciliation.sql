WITH claims AS (
    SELECT tran_month, memo, partner_id, round(net_amount, 2) AS cents
    FROM typed_rebate_lines
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id, partner_id, memo, cents
                                   ORDER BY tran_date DESC NULLS LAST)
),
sides AS (
    SELECT tran_month, false AS is_mart, net_amount AS amount FROM silver_rebate
    UNION ALL
    SELECT tran_month, true, cents FROM claims
    WHERE cents > 0 AND memo IS NOT NULL AND partner_id IS NOT NULL
)
SELECT tran_month,
       count(*) FILTER (NOT is_mart) AS monitoring_rows,
       count(*) FILTER (is_mart) AS mart_rows,
       coalesce(sum(amount) FILTER (NOT is_mart), 0) AS monitoring_total,
       coalesce(sum(amount) FILTER (is_mart), 0) AS mart_total,
       monitoring_total - mart_total AS difference
FROM sides
GROUP BY tran_month
