WITH lines AS (
    SELECT *,
           rebate_date::DATE AS credited,
           received_at::DATE - credited AS delay,
           row_number() OVER (
               PARTITION BY transaction_id, affiliate_id, partner_id, tran_date, memo, net_amount,
                            rebate_date, gross_sales, bad_data_flag
               ORDER BY received_at) AS copy_no
    FROM flagged_lines
)
SELECT partner_id, @month(received_at) AS received_month,
       count(*) AS received_rows,
       count(*) FILTER (bad_data_flag) AS flagged_rows,
       count(*) FILTER (copy_no > 1) AS repeated_rows,
       count(*) FILTER (delay > 30) AS late_rows,
       avg(delay) AS mean_delay_days,
       max(delay)::INTEGER AS max_delay_days
FROM lines
GROUP BY 1, 2
