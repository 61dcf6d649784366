SELECT *,
       sum(total_rebate_amount) OVER earlier AS earlier_total,
       count(*) OVER earlier AS earlier_months,
       avg(total_rebate_amount) OVER earlier AS historical_avg
FROM affiliate_monthly_summary
WINDOW earlier AS (PARTITION BY affiliate_id ORDER BY rebate_month
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
