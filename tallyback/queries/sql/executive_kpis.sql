SELECT (SELECT coalesce(sum(rebate_amount), 0) FROM fact_rebate_payouts)::DECIMAL(28, 2)
           AS total_payouts,
       count(*) FILTER (NOT is_silent_shop) AS active_affiliates,
       count(*) FILTER (is_silent_shop) AS silent_shops,
       coalesce(100 * sum(exception_count) / nullif(sum(total_transactions), 0), 0) AS exception_rate
FROM mart_affiliate_summary
