SELECT affiliate_id, affiliate_name, state, program_tier,
       max(partner_name) AS partner_name,
       count(is_exception) AS total_transactions,
       count(*) FILTER (NOT is_exception) AS clean_transactions,
       count(exception_type) AS exception_count,
       count(*) FILTER (exception_type = 'zero_amount') AS zero_amount_count,
       count(*) FILTER (exception_type = 'null_partner') AS null_partner_count,
       coalesce(sum(net_amount) FILTER (NOT is_exception), 0)::DECIMAL(28, 2) AS total_rebate_amount,
       count(*) FILTER (exception_type LIKE '%amount') > 0 AS is_silent_shop
FROM int_affiliates
LEFT JOIN int_rebates USING (affiliate_id)
LEFT JOIN dim_partners USING (partner_id)
GROUP BY ALL
