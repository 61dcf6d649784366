SELECT partner_id, rebate_month, program_tier,
       count(*) AS line_count,
       any_value(contract_rate)::DOUBLE AS contract_rate,
       sum(net_amount)::DOUBLE / sum(gross_sales)::DOUBLE AS overall_rate,
       median(net_amount::DOUBLE / gross_sales::DOUBLE) AS median_rate
FROM rated_lines
WHERE partner_id IS NOT NULL AND rebate_month IS NOT NULL AND net_amount > 0 AND gross_sales > 0
GROUP BY partner_id, rebate_month, program_tier
