SELECT partner_name, sum(rebate_amount)::DECIMAL(28, 2) AS total_payout
FROM fact_rebate_payouts JOIN dim_partners USING (partner_id)
GROUP BY partner_name
ORDER BY total_payout DESC, partner_name NULLS LAST
LIMIT 10
