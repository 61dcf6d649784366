SELECT partner_id,
       coalesce(partner_name, 'Unknown') AS partner_name,
       rebate_month,
       count(*) AS transaction_count,
       coalesce(sum(net_amount), 0) AS total_rebate_amount,
       count(DISTINCT affiliate_id) AS distinct_affiliate_count
FROM standardize_rebate LEFT JOIN standardize_partner USING (partner_id)
WHERE partner_id IS NOT NULL AND rebate_month IS NOT NULL
GROUP BY 1, 2, 3
