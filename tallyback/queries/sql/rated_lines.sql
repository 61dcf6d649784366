SELECT lines.*, program_tier,
       CASE program_tier WHEN 2 THEN 0.07 WHEN 3 THEN 0.10 WHEN 4 THEN 0.12 WHEN 5 THEN 0.15
                         ELSE 0.05 END AS contract_rate
FROM standardize_rebate AS lines LEFT JOIN standardize_affiliate USING (affiliate_id)
