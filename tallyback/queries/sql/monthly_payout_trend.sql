SELECT @month(transaction_date) AS period, sum(rebate_amount)::DECIMAL(28, 2) AS monthly_rebate
FROM fact_rebate_payouts
GROUP BY period
ORDER BY period NULLS LAST
